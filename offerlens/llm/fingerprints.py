"""Fingerprints of documents that can be updated paragraph by paragraph.

A paragraph is a line or, in longer lines, a sentence.  Each has a wide vector of
numbers hashed from its text, and a document's fingerprint is the sum of its
paragraphs' vectors modulo powers of two.  The sum does not depend on their order,
and inserting or deleting a paragraph needs that paragraph only.

``DIGEST`` numbers are plain hashes, which tell texts apart.  The others count in how
many paragraphs each of ``2 * COUNTS`` hashed bits is set.  Paragraphs that two
documents share move these counts the same way, so they show how alike the two are.
Everything runs as built-in expressions and sums; texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST, COUNTS, HALF = 8, 60, 30
_ENDS = ("\n", ". ", "! ", "? ", "。")
_CUT = "\x1e"


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text with their ends; the end of the text ends a line too.  Null counts as empty.

    Ends are marked by replacement and cut at the mark, which is much faster than
    a pattern.  A mark that the text holds itself leaves an empty paragraph.
    """
    text = F.replace(F.concat(F.coalesce(text, F.lit("")), F.lit("\n")), F.lit(_CUT), F.lit(_CUT * 2))
    for end in _ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + _CUT))
    return F.split(text, _CUT, -1)


def vector_sums(paragraph: Column) -> list[Column]:
    """Aggregates that add up the vectors of a group's paragraphs.

    The first is the number of paragraphs.  No sum can exceed 63 bits for a text of two gigabytes.
    """
    seeds = [F.xxhash64(F.lit(seed), paragraph) for seed in range(max(DIGEST, COUNTS // HALF))]
    digest = [F.sum(seeds[i].bitwiseAND(F.lit(2**32 - 1))) for i in range(DIGEST)]
    counts = [F.sum(F.shiftright(seeds[i // HALF], i % HALF).bitwiseAND(F.lit(1 | 1 << HALF))) for i in range(COUNTS)]
    return [F.count(F.lit(1)), *digest, *counts]


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint numbers after inserting (``sign`` 1) or deleting (-1) the paragraphs behind ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(1 << 60)))


def fingerprint(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the ``numbers`` of each group's texts together; one text a group is the usual case."""
    parts = rows.select(*keys, F.explode(paragraphs(F.col(text))).alias("_paragraph"))
    sums = parts.groupBy(*keys).agg(*[s.alias(f"_{i}") for i, s in enumerate(vector_sums(F.col("_paragraph")))])
    digest = [F.col(f"_{i}").bitwiseAND(F.lit(2**32 - 1)) for i in range(1, DIGEST + 1)]
    return sums.select(*keys, F.array("_0", *digest, *[f"_{i}" for i in range(DIGEST + 1, DIGEST + COUNTS + 1)]).alias("numbers"))


def as_text(numbers: Column) -> Column:
    """Fifteen hexadecimal digits for each number."""
    return F.lower(F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n), 15, "0")), ""))


def leaning(numbers: Column) -> Column:
    """How far each bit is set in more (or fewer) than half of the paragraphs."""

    def lean(shift: int) -> Column:
        counts = F.slice(numbers, DIGEST + 2, COUNTS)
        return F.transform(counts, lambda c: (2 * F.shiftright(c, shift).bitwiseAND(F.lit((1 << HALF) - 1)) - numbers[0]).cast("double"))

    return F.concat(lean(0), lean(HALF))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine, from 0 to 1, of the paragraph counts behind two fingerprints; 1 if these are equal."""

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    x, y = leaning(a), leaning(b)
    size = F.sqrt(product(x, x) * product(y, y))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(x, y) / size)))


def edit_halfway(docs: DataFrame) -> DataFrame:
    """Every document with a text in which the next document replaces the last half.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint``, and how alike the fingerprint is to that of the edited text
    (``near_edited``) and of the next document (``near_next``), off by about 0.1.

    Documents follow each other by falling doc_id, the last by the first; rows with
    the same doc_id by text.  Null texts count as empty.  Rows without a doc_id have
    no place in that order and are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges of ids with about equal numbers of documents, a few for each shuffle partition.
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    cut = F.lit(cuts).cast("array<long>")
    place = F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), lambda at, step: F.when(F.get(cut, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))
    placed = docs.withColumn("range", place)
    # The highest document of a range follows the lowest of the range above, so it visits that range too.
    tops = placed.groupBy("range").agg(F.max("doc_id").alias("top")).orderBy("range").collect()
    hosts = [row["range"] for row in tops[1:] + tops[:1]]
    visits = spark.createDataFrame([(row["top"], host) for row, host in zip(tops, hosts)], "doc_id long, host int")
    stays = F.array(F.struct("range", F.lit(False).alias("visitor")), F.struct(F.col("host").alias("range"), F.lit(True).alias("visitor")))
    placed = placed.join(F.broadcast(visits), "doc_id", "left").select("doc_id", "text", F.inline(stays)).where("range is not null")

    order = Window.partitionBy("range").orderBy("visitor", F.desc("doc_id"), "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    pairs = placed.repartition("range").select("*", F.row_number().over(order).alias("row"), F.lead("text", 1, "").over(order).alias("next"))
    pairs = pairs.withColumn("edited", edited)
    known = ["range", "row", "visitor", "doc_id", "n_chars", "edited_sha256"]
    both = F.posexplode(F.array("text", "edited")).alias("turn", "text")
    texts = pairs.withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)}).select(*known, both)
    # Two rows a document, its own text and the edited one, then those of the next.
    order = Window.partitionBy("range").orderBy("row", "turn")
    prints = fingerprint(texts, [*known, "turn"])
    ahead = [F.lead("numbers", by).over(order).alias(name) for by, name in ((1, "changed"), (2, "following"))]
    return prints.select("*", *ahead).where("turn = 0 and not visitor").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("numbers")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("numbers"), F.col("changed")).alias("near_edited"),
        likeness(F.col("numbers"), F.col("following")).alias("near_next"),
    )


def fingerprint_corpus(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit of their last half."""
    return edit_halfway(spark.read.parquet(f"{data_dir}/documents.parquet"))
