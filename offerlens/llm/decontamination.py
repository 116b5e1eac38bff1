"""Finds passages of benchmark items in documents, also where words were replaced.

Fixed masks pick some words of every run of words and ignore the others, so a
replaced word spoils only the seeds that pick it.  Seeds of documents and items
that are equal fix how the two texts lie against each other; the item's words
are then compared place by place, and any passage of it that is long enough
counts.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that a seed picks, counted from its first word.  Whichever word from every third on is replaced, one mask can avoid it.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 8, 9), (0, 1, 2, 4, 5, 6))
SPAN = 1 + max(map(max, MASKS))
#: Words of a passage that is judged by itself; at a share of 0.6, 13 words in a row are enough.
PASSAGE = 21
MOST_BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, without case."""
    return F.transform(F.split(F.trim(F.lower(text)), r"\s+"), lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, words: str, place: str) -> DataFrame:
    """One row per place and mask: the columns of ``rows``, the place and its seed."""
    places = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN))
    # The outer form keeps Spark from hashing all words once more, only to skip texts without places.
    rows = rows.select("*", F.explode_outer(places).alias(place)).where(F.col(place).isNotNull())
    picked = [F.xxhash64(F.lit(m), *(F.col(words)[F.col(place) + i] for i in mask)) for m, mask in enumerate(MASKS)]
    return rows.select("*", F.explode(F.array(*picked)).alias("seed"))


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id, first_word, n_words, n_equal, contaminated.

    An item is held when at least the share ``least`` of its words, or of any
    ``PASSAGE`` words in a row of it, stand in the document in the same places;
    one word more or less between them does no harm.  ``n_equal`` counts the
    words at exactly the same distance from ``first_word``, where most are.
    ``contaminated`` is always true.  Null texts, and texts shorter than a seed, hold and leak nothing;
    repeated rows give one row.
    """
    items = items.select("item_id", word_hashes(F.col("text")).alias("_item")).distinct()
    wanted = seeds(items, "_item", "_from")
    small = wanted.count() <= MOST_BROADCAST_SEEDS
    wanted = wanted.select("seed", "item_id", "_from")
    wanted = F.broadcast(wanted) if small else wanted
    docs = docs.select("doc_id", "text").withColumn("_key", F.xxhash64("text"))
    places = seeds(docs.select("doc_id", "_key", word_hashes(F.col("text")).alias("_words")), "_words", "_at").select("doc_id", "_key", "_at", "seed")
    hits = places.join(wanted, "seed").select("doc_id", "_key", "item_id", (F.col("_at") - F.col("_from")).alias("first_word"))
    # Only documents with hits are read again, to compare their words around the hits with the item's.
    hits = hits.distinct().withColumnsRenamed({"doc_id": "_hit_id", "_key": "_hit_key"})
    hits = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.col("_key") == F.col("_hit_key")))
    hits = hits.select("doc_id", "text", "item_id", "first_word")
    hits = hits.withColumn("_words", word_hashes(F.col("text"))).drop("text").join(F.broadcast(items) if small else items, "item_id")
    at = lambda i: F.get("_words", F.col("first_word") + i)
    exact = F.transform("_item", lambda w, i: F.when(w == at(i), 1).otherwise(0))
    about = F.transform("_item", lambda w, i: F.when((w == at(i)) | (w == at(i - 1)) | (w == at(i + 1)), 1).otherwise(0))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda n, x: n + x)
    hits = hits.select("doc_id", "item_id", "first_word", F.size("_item").alias("n_words"), total(exact).alias("n_equal"), about.alias("_about"))
    begins = F.sequence(F.lit(1), F.greatest(F.col("n_words") - PASSAGE + 1, F.lit(1)))
    passage = F.exists(begins, lambda i: total(F.slice("_about", i, PASSAGE)) >= least * F.least("n_words", F.lit(PASSAGE)))
    held = hits.where((total(F.col("_about")) >= least * F.col("n_words")) | passage)
    best = held.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", -F.col("first_word"), "n_words")).alias("b"))
    return best.select("doc_id", "item_id", (-F.col("b")["col2"]).alias("first_word"), "b.n_words", "b.n_equal", F.lit(True).alias("contaminated"))


def find_benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
