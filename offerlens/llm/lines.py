"""Deletes runs of lines that occurred before.

Lines become numbers in the order of their hashes, and prefix doubling numbers
runs of 2, 4, 8 ... lines: a run's number is the rank of its two halves among
all such pairs.  That is a suffix array over lines, as deep as needed.  Runs
with equal numbers form an interval of suffixes with a common prefix; its
earliest member stays whole and later copies are deleted.  Lines that occur once drop
out before the first round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.sources.storage import cut_lineage

BREAK = np.zeros(256, bool)
BREAK[10] = True
_DOC = ["_doc_order", "_text_key"]


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Add ``rank``: equal for equal values, rising in their order, for values that occur more than once."""
    names = rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ordered = cut_lineage(names.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("rank", F.monotonically_increasing_id()))
    return rows.join(ordered, by)


def _runs(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest runs of lines with ``least`` words that start or end at each line: text, first line, length."""
    total, n = np.concatenate([[0], np.cumsum(words)]), np.diff(first)
    text, line = np.repeat(np.arange(len(n)), n), np.arange(len(words))
    stop = np.searchsorted(total, total[line] + least)  # one past the last line
    start = np.searchsorted(total, total[line + 1] - least, "right") - 1
    ahead, back = stop <= first[text + 1], start >= first[text]
    runs = np.stack([np.append(text[ahead], text[back]), np.append(line[ahead], start[back]), np.append((stop - line)[ahead], (line + 1 - start)[back])], 1)
    runs = np.unique(runs, axis=0) if len(runs) else runs.astype(np.int64)
    return runs[:, 0], runs[:, 1] - first[runs[:, 0]], runs[:, 2]


def delete_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Delete the lines of every repeated run with at least ``min_words`` words, except in its earliest copy.

    Order is that of doc_id and line.  A run that overlaps its own earliest copy is no
    copy of its own, and lines that belong to the earliest copy of any run stay.  Adds n_lines (lines that are not blank)
    and n_removed to the columns of ``docs``, whose text loses the deleted
    lines; all else stays as it was, but for columns named like the keys that the
    work needs (``_doc_order``, ``_text_key``, ``_gone``), which are left out.  Null texts stay null, rows with a null
    doc_id come last, and repeated rows get equal results.
    """
    names = [c for c in docs.columns if c not in ("_doc_order", "_text_key", "n_lines", "n_removed", "_gone")]
    keyed = docs.select(*names, F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_doc_order"), F.xxhash64("text").alias("_text_key"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            data, bounds = texts.buffer(part.column("text"))
            starts, ends, first = texts.words(data, bounds, BREAK)
            word = texts.words(data, bounds)[0]
            words = np.searchsorted(word, ends) - np.searchsorted(word, starts)
            text, begin, length = _runs(words, first, min_words)
            at = np.searchsorted(text, np.arange(len(part) + 1))
            lists = lambda o, v: pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v))
            lines = texts.hash_spans(data, starts, ends).view(np.int64)
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in _DOC} | {"lines": lists(first, lines), "first": lists(at, begin.astype(np.int32)), "length": lists(at, length.astype(np.int32))})

    numbered = cut_lineage(keyed.select(*_DOC, "text").mapInArrow(number, "_doc_order long, _text_key long, lines array<long>, first array<int>, length array<int>").dropDuplicates(_DOC))
    level = cut_lineage(_ranked(numbered.select(*_DOC, F.posexplode("lines").alias("line", "hash")), ["hash"]).select(*_DOC, "line", "rank"))
    runs = numbered.select(*_DOC, F.inline(F.arrays_zip("first", "length")))
    # Lines of only white space have no words, so a run can have more lines than words.
    longest = numbered.select(F.max(F.array_max("length"))).first()[0] or 1
    found, deep = None, 1
    while deep <= longest:
        right = level.withColumnRenamed("rank", "right")
        # A run of up to twice ``deep`` lines is named by the runs of ``deep`` lines at its start and at its end.
        here = runs.where((F.col("length") >= deep) & (F.col("length") < 2 * deep)).withColumn("line", F.col("first"))
        here = here.join(level, [*_DOC, "line"]).withColumn("line", F.col("first") + F.col("length") - deep).join(right, [*_DOC, "line"])
        earliest = here.groupBy("length", "rank", "right").agg(F.min(F.struct(*_DOC, "first")).alias("e"), F.count("*").alias("n")).where("n > 1")
        same = (F.col("_doc_order") == F.col("e._doc_order")) & (F.col("_text_key") == F.col("e._text_key"))
        stays = same & (F.col("first") == F.col("e.first"))
        repeated = here.join(earliest, ["length", "rank", "right"]).where(stays | ~same | (F.col("first") >= F.col("e.first") + F.col("length")))
        repeated = repeated.select(*_DOC, "first", "length", stays.alias("stays"))
        found = repeated if found is None else found.union(repeated)
        if 2 * deep <= longest:
            pairs = level.join(right.withColumn("line", F.col("line") - deep), [*_DOC, "line"]).withColumnRenamed("rank", "left")
            level = cut_lineage(_ranked(pairs, ["left", "right"]).select(*_DOC, "line", "rank"))
        deep *= 2
    gone = found.groupBy(*_DOC).agg(F.collect_set(F.struct("first", "length", "stays")).alias("_gone"))
    counts = numbered.select(*_DOC, F.size("lines").cast("long").alias("n_lines")).join(gone, _DOC, "left")
    out = [*names, "n_lines", "n_removed"]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            new, removed = [], []
            for text, runs_of in zip(part.column("text").to_pylist(), part.column("_gone").to_pylist()):
                stay, drop = ({i for r in runs_of or () if r["stays"] == kind for i in range(r["first"], r["first"] + r["length"])} for kind in (True, False))
                drop -= stay
                if drop:
                    kept, i = [], -1
                    for line in text.split("\n"):
                        i += bool(line)
                        if not line or i not in drop:
                            kept.append(line)
                    text = "\n".join(kept)
                new.append(text)
                removed.append(len(drop))
            columns = {c: part.column(c) for c in out[:-1]} | {"text": pa.array(new, pa.string()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType(list(keyed.select(*names).schema)).add("n_lines", "long").add("n_removed", "long")
    return keyed.join(counts, _DOC).mapInArrow(rebuild, schema)


def delete_lines(spark, data_dir: str) -> DataFrame:
    """How many lines every document loses to earlier copies, and the digest of what is left of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
