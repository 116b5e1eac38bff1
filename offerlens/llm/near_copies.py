"""Groups documents that share most of their five-word shingles.

A shingle that occurs n times in a text has weight n, that is n unit regions.
Every region has an endless row of random darts, the same in every text, each
with a time and a coordinate; a signature keeps the earliest dart of each
coordinate.  Only darts up to a time that fits the text's size are thrown, so
the work is about one dart per region and not one per region and coordinate.
Texts whose signatures agree in a band are candidates, and their exact weighted
similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.llm.graph import components
from offerlens.sources.storage import cut_lineage

SHINGLE, COORDINATES, ROWS = 5, 120, 6
BLOCK = 4096
_STEP = np.uint64(0xA24BAED4963EE407)


def regions(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit regions of all texts and the text of each, sorted within a text; shorter texts are one shingle."""
    starts, ends, first = texts.words(data, bounds)
    h = texts.hash_spans(data, starts, ends)
    at, text = texts.complete(first, SHINGLE)
    shingles = texts.joined(h, SHINGLE)[at]
    size = np.diff(first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    if len(short):
        own = np.array([texts.mix(h[first[d] : first[d + 1]] * np.arange(1, 2 * size[d], 2).astype(np.uint64)).sum() for d in short], np.uint64)
        shingles, text = np.concatenate([shingles, own]), np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[: len(text)]
    begin = np.flatnonzero(new)
    turn = np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
    again = np.flatnonzero(turn)
    shingles[again] = texts.mix(shingles[again] + turn[again].astype(np.uint64) * _STEP)
    return shingles, text


def signatures(region: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Earliest dart of each coordinate (0: none in time), one row per text."""
    limit = COORDINATES * (np.log(COORDINATES) + 3) / np.maximum(np.bincount(text, minlength=n), 1)
    seed, time, earliest = region, np.zeros(len(region)), np.full(n * COORDINATES, np.inf)
    while len(seed):
        seed = texts.mix(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        hit = time <= limit[text]
        seed, time, text = seed[hit], time[hit], text[hit]
        np.minimum.at(earliest, text * COORDINATES + (texts.mix(seed) % np.uint64(COORDINATES)).astype(np.int64), time)
    # The last bits of a time may differ between processors.
    return np.where(earliest < np.inf, earliest.view(np.uint64) >> np.uint64(18), np.uint64(0)).reshape(n, COORDINATES)


def bands(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each band of every text's signature."""
    s = signatures(*regions(data, bounds), len(bounds) - 1).reshape(len(bounds) - 1, -1, ROWS)
    out = np.broadcast_to(np.arange(s.shape[1], dtype=np.uint64), s.shape[:2])
    for i in range(ROWS):
        out = texts.mix(out * np.uint64(31) + s[:, :, i])
    return out


def linked(region: np.ndarray, text: np.ndarray, ids: np.ndarray, bands: np.ndarray, least: float) -> np.ndarray:
    """Label every text with the smallest id among those it reaches by links.

    Texts are linked if they share a band (``bands`` has a row per text) and have a
    similarity of ``least`` or more.  A text is compared only with those that share a
    band with it and have no label yet, those with the most common shingles first, so a
    group of copies needs few comparisons.
    """
    n = len(ids)
    size, label = np.bincount(text, minlength=n), np.full(n, -1)
    keys, region = np.unique(region, return_inverse=True)
    common = np.bincount(text, np.bincount(region)[region], n) / np.maximum(size, 1)
    bounds, mark = np.searchsorted(text, np.arange(n + 1)), np.zeros(len(keys), bool)
    order = np.argsort(bands, axis=None, kind="stable")
    sharing, band = order // bands.shape[1], bands.ravel()[order]
    for seed in np.argsort(-common, kind="stable"):
        if label[seed] >= 0:
            continue
        label[seed], queue = seed, [seed]
        while queue:
            at = queue.pop()
            low, high = (np.searchsorted(band, bands[at], side) for side in ("left", "right"))
            others = np.unique(sharing[texts.ragged(low, high - low)])
            others = others[(label[others] < 0) & (size[others] > 0)]
            if not len(others):
                continue
            own = region[bounds[at] : bounds[at + 1]]
            mark[own] = True
            hits = mark[region[texts.ragged(bounds[others], size[others])]]
            mark[own] = False
            both = np.bincount(np.repeat(np.arange(len(others)), size[others]), hits, len(others))
            near = others[both >= least * (size[others] + size[at] - both)]
            label[near] = seed
            queue += near[np.argsort(common[near], kind="stable")].tolist()
    lowest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    return lowest[label]


def group_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, component_id (smallest doc_id of its group) and kept for every row.

    Rows with equal texts belong together.  Other texts are linked when the
    weighted Jaccard similarity of their shingles is at least ``least`` and their
    signatures share a band, which 99.7% of the pairs at 0.8 do; groups follow the links.  Null texts and texts without words are linked with
    nothing.  Of rows with the same doc_id all are kept or none.  Rows without
    a doc_id form no group and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_key", F.xxhash64("text"))
    solid = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x09-\x0D ]"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            b = bands(*texts.buffer(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(b) + 1) * b.shape[1], pa.int32()), pa.array(b.ravel().view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "_key": part.column("_key"), "bands": lists})

    signed = cut_lineage(solid.mapInArrow(sign, "doc_id long, _key long, bands array<long>"))
    first = signed.groupBy("_key").agg(F.min("doc_id").alias("id"))
    copies = signed.select("doc_id", "_key").join(first, "_key").select(F.col("doc_id").alias("a"), F.col("id").alias("b")).distinct()
    own = signed.join(first.select("_key", F.col("id").alias("doc_id")), ["_key", "doc_id"]).dropDuplicates(["_key"])

    # Texts that share a band are tied to the first of the band; what hangs together meets in one place.
    banded = own.select("_key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("_key").alias("b"), F.max("_key").alias("c")).where("b < c").select("band", "b")
    loose = cut_lineage(components(banded.join(heads, "band").select(F.col("_key").alias("a"), "b")))
    blocks = loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = loose.join(blocks, "component").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(F.col("id").alias("_key"), "component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    # Ids and bands come together first, so every text is shuffled once and only candidates go on to a comparison.
    wanted = own.join(dealt, "_key").hint("merge")
    members = solid.join(wanted, ["_key", "doc_id"]).dropDuplicates(["_key", "doc_id", "component", "x", "y"])

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        shared = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lowest = linked(*regions(*texts.buffer(block.column("text"))), ids, shared, least)
        return pa.table({"a": pa.array(ids), "b": pa.array(lowest)})

    near = members.select("component", "x", "y", "doc_id", "bands", "text").groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")
    groups = components(copies.union(near)).withColumnRenamed("id", "doc_id")
    group = F.coalesce("component", "doc_id")
    return docs.select("doc_id").join(groups, "doc_id", "left").select("doc_id", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def group_documents(spark, data_dir: str) -> DataFrame:
    """Group all documents by near-equal text and mark the one of each group to keep."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
