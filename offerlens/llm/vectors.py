"""Groups embeddings that point almost the same way.

Iterative quantisation learns a rotation of the vectors' main directions whose
signs make balanced binary codes.  Every rotation gives one word of a code, and
each table keys the codes by bits that no other table uses; vectors with equal keys in any table are compared by the cosine of their
original values.  The number of bits follows the number of vectors, so buckets
stay small, and the number of tables follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.graph import components
from offerlens.sources.storage import cut_lineage

SAMPLE, CODE, BLOCK = 10_000, 64, 2048


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal directions, then alternate codes and rotation."""
    rng, centre = np.random.default_rng(seed), sample.mean(0)
    x = sample - centre
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1]
    while axes.shape[1] < CODE:  # short vectors get several rotations
        axes = np.concatenate([axes, axes], 1)
    axes = axes[:, :CODE]
    turn, _ = np.linalg.qr(rng.normal(size=(CODE, CODE)))
    v = x @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(v @ turn >= 0, 1.0, -1.0).T @ v)
        turn = (left @ right).T
    return centre, axes @ turn


def code_words(x: np.ndarray, centre: np.ndarray, projections: list[np.ndarray]) -> np.ndarray:
    """Code of every vector, one word for each projection."""
    powers = np.uint64(1) << np.arange(CODE, dtype=np.uint64)
    return np.stack([(((x - centre) @ p >= 0) * powers).sum(1, dtype=np.uint64) for p in projections], 1)


def tables_for(n: int, cosine: float, recall: float = 0.995, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Code word and bit mask of each table: about 64 vectors share a key, and a pair at ``cosine`` meets with chance ``recall``.

    No bit serves two tables, so every table is a new chance to meet.  Vectors that
    fit one block all share a key: the centre of a few would part near ones.
    """
    if n <= BLOCK:
        return np.zeros(1, np.int64), np.zeros(1, np.uint64)
    bits = min(32, max(8, math.ceil(math.log2(max(n, 1) / 64 + 1))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    count = math.ceil(math.log(1 - recall) / math.log(1 - meet))
    rng = np.random.default_rng(seed)
    each = CODE // bits
    order = np.concatenate([rng.permutation(CODE)[: each * bits] for _ in range(math.ceil(count / each))]).reshape(-1, bits)[:count]
    return np.arange(count) // each, (np.uint64(1) << order.astype(np.uint64)).sum(1, dtype=np.uint64)


def compare(ids: np.ndarray, x: np.ndarray, codes: np.ndarray, weight: np.ndarray, side: np.ndarray, tables: tuple[np.ndarray, np.ndarray], table: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector of a block and the smallest id it reaches there.

    ``side`` is 0 or 1 when two parts of a bucket are compared with each other,
    2 when one part is compared with itself.  A pair that already met in an
    earlier table is left to that table.
    """
    own = side == 2
    a, b = (np.flatnonzero(own), np.flatnonzero(own)) if own.any() else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    i, j = np.nonzero(x[a] @ x[b].T >= cosine)
    i, j = a[i], b[j]
    new = i < j if own.any() else np.ones(len(i), bool)
    i, j = i[new], j[new]
    for word, mask in zip(*(t[:table] for t in tables)):
        new = (codes[i, word] ^ codes[j, word]) & mask != 0
        i, j = i[new], j[new]
    links += np.bincount(i, weight[j], len(ids)).astype(np.int64) + np.bincount(j, weight[i], len(ids)).astype(np.int64)
    order = np.argsort(ids)
    label[order] = np.arange(len(ids))
    while True:
        lowest = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, lowest)
        np.minimum.at(label, j, lowest)
        if (before == label).all():
            return links, ids[order][label]


def links_of(distinct: DataFrame, total: int, cosine: float) -> DataFrame:
    """Links that ``total`` vectors of one length find in each block: rep, links and lowest (smallest rep reached)."""

    def unit(column: pa.Array) -> np.ndarray:
        x = column.flatten().to_numpy().reshape(len(column), -1)
        x = x / np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    sample = np.array([r["embedding"] for r in distinct.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("embedding").collect()])
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tables = tables_for(total, cosine)
    learned = [learn_rotation(sample, seed=7 + word) for word in range(tables[0][-1] + 1)]
    centre, projections = learned[0][0], [projection for _, projection in learned]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = code_words(unit(batch.column("embedding")), centre, projections)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * words.shape[1], pa.int32()), pa.array(words.ravel().view(np.int64)))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("rep", "n", "embedding")} | {"code": lists})

    coded = cut_lineage(distinct.select("rep", "n", "embedding").mapInArrow(code, "rep long, n long, embedding array<double>, code array<long>"))
    keys = F.array(*(F.struct(F.lit(t).alias("table"), F.col("code")[int(w)].bitwiseAND(F.lit(int(m.view(np.int64)))).alias("key")) for t, (w, m) in enumerate(zip(*tables))))
    placed = coded.select("rep", F.inline(keys))
    buckets = placed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    placed = placed.join(buckets, ["table", "key"]).withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int"))
    # A large bucket is cut into parts, and every two parts are compared in a task of their own.
    placed = placed.withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)
    placed = placed.select("rep", "table", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), side.alias("side"))

    def block(rows: pa.Table) -> pa.Table:
        ids, table = rows.column("rep").to_numpy(), rows.column("table")[0].as_py()
        x = unit(rows.column("embedding").combine_chunks())
        codes = rows.column("code").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).view(np.uint64)
        links, lowest = compare(ids, x, codes, rows.column("n").to_numpy(), rows.column("side").to_numpy(), tables, table, cosine)
        found = pa.array(links > 0)
        return pa.table({"rep": pa.array(ids), "links": pa.array(links), "lowest": pa.array(lowest)}).filter(found)

    return placed.join(coded, "rep").groupBy("table", "key", "p", "q").applyInArrow(block, "rep long, links long, lowest long")


def group_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row with an ``embedding``.

    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, all zero, or hold null or non-finite values link with
    nothing; vectors of different lengths are not compared.  vec_ids are taken to
    be unique; repeated rows count as one vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = rows.where("vec_id is not null and embedding is not null and size(embedding) > 0")
    sound = sound.where("forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')) and exists(embedding, v -> v <> 0)")
    equal = sound.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count_distinct("vec_id").alias("n"))
    distinct = cut_lineage(equal)
    sizes = distinct.groupBy(F.size("embedding").alias("d")).count().orderBy("d").collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = distinct.select("rep", F.lit(0).cast("long").alias("links"), F.col("rep").alias("lowest")).where("false")
    for row in sizes:
        if row["count"] > 1:
            found = found.union(links_of(distinct.where(F.size("embedding") == row["d"]), row["count"], cosine))
    found = cut_lineage(found.groupBy("rep", "lowest").agg(F.sum("links").alias("links")))
    groups = components(found.select(F.col("rep").alias("a"), F.col("lowest").alias("b"))).withColumnRenamed("id", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    own = distinct.select("embedding", "rep", "n").join(links, "rep", "left").join(groups, "rep", "left")
    own = own.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    linked = sound.join(own, "embedding").select("vec_id", "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def group_embeddings(spark, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and mark one of each group to keep."""
    return group_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
