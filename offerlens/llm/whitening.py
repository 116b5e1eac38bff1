"""Whitens embeddings along their leading directions.

Spark sums the covariance; its leading eigenvalues are then found by slicing the
spectrum.  The signs of an LDL' factorisation of ``covariance - shift`` tell how many
eigenvalues lie above the shift, so halving an interval isolates the one with a given
number.  Rayleigh quotient iteration then converges to it within a few steps, and two
more counts prove that it is the right one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.sources.storage import cut_lineage

SCALE = 256
_PIVOT = (1 + 17**0.5) / 8
_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive part of an LDL' factorisation.

    Pivots of one or two rows (Bunch and Kaufman's choice) keep it stable for indefinite matrices.
    """
    a, at, above = matrix - shift * np.eye(len(matrix)), 0, 0
    while at < len(a):
        column, size, swap = np.abs(a[at + 1 :, at]), 1, at
        if len(column) and column.max() > 0:
            r, most = at + 1 + int(column.argmax()), column.max()
            others = max(np.abs(a[r, at:r]).max(), np.abs(a[r, r + 1 :]).max(initial=0))
            if abs(a[at, at]) < _PIVOT * most and abs(a[at, at]) * others < _PIVOT * most**2:
                size, swap = (1, r) if abs(a[r, r]) >= _PIVOT * others else (2, r)
        to = at + size - 1
        a[[to, swap]] = a[[swap, to]]
        a[:, [to, swap]] = a[:, [swap, to]]
        pivot, rest = a[at : at + size, at : at + size], a[at + size :, at : at + size]
        above += 1 if size == 2 else int(pivot[0, 0] > 0)  # a pair has one eigenvalue of each sign
        if size == 2 or pivot[0, 0] != 0:
            a[at + size :, at + size :] -= rest @ np.linalg.solve(pivot, rest.T)
        at += size
    return above


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    size = np.abs(matrix).sum(1).max(initial=0)
    close, rng = 1e-13 * size, np.random.default_rng(1)
    values, vectors = [], np.zeros((len(matrix), 0))

    def free(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - vectors @ (vectors.T @ v)
        return v / np.linalg.norm(v)

    for number in range(1, min(most, len(matrix)) + 1):
        low, high = 0.0, size * (1 + 1e-12)
        counts = [count_above(matrix, low), 0]
        if size == 0 or count_above(matrix, 100 * close) < number:
            break
        while counts[0] - counts[1] > 1 and high - low > close or counts[1] == number - 1 and low == 0:
            middle = (low + high) / 2
            count = count_above(matrix, middle)
            if count >= number:
                low, counts[0] = middle, count
            else:
                high, counts[1] = middle, count
        v, shift = free(rng.normal(size=len(matrix))), (low + high) / 2
        while True:
            for _ in range(12):
                try:
                    v = free(np.linalg.solve(matrix - shift * np.eye(len(matrix)), v))
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                    shift += close / 8
                    continue
                value = v @ matrix @ v
                # A quotient outside the interval belongs to another eigenvalue.
                shift = value if low <= value <= high else (low + high) / 2
                off = np.linalg.norm(matrix @ v - value * v)
                if off <= close:
                    break
            if off <= close and count_above(matrix, value - 2 * close) >= number > count_above(matrix, value + 2 * close):
                break
            middle = (low + high) / 2  # halve the interval further and start again
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
            v, shift = free(rng.normal(size=len(matrix))), (low + high) / 2
        values.append(value)
        vectors = np.column_stack([vectors, v])
    return np.array(values), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_rows(rows: DataFrame, part, width: int) -> np.ndarray:
    """Sum over all batches of ``part(x)``, a matrix with ``width`` columns; Spark adds its rows up."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column("x")))
                total = own if total is None else total + own
        if total is not None:
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1) * width, pa.int32()), pa.array(total.ravel()))
            yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(len(total))), "part": lists})

    def add(parts: pa.Table) -> pa.Table:
        total = _matrix(parts.column("part").combine_chunks()).sum(0)
        return pa.table({"row": parts.column("row")[:1], "part": [total]})

    kind = "long" if part is _column_sums else "double"
    schema = f"row long, part array<{kind}>"
    summed = rows.select("x").mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).orderBy("row").toArrow()
    return _matrix(summed.column("part").combine_chunks())


def _column_sums(x: np.ndarray) -> np.ndarray:
    return x.sum(0, keepdims=True)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector along the leading directions, scaled to unit variance.

    Entries are first rounded down to a 256th and counted in that unit.  The mean and
    the covariance are those of the distinct rounded vectors.  Returns ``vec_id``,
    ``component`` (from 1, largest variance first), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n squared; null above 63
    bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the result's covariance is from the identity).

    Vectors that are null or empty or hold null or non-finite entries are dropped, and
    so are those whose length is not the most common one.  Directions without variance
    have no rows, so a table with fewer than two distinct vectors gives none.
    Repeated rows stay.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("embedding is not null and size(embedding) > 0 and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))")
    rows = rows.select("vec_id", F.transform("embedding", lambda v: F.floor(SCALE * v).cast("long")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return spark.createDataFrame([], _SCHEMA)
    d = lengths["d"]
    rows = rows.where(F.size("x") == d)
    fit = cut_lineage(rows.select("x").distinct())
    n = fit.count()
    sums = _sum_rows(fit, _column_sums, d)[0]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _sum_rows(fit, products, d) / n
    values, axes = leading_directions((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], _SCHEMA)
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)

    def spread(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), (x - mean) @ scaled])
        return z.T @ z

    moments = _sum_rows(fit, spread, len(values) + 1) / n
    error = np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(values))).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            size, k = len(x), len(values)
            fits = ((n * x.astype(np.float64) - sums) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.repeat(((n * x - sums) ** 2).sum(1), k), mask=np.repeat(~fits, k))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1), size), pa.int32()),
                "n": pa.array(np.full(size * k, n)),
                "deviation": deviation,
                "whitened": pa.array(((x - mean) @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, size)),
                "identity_error": pa.array(np.full(size * k, error)),
            })

    return rows.mapInArrow(project, _SCHEMA)


def whiten_embeddings(spark, data_dir: str) -> DataFrame:
    """All embeddings along their four leading directions."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
