"""Quality grades of documents by ordinal regression on hashed text.

One weight vector over hashed runs of three bytes places a text on a line, and
ordered thresholds cut that line into grades: P(grade > k) is the logistic
function of the text's place minus threshold k.  Scoring is one table lookup per
byte, whatever the number of grades.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from offerlens.llm import texts

SLOTS = 4096


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int = 6000, longest: int = 50_000) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``most`` labelled documents of at most ``longest`` characters, chosen by a hash of doc_id."""
    chosen = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(column).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)  # so few rows that they can be broadcast
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], np.array([r["_label"] for r in rows], np.int64)


def slots(data: np.ndarray) -> np.ndarray:
    """Slot of the run of three bytes that ends at each byte."""
    wide = data.astype(np.uint32)
    run = wide.copy()
    run[1:] |= wide[:-1] << 8
    run[2:] |= wide[:-2] << 16
    return (run * np.uint32(2654435761)) >> np.uint32(20)


def means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean of the values of each text; 0 for empty ones."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


@dataclass
class OrdinalModel:
    """``weights`` of the slots, rising ``thresholds`` and the ``grades`` that they separate."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, place: np.ndarray) -> np.ndarray:
        """P(grade > k) for every threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - place[:, None], -50, 50)))


def fit(sample: list[str], labels: np.ndarray, rounds: int = 300, rate: float = 0.05) -> OrdinalModel:
    """Maximum-likelihood fit of weights and thresholds, full batch, with a small ridge penalty."""
    grades, y = np.unique(labels, return_inverse=True)
    if len(grades) < 2:  # nothing to tell apart: everything gets the one known grade, or 0
        return OrdinalModel(np.zeros(SLOTS, np.float32), np.zeros(0), grades if len(grades) else np.zeros(1))
    x = np.zeros((len(sample), SLOTS), np.float32)
    for i, text in enumerate(sample):
        data = np.frombuffer(text.encode(), np.uint8)
        x[i] = np.bincount(slots(data), minlength=SLOTS) / max(1, len(data))
    scale = 1 / np.sqrt((x**2).mean(0) + 1e-6)  # rare slots learn as fast as common ones
    x *= scale
    above = y[:, None] > np.arange(len(grades) - 1)
    start = above.mean(0).clip(0.01, 0.99)
    # Thresholds are a first value and positive steps, so they keep their order.
    theta = np.log((1 - start) / start)
    p = [np.zeros(SLOTS, np.float32), theta[:1].copy(), np.log(np.maximum(np.diff(theta), 1e-2))]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, rounds + 1):
        steps = np.exp(p[2])
        theta = p[1] + np.concatenate([[0], np.cumsum(steps)])
        tail = 1 / (1 + np.exp(np.clip(theta - (x @ p[0])[:, None], -50, 50)))
        full = np.concatenate([np.ones((len(y), 1)), tail, np.zeros((len(y), 1))], 1)
        share = np.maximum(full[np.arange(len(y)), y] - full[np.arange(len(y)), y + 1], 1e-9)
        # d(-log share)/d(tail k): the tail below the grade raises the share, the one above lowers it.
        slope = np.zeros_like(full)
        slope[np.arange(len(y)), y] -= 1 / share
        slope[np.arange(len(y)), y + 1] += 1 / share
        pull = slope[:, 1:-1] * tail * (1 - tail) / len(y)
        down = -pull.sum(0)
        g = [x.T @ pull.sum(1).astype(np.float32) + 1e-5 * p[0], down.sum(keepdims=True), down[::-1].cumsum()[::-1][1:] * steps]
        for a, d, b, c in zip(p, g, m, v):
            b += 0.1 * (d - b)
            c += 0.01 * (d * d - c)
            a -= rate * (b / (1 - 0.9**step)) / (np.sqrt(c / (1 - 0.99**step)) + 1e-9)
    return OrdinalModel((p[0] * scale).astype(np.float32), p[1] + np.concatenate([[0], np.cumsum(np.exp(p[2]))]), grades)


def grade(docs: DataFrame, model: OrdinalModel, at_least: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Add expected_grade, tail_probability and kept to every row; other columns stay.

    ``tail_probability`` is the chance of a grade of ``at_least`` or more (by
    default the second grade), and rows below ``threshold`` are not kept.  Null
    and empty texts hold no evidence: they get the thresholds' own odds.
    """
    gaps, level = np.diff(model.grades), int(np.searchsorted(model.grades[1:], at_least)) if at_least is not None else 0
    names = [c for c in docs.columns if c not in ("expected_grade", "tail_probability", "kept")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            data, bounds = texts.buffer(part.column("text"))
            tails = model.tails(means(model.weights[slots(data)], bounds))
            tail = tails[:, min(level, tails.shape[1] - 1)] if tails.shape[1] else np.ones(len(part))
            columns = {c: part.column(i) for i, c in enumerate(names)}
            yield pa.RecordBatch.from_pydict(columns | {"expected_grade": pa.array(model.grades[0] + tails @ gaps, pa.float64()), "tail_probability": pa.array(tail), "kept": pa.array(tail >= threshold)})

    docs = docs.select(*names)
    schema = T.StructType(list(docs.schema))
    return docs.mapInArrow(score, schema.add("expected_grade", "double").add("tail_probability", "double").add("kept", "boolean"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on a bounded sample of graded documents."""
    return fit(*labelled_sample(docs, labels, "quality"))


def grade_documents(spark, data_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return grade(docs.select("doc_id", "text"), model).drop("text")
