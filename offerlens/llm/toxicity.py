"""Toxicity of documents by a recurrent network over words and characters.

Each word enters with what its own hash and its runs of characters tell about
toxic texts.  A gated recurrent network reads windows of words in both
directions and an attention layer pools its states.  A document is as toxic as
its worst window; windows overlap and cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.llm.quality import labelled_sample

WINDOW, STRIDE, HIDDEN, RUN = 24, 18, 8, 5
SLOTS = 1 << 18
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words:
    """Words of a batch of texts, without case: which distinct word each is, and slots of its hash and character runs."""

    def __init__(self, column: pa.Array):
        data, bounds = texts.buffer(column)
        data = _LOWER[data]
        starts, ends, self.first = texts.words(data, bounds, APART)
        self.code, keys = pd.factorize(texts.hash_spans(data, starts, ends))
        self.slot = (keys % np.uint64(SLOTS)).astype(np.int64)
        sample = np.empty(len(keys), np.int64)
        sample[self.code[::-1]] = np.arange(len(self.code))[::-1]
        begin, size = starts[sample], ends[sample] - starts[sample]
        count = np.maximum(size - RUN + 1, 1)
        at = texts.ragged(begin, count)
        self.of = np.repeat(np.arange(len(keys)), count)
        runs = texts.hash_spans(data, at, np.minimum(at + RUN, ends[sample][self.of]))
        self.run = (runs % np.uint64(SLOTS)).astype(np.int64)
        self.run_at = np.cumsum(count) - count

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct word at every place of every window (-1: past the end), and the first window of each text."""
        n = np.diff(self.first)
        count = np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1
        text = np.repeat(np.arange(len(n)), count)
        at = (self.first[text] + texts.ragged(np.zeros(len(n), np.int64), count) * STRIDE)[:, None] + np.arange(WINDOW)
        code = np.append(self.code, -1)
        return np.where(at < self.first[text + 1][:, None], code[np.minimum(at, len(self.code))], -1), np.cumsum(count) - count


def evidence(sample: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxic documents for every word slot and every character-run slot, shrunk towards 0."""
    w = Words(sample)
    text = np.repeat(np.arange(len(toxic)), np.diff(w.first))
    runs = np.diff(np.append(w.run_at, len(w.run)))[w.code]
    tables = []
    for slot, doc in ((w.slot[w.code], text), (w.run[texts.ragged(w.run_at[w.code], runs)], np.repeat(text, runs))):
        pairs = np.unique(doc * SLOTS + slot)  # a document counts once
        counts = [np.bincount(pairs[toxic[pairs // SLOTS] == y] % SLOTS, minlength=SLOTS) for y in (0, 1)]
        n = [max(1, int((toxic == y).sum())) for y in (0, 1)]
        expected = counts[0] + counts[1]
        odds = np.log((counts[1] + 0.5) / n[1]) - np.log((counts[0] + 0.5) / n[0])
        tables.append((odds * expected / (expected + 5)).astype(np.float32))
    return tables[0], tables[1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one per direction, and attention pooling."""

    def __init__(self, inputs: int = 4, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {f"{k}{d}": x for d in (0, 1) for k, x in (("W", draw(inputs, 3 * hidden)), ("U", draw(hidden, 3 * hidden)), ("b", np.zeros(3 * hidden, np.float32)))}
        self.p |= {"a": draw(2 * hidden), "o": draw(2 * hidden), "c": np.full(1, -1, np.float32)}
        self.hidden = hidden

    def forward(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows x (place, window, input); ``keep`` receives what the gradient needs."""
        n, h = self.hidden, self.hidden
        states = np.empty((len(x), x.shape[1], 2 * h), np.float32)
        for d in (0, 1):
            w, u, b = (self.p[f"{k}{d}"] for k in "WUb")
            last = np.zeros((x.shape[1], h), np.float32)
            for t in range(len(x))[:: 1 - 2 * d]:
                i, r = x[t] @ w + b, last @ u
                gates = _sigmoid(i[:, : 2 * n] + r[:, : 2 * n])
                new = np.tanh(i[:, 2 * n :] + gates[:, n:] * r[:, 2 * n :])
                if keep is not None:
                    keep.append((d, t, last, gates, new, r[:, 2 * n :]))
                last = new + gates[:, :n] * (last - new)
                states[t, :, d * h : (d + 1) * h] = last
        weight = states @ self.p["a"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["o"] + self.p["c"]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        keep: list = []
        error = (_sigmoid(self.forward(x, keep)) - y).astype(np.float32) / len(y)
        states, weight, pooled = keep.pop()
        n = self.hidden
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["o"], g["c"] = pooled.T @ error, error.sum(keepdims=True)
        back = np.outer(error, self.p["o"])
        score = weight * (np.einsum("tbh,bh->tb", states, back) - (pooled * back).sum(1))
        g["a"] = np.einsum("tb,tbh->h", score, states)
        into = weight[:, :, None] * back + score[:, :, None] * self.p["a"]
        carry = {d: np.zeros((x.shape[1], n), np.float32) for d in (0, 1)}
        for d, t, last, gates, new, r in reversed(keep):
            dh = carry[d] + into[t, :, d * n : (d + 1) * n]
            z, reset = gates[:, :n], gates[:, n:]
            dn = dh * (1 - z) * (1 - new**2)
            dg = np.concatenate([dh * (last - new), dn * r], 1) * gates * (1 - gates)
            inward, recurrent = np.concatenate([dg, dn], 1), np.concatenate([dg, dn * reset], 1)
            g[f"W{d}"] += x[t].T @ inward
            g[f"b{d}"] += inward.sum(0)
            g[f"U{d}"] += last.T @ recurrent
            carry[d] = dh * z + recurrent @ self.p[f"U{d}"].T
        return g

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        rng, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(a) for k, a in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
                step += 1
                for k, d in self.gradient(x[:, part], y[part]).items():
                    m[k] += 0.1 * (d - m[k])
                    v[k] += 0.001 * (d * d - v[k])
                    self.p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)


class ToxicityModel:
    """Evidence tables learned from one half of a labelled sample and a network trained on the other half."""

    def __init__(self, sample: list[str], toxic: np.ndarray):
        column, odd = pa.array(sample, pa.string()), np.arange(len(toxic)) % 2 == 1
        self.words, self.runs = evidence(column.filter(pa.array(~odd)), toxic[~odd])
        self.network, self.known = Network(), len(np.unique(toxic)) == 2
        if self.known:
            x, first = self.inputs(Words(column.filter(pa.array(odd))))
            # A toxic text need not be toxic everywhere: each text is taught by its most suspicious windows.
            worst = x[:, :, :2].sum(2).max(0)
            end, chosen, y = np.append(first[1:], x.shape[1]), [], []
            for a, b, label in zip(first, end, toxic[odd]):
                order = a + np.argsort(-worst[a:b])[: 1 if label else 3]
                chosen += order.tolist()
                y += [label] * len(order)
            self.network.train(x[:, chosen], np.array(y, np.float32))

    def inputs(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Network inputs of all windows, by place, and the first window of each text."""
        value = np.zeros((len(w.slot) + 1, 4), np.float32)  # the last row stands for places past the end
        if len(w.slot):
            run, size = self.runs[w.run], np.diff(np.append(w.run_at, len(w.run)))
            value[:-1] = np.stack([self.words[w.slot], np.maximum.reduceat(run, w.run_at), np.add.reduceat(run, w.run_at) / size, np.ones(len(size))], 1)
        code, first = w.windows()
        return value[code.T], first

    def score(self, column: pa.Array, most: int = 4096) -> np.ndarray:
        """Chance that each text is toxic."""
        if not self.known:
            return np.zeros(len(column))
        x, first = self.inputs(Words(column))
        logits = np.concatenate([self.network.forward(x[:, a : a + most]) for a in range(0, x.shape[1], most)])
        return _sigmoid(np.maximum.reduceat(logits, first)).astype(np.float64)


def held_out(column: str, parts: int, rest: int):
    """Whether crc32 of the id as text leaves ``rest``; rows without an id are never learned from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == rest, F.lit(True))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.5) for every row; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches, most=2 << 20):
            s = model.score(part.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(s), "predicted": pa.array((s >= 0.5).astype(np.int32))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def score_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is left out of the fit to measure it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id", 5, 0))
    model = ToxicityModel(*labelled_sample(docs, labels, "toxic"))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")
