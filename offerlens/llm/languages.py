"""Language identification with one character model per language.

Each language has an interpolated Kneser-Ney model of letter runs, kept as
sorted hash arrays.  A text gets the language whose model needs the fewest nats
per character, and is accepted only if that is no more than texts of the
language usually need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.llm.toxicity import held_out
from offerlens.sources.storage import cut_lineage

ORDER, BITS, DISCOUNT = 4, 12, 0.75
_LETTER = np.zeros(1 << 16, np.int64)


def _letters() -> np.ndarray:
    """Number of every character without case; 0 for all that are not letters."""
    if not _LETTER.any():
        for i in range(1 << 16):
            low = chr(i).lower()
            if chr(i).isalpha():
                _LETTER[i] = max(1, (ord(low[0]) ^ ord(low[0]) >> BITS) & ((1 << BITS) - 1))
    return _LETTER


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of ``ORDER`` characters that end at each letter or word end, and where each text's runs start."""
    data, bounds = texts.buffer(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    code = np.where(points < 1 << 16, _letters()[np.minimum(points, (1 << 16) - 1)], 0)
    before = np.append(0, code[:-1])
    before[at[:-1][at[:-1] < len(code)]] = 0
    keep = (code > 0) | (before > 0)
    code, first = code[keep], np.concatenate([[0], np.cumsum(keep)])[at]
    run, place = code.copy(), np.arange(len(code)) - np.repeat(first[:-1], np.diff(first))
    for back in range(1, ORDER):
        shifted = np.append(np.zeros(back, np.int64), code[:-back])[: len(code)]
        run |= np.where(place >= back, shifted, 0) << (BITS * back)
    return run, first


def _look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


@dataclass
class LanguageModel:
    """Per order: sorted runs with their discounted share, and sorted contexts with the weight of the shorter run."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    characters: int
    usual: float = 0.0
    spread: float = 1.0

    @classmethod
    def fit(cls, run: np.ndarray, count: np.ndarray) -> LanguageModel:
        model, full, weight = cls([], [], 0), (run, count), count.astype(float)
        for order in range(ORDER, 0, -1):
            keys, at = np.unique(run, return_inverse=True)
            total = np.bincount(at, weight)
            context, of = np.unique(keys >> BITS, return_inverse=True)
            mass, kinds = np.bincount(of, total), np.bincount(of)
            model.runs.insert(0, (keys, (total - DISCOUNT) / mass[of]))
            model.contexts.insert(0, (context, DISCOUNT * kinds / mass))
            # A shorter run counts by how many different characters come before it.
            run, weight = keys & ((1 << (BITS * (order - 1))) - 1), np.ones(len(keys))
        model.characters = len(model.runs[0][0]) + 1
        cost = model.cost(full[0])
        model.usual = float(np.average(cost, weights=full[1]))
        model.spread = float(np.sqrt(np.average((cost - model.usual) ** 2, weights=full[1])))
        return model

    def cost(self, run: np.ndarray) -> np.ndarray:
        """Nats that the last character of each run needs after the others."""
        p = np.full(len(run), 1 / self.characters)
        for order in range(1, ORDER + 1):
            part = run & ((1 << (BITS * order)) - 1)
            p = _look(*self.runs[order - 1], part, 0.0) + _look(*self.contexts[order - 1], part >> BITS, 1.0) * p
        return -np.log(p)


def fit_languages(docs: DataFrame) -> dict[str, LanguageModel]:
    """Count letter runs over all given texts with a language and fit a model for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, pd.Series] = {}
        for part in texts.pieces(batches):
            run, first = letter_runs(part.column("text"))
            code, names = pd.factorize(part.column("lang").to_pandas())
            of = np.repeat(code, np.diff(first))
            for i, name in enumerate(names):
                own = pd.Series(run[of == i]).value_counts(sort=False)
                held[name] = held[name].add(own, fill_value=0) if name in held else own
        for name, own in held.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(own)), "run": pa.array(own.index.to_numpy()), "n": pa.array(own.to_numpy().astype(np.int64))})

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = cut_lineage(known.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")))
    models = {}
    for row in counts.select("lang").distinct().orderBy("lang").collect():
        # Rare runs count too: discounts and weights follow from how many different ones there are.
        own = counts.where(F.col("lang") == row["lang"]).orderBy("run").select("run", "n").toArrow()
        models[row["lang"]] = LanguageModel.fit(own["run"].to_numpy(), own["n"].to_numpy())
    return models


def identify(docs: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row.

    ``score`` is the share of the best language when languages compete with up
    to 50 characters of evidence.  Null texts and texts without letters are
    ``und`` with score 0.  ``accepted`` is false for those and for texts that
    their best language explains much worse than its own.
    """
    names, fitted = np.array([*models, "und"], object), list(models.values())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            run, first = letter_runs(part.column("text"))
            code, keys = pd.factorize(run)
            n = np.diff(first)
            cost = np.zeros((len(fitted), len(n)))
            for i, model in enumerate(fitted):
                total = np.concatenate([[0.0], np.cumsum(model.cost(keys)[code])])
                cost[i] = (total[first[1:]] - total[first[:-1]]) / np.maximum(n, 1)
            letters = part.column("letters").to_numpy(zero_copy_only=False) & bool(fitted)
            best, score, accepted = np.full(len(n), len(fitted)), np.zeros(len(n)), np.zeros(len(n), bool)
            if fitted:
                share = np.exp((cost.min(0) - cost) * np.minimum(n, 50))
                best, score = np.where(letters, cost.argmin(0), len(fitted)), np.where(letters, 1 / share.sum(0), 0)
                usual, spread = (np.array([getattr(m, k) for m in fitted])[cost.argmin(0)] for k in ("usual", "spread"))
                accepted = letters & (cost.min(0) <= usual + 0.5 + 4 * spread / np.sqrt(np.maximum(n, 1)))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score), "accepted": pa.array(accepted)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")).mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def identify_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is left out of the fit to measure it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = fit_languages(docs.where(~held_out("doc_id", 3, 1)))
    return identify(docs, models).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "accepted")
