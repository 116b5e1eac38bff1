"""Scoring model users against model offers and ranking the result.

Model offers are bounded by the catalogue, so their ids, difficulties and
factors are collected once (behind a size check) and attached to every user
row as a literal array.  Scoring, sorting and filtering then happen inside
each user's row with higher-order array functions: no join, no cross
product operator and no shuffle, and a user's ranking never leaves its task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.hashing import dot, hashed_factors
from offerlens.operators.yields import MAX_CATALOGUE


def collect_offers(offers: DataFrame, columns: list[str]) -> list[dict]:
    """Collect a catalogue-sized table of offers, refusing anything larger."""
    rows = offers.select(*columns).limit(MAX_CATALOGUE + 1).collect()
    if len(rows) > MAX_CATALOGUE:
        raise ValueError(f"more than {MAX_CATALOGUE} model offers; refusing to collect them")
    return [r.asDict() for r in sorted(rows, key=lambda r: r["offer_id"])]


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def offers_literal(rows: list[dict], schema: T.StructType) -> Column:
    """A literal ``array<struct>`` of offer rows."""
    if not rows:
        return F.array().cast(T.ArrayType(schema))
    return F.array(
        *[F.struct(*[_literal(r[f.name], f.dataType).alias(f.name) for f in schema.fields]) for r in rows]
    )


def by_score_desc(left: Column, right: Column) -> Column:
    """Comparator: higher score first, ties by ``offer_id`` ascending."""
    return (
        F.when(left["score"] > right["score"], F.lit(-1))
        .when(left["score"] < right["score"], F.lit(1))
        .when(left["offer_id"] < right["offer_id"], F.lit(-1))
        .when(left["offer_id"] > right["offer_id"], F.lit(1))
        .otherwise(F.lit(0))
    )


def ranked_array(scored: Column) -> Column:
    return F.array_sort(scored, by_score_desc)


def standin_scores(users: DataFrame, offers: DataFrame) -> DataFrame:
    """Scores ``difficulty(o) - a(u)`` for each model user, as a ranked array.

    ``users`` has ``user_id``, ``average_transaction`` and ``sigma``;
    ``offers`` has ``offer_id`` and ``difficulty``.  The result keeps the user
    columns and adds ``scores``: ``array<struct<offer_id, score>>`` sorted
    best first.  Because yield is exactly ``difficulty - a``, these scores
    reproduce the observed cells with a rank-two model.
    """
    schema = T.StructType([T.StructField("offer_id", T.StringType()), T.StructField("difficulty", T.DoubleType())])
    rows = collect_offers(offers.select("offer_id", F.col("difficulty").cast("double").alias("difficulty")), ["offer_id", "difficulty"])
    lit = offers_literal(rows, schema)
    scored = F.transform(
        lit,
        lambda o: F.struct(o["offer_id"].alias("offer_id"), (o["difficulty"] - F.col("average_transaction")).alias("score")),
    )
    return users.withColumn("scores", ranked_array(scored))


def factor_scores(user_factors: DataFrame, offer_factors: DataFrame) -> DataFrame:
    """Predicted yields ``p_u . q_o`` for each user row, as a ranked array.

    ``user_factors`` has ``user_id`` and ``factors``; ``offer_factors`` has
    ``offer_id`` and ``factors`` and is bounded by the catalogue.
    """
    rows = collect_offers(offer_factors, ["offer_id", "factors"])
    ids = F.array(*[F.lit(r["offer_id"]) for r in rows]).cast("array<string>")
    scored = user_factors.withColumn("_scores", _products([r["factors"] for r in rows])("factors"))
    # Natural order of (-score, offer_id) is that of by_score_desc, without a comparator call per pair.
    order = F.array_sort(F.transform("_scores", lambda s, i: F.struct((-s).alias("loss"), F.get(ids, i).alias("offer_id"))))
    ranked = F.transform(order, lambda o: F.struct(o["offer_id"].alias("offer_id"), (-o["loss"]).alias("score")))
    return scored.withColumn("scores", ranked).drop("_scores")


def _products(offers: list[list[float]]):
    """A function of user factors: their dot product with each of ``offers``, summed in the order of the features."""
    q = np.array(offers, dtype=np.float64)

    def products(factors: pd.Series) -> pd.Series:
        total = np.zeros((len(factors), len(q)))
        if total.size:
            for p, weights in zip(np.stack(factors.to_numpy()).T, q.T):
                total += p[:, None] * weights
        return pd.Series(list(total), dtype=object)

    return F.pandas_udf(products, "array<double>")


def explode_ranked(df: DataFrame, array_col: str = "scores", keep: list[str] | None = None) -> DataFrame:
    """One row per array element with ``rank`` (from 1), ``offer_id`` and ``score``."""
    keep = keep if keep is not None else [c for c in df.columns if c != array_col]
    return df.select(*keep, F.posexplode(array_col).alias("_pos", "_s")).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_s.offer_id").alias("offer_id"),
        F.col("_s.score").alias("score"),
    )


def keep_profitable(array_col: Column, sigma: Column, z: Column) -> Column:
    """The prefix of a ranked array whose scores pass ``score > sigma * z`` (sigma > 0)."""
    return F.filter(array_col, lambda s: (sigma > 0) & (s["score"] > sigma * z))


def hashed_factor_table(ids: DataFrame, id_col: str, side: str, seed: int = 0, k: int = 4) -> DataFrame:
    """Seeded starting factors for each id: ``side``, ``id``, ``factors``."""
    return ids.select(
        F.lit(side).alias("side"), F.col(id_col).alias("id"), hashed_factors(seed, side, F.col(id_col), k).alias("factors")
    )


def init_factors(cells: DataFrame, seed: int = 0, k: int = 4) -> DataFrame:
    """Starting factors of every model user and model offer of the observed cells."""
    users = hashed_factor_table(cells.select("user_id").distinct(), "user_id", "user", seed, k)
    offers = hashed_factor_table(cells.select("offer_id").distinct(), "offer_id", "offer", seed, k)
    return users.unionByName(offers)


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and offer factor tables from a (side, id, factors) table."""
    users = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "factors")
    offers = factors.where(F.col("side") == "offer").select(F.col("id").alias("offer_id"), "factors")
    return users, offers


def score_matrix(user_factors: DataFrame, offer_factors: DataFrame) -> DataFrame:
    """Every user x offer prediction: ``user_id``, ``offer_id``, ``score``."""
    ranked = factor_scores(user_factors.select("user_id", "factors"), offer_factors)
    return explode_ranked(ranked.select("user_id", "scores"), keep=["user_id"]).select("user_id", "offer_id", "score")


def training_loss(cells: DataFrame, user_factors: DataFrame, offer_factors: DataFrame) -> DataFrame:
    """Sum of squared errors of ``p_u . q_o`` over observed cells: ``sse``, ``n_cells``, ``rmse``.

    Offer factors are catalogue-sized and are attached as a literal map, so
    the cells only meet the user factors, in one join on ``user_id``.
    """
    rows = collect_offers(offer_factors, ["offer_id", "factors"])
    qmap = F.create_map(*[x for r in rows for x in (F.lit(r["offer_id"]), _literal(r["factors"], T.ArrayType(T.DoubleType())))]) if rows else F.create_map().cast("map<string,array<double>>")
    joined = cells.select("user_id", "offer_id", "yield").join(user_factors.select("user_id", "factors"), "user_id")
    err = F.col("yield") - dot(F.col("factors"), F.element_at(qmap, F.col("offer_id")))
    agg = joined.agg(F.sum(err * err).alias("sse"), F.count(F.lit(1)).alias("n_cells"))
    return agg.select(
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "n_cells",
        F.when(F.col("n_cells") > 0, F.sqrt(F.col("sse") / F.col("n_cells"))).alias("rmse"),
    )
