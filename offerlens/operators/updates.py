"""Comparing and extending fitted factorizations without fitting them again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.factorize import solve_users
from offerlens.operators.scoring import collect_offers


def mean_factors(user_factors: DataFrame) -> np.ndarray:
    """The average customer's factors."""
    means = user_factors.select(F.posexplode("factors").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("v"))
    return np.array([row["v"] for row in means.orderBy("i").collect()])


def fold_in(cells: DataFrame, user_factors: DataFrame, offer_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """``user_id`` and ``factors`` of the customers in ``cells``, learned from their own cells alone.

    Offer factors stay fixed.  Each customer starts as the average of
    ``user_factors`` and moves as little as its yields ask for: a ridge regression
    with weight ``reg`` on the distance from that average.  Cells of offers without
    factors are ignored.  A customer has at most one cell per catalogue offer.
    """
    rows = collect_offers(offer_factors, ["offer_id", "factors"])
    places = {row["offer_id"]: i for i, row in enumerate(rows)}
    q, middle = np.array([row["factors"] for row in rows]), mean_factors(user_factors)
    known = cells.where(F.col("offer_id").isin(list(places)) & F.col("yield").isNotNull())
    customers = known.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("offer_id", "yield"))).alias("cells"))

    def solve(batches):
        for batch in batches:
            users = np.repeat(np.arange(len(batch)), batch["cells"].map(len))
            flat = [cell for own in batch["cells"] for cell in own]
            offers = np.array([places[cell["offer_id"]] for cell in flat], np.int64)
            missing = np.array([cell["yield"] for cell in flat], np.float64) - q[offers] @ middle
            steps = np.zeros((len(batch), len(middle)))
            solve_users(users, offers, missing, steps, q, reg)
            yield pd.DataFrame({"user_id": batch["user_id"], "factors": list(middle + steps)})

    return customers.mapInPandas(solve, "user_id string, factors array<double>")


def factor_shift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far each offer's factors moved: ``offer_id``, ``shift`` and ``relative_shift``.

    Predictions do not change when all factors turn together, so two fits may differ
    by a rotation or reflection.  The one that brings the offers of both fits closest
    together is taken out first.  ``relative_shift`` is the shift as a share of the
    length before (null for an offer of length 0).  Offers in one table only have nulls.
    """
    old, new = ({row["offer_id"]: np.array(row["factors"]) for row in collect_offers(t, ["offer_id", "factors"])} for t in (before, after))
    both, rows = sorted(old.keys() & new.keys()), []
    if both:
        a, b = (np.array([t[offer] for offer in both]) for t in (old, new))
        left, _, right = np.linalg.svd(a.T @ b)
        for offer, x, y in zip(both, a @ left @ right, b):
            shift, length = float(np.linalg.norm(x - y)), float(np.linalg.norm(x))
            rows.append((offer, shift, shift / length if length > 0 else None))
    rows += [(offer, None, None) for offer in sorted(old.keys() ^ new.keys())]
    return before.sparkSession.createDataFrame(rows, "offer_id string, shift double, relative_shift double")


def rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer and offer pairs whose ``rank`` differs between two tables of recommendations, or that one of them lacks."""
    old, new = (ranks.select("user_id", "offer_id", F.col("rank").alias(name)) for ranks, name in ((before, "rank_before"), (after, "rank_after")))
    change = F.when(F.col("rank_before").isNull(), "added").when(F.col("rank_after").isNull(), "withdrawn").otherwise("moved")
    pairs = old.join(new, ["user_id", "offer_id"], "full_outer").where("not rank_before <=> rank_after")
    return pairs.select("user_id", "offer_id", change.alias("change"), "rank_before", "rank_after")


def apply_changes(published: DataFrame, changes: DataFrame) -> DataFrame:
    """``published`` ranks after :func:`rank_changes`; applying the same changes again alters nothing."""
    rank = F.when(F.col("change").isNull(), F.col("rank")).otherwise(F.col("rank_after"))
    pairs = published.select("user_id", "offer_id", "rank").join(changes, ["user_id", "offer_id"], "full_outer")
    return pairs.select("user_id", "offer_id", rank.alias("rank")).where("rank is not null")
