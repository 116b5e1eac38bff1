"""Campaign plans against the best of all possible assignments."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from offerlens.operators.campaign import assign

SCHEMA = "user_id string, offer_id string, score double"


def best_total(scores: dict, limit: int) -> float:
    """The largest total, by trying every choice of every user."""
    users, offers = (sorted({key[i] for key in scores}) for i in (0, 1))
    choices = [[None] + [o for o in offers if (u, o) in scores] for u in users]
    totals = (
        sum(scores[u, o] for u, o in zip(users, pick) if o)
        for pick in product(*choices)
        if all(n <= limit for o, n in Counter(pick).items() if o)
    )
    return max(totals)


def check_laws(scores: dict, plan: list, limit: int) -> float:
    chosen = {u: o for u, o in plan}
    counts = Counter(chosen.values())
    assert len(chosen) == len(plan) and max(counts.values()) <= limit
    assert all(u in chosen or counts[o] == limit for u, o in scores)
    return sum(scores[pair] for pair in chosen.items())


@pytest.mark.parametrize("seed", range(4))
def test_small_plans_are_the_best_possible(spark, seed):
    r = np.random.default_rng(seed)
    scores = {(f"u{u}", f"o{o}"): float(r.integers(1, 12)) for u in range(8) for o in range(3) if r.random() < 0.8}
    table = spark.createDataFrame([(*pair, s) for pair, s in scores.items()], SCHEMA).repartition(3)
    plan = [tuple(row) for row in assign(table, 2, gap=0.0).collect()]
    assert check_laws(scores, plan, 2) == pytest.approx(best_total(scores, 2))


def test_equal_customers_share_the_offers(spark):
    """All customers alike: prices alone cannot tell them apart."""
    scores = {(f"u{u}", o): s for u in range(300) for o, s in (("a", 9.0), ("b", 5.0), ("c", 1.0))}
    table = spark.createDataFrame([(*pair, s) for pair, s in scores.items()], SCHEMA)
    plan = [tuple(row) for row in assign(table, 70).collect()]
    assert check_laws(scores, plan, 70) == 70 * 15


def test_no_candidates_or_no_room_give_no_plan(spark):
    assert assign(spark.createDataFrame([], SCHEMA), 5).collect() == []
    assert assign(spark.createDataFrame([("u", "o", 1.0)], SCHEMA), 0).collect() == []
