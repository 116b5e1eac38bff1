"""Exact medians on made-up values."""

from __future__ import annotations

import random
from statistics import median

import pytest


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_medians_are_exact_and_only_values_near_the_middle_are_sorted(spark, monkeypatch, groups):
    """Groups of 1 to 20,000 values, among them one of ties and one whose values are few and far apart."""
    from offerlens.operators import ranking

    draw, written = random.Random(1), []
    sets = {"one": [3.5], "two": [1.0, 4.0], "ties": [0.0] * 999 + [7.0] * 1000, "ends": [-1e9] * 50 + [1e9] * 50}
    sets |= {"many": [draw.gauss(0, 1) for _ in range(20_000)], "odd": [draw.random() for _ in range(4_001)]}
    rows = [(g, v) for g, values in sets.items() for v in values]
    plain = ranking.cut_lineage
    monkeypatch.setattr(ranking, "cut_lineage", lambda df: written.append(plain(df)) or written[-1])
    got = {row["g"] if groups else "": (row["median"], row["n"]) for row in ranking.exact_median(spark.createDataFrame(rows, "g string, v double"), groups, "v").collect()}
    want = sets if groups else {"": [v for _, v in rows]}
    assert got == {g: (median(values), len(values)) for g, values in want.items()}
    assert written[-1].count() < 300


def test_no_values_have_no_median(spark):
    from offerlens.operators.ranking import exact_median

    assert exact_median(spark.createDataFrame([("a", None)], "g string, v double"), [], "v").collect() == []
