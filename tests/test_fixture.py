"""End-to-end checks of the jobs on the hand-worked data set."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fixture_data import EXPECTED_YIELDS, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch_dir):
    return write_fixture(spark, os.path.join(scratch_dir, "fixture"))


def test_yield_matrix(spark, fixture_dir):
    from offerlens.plans import model

    got = {(r["user_id"], r["offer_id"]): r["yield"] for r in model.yield_matrix(spark, fixture_dir).collect()}
    assert set(got) == set(EXPECTED_YIELDS)
    for key, value in EXPECTED_YIELDS.items():
        if value is None:
            assert got[key] is None
        else:
            assert got[key] == pytest.approx(value)


def test_eligible_completions_keep_repeats_and_unreceived(spark, fixture_dir):
    from offerlens.plans import model

    seqs = sorted(r["seq"] for r in model.eligible_completions(spark, fixture_dir).collect())
    # 15 repeats 14; 16 and 18 were never received by their customer; 22 has no profile.
    assert seqs == [14, 15, 16, 17, 18, 22]


def test_recommend_exact_model(spark, fixture_dir):
    from offerlens.plans import model

    rows = model.recommend_offers_exact(spark, fixture_dir).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append((r["rank"], r["offer_id"], r["strategy"]))
    lists = {k: [o for _, o, _ in sorted(v)] for k, v in by_request.items()}
    assert lists[0] == ["oB", "oA"]
    assert lists[1] == ["oB"]
    assert 2 not in lists  # sigma 0 keeps nothing
    assert lists[3] == ["oB"]  # cold start at 0.999
    assert lists[4] == ["oB", "oA"]  # a trailing tab is another customer
    assert all(k not in lists for k in (5, 6, 7, 8))  # invalid requests
    strategies = {r["request_id"]: r["strategy"] for r in rows}
    assert strategies[0] == "personal" and strategies[3] == "cold_start" and strategies[4] == "cold_start"


def test_probability_matches_normal_cdf(spark, fixture_dir):
    from statistics import NormalDist

    from offerlens.plans import model

    for r in model.profit_probability_job(spark, fixture_dir).collect():
        if r["sigma"] > 0:
            assert r["probability"] == pytest.approx(NormalDist().cdf(r["score"] / r["sigma"]), abs=1e-7)
        else:
            assert r["probability"] is None


def test_route_users(spark, fixture_dir):
    from offerlens.plans import model

    got = {r["request_id"]: (r["strategy"], r["confidence"]) for r in model.route_users(spark, fixture_dir).collect()}
    assert got[1] == ("personal", 0.9)
    assert got[3][0] == "cold_start"
    assert [got[i][0] for i in (5, 6, 7, 8)] == ["invalid"] * 4


def test_median_sigma_and_cold_start_ranking(spark, fixture_dir):
    from offerlens.plans import model

    med = model.median_sigma(spark, fixture_dir).collect()[0]
    assert med["median_sigma"] == pytest.approx(1.0) and med["n_profiles"] == 5
    ranking = [(r["rank"], r["offer_id"], r["median_yield"]) for r in model.rank_popular(spark, fixture_dir).collect()]
    assert sorted(ranking) == [(1, "oB", 13.0), (2, "oA", 3.0)]


def test_details_of_the_best_offer(spark, fixture_dir):
    from offerlens.plans import model

    got = {r["request_id"]: tuple(r)[1:] for r in model.top_offer_details(spark, fixture_dir).collect()}
    best = ("oB", "discount", 20, 6, 9.0)
    # Difficulty 20 less a mean spend of 4 and 12, or less their median 7 for customers without a model.
    assert got == {0: ("u1", *best, 16.0), 1: ("u2", *best, 8.0), 3: ("u4", *best, 13.0), 4: ("u1\t", *best, 13.0)}


@pytest.mark.parametrize("n, end, seqs", [(3, "head", [0, 1, 2]), (7, "head", [*range(7)]), (2, "tail", [23, 24]), (99, "tail", [*range(25)]), (0, "head", [])])
def test_first_and_last_events(spark, fixture_dir, n, end, seqs):
    from offerlens.operators.events import head_tail
    from offerlens.plans.context import Tables

    rows = head_tail(Tables(spark, fixture_dir).log, n, end).collect()
    assert [(r["position"], r["seq"], r["time"]) for r in rows] == [(i + 1, s, s) for i, s in enumerate(seqs)]


def test_pivoted_yields(spark, fixture_dir):
    from offerlens.plans import model

    table = model.pivot_yield(spark, fixture_dir)
    assert table.columns == ["user_id", "oA", "oB", "oC", "oD"]
    want = {("u1", 6.0, 16.0, None, None), ("u2", None, 8.0, None, None), ("u3", 3.0, None, None, None), ("u9", None, None, None, None)}
    assert {tuple(row) for row in table.collect()} == want


def test_fit_quality_on_fixture(spark, fixture_dir):
    from offerlens.plans.context import Tables
    from offerlens.plans.model import fit

    t = Tables(spark, fixture_dir)
    m = fit(t, k=2, rate=0.01, epochs=200, write_clean_tables=False)
    preds = {(r["user_id"], r["offer_id"]): r["score"] for r in m.predictions().collect()}
    assert len(preds) == 6  # 3 model users x 2 model offers
    assert all(math.isfinite(v) for v in preds.values())
    err = [(preds[k] - v) ** 2 for k, v in EXPECTED_YIELDS.items() if v is not None]
    assert math.sqrt(sum(err) / len(err)) < 1.0
    loss = spark.read.parquet(f"{m.run_dir}/training_loss").orderBy("epoch").collect()
    assert loss[-1]["sse"] < loss[0]["sse"]
    assert F is not None
