"""Trainer, ranking and median checks on small data built in the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest


def test_one_sgd_step_uses_the_new_user_factor():
    from offerlens.operators.factorize import _sgd_epoch

    p = np.array([[1.0]])
    q = np.array([[2.0]])
    _sgd_epoch(np.array([0]), np.array([0]), np.array([5.0]), p, q, 0.1)
    assert p[0, 0] == pytest.approx(2.2)
    assert q[0, 0] == pytest.approx(3.32)


def _plain_sequential_pass(users, offers, y, p, q, rate):
    for u, o, v in zip(users, offers, y):
        g = 2.0 * rate * (v - p[u] @ q[o])
        p[u] = p[u] + g * q[o]
        q[o] = q[o] + g * p[u]


@pytest.mark.parametrize("n_cells,n_users,n_offers", [(1, 1, 1), (7, 1, 7), (300, 40, 5), (2000, 900, 24)])
def test_level_schedule_equals_the_plain_sequential_pass(n_cells, n_users, n_offers):
    from offerlens.operators.factorize import _sgd_epoch, sgd_schedule

    rng = np.random.default_rng(n_cells)
    pairs = sorted({(int(rng.integers(n_users)), int(rng.integers(n_offers))) for _ in range(n_cells)})
    users = np.array([u for u, _ in pairs])
    offers = np.array([o for _, o in pairs])
    y = rng.normal(size=len(pairs)) * 3
    p0, q0 = rng.random((n_users, 4)), rng.random((n_offers, 4))
    p1, q1, p2, q2 = p0.copy(), q0.copy(), p0.copy(), q0.copy()
    schedule = sgd_schedule(users, offers, y, n_offers)
    assert sum(len(level[0]) for level in schedule) == len(pairs)
    for level_users, level_offers, _ in schedule:
        assert len(set(level_users.tolist())) == len(level_users)
        assert len(set(level_offers.tolist())) == len(level_offers)
    for _ in range(3):
        _plain_sequential_pass(users, offers, y, p1, q1, 0.002)
        _sgd_epoch(users, offers, y, p2, q2, 0.002, schedule)
    assert np.isfinite(p1).all() and np.isfinite(q1).all()
    np.testing.assert_allclose(p2, p1, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(q2, q1, rtol=1e-12, atol=1e-12)


def _rank_two_cells(spark, n_users=60, n_offers=6, density=0.5, seed=1):
    rnd = random.Random(seed)
    diff = {f"o{j}": float(rnd.randint(0, 20)) for j in range(n_offers)}
    spend = {f"u{i:03d}": rnd.uniform(0, 20) for i in range(n_users)}
    rows = [(u, o, diff[o] - a) for u, a in spend.items() for o in diff if rnd.random() < density]
    return spark.createDataFrame(rows, "user_id string, offer_id string, yield double"), diff, spend


def test_sgd_loss_falls_and_is_reproducible(spark):
    from offerlens.operators.factorize import Config, train

    cells, _, _ = _rank_two_cells(spark)
    cfg = {0: Config(k=4, rate=0.002)}
    a = train(cells, cfg, 30)
    b = train(cells.repartition(7), cfg, 30)
    assert a.history[0][-1] < a.history[0][0]
    pa = {r["user_id"]: r["factors"] for r in a.user_factors(0).collect()}
    pb = {r["user_id"]: r["factors"] for r in b.user_factors(0).collect()}
    assert pa.keys() == pb.keys()
    for u in pa:
        assert np.allclose(pa[u], pb[u], rtol=1e-6, atol=1e-9)


def test_multi_block_sgd_also_learns(spark):
    from offerlens.operators.factorize import Config, train

    cells, _, _ = _rank_two_cells(spark)
    res = train(cells, {0: Config(k=4, rate=0.002)}, 20, n_blocks=4)
    assert res.n_blocks == 4
    assert res.history[0][-1] < res.history[0][0]


def test_many_cells_at_default_settings_stay_finite_and_fit(spark):
    """More than 200,000 cells in many blocks, one offer with a third of them."""
    from pyspark.sql import functions as F

    from offerlens.operators.factorize import Config, train

    users = spark.range(70_000).select(F.format_string("u%d", "id").alias("user_id"), (F.rand(1) * 12).alias("a"))
    offers = F.array(F.lit(0), F.pmod(F.xxhash64("user_id"), F.lit(9)) + 1, F.pmod(F.xxhash64("user_id"), F.lit(10)) + 10)
    cells = users.select("user_id", "a", F.explode(offers).alias("o")).select(
        "user_id", F.format_string("o%02d", "o").alias("offer_id"), (F.col("o") - F.col("a")).alias("yield")
    )
    res = train(cells, {0: Config()}, 100)
    n, spread = cells.select(F.count("*"), F.stddev_pop("yield")).first()
    assert n >= 200_000 and res.n_blocks >= 40 and res.diverged_at[0] is None
    assert math.sqrt(res.history[0][-1] / n) <= 0.25 * spread


class _Stop(Exception):
    pass


def test_training_resumes_from_the_last_save_after_a_stop(spark, scratch_dir):
    import uuid

    from offerlens.operators.factorize import Config, train

    cells, _, _ = _rank_two_cells(spark)
    cfg = {0: Config(k=4, rate=0.002)}
    whole = train(cells, cfg, 30)
    state_dir = f"{scratch_dir}/resume-{uuid.uuid4().hex}"

    def crash(result, epoch):
        raise _Stop(epoch)

    with pytest.raises(_Stop):
        train(cells, cfg, 30, state_dir=state_dir, stop_at=[20], on_epoch=crash)
    resumed = train(cells, cfg, 30, state_dir=state_dir)
    np.testing.assert_allclose(resumed.offer_factors[0], whole.offer_factors[0], rtol=1e-9)
    np.testing.assert_allclose(resumed.history[0], whole.history[0], rtol=1e-9)
    pw = {r["user_id"]: r["factors"] for r in whole.user_factors(0).collect()}
    pr = {r["user_id"]: r["factors"] for r in resumed.user_factors(0).collect()}
    assert pw.keys() == pr.keys()
    for u in pw:
        np.testing.assert_allclose(pr[u], pw[u], rtol=1e-9)


def test_als_fits_rank_two_data(spark):
    from offerlens.operators.factorize import Config, train

    cells, _, _ = _rank_two_cells(spark)
    res = train(cells, {0: Config(k=6, solver="als", reg=0.01)}, 15)
    n = cells.count()
    ys = np.array([r["yield"] for r in cells.collect()])
    rmse = math.sqrt(res.history[0][-1] / n)
    assert rmse <= 0.25 * ys.std()
    multi = train(cells, {0: Config(k=6, solver="als", reg=0.01)}, 15, n_blocks=3)
    assert math.sqrt(multi.history[0][-1] / n) <= 0.25 * ys.std()


def test_divergence_is_flagged(spark):
    from offerlens.operators.factorize import Config, train

    cells, _, _ = _rank_two_cells(spark)
    res = train(cells, {0: Config(k=10, rate=5.0)}, 5)
    assert res.diverged_at[0] is not None


def test_exact_median_matches_numpy(spark):
    from offerlens.operators.ranking import exact_median

    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(501)] + [("cold", float(v)) for v in (1, 2, 3, 10)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["median"], r["n"]) for r in exact_median(df, ["g"], "v").collect()}
    assert got["cold"] == (2.5, 4)
    assert got["hot"][0] == float(np.median([v for g, v in rows if g == "hot"]))


def test_median_of_mostly_equal_values(spark):
    from offerlens.operators.ranking import exact_median

    values = [0.0] * 900 + [float(v) for v in range(1, 101)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    assert [tuple(r) for r in exact_median(df, [], "v").collect()] == [(0.0, 1000)]
    halves = spark.createDataFrame([(v,) for v in [1.0] * 50 + [4.0] * 50], "v double")
    assert exact_median(halves, [], "v").first()["median"] == 2.5
    assert exact_median(df.where("v is null"), [], "v").collect() == []


def test_starting_factors_are_hashed_row_by_row():
    import hashlib

    from offerlens.operators.factorize import hashed_matrix

    keys = ["abc", "", "ü", None]
    want = [[int(hashlib.md5(f"7:offer:{key}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in range(12)] for key in keys]
    assert hashed_matrix(7, "offer", keys, 12).tolist() == want
    assert hashed_matrix(7, "offer", [], 12).shape == (0, 12)


def _blocks(n_blocks, k, n_offers, configs=(0,)):
    """Made-up blocks of 30 users with one to ``n_offers`` cells each."""
    import pandas as pd

    rng, rows = np.random.default_rng(3), []
    for block in range(n_blocks):
        pairs = sorted({(int(rng.integers(30)), int(rng.integers(n_offers))) for _ in range(90)} | {(u, 0) for u in range(30)})
        users, offers = (np.array(part, dtype=np.int32) for part in zip(*pairs))
        row = {"block": block, "user_ids": [f"{block}-{u}" for u in range(30)], "cell_user": users, "cell_offer": offers}
        row |= {"cell_yield": rng.normal(size=len(pairs)), "user_factors": None, "diverged": False}
        rows += [{"config": c} | row for c in configs]
    return pd.DataFrame(rows)


@pytest.mark.parametrize("solver", ["sgd", "als"])
def test_blocks_trained_together_equal_blocks_trained_alone_and_are_summed_once(solver):
    from offerlens.operators.factorize import Config, _round_function, hashed_matrix

    configs = {c: Config(k=4, rate=rate, solver=solver) for c, rate in enumerate((0.001, 0.01))}
    q = {c: hashed_matrix(0, "offer", [f"o{i}" for i in range(6)], 4) for c in configs}
    run, blocks = _round_function(q, configs, 3 if solver == "sgd" else 1), _blocks(5, 4, 6, configs)
    (together,) = run(iter([blocks]))
    alone = [next(run(iter([blocks.iloc[[i]]]))).iloc[0] for i in range(len(blocks))]
    together = together.set_index(["config", "block"])
    for row in alone:
        np.testing.assert_allclose(together.loc[(row["config"], row["block"]), "user_factors"], row["user_factors"], rtol=1e-9)
        np.testing.assert_allclose(together.loc[(row["config"], row["block"]), "sse_local"], row["sse_local"], rtol=1e-9)
    for name in ["offer_delta"] if solver == "sgd" else ["offer_ata", "offer_atb"]:
        for c in configs:
            sums = together.loc[c, name].dropna()
            assert len(sums) == 1
            np.testing.assert_allclose(sums.iloc[0], sum(row[name] for row in alone if row["config"] == c), rtol=1e-9, atol=1e-12)


def test_user_factors_are_the_ridge_solution_for_few_and_many_cells():
    from offerlens.operators.factorize import solve_users

    rng = np.random.default_rng(5)
    q, counts = rng.normal(size=(9, 4)), [0, 1, 3, 4, 9, 1]
    users = np.repeat(np.arange(6), counts)
    offers, y, p = np.concatenate([np.arange(n) for n in counts]), rng.normal(size=sum(counts)), np.ones((6, 4))
    solve_users(users, offers, y, p, q, 0.01)
    for u in range(6):
        own = q[offers[users == u]]
        np.testing.assert_allclose(p[u], np.linalg.solve(own.T @ own + 0.01 * np.eye(4), own.T @ y[users == u]), rtol=1e-8, atol=1e-12)


def test_blocks_keep_all_cores_busy(spark):
    """One block more than the cores can train in one go is dealt over two full turns."""
    from offerlens.operators.factorize import BLOCKS_PER_TASK, Config, _deal

    cores = spark.sparkContext.defaultParallelism
    n_blocks = cores * BLOCKS_PER_TASK + 1
    state = spark.range(n_blocks).selectExpr("0 as config", "cast(id as int) as block")
    sizes = [len(part) for part in _deal(state, {0: Config()}, n_blocks).rdd.glom().collect()]
    assert len(sizes) == 2 * cores and sum(sizes) == n_blocks and max(sizes) <= BLOCKS_PER_TASK


def test_scores_rank_offers_best_first_and_ties_by_id(spark):
    from offerlens.operators.scoring import factor_scores

    users = spark.createDataFrame([("u", [1.0, 2.0]), ("v", [-1.0, 0.0])], "user_id string, factors array<double>")
    offers = spark.createDataFrame([("c", [1.0, 1.0]), ("a", [3.0, 0.0]), ("b", [0.0, 2.0])], "offer_id string, factors array<double>")
    got = {row["user_id"]: [tuple(s) for s in row["scores"]] for row in factor_scores(users, offers).collect()}
    assert got == {"u": [("b", 4.0), ("a", 3.0), ("c", 3.0)], "v": [("b", 0.0), ("c", -1.0), ("a", -3.0)]}
