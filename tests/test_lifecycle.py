"""Models in use: new customers, judged recommendations, moved factors and chosen settings."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pytest

from conftest import data_root
from offerlens.operators import updates
from offerlens.operators.factorize import Config, saved_epoch
from offerlens.plans import model
from offerlens.plans.context import Snapshot, Tables

FACTORS = "{} string, factors array<double>"
CELLS = "user_id string, offer_id string, yield double"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def rows_by(table, *keys):
    return {tuple(row[k] for k in keys): row for row in table.collect()}


def test_fold_in_solves_each_customer_alone(spark):
    r = np.random.default_rng(1)
    q, known = r.normal(size=(5, 3)), r.normal(size=(8, 3))
    offers = spark.createDataFrame([(f"o{i}", v.tolist()) for i, v in enumerate(q)], FACTORS.format("offer_id"))
    users = spark.createDataFrame([(f"old{i}", v.tolist()) for i, v in enumerate(known)], FACTORS.format("user_id"))
    cells = [("a", "o0", 3.0), ("b", "o1", -2.0), ("b", "o4", 5.0), ("b", "o2", None), ("c", "unknown", 1.0)] + [("d", f"o{i}", float(i)) for i in range(5)]
    got = rows_by(updates.fold_in(spark.createDataFrame(cells, CELLS).repartition(5), users, offers, reg=0.1), "user_id")
    assert set(got) == {("a",), ("b",), ("d",)}
    middle = known.mean(0)
    for (user,), row in got.items():
        own = [(int(o[1]), y) for u, o, y in cells if u == user and y is not None]
        a, y = q[[o for o, _ in own]], np.array([y for _, y in own])
        want = middle + np.linalg.solve(a.T @ a + 0.1 * np.eye(3), a.T @ (y - a @ middle))
        np.testing.assert_allclose(row["factors"], want, rtol=1e-9)
    alone = updates.fold_in(spark.createDataFrame(cells[1:3], CELLS), users, offers, reg=0.1).first()
    np.testing.assert_allclose(alone["factors"], got[("b",)]["factors"], rtol=1e-12)


def test_a_turned_copy_has_not_moved(spark):
    r = np.random.default_rng(2)
    q = r.normal(size=(9, 4))
    turn = np.linalg.qr(r.normal(size=(4, 4)))[0] * [1, 1, 1, -1]

    def table(values, names):
        return spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, values)], FACTORS.format("offer_id"))

    names = [f"o{i}" for i in range(9)]
    turned = rows_by(updates.factor_shift(table(q, names), table(q @ turn, names)), "offer_id")
    assert len(turned) == 9 and max(row["relative_shift"] for row in turned.values()) < 1e-6
    moved = q @ turn
    moved[3] *= 2
    got = rows_by(updates.factor_shift(table(q, names), table(moved[1:], [*names[1:8], "new"])), "offer_id")
    assert {n for (n,), row in got.items() if row["shift"] is None} == {"o0", "o8", "new"}
    shifts = {n: row["shift"] for (n,), row in got.items() if row["shift"] is not None}
    assert max(shifts, key=shifts.get) == "o3"


def test_sgd_saves_and_resumes_every_epoch(spark, scratch_dir, folder, monkeypatch):
    from offerlens.operators import factorize

    settings = {"k": 3, "rate": 0.001, "epochs": 6}
    whole = model.factorize_sgd(spark, folder, **settings).orderBy("epoch").collect()
    run_dir, write, saves = f"{scratch_dir}/{uuid.uuid4().hex}", factorize.storage.write_text, []

    def stop_after_four(*args):
        if len(saves) == 4:
            raise InterruptedError
        saves.append(args)
        write(*args)

    monkeypatch.setattr(factorize.storage, "write_text", stop_after_four)
    with pytest.raises(InterruptedError):
        model.factorize_sgd(spark, folder, run_dir=run_dir, **settings)
    monkeypatch.setattr(factorize.storage, "write_text", lambda *args: (saves.append(args), write(*args)))
    losses = model.factorize_sgd(spark, folder, run_dir=run_dir, **settings).orderBy("epoch").collect()
    assert len(saves) == 6
    np.testing.assert_allclose([row["sse"] for row in losses], [row["sse"] for row in whole], rtol=1e-9)
    cells = [(row["user_id"], row["offer_id"], row["yield"]) for row in spark.read.parquet(f"{run_dir}/yield_matrix").collect()]
    for epoch in range(1, 7):
        _, saved = saved_epoch(spark, f"{run_dir}/training", {0: Config(k=3)}, epoch)
        p = {row["user_id"]: np.array(row["factors"]) for row in saved.user_factors().collect()}
        q = dict(zip(saved.offer_ids, saved.offer_factors[0]))
        assert losses[epoch]["sse"] == pytest.approx(sum((y - p[u] @ q[o]) ** 2 for u, o, y in cells), rel=1e-9)


def test_a_snapshot_reads_its_own_events(spark, folder):
    t = Tables(spark, folder)
    none = Snapshot(t, t.events.where("false"))
    assert none.cells.count() == 0 and none.spend.agg({"average_transaction": "max"}).first()[0] == 0


RANKS = "user_id string, offer_id string, rank int"


def test_changes_turn_earlier_recommendations_into_later_ones(spark):
    before = spark.createDataFrame([("u", "a", 1), ("u", "b", 2), ("v", "a", 1), ("w", "c", 1)], RANKS)
    after = spark.createDataFrame([("u", "b", 1), ("u", "a", 2), ("v", "a", 1), ("v", "b", 2)], RANKS)
    changes = updates.rank_changes(before, after)
    assert {tuple(row) for row in changes.collect()} == {
        ("u", "a", "moved", 1, 2), ("u", "b", "moved", 2, 1), ("v", "b", "added", None, 2), ("w", "c", "withdrawn", 1, None)
    }
    updated = updates.apply_changes(before, changes)
    for result in (updated, updates.apply_changes(updated, changes)):
        assert {tuple(row) for row in result.collect()} == {tuple(row) for row in after.collect()}
    assert updates.rank_changes(after, after).count() == 0
