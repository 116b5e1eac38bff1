"""Saved models: nothing is published after a divergence, and a saved model answers without training."""

from __future__ import annotations

import os
import uuid

import pytest

from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_a_diverged_model_is_not_published(spark, scratch_dir, folder):
    from offerlens.plans.context import Tables
    from offerlens.plans.model import fit, load_model

    run_dir = f"{scratch_dir}/{uuid.uuid4().hex}"
    with pytest.raises(ValueError, match="diverged"):
        fit(Tables(spark, folder), rate=5.0, epochs=5, run_dir=run_dir, write_clean_tables=False)
    with pytest.raises(ValueError, match="no finished model"):
        load_model(spark, run_dir)


def test_a_saved_model_answers_alike_and_trains_nothing(spark, scratch_dir, folder, monkeypatch):
    from offerlens.plans import model
    from offerlens.plans.context import Tables

    tables = Tables(spark, folder)
    run_dir = f"{scratch_dir}/{uuid.uuid4().hex}"
    first = model.fit(tables, epochs=20, run_dir=run_dir, write_clean_tables=False).recommend(tables.requests)
    want = sorted(map(tuple, first.collect()))
    monkeypatch.setattr(model, "train", None)
    assert sorted(map(tuple, model.load_model(spark, run_dir).recommend(tables.requests).collect())) == want and want
    again = model.recommend_offers(spark, folder, model_dir=run_dir)
    assert sorted(map(tuple, again.collect())) == want
    for r in want:
        assert r[3] >= 1 and r[6] > 0


def test_days_do_not_follow_the_session_time_zone(spark, folder):
    from offerlens.plans import model, reports

    def rows():
        return [sorted(map(str, job(spark, folder).collect())) for job in (model.request_daily_summary, reports.late_arrivals)]

    here = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_stopped_write_is_done_again(spark, scratch_dir):
    from offerlens.sources.storage import write_once

    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    broken = spark.range(4).selectExpr("id", "if(id = 3, raise_error('stopped'), 'x') as v")
    with pytest.raises(Exception, match="stopped"):
        write_once(broken, path).collect()
    assert write_once(spark.range(4), path).count() == 4
    assert write_once(spark.range(9), path).count() == 4


def test_segments_count_every_customer_once(spark, scratch_dir, folder):
    from offerlens.plans import model
    from offerlens.plans.context import Tables

    tables = Tables(spark, folder)
    run_dir = model.fit(tables, epochs=20, write_clean_tables=False).run_dir
    rows = model.recommend_by_segment(spark, folder, model_dir=run_dir).collect()
    everyone = model.recommend_all_customers(spark, folder, model_dir=run_dir).count()
    offers = {r["offer_id"] for r in rows}
    assert sum(r["n_personal"] for r in rows) == everyone
    for o in offers:
        own = [r for r in rows if r["offer_id"] == o]
        assert sum(r["n_customers"] for r in own) == tables.profiles.count()
        cold = [r["n_cold_start"] for r in own]
        assert not any(cold) or cold == [r["n_customers"] - r["n_modelled"] for r in own]
