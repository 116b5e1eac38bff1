"""The split of the event log and the error figures of a holdout, worked by hand or by plain Python."""

from __future__ import annotations

import random

import pytest
from offerlens.operators.events import prepare_events


def test_event_names_are_filtered_at_the_scan(spark, tmp_path):
    row = (1, "u", "transaction", '{"amount": 2.5}', 3)
    log = spark.createDataFrame([row, row, (2, "u", "offer viewed", '{"offer id": "a"}', 4)], "seq long, person string, event string, value string, time long")
    log.selectExpr("*", "timestamp'2020-01-01' as ingested_at").write.parquet(str(tmp_path / "log"))
    events = prepare_events(spark.read.parquet(str(tmp_path / "log")), "transaction")
    assert [(r["seq"], r["amount"]) for r in events.collect()] == [(1, 2.5)]
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,transaction)]" in plan
