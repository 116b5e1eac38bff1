"""Streaming jobs end in the same state as their batch counterparts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same(a, b):
    a, b = _rounded(a), _rounded(b.select(*a.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_yields_equal_batch(spark, small):
    from offerlens.plans import model
    from offerlens.streaming import jobs

    _same(jobs.stream_yield_matrix(spark, small), model.yield_matrix(spark, small))


def test_stream_routing_equals_batch(spark, small):
    from offerlens.plans import model
    from offerlens.streaming import jobs

    _same(jobs.stream_route_requests(spark, small), model.route_users(spark, small))


def test_stream_restart_adds_nothing(spark, small, scratch_dir):
    from offerlens.streaming import jobs

    folder = os.path.join(scratch_dir, "restart")
    first = jobs.stream_ingest_transcript(spark, small, checkpoint_dir=folder).count()
    again = jobs.stream_ingest_transcript(spark, small, checkpoint_dir=folder).count()
    assert first == again


def test_daily_offer_activity_equals_a_batch_count(spark, tmp_path):
    """The sample log in three deliveries, the last of which repeats a part of the first."""
    from offerlens.operators.events import prepare_events
    from offerlens.sources import tables
    from offerlens.streaming import jobs

    log = tables.read_transcript(spark, os.path.join(data_root(), "sf0.001"))
    for part in ("seq % 2 = 0", "seq % 2 = 1", "seq % 10 = 0"):
        log.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "offer_transcript.parquet"))
    want = (
        prepare_events(log, "offer received", "offer viewed", "offer completed")
        .where("key = 'offer_id' and first_value is not null")
        .groupBy(F.expr("date_add(date'2026-01-05', cast(time div 24 as int))").alias("day"), F.col("first_value").alias("offer_id"))
        .agg(*[F.count_if(F.col("event") == f"offer {kind}").alias(f"n_{kind}") for kind in ("received", "viewed", "completed")], F.count_distinct("person").alias("n_customers"))
    )
    _same(jobs.stream_offer_activity(spark, str(tmp_path)), want)


def _deliver(log, folder, *parts):
    """The parts of a log as files of one table, written one after the other."""
    for part in parts:
        log.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/offer_transcript.parquet")


def test_yields_follow_later_receipts_and_spending(spark, small, tmp_path):
    """Completions come first, then transactions, then the receipts that make them count."""
    import shutil

    from offerlens.plans import model
    from offerlens.sources import tables
    from offerlens.streaming import jobs

    for name in ("member_profiles", "offer_portfolio"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), tmp_path)
    first, second = "event = 'offer completed'", "event = 'transaction'"
    _deliver(tables.read_transcript(spark, small), tmp_path, first, second, f"not coalesce({first} or {second}, false)")
    _same(jobs.stream_yield_matrix(spark, str(tmp_path)), model.yield_matrix(spark, small))


@pytest.mark.parametrize("job", ["stream_yield_matrix", "stream_hourly_event_counts", "stream_offer_activity"])
def test_batches_add_up_without_a_state_store(spark, small, tmp_path, job):
    """Three deliveries, each read by a restarted query; the last one repeats events of the others."""
    import shutil

    from offerlens.sources import tables
    from offerlens.streaming import jobs

    for name in ("member_profiles", "offer_portfolio"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), tmp_path)
    run, stream = str(tmp_path / "run"), getattr(jobs, job)
    for part in ("seq % 3 = 0", "seq % 3 = 1", "seq % 3 = 2 or seq % 5 = 0"):
        _deliver(tables.read_transcript(spark, small), tmp_path, part)
        got = stream(spark, str(tmp_path), checkpoint_dir=run)
    _same(got, stream(spark, small))
    assert not os.path.exists(f"{run}/checkpoint/state")


def test_hours_are_published_when_their_limit_passes(spark, tmp_path):
    """A made-up log: hour 0 is published by the first arrival after hour 73, and again by a late event."""
    from offerlens.streaming import jobs

    rows = [(1, 0, 0), (2, 0, 73), (3, 1, 73), (4, 80, 80), (4, 80, 80), (6, 0, 90), (7, 90, 90)]
    log = spark.createDataFrame(rows, "seq long, time long, arrived int").selectExpr(
        "seq", "'u' as person", "'offer viewed' as event", "'{}' as value", "time",
        "timestamp'2026-01-05 00:00:00Z' + make_interval(0, 0, 0, 0, arrived) as ingested_at", "seq div 2 as part",
    )
    table = str(tmp_path / "offer_transcript.parquet")
    run, seen = str(tmp_path / "run"), []
    for part in range(4):
        log.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(table)
        got = jobs.stream_hourly_event_counts(spark, str(tmp_path), checkpoint_dir=run)
        hour = F.expr("timestampdiff(HOUR, timestamp'2026-01-05 00:00:00Z', window_start)")
        published = spark.read.parquet(f"{run}/hours").select(hour, "n_events", "n_late").collect()
        seen.append(sorted(tuple(row) for row in published))
    assert seen == [[], [], [(0, 2, 0), (1, 1, 0)], [(0, 2, 0), (0, 2, 1), (1, 1, 0)]]
    assert sorted(tuple(row) for row in got.select(hour, "n_events", "n_late").collect()) == [(0, 2, 1), (1, 1, 0), (80, 1, 0), (90, 1, 0)]


def test_reminders_are_issued_while_events_arrive(spark, small, tmp_path):
    """The log in four deliveries, each read by a restarted query: early reminders do not wait for the end."""
    import shutil

    from offerlens.sources import tables
    from offerlens.streaming import reminders

    shutil.copy(os.path.join(small, "offer_portfolio.parquet"), tmp_path)
    shutil.copy(os.path.join(small, "member_profiles.parquet"), tmp_path)
    log, run, counts = tables.read_transcript(spark, small), str(tmp_path / "run"), []
    for week in range(4):
        arrived = F.floor(F.expr("timestampdiff(DAY, timestamp'2026-01-05 00:00:00Z', ingested_at)") / 8)
        log.where(F.least(arrived, F.lit(3)) == week).coalesce(1).write.mode("append").parquet(str(tmp_path / "offer_transcript.parquet"))
        got = reminders.stream_expiry_reminders(spark, str(tmp_path), checkpoint_dir=run)
        counts.append(got.count())
    assert 0 < counts[0] < counts[1] < counts[2] < counts[3]
    _same(got, reminders.stream_expiry_reminders(spark, small))


def test_state_stores_have_room_for_whole_write_buffers(spark, small, scratch_dir):
    """Two steps with 200 stores each on three executors: their write buffers fit in half of the memory, as RocksDB needs."""
    from offerlens.streaming import jobs

    names = ("maxMemoryUsageMB", "writeBufferSizeMB", "trackTotalNumberOfRows")
    seen = []

    def look(batch, batch_id):
        batch.count()
        seen.append([batch.sparkSession.conf.get(f"spark.sql.streaming.stateStore.rocksdb.{name}", None) for name in names])

    events = jobs.deduped_events(spark, small)
    jobs._run(spark, events.writeStream.option("checkpointLocation", os.path.join(scratch_dir, "room")).foreachBatch(look))
    memory, buffer, counted = seen[0]
    assert 2 * 200 / 3 * int(buffer) <= int(memory) / 2 and counted == "false"


class _Memory:
    """State of one group, kept in memory."""

    exists, get, timer = False, None, None

    def __init__(self, now_hour):
        self.now_hour = now_hour

    def getCurrentWatermarkMs(self):
        return self.now_hour * 3_600_000

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, moment):
        self.timer = moment


def test_customers_of_one_group_get_their_own_reminders():
    """Made-up receipts of two customers: one completes in time, and what is no longer needed is forgotten."""
    import pandas as pd

    from offerlens.streaming.reminders import remind

    hour = 3_600_000_000
    rows = [(1, "a", "offer received", 0), (2, "b", "offer received", 0), (3, "a", "offer completed", 5), (4, "b", "offer received", 30)]
    batch = pd.DataFrame(rows, columns=["seq", "user_id", "event", "time"])
    batch = batch.assign(offer_id="x", closes=batch["time"] + 48.0, arrived=batch["time"] * hour, due=(batch["time"] + 24) * hour)
    state = _Memory(0)
    assert len(next(remind((7,), iter([batch]), state))) == 0 and state.timer == 24 * 3_600_000 - 1
    state.now_hour = 30
    issued = next(remind((7,), iter([]), state))
    assert issued[["seq", "user_id"]].values.tolist() == [[2, "b"]] and issued["due_at"].tolist() == [pd.Timestamp("1970-01-02")]
    waiting, completed = state.get
    assert [row[0] for row in waiting] == [4] and completed == []
