"""Reminders of received offers that are about to close, issued while events keep arriving."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from offerlens.operators import events as ev
from offerlens.plans.context import Tables
from offerlens.streaming.jobs import CAMPAIGN_START, append_stream, deduped_events

REMINDER_SCHEMA = "seq long, user_id string, offer_id string, due_at timestamp"
# Customers and offers are dealt over this many groups, each of which is judged as a whole.
GROUPS = 1024
# Receipts that wait for their reminder, and the first arrival of a completion per customer, offer and hour.
RECEIPTS = {"seq": "long", "user_id": "string", "offer_id": "string", "time": "long", "closes": "double", "due": "long"}
COMPLETIONS = {"user_id": "string", "offer_id": "string", "time": "long", "due": "long", "arrived": "long"}
STATE_SCHEMA = ", ".join(
    f"{name} array<struct<{', '.join(f'{c}: {kind}' for c, kind in columns.items())}>>"
    for name, columns in (("receipts", RECEIPTS), ("completed", COMPLETIONS))
)


def remind(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reminders of one group of customers and offers that have fallen due; moments are microseconds since 1970.

    The watermark is the latest arrival of earlier batches, so every completion that
    arrived before a due moment is known when that moment has passed.  A completion is
    forgotten once a receipt of its own hour would be due, since no waiting one can need it.
    """
    receipts, completed = (
        [pd.DataFrame([tuple(row) for row in part], columns=list(columns))]
        for part, columns in zip(state.get if state.exists else ([], []), (RECEIPTS, COMPLETIONS))
    )
    for batch in batches:
        done = batch["event"] == ev.COMPLETED
        receipts.append(batch.loc[~done & (batch["arrived"] < batch["due"]), list(RECEIPTS)])
        completed.append(batch.loc[done, list(COMPLETIONS)])
    receipts, completed = (pd.concat([part for part in parts if len(part)] or parts[:1]) for parts in (receipts, completed))
    completed = completed.groupby(["user_id", "offer_id", "time", "due"], as_index=False)["arrived"].min()
    now = state.getCurrentWatermarkMs() * 1000
    due, waiting = receipts[receipts["due"] <= now], receipts[receipts["due"] > now]
    met = due.merge(completed.drop(columns="due"), on=["user_id", "offer_id"], suffixes=("", "_done"))
    met = met[(met["time"] <= met["time_done"]) & (met["time_done"] <= met["closes"]) & (met["arrived"] < met["due"])]
    issued = due[~due["seq"].isin(met["seq"])]
    state.update(tuple(list(part.itertuples(index=False, name=None)) for part in (waiting, completed[completed["due"] > now])))
    if len(waiting):
        # A timer goes off once the watermark is past it, so one millisecond earlier means "at the due moment".
        state.setTimeoutTimestamp(int(waiting["due"].min()) // 1000 - 1)
    yield pd.DataFrame({c: issued[c] for c in ("seq", "user_id", "offer_id")} | {"due_at": pd.to_datetime(issued["due"].astype("int64"), unit="us")})


def stream_expiry_reminders(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None, hours_before: int = 24) -> DataFrame:
    """One reminder per receipt whose offer closes in ``hours_before`` hours and is not completed yet.

    A reminder is issued as soon as an arrival shows that it is due; completions that
    arrive later withdraw nothing.  The log must be read in the order of its arrivals.
    """
    t = Tables(spark, data_dir)
    open_hours = F.broadcast(t.catalogue.join(t.portfolio.select(F.col("id").alias("offer_id"), (F.col("duration") * 24).alias("open_hours")), "offer_id"))
    closes = F.col("time") + F.col("open_hours")
    start = F.unix_micros(F.lit(CAMPAIGN_START).cast("timestamp"))
    events = (
        deduped_events(spark, data_dir, arrival_clock=True)
        .where(F.col("event").isin(ev.RECEIVED, ev.COMPLETED) & (F.col("key") == "offer_id") & F.col("person").isNotNull())
        .withColumn("offer_id", F.col("first_value"))
        .join(open_hours, "offer_id")
        .select(
            F.col("person").alias("user_id"), "offer_id", "seq", "event", "time", "ingested_at", closes.alias("closes"),
            F.unix_micros("ingested_at").alias("arrived"),
            (start + ((closes - hours_before) * 3_600_000_000).cast("long")).alias("due"),
        )
    )
    group = F.pmod(F.xxhash64("user_id", "offer_id"), F.lit(GROUPS))
    reminders = events.withColumn("group", group).groupBy("group").applyInPandasWithState(
        remind, REMINDER_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return append_stream(reminders, "stream_expiry_reminders", checkpoint_dir)
