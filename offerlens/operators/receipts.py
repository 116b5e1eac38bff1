"""What customers do while a received offer is open.

A receipt opens its offer for ``24 * duration`` hours.  Customers can hold many
receipts and events, so receipts never meet events pairwise: events are counted
per customer and hour first, one running pass over those hours answers every
receipt, and the size of a customer's group is bounded by the hours of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.events import COMPLETED, RECEIVED, VIEWED, offer_events


def open_offers(events: DataFrame, durations: DataFrame) -> DataFrame:
    """Receipts of catalogued offers by known persons, with ``open_hours``.

    ``durations`` holds ``offer_id`` and ``duration`` in days, checked small
    enough to broadcast.
    """
    receipts = offer_events(events, RECEIVED).where(F.col("user_id").isNotNull())
    return receipts.join(F.broadcast(durations), "offer_id").select(
        "seq", "user_id", "offer_id", F.col("time").alias("received_hour"), (F.col("duration") * 24).alias("open_hours")
    )


def receipt_outcomes(events: DataFrame, durations: DataFrame) -> DataFrame:
    """One row per receipt with its first view and completion while open, and the outcome.

    Receipts are judged one by one, so one view or completion can count for several.
    """
    hours = None
    for name in (RECEIVED, VIEWED, COMPLETED):
        rows = offer_events(events, name).select("user_id", "offer_id", "time", F.lit(name).alias("event"))
        hours = rows if hours is None else hours.unionByName(rows)
    hours = hours.groupBy("user_id", "offer_id", "time").agg(
        F.max(F.when(F.col("event") == VIEWED, F.col("time"))).alias("viewed"),
        F.max(F.when(F.col("event") == COMPLETED, F.col("time"))).alias("completed"),
    )
    # From the latest hour back, the smallest time so far is the next one at or after this hour.
    onward = Window.partitionBy("user_id", "offer_id").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    upcoming = hours.select(
        "user_id",
        "offer_id",
        F.col("time").alias("received_hour"),
        F.min("viewed").over(onward).alias("next_view"),
        F.min("completed").over(onward).alias("next_completion"),
    )
    closes = F.col("received_hour") + F.col("open_hours")
    view, completion = F.col("first_view_hour"), F.col("first_completion_hour")
    return (
        open_offers(events, durations)
        .join(upcoming, ["user_id", "offer_id", "received_hour"])
        .withColumn("first_view_hour", F.when(F.col("next_view") <= closes, F.col("next_view")))
        .withColumn("first_completion_hour", F.when(F.col("next_completion") <= closes, F.col("next_completion")))
        .select(
            "seq",
            "user_id",
            "offer_id",
            "received_hour",
            "first_view_hour",
            "first_completion_hour",
            F.when(view <= completion, "completed_after_view")
            .when(completion.isNotNull(), "completed_unseen")
            .when(view.isNotNull(), "viewed")
            .otherwise("ignored")
            .alias("outcome"),
        )
    )


def spend_around_offers(receipts: DataFrame, spending: DataFrame, profiles: DataFrame, durations: DataFrame, first_hour: int | None, last_hour: int | None) -> DataFrame:
    """Mean spend per receipt while the offer is open and in an equally long span before.

    ``receipts`` comes from :func:`open_offers`; ``spending`` holds ``user_id``,
    ``time`` and ``amount_units``.  Only receipts count whose two spans lie in the
    log, from ``first_hour`` to ``last_hour``.  The spend of a span is the
    customer's running total at its end less that at its start, so each receipt
    asks for three totals and no transaction is repeated per receipt.
    """
    start, opened, end = F.col("received_hour") - F.col("open_hours"), F.col("received_hour").cast("double"), F.col("received_hour") + F.col("open_hours")
    counted = receipts.where((start >= F.lit(first_hour)) & (end <= F.lit(last_hour) + 1))

    def total(at, n, before, during):
        return F.struct(at.alias("at"), F.lit(n).alias("n"), F.lit(before).alias("before"), F.lit(during).alias("during"))

    asked = (
        counted.select("user_id", "offer_id", F.inline(F.array(total(start, 0, -1, 0), total(opened, 1, 1, -1), total(end, 0, 0, 1))))
        .groupBy("user_id", "offer_id", "at")
        .agg(*[F.sum(c).alias(c) for c in ("n", "before", "during")])
    )
    hours = (
        spending.where(F.col("user_id").isNotNull())
        .select("user_id", F.col("time").cast("double").alias("at"), "amount_units")
        .unionByName(asked.select("user_id", "at", F.lit(0).cast("bigint").alias("amount_units")))
        .groupBy("user_id", "at")
        .agg(F.sum("amount_units").alias("amount_units"))
    )
    earlier = Window.partitionBy("user_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = hours.select("user_id", "at", (F.sum("amount_units").over(earlier) - F.col("amount_units")).alias("spent"))
    known = profiles.select(F.col("id").alias("user_id"), F.lit(True).alias("in_profile"))
    sums = (
        asked.join(totals, ["user_id", "at"])
        .join(known, "user_id", "left")
        .groupBy("offer_id", F.coalesce("in_profile", F.lit(False)).alias("in_profile"))
        .agg(
            F.sum("n").alias("n_receipts"),
            F.sum(F.col("before") * F.col("spent")).alias("before"),
            F.sum(F.col("during") * F.col("spent")).alias("during"),
        )
    )
    every = durations.select("offer_id", F.explode(F.array(F.lit(True), F.lit(False))).alias("in_profile"))
    return every.join(sums, ["offer_id", "in_profile"], "left").select(
        "offer_id",
        "in_profile",
        F.coalesce("n_receipts", F.lit(0)).cast("bigint").alias("n_receipts"),
        (F.col("before") / F.col("n_receipts")).alias("mean_before"),
        (F.col("during") / F.col("n_receipts")).alias("mean_during"),
        ((F.col("during") - F.col("before")) / F.col("n_receipts")).alias("change"),
    )
