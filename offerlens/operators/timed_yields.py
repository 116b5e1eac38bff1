"""Yields by what held when an offer was completed: its terms then, or all that was known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.events import COMPLETED, RECEIVED, offer_events, transactions

# A customer's events are totalled per range of this many log places, so that a
# customer with a large share of the log is worked on by many tasks.
PLACES_PER_BLOCK = 100_000


def launch_terms(launches: DataFrame) -> DataFrame:
    """The hours from which (and before which) each launch sets its offer's difficulty.

    Of launches entered twice for the same start, the last entry counts.
    """
    counted = launches.groupBy("offer_id", "start_hour").agg(
        F.max_by("difficulty", "launch_id").alias("launch_difficulty"), F.max("launch_id").alias("launch_id")
    )
    following = Window.partitionBy("offer_id").orderBy("start_hour")
    return counted.withColumn("next_start", F.lead("start_hour").over(following))


def yield_by_launch(eligible: DataFrame, launches: DataFrame, spend: DataFrame) -> DataFrame:
    """Completions, customers and mean yield per offer and launch.

    Completions before an offer's first launch are judged by the catalogue and form a
    row without a launch.  They are counted per customer before spend is attached.
    """
    terms = launch_terms(launches)
    holds = (
        (eligible["offer_id"] == terms["offer_id"])
        & (eligible["time"] >= terms["start_hour"])
        & (terms["next_start"].isNull() | (eligible["time"] < terms["next_start"]))
    )
    launch = ["offer_id", "launch_id", "start_hour", "difficulty"]
    per_customer = (
        eligible.join(terms, holds, "left")
        .select("user_id", eligible["offer_id"], "launch_id", "start_hour", F.coalesce("launch_difficulty", "difficulty").alias("difficulty"))
        .groupBy("user_id", *launch)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.join(spend.select("user_id", "average_transaction"), "user_id", "left").groupBy(*launch).agg(
        F.sum("n").alias("n_completions"),
        F.count("average_transaction").alias("n_customers"),
        F.avg(F.col("difficulty") - F.col("average_transaction")).alias("mean_yield"),
    )


def point_in_time_yields(events: DataFrame, catalogue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each completion that counts by the events before it, with the mean spend and yield known then.

    ``catalogue`` is the size-checked table of ``offer_id`` and ``difficulty``.
    """
    receipts = events.where(F.col("event") == RECEIVED).select("seq", F.col("person").alias("user_id"), F.col("first_value").alias("offer_id"))
    offers = receipts.groupBy("offer_id").agg(F.min("seq").alias("offer_since")).join(F.broadcast(catalogue), "offer_id")
    customers = receipts.groupBy("user_id").agg(F.min("seq").alias("customer_since"))
    completed = (
        offer_events(events, COMPLETED)
        .join(F.broadcast(offers), "offer_id")
        .join(customers, "user_id")
        .where((F.col("offer_since") < F.col("seq")) & (F.col("customer_since") < F.col("seq")))
        .select("seq", "user_id", "offer_id", "difficulty")
    )
    spent = transactions(events).where(F.col("user_id").isNotNull()).select("seq", "user_id", "amount_units")
    history = completed.unionByName(spent, allowMissingColumns=True).withColumn("block", F.expr(f"seq div {PLACES_PER_BLOCK}"))

    in_block = Window.partitionBy("user_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = history.groupBy("user_id", "block").agg(F.count("amount_units").alias("n"), F.sum("amount_units").alias("spent"))
    before = totals.select("user_id", "block", F.sum("n").over(blocks_before).alias("n_before"), F.sum("spent").over(blocks_before).alias("spent_before"))
    running = history.withColumns({"n": F.count("amount_units").over(in_block), "spent": F.sum("amount_units").over(in_block)})

    def both(name):
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    known = profiles.select(F.col("id").alias("user_id"), F.lit(True).alias("in_profile"))
    judged = (
        running.where(F.col("offer_id").isNotNull())
        .join(before, ["user_id", "block"])
        .select("seq", "user_id", "offer_id", "difficulty", both("n").alias("n_transactions"), both("spent").alias("spent"))
        .join(known, "user_id", "left")
    )
    mean = F.when(F.col("n_transactions") > 0, F.col("spent") / F.col("n_transactions")).otherwise(0.0)
    return judged.withColumn("average_transaction", F.when(F.col("in_profile"), mean)).select(
        "seq", "user_id", "offer_id", "n_transactions", "average_transaction", (F.col("difficulty") - F.col("average_transaction")).alias("yield")
    )
