"""Reporting jobs over the event log, the observed yields and the profiles.

All of them are grouped aggregates: Spark combines map-side before each
shuffle, so groups of any size (a hot offer, the guest card) ship one partial
row per task.  Joins against the catalogue broadcast it after its size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.time import utc_day
from offerlens.functions.bands import age_band, income_band
from offerlens.functions.payload import truncate_toward_zero
from offerlens.operators import events as ev
from offerlens.operators import receipts, timed_yields
from offerlens.operators import yields as yield_ops
from offerlens.operators.ranking import exact_median
from offerlens.plans.context import Tables
from offerlens.sources import tables
from offerlens.sources.storage import cut_lineage

# Start of the campaign: event times are whole hours counted from here.
CAMPAIGN_START = "2026-01-05T00:00:00Z"


def _hour_start(time_col: str = "time"):
    return F.timestamp_add("HOUR", F.col(time_col), F.lit(CAMPAIGN_START).cast("timestamp"))


def offer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue offer: receipts, views, completions, eligible completions and mean yield."""
    t = Tables(spark, data_dir)
    offer_rows = t.events.where(F.col("key") == "offer_id").select("event", F.col("first_value").alias("offer_id"))
    counts = offer_rows.groupBy("offer_id").agg(
        F.sum((F.col("event") == ev.RECEIVED).cast("long")).alias("n_received"),
        F.sum((F.col("event") == ev.VIEWED).cast("long")).alias("n_viewed"),
        F.sum((F.col("event") == ev.COMPLETED).cast("long")).alias("n_completed"),
    )
    eligible = yield_ops.eligible_completions(t.events, t.catalogue).groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_eligible")
    )
    cells = t.cells_once().groupBy("offer_id").agg(F.count(F.lit(1)).alias("n_cells"), F.avg("yield").alias("mean_yield"))
    cat = t.portfolio.select(F.col("id").alias("offer_id"), "offer_type")
    out = cat.join(counts, "offer_id", "left").join(eligible, "offer_id", "left").join(cells, "offer_id", "left")
    return out.select(
        "offer_id",
        "offer_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_received", "n_viewed", "n_completed", "n_eligible", "n_cells")],
        "mean_yield",
    )


def yield_by_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yield of each offer split by relaunch, judged by the terms at the time of each completion."""
    t = Tables(spark, data_dir)
    eligible = yield_ops.eligible_completions(t.events, t.catalogue)
    return timed_yields.yield_by_launch(eligible, tables.read_launches(spark, data_dir), t.spend)


def segment_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed yield by gender, age band and income band."""
    t = Tables(spark, data_dir)
    seg = t.profiles.select(
        F.col("id").alias("user_id"), "gender", age_band(F.col("age")).alias("age_band"), income_band(F.col("income")).alias("income_band")
    )
    joined = t.cells_once().join(seg, "user_id")
    return joined.groupBy("gender", "age_band", "income_band").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("yield").alias("mean_yield"),
        F.avg((F.col("yield") > 0).cast("double")).alias("share_positive"),
    )


def channel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed yield of offers shown on each channel."""
    t = Tables(spark, data_dir)
    channels = t.portfolio.select(
        F.col("id").alias("offer_id"), F.explode(F.array_distinct(F.coalesce("channels", F.array()))).alias("channel")
    ).where(F.col("channel").isNotNull())
    per_offer = t.cells_once().groupBy("offer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("yield").alias("s"))
    joined = per_offer.join(F.broadcast(channels), "offer_id")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.sum("n").cast("bigint").alias("n_cells"),
        (F.sum("s") / F.sum("n")).alias("mean_yield"),
    )


def offer_type_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of observed yield per offer type."""
    t = Tables(spark, data_dir)
    cat = t.portfolio.select(F.col("id").alias("offer_id"), "offer_type")
    cells = t.cells_once().join(F.broadcast(cat), "offer_id")
    stats = cells.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("yield").alias("mean_yield"),
        F.min("yield").alias("min_yield"),
        F.max("yield").alias("max_yield"),
        F.avg((F.col("yield") > 0).cast("double")).alias("share_positive"),
    )
    med = exact_median(cells, ["offer_type"], "yield", "median_yield").select("offer_type", "median_yield")
    return stats.join(med, "offer_type", "left").select(
        "offer_type", "n_cells", "mean_yield", "min_yield", "max_yield", "median_yield", "share_positive"
    )


def user_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelled customer: observed offers, mean yield and the best observed offer."""
    t = Tables(spark, data_dir)
    # A user has at most one cell per offer, so each group is catalogue-sized.
    cells = t.cells_once()
    agg = cells.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg("yield").alias("mean_yield"),
        F.sum((F.col("yield") > 0).cast("long")).alias("n_positive"),
        F.array_sort(
            F.collect_list(F.struct(F.col("yield"), F.col("offer_id"))),
            lambda a, b: F.when(a["yield"] > b["yield"], -1)
            .when(a["yield"] < b["yield"], 1)
            .when(a["offer_id"] < b["offer_id"], -1)
            .when(a["offer_id"] > b["offer_id"], 1)
            .otherwise(0),
        )[0].alias("_best"),
    )
    return agg.select(
        "user_id",
        "n_offers",
        "mean_yield",
        F.col("_best.offer_id").alias("best_offer_id"),
        F.col("_best.yield").alias("best_yield"),
        "n_positive",
    )


def yield_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yields in unit-wide bins."""
    t = Tables(spark, data_dir)
    return t.cells_once().groupBy(F.floor("yield").cast("bigint").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("offer_id").alias("n_offers"),
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer seen in the log: event counts, spend, active span and profile presence."""
    t = Tables(spark, data_dir)
    e = t.events_of().where(F.col("person").isNotNull())
    is_tx = F.col("event") == ev.TRANSACTION
    agg = e.groupBy(F.col("person").alias("user_id")).agg(
        F.sum(is_tx.cast("long")).alias("n_transactions"),
        F.sum((F.col("event") == ev.RECEIVED).cast("long")).alias("n_received"),
        F.sum((F.col("event") == ev.VIEWED).cast("long")).alias("n_viewed"),
        F.sum((F.col("event") == ev.COMPLETED).cast("long")).alias("n_completed"),
        F.coalesce(F.sum(F.when(is_tx, F.col("amount"))), F.lit(0.0)).alias("total_amount"),
        F.min("time").alias("first_hour"),
        F.max("time").alias("last_hour"),
    )
    ids = t.profiles.select(F.col("id").alias("user_id")).distinct().withColumn("in_profile", F.lit(True))
    return agg.join(ids, "user_id", "left").withColumn("in_profile", F.coalesce("in_profile", F.lit(False)))


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events naming customers missing from the profiles or offers missing from the catalogue."""
    t = Tables(spark, data_dir)
    # Counted before the join, so a customer with a large share of the log is one row there.
    people = t.events.where(F.col("person").isNotNull()).groupBy(F.col("person").alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    people = people.join(t.profiles.select(F.col("id").alias("ref")), "ref", "left_anti").withColumn(
        "kind", F.lit("person_not_in_profile")
    )
    offers = t.events.where(F.col("key") == "offer_id").groupBy(F.col("first_value").alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    offers = offers.join(F.broadcast(t.catalogue.select(F.col("offer_id").alias("ref"))), "ref", "left_anti").withColumn(
        "kind", F.lit("offer_not_in_catalog")
    )
    per_ref = people.unionByName(offers)
    best = F.min_by(F.col("ref"), F.struct(-F.col("n"), F.col("ref")))
    agg = per_ref.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("n").cast("bigint").alias("n_events"),
        best.alias("top_id"),
        F.max("n").alias("top_events"),
    )
    kinds = spark.createDataFrame([("person_not_in_profile",), ("offer_not_in_catalog",)], "kind string")
    return kinds.join(agg, "kind", "left").select(
        "kind",
        F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        "top_id",
        F.col("top_events").cast("bigint").alias("top_events"),
    )


def completions_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: eligible completions whose customer never received that same offer."""
    t = Tables(spark, data_dir)
    eligible = yield_ops.eligible_completions(t.events, t.catalogue)
    received_pairs = (
        ev.received_values(t.events)
        .where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
        .select("user_id", F.col("value").alias("offer_id"))
        .distinct()
        .withColumn("_got", F.lit(True))
    )
    flagged = eligible.join(received_pairs, ["user_id", "offer_id"], "left")
    without = F.col("_got").isNull()
    agg = flagged.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.sum(without.cast("long")).alias("n_without_receipt"),
        F.count_distinct(F.when(without, F.col("user_id"))).alias("n_users_without_receipt"),
    )
    return agg


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of occurrence: events, late arrivals and the longest delay in hours."""
    t = Tables(spark, data_dir)
    start = _hour_start()
    hour_end = F.timestamp_add("HOUR", F.lit(1), start)
    delay = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(hour_end)) / F.lit(3.6e9)
    single = t.log.select("seq", "time", "ingested_at").distinct()
    e = single.select(utc_day(start).alias("day"), delay.alias("delay"))
    return e.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum((F.col("delay") > 2).cast("long")).alias("n_late_2h"),
        F.sum((F.col("delay") > 72).cast("long")).alias("n_late_72h"),
        F.max("delay").alias("max_delay_hours"),
    )


def profile_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per (age band, income band), missing bands included."""
    t = Tables(spark, data_dir)
    return t.profiles.groupBy(
        age_band(F.col("age")).alias("age_band"), income_band(F.col("income")).alias("income_band")
    ).agg(F.count(F.lit(1)).alias("n_profiles"), F.sum(F.col("gender").isNull().cast("long")).alias("n_no_gender"))


def approx_distinct_completers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct receivers and completers per offer from HyperLogLog++ sketches.

    ``rsd`` 0.01 keeps the estimate within 5% with probability far above 0.95;
    an offer without a receiver or completer reports an exact 0.
    """
    t = Tables(spark, data_dir)
    e = ev.offer_events(t.events, ev.RECEIVED).withColumn("_r", F.lit(True)).unionByName(
        ev.offer_events(t.events, ev.COMPLETED).withColumn("_r", F.lit(False))
    )
    return e.groupBy("offer_id").agg(
        F.approx_count_distinct(F.when(F.col("_r"), F.col("user_id")), rsd).alias("approx_receivers"),
        F.approx_count_distinct(F.when(~F.col("_r"), F.col("user_id")), rsd).alias("approx_completers"),
    )


def _durations(t: Tables) -> DataFrame:
    """``offer_id`` and ``duration`` of the size-checked catalogue."""
    return t.catalogue.join(t.portfolio.select(F.col("id").alias("offer_id"), "duration"), "offer_id").select("offer_id", "duration")


def receipt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each received offer while it was open: viewed, completed or ignored."""
    t = Tables(spark, data_dir)
    events = cut_lineage(t.events_of(ev.RECEIVED, ev.VIEWED, ev.COMPLETED))
    return receipts.receipt_outcomes(events, _durations(t))


def spend_around_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer, what customers spend while it is open against an equally long span before."""
    t = Tables(spark, data_dir)
    durations = _durations(t)
    span = t.log.agg(F.min("time").alias("first"), F.max("time").alias("last")).first()
    opened = receipts.open_offers(t.events_of(ev.RECEIVED), durations)
    bought = t.events_of(ev.TRANSACTION).where(F.col("amount").isNotNull()).select(
        F.col("person").alias("user_id"), "time", truncate_toward_zero(F.col("amount")).alias("amount_units")
    )
    return receipts.spend_around_offers(opened, bought, t.profiles, durations, span["first"], span["last"])
