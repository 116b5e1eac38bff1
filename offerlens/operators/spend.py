"""Customer spend statistics and the cleaned profile table.

For a customer ``u``, ``a(u)`` is the mean and ``sigma(u)`` the sample
standard deviation of the whole-unit amounts of ``u``'s transactions.  With
no transaction ``a`` is 0, and with fewer than two ``sigma`` is 0.  These two
numbers drive every yield (``difficulty - a``) and every profit threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.bands import age_band, income_band
from offerlens.operators.events import transactions


def spend_by_person(events: DataFrame) -> DataFrame:
    """Spend aggregates for every person with a numeric transaction.

    ``events`` is the prepared (parsed, copy-free) event table.  The
    aggregate combines map-side before its shuffle, so a customer holding a
    large share of the log ships one partial row per task.
    """
    tx = transactions(events)
    return tx.groupBy("user_id").agg(
        F.count("amount_units").alias("n_transactions"),
        F.avg("amount_units").alias("average_transaction"),
        F.stddev_samp("amount_units").alias("stddev_transaction"),
    )


def spend_stats(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """One row per profile id: ``n_transactions``, ``average_transaction``, ``stddev_transaction``."""
    per_person = spend_by_person(events)
    ids = profiles.select(F.col("id").alias("user_id"))
    return ids.join(per_person, "user_id", "left").select(
        "user_id",
        F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("average_transaction", F.lit(0.0)).alias("average_transaction"),
        F.coalesce(F.nanvl("stddev_transaction", F.lit(None)), F.lit(0.0)).alias("stddev_transaction"),
    )


def bin_age(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("id").alias("user_id"), "age", age_band(F.col("age")).alias("age_band"))


def bin_income(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col("id").alias("user_id"), "income", income_band(F.col("income")).alias("income_band")
    )


def clean_profile(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """The model's profile table: bands for the demographics plus spend statistics."""
    stats = spend_stats(profiles, events)
    banded = profiles.select(
        F.col("id").alias("user_id"),
        "gender",
        age_band(F.col("age")).alias("age_band"),
        income_band(F.col("income")).alias("income_band"),
    )
    return banded.join(stats, "user_id", "left").select(
        "user_id", "gender", "age_band", "income_band", "average_transaction", "stddev_transaction"
    )
