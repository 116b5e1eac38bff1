"""Categorical encodings of the catalogue and the profiles.

Encodings are long tables (one row per entity and vocabulary value) rather
than one column per value: the vocabulary is data, so a wide layout would
change the schema with the data.  ``pivot_flags`` turns a long table wide
when a caller wants that layout, with the vocabulary passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vocabularies are collected to the driver to build wide layouts; they are
# categorical and small, and this bound turns a mistaken high-cardinality
# column into an error instead of a driver crash.
MAX_VOCABULARY = 10_000


def clean_portfolio(portfolio: DataFrame) -> DataFrame:
    """The catalogue with ``offer_id`` and the sorted set of channels each offer uses."""
    channels = F.array_sort(F.array_distinct(F.filter(F.coalesce("channels", F.array()), lambda c: c.isNotNull())))
    return portfolio.select(
        F.col("id").alias("offer_id"),
        "offer_type",
        "difficulty",
        "reward",
        "duration",
        channels.cast("array<string>").alias("channels"),
    )


def multi_hot_channels(portfolio: DataFrame) -> DataFrame:
    """One 0/1 flag per offer and distinct channel of the whole catalogue.

    The vocabulary comes from the data and is expanded per offer as a
    literal array, so no join is needed.
    """
    offers = portfolio.select(F.col("id").alias("offer_id"), F.coalesce("channels", F.array()).alias("channels"))
    vocab = collect_vocabulary(offers.select(F.explode("channels").alias("channel")), "channel")
    return offers.select(
        "offer_id",
        "channels",
        F.explode(F.array(*[F.lit(v) for v in vocab]).cast("array<string>")).alias("channel"),
    ).select(
        "offer_id",
        "channel",
        F.array_contains("channels", F.col("channel")).cast("int").alias("flag"),
    )


def one_hot_gender(profiles: DataFrame) -> DataFrame:
    """One 0/1 flag per profile and distinct non-null gender value.

    The vocabulary of gender values is small by nature; it is checked against
    ``MAX_VOCABULARY`` and expanded per profile as a literal array.
    """
    vocab = collect_vocabulary(profiles, "gender")
    return profiles.select(
        F.col("id").alias("user_id"),
        "gender",
        F.explode(F.array(*[F.lit(v) for v in vocab]).cast("array<string>")).alias("gender_value"),
    ).select(
        "user_id",
        "gender_value",
        F.coalesce((F.col("gender") == F.col("gender_value")).cast("int"), F.lit(0)).alias("flag"),
    )


def collect_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column, bounded by ``MAX_VOCABULARY``."""
    rows = (
        df.select(column).where(F.col(column).isNotNull()).distinct().limit(MAX_VOCABULARY + 1).collect()
    )
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"{column} has more than {MAX_VOCABULARY} distinct values; too many to encode")
    return sorted(r[0] for r in rows)


def pivot_flags(long: DataFrame, key: str, column: str, value: str, vocabulary: list[str] | None = None) -> DataFrame:
    """Wide layout of a long encoding, one column per vocabulary value."""
    if vocabulary is None:
        vocabulary = collect_vocabulary(long, column)
    return long.groupBy(key).pivot(column, vocabulary).agg(F.first(value))
