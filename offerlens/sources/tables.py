"""Schemas and readers of the raw inputs.

All readers take the folder that holds the tables and read them with a
declared schema, so a drifting file never changes column types silently and no
inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.sources.storage import cut_lineage

PORTFOLIO_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("difficulty", T.LongType()),
        T.StructField("reward", T.LongType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("became_member_on", T.LongType()),
    ]
)

TRANSCRIPT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("person", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

LAUNCH_SCHEMA = T.StructType(
    [
        T.StructField("launch_id", T.LongType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("start_hour", T.LongType()),
        T.StructField("difficulty", T.LongType()),
        T.StructField("reward", T.LongType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

SCHEMAS = {
    "offer_portfolio": PORTFOLIO_SCHEMA,
    "offer_launches": LAUNCH_SCHEMA,
    "member_profiles": PROFILE_SCHEMA,
    "offer_transcript": TRANSCRIPT_SCHEMA,
    "rec_requests": REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the inputs from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_portfolio")


def read_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_launches")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_profiles")


def read_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_transcript")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


# Timestamps in JSON Lines keep microseconds, as the Parquet inputs do.
JSONL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_jsonl(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input from JSON Lines, the format the tables are exported in.

    The transcript's ``value`` object is kept as JSON text so that it goes
    through the same payload unpacking as the Parquet input.
    """
    return spark.read.schema(SCHEMAS[name]).option("timestampFormat", JSONL_TIMESTAMP_FORMAT).json(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Export a table as JSON Lines that :func:`read_jsonl` reads back unchanged."""
    df.write.mode("errorifexists").option("timestampFormat", JSONL_TIMESTAMP_FORMAT).json(path)


LOG_LINE_SCHEMA = T.StructType([f for f in TRANSCRIPT_SCHEMA.fields if f.name not in ("seq", "ingested_at")])


def read_unordered_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log from JSON Lines that carry no order column.

    A line's place, counted from 1 through all files in the order of their
    names, becomes ``seq``, so equal lines stay separate events.  Lines are
    numbered within the part of a file that one task reads; only the line counts
    of those parts are summed up in order.  ``ingested_at`` is null.
    """
    part = ["file_name", "file_block_start"]
    lines = cut_lineage(
        spark.read.schema(LOG_LINE_SCHEMA).json(path).select(
            "*", *[F.col(f"_metadata.{c}") for c in part], F.monotonically_increasing_id().alias("row")
        )
    )
    earlier = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy(*part).agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    parts = parts.select(*part, "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(parts, part).select(
        (F.col("before") + F.col("row") - F.col("first_row") + 1).alias("seq"),
        *LOG_LINE_SCHEMA.names,
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )
