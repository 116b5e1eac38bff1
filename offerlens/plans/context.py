"""Shared inputs and intermediate tables of the jobs.

A :class:`Tables` object reads the four inputs of one data folder and builds
the intermediate DataFrames lazily, each at most once per job, so a job that
needs spend statistics in several places plans them from one definition.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import events as event_ops
from offerlens.operators import spend as spend_ops
from offerlens.operators import yields as yield_ops
from offerlens.operators.ranking import exact_median
from offerlens.sources import tables
from offerlens.sources.storage import cut_lineage


class Tables:
    """Inputs and derived tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def portfolio(self) -> DataFrame:
        return tables.read_portfolio(self.spark, self.data_dir)

    @cached_property
    def profiles(self) -> DataFrame:
        return tables.read_profiles(self.spark, self.data_dir)

    @cached_property
    def log(self) -> DataFrame:
        return tables.read_transcript(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.data_dir)

    @cached_property
    def events(self) -> DataFrame:
        """The parsed, copy-free event table, materialised once per job."""
        return event_ops.write_events(self.log)

    def events_of(self, *names: str) -> DataFrame:
        """Prepared events of the given names (none: all) for jobs that read them once; nothing is written."""
        return event_ops.prepare_events(self.log, *names)

    @cached_property
    def catalogue(self) -> DataFrame:
        """``offer_id`` and ``difficulty``, checked small enough to broadcast."""
        return yield_ops.checked_catalogue(self.portfolio)

    @cached_property
    def spend(self) -> DataFrame:
        """Spend statistics per profile id, materialised once per job.

        Users, thresholds, yields and the cold-start spread all read it, so
        it is written once rather than re-aggregated from the log each time.
        """
        return cut_lineage(spend_ops.spend_stats(self.profiles, self.events))

    def matrix_of(self, events: DataFrame) -> DataFrame:
        """Observed yields of a slice of the prepared events, with mean spend from the whole log."""
        return yield_ops.yield_matrix(events, self.catalogue, self.spend)

    def matrix_once(self) -> DataFrame:
        """As ``matrix``, for jobs that read it once: neither it nor the spend statistics are written."""
        return yield_ops.yield_matrix(self.events, self.catalogue, spend_ops.spend_stats(self.profiles, self.events))

    def cells_once(self) -> DataFrame:
        return yield_ops.observed_cells(self.matrix_once())

    @cached_property
    def matrix(self) -> DataFrame:
        """Observed yields of the whole log, materialised once per job (model users, offers and scores all read it)."""
        return cut_lineage(self.matrix_of(self.events))

    @cached_property
    def cells(self) -> DataFrame:
        return yield_ops.observed_cells(self.matrix)

    @cached_property
    def users(self) -> DataFrame:
        """Model users with ``average_transaction`` and ``sigma``."""
        ids = yield_ops.model_users(self.cells)
        return ids.join(self.spend, "user_id").select(
            "user_id", "average_transaction", F.col("stddev_transaction").alias("sigma")
        )

    @cached_property
    def offers(self) -> DataFrame:
        """Model offers with ``difficulty``."""
        return yield_ops.model_offers(self.cells).join(self.catalogue, "offer_id")

    @cached_property
    def median_sigma(self) -> float:
        """Median spend deviation over all profiles (0 when there are none)."""
        row = exact_median(self.spend, [], "stddev_transaction").collect()
        return float(row[0]["median"]) if row else 0.0


class Snapshot(Tables):
    """The tables of a folder as if its log held only ``events``, some of its prepared events."""

    def __init__(self, t: Tables, events: DataFrame):
        super().__init__(t.spark, t.data_dir)
        self.portfolio, self.profiles, self.requests, self.catalogue = t.portfolio, t.profiles, t.requests, t.catalogue
        self.events = events


class ExportedTables(Tables):
    """The same tables from a folder of JSON Lines exports, whose event log has no order column."""

    @cached_property
    def portfolio(self) -> DataFrame:
        return tables.read_jsonl(self.spark, f"{self.data_dir}/offer_portfolio", "offer_portfolio")

    @cached_property
    def profiles(self) -> DataFrame:
        return tables.read_jsonl(self.spark, f"{self.data_dir}/member_profiles", "member_profiles")

    @cached_property
    def log(self) -> DataFrame:
        return tables.read_unordered_log(self.spark, f"{self.data_dir}/offer_transcript")
