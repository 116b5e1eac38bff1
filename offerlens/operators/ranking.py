"""Exact medians without funnelling a group through one task.

A window ``row_number() over (partition by g order by v)`` or Spark's exact
``median`` holds a whole group in one task.  Here approximate quantiles, whose
error is bounded, first enclose the middle: smaller values are only counted and larger
ones left out.  Equal values among the rest are counted too, so ties shrink to one row
however many there are.  The counts are then range-partitioned by group and value, which
spreads a hot group over many tasks, and totals per group and partition tell which
partition holds the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.sources.storage import cut_lineage

_PID = "_partition"
# Shares of a group's values that enclose the middle; the quantiles found for them are off by a share of 1 / ACCURACY at most.
AROUND_MIDDLE, ACCURACY = [0.499, 0.501], 10_000


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group: the middle value, or the mean of the two middle values.

    Null values are ignored.  The result has one row per group with ``out_col``
    and ``n`` (value count), and no row for an empty table.
    """
    groups = list(group_cols)
    # Written once, since values may be costly to compute and are read twice.
    values = cut_lineage(df.where(F.col(value_col).isNotNull()).select(*groups, value_col))
    place = F.nanvl(F.col(value_col).cast("double"), F.lit(float("inf")))  # Spark sorts NaN last.
    bounds = cut_lineage(values.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(place, AROUND_MIDDLE, ACCURACY).alias("_near")))
    enclosed = (values.join(bounds, groups) if groups else values.crossJoin(bounds)).where(place <= F.col("_near")[1])
    # Values below the middle share one row without a value, which sorts first.
    value = F.when(place >= F.col("_near")[0], F.col(value_col)).alias(value_col)
    counts = enclosed.groupBy(*groups, "n", value).agg(F.count(F.lit(1)).alias("_n"))
    # Written once, so that every later step sees the same partition numbers.
    counts = cut_lineage(counts.repartitionByRange(*groups, value_col).withColumn(_PID, F.spark_partition_id()))
    parts = counts.groupBy(*groups, "n", _PID).agg(F.sum("_n").alias("_part"))
    parts = parts.withColumn("_before", F.sum("_part").over(Window.partitionBy(*groups).orderBy(_PID)) - F.col("_part"))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = parts.where((F.col("_before") <= high) & (F.col("_before") + F.col("_part") > low))
    running = Window.partitionBy(*groups, _PID).orderBy(value_col)
    near = counts.drop("n").join(middle, [*groups, _PID]).withColumn("_end", F.col("_before") + F.sum("_n").over(running))
    begin = F.col("_end") - F.col("_n")
    times = sum(((begin <= place) & (place < F.col("_end"))).cast("int") for place in (low, high))
    held = near.withColumn("_times", times).where("_times > 0")
    return held.groupBy(*groups, "n").agg((F.sum(F.col(value_col) * F.col("_times")) / 2).alias(out_col)).select(*groups, out_col, "n")
