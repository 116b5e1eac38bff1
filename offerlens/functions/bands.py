"""Right-closed demographic bands.

A value falls in the band ``(lower, upper]``; the last band of each list is
open above.  Zero, negative and missing values fall in no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: edges in years and their labels, lowest first.  Ages above 110
# are implausible and get their own band.
AGE_EDGES = [0, 2, 10, 20, 30, 40, 50, 60, 70, 80, 110]
AGE_LABELS = ["<2y", "2-10y", "10-20y", "20-30y", "30-40y", "40-50y", "50-60y", "60-70y", "70-80y", "80-110y", "false_age"]

# Income bands: edges in USD and their labels, lowest first.
INCOME_EDGES = [0, 20_000, 40_000, 60_000, 80_000, 100_000]
INCOME_LABELS = [
    "<20,000USD",
    "20,000-40,000USD",
    "40,000-60,000USD",
    "60,000-80,000USD",
    "80,000-100,000USD",
    ">100,000USD",
]


def right_closed_band(x: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the band ``(edges[i], edges[i + 1]]`` holding ``x``.

    ``labels`` has one entry per edge: the last label is the open band above
    the last edge.  Values at or below the first edge, and nulls, give null.
    """
    if len(labels) != len(edges):
        raise ValueError("one label per edge is needed")
    expr = F.when(x > F.lit(edges[-1]), F.lit(labels[-1]))
    for i in range(len(edges) - 2, -1, -1):
        expr = F.when((x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1])), F.lit(labels[i])).otherwise(expr)
    return expr


def age_band(age: Column) -> Column:
    return right_closed_band(age, AGE_EDGES, AGE_LABELS)


def income_band(income: Column) -> Column:
    return right_closed_band(income, INCOME_EDGES, INCOME_LABELS)
