"""offerlens: offer-yield analytics and recommendation on Apache Spark.

The package turns three raw inputs (an offer catalogue, customer profiles and a
promotion event log) into observed offer yields, learns a low-rank model of
those yields, and recommends offers that are profitable with a chosen
confidence.  Every step is a DataFrame-in, DataFrame-out function so that the
work is planned by Catalyst and runs distributed on a Spark cluster.

Subpackages:

- ``sources``: table schemas, readers and writers.
- ``functions``: column expressions (payload unpacking, bands, hashing, the
  normal distribution function).
- ``operators``: the building blocks (cleaning, spend statistics, yields,
  factorization, ranking, evaluation, reports).
- ``plans``: end-to-end jobs that take a data folder and return a DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and aggregate jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
