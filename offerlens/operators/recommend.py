"""Routing and answering recommendation requests.

A request is valid when its ``user_id`` is non-null and non-empty and its
confidence (null means 0.9) lies strictly between 0 and 1.  A valid request
for a model user (one with an observed yield) gets that user's ranked
predictions judged with the user's spend deviation; any other valid request
gets the cold-start ranking (median prediction per offer) judged with the
median deviation over all profiles.  Ids are compared exactly.

An offer is kept when ``sigma > 0`` and ``Phi(score / sigma) > confidence``,
decided exactly as ``score > sigma * z`` with ``z`` the normal quantile of the
request's confidence.  Because sigma is fixed per request, the kept offers
are a prefix of the ranking.
"""

from __future__ import annotations

from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.normal import normal_quantile, profit_probability
from offerlens.operators.scoring import collect_offers, explode_ranked, keep_profitable, offers_literal

DEFAULT_CONFIDENCE = 0.9


@F.pandas_udf(T.DoubleType())
def normal_quantile_udf(confidence: pd.Series) -> pd.Series:
    """Normal quantile of each confidence in (0, 1); null otherwise.

    Confidences repeat heavily, so each batch maps its distinct values only.
    """
    dist = NormalDist()
    uniques = confidence.dropna().unique()
    table = {c: dist.inv_cdf(c) for c in uniques if 0.0 < c < 1.0}
    return confidence.map(table).astype("float64")


def route_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each request with ``confidence`` (null -> 0.9) and ``strategy``.

    ``users`` holds the distinct model user ids in ``user_id``.  The join is
    on the requested id; AQE splits the partitions of customers who ask very
    often, and the model-user side holds one row per user.
    """
    conf = F.coalesce(F.col("confidence"), F.lit(DEFAULT_CONFIDENCE))
    valid = F.col("user_id").isNotNull() & (F.col("user_id") != "") & (conf > 0) & (conf < 1)
    model = users.select("user_id").withColumn("_model", F.lit(True))
    return (
        requests.select("request_id", "user_id", conf.alias("confidence"), valid.alias("_valid"), *[c for c in requests.columns if c not in ("request_id", "user_id", "confidence")])
        .join(model, "user_id", "left")
        .withColumn(
            "strategy",
            F.when(~F.col("_valid"), F.lit("invalid")).when(F.col("_model"), F.lit("personal")).otherwise(F.lit("cold_start")),
        )
        .drop("_valid", "_model")
    )


def plain_id(user_id: Column) -> Column:
    """An id without Unicode white space at its ends, the letters A to Z in lower case."""
    space = r"[\t-\r\x{85}\p{Z}]+"
    return F.translate(F.regexp_replace(user_id, rf"\A{space}|{space}\z", ""), ascii_uppercase, ascii_lowercase)


def match_plain_ids(requests: DataFrame, profile_ids: DataFrame) -> DataFrame:
    """Requests whose id misses every profile as sent but meets some in its plain form.

    Adds ``repaired_id`` (the smallest such profile id) and ``n_profiles``.  Ids that
    are sent very often are looked up once.
    """
    known = profile_ids.select("user_id")
    sent = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct().join(known, "user_id", "left_anti")
    plain = known.groupBy(plain_id(F.col("user_id")).alias("plain")).agg(F.min("user_id").alias("repaired_id"), F.count(F.lit(1)).alias("n_profiles"))
    matches = sent.withColumn("plain", plain_id(F.col("user_id"))).where("plain != ''").join(plain, "plain").drop("plain")
    return requests.join(matches, "user_id")


def recommend(
    routed: DataFrame,
    user_scores: DataFrame,
    popular: DataFrame,
    median_sigma: float,
) -> DataFrame:
    """Kept offers for every valid request.

    ``routed`` comes from :func:`route_requests`; ``user_scores`` has
    ``user_id``, ``sigma`` and a ranked ``scores`` array per model user;
    ``popular`` has ``offer_id`` and ``score`` (the cold-start ranking, bounded
    by the catalogue).  Returns ``request_id``, ``user_id``, ``strategy``,
    ``rank``, ``offer_id``, ``score`` and ``probability``.
    """
    z = normal_quantile_udf(F.col("confidence"))
    personal = (
        routed.where(F.col("strategy") == "personal")
        .select("request_id", "user_id", "confidence")
        .join(user_scores.select("user_id", "sigma", "scores"), "user_id")
    )
    schema = T.StructType([T.StructField("offer_id", T.StringType()), T.StructField("score", T.DoubleType())])
    popular_rows = collect_offers(popular, ["offer_id", "score"])
    popular_rows.sort(key=lambda r: (-r["score"], r["offer_id"]))
    cold = routed.where(F.col("strategy") == "cold_start").select(
        "request_id",
        "user_id",
        "confidence",
        F.lit(float(median_sigma)).alias("sigma"),
        offers_literal(popular_rows, schema).alias("scores"),
    )
    both = personal.withColumn("strategy", F.lit("personal")).unionByName(cold.withColumn("strategy", F.lit("cold_start")))
    kept = both.withColumn("_z", z).withColumn("scores", keep_profitable(F.col("scores"), F.col("sigma"), F.col("_z")))
    out = explode_ranked(kept.select("request_id", "user_id", "strategy", "sigma", "scores"), keep=["request_id", "user_id", "strategy", "sigma"])
    return out.select(
        "request_id",
        "user_id",
        "strategy",
        "rank",
        "offer_id",
        "score",
        profit_probability(F.col("score"), F.col("sigma")).alias("probability"),
    )


def recommend_one(user_id: str, confidence: float, user_scores: DataFrame, popular: DataFrame, median_sigma: float) -> DataFrame:
    """Kept offers for a single customer; the filter on ``user_id`` reaches the scan of user scores."""
    normal_quantile(confidence)  # rejects a confidence outside (0, 1)
    spark = user_scores.sparkSession
    request = spark.createDataFrame([(0, user_id, float(confidence))], "request_id long, user_id string, confidence double")
    users = user_scores.where(F.col("user_id") == F.lit(user_id)).select("user_id")
    routed = route_requests(request, users)
    out = recommend(routed, user_scores.where(F.col("user_id") == F.lit(user_id)), popular, median_sigma)
    return out.select("rank", "offer_id", "score", "probability", "strategy")


def popular_ranking(medians: DataFrame) -> DataFrame:
    """Rank offers by median score, best first, ties by ``offer_id``.

    ``medians`` has one row per model offer (bounded by the catalogue), so a
    single ordered window over it is safe.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("median_yield").desc(), F.col("offer_id").asc())
    return medians.withColumn("rank", F.row_number().over(w).cast("int"))


def confidence_counts(user_scores: DataFrame, levels: list[float]) -> DataFrame:
    """Kept pairs, served users and mean offers per user at each confidence level."""
    n_users = F.count(F.lit(1))
    aggs = []
    for i, c in enumerate(levels):
        z = normal_quantile(c)
        kept = F.size(keep_profitable(F.col("scores"), F.col("sigma"), F.lit(z)))
        aggs += [F.sum(kept).alias(f"p{i}"), F.sum((kept > 0).cast("long")).alias(f"u{i}")]
    row = user_scores.agg(n_users.alias("n"), *aggs)
    parts = [
        row.select(
            F.lit(float(c)).alias("confidence"),
            F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias("n_pairs"),
            F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("bigint").alias("n_users_served"),
            F.when(F.col("n") > 0, F.col(f"p{i}") / F.col("n")).alias("mean_offers"),
        )
        for i, c in enumerate(levels)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
