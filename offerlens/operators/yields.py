"""Observed offer yields.

A completion counts toward yield when three independent tests pass: its
customer received some offer, its offer id was received by someone, and the
offer is in the catalogue.  The tests are independent on purpose, so a
customer may complete an offer they never received and it still counts.  The
yield of a completion is the offer's difficulty minus the customer's mean
spend; it is null when the customer has no profile.

Plan shape: the two "received by someone" sets are pre-aggregated before they
meet the completions.  The offer test is folded into the catalogue (offers
received by someone and catalogued), which is bounded by the catalogue size
and therefore safe to broadcast; only the per-customer test shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.events import COMPLETED, offer_events, received_values

# The catalogue is broadcast to every task that joins it.  It is small by
# nature; this bound turns an unexpectedly large catalogue into an error
# rather than a broadcast that grows with the data.
MAX_CATALOGUE = 100_000


def checked_catalogue(portfolio: DataFrame) -> DataFrame:
    """``offer_id`` and ``difficulty`` of the catalogue, checked small enough to broadcast."""
    cat = portfolio.select(F.col("id").alias("offer_id"), "difficulty")
    n = cat.count()
    if n > MAX_CATALOGUE:
        raise ValueError(f"catalogue has {n} offers; more than {MAX_CATALOGUE} cannot be broadcast")
    return cat


def eligible_completions(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Completions that count toward yield: ``seq``, ``user_id``, ``offer_id``, ``difficulty``, ``time``.

    ``events`` is the prepared event table and ``catalogue`` the result of
    :func:`checked_catalogue`.
    """
    completed = offer_events(events, COMPLETED)
    receipts = received_values(events)
    receivers = receipts.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    received_offers = (
        receipts.select(F.col("value").alias("offer_id"))
        .where(F.col("offer_id").isNotNull())
        .join(F.broadcast(catalogue), "offer_id")
        .select("offer_id", "difficulty")
        .distinct()
    )
    eligible = completed.join(F.broadcast(received_offers), "offer_id").join(receivers, "user_id", "left_semi")
    return eligible.select("seq", "user_id", "offer_id", "difficulty", "time")


def completion_yield(eligible: DataFrame, spend: DataFrame) -> DataFrame:
    """Each eligible completion with the customer's mean spend and its yield.

    ``spend`` has ``user_id`` and ``average_transaction`` for profiled
    customers only, so a completion by an unprofiled customer gets nulls.
    """
    return eligible.join(spend.select("user_id", "average_transaction"), "user_id", "left").select(
        "seq",
        "user_id",
        "offer_id",
        "difficulty",
        "average_transaction",
        (F.col("difficulty") - F.col("average_transaction")).alias("yield"),
    )


def yield_matrix(events: DataFrame, catalogue: DataFrame, spend: DataFrame) -> DataFrame:
    """Observed yield per (customer, offer) pair with an eligible completion.

    The yield of a completion depends only on the pair, so the mean over
    repeat completions equals the yield of any one; pairs are made distinct
    before the spend join, and the distinct step reuses the per-customer
    partitioning of the receipt test.
    """
    pairs = eligible_completions(events, catalogue).select("user_id", "offer_id", "difficulty").distinct()
    return pairs.join(spend.select("user_id", "average_transaction"), "user_id", "left").select(
        "user_id",
        "offer_id",
        (F.col("difficulty") - F.col("average_transaction")).alias("yield"),
    )


def observed_cells(matrix: DataFrame) -> DataFrame:
    """Non-null cells of a yield matrix: the training data of the model."""
    return matrix.where(F.col("yield").isNotNull())


def model_users(cells: DataFrame) -> DataFrame:
    return cells.select("user_id").distinct()


def model_offers(cells: DataFrame) -> DataFrame:
    return cells.select("offer_id").distinct()


def matrix_stats(matrix: DataFrame) -> DataFrame:
    """Users, offers, cells, observed cells and density of a yield matrix, as one row."""
    agg = matrix.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("offer_id").alias("n_offers"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count("yield").alias("n_observed"),
    )
    denom = F.col("n_users") * F.col("n_offers")
    return agg.select(
        "n_users",
        "n_offers",
        "n_cells",
        "n_observed",
        F.when(denom > 0, F.col("n_observed") / denom).alias("density"),
    )


def pivot_yield(matrix: DataFrame, offers: list[str] | None = None) -> DataFrame:
    """One row per customer and one column per offer; null where unobserved.

    The offer list is the catalogue's or the matrix's (bounded by the
    catalogue), so the number of columns never grows with the customers.
    """
    if offers is None:
        rows = matrix.select("offer_id").distinct().limit(MAX_CATALOGUE + 1).collect()
        if len(rows) > MAX_CATALOGUE:
            raise ValueError("too many offers to pivot")
        offers = sorted(r[0] for r in rows)
    return matrix.groupBy("user_id").pivot("offer_id", offers).agg(F.avg("yield"))
