"""Assign each customer at most one offer, and each offer to a limited number of customers.

Every offer gets a price, such that about as many customers prefer it at that price as may
have it.  Customers then take the offer that leaves them most after its price.  Prices also
bound the total that any assignment can reach, so the result is known to be close to the
best one; where it is not close enough, customers swap offers along cycles that gain.

Only prices, counts and a bounded number of customers who swap reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.scoring import collect_offers
from offerlens.sources.storage import cut_lineage

# How far the total may stay below the bound, as a share of it.
GAP = 0.005
# Softness of a customer's choice while prices are sought, as shares of the mean best score, and passes for each.
SOFTNESS, PASSES = (0.1, 0.02, 0.004), 25
# About how many customers are looked at for a round of swaps; at least one per current and wanted offer.
SWAPPERS = 100_000


def _profits(prices: np.ndarray) -> Column:
    """What each of a customer's ``options`` leaves after its price."""
    price = F.array(*[F.lit(float(p)) for p in prices])
    return F.transform("options", lambda o: o["score"] - F.get(price, o["place"]))


def _demand(users: DataFrame, prices: np.ndarray, softness: float) -> np.ndarray:
    """How many customers want each offer, if one that leaves a little less is wanted a little less."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(len(prices))
        for batch in batches:
            lists = batch.column("options")
            size, rows = lists.value_lengths().to_numpy(), lists.flatten()
            if not len(size):
                continue
            place, begin = rows.field("place").to_numpy(), np.cumsum(size) - size
            profit = rows.field("score").to_numpy() - prices[place]
            top = np.maximum(0.0, np.maximum.reduceat(profit, begin))
            weight = np.exp((profit - np.repeat(top, size)) / softness)
            whole = np.add.reduceat(weight, begin) + np.exp(-top / softness)
            wanted += np.bincount(place, weight / np.repeat(whole, size), len(prices))
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(prices), dtype=np.int32), "share": wanted})

    shares = users.select("options").mapInArrow(share, "place int, share double")
    demand = np.zeros(len(prices))
    for place, share in shares.groupBy("place").agg(F.sum("share")).collect():
        demand[place] = share
    return demand


def find_prices(users: DataFrame, n_offers: int, limit: int) -> np.ndarray:
    """Prices at which about ``limit`` customers want each offer, or fewer where it is free."""
    scale = users.agg(F.avg(F.array_max("options.score"))).first()[0]
    prices = np.zeros(n_offers)
    for softness in SOFTNESS:
        for _ in range(PASSES):
            wanted = _demand(users, prices, softness * scale)
            moved = np.maximum(0.0, prices + softness * scale * np.log(np.maximum(wanted, 1e-9) / limit))
            done = np.abs(moved - prices).max() < 0.001 * scale
            prices = moved
            if done:
                break
    return prices


def _fill(waiting: DataFrame, prices: np.ndarray, room: np.ndarray) -> DataFrame:
    """Places for ``waiting`` customers while offers they could get have ``room``, which shrinks.

    Each asks for the open offer that leaves it most; an offer takes those first who would
    lose most by going elsewhere.  A round serves everyone who asks or closes an offer.
    """
    nobody, placed = len(room), []
    while True:
        free = F.array(*[F.lit(bool(r > 0)) for r in room])
        asks = F.zip_with("options", _profits(prices), lambda o, p: F.struct(p.alias("profit"), o["place"].alias("place")))
        asks = F.sort_array(F.filter(asks, lambda a: F.get(free, a["place"])), asc=False)
        first, second = F.get(asks, F.lit(0)), F.get(asks, F.lit(1))
        loss = first["profit"] - F.greatest(F.lit(0.0), second["profit"])
        asking = waiting.select("user_id", "options", F.coalesce(first["place"], F.lit(nobody)).alias("place"), loss.alias("loss"))
        # Ranks within an offer come from a range partitioning, so a popular offer is not one task's work.
        asking = asking.repartitionByRange("place", F.desc("loss"), "user_id").withColumn("part", F.spark_partition_id())
        asking = cut_lineage(asking, "campaign")
        parts = asking.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
        before = F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")
        parts = cut_lineage(parts.withColumn("before", before), "campaign")
        asked = np.zeros(nobody + 1, np.int64)
        for place, n in parts.groupBy("place").agg(F.sum("n")).collect():
            asked[place] = n
        if not asked[:nobody].any():
            return _union([*placed, asking.select("user_id", "options", "place")])
        own = F.row_number().over(Window.partitionBy("place", "part").orderBy(F.desc("loss"), "user_id"))
        rooms = F.array(*[F.lit(int(r)) for r in room], F.lit(0))
        taken = F.col("before") + own <= F.get(rooms, F.col("place"))
        served = asking.join(F.broadcast(parts.drop("n")), ["place", "part"]).withColumn("taken", taken)
        placed.append(served.where("taken").select("user_id", "options", "place"))
        waiting = served.where("not taken").select("user_id", "options")
        room -= np.minimum(room, asked[:nobody])


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def gaining_cycle(gain: np.ndarray) -> list[int] | None:
    """Places of a cycle whose steps ``gain[a, b]`` add up to more than zero, or None."""
    n, least = len(gain), 1e-9 * max(1.0, np.abs(gain[np.isfinite(gain)]).max(initial=0.0))
    reached, previous = np.zeros(n), np.full(n, -1)
    for _ in range(n + 1):
        sums = reached[:, None] + gain
        best = sums.argmax(0)
        better = sums[best, np.arange(n)] > reached + least
        if not better.any():
            return None
        previous[better] = best[better]
        reached = np.where(better, sums[best, np.arange(n)], reached)
    at = int(np.flatnonzero(better)[0])
    for _ in range(n):
        at = int(previous[at])
    cycle = [at]
    while previous[cycle[-1]] != at:
        cycle.append(int(previous[cycle[-1]]))
    return cycle[::-1]


def swap(scores: np.ndarray, places: np.ndarray, room: np.ndarray, most: int) -> np.ndarray:
    """New ``places`` after swaps that gain, until none is left or ``most`` customers have moved.

    ``scores`` has one column per offer and a last one of zeros, for no offer; ``room`` is updated.
    """
    n, places, moved = scores.shape[1], places.copy(), 0
    while moved < most:
        # An offer with room, or having none, can pass its free place on at no loss.
        gain = np.where(np.append(room > 0, True)[:, None], 0.0, -np.inf) + np.zeros((n, n))
        mover = np.full((n, n), -1)
        for a in np.unique(places):
            own = np.flatnonzero(places == a)
            steps = scores[own] - scores[own, a][:, None]
            best = steps.argmax(0)
            steps = steps[best, np.arange(n)]
            better = steps > gain[a]
            gain[a, better], mover[a, better] = steps[better], own[best[better]]
        np.fill_diagonal(gain, -np.inf)
        cycle = gaining_cycle(gain)
        if cycle is None:
            break
        for a, b in zip(cycle, cycle[1:] + cycle[:1]):
            if mover[a, b] >= 0:
                places[mover[a, b]] = b
                moved += 1
                if a < n - 1:
                    room[a] += 1
                if b < n - 1:
                    room[b] -= 1
    return places


def _swappers(plan: DataFrame, n_offers: int, most: int) -> DataFrame:
    """Per current and wanted place, the customers who gain most or lose least by the change."""
    score = F.coalesce(F.get(F.filter("options", lambda o: o["place"] == F.col("place")), F.lit(0))["score"], F.lit(0.0))
    none = F.array(F.struct(F.lit(n_offers).alias("place"), F.lit(0.0).alias("score")))
    steps = plan.select("user_id", "place", score.alias("now"), F.explode(F.concat("options", none)).alias("o"))
    steps = steps.where("o.place != place").select("user_id", "place", F.col("o.place").alias("wanted"), (F.col("o.score") - F.col("now")).alias("gain"))
    order = Window.partitionBy("place", "wanted").orderBy(F.desc("gain"), "user_id")
    near = steps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return plan.join(F.broadcast(near.select("user_id").distinct()), "user_id")


def assign(candidates: DataFrame, limit: int, gap: float = GAP) -> DataFrame:
    """At most one of its candidates for each customer, no offer more than ``limit`` times.

    ``candidates`` has one row per ``user_id`` and ``offer_id`` with a ``score`` above
    zero.  The total score is at least ``1 - gap`` of the largest possible, and nobody
    stays without an offer while a candidate has room.  Returns ``user_id`` and ``offer_id``.
    """
    spark = candidates.sparkSession
    offers = [row["offer_id"] for row in collect_offers(candidates.select("offer_id").distinct(), ["offer_id"])]
    if not offers or limit < 1:
        return candidates.select("user_id", "offer_id").limit(0)
    n = len(offers)
    names = F.broadcast(spark.createDataFrame(list(zip(offers, range(n))), "offer_id string, place int"))
    options = F.collect_list(F.struct("place", "score")).alias("options")
    users = cut_lineage(candidates.join(names, "offer_id").groupBy("user_id").agg(options), "campaign")
    prices, room = find_prices(users, n, limit), np.full(n, limit, np.int64)
    plan = cut_lineage(_fill(users, prices, room), "campaign")
    score = F.get(F.filter("options", lambda o: o["place"] == F.col("place")), F.lit(0))["score"]
    left = F.greatest(F.lit(0.0), F.array_max(_profits(prices)))
    most = max(1, SWAPPERS // (n + 1) ** 2)
    while True:
        total, bound = plan.agg(F.coalesce(F.sum(score), F.lit(0.0)), F.sum(left)).first()
        if total >= (1 - gap) * (bound + limit * math.fsum(prices)):
            break
        near = _swappers(plan, n, most).collect()
        scores, places = np.full((len(near), n + 1), -np.inf), np.array([row["place"] for row in near])
        scores[:, n] = 0.0
        for i, row in enumerate(near):
            for place, value in row["options"]:
                scores[i, place] = value
        moved = swap(scores, places, room, most)
        changes = [(near[i]["user_id"], int(moved[i])) for i in np.flatnonzero(moved != places)]
        if not changes:
            break
        changed = F.broadcast(spark.createDataFrame(changes, "user_id string, new_place int"))
        plan = plan.join(changed, "user_id", "left").withColumn("place", F.coalesce("new_place", "place")).drop("new_place")
        plan = cut_lineage(plan, "campaign")
        if (room > 0).any():
            plan = cut_lineage(plan.where(F.col("place") < n).unionByName(_fill(plan.where(F.col("place") == n), prices, room)), "campaign")
    return plan.join(names, "place").select("user_id", "offer_id")
