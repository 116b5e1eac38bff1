"""Cleaning and slicing of the promotion event log.

The raw log carries each payload as JSON text, and may hold repeated
deliveries of an event: rows with equal ``seq`` are copies of one event and
count once.  :func:`prepare_events` parses every payload exactly once and
removes the copies, producing the narrow, typed event table that every other
function here reads.  Parsing JSON is the most expensive step of the whole
pipeline, so jobs that read the prepared table several times write it once.

Prepared columns: ``seq``, ``person``, ``event``, ``time``, ``ingested_at``,
``key`` (first payload key, ``offer id`` respelled ``offer_id``),
``first_value`` (first payload value as text, numbers as written),
``is_number``, ``is_string`` and ``amount`` (the first value as a double when
it is a JSON number).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.payload import (
    FIRST_NUMBER_PATTERN,
    FIRST_STRING_PATTERN,
    OFFER_KEY_ALIASES,
    PLAIN_PATTERN,
    truncate_toward_zero,
)
from offerlens.sources.storage import cut_lineage

TRANSACTION = "transaction"
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
EVENT_NAMES = (TRANSACTION, RECEIVED, VIEWED, COMPLETED)

# Up to this many repeated events are sent to every task (some 80 MB); more are joined in parts.
MAX_BROADCAST_COPIES = 2_000_000

PREPARED_COLUMNS = [
    "seq",
    "person",
    "event",
    "time",
    "ingested_at",
    "key",
    "first_value",
    "is_number",
    "is_string",
    "amount",
]


def parse_payload(log: DataFrame) -> DataFrame:
    """Add the payload columns; only payloads that are not plain go through the JSON reader, once per row."""
    plain = F.col("_plain")
    marked = log.withColumn("_plain", F.coalesce(F.col("value").rlike(PLAIN_PATTERN), F.lit(False)))
    staged = marked.withColumns(
        {
            "_map": F.from_json(F.when(~plain, F.col("value")), "map<string,string>"),
            "_quoted": F.when(plain, F.split("value", '"', 5)),
        }
    )
    # A plain payload's quotes enclose its first key and then, if that is a string, its first value; a number stands between them.
    between = F.btrim(F.get("_quoted", F.lit(2)), F.lit(" :,}"))
    staged = staged.withColumns(
        {
            "_key": F.coalesce(F.get("_quoted", F.lit(1)), F.try_element_at(F.map_keys("_map"), F.lit(1))),
            "_number": F.when(plain, between).otherwise(F.regexp_extract(F.col("value"), FIRST_NUMBER_PATTERN, 1)),
        }
    )
    raw_key = F.col("_key")
    key = raw_key
    for alias, canonical in OFFER_KEY_ALIASES.items():
        key = F.when(raw_key == alias, F.lit(canonical)).otherwise(key)
    has_key = raw_key.isNotNull()
    is_number = has_key & (F.col("_number") != "")
    is_string = has_key & F.when(plain, F.col("_number") == "").otherwise(F.col("value").rlike(FIRST_STRING_PATTERN))
    first_value = F.when(is_number, F.col("_number")).otherwise(
        F.when(has_key, F.coalesce(F.get("_quoted", F.lit(3)), F.try_element_at(F.map_values("_map"), F.lit(1))))
    )
    return staged.withColumns(
        {
            "key": key,
            "first_value": first_value,
            "is_number": F.coalesce(is_number, F.lit(False)),
            "is_string": F.coalesce(is_string, F.lit(False)),
        }
    ).withColumn("amount", F.when(F.col("is_number"), F.col("first_value").try_cast("double"))).drop(
        "_plain", "_map", "_quoted", "_key", "_number"
    )


def drop_copies(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The events of a log without copies: rows of equal ``seq`` that agree in ``keys`` (default: in every column).

    Copies are rare, so the repeated numbers are found first, from ``seq`` alone, and only
    their rows are compared.  All others are dealt evenly over the cores, however few
    files the log has, for the costly steps that follow.
    """
    counts = log.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    repeated = cut_lineage(counts.where("n > 1 and seq is not null").select("seq"), "repeated")
    if repeated.count() <= MAX_BROADCAST_COPIES:
        repeated = F.broadcast(repeated)
    dealt = log.where("seq is not null").repartition(4 * log.sparkSession.sparkContext.defaultParallelism, "seq")
    single, copies = (dealt.join(repeated, "seq", kind) for kind in ("left_anti", "left_semi"))
    parts = [single, copies.dropDuplicates(keys), log.where("seq is null").dropDuplicates(keys)]
    return reduce(DataFrame.unionByName, parts).select(*log.columns)


def write_events(log: DataFrame) -> DataFrame:
    """As :func:`prepare_events`, written once for jobs that read the events several times."""
    single = drop_copies(log.select("seq", "person", "event", "value", "time", "ingested_at"))
    return cut_lineage(parse_payload(single).select(*PREPARED_COLUMNS))


def prepare_events(log: DataFrame, *names: str) -> DataFrame:
    """Parsed, copy-free event table (see the module docstring for its columns).

    With ``names``, only events of these names; that filter reaches the scan.
    Copies of an event agree in every column, so a hash ``distinct`` removes
    them.  Events are dealt by ``seq`` first, which spreads even a customer holding a
    large share of the log: copies are rare, so looking for them in each file
    before the shuffle would fill memory and save nothing.  Payloads are parsed after
    that shuffle, so a log of a few large files is still parsed by all cores.
    """
    wanted = log.where(F.col("event").isin(*names)) if names else log
    single = wanted.select("seq", "person", "event", "value", "time", "ingested_at").repartition("seq").distinct()
    return parse_payload(single).select(*PREPARED_COLUMNS)


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` of a raw log; copies agree in every column."""
    return log.distinct()


def clean_transcript(events: DataFrame) -> DataFrame:
    """The flattened log: ``user_id`` for ``person``, payload unpacked to ``key`` and ``value``.

    Every event is kept, whatever its name, person or payload.
    """
    return events.select(
        "seq", F.col("person").alias("user_id"), "event", "key", F.col("first_value").alias("value"), "time"
    )


def filter_events(events: DataFrame, name: str = RECEIVED) -> DataFrame:
    """Events of one exact name with their unpacked payload."""
    return events.where(F.col("event") == F.lit(name)).select(
        "seq", F.col("person").alias("user_id"), "key", F.col("first_value").alias("value"), "time"
    )


def transactions(events: DataFrame) -> DataFrame:
    """Transactions whose first payload value is a JSON number.

    Columns ``seq``, ``user_id``, ``amount`` and ``amount_units`` (the amount
    truncated toward zero).
    """
    return events.where((F.col("event") == F.lit(TRANSACTION)) & F.col("amount").isNotNull()).select(
        "seq",
        F.col("person").alias("user_id"),
        "amount",
        truncate_toward_zero(F.col("amount")).alias("amount_units"),
    )


def offer_events(events: DataFrame, name: str) -> DataFrame:
    """Events of one name whose payload key is ``offer_id``: ``seq``, ``user_id``, ``offer_id``, ``time``."""
    return events.where((F.col("event") == F.lit(name)) & (F.col("key") == F.lit("offer_id"))).select(
        "seq", F.col("person").alias("user_id"), F.col("first_value").alias("offer_id"), "time"
    )


def received_values(events: DataFrame) -> DataFrame:
    """Receipts with their first payload value, whatever the key: ``user_id``, ``value``."""
    return events.where(F.col("event") == F.lit(RECEIVED)).select(
        F.col("person").alias("user_id"), F.col("first_value").alias("value")
    )


def head_tail(log: DataFrame, n: int = 5, end: str = "head") -> DataFrame:
    """The first or last ``n`` events of a raw log in ``seq`` order, numbered from 1.

    ``orderBy(...).limit(m)`` is planned as a per-partition top-m and a merge
    of at most ``m`` rows per partition, so no task sees the whole log.
    Copies of an event are dropped from those few rows; if copies leave
    fewer than ``n`` events, ``m`` doubles until ``n`` distinct events are
    found or the log is exhausted.
    """
    if end not in ("head", "tail"):
        raise ValueError("end must be 'head' or 'tail'")
    cols = ["seq", "person", "event", "value", "time"]
    order = F.col("seq").asc() if end == "head" else F.col("seq").desc()
    narrow = log.select(*cols)
    m = max(2 * n, 1)
    while True:
        rows = narrow.orderBy(order).limit(m).collect()
        distinct = {}
        for r in rows:
            distinct.setdefault(r["seq"], r)
        if len(distinct) >= n or len(rows) < m:
            break
        m *= 2
    seqs = sorted(distinct, reverse=(end == "tail"))[:n]
    picked = sorted(seqs)
    data = [(i + 1, *[distinct[s][c] for c in cols]) for i, s in enumerate(picked)]
    return log.sparkSession.createDataFrame(
        data, "position int, seq bigint, person string, event string, value string, time bigint"
    )


def enrich_events(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Each event with its person's mean spend (null without a profile).

    ``spend`` holds ``user_id`` and ``average_transaction`` for profiled
    customers.  A customer holding a large share of the log lands in one
    join partition; AQE's skew handling splits it, since the other side
    holds a single row per customer.
    """
    return events.join(
        spend.select(F.col("user_id").alias("person"), "average_transaction"), "person", "left"
    ).select("seq", F.col("person").alias("user_id"), "event", "time", "average_transaction")
