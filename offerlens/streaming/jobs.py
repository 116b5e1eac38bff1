"""Structured Streaming jobs over the event log and the request queue.

Each job reads its input with ``readStream`` and a declared schema, keeps its
progress in a checkpoint folder, and writes through an exactly-once sink:

- stateless jobs (ingest, routing) use the file sink, whose commit log hides
  files of unfinished batches from readers;
- jobs that keep aggregates up to date upsert changed keys by appending
  them, stamped with the batch id, to a versioned table; readers take the
  newest version of each key, so a batch replayed after a restart writes
  identical rows and changes nothing;
- jobs that count events keep a table per batch of what was new in it
  (:func:`unseen`), so a restart reads a finished table instead of writing it
  again, and no store has to look up every event by itself.

With ``checkpoint_dir`` left out a fresh folder of the shared root is used;
passing the same folder again resumes where the last run stopped.  The jobs
run with ``availableNow`` triggers, processing what has arrived and then
stopping, which suits both scheduled runs and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.payload import truncate_toward_zero
from offerlens.operators import events as ev
from offerlens.operators import recommend as rec
from offerlens.plans import ingest
from offerlens.plans.context import Tables
from offerlens.sources import tables
from offerlens.sources.storage import complete, list_folders, new_run_dir, write_once

# Start of the campaign: event times are whole hours counted from here.
CAMPAIGN_START = "2026-01-05T00:00:00Z"
# Events ingested more than this long after their hour ended count as late.
LATENESS_LIMIT_HOURS = 72
# A micro-batch takes files up to this size, so a backlog of many small files needs few batches.
BATCH_BYTES = 512 * 1024 * 1024
# State is kept on the executors' disks, since it grows with the log, and each batch saves its changes alone.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # An executor's stores share this memory. Small write buffers leave each store a whole one; with less, nearly
    # every row is flushed to a file of its own, and later lookups have to search all of them.
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1500",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    # Counting rows would look up each key once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream(spark: SparkSession, data_dir: str, name: str, order_col: str) -> DataFrame:
    """A table read as a stream, oldest file first, in micro-batches of up to ``BATCH_BYTES``.

    A table stored as a folder of files is watched as a folder; a table
    stored as a single file is watched through its parent folder, filtered
    to that file name.  ``order_col`` is the arrival-time column the files
    are written in.
    """
    path = tables.table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES).option("latestFirst", False)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _folders(spark: SparkSession, job: str, checkpoint_dir: str | None) -> tuple[str, str]:
    base = checkpoint_dir or new_run_dir(spark, job)
    return f"{base}/checkpoint", f"{base}/table"


def _run(spark: SparkSession, writer) -> None:
    """Run a stream over what has arrived; a state store that the session names is left as it is."""
    ours = {} if spark.conf.get(next(iter(STATE_STORE)), None) else {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for key in ours:
            spark.conf.unset(key)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(rows: DataFrame, job: str, checkpoint_dir: str | None) -> DataFrame:
    """Run a stream whose rows never change into a table of files, and read that table."""
    ckpt, table = _folders(rows.sparkSession, job, checkpoint_dir)
    _run(rows.sparkSession, rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt).option("path", table))
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


def deduped_events(spark: SparkSession, data_dir: str, arrival_clock: bool = False) -> DataFrame:
    """Parsed events of the log stream with redeliveries dropped across batches.

    Every ``seq`` seen is remembered, because files may come in any order and
    an event that comes late must not be lost.  With ``arrival_clock`` the latest
    arrival is the stream's watermark, for jobs that wait for a moment to pass.
    """
    raw = _stream(spark, data_dir, "offer_transcript", "ingested_at")
    if arrival_clock:
        raw = raw.withWatermark("ingested_at", "0 seconds")
    # Payloads are parsed after the shuffle, so a batch of few files is parsed by all cores.
    single = raw.select("seq", "person", "event", "value", "time", "ingested_at").dropDuplicates(["seq"])
    return ev.parse_payload(single).select(*ev.PREPARED_COLUMNS)


def batch_tables(spark: SparkSession, folder: str, last: int | None = None) -> list[str]:
    """The finished tables of a folder that has one per batch, up to the batch ``last``."""
    numbers = sorted(int(name) for name in list_folders(spark, folder) if name.isdigit())
    return [f"{folder}/{n}" for n in numbers if (last is None or n <= last) and complete(spark, f"{folder}/{n}")]


def unseen(rows: DataFrame, keys: list[str], spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The rows of a batch whose keys ``folder`` does not have from earlier batches.

    Only the range that the batch covers is read there, so deliveries in order hardly look back.
    """
    earlier = batch_tables(spark, folder, batch_id - 1)
    if not earlier:
        return rows
    low, high = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
    known = rows.sparkSession.read.parquet(*earlier).where(F.col(keys[0]).between(F.lit(low), F.lit(high)))
    return rows.join(known.select(*keys), keys, "left_anti")


def new_events(log: DataFrame, spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The events of a batch, each once, that no earlier batch had."""
    return unseen(ev.drop_copies(log, ["seq"]), ["seq"], spark, folder, batch_id)


def latest_versions(table: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key of a versioned upsert table."""
    values = [c for c in table.columns if c not in keys and c != "batch_id"]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_ingest_transcript(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Validate events as they arrive into accepted and quarantined partitions."""
    ckpt, table = _folders(spark, "stream_ingest_transcript", checkpoint_dir)
    validated = ingest.validate(deduped_events(spark, data_dir)).withColumn(
        "status", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantine"))
    )
    _run(
        spark,
        validated.writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .partitionBy("status")
        .outputMode("append")
        .option("path", table)
    )
    return spark.read.parquet(table).drop("status")


def stream_spend_stats(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Keep per-customer spend statistics current; changed customers are upserted."""
    ckpt, table = _folders(spark, "stream_spend_stats", checkpoint_dir)
    tx = ev.transactions(deduped_events(spark, data_dir))
    running = tx.groupBy("user_id").agg(
        F.count("amount_units").alias("n_transactions"),
        F.avg("amount_units").alias("average_transaction"),
        F.stddev_samp("amount_units").alias("stddev_transaction"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table)

    _run(spark, running.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(upsert))
    current = latest_versions(spark.read.parquet(table), ["user_id"])
    profiles = tables.read_profiles(spark, data_dir).select(F.col("id").alias("user_id"))
    return profiles.join(current, "user_id", "left").select(
        "user_id",
        F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("average_transaction", F.lit(0.0)).alias("average_transaction"),
        F.coalesce(F.nanvl("stddev_transaction", F.lit(None)), F.lit(0.0)).alias("stddev_transaction"),
    )


def stream_yield_matrix(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Maintain observed yields; each batch merges the cells of the customers it mentions.

    Each batch leaves its customers' spending, receipts and completions of catalogued
    offers as sums, and the sums of all batches give a customer's cells.  Offers are
    kept apart, received or not, so an offer's first receipt changes one row and not the
    cells of everyone who completed it.
    """
    base = checkpoint_dir or new_run_dir(spark, "stream_yield_matrix")
    t = Tables(spark, data_dir)
    known = t.profiles.select(F.col("id").alias("user_id"), F.lit(0.0).alias("no_spend"))
    offers = t.catalogue.select(F.col("offer_id").alias("first_value"), F.lit(True).alias("catalogued"))
    received = F.col("event") == ev.RECEIVED
    offer = F.when(F.col("catalogued"), F.col("first_value"))
    facts = {
        "received": received,
        "received_offer": F.when(received, offer),
        "completed": F.when((F.col("event") == ev.COMPLETED) & (F.col("key") == "offer_id"), offer),
        "units": F.when(F.col("event") == ev.TRANSACTION, truncate_toward_zero(F.col("amount"))),
    }

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parse_payload(new_events(batch, spark, f"{base}/events", batch_id)).join(F.broadcast(offers), "first_value", "left")
        write_once(parsed.select("seq", F.col("person").alias("user_id"), *[c.alias(name) for name, c in facts.items()]), f"{base}/events/{batch_id}")
        events = spark.read.parquet(f"{base}/events/{batch_id}")
        write_once(events.select(F.col("received_offer").alias("offer_id")).where("offer_id is not null").distinct(), f"{base}/offers/{batch_id}")
        own = events.where("user_id is not null").groupBy("user_id").agg(
            F.bool_or("received").alias("received"), F.collect_set("completed").alias("completed"), F.sum(F.col("units").cast("double")).alias("spent"), F.count("units").alias("n_spent")
        )
        own = write_once(own, f"{base}/customers/{batch_id}")
        sums = spark.read.parquet(*batch_tables(spark, f"{base}/customers", batch_id))
        if batch_id:
            sums = sums.join(own.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(
                F.bool_or("received").alias("received"), F.array_distinct(F.flatten(F.collect_list("completed"))).alias("completed"), F.sum("spent").alias("spent"), F.sum("n_spent").alias("n_spent")
            )
        mean_spend = F.when(F.col("no_spend").isNotNull(), F.coalesce(F.try_divide("spent", "n_spent"), F.col("no_spend")))
        cells = sums.where("received").select("user_id", F.explode("completed").alias("offer_id"), "spent", "n_spent").join(known, "user_id", "left")
        write_once(cells.select("user_id", "offer_id", mean_spend.alias("mean_spend"), F.lit(batch_id).alias("batch_id")), f"{base}/cells/{batch_id}")

    log = _stream(spark, data_dir, "offer_transcript", "ingested_at").where(F.col("event").isin(ev.RECEIVED, ev.COMPLETED, ev.TRANSACTION)).select("seq", "person", "event", "value")
    _run(spark, log.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(merge))
    eligible = spark.read.parquet(*batch_tables(spark, f"{base}/offers")).distinct().join(t.catalogue, "offer_id")
    cells = latest_versions(spark.read.parquet(*batch_tables(spark, f"{base}/cells")), ["user_id", "offer_id"])
    return cells.join(F.broadcast(eligible), "offer_id").select("user_id", "offer_id", (F.col("difficulty") - F.col("mean_spend")).alias("yield"))


def stream_hourly_event_counts(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Events per hour of occurrence and name, with late arrivals counted apart.

    An event is late when it arrives more than the lateness limit after its hour
    ends.  An hour's counts are published to the ``hours`` table of the run folder once
    an arrival shows that the limit has passed, and again only if a late event changes them.
    The ``open`` folder has the counts that each batch adds; their sums are the result.
    """
    base = checkpoint_dir or new_run_dir(spark, "stream_hourly_event_counts")
    keys = ["window_start", "event"]
    start = F.timestamp_add("HOUR", F.col("time"), F.lit(CAMPAIGN_START).cast("timestamp"))
    limit_end = F.timestamp_add("HOUR", F.lit(LATENESS_LIMIT_HOURS + 1), F.col("window_start"))
    late = F.coalesce(F.col("ingested_at") > limit_end, F.lit(False))
    totals = [F.sum(name).alias(name) for name in ("n_events", "n_late")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        single = new_events(batch, spark, f"{base}/events", batch_id)
        write_once(single, f"{base}/events/{batch_id}")
        counts = spark.read.parquet(f"{base}/events/{batch_id}").groupBy(*keys).agg(
            F.sum((~late).cast("long")).alias("n_events"), F.sum(late.cast("long")).alias("n_late"), F.max("ingested_at").alias("last_arrival")
        )
        write_once(counts.withColumn("batch_id", F.lit(batch_id)), f"{base}/open/{batch_id}")
        known, mine = spark.read.parquet(*batch_tables(spark, f"{base}/open", batch_id)), F.col("batch_id") == batch_id
        before, now = known.agg(F.max(F.when(~mine, F.col("last_arrival"))), F.max("last_arrival")).first()
        # Hours whose limit passes with this batch, and hours published earlier that it changes.
        passes_now = F.coalesce(limit_end >= F.lit(before).cast("timestamp"), F.lit(True))
        hours = known.groupBy(*keys).agg(*totals, F.bool_or(mine).alias("changed"))
        due = hours.where((limit_end < F.lit(now).cast("timestamp")) & (F.col("changed") | passes_now)).drop("changed")
        due.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{base}/hours")

    log = _stream(spark, data_dir, "offer_transcript", "ingested_at").select("seq", start.alias("window_start"), "event", "ingested_at")
    _run(spark, log.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(publish))
    return spark.read.parquet(*batch_tables(spark, f"{base}/open")).groupBy(*keys).agg(*totals)


def stream_offer_activity(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Daily receipts, views, completions and customers per offer, kept current.

    Each batch counts its new events, and the customers that a day and offer did not have
    before; the sums of these counts are the result.
    """
    base = checkpoint_dir or new_run_dir(spark, "stream_offer_activity")
    keys = ["day", "offer_id"]
    columns = {ev.RECEIVED: "n_received", ev.VIEWED: "n_viewed", ev.COMPLETED: "n_completed", "customer": "n_customers"}
    day = F.date_add(F.lit(CAMPAIGN_START[:10]).cast("date"), F.floor(F.col("time") / 24).cast("int"))

    def count(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parse_payload(new_events(batch, spark, f"{base}/events", batch_id)).where((F.col("key") == "offer_id") & F.col("first_value").isNotNull())
        write_once(parsed.select("seq", day.alias("day"), F.col("first_value").alias("offer_id"), "event", "person"), f"{base}/events/{batch_id}")
        events = spark.read.parquet(f"{base}/events/{batch_id}")
        people = unseen(events.where("person is not null").select(*keys, "person").distinct(), [*keys, "person"], spark, f"{base}/customers", batch_id)
        people = write_once(people, f"{base}/customers/{batch_id}")
        marks = events.select(*keys, "event").unionByName(people.select(*keys, F.lit("customer").alias("event")))
        counts = marks.groupBy(*keys).agg(*[F.count_if(F.col("event") == kind).alias(name) for kind, name in columns.items()])
        write_once(counts, f"{base}/counts/{batch_id}")

    log = _stream(spark, data_dir, "offer_transcript", "ingested_at").where(F.col("event").isin(ev.RECEIVED, ev.VIEWED, ev.COMPLETED)).select("seq", "person", "event", "value", "time")
    _run(spark, log.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(count))
    return spark.read.parquet(*batch_tables(spark, f"{base}/counts")).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in columns.values()])


def stream_route_requests(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Route requests as they arrive against the model users fixed before the stream starts.

    Invalid requests land in the ``strategy=invalid`` partition, the
    request quarantine.
    """
    ckpt, table = _folders(spark, "stream_route_requests", checkpoint_dir)
    t = Tables(spark, data_dir)
    users = t.users.select("user_id")
    requests = _stream(spark, data_dir, "rec_requests", "requested_at")
    routed = rec.route_requests(requests, users).select("request_id", "user_id", "confidence", "strategy")
    _run(
        spark,
        routed.writeStream.format("parquet").outputMode("append").partitionBy("strategy")
        .option("checkpointLocation", ckpt).option("path", table)
    )
    return spark.read.parquet(table).select("request_id", "user_id", "confidence", "strategy")


def stream_recommend_requests(spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Answer requests as they arrive with the latest trained model."""
    from offerlens.plans.model import fit

    base = checkpoint_dir or new_run_dir(spark, "stream_recommend_requests")
    t = Tables(spark, data_dir)
    model = fit(t, run_dir=f"{base}/model", write_clean_tables=False)
    user_scores = model.user_scores()
    popular = model.popular()
    median_sigma = model.median_sigma
    users = model.users.select("user_id")

    def answer(batch: DataFrame, batch_id: int) -> None:
        routed = rec.route_requests(batch, users)
        out = rec.recommend(routed, user_scores, popular, median_sigma)
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{base}/table")

    requests = _stream(spark, data_dir, "rec_requests", "requested_at")
    _run(spark, requests.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(answer))
    answers = spark.read.parquet(f"{base}/table")
    return answers.drop("batch_id").distinct().select(
        "request_id", "user_id", "strategy", "rank", "offer_id", F.col("score").alias("predicted_yield"), "probability"
    )
