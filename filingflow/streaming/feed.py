"""Structured Streaming jobs over the change feed of filing records.

The feed is a stream of JSON payload texts with an event id (delivery order) and an arrival time.
Each job reads it with a declared schema, parses payloads inside the JVM (``operators.records``)
and writes through a sink that survives restarts:

- the file sink of late events is exactly-once through its checkpoint and commit log;
- ``foreachBatch`` sinks (``bronze`` and ``quarantine``, dedup, hourly counts) write each
  micro-batch into a partition named after the batch id with a dynamic partition overwrite, so a
  batch replayed after a failure replaces its own output.

Every job runs with ``Trigger.AvailableNow``: it processes what has arrived, then stops; started
again on the same checkpoint it continues where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from filingflow.functions import event_time
from filingflow.functions.rows import PREFERRED_VERSIONS, version_priority
from filingflow.operators import records, reports, tables
from filingflow.schema import FEED_RECORD_COLUMNS, FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from filingflow.sources.lake import YEAR_PARTITION

LATE_AFTER = "2 days"
LATE_AFTER_SECONDS = 2 * 24 * 3600
REDELIVERY_HORIZON_SECONDS = 8 * 3600
BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class FeedPaths:
    """Sinks and checkpoints of the feed jobs under one root in the shared folder."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def stateful_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for a stateful stream whose state is split into ``state_partitions`` partitions
    (default: one per core of the cluster).

    A stream keeps its number of state partitions for life, so it is chosen here on purpose
    rather than inherited from a batch-oriented shuffle setting. The session is a clone sharing
    the same cluster; the caller's session settings are left as they are.
    """
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    clone = spark.newSession()
    clone.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return clone


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of (event_id, received_at, payload), read with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def parsed_events(feed: DataFrame) -> DataFrame:
    """Events with ``status`` (``ok`` or a quarantine reason), the payload and the parsed fields."""
    return records.parse_records(feed)


def ok_events(feed: DataFrame) -> DataFrame:
    """Parsed events whose payload is a JSON object, without the payload text."""
    return parsed_events(feed).where(F.col("status") == records.STATUS_OK).drop("status", "payload")


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch read in fewer partitions than the cluster has cores, spread over all of
    them; a batch that already spans enough files is left as it is, so no shuffle is added."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < cores:
        return batch.repartition(cores)
    return batch


def _run(writer, checkpoint: str, start: Callable):
    query = start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.awaitTermination()
    return query


# ------------------------------------------------------------------ landing parsed events


#: Times in JSON with all six places of their seconds.
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
BRONZE_COLUMNS = ["event_id", "received_at", *FEED_RECORD_COLUMNS]


def land_feed(spark: SparkSession, feed: DataFrame, paths: FeedPaths) -> None:
    """Land parsed events in ``bronze`` (gzip JSON lines partitioned by funding year) and broken
    payloads in ``quarantine`` (event id, arrival time, reason and the payload as received).

    One streaming query parses each micro-batch once and writes both outputs into partitions of
    that batch; a batch replayed after a failure replaces exactly its own output, so stopping and
    restarting at any point lands every event once.
    """
    def batch(events: DataFrame, batch_id: int) -> None:
        df = parsed_events(spread(events)).persist()
        try:
            good = df.where(F.col("status") == records.STATUS_OK).select(*BRONZE_COLUMNS)
            (
                good.withColumns({YEAR_PARTITION: F.col("funding_year"), BATCH_COLUMN: F.lit(batch_id)})
                .write.mode("overwrite")
                .options(partitionOverwriteMode="dynamic", compression="gzip", timestampFormat=EXACT_TIME)
                .partitionBy(YEAR_PARTITION, BATCH_COLUMN)
                .json(paths.sink("bronze"))
            )
            bad = df.where(F.col("status") != records.STATUS_OK).select(
                "event_id", "received_at", F.col("status").alias("reason"), "payload"
            )
            _write_batch(bad, paths.sink("quarantine"), batch_id)
        finally:
            df.unpersist()

    _run(feed.writeStream.foreachBatch(batch), paths.checkpoint("landing"), lambda w: w.start())


def read_bronze(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Landed events read back in the declared schema."""
    schema = ok_events(spark.createDataFrame([], FEED_SCHEMA)).schema
    schema = schema.add(BATCH_COLUMN, "long")
    try:
        return spark.read.schema(schema).option("timestampFormat", EXACT_TIME).json(paths.sink("bronze")).select(*BRONZE_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema).select(*BRONZE_COLUMNS)


def read_quarantine(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    schema = "event_id long, received_at timestamp, reason string, payload string, batch_id long"
    try:
        return spark.read.schema(schema).parquet(paths.sink("quarantine")).drop(BATCH_COLUMN)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema).drop(BATCH_COLUMN)


# ------------------------------------------------------------------ stateless streams


def late_events(feed: DataFrame, late_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events that arrived more than ``late_seconds`` after their event time."""
    ev = ok_events(feed).select(
        "event_id",
        "application_number",
        event_time("last_modified_date_time").alias("event_time"),
        "received_at",
    )
    lateness = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return ev.where(
        F.col("event_time").isNotNull()
        & ((F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(late_seconds * 1_000_000))
    ).withColumn("lateness_hours", lateness.cast("double"))


def land_late_events(spark: SparkSession, feed: DataFrame, paths: FeedPaths) -> DataFrame:
    _run(late_events(feed).writeStream.format("parquet"), paths.checkpoint("late"), lambda w: w.start(paths.sink("late")))
    return spark.read.parquet(paths.sink("late"))


# ------------------------------------------------------------------ per-batch idempotent sinks


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, BATCH_COLUMN)
        .parquet(path)
    )


def dedup_payloads(spark: SparkSession, feed: DataFrame, paths: FeedPaths) -> DataFrame:
    """Keep each distinct payload once, at its first arrival (smallest arrival time, then event id).

    Each micro-batch picks the first copy of every payload exactly, then drops payloads already
    kept by earlier batches within the redelivery horizon (copies arrive at most 8 hours after the
    first, so older output need not be consulted). Output is partitioned by arrival day and batch,
    which bounds the lookup to the days the horizon reaches.
    """
    out = paths.sink("dedup")

    def batch(events: DataFrame, batch_id: int) -> None:
        df = parsed_events(spread(events)).where(F.col("status") == records.STATUS_OK).select(
            "event_id", "received_at", "payload"
        )
        df = df.persist()
        try:
            keep_first(df, batch_id)
        finally:
            df.unpersist()

    def keep_first(df: DataFrame, batch_id: int) -> None:
        first = (
            df.groupBy("payload")
            .agg(F.min(F.struct("received_at", "event_id")).alias("__first"))
            .select(F.col("__first.event_id").alias("event_id"), F.col("__first.received_at").alias("received_at"), "payload")
        )
        horizon = df.agg(F.min("received_at")).first()[0]
        if horizon is None:
            return
        try:
            earlier = spark.read.schema(
                "event_id long, received_at timestamp, payload string, day date, batch_id long"
            ).parquet(out)
            earlier = earlier.where(
                (F.col(BATCH_COLUMN) < batch_id)
                & (F.col("day") >= F.to_date(F.lit(horizon) - F.expr(f"INTERVAL {REDELIVERY_HORIZON_SECONDS} SECONDS")))
            ).select("payload")
            first = first.join(earlier, "payload", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
        _write_batch(first.withColumn("day", F.to_date("received_at")), out, batch_id, ("day",))

    _run(feed.writeStream.foreachBatch(batch), paths.checkpoint("dedup"), lambda w: w.start())
    try:
        return spark.read.parquet(out).select("event_id", "received_at", "payload")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "event_id long, received_at timestamp, payload string")


def hourly_arrivals(spark: SparkSession, feed: DataFrame, paths: FeedPaths) -> DataFrame:
    """Events and distinct applications per one-hour window of event time, late events left out.

    An update-mode aggregation per (window, application) with a 2-day watermark closes old
    windows; each batch's updated counts are appended to a log keyed by batch id, and the final
    result keeps the latest count per (window, application) before summing per window.
    """
    out = paths.sink("hourly")
    ev = ok_events(feed).select("application_number", "received_at", event_time("last_modified_date_time").alias("t"))
    kept = ev.where(
        F.col("t").isNotNull()
        & ((F.unix_micros("received_at") - F.unix_micros("t")) <= F.lit(LATE_AFTER_SECONDS * 1_000_000))
    )
    counts = (
        kept.withWatermark("t", LATE_AFTER)
        .groupBy(F.window("t", "1 hour").alias("w"), "application_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "application_number", "n")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, out, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(batch), paths.checkpoint("hourly"), lambda w: w.start())
    log = spark.read.schema("window_start timestamp, application_number string, n long, batch_id long").parquet(out)
    latest = Window.partitionBy("window_start", "application_number").orderBy(F.col(BATCH_COLUMN).desc())
    final = log.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1)
    return final.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("events"), F.count("application_number").alias("applications")
    )


# ------------------------------------------------------------------ choosing among states of one record


SOURCE_EVENT = "source_event"
DIGEST = "payload_digest"
SOURCE_FIELDS = [StructField(SOURCE_EVENT, LongType()), StructField(DIGEST, StringType())]


def sourced(events: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of parsed events, with the event id and a digest of the payload they came from."""
    return events.select(*columns, F.col("event_id").alias(SOURCE_EVENT), F.sha2("payload", 256).alias(DIGEST))


def leading(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Per ``key`` the rows that come first by ``order``, each payload once under its first event id.

    Only these can ever win, whatever arrives later, so they are all that has to be stored. Which of them
    wins is left open: an earlier delivery of a payload may still arrive and give it a smaller event id.
    """
    first = Window.partitionBy(key, DIGEST).orderBy(SOURCE_EVENT)
    top = df.withColumn("__r", F.rank().over(Window.partitionBy(key).orderBy(*order))).where("__r = 1")
    return top.withColumn("__r", F.row_number().over(first)).where("__r = 1").drop("__r")


def winning(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Per ``key`` one row: first by ``order``, then the one of the latest event; rows without an event rank last."""
    last = Window.partitionBy(key).orderBy(F.col(SOURCE_EVENT).desc_nulls_last())
    rows = leading(df, key, order).withColumn("__r", F.row_number().over(last)).where("__r = 1")
    return rows.drop("__r", SOURCE_EVENT, DIGEST)


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that batches write to; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ monthly average


def monthly_avg_stream(spark: SparkSession, feed: DataFrame, paths: FeedPaths, year: str) -> DataFrame:
    """Keep the monthly average of services requested of funding year ``year`` current.

    Each micro-batch adds only the records that can still be an application's preferred one. The average
    is computed from these when the stream has caught up, one record per application: of several states
    of one record the one modified last counts, then the one whose payload first arrived last. The result
    is the same in any order, in any batches and with repeated events.
    """
    out, kept = paths.sink("monthly"), paths.sink("monthly_records")
    order = [
        version_priority("form_version"), F.col("service_request_id").asc_nulls_last(), F.col("record_id").asc_nulls_last(),
        F.col("last_modified_date_time").desc_nulls_last(),
    ]
    columns = (
        "application_number", "form_version", "service_request_id", "record_id", "last_modified_date_time",
        "quantity", "entities", "certified_date_time",
    )

    def batch(events: DataFrame, batch_id: int) -> None:
        df = parsed_events(spread(events)).where((F.col("status") == records.STATUS_OK) & (F.col("funding_year") == year))
        df = sourced(df.where(F.col("form_version").isin(*PREFERRED_VERSIONS)), *columns)
        _write_batch(leading(df, "application_number", order), kept, batch_id)

    _run(feed.writeStream.foreachBatch(batch), paths.checkpoint("monthly"), lambda w: w.start())
    fields = [RAW_SCHEMA[c] for c in columns]
    found = _read_sink(spark, kept, StructType([*fields, *SOURCE_FIELDS, StructField(BATCH_COLUMN, LongType())]))
    preferred = winning(found, "application_number", order)
    reports.monthly_services(tables.with_total_services(preferred)).write.mode("overwrite").parquet(out)
    return spark.read.schema("month_name string, avg_services_requested double, month int").parquet(out)


# ------------------------------------------------------------------ batch views of the feed


RECORD_COLUMNS = [c for c in RAW_COLUMNS if c != "narrative"]
STORED_SCHEMA = StructType([*(RAW_SCHEMA[c] for c in RECORD_COLUMNS), *SOURCE_FIELDS])
#: The stored tables, the last one counting: ``folder`` has all events of batches up to ``upto``.
STORES_SCHEMA = "upto long, folder string"


def latest_first() -> list[Column]:
    return [F.col("last_modified_date_time").desc_nulls_last()]


def unsourced(stored: DataFrame) -> DataFrame:
    """Stored records as rows that no event brought."""
    return stored.select(*RECORD_COLUMNS, *(F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_FIELDS))


def merge_records(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Apply parsed events to stored records, keyed by record id, in one pass.

    A record replaces the stored one when its ``last_modified_date_time`` text is not earlier (NULL
    oldest); between events at equal times the larger event id wins, a redelivered payload keeping the id
    of its first arrival. New record ids are added; stored rows no event touches are kept. Applying events
    in any order, in any batches or twice gives the same records.
    """
    return winning(unsourced(stored).unionByName(sourced(events, *RECORD_COLUMNS)), "record_id", latest_first())


def store_records(records_df: DataFrame, paths: FeedPaths) -> None:
    """Start the stored records with one row per record id."""
    _add_store(leading(unsourced(records_df), "record_id", latest_first()), paths, -1)


def _add_store(rows: DataFrame, paths: FeedPaths, upto: int) -> None:
    """Write a stored table of its own; it counts from the moment it is listed, so a failure changes nothing."""
    spark, folder = rows.sparkSession, f"{paths.sink('records')}/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    spark.createDataFrame([(upto, folder)], STORES_SCHEMA).coalesce(1).write.mode("append").parquet(paths.sink("stores"))


def upsert_stream(spark: SparkSession, feed: DataFrame, paths: FeedPaths) -> None:
    """Keep the stored records current from the feed; broken payloads are skipped.

    A micro-batch writes only its own records, in a folder of its own. A batch replayed after a failure
    replaces that folder, and readers merge what all batches brought.
    """

    def batch(events: DataFrame, batch_id: int) -> None:
        df = parsed_events(spread(events)).where(F.col("status") == records.STATUS_OK)
        _write_batch(leading(sourced(df, *RECORD_COLUMNS), "record_id", latest_first()), paths.sink("record_events"), batch_id)

    _run(feed.writeStream.foreachBatch(batch), paths.checkpoint("upsert"), lambda w: w.start())


def _stored_rows(spark: SparkSession, paths: FeedPaths) -> tuple[DataFrame, int]:
    """The rows of the last stored table and of the batches after it, and the last batch."""
    store = spark.read.schema(STORES_SCHEMA).parquet(paths.sink("stores")).orderBy(F.desc("upto")).first()
    later = _read_sink(spark, paths.sink("record_events"), StructType([*STORED_SCHEMA.fields, StructField(BATCH_COLUMN, LongType())]))
    later = later.where(F.col(BATCH_COLUMN) > store["upto"])
    last = later.agg(F.max(BATCH_COLUMN)).first()[0]
    rows = spark.read.schema(STORED_SCHEMA).parquet(store["folder"]).unionByName(later.drop(BATCH_COLUMN))
    return rows, store["upto"] if last is None else last


def read_records(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The stored records with all events applied, one row per record id."""
    return winning(_stored_rows(spark, paths)[0], "record_id", latest_first())


def fold_events(spark: SparkSession, paths: FeedPaths) -> None:
    """Write the records of all batches so far into a new stored table, so that readers merge less.

    Not to be run while the stream is running.
    """
    rows, last = _stored_rows(spark, paths)
    _add_store(leading(rows, "record_id", latest_first()), paths, last)


def latest_per_application(events: DataFrame) -> DataFrame:
    """Each application's latest feed record: greatest modification text (NULL oldest), then event id."""
    ev = events.where(F.col("application_number").isNotNull())
    order = Window.partitionBy("application_number").orderBy(
        F.col("last_modified_date_time").desc_nulls_last(), F.col("event_id").desc()
    )
    return ev.withColumn("__r", F.row_number().over(order)).where(F.col("__r") == 1).drop("__r")


def cancellations(preferred: DataFrame, events: DataFrame) -> DataFrame:
    """Applications whose latest feed record is cancelled while their stored preferred row is not.

    Both sides hold one row per application, so the join is one-to-one.
    """
    latest = latest_per_application(events).where(F.col("fcc_form_470_status") == "Cancelled").select(
        "application_number", F.col("last_modified_date_time").alias("cancelled_at")
    )
    stored = preferred.where(F.col("application_number").isNotNull()).select(
        "application_number", F.col("fcc_form_470_status").alias("stored_status")
    )
    j = latest.join(stored, "application_number")
    return j.where(~F.col("stored_status").eqNullSafe(F.lit("Cancelled"))).select(
        "application_number", "stored_status", "cancelled_at"
    )


def schema_drift(feed: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Events per top-level key and JSON value kind, flagged when the pair matches the declared
    schema (the declared kind, or null)."""
    parsed = feed.where(records.is_json_object("payload")).select(records.parsed_payload("payload").alias("v"))
    pairs = parsed.select(F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("key", "value"))
    kinds = pairs.select("key", records.json_kind(F.col("value")).alias("json_type"))
    counts = kinds.groupBy("key", "json_type").agg(F.count(F.lit(1)).alias("events"))
    declared_kind = F.lit(None).cast("string")
    for k, t in declared.items():
        declared_kind = F.when(F.col("key") == F.lit(k), F.lit(t)).otherwise(declared_kind)
    flag = declared_kind.isNotNull() & ((F.col("json_type") == "null") | (F.col("json_type") == declared_kind))
    return counts.withColumn("declared", F.coalesce(flag, F.lit(False)))


def declared_kinds() -> dict[str, str]:
    """JSON kind of each declared record field: number for the record id, object for the
    document, string for the rest."""
    kinds = {}
    for c in FEED_RECORD_COLUMNS:
        kinds[c] = "number" if c == "record_id" else ("object" if c == "rfp_documents" else "string")
    return kinds

