"""Queries over the change feed: streaming landings and batch views of the parsed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.functions import iso_date
from filingflow.operators import records, tables
from filingflow.operators.versions import preferred_version
from filingflow.plans import _sql
from filingflow.plans._sources import read_feed, read_filings
from filingflow.plans.core import preferred_filings
from filingflow.schema import FEED_RECORD_COLUMNS, FEED_RECORD_FIELDS
from filingflow.session import run_dir
from filingflow.streaming import feed as streams

FEED_YEAR = "2026"


def feed_path(data_dir: str) -> str:
    """The feed table as a stream source path (a glob matching exactly its one file or folder)."""
    return f"{data_dir.rstrip('/')}/filing_feed.parque[t]"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.read_feed_stream(spark, feed_path(data_dir))


def _paths(spark: SparkSession, job: str) -> streams.FeedPaths:
    return streams.FeedPaths(run_dir(spark, job))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payloads that are JSON objects as rows of the declared record fields."""
    parsed = records.parse_records(read_feed(spark, data_dir), keep=("event_id",))
    return parsed.where(F.col("status") == records.STATUS_OK).drop("status", "payload")


def feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the raw layer by funding year (broken payloads quarantined) and read it back."""
    paths = _paths(spark, "feed-bronze")
    streams.land_feed(spark, _stream(spark, data_dir), paths)
    return streams.read_bronze(spark, paths)


def feed_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events whose payload is not a JSON object, with the reason, after the stream drains."""
    paths = _paths(spark, "feed-quarantine")
    streams.land_feed(spark, _stream(spark, data_dir), paths)
    return streams.read_quarantine(spark, paths)


def feed_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsed payload once, at its first arrival."""
    session = streams.stateful_session(spark)
    return streams.dedup_payloads(session, _stream(session, data_dir), _paths(spark, "feed-dedup"))


def feed_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and applications per hour of event time, events over two days late left out."""
    session = streams.stateful_session(spark)
    return streams.hourly_arrivals(session, _stream(session, data_dir), _paths(spark, "feed-hourly"))


def feed_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that arrived more than two days after their event time."""
    return streams.land_late_events(spark, _stream(spark, data_dir), _paths(spark, "feed-late"))


def feed_monthly_avg_stream(spark: SparkSession, data_dir: str, year: str = FEED_YEAR) -> DataFrame:
    """Monthly average of services requested of funding year ``year``, kept current from the feed."""
    return streams.monthly_avg_stream(spark, _stream(spark, data_dir), _paths(spark, "feed-monthly"), year)


def feed_upsert_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application table after merging every feed record into the stored records.

    The stored records start as the filings, one row per record id; the feed is applied as a stream,
    and the application table is then normalised from the records as they stand.
    """
    paths = _paths(spark, "feed-upsert")
    streams.store_records(read_filings(spark, data_dir), paths)
    streams.upsert_stream(spark, _stream(spark, data_dir), paths)
    return tables.rfp_table(preferred_version(streams.read_records(spark, paths)))


def feed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications cancelled by their latest feed record while their stored preferred row is not."""
    events = records.parse_records(read_feed(spark, data_dir))
    events = events.where(F.col("status") == records.STATUS_OK)
    return streams.cancellations(preferred_filings(spark, data_dir), events)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys and JSON value kinds of feed payloads, against the declared record schema."""
    return streams.schema_drift(read_feed(spark, data_dir), streams.declared_kinds())


# ------------------------------------------------------------------ result SQL


def _field_sql(name: str, dtype) -> str:
    if name == "record_id":
        return "TRY_CAST(j->>'$.record_id' AS BIGINT) AS record_id"
    if name == "rfp_documents":
        return (
            "CASE json_type(j, '$.rfp_documents') WHEN 'OBJECT' THEN {'url': j->>'$.rfp_documents.url'} "
            "WHEN 'VARCHAR' THEN {'url': j->>'$.rfp_documents'} END AS rfp_documents"
        )
    return f"j->>'$.{name}' AS {name}"


_FIELDS_SQL = ",\n       ".join(_field_sql(n, t) for n, t in FEED_RECORD_FIELDS)
_FIELD_NAMES = ", ".join(FEED_RECORD_COLUMNS)

# Parsed feed: every event with its status, and the fields of the events that parsed.
_FEED_SQL = f"""
raw AS (
  SELECT event_id, received_at, payload,
         CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN regexp_matches(payload, '^\\s*$') THEN 'empty_payload'
              WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT' THEN 'ok'
              ELSE 'malformed' END AS status
  FROM filing_feed
), ev AS (
  SELECT event_id, received_at,
       {_FIELDS_SQL}
  FROM (SELECT event_id, received_at, CAST(payload AS JSON) AS j FROM raw WHERE status = 'ok')
), firsts AS (
  SELECT * FROM ev WHERE event_id IN (SELECT min(event_id) FROM raw WHERE status = 'ok' GROUP BY payload)
)
"""

RECORDS_TO_TABLE_SQL = f"WITH {_FEED_SQL} SELECT event_id, {_FIELD_NAMES} FROM ev"
FEED_TO_BRONZE_SQL = f"WITH {_FEED_SQL} SELECT event_id, received_at, {_FIELD_NAMES} FROM ev"
FEED_PARSE_QUARANTINE_SQL = (
    f"WITH {_FEED_SQL} SELECT event_id, received_at, status AS reason, payload FROM raw WHERE status <> 'ok'"
)
FEED_DEDUP_STREAM_SQL = f"""
WITH {_FEED_SQL}
SELECT event_id, received_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, event_id) AS rn FROM raw WHERE status = 'ok'
) WHERE rn = 1
"""

_EVENT_TIME_SQL = (
    "CASE WHEN regexp_matches(last_modified_date_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$') "
    "THEN TRY_CAST(last_modified_date_time AS TIMESTAMPTZ) "
    "ELSE TRY_CAST(last_modified_date_time || 'Z' AS TIMESTAMPTZ) END"
)

FEED_LATE_EVENTS_SQL = f"""
WITH {_FEED_SQL}, t AS (SELECT event_id, application_number, {_EVENT_TIME_SQL} AS event_time, received_at FROM ev)
SELECT event_id, application_number, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS lateness_hours
FROM t WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > CAST({streams.LATE_AFTER_SECONDS} AS BIGINT) * 1000000
"""

FEED_HOURLY_ARRIVALS_SQL = f"""
WITH {_FEED_SQL}, t AS (SELECT application_number, {_EVENT_TIME_SQL} AS event_time, received_at FROM ev)
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS events, count(DISTINCT application_number) AS applications
FROM t WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) <= CAST({streams.LATE_AFTER_SECONDS} AS BIGINT) * 1000000
GROUP BY 1
"""

FEED_MONTHLY_AVG_STREAM_SQL = f"""
WITH {_FEED_SQL}, p AS (
  SELECT * FROM firsts WHERE form_version IN ('Current', 'Original') AND funding_year = '{FEED_YEAR}'
  QUALIFY row_number() OVER (PARTITION BY application_number
                             ORDER BY form_version, service_request_id NULLS LAST, record_id NULLS LAST,
                                      last_modified_date_time DESC NULLS LAST, event_id DESC) = 1
)
SELECT {_sql.month_name('month')} AS month_name, {_sql.round_avg_int('t', 0)} AS avg_services_requested, month
FROM (SELECT {_sql.month_of('certified_date_time')} AS month, {_sql.total_services()} AS t FROM p)
GROUP BY month
"""

FEED_UPSERT_FILINGS_SQL = f"""
WITH {_FEED_SQL},
stored AS (SELECT DISTINCT {_FIELD_NAMES} FROM filings),
merged AS (
  SELECT * EXCLUDE (__ev, __rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
                                 ORDER BY last_modified_date_time DESC NULLS LAST, __ev DESC NULLS LAST) AS __rn
    FROM (SELECT {_FIELD_NAMES}, CAST(NULL AS BIGINT) AS __ev FROM stored
          UNION ALL SELECT {_FIELD_NAMES}, event_id AS __ev FROM firsts)
  ) WHERE __rn = 1
)
SELECT {_sql.RFP_SELECT} FROM ({_sql.preferred(source='merged')})
"""

FEED_CANCELLATIONS_SQL = f"""
WITH {_FEED_SQL},
latest AS (
  SELECT * FROM (
    SELECT application_number, fcc_form_470_status, last_modified_date_time,
           row_number() OVER (PARTITION BY application_number
                              ORDER BY last_modified_date_time DESC NULLS LAST, event_id DESC) AS rn
    FROM ev WHERE application_number IS NOT NULL
  ) WHERE rn = 1 AND fcc_form_470_status = 'Cancelled'
), p AS ({_sql.preferred()})
SELECT l.application_number, p.fcc_form_470_status AS stored_status, l.last_modified_date_time AS cancelled_at
FROM latest l JOIN p ON p.application_number = l.application_number
WHERE p.fcc_form_470_status IS DISTINCT FROM 'Cancelled'
"""


def _schema_drift_sql() -> str:
    declared = streams.declared_kinds()
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in declared.items())
    return f"""
    WITH {_FEED_SQL},
    objs AS (SELECT CAST(payload AS JSON) AS j FROM raw WHERE status = 'ok'),
    pairs AS (
      SELECT k AS key,
             CASE json_type(j, '$."' || k || '"')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
               WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
      FROM objs, unnest(json_keys(j)) AS t(k)
    )
    SELECT key, json_type, count(*) AS events,
           coalesce((CASE key {cases} END) IS NOT NULL AND (json_type = 'null' OR json_type = (CASE key {cases} END)), false) AS declared
    FROM pairs GROUP BY key, json_type
    """


FEED_SCHEMA_DRIFT_SQL = _schema_drift_sql()


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose latest feed record was modified after their stored preferred row:
    the stored and the feed modification texts and the days between them (dates as written).

    Both sides hold one row per application, so the join is one-to-one.
    """
    events = records.parse_records(read_feed(spark, data_dir)).where(F.col("status") == records.STATUS_OK)
    latest = streams.latest_per_application(events).select(
        "application_number", F.col("last_modified_date_time").alias("feed_modified")
    )
    stored = preferred_filings(spark, data_dir).where(F.col("application_number").isNotNull()).select(
        "application_number", "funding_year", F.col("last_modified_date_time").alias("stored_modified")
    )
    j = stored.join(latest, "application_number")
    behind = F.datediff(iso_date("feed_modified"), iso_date("stored_modified"))
    return j.where(F.col("feed_modified") > F.coalesce(F.col("stored_modified"), F.lit(""))).select(
        "application_number", "funding_year", "stored_modified", "feed_modified", behind.cast("int").alias("days_behind")
    )


FEED_BACKLOG_SQL = f"""
WITH {_FEED_SQL},
latest AS (
  SELECT * FROM (
    SELECT application_number, last_modified_date_time AS feed_modified,
           row_number() OVER (PARTITION BY application_number
                              ORDER BY last_modified_date_time DESC NULLS LAST, event_id DESC) AS rn
    FROM ev WHERE application_number IS NOT NULL
  ) WHERE rn = 1
), p AS ({_sql.preferred()})
SELECT p.application_number, p.funding_year, p.last_modified_date_time AS stored_modified, l.feed_modified,
       CAST(date_diff('day', {_sql.iso_date('p.last_modified_date_time')}, {_sql.iso_date('l.feed_modified')}) AS INTEGER) AS days_behind
FROM p JOIN latest l ON p.application_number = l.application_number
WHERE l.feed_modified > coalesce(p.last_modified_date_time, '')
"""


def feed_reopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose feed records turn Cancelled back into Certified: the time of the first
    cancellation and of the first certification after it (records ordered by modification text,
    NULL oldest, then event id).

    The first cancellation per application is an aggregate joined back to that application's
    events; both steps combine rows per application before the shuffle.
    """
    ev = records.parse_records(read_feed(spark, data_dir)).where(
        (F.col("status") == records.STATUS_OK) & F.col("application_number").isNotNull()
    )
    key = F.struct(F.coalesce("last_modified_date_time", F.lit("")).alias("t"), F.col("event_id").alias("e"))
    ev = ev.select("application_number", "fcc_form_470_status", key.alias("k"), "last_modified_date_time")
    cancels = ev.where(F.col("fcc_form_470_status") == "Cancelled").groupBy("application_number").agg(
        F.min(F.struct("k", "last_modified_date_time")).alias("c")
    )
    later = ev.where(F.col("fcc_form_470_status") == "Certified").join(cancels, "application_number")
    later = later.where(F.col("k") > F.col("c.k"))
    return later.groupBy("application_number").agg(
        F.first("c.last_modified_date_time").alias("cancelled_at"),
        F.min(F.struct("k", "last_modified_date_time"))["last_modified_date_time"].alias("reopened_at"),
    )


FEED_REOPENED_SQL = f"""
WITH {_FEED_SQL},
e AS (SELECT application_number, fcc_form_470_status AS s, coalesce(last_modified_date_time, '') AS t, event_id,
             last_modified_date_time AS lm
      FROM ev WHERE application_number IS NOT NULL),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_number ORDER BY t, event_id) AS rn
                     FROM e WHERE s = 'Cancelled') WHERE rn = 1),
r AS (SELECT e.application_number, c.lm AS cancelled_at, e.lm AS reopened_at,
             row_number() OVER (PARTITION BY e.application_number ORDER BY e.t, e.event_id) AS rn
      FROM e JOIN c ON e.application_number = c.application_number
      WHERE e.s = 'Certified' AND (e.t > c.t OR (e.t = c.t AND e.event_id > c.event_id)))
SELECT application_number, cancelled_at, reopened_at FROM r WHERE rn = 1
"""
