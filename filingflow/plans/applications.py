"""Queries over applications as wholes: their history, documents, calendar, networks and open requests."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.functions import iso_date
from filingflow.operators import changes, history, networks, records, tables
from filingflow.operators.profiles import column_profile
from filingflow.operators.versions import chosen_lines
from filingflow.plans import _sql
from filingflow.plans._sources import read_feed, read_filings
from filingflow.plans.core import preferred_filings
from filingflow.plans.feed import _FEED_SQL, _FIELD_NAMES
from filingflow.schema import FEED_RECORD_COLUMNS, RAW_COLUMNS
from filingflow.session import run_dir
from filingflow.streaming import feed as streams

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SERVICE_TERMS = ("fiber", "wireless", "firewall")
OPEN_DAY = datetime.date(2025, 1, 15)


def _feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events of the feed, broken payloads left out."""
    return records.parse_records(read_feed(spark, data_dir)).where(F.col("status") == records.STATUS_OK)


# ------------------------------------------------------------------ who files together


def contact_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed entities that share contact e-mails within a funding year, directly or through others."""
    preferred = preferred_filings(spark, data_dir).where("funding_year is not null and billed_entity_number is not null")
    email = F.nullif(F.translate(F.trim("contact_email"), CAPITALS, SMALL), F.lit(""))
    found = networks.shared_value_networks(preferred, "funding_year", "billed_entity_number", email)
    return found.withColumnRenamed("members", "network_entities")


CONTACT_NETWORKS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT funding_year AS y, billed_entity_number AS b,
         NULLIF(translate(trim(contact_email, ' '), '{CAPITALS}', '{SMALL}'), '') AS e
  FROM ({_sql.preferred()}) WHERE funding_year IS NOT NULL AND billed_entity_number IS NOT NULL
), star AS (SELECT y, b, min(b) OVER (PARTITION BY y, e) AS f FROM p WHERE e IS NOT NULL),
links AS (SELECT y, b, f FROM star UNION SELECT y, f, b FROM star),
reached(y, b, least) USING KEY (y, b) AS (
  SELECT DISTINCT y, b, b FROM p
  UNION
  SELECT l.y, l.f, min(r.least) FROM reached r JOIN links l ON r.y = l.y AND r.b = l.b
  JOIN recurring.reached o ON o.y = l.y AND o.b = l.f
  WHERE r.least < o.least GROUP BY l.y, l.f
)
SELECT y AS funding_year, b AS billed_entity_number, least AS network_id, count(*) OVER (PARTITION BY y, least) AS network_entities
FROM reached
"""


# ------------------------------------------------------------------ applications over time


def application_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of equal form status per application, from the raw records and the change feed.

    A redelivered payload counts at its first arrival. Of reports of one time a feed event counts before
    a raw record, then the later one.
    """
    key, state, time = "application_number", "fcc_form_470_status", "last_modified_date_time"
    report = lambda source, number: F.struct(F.lit(source).alias("source"), F.col(number).alias("number"), state)
    events = streams.sourced(_feed_records(spark, data_dir), key, state, time).groupBy(streams.DIGEST).agg(
        F.min(F.struct(streams.SOURCE_EVENT, key, state, time)).alias("first")
    )
    reports = read_filings(spark, data_dir).select(key, time, state, report(0, "record_id").alias("report")).unionByName(
        events.select("first.*").select(key, time, state, report(1, streams.SOURCE_EVENT).alias("report"))
    )
    filled = F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(state).isNotNull()
    one = reports.where(filled).groupBy(key, time).agg(F.max("report").alias("report")).select(key, time, f"report.{state}")
    return history.periods(one, key, state, time).withColumnRenamed(state, "status")


APPLICATION_STATUS_HISTORY_SQL = f"""
WITH {_FEED_SQL}, reports AS (
  SELECT application_number AS a, fcc_form_470_status AS s, last_modified_date_time AS t, 0 AS source, record_id AS number FROM filings
  UNION ALL SELECT application_number, fcc_form_470_status, last_modified_date_time, 1, event_id FROM firsts
), one AS (
  SELECT * FROM reports WHERE a IS NOT NULL AND s IS NOT NULL AND t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a, t ORDER BY source DESC, number DESC) = 1
), marked AS (SELECT *, CASE WHEN lag(s) OVER (PARTITION BY a ORDER BY t) IS DISTINCT FROM s THEN 1 ELSE 0 END AS new FROM one),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY a ORDER BY t) AS period FROM marked),
periods AS (SELECT a, period, min(s) AS s, min(t) AS t, count(*) AS n FROM numbered GROUP BY a, period)
SELECT a AS application_number, s AS status, t AS valid_from, lead(t) OVER (PARTITION BY a ORDER BY period) AS valid_to, n AS reports FROM periods
"""


def bidding_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications open for bids, newly opened and about to close, per calendar day."""
    certified = preferred_filings(spark, data_dir).where(F.col("fcc_form_470_status") == "Certified")
    spans = certified.select(iso_date("certified_date_time").alias("opens"), iso_date("allowable_contract_date").alias("ends"))
    return history.open_by_day(spans, "opens", "ends")


BIDDING_CALENDAR_SQL = f"""
WITH spans AS (
  SELECT {_sql.iso_date('certified_date_time')} AS a, {_sql.iso_date('allowable_contract_date')} AS b
  FROM ({_sql.preferred()}) WHERE fcc_form_470_status = 'Certified'
), days AS (SELECT a, b, unnest(generate_series(a, b - 1, INTERVAL 1 DAY))::DATE AS day FROM spans WHERE a < b)
SELECT day, count(*) AS open, count(*) FILTER (day = a) AS opened, count(*) FILTER (day = b - 1) AS closing FROM days GROUP BY day
"""


# ------------------------------------------------------------------ what changed


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change feed changed in the raw records: records added or removed, and every changed field."""
    old = read_filings(spark, data_dir)
    new = streams.merge_records(old, _feed_records(spark, data_dir).where("record_id is not null"))
    text = {c: F.col(f"{c}.url" if c == "rfp_documents" else c) for c in FEED_RECORD_COLUMNS if c != "record_id"}
    return changes.record_changes(old, new, "record_id", text)


_DIFF_FIELDS = [c for c in FEED_RECORD_COLUMNS if c != "record_id"]
_DIFF_TEXT = ", ".join(f"{c}.url AS {c}" if c == "rfp_documents" else c for c in _DIFF_FIELDS)
EXTRACT_DIFF_SQL = f"""
WITH {_FEED_SQL},
stored AS (SELECT DISTINCT {_FIELD_NAMES} FROM filings),
merged AS (
  SELECT * FROM (SELECT {_FIELD_NAMES}, NULL::BIGINT AS e FROM stored
                 UNION ALL SELECT {_FIELD_NAMES}, event_id FROM firsts WHERE record_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY last_modified_date_time DESC NULLS LAST, e DESC NULLS LAST) = 1
), old_text AS (SELECT record_id, {_DIFF_TEXT} FROM stored), new_text AS (SELECT record_id, {_DIFF_TEXT} FROM merged),
o AS (SELECT * FROM old_text UNPIVOT INCLUDE NULLS (v FOR field IN ({', '.join(_DIFF_FIELDS)}))),
n AS (SELECT * FROM new_text UNPIVOT INCLUDE NULLS (v FOR field IN ({', '.join(_DIFF_FIELDS)})))
SELECT record_id, 'changed' AS change, field, o.v AS old_value, n.v AS new_value FROM o JOIN n USING (record_id, field) WHERE o.v IS DISTINCT FROM n.v
UNION ALL SELECT record_id, 'added', NULL, NULL, NULL FROM merged WHERE record_id NOT IN (SELECT record_id FROM stored)
"""


def capacity_upgrade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service lines whose stated capacity changed between the Original and the Current version, in megabits per second."""
    return changes.changed_capacities(read_filings(spark, data_dir))


# ------------------------------------------------------------------ whole applications


def application_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per application, written as JSON lines and read back."""
    path = run_dir(spark, "documents")
    documents = tables.application_documents(chosen_lines(read_filings(spark, data_dir)).dropDuplicates(["record_id"]))
    documents.write.option("compression", "gzip").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(documents.schema).json(path)


def open_requests(spark: SparkSession, data_dir: str, day: datetime.date = OPEN_DAY) -> DataFrame:
    """Service lines open for bids on ``day``, with entity, contact and document."""
    lines = chosen_lines(read_filings(spark, data_dir).drop("narrative")).where(F.col("fcc_form_470_status") == "Certified")
    dated = lines.withColumns({"certified_date": iso_date("certified_date_time"), "allowable_date": iso_date("allowable_contract_date")})
    return dated.where((F.col("certified_date") <= F.lit(day)) & (F.col("allowable_date") > F.lit(day))).dropDuplicates(["record_id"]).select(
        "record_id", "application_number", "funding_year", "billed_entity_name", "billed_entity_state", "contact_name", "contact_email",
        "service_category", "service_type", "quantity", "entities", "minimum_capacity", "maximum_capacity",
        F.col("rfp_documents.url").alias("document_url"), "certified_date", "allowable_date",
        F.datediff("allowable_date", F.lit(day)).alias("days_left"),
    )


_CHOSEN_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM filings) WHERE form_version IN ('Current', 'Original') AND application_number IS NOT NULL
QUALIFY rank() OVER (PARTITION BY application_number ORDER BY form_version) = 1
"""
OPEN_REQUESTS_SQL = f"""
SELECT record_id, application_number, funding_year, billed_entity_name, billed_entity_state, contact_name, contact_email, service_category,
       service_type, quantity, entities, minimum_capacity, maximum_capacity, rfp_documents.url AS document_url, a AS certified_date,
       b AS allowable_date, CAST(b - DATE '{OPEN_DAY}' AS INTEGER) AS days_left
FROM (SELECT *, {_sql.iso_date('certified_date_time')} AS a, {_sql.iso_date('allowable_contract_date')} AS b FROM ({_CHOSEN_SQL}))
WHERE fcc_form_470_status = 'Certified' AND a <= DATE '{OPEN_DAY}' AND b > DATE '{OPEN_DAY}'
"""


def narrative_search(spark: SparkSession, data_dir: str, terms: Sequence[str] = SERVICE_TERMS) -> DataFrame:
    """Applications per funding year whose narrative has a word that starts with one of ``terms``."""
    quoted = lambda term: "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    found = [F.when(F.col("narrative").rlike(rf"(?i)(?<![\p{{L}}\p{{Nd}}]){quoted(term)}"), F.lit(term)) for term in terms]
    lines = chosen_lines(read_filings(spark, data_dir).select("application_number", "form_version", "funding_year", F.array_compact(F.array(*found)).alias("terms")))
    mentions = lines.select("funding_year", "application_number", F.explode("terms").alias("term"))
    return mentions.groupBy("funding_year", "term").agg(F.count_distinct("application_number").alias("applications"))


NARRATIVE_SEARCH_SQL = f"""
SELECT funding_year, term, count(DISTINCT application_number) AS applications
FROM ({_CHOSEN_SQL}), (SELECT unnest({list(SERVICE_TERMS)}) AS term)
WHERE regexp_matches(translate(narrative, '{CAPITALS}', '{SMALL}'), '(^|[^\\p{{L}}\\p{{Nd}}])' || term) GROUP BY ALL
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values of every raw column per funding year."""
    text = {c: F.col("rfp_documents.url" if c == "rfp_documents" else c).cast("string") for c in RAW_COLUMNS if c != "funding_year"}
    return column_profile(read_filings(spark, data_dir), "funding_year", text)


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT funding_year, '{c}' AS column_name, count(*) AS rows, count(*) - count(v) AS nulls, count(*) FILTER (trim(v, ' ') = '') AS blanks,
       count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value, CAST(max(length(v)) AS INTEGER) AS max_length
FROM (SELECT funding_year, CAST({'rfp_documents.url' if c == 'rfp_documents' else c} AS VARCHAR) AS v FROM filings) GROUP BY funding_year"""
    for c in RAW_COLUMNS if c != "funding_year"
)
