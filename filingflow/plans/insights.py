"""Further views of the filings, the feed and the export that a data team watches day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingflow.functions import event_time, lenient_int, written_date
from filingflow.functions.dates import US_DATETIME_LAYOUT
from filingflow.operators import audit, records
from filingflow.operators.tables import TOTAL_COLUMN, with_total_services
from filingflow.plans import _sql
from filingflow.plans._sources import read_export, read_feed, read_filings
from filingflow.plans.core import preferred_filings

# Fields both sources carry, compared for applications both sides chose the same line of.
_SHARED_TEXT_FIELDS = [
    ("funding_year", "funding_year"),
    ("fcc_form_470_status", "form_status"),
    ("billed_entity_number", "billed_entity_number"),
    ("billed_entity_state", "billed_entity_state"),
    ("service_category", "service_category"),
    ("service_type", "service_type"),
    ("minimum_capacity", "minimum_capacity"),
    ("maximum_capacity", "maximum_capacity"),
]


def export_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared fields that differ between the raw records and the export, for each application
    both sides chose the same service line of: one row per application and differing field.

    Text fields compare as text (ids as decimal text); quantity compares as a number (raw text
    trimmed), entities as the lenient integer reading, and the certification date as written.
    Both inputs hold one row per application, so the join is one-to-one.
    """
    raw = preferred_filings(spark, data_dir).where(F.col("application_number").isNotNull())
    exp = audit.preferred_export(read_export(spark, data_dir)).where(F.col("application_number").isNotNull())
    pairs = [(F.col(f"r.{r}").cast("string"), F.col(f"e.{e}").cast("string"), r) for r, e in _SHARED_TEXT_FIELDS]
    pairs.append(
        (F.trim(F.col("r.quantity")).try_cast("double").cast("string"), F.col("e.quantity").cast("string"), "quantity")
    )
    pairs.append((lenient_int(F.col("r.entities")).cast("string"), F.col("e.entities").cast("string"), "entities"))
    pairs.append(
        (
            written_date(F.col("r.certified_date_time")).cast("string"),
            written_date(F.col("e.certified_date_time"), US_DATETIME_LAYOUT).cast("string"),
            "certified_date",
        )
    )
    joined = raw.alias("r").join(
        exp.alias("e"),
        (F.col("r.application_number") == F.col("e.application_number").cast("string"))
        & (F.col("r.service_request_id") == F.col("e.service_request_id").cast("string")),
    )
    cells = F.array(
        *[F.struct(F.lit(name).alias("field"), a.alias("raw_value"), b.alias("export_value")) for a, b, name in pairs]
    )
    out = joined.select(F.col("r.application_number").alias("application_number"), F.explode(cells).alias("c"))
    return out.where(~F.col("c.raw_value").eqNullSafe(F.col("c.export_value"))).select(
        "application_number", "c.field", "c.raw_value", "c.export_value"
    )


def _diff_sql() -> str:
    cases = [
        f"SELECT k, '{r}' AS field, CAST(r.{r} AS VARCHAR) AS raw_value, CAST(e.{e} AS VARCHAR) AS export_value FROM j"
        for r, e in _SHARED_TEXT_FIELDS
    ]
    cases.append(
        "SELECT k, 'quantity', CAST(TRY_CAST(trim(r.quantity) AS DOUBLE) AS VARCHAR), CAST(e.quantity AS VARCHAR) FROM j"
    )
    cases.append(f"SELECT k, 'entities', CAST({_sql.lenient_int('r.entities')} AS VARCHAR), CAST(e.entities AS VARCHAR) FROM j")
    cases.append(
        f"SELECT k, 'certified_date', CAST({_sql.iso_date('r.certified_date_time')} AS VARCHAR), "
        f"CAST(COALESCE({_sql.iso_date('e.certified_date_time')}, "
        "CAST(try_strptime(e.certified_date_time, '%m/%d/%Y %I:%M:%S %p') AS DATE)) AS VARCHAR) FROM j"
    )
    union = "\n  UNION ALL ".join(cases)
    return f"""
    WITH r AS ({_sql.preferred()}), e AS ({_sql.preferred_export()}),
    j AS (SELECT r.application_number AS k, r, e FROM r JOIN e
          ON r.application_number = CAST(e.application_number AS VARCHAR)
         AND r.service_request_id = CAST(e.service_request_id AS VARCHAR)),
    cells AS ({union})
    SELECT k AS application_number, field, raw_value, export_value FROM cells
    WHERE raw_value IS DISTINCT FROM export_value
    """


EXPORT_FIELD_DIFF_SQL = _diff_sql()


def entity_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and services per billed entity and funding year, with the previous year's
    services and the change against it (NULL when the entity had no row the year before).

    The window runs over the per-(entity, year) aggregate, so even the largest entity brings
    only one row per year to it.
    """
    per_year = (
        with_total_services(preferred_filings(spark, data_dir))
        .groupBy("billed_entity_number", "funding_year")
        .agg(F.count(F.lit(1)).alias("applications"), F.sum(TOTAL_COLUMN).cast("long").alias("total_services"))
    )
    w = Window.partitionBy("billed_entity_number").orderBy("funding_year")
    year = F.col("funding_year").try_cast("int")
    prev_year = F.lag(year).over(w)
    prev = F.when(prev_year == year - 1, F.lag("total_services").over(w))
    return per_year.select(
        "billed_entity_number",
        "funding_year",
        "applications",
        "total_services",
        prev.cast("long").alias("previous_total_services"),
        (F.col("total_services") - prev).cast("long").alias("change"),
    )


ENTITY_YEAR_TREND_SQL = f"""
WITH p AS (SELECT billed_entity_number, funding_year, count(*) AS applications,
                  CAST(sum({_sql.total_services()}) AS BIGINT) AS total_services
           FROM ({_sql.preferred()}) GROUP BY ALL)
SELECT a.billed_entity_number, a.funding_year, a.applications, a.total_services,
       b.total_services AS previous_total_services, a.total_services - b.total_services AS change
FROM p a LEFT JOIN p b
  ON a.billed_entity_number IS NOT DISTINCT FROM b.billed_entity_number
 AND TRY_CAST(b.funding_year AS INTEGER) = TRY_CAST(a.funding_year AS INTEGER) - 1
"""


def feed_freshness(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per hour of arrival: parsed events, and the median, 95th percentile and largest delay in
    seconds between an event's time and its arrival (approximate percentiles, fixed-size sketches)."""
    ev = records.parse_records(read_feed(spark, data_dir)).where(F.col("status") == records.STATUS_OK)
    lag = (F.unix_micros("received_at") - F.unix_micros(event_time("last_modified_date_time"))) / F.lit(1_000_000)
    df = ev.select(F.date_trunc("hour", "received_at").alias("arrival_hour"), lag.alias("lag")).where(
        F.col("lag").isNotNull()
    )
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return df.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("events"),
        q[0].cast("double").alias("median_lag_seconds"),
        q[1].cast("double").alias("p95_lag_seconds"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def entity_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed entities whose state is written in more than one way across their raw rows: the
    number of spellings, the number of different states once case and spaces are set aside, and
    the state most rows carry (ties by the smaller text) with its row count.

    Rows are counted per (entity, spelling) first, combined map-side, so the largest entity
    reaches the second grouping as a handful of rows.
    """
    raw = read_filings(spark, data_dir).where(
        F.col("billed_entity_number").isNotNull() & F.col("billed_entity_state").isNotNull()
    )
    per_spelling = raw.groupBy("billed_entity_number", "billed_entity_state").agg(F.count(F.lit(1)).alias("n"))
    norm = F.upper(F.trim(F.col("billed_entity_state")))
    per_state = per_spelling.groupBy("billed_entity_number", norm.alias("state")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("spellings")
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("state").alias("state")))
    out = per_state.groupBy("billed_entity_number").agg(
        F.sum("spellings").cast("long").alias("spellings"),
        F.count(F.lit(1)).cast("long").alias("states"),
        best.alias("__best"),
    )
    return out.where(F.col("spellings") >= 2).select(
        "billed_entity_number",
        "spellings",
        "states",
        F.col("__best.state").alias("main_state"),
        (-F.col("__best.neg")).cast("long").alias("main_state_rows"),
    )


ENTITY_STATE_DRIFT_SQL = """
WITH s AS (
  SELECT billed_entity_number, upper(trim(billed_entity_state)) AS state, count(*) AS n,
         count(DISTINCT billed_entity_state) AS spellings
  FROM filings WHERE billed_entity_number IS NOT NULL AND billed_entity_state IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY billed_entity_number ORDER BY n DESC, state) AS k,
         sum(spellings) OVER (PARTITION BY billed_entity_number) AS total_spellings,
         count(*) OVER (PARTITION BY billed_entity_number) AS states
  FROM s
)
SELECT billed_entity_number, CAST(total_spellings AS BIGINT) AS spellings, states, state AS main_state,
       n AS main_state_rows
FROM r WHERE k = 1 AND total_spellings >= 2
"""


def certification_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred applications per funding year and week of its filing window (week 0 starts
    July 1 of the year before; the window ends March 31); certifications outside the window form
    the NULL week. Only years written as four digits and dates that start with a valid ISO date
    count."""
    year = F.col("funding_year")
    df = preferred_filings(spark, data_dir).where(year.rlike(r"^[0-9]{4}\z")).select(
        "funding_year", written_date("certified_date_time").alias("d")
    )
    y = year.cast("int")
    start = F.concat(F.lpad((y - 1).cast("string"), 4, "0"), F.lit("-07-01")).try_cast("date")
    end = F.concat(year, F.lit("-03-31")).try_cast("date")
    d = F.col("d")
    week = F.when((d >= start) & (d <= end), F.floor(F.datediff(d, start) / 7).cast("int"))
    return (
        df.where(d.isNotNull())
        .groupBy("funding_year", week.alias("window_week"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )


CERTIFICATION_WINDOW_PROFILE_SQL = f"""
SELECT funding_year,
       CASE WHEN d BETWEEN make_date(y - 1, 7, 1) AND make_date(y, 3, 31)
            THEN CAST(floor(date_diff('day', make_date(y - 1, 7, 1), d) / 7) AS INTEGER) END AS window_week,
       count(*) AS applications
FROM (SELECT funding_year, CAST(funding_year AS INTEGER) AS y, {_sql.iso_date('certified_date_time')} AS d
      FROM ({_sql.preferred()}) WHERE regexp_matches(funding_year, '^[0-9]{{4}}$'))
WHERE d IS NOT NULL
GROUP BY 1, 2
"""


def contact_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, by e-mail address (trimmed, lower case), named on the preferred rows of more than
    one billed entity: the number of entities and of applications they appear on.

    Preferred rows are unique per application, so applications are a plain count.
    """
    email = F.lower(F.trim(F.col("contact_email")))
    df = preferred_filings(spark, data_dir).where(F.col("contact_email").isNotNull())
    out = df.groupBy(email.alias("contact_email")).agg(
        F.count_distinct("billed_entity_number").alias("entities"),
        F.count("application_number").alias("applications"),
    )
    return out.where(F.col("entities") >= 2)


CONTACT_REUSE_SQL = f"""
SELECT lower(trim(contact_email)) AS contact_email, count(DISTINCT billed_entity_number) AS entities,
       count(application_number) AS applications
FROM ({_sql.preferred()}) WHERE contact_email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT billed_entity_number) >= 2
"""


def entity_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billed entity, applications and services requested by service category and type over
    its preferred rows, with each pair's share of the entity's services (NULL when the entity's
    total is zero).

    The share's window runs over the per-(entity, category, type) aggregate, a few rows per entity.
    """
    per_kind = (
        with_total_services(preferred_filings(spark, data_dir))
        .where(F.col("billed_entity_number").isNotNull())
        .groupBy("billed_entity_number", "service_category", "service_type")
        .agg(F.count(F.lit(1)).alias("applications"), F.sum(TOTAL_COLUMN).cast("long").alias("total_services"))
    )
    entity_total = F.sum("total_services").over(Window.partitionBy("billed_entity_number"))
    share = F.when(entity_total != 0, F.col("total_services") / entity_total)
    return per_kind.withColumn("share", share.cast("double"))


ENTITY_SERVICE_MIX_SQL = f"""
WITH k AS (
  SELECT billed_entity_number, service_category, service_type, count(*) AS applications,
         CAST(sum({_sql.total_services()}) AS BIGINT) AS total_services
  FROM ({_sql.preferred()}) WHERE billed_entity_number IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN sum(total_services) OVER (PARTITION BY billed_entity_number) <> 0
               THEN total_services / sum(total_services) OVER (PARTITION BY billed_entity_number) END AS share
FROM k
"""


def applicant_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred applications and services requested per applicant type and funding year (NULL a
    group each); a grouped aggregate combined map-side."""
    df = with_total_services(preferred_filings(spark, data_dir))
    return df.groupBy("applicant_type", "funding_year").agg(
        F.count(F.lit(1)).alias("applications"), F.sum(TOTAL_COLUMN).cast("long").alias("total_services")
    )


APPLICANT_TYPE_PROFILE_SQL = f"""
SELECT applicant_type, funding_year, count(*) AS applications, CAST(sum({_sql.total_services()}) AS BIGINT) AS total_services
FROM ({_sql.preferred()}) GROUP BY applicant_type, funding_year
"""
