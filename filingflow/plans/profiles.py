"""Profiling queries over the raw filings and their preferred rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import profiles
from filingflow.plans import _sql
from filingflow.plans._sources import read_filings
from filingflow.plans.core import preferred_filings

_PREFERRED = _sql.preferred()


def monthly_avg_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean services per funding year and certification month, years kept apart."""
    return profiles.monthly_avg_by_year(preferred_filings(spark, data_dir))


MONTHLY_AVG_BY_YEAR_SQL = f"""
SELECT funding_year, cert_month, count(*) AS applications, {_sql.round_avg_int('t', 2)} AS avg_services_requested
FROM (SELECT funding_year, strftime({_sql.iso_date('certified_date_time')}, '%Y-%m') AS cert_month,
             {_sql.total_services()} AS t FROM ({_PREFERRED}))
GROUP BY funding_year, cert_month
"""


def state_monthly_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and services per billed-entity state and certification month."""
    return profiles.state_monthly_services(preferred_filings(spark, data_dir))


STATE_MONTHLY_SERVICES_SQL = f"""
SELECT state, month, count(*) AS applications, CAST(sum(t) AS BIGINT) AS total_services
FROM (SELECT upper(trim(billed_entity_state)) AS state, {_sql.month_of('certified_date_time')} AS month,
             {_sql.total_services()} AS t FROM ({_PREFERRED}))
GROUP BY state, month
"""


def entity_filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and services requested per billed entity."""
    return profiles.entity_filing_counts(preferred_filings(spark, data_dir))


ENTITY_FILING_COUNTS_SQL = f"""
SELECT billed_entity_number, count(DISTINCT application_number) AS applications,
       CAST(sum({_sql.total_services()}) AS BIGINT) AS total_services
FROM ({_PREFERRED}) GROUP BY billed_entity_number
"""


def top_entities_by_services(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` billed entities with the most services requested."""
    return profiles.top_entities(entity_filing_counts(spark, data_dir), n)


TOP_ENTITIES_BY_SERVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_services DESC, billed_entity_number) AS INTEGER) AS rank,
       billed_entity_number, total_services
FROM ({ENTITY_FILING_COUNTS_SQL}) WHERE billed_entity_number IS NOT NULL
ORDER BY total_services DESC, billed_entity_number LIMIT 10
"""


def service_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service lines and services per year, category and type over each application's chosen version."""
    return profiles.service_type_mix(read_filings(spark, data_dir))


SERVICE_TYPE_MIX_SQL = f"""
WITH rows AS (
  SELECT DISTINCT record_id, application_number, form_version, funding_year, service_category, service_type,
         quantity, entities
  FROM filings WHERE form_version IN ('Current', 'Original') AND application_number IS NOT NULL
), chosen AS (
  SELECT *, min(CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END) OVER (PARTITION BY application_number) AS c
  FROM rows
)
SELECT funding_year, service_category, service_type, count(*) AS lines,
       CAST(sum({_sql.total_services()}) AS BIGINT) AS total_services
FROM chosen WHERE (CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END) = c
GROUP BY funding_year, service_category, service_type
"""


def status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per funding year and form status."""
    return profiles.status_by_year(preferred_filings(spark, data_dir))


STATUS_BY_YEAR_SQL = f"""
SELECT funding_year, fcc_form_470_status, count(*) AS applications FROM ({_PREFERRED})
GROUP BY funding_year, fcc_form_470_status
"""


def capacity_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred rows and distinct values per minimum-capacity unit."""
    return profiles.capacity_unit_profile(preferred_filings(spark, data_dir))


CAPACITY_UNIT_PROFILE_SQL = f"""
SELECT minimum_capacity_unit, count(*) AS rows, count(DISTINCT minimum_capacity_value) AS distinct_values
FROM (SELECT {_sql.capacity_unit('minimum_capacity')} AS minimum_capacity_unit,
             {_sql.capacity_value('minimum_capacity')} AS minimum_capacity_value FROM ({_PREFERRED}))
GROUP BY minimum_capacity_unit
"""


def amended_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with both versions and the line count of each."""
    return profiles.amended_applications(read_filings(spark, data_dir))


AMENDED_APPLICATIONS_SQL = """
SELECT application_number, min(funding_year) AS funding_year,
       count(DISTINCT CASE WHEN form_version = 'Original' THEN service_request_id END) AS original_lines,
       count(DISTINCT CASE WHEN form_version = 'Current' THEN service_request_id END) AS current_lines
FROM filings
WHERE form_version IN ('Current', 'Original') AND application_number IS NOT NULL
GROUP BY application_number
HAVING bool_or(form_version = 'Original') AND bool_or(form_version = 'Current')
"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, version labels, presence of a Current version and last change per application."""
    return profiles.version_history(read_filings(spark, data_dir))


VERSION_HISTORY_SQL = """
SELECT application_number, count(DISTINCT record_id) AS records, count(DISTINCT form_version) AS version_labels,
       bool_or(coalesce(form_version = 'Current', false)) AS has_current, max(last_modified_date_time) AS last_modified
FROM filings WHERE application_number IS NOT NULL GROUP BY application_number
"""


def contract_wait_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred applications whose contract date comes less than 28 days after certification."""
    return profiles.contract_wait_check(preferred_filings(spark, data_dir))


CONTRACT_WAIT_CHECK_SQL = f"""
SELECT * FROM (
  SELECT application_number, funding_year, c AS certified_date, a AS allowable_date,
         CAST(date_diff('day', c, a) AS INTEGER) AS wait_days
  FROM (SELECT application_number, funding_year, {_sql.iso_date('certified_date_time')} AS c,
               {_sql.iso_date('allowable_contract_date')} AS a FROM ({_PREFERRED}))
  WHERE c IS NOT NULL AND a IS NOT NULL
) WHERE wait_days < 28
"""


def late_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred applications certified outside their funding year's filing window."""
    return profiles.late_certifications(preferred_filings(spark, data_dir))


LATE_CERTIFICATIONS_SQL = f"""
SELECT * FROM (
  SELECT application_number, funding_year, d AS certified_date,
         CAST(CASE WHEN d < make_date(y - 1, 7, 1) THEN date_diff('day', make_date(y - 1, 7, 1), d)
                   WHEN d > make_date(y, 3, 31) THEN date_diff('day', make_date(y, 3, 31), d) END AS INTEGER) AS days_outside
  FROM (SELECT application_number, funding_year, CAST(funding_year AS INTEGER) AS y,
               {_sql.iso_date('certified_date_time')} AS d
        FROM ({_PREFERRED}) WHERE regexp_matches(funding_year, '^[0-9]{{4}}$'))
  WHERE d IS NOT NULL
) WHERE days_outside IS NOT NULL
"""


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with copy counts and whether the copies are equal."""
    return profiles.duplicate_record_report(read_filings(spark, data_dir))


DUPLICATE_RECORD_REPORT_SQL = """
SELECT record_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM filings GROUP BY ALL)
GROUP BY record_id HAVING sum(n) > 1
"""


def entity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed entities spelled in several ways, with the most common spelling."""
    return profiles.entity_name_variants(read_filings(spark, data_dir))


ENTITY_NAME_VARIANTS_SQL = """
WITH c AS (
  SELECT billed_entity_number, billed_entity_name, count(*) AS n FROM filings
  WHERE billed_entity_number IS NOT NULL AND billed_entity_name IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY billed_entity_number ORDER BY n DESC, billed_entity_name) AS k,
         count(*) OVER (PARTITION BY billed_entity_number) AS spellings FROM c
)
SELECT billed_entity_number, spellings, billed_entity_name AS canonical, n AS canonical_rows
FROM r WHERE k = 1 AND spellings >= 2
"""


def capacity_suffix_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum capacity as a number, trailing unit letters and megabits per second."""
    return profiles.capacity_suffix_unit(read_filings(spark, data_dir))


CAPACITY_SUFFIX_UNIT_SQL = """
SELECT record_id, minimum_capacity, number, unit,
       number * CASE lower(unit) WHEN 'kbps' THEN 0.001 WHEN 'mbps' THEN 1.0 WHEN 'gbps' THEN 1000.0 END AS mbps
FROM (
  SELECT record_id, minimum_capacity,
         TRY_CAST(NULLIF(replace(regexp_extract(t, '^([0-9]+(?:,[0-9]+)*(?:[.][0-9]*)?)', 1), ',', ''), '') AS DOUBLE) AS number,
         NULLIF(regexp_extract(t, '(\\pL+)$', 1), '') AS unit
  FROM (SELECT record_id, minimum_capacity,
               regexp_replace(minimum_capacity, '^[\\s\\x{00A0}\\pZ]+|[\\s\\x{00A0}\\pZ]+$', '', 'g') AS t FROM filings)
)
"""
