"""Queries that audit the pipeline against the independent export, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.functions import MONTH_NAMES, month_of
from filingflow.operators import approx, audit
from filingflow.plans import _sql
from filingflow.plans._sources import read_export, read_filings
from filingflow.plans.core import DEFAULT_YEAR, preferred_filings

_PREFERRED = _sql.preferred()
_PREFERRED_EXPORT = _sql.preferred_export()


def export_audit(spark: SparkSession, data_dir: str, label: str = DEFAULT_YEAR) -> DataFrame:
    """One summary row of the export: preferred rows, distinct applications, monthly mean quantity."""
    return audit.export_audit(read_export(spark, data_dir), label)


def _export_audit_sql(label: str) -> str:
    months = [f"{_sql.round_half_up('avg(CASE WHEN month IS NULL THEN quantity END)', 2)} AS unknown_month"]
    months += [
        f"{_sql.round_half_up(f'avg(CASE WHEN month = {i} THEN quantity END)', 2)} AS {n.capitalize()}"
        for i, n in enumerate(MONTH_NAMES, start=1)
    ]
    return f"""
    SELECT '{label}' AS ano, count(*) AS row_count,
           count(DISTINCT application_number) + max(CASE WHEN application_number IS NULL THEN 1 ELSE 0 END) AS rfps_analyzed,
           {', '.join(months)}
    FROM (SELECT application_number, quantity, {_sql.us_or_iso_month('certified_date_time')} AS month
          FROM ({_PREFERRED_EXPORT}))
    """


EXPORT_AUDIT_SQL = _export_audit_sql(DEFAULT_YEAR)


def monthly_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per certification month over the export's preferred rows."""
    return audit.monthly_avg_quantity(audit.preferred_export(read_export(spark, data_dir)))


MONTHLY_AVG_QUANTITY_SQL = f"""
SELECT month, {_sql.month_title('month')} AS month_name, {_sql.round_half_up('avg(quantity)', 2)} AS avg_quantity
FROM (SELECT quantity, {_sql.us_or_iso_month('certified_date_time')} AS month FROM ({_PREFERRED_EXPORT}))
GROUP BY month
"""


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications missing from one source or chosen differently by the two sources."""
    raw = preferred_filings(spark, data_dir)
    exp = audit.preferred_export(read_export(spark, data_dir))
    return audit.reconcile(raw, exp)


AUDIT_RECONCILE_SQL = f"""
WITH r AS (SELECT application_number AS k, form_version AS rv, service_request_id AS rs
           FROM ({_PREFERRED}) WHERE application_number IS NOT NULL),
     e AS (SELECT CAST(application_number AS VARCHAR) AS k, form_version AS ev,
                  CAST(service_request_id AS VARCHAR) AS es
           FROM ({_PREFERRED_EXPORT}) WHERE application_number IS NOT NULL)
SELECT coalesce(r.k, e.k) AS application_number,
       CASE WHEN e.k IS NULL THEN 'only_raw' WHEN r.k IS NULL THEN 'only_export' ELSE 'differs' END AS status,
       rv AS raw_version, ev AS export_version, rs AS raw_service_request_id, es AS export_service_request_id
FROM r FULL OUTER JOIN e ON r.k = e.k
WHERE e.k IS NULL OR r.k IS NULL OR rv IS DISTINCT FROM ev OR rs IS DISTINCT FROM es
"""


def audit_monthly_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred rows per certification month from the raw records and from the export."""
    raw = preferred_filings(spark, data_dir).select(month_of("certified_date_time").alias("month"))
    exp = audit.preferred_export(read_export(spark, data_dir)).select(
        audit.export_month("certified_date_time").alias("month")
    )
    return audit.monthly_compare(raw, exp)


AUDIT_MONTHLY_COMPARE_SQL = f"""
WITH r AS (SELECT {_sql.month_of('certified_date_time')} AS month, count(*) AS n FROM ({_PREFERRED}) GROUP BY 1),
     e AS (SELECT {_sql.us_or_iso_month('certified_date_time')} AS month, count(*) AS n FROM ({_PREFERRED_EXPORT}) GROUP BY 1)
SELECT coalesce(r.month, e.month) AS month, coalesce(r.n, 0) AS raw_rows, coalesce(e.n, 0) AS export_rows,
       coalesce(r.n, 0) - coalesce(e.n, 0) AS difference
FROM r FULL OUTER JOIN e ON r.month IS NOT DISTINCT FROM e.month
"""


def approx_distinct_applications(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct application numbers per funding year (HyperLogLog++)."""
    out = approx.approx_distinct(read_filings(spark, data_dir), "funding_year", "application_number", rsd)
    return out.withColumnRenamed("estimate", "applications_estimate")


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of services requested per certification month."""
    return approx.monthly_quantiles(preferred_filings(spark, data_dir))


def approx_heavy_entities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Billed entities holding more than ``share`` of all raw rows, with their row counts."""
    return approx.heavy_hitters(read_filings(spark, data_dir), "billed_entity_number", share)


def exact_distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counterpart of ``approx_distinct_applications``, for accuracy checks."""
    df = read_filings(spark, data_dir)
    return df.groupBy("funding_year").agg(F.count_distinct("application_number").alias("applications"))
