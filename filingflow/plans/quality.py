"""Queries that validate, learn from and forecast the filing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators import learn, quality
from filingflow.plans import _sql
from filingflow.plans._sources import read_filings
from filingflow.plans.core import preferred_filings
from filingflow.session import run_dir


def raw_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined raw records in one pass; list every broken rule per record."""
    out = f"{run_dir(spark, 'validation')}/checked"
    quality.validate(read_filings(spark, data_dir), out)
    checked = spark.read.parquet(out)
    return quality.reasons_of(checked.where(F.col("quality") == "quarantine"))


RAW_VALIDATION_QUARANTINE_SQL = f"""
SELECT record_id, 'null_key' AS reason FROM filings WHERE application_number IS NULL OR regexp_matches(application_number, '^ *$')
UNION ALL SELECT record_id, 'bad_version' FROM filings WHERE form_version IS NULL OR form_version NOT IN ('Current', 'Original')
UNION ALL SELECT record_id, 'bad_quantity' FROM filings WHERE quantity IS NOT NULL AND {_sql.lenient_int('quantity')} IS NULL
UNION ALL SELECT record_id, 'bad_certified' FROM filings WHERE certified_date_time IS NOT NULL AND {_sql.month_of('certified_date_time')} IS NULL
UNION ALL SELECT record_id, 'bad_year' FROM filings WHERE funding_year IS NULL OR NOT regexp_matches(funding_year, '^[0-9]{{4}}$')
"""


def service_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service categories learned from the other fields, predicted where the category is missing."""
    return learn.impute_categories(read_filings(spark, data_dir))


def filing_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications certified per month forecast for the funding year after the latest one."""
    return learn.forecast_next_year(learn.monthly_certifications(preferred_filings(spark, data_dir)))


FILING_VOLUME_FORECAST_SQL = f"""
WITH d AS (
  SELECT CAST(funding_year AS INTEGER) AS year, month({_sql.iso_date('certified_date_time')}) AS month
  FROM ({_sql.preferred()}) WHERE regexp_matches(funding_year, '^[0-9]{{4}}$')
), counts AS (
  SELECT year, month, count(*) AS n FROM d WHERE month IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT DISTINCT d.year, g.generate_series AS month FROM d, generate_series(1, 12) AS g
), hist AS (
  SELECT g.year, g.month, coalesce(c.n, 0) AS applications FROM grid g LEFT JOIN counts c USING (year, month)
), nx AS (SELECT max(year) + 1 AS ny FROM hist),
fit AS (
  SELECT month, regr_slope(applications, year) AS slope, regr_intercept(applications, year) AS icpt,
         avg(applications) AS mean, count(*) AS years, arg_max(applications, year) AS last_year
  FROM hist GROUP BY month
)
SELECT CAST(ny AS VARCHAR) AS funding_year, CAST(month AS INTEGER) AS month,
       greatest(0.0, {_sql.round_half_up('coalesce(CASE WHEN years >= 2 THEN icpt + slope * ny ELSE mean END, mean)', 1)}) AS forecast_applications,
       years AS history_years, CAST(last_year AS BIGINT) AS last_year_applications
FROM fit, nx
"""
