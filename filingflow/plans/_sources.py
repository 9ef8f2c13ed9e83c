"""Reading the filing tables of a data directory with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.schema import EXPORT_SCHEMA, FEED_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw filing records, one row per delivered record (copies of a record included)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "filings"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as stored: event id, arrival time and JSON payload text."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "filing_feed"))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independent export with its typed columns."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(data_dir, "audit_export"))
