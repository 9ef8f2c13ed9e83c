"""The raw and output layers on shared storage: sinks, scans, guards and the table inventory.

Layout under a layer root:

- ``raw/load_year=<Y>/``: raw records of funding year ``Y`` as gzip JSON lines. The year is a
  partition column of its own, so a record's ``funding_year`` text stays in the record, and a
  dynamic partition overwrite replaces one year without touching the others.
- ``silver/<Y>/<table>.csv/``: the five output tables of one year as CSV with a header.
- ``by_year/<table>/load_year=<Y>/``: output tables of many years, partitioned by year.

Every read of a layer the project wrote passes the declared schema, so nothing is inferred
and CSV storage does not change values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from filingflow.schema import OUTPUT_TABLE_SCHEMAS, RAW_SCHEMA

YEAR_PARTITION = "load_year"
RAW_FORMATS = ("json", "csv")

# CSV options that keep every value: spaces at either end are data, quotes are doubled, and a
# NULL is written as an unquoted empty field while an empty string is written as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back: quoted fields may span lines; only an unquoted empty field is NULL (the parser
# reports it as the NUL character, which is then taken as the null marker).
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


class EmptyExtractError(RuntimeError):
    """Raised instead of overwriting a layer with an empty result."""


def _with_year_partition(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(YEAR_PARTITION, StringType())])


def non_empty_guard(df: DataFrame, what: str = "extract") -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyExtractError`` when it holds no row.

    ``isEmpty`` reads only as far as the first row, so the guard is cheap before a write.
    """
    if df.isEmpty():
        raise EmptyExtractError(f"refusing to write an empty {what}")
    return df


def year_overwrite(df: DataFrame, path: str, year_col: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` partitioned by ``year_col``; only the years present in ``df`` are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**(options or {}))
        .partitionBy(year_col)
        .format(fmt)
        .save(path)
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


# ------------------------------------------------------------------ raw layer


def raw_path(root: str) -> str:
    return f"{root.rstrip('/')}/raw"


def write_raw(
    df: DataFrame,
    root: str,
    year: str,
    fmt: str = "json",
    compression: str | None = None,
    single_file: bool = False,
) -> None:
    """Land raw records of funding year ``year`` in the raw layer, replacing only that year.

    ``fmt`` is ``json`` (gzip JSON lines by default) or ``csv`` (uncompressed by default, the
    nested document stored as its JSON text); anything else is a ``ValueError``.
    """
    if fmt not in RAW_FORMATS:
        raise ValueError(f"raw layer format must be one of {RAW_FORMATS}, not {fmt!r}")
    out = df.withColumn(YEAR_PARTITION, F.lit(year))
    if single_file:
        out = out.repartition(1)
    if fmt == "json":
        options = {"compression": compression or "gzip", "ignoreNullFields": "true"}
    else:
        out = out.withColumn("rfp_documents", F.to_json("rfp_documents", {"ignoreNullFields": "false"}))
        options = {**CSV_WRITE_OPTIONS, "compression": compression or "none"}
    year_overwrite(out, raw_path(root) + ("" if fmt == "json" else "_csv"), YEAR_PARTITION, fmt, options)


def read_raw(spark: SparkSession, root: str, year: str | None = None, fmt: str = "json") -> DataFrame:
    """Raw records of the layer (one year when ``year`` is given), with the declared raw schema."""
    if fmt == "json":
        schema = _with_year_partition(RAW_SCHEMA)
        df = spark.read.schema(schema).json(raw_path(root))
    elif fmt == "csv":
        fields = [
            StructField(f.name, StringType()) if f.name == "rfp_documents" else f for f in RAW_SCHEMA.fields
        ]
        schema = _with_year_partition(StructType(fields))
        df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(raw_path(root) + "_csv")
    else:
        raise ValueError(f"raw layer format must be one of {RAW_FORMATS}, not {fmt!r}")
    if year is not None:
        df = df.where(F.col(YEAR_PARTITION) == F.lit(year))
    return df.drop(YEAR_PARTITION)


# ------------------------------------------------------------------ output tables of one year


def year_path(root: str, year: str) -> str:
    return f"{root.rstrip('/')}/silver/{year}"


def table_path(root: str, year: str, table: str) -> str:
    return f"{year_path(root, year)}/{table}.csv"


def write_table_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one table as CSV with a header, replacing its earlier output."""
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_tables(tables: Mapping[str, DataFrame], root: str, year: str) -> None:
    """Write each table of one year under its own CSV directory, overwriting each."""
    for name, df in tables.items():
        write_table_csv(df, table_path(root, year, name))


def read_table(spark: SparkSession, root: str, year: str, table: str) -> DataFrame:
    """An output table of one year read back with its declared schema."""
    if table not in OUTPUT_TABLE_SCHEMAS:
        raise KeyError(f"unknown output table {table!r}; expected one of {sorted(OUTPUT_TABLE_SCHEMAS)}")
    return spark.read.schema(OUTPUT_TABLE_SCHEMAS[table]).options(**CSV_READ_OPTIONS).csv(table_path(root, year, table))


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV dataset with a header: with ``schema`` for tables the project wrote, else with
    inferred types (one extra pass over the data)."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def layer_inventory(spark: SparkSession, layer_path: str) -> DataFrame:
    """One row per table directory of a layer: table name, data files and their total bytes.

    The listing runs as a distributed file scan that reads only paths and lengths; names starting
    with '_' or '.' are not data files.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(layer_path)
        .select("path", "length")
    )
    rel = F.regexp_extract(F.col("path"), r"/([^/]+)/[^/]+$", 1)
    name = F.regexp_extract(F.col("path"), r"/([^/]+)$", 1)
    files = files.where(~name.startswith("_") & ~name.startswith(".")).withColumn(
        "table_name", F.regexp_replace(rel, r"\.csv$", "")
    )
    return files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )


# ------------------------------------------------------------------ tables of many years


def by_year_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/by_year/{table}"


def read_by_year(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """A table of the many-year layer, all years, without the partition column."""
    return spark.read.schema(_with_year_partition(schema)).parquet(by_year_path(root, table)).drop(YEAR_PARTITION)
