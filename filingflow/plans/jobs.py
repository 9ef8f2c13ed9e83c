"""End-to-end jobs: land a funding year from the paged source, normalise it, write the output
layer, and summarise, preview and check what was written.

Every job writes under a run folder inside the cluster's shared folder (``spark.checkpoint.dir``)
unless a layer root is given, and never removes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from filingflow import functions as ff
from filingflow.functions import MONTH_NAMES
from filingflow.operators import reports, tables, versions
from filingflow.plans import _sql, core
from filingflow.plans._sources import read_filings, table_path
from filingflow.plans.core import DEFAULT_YEAR
from filingflow.schema import MONTHLY_TABLE, OUTPUT_TABLES, RFP_TABLE_SCHEMA
from filingflow.session import run_dir
from filingflow.sources import lake
from filingflow.sources.paged import PAGE_COLUMN, PAGED_SCHEMA, number_records, read_pages
from filingflow.sources.runs import RecordRuns

# Pages per landed chunk for each parallel reader: the first chunk keeps every reader busy for a
# while before progress is recorded; later chunks double up to the largest size, so a long
# extract takes a number of Spark jobs that grows only with the logarithm of its pages.
PAGES_PER_READER_IN_CHUNK = 16
MAX_PAGES_PER_READER_IN_CHUNK = 1024
PROGRESS_SCHEMA = "chunk int, page int, rows long"
CHUNK_COLUMN = "chunk"


class IngestInterrupted(RuntimeError):
    """The ingest stopped on request after landing some chunks; rerun it to resume."""


def filings_source(data_dir: str, limit: int = 2000, readers: int = 4) -> dict[str, str]:
    """Options of a paged source serving the filings table of ``data_dir`` in record-id order."""
    return {
        "transport": "parquet",
        "path": table_path(data_dir, "filings"),
        "order_by": "record_id",
        "limit": str(limit),
        "readers": str(readers),
    }


# ------------------------------------------------------------------ landing raw records


@dataclass
class Landing:
    """A resumable landing: pages go to ``staging`` chunk by chunk, one folder each, and every page of a
    finished chunk is recorded in a progress table. A page of no rows there marks the end of the data."""

    staging: str

    @property
    def pages_path(self) -> str:
        return f"{self.staging}/pages"

    @property
    def progress_path(self) -> str:
        return f"{self.staging}/progress"

    def pages(self, spark: SparkSession) -> DataFrame:
        """The landed pages, each with the chunk it came in."""
        return spark.read.schema(StructType([*PAGED_SCHEMA.fields, StructField(CHUNK_COLUMN, IntegerType())])).parquet(self.pages_path)

    def landed_rows(self, spark: SparkSession) -> int:
        """Records landed so far, from the progress table (no scan of the landed pages)."""
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).agg(F.sum("rows")).first()
        return int(row[0] or 0)

    def progress(self, spark: SparkSession) -> tuple[int, bool]:
        """(last page landed, end of data reached) from the progress table.

        Appending no rows creates the table on a first run and leaves a resumed one unchanged.
        """
        spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").parquet(self.progress_path)
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).agg(
            F.max(F.when(F.col("rows") > 0, F.col("page"))), F.max(F.col("rows") == 0)
        ).first()
        return int(row[0] or 0), bool(row[1])

    def record(self, spark: SparkSession, chunk: int, end: int | None) -> None:
        """Record the pages of a landed chunk, and ``end`` as the first page without rows if it was reached."""
        done = []
        if end != chunk:
            landed = self.pages(spark).where(F.col(CHUNK_COLUMN) == chunk)
            done.append(landed.groupBy(CHUNK_COLUMN, PAGE_COLUMN).agg(F.count(F.lit(1)).alias("rows")))
        if end is not None:
            values = (F.lit(v).cast(t).alias(n) for v, t, n in ((chunk, "int", "chunk"), (end, "int", "page"), (0, "long", "rows")))
            done.append(spark.range(1).select(*values))
        reduce(DataFrame.unionByName, done).coalesce(1).write.mode("append").parquet(self.progress_path)


def land_pages(
    spark: SparkSession,
    source: Mapping[str, str],
    landing: Landing,
    pages_per_chunk: int | None = None,
    transport=None,
    stop_after_chunks: int | None = None,
) -> None:
    """Fetch pages in chunks until the first empty page, skipping pages already landed.

    A chunk is one Spark job whose write replaces exactly its own folder, so a chunk interrupted
    before its pages are recorded is fetched again without doubling any page. Without
    ``pages_per_chunk`` the chunks start small and double; with it they keep that size.
    """
    readers = int(source.get("readers", 4))
    growing = pages_per_chunk is None
    if growing:
        pages_per_chunk = PAGES_PER_READER_IN_CHUNK * readers
    last, finished = landing.progress(spark)
    if transport is None and not finished:
        source = number_records(spark, source, f"{landing.staging}/index-{uuid.uuid4().hex}")
    chunks = 0
    while not finished:
        first, end = last + 1, last + pages_per_chunk
        pages = read_pages(spark, {**source, "first_page": str(first), "last_page": str(end)}, transport)
        seen = Observation(f"chunk_{first}")
        pages = pages.observe(seen, F.max(PAGE_COLUMN).alias("page"))
        lake.year_overwrite(pages.withColumn(CHUNK_COLUMN, F.lit(first)), landing.pages_path, CHUNK_COLUMN)
        last = seen.get["page"] or last
        finished = last < end
        landing.record(spark, first, last + 1 if finished else None)
        chunks += 1
        if growing:
            pages_per_chunk = min(2 * pages_per_chunk, MAX_PAGES_PER_READER_IN_CHUNK * readers)
        if stop_after_chunks is not None and chunks >= stop_after_chunks and not finished:
            raise IngestInterrupted(f"stopped after {chunks} chunks at page {end}")


def landed_records(spark: SparkSession, landing: Landing) -> DataFrame:
    """The landed records of a finished landing, in the raw schema."""
    return landing.pages(spark).drop(PAGE_COLUMN, CHUNK_COLUMN)


def ingest_year(
    spark: SparkSession,
    source: Mapping[str, str],
    root: str,
    year: str,
    staging: str | None = None,
    pages_per_chunk: int | None = None,
    transport=None,
    stop_after_chunks: int | None = None,
) -> None:
    """Fetch funding year ``year`` (filtered by the source) and publish it to the raw layer.

    The extract is refused when empty, before the raw layer is touched; publishing replaces only
    the year's own partition. Every run fetches afresh into a staging folder of its own, which it
    removes once the year is published; passing the ``staging`` folder of an interrupted run resumes it.
    """
    own = f"{root.rstrip('/')}/staging/{year}-{uuid.uuid4().hex}"
    landing = Landing(staging or own)
    filtered = {**source, "where_column": "funding_year", "where_value": year}
    land_pages(spark, filtered, landing, pages_per_chunk, transport, stop_after_chunks)
    if landing.landed_rows(spark) == 0:
        raise lake.EmptyExtractError(f"refusing to write an empty extract of funding year {year}")
    lake.write_raw(landed_records(spark, landing), root, year, "json")
    if staging is None:
        lake.remove_folder(spark, own)


def refresh_records(spark: SparkSession, source: Mapping[str, str], root: str, since: str | None = None, transport=None) -> None:
    """Bring the records kept in runs under ``root`` up to date with the source.

    The source is asked only for records modified after ``since``, by default the greatest modification
    time kept, and for those without one. Before the first run everything is fetched. A fetch that finds
    nothing changes nothing, and so does one that fails.
    """
    kept = RecordRuns(root)
    since = since if since is not None else kept.modified(spark)
    if since is not None:
        source = {**source, "later_column": "last_modified_date_time", "later_than": since}
    own = f"{root.rstrip('/')}/staging/{uuid.uuid4().hex}"
    landing = Landing(own)
    land_pages(spark, source, landing, transport=transport)
    if landing.landed_rows(spark):
        kept.add(landed_records(spark, landing))
    lake.remove_folder(spark, own)


def ingest_raw(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Land funding year ``year`` of the filings, served as a paged source, and read it back."""
    root = run_dir(spark, "ingest")
    ingest_year(spark, filings_source(data_dir), root, year)
    return lake.read_raw(spark, root, year)


def ingest_raw_resume(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Land a funding year in a run stopped after its first chunk (two small pages) and then
    restarted with the usual chunk size; the restart continues after the last landed page."""
    root = run_dir(spark, "ingest-resume")
    source = {**filings_source(data_dir, limit=100), "readers": "2"}
    staging = f"{root}/staging/{year}"
    try:
        ingest_year(spark, source, root, year, staging, pages_per_chunk=2, stop_after_chunks=1)
    except IngestInterrupted:
        pass
    ingest_year(spark, source, root, year, staging)
    return lake.read_raw(spark, root, year)


def paged_scan(spark: SparkSession, data_dir: str, limit: int = 2000, readers: int = 4) -> DataFrame:
    """All filings records, read page by page from the paged source."""
    options = number_records(spark, filings_source(data_dir, limit, readers), run_dir(spark, "page-index"))
    return read_pages(spark, options).drop(PAGE_COLUMN)


def paged_scan_filtered(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Filings records of one funding year, filtered by the source itself."""
    options = {**filings_source(data_dir), "where_column": "funding_year", "where_value": year}
    return read_pages(spark, number_records(spark, options, run_dir(spark, "page-index"))).drop(PAGE_COLUMN)


# ------------------------------------------------------------------ the output layer of one year


def preferred_once(preferred: DataFrame) -> tuple[DataFrame, int]:
    """Preferred rows computed once for every table, and their number.

    A reliable checkpoint in the shared folder cuts the lineage, so a lost executor does not re-run
    the version choice; the rows are counted while the checkpoint is written.
    """
    counted = Observation("preferred_rows")
    saved = preferred.observe(counted, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return saved, int(counted.get["rows"])


def normalize_filings(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    """Write the application, billed-entity, contact and service tables, of all funding years or of ``year``
    alone, from one choice of preferred rows, and return the application table as written."""
    raw = (_year_rows(spark, data_dir, year) if year is not None else read_filings(spark, data_dir)).drop("narrative")
    preferred, _ = preferred_once(versions.preferred_version(raw))
    root = run_dir(spark, "normalize")
    for name, table in tables.split_tables(preferred).items():
        table.write.parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/rfp_table")


def year_tables(preferred: DataFrame) -> dict[str, DataFrame]:
    """The five output tables of one year from the same preferred rows."""
    out = tables.split_tables(preferred)
    out[MONTHLY_TABLE] = reports.monthly_services(tables.with_total_services(preferred))
    return out


def write_year_layer(spark: SparkSession, raw: DataFrame, root: str, year: str) -> DataFrame:
    """Normalise raw records of one year and write the five output tables; returns the preferred rows.

    An empty result raises before anything is written, so earlier output stays.
    """
    preferred, rows = preferred_once(versions.preferred_version(raw.drop("narrative")))
    if rows == 0:
        raise lake.EmptyExtractError(f"refusing to write an empty result of funding year {year}")
    lake.write_tables(year_tables(preferred), root, year)
    return preferred


def summarize_layer(spark: SparkSession, root: str, year: str) -> DataFrame:
    """The run summary of a written year: tables other than the monthly summary, distinct
    applications of the application table (NULL counting once) and the monthly means.

    The parts are one-row aggregates combined by a union and a final aggregate, not by a join.
    """
    layer = lake.year_path(root, year)
    # One row per table directory: a handful of rows, read once.
    names = [r["table_name"] for r in lake.layer_inventory(spark, layer).select("table_name").collect()]
    has_monthly = MONTHLY_TABLE in names
    month_cols = ["unknown_month", *MONTH_NAMES]
    apps = lake.read_table(spark, root, year, "rfp_table").agg(
        F.lit(sum(1 for n in names if n != MONTHLY_TABLE)).cast("long").alias("total_files_created"),
        reports.count_distinct_with_null("application_number").alias("rfps_analyzed"),
    )
    parts = [apps]
    if has_monthly:
        parts.append(reports.month_pivot(lake.read_table(spark, root, year, MONTHLY_TABLE)))
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    values = [F.max("total_files_created").alias("total_files_created"), F.max("rfps_analyzed").alias("rfps_analyzed")]
    for c in month_cols:
        if c in combined.columns:
            values.append(F.max(c).alias(c))
        else:
            values.append(F.lit(None).cast("double").alias(c))
    return combined.agg(F.lit(year).alias("ano"), *values)


def load_year(spark: SparkSession, source: Mapping[str, str], root: str, year: str, transport=None) -> DataFrame:
    """Ingest one funding year, normalise it, write its five tables and return the run summary.

    The raw layer is written before the output tables; an empty extract or result fails the job
    and keeps earlier output.
    """
    ingest_year(spark, source, root, year, transport=transport)
    write_year_layer(spark, lake.read_raw(spark, root, year), root, year)
    return summarize_layer(spark, root, year)


def run_year_load(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Load funding year ``year`` of the filings end to end and return its run summary."""
    return load_year(spark, filings_source(data_dir), run_dir(spark, "load"), year)


def _loaded_layer(spark: SparkSession, data_dir: str, year: str) -> str:
    root = run_dir(spark, "load")
    load_year(spark, filings_source(data_dir), root, year)
    return root


def run_summary(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Summary of the output layer written for ``year``, read back from storage."""
    return summarize_layer(spark, _loaded_layer(spark, data_dir, year), year)


def preview_table(
    spark: SparkSession, data_dir: str, table: str = "rfp_table", year: str = DEFAULT_YEAR, n: int = 100
) -> DataFrame:
    """Up to ``n`` rows of a written output table as JSON text; an unknown table is an error."""
    if table not in OUTPUT_TABLES:
        raise KeyError(f"unknown output table {table!r}; expected one of {OUTPUT_TABLES}")
    root = _loaded_layer(spark, data_dir, year)
    return reports.to_json_rows(reports.limit_rows(lake.read_table(spark, root, year, table), n))


def layer_inventory(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Tables of the output layer written for ``year`` with their data files and bytes."""
    root = _loaded_layer(spark, data_dir, year)
    return lake.layer_inventory(spark, lake.year_path(root, year))


def multi_table_sink(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Write the five tables of ``year`` from one computation of the preferred rows; row counts read back."""
    root = run_dir(spark, "tables")
    raw = read_filings(spark, data_dir).where(F.col("funding_year") == F.lit(year))
    write_year_layer(spark, raw, root, year)
    counts = [
        lake.read_table(spark, root, year, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in OUTPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def silver_consistency_check(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Checks that the four written tables of ``year`` agree with each other and with the raw layer."""
    root = _loaded_layer(spark, data_dir, year)
    return consistency_checks(spark, root, year, versions.preferred_version(lake.read_raw(spark, root, year)))


def consistency_checks(spark: SparkSession, root: str, year: str, preferred: DataFrame) -> DataFrame:
    """One row per check: equal counts, unique ids, one row per application, services match."""
    keyed = ["billed_entities_table", "contacts_table", "services_table"]
    main = ["rfp_table", *keyed]
    counts = reduce(
        DataFrame.unionByName,
        [lake.read_table(spark, root, year, t).agg(F.lit(t).alias("t"), F.count(F.lit(1)).alias("n")) for t in main],
    )
    equal = counts.agg(
        F.lit("equal_counts").alias("check"),
        (F.min("n") == F.max("n")).alias("passed"),
        F.concat_ws(", ", F.collect_list(F.concat_ws("=", "t", F.col("n").cast("string")))).alias("detail"),
    )
    ids = reduce(
        DataFrame.unionByName,
        [
            lake.read_table(spark, root, year, t).agg(
                F.lit(t).alias("t"),
                F.count(F.lit(1)).alias("n"),
                F.count("unique_id").alias("filled"),
                F.count_distinct("unique_id").alias("distinct"),
            )
            for t in keyed
        ],
    )
    unique = ids.agg(
        F.lit("unique_ids").alias("check"),
        F.min((F.col("n") == F.col("filled")) & (F.col("n") == F.col("distinct"))).alias("passed"),
        F.concat_ws(", ", F.collect_list(F.concat_ws("=", "t", F.col("distinct").cast("string")))).alias("detail"),
    )
    rfp = lake.read_table(spark, root, year, "rfp_table")
    per_app = rfp.groupBy("application_number").agg(F.count(F.lit(1)).alias("n"))
    one = per_app.agg(
        F.lit("one_row_per_application").alias("check"),
        F.coalesce(F.max("n") <= 1, F.lit(True)).alias("passed"),
        F.concat(F.lit("applications with several rows: "), F.count(F.when(F.col("n") > 1, 1)).cast("string")).alias(
            "detail"
        ),
    )
    written = lake.read_table(spark, root, year, "services_table").select("service_request_id")
    expected = preferred.select("service_request_id")
    missing = expected.exceptAll(written).withColumn("side", F.lit("missing"))
    extra = written.exceptAll(expected).withColumn("side", F.lit("extra"))
    diff = missing.unionByName(extra)
    match = diff.agg(
        F.lit("services_match").alias("check"),
        (F.count(F.lit(1)) == 0).alias("passed"),
        F.concat(F.lit("differing service request ids: "), F.count(F.lit(1)).cast("string")).alias("detail"),
    )
    return reduce(DataFrame.unionByName, [equal, unique, one, match])


# ------------------------------------------------------------------ sinks of raw records


def _year_rows(spark: SparkSession, data_dir: str, year: str) -> DataFrame:
    return read_filings(spark, data_dir).where(F.col("funding_year") == F.lit(year))


def raw_json_sink(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Raw records of ``year`` written as gzip JSON lines to the raw layer and read back."""
    root = run_dir(spark, "raw-json")
    lake.write_raw(_year_rows(spark, data_dir, year), root, year, "json")
    return lake.read_raw(spark, root, year)


def raw_csv_sink(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR, codec: str = "none") -> DataFrame:
    """Raw records of ``year`` written as CSV with a header in ``codec`` and read back."""
    root = run_dir(spark, "raw-csv")
    lake.write_raw(_year_rows(spark, data_dir, year), root, year, "csv", compression=codec)
    return lake.read_raw(spark, root, year, fmt="csv")


def single_file_sink(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR, compact: bool = False) -> DataFrame:
    """Raw records of ``year`` written (as one data file when ``compact``) and read back."""
    root = run_dir(spark, "single-file")
    lake.write_raw(_year_rows(spark, data_dir, year), root, year, "json", single_file=compact)
    return lake.read_raw(spark, root, year)


def non_empty_guard(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Row count of funding year ``year``; an empty year raises instead."""
    rows = lake.non_empty_guard(_year_rows(spark, data_dir, year), f"extract of funding year {year}")
    return rows.agg(F.lit(year).alias("funding_year"), F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ many years


def tables_by_year(preferred: DataFrame) -> dict[str, DataFrame]:
    """The four application tables from the preferred rows of each funding year, each with its year column."""
    year = F.col("funding_year").alias(lake.YEAR_PARTITION)
    out = {"rfp_table": tables.rfp_table(preferred).withColumn(lake.YEAR_PARTITION, F.col("funding_year"))}
    for name, cols in (
        ("billed_entities_table", tables.BILLED_ENTITY_COLUMNS),
        ("contacts_table", tables.CONTACT_COLUMNS),
        ("services_table", tables.SERVICE_COLUMNS),
    ):
        out[name] = preferred.select(ff.surrogate_key().alias("unique_id"), *cols, year)
    return out


def write_years(raw: DataFrame, root: str) -> int:
    """Choose the preferred rows of each funding year once and write all tables from them, partitioned by
    year. Only the years that ``raw`` holds are replaced. Returns the number of preferred rows."""
    chosen = versions.preferred_version(raw.drop("narrative"), keys=("funding_year", "application_number"))
    preferred, rows = preferred_once(chosen)
    if rows:
        for name, df in tables_by_year(preferred).items():
            lake.year_overwrite(df, lake.by_year_path(root, name), lake.YEAR_PARTITION)
    return rows


def read_rfp_by_year(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_by_year(spark, root, "rfp_table", RFP_TABLE_SCHEMA)


def multi_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every funding year in one run, write the tables partitioned by year, read back."""
    root = run_dir(spark, "backfill")
    write_years(read_filings(spark, data_dir), root)
    return read_rfp_by_year(spark, root)


def rewrite_year(raw: DataFrame, root: str, year: str) -> None:
    """Recompute one funding year and replace only its partitions; an empty result is an error."""
    if not write_years(raw.where(F.col("funding_year") == F.lit(year)), root):
        raise lake.EmptyExtractError(f"refusing to write an empty result of funding year {year}")


def year_scoped_overwrite(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Write every year, then rewrite ``year`` alone; the other years keep their data."""
    root = run_dir(spark, "year-overwrite")
    raw = read_filings(spark, data_dir)
    write_years(raw, root)
    rewrite_year(raw, root, year)
    return read_rfp_by_year(spark, root)


# ------------------------------------------------------------------ result SQL

_YEAR_ROWS_SQL = f"SELECT * FROM filings WHERE funding_year = '{DEFAULT_YEAR}'"

NON_EMPTY_GUARD_SQL = f"SELECT '{DEFAULT_YEAR}' AS funding_year, count(*) AS rows FROM filings WHERE funding_year = '{DEFAULT_YEAR}'"
RAW_JSON_SINK_SQL = _YEAR_ROWS_SQL
SINGLE_FILE_SINK_SQL = _YEAR_ROWS_SQL
PAGED_SCAN_SQL = "SELECT * FROM filings"
PAGED_SCAN_FILTERED_SQL = _YEAR_ROWS_SQL
INGEST_RAW_SQL = _YEAR_ROWS_SQL
INGEST_RAW_RESUME_SQL = _YEAR_ROWS_SQL
RAW_CSV_SINK_SQL = (
    "SELECT * REPLACE (CASE WHEN rfp_documents IS NOT NULL THEN to_json(rfp_documents)::VARCHAR END AS rfp_documents) "
    f"FROM filings WHERE funding_year = '{DEFAULT_YEAR}'"
)


def _run_summary_sql(year: str) -> str:
    preferred = _sql.preferred(where=f"funding_year = '{year}'")
    pivot = core._pivot_sql(core._monthly_avg_services_sql(year), "avg_services_requested", MONTH_NAMES)
    return f"""
    SELECT '{year}' AS ano, CAST(4 AS BIGINT) AS total_files_created,
           (SELECT count(DISTINCT application_number) + max(CASE WHEN application_number IS NULL THEN 1 ELSE 0 END)
            FROM ({preferred})) AS rfps_analyzed,
           p.*
    FROM ({pivot}) p
    """


RUN_YEAR_LOAD_SQL = _run_summary_sql(DEFAULT_YEAR)
RUN_SUMMARY_SQL = RUN_YEAR_LOAD_SQL

MULTI_TABLE_SINK_SQL = f"""
WITH p AS ({_sql.preferred(where=f"funding_year = '{DEFAULT_YEAR}'")})
SELECT t AS table_name, n AS row_count FROM (
  SELECT 'rfp_table' AS t, (SELECT count(*) FROM p) AS n
  UNION ALL SELECT 'billed_entities_table', (SELECT count(*) FROM p)
  UNION ALL SELECT 'contacts_table', (SELECT count(*) FROM p)
  UNION ALL SELECT 'services_table', (SELECT count(*) FROM p)
  UNION ALL SELECT 'monthly_summary', (SELECT count(DISTINCT coalesce({_sql.month_of('certified_date_time')}, 0)) FROM p)
)
"""

_BY_YEAR_SQL = f"""
SELECT {_sql.RFP_SELECT} FROM (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY funding_year, application_number
        ORDER BY CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END,
                 service_request_id ASC NULLS LAST, record_id ASC NULLS LAST) AS __rn
    FROM filings WHERE form_version IN ('Current', 'Original')
  ) WHERE __rn = 1
)
"""
MULTI_YEAR_BACKFILL_SQL = _BY_YEAR_SQL
YEAR_SCOPED_OVERWRITE_SQL = _BY_YEAR_SQL
