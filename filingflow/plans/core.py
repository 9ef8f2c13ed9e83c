"""Queries over the raw filings: field readings, version choice, application tables, monthly reports.

Every query takes ``(spark, data_dir)``, reads the tables of ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow import functions as ff
from filingflow.operators import reports, tables, versions
from filingflow.plans import _sql
from filingflow.plans._sources import read_export, read_filings
from filingflow.schema import RAW_COLUMNS

DEFAULT_YEAR = "2024"


def preferred_filings(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    """Preferred rows of the filings, optionally of one funding year (exact text)."""
    df = read_filings(spark, data_dir)
    if year is not None:
        df = df.where(F.col("funding_year") == F.lit(year))
    return versions.preferred_version(df)


# ---------------------------------------------------------------- field readings, row per row


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity text read leniently as an integer."""
    df = read_filings(spark, data_dir)
    return df.select("record_id", "quantity", ff.lenient_int("quantity").alias("quantity_int"))


LENIENT_INT_SQL = f"SELECT record_id, quantity, {_sql.lenient_int('quantity')} AS quantity_int FROM filings"


def default_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities read leniently, a missing or unreadable count counting as one."""
    df = read_filings(spark, data_dir)
    return df.select(
        "record_id", "entities", ff.default_if_null(ff.lenient_int("entities")).alias("entities_or_one")
    )


DEFAULT_IF_NULL_SQL = (
    f"SELECT record_id, entities, COALESCE({_sql.lenient_int('entities')}, 1) AS entities_or_one FROM filings"
)


def long_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity times entities without 32-bit overflow."""
    df = read_filings(spark, data_dir)
    q = ff.default_if_null(ff.lenient_int("quantity"))
    e = ff.default_if_null(ff.lenient_int("entities"))
    return df.select(
        "record_id",
        q.alias("quantity_or_one"),
        e.alias("entities_or_one"),
        ff.long_product(q, e).alias("product"),
    )


LONG_PRODUCT_SQL = f"""
SELECT record_id,
       COALESCE({_sql.lenient_int('quantity')}, 1) AS quantity_or_one,
       COALESCE({_sql.lenient_int('entities')}, 1) AS entities_or_one,
       {_sql.total_services()} AS product
FROM filings
"""


def first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """First number of the minimum capacity text."""
    df = read_filings(spark, data_dir)
    return df.select(
        "record_id", "minimum_capacity", ff.first_number("minimum_capacity").alias("minimum_capacity_value")
    )


FIRST_NUMBER_SQL = (
    f"SELECT record_id, minimum_capacity, {_sql.capacity_value('minimum_capacity')} AS minimum_capacity_value "
    "FROM filings"
)


def first_non_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-digit run (the unit) of the minimum capacity text."""
    df = read_filings(spark, data_dir)
    return df.select(
        "record_id",
        "minimum_capacity",
        ff.first_non_digits("minimum_capacity").alias("minimum_capacity_unit"),
    )


FIRST_NON_DIGITS_SQL = (
    f"SELECT record_id, minimum_capacity, {_sql.capacity_unit('minimum_capacity')} AS minimum_capacity_unit "
    "FROM filings"
)


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document URL read from the nested request-for-proposal field."""
    df = read_filings(spark, data_dir)
    return df.select("record_id", ff.nested_field("rfp_documents", "url").alias("request_for_proposal_document"))


NESTED_FIELD_SQL = "SELECT record_id, rfp_documents.url AS request_for_proposal_document FROM filings"


def month_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification month as written."""
    df = read_filings(spark, data_dir)
    return df.select("record_id", "certified_date_time", ff.month_of("certified_date_time").alias("month"))


MONTH_OF_SQL = (
    f"SELECT record_id, certified_date_time, {_sql.month_of('certified_date_time')} AS month FROM filings"
)


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """English names of the certification month, lower case and capitalised."""
    df = read_filings(spark, data_dir).select("record_id", ff.month_of("certified_date_time").alias("month"))
    return df.select(
        "record_id", "month", ff.month_name("month").alias("month_name"), ff.month_title("month").alias("month_title")
    )


MONTH_NAME_SQL = f"""
SELECT record_id, month, {_sql.month_name('month')} AS month_name, {_sql.month_title('month')} AS month_title
FROM (SELECT record_id, {_sql.month_of('certified_date_time')} AS month FROM filings)
"""


def version_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority of each record's form version: 1 for Current, 2 otherwise."""
    df = read_filings(spark, data_dir)
    return df.select("record_id", "form_version", ff.version_priority("form_version").alias("priority"))


VERSION_PRIORITY_SQL = (
    "SELECT record_id, form_version, CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END AS priority FROM filings"
)


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export quantities rounded half away from zero to 0 and 2 places."""
    df = read_export(spark, data_dir).where(F.col("quantity").isNotNull())
    return df.select(
        "service_request_id",
        "quantity",
        ff.round_half_up("quantity", 0).alias("q0"),
        ff.round_half_up("quantity", 2).alias("q2"),
    )


ROUND_HALF_UP_SQL = f"""
SELECT service_request_id, quantity, {_sql.round_half_up('quantity', 0)} AS q0, {_sql.round_half_up('quantity', 2)} AS q2
FROM audit_export WHERE quantity IS NOT NULL
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random UUID per preferred row, beside its application number."""
    return preferred_filings(spark, data_dir).select("application_number", ff.surrogate_key().alias("unique_id"))


# ---------------------------------------------------------------- version choice


def version_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose form version is exactly Current or Original."""
    return versions.version_filter(read_filings(spark, data_dir))


VERSION_FILTER_SQL = "SELECT * FROM filings WHERE form_version IN ('Current', 'Original')"


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible records numbered per application, Current first, then service request id.

    Applications (or the NULL-key group) above ``versions.HOT_KEY_ROWS`` rows are numbered across
    many tasks rather than in one.
    """
    return versions.version_rank(read_filings(spark, data_dir), hot_rows=versions.HOT_KEY_ROWS)


VERSION_RANK_SQL = """
SELECT *, CAST(row_number() OVER (
    PARTITION BY application_number
    ORDER BY CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END,
             service_request_id ASC NULLS LAST, record_id ASC NULLS LAST) AS INTEGER) AS version_rank
FROM filings WHERE form_version IN ('Current', 'Original')
"""


def rank_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-1 rows of the version ranking, without the rank column."""
    return versions.rank_filter(versions.version_rank(read_filings(spark, data_dir)))


PREFERRED_VERSION_SQL = _sql.preferred()


def preferred_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application: its Current version if any, else its Original."""
    return preferred_filings(spark, data_dir)


# ---------------------------------------------------------------- application tables


def total_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity times entities of each preferred row."""
    df = tables.with_total_services(preferred_filings(spark, data_dir))
    return df.select("application_number", "quantity", "entities", tables.TOTAL_COLUMN)


TOTAL_SERVICES_SQL = f"""
SELECT application_number, quantity, entities, {_sql.total_services()} AS total_services_requested
FROM ({_sql.preferred()})
"""


def capacity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity texts of each preferred row split into value and unit."""
    df = tables.with_capacity_split(preferred_filings(spark, data_dir))
    return df.select(
        "application_number",
        "minimum_capacity",
        "maximum_capacity",
        "minimum_capacity_value",
        "minimum_capacity_unit",
        "maximum_capacity_value",
        "maximum_capacity_unit",
    )


CAPACITY_SPLIT_SQL = f"""
SELECT application_number, minimum_capacity, maximum_capacity,
       {_sql.capacity_value('minimum_capacity')} AS minimum_capacity_value,
       {_sql.capacity_unit('minimum_capacity')} AS minimum_capacity_unit,
       {_sql.capacity_value('maximum_capacity')} AS maximum_capacity_value,
       {_sql.capacity_unit('maximum_capacity')} AS maximum_capacity_unit
FROM ({_sql.preferred()})
"""


def rfp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen-column application table."""
    return tables.rfp_table(preferred_filings(spark, data_dir))


RFP_TABLE_SQL = f"SELECT {_sql.RFP_SELECT} FROM ({_sql.preferred()})"


def normalize_filings(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    """Application table of the preferred rows (all years unless ``year`` is given)."""
    return tables.rfp_table(preferred_filings(spark, data_dir, year))


NORMALIZE_FILINGS_SQL = RFP_TABLE_SQL


def billed_entities_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random id plus the billed-entity fields of each preferred row."""
    return tables.billed_entities_table(preferred_filings(spark, data_dir))


def contacts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random id plus the contact fields of each preferred row."""
    return tables.contacts_table(preferred_filings(spark, data_dir))


def services_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random id plus the service fields of each preferred row."""
    return tables.services_table(preferred_filings(spark, data_dir))


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with raw field names and types."""
    return tables.export_columns(read_export(spark, data_dir))


EXPORT_COLUMNS_SQL = """
SELECT CAST(application_number AS VARCHAR) AS application_number, form_version,
       CAST(funding_year AS VARCHAR) AS funding_year, form_status AS fcc_form_470_status,
       CAST(billed_entity_number AS VARCHAR) AS billed_entity_number, billed_entity_name, billed_entity_state,
       CAST(service_request_id AS VARCHAR) AS service_request_id, service_category, service_type,
       quantity, entities, minimum_capacity, maximum_capacity, certified_date_time, last_modified_date_time
FROM audit_export
"""


# ---------------------------------------------------------------- monthly reports and counts


def monthly_avg_services(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Mean services requested per certification month of one funding year, rounded to whole numbers."""
    preferred = tables.with_total_services(preferred_filings(spark, data_dir, year))
    return reports.monthly_services(preferred)


def _monthly_avg_services_sql(year: str) -> str:
    rows = f"""
      SELECT {_sql.month_of('certified_date_time')} AS month, {_sql.total_services()} AS t
      FROM ({_sql.preferred(where=f"funding_year = '{year}'")})
    """
    return f"""
    SELECT {_sql.month_name('month')} AS month_name, {_sql.round_avg_int('t', 0)} AS avg_services_requested, month
    FROM ({rows}) GROUP BY month
    """


MONTHLY_AVG_SERVICES_SQL = _monthly_avg_services_sql(DEFAULT_YEAR)


def month_order(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """The monthly summary in calendar order, unknown month first."""
    return reports.month_order(monthly_avg_services(spark, data_dir, year))


MONTH_ORDER_SQL = f"SELECT * FROM ({MONTHLY_AVG_SERVICES_SQL}) ORDER BY month ASC NULLS FIRST"


def month_pivot(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """The monthly summary as one row with a fixed column per month."""
    return reports.month_pivot(monthly_avg_services(spark, data_dir, year))


def _pivot_sql(source: str, value: str, names: list[str]) -> str:
    cols = [f"max(CASE WHEN month IS NULL THEN {value} END) AS unknown_month"]
    cols += [f"max(CASE WHEN month = {i} THEN {value} END) AS {n}" for i, n in enumerate(names, start=1)]
    return f"SELECT {', '.join(cols)} FROM ({source})"


MONTH_PIVOT_SQL = _pivot_sql(MONTHLY_AVG_SERVICES_SQL, "avg_services_requested", ff.MONTH_NAMES)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` raw records, read from as few files as hold them; with ``order_by`` the first ``n`` in that order."""
    return reports.limit_rows(read_filings(spark, data_dir), n, order_by)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application-table row as JSON object text without NULL fields."""
    return reports.to_json_rows(normalize_filings(spark, data_dir))


def distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct application numbers per funding year among preferred rows, NULL counting once.

    Preferred rows hold one row per application number (NULL included), so counting rows is
    counting distinct numbers, without a distinct aggregation.
    """
    df = preferred_filings(spark, data_dir)
    return df.groupBy("funding_year").agg(F.count(F.lit(1)).alias("applications"))


DISTINCT_APPLICATIONS_SQL = f"""
SELECT funding_year, count(DISTINCT application_number) + max(CASE WHEN application_number IS NULL THEN 1 ELSE 0 END) AS applications
FROM ({_sql.preferred()}) GROUP BY funding_year
"""


def row_count(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Ingested, eligible and preferred row counts of one funding year, in one aggregate.

    Preferred rows are one per application group among eligible rows, so their number is the
    distinct count of eligible application numbers with NULL counting as one.
    """
    df = read_filings(spark, data_dir).where(F.col("funding_year") == F.lit(year))
    eligible = F.col("form_version").isin(*ff.PREFERRED_VERSIONS)
    app = F.when(eligible, F.col("application_number"))
    return df.agg(
        F.lit(year).alias("funding_year"),
        F.count(F.lit(1)).alias("ingested"),
        F.count(F.when(eligible, F.lit(1))).alias("eligible"),
        (
            F.count_distinct(app)
            + F.coalesce(F.max(F.when(eligible & F.col("application_number").isNull(), 1)), F.lit(0))
        )
        .cast("long")
        .alias("preferred"),
    )


ROW_COUNT_SQL = f"""
SELECT '{DEFAULT_YEAR}' AS funding_year,
       (SELECT count(*) FROM filings WHERE funding_year = '{DEFAULT_YEAR}') AS ingested,
       (SELECT count(*) FROM filings WHERE funding_year = '{DEFAULT_YEAR}' AND form_version IN ('Current','Original')) AS eligible,
       (SELECT count(*) FROM ({_sql.preferred(where=f"funding_year = '{DEFAULT_YEAR}'")})) AS preferred
"""

RAW_COLUMN_LIST = ", ".join(RAW_COLUMNS)
