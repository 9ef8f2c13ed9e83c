"""Auditing the pipeline against an independent export of the same source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions import MONTH_NAMES, US_DATETIME_LAYOUT, month_of, round_half_up
from filingflow.operators.reports import count_distinct_with_null
from filingflow.operators.versions import APPLICATION_KEY, preferred_version

# Export rows: after the version, the smallest service request id; the remaining columns only
# make the choice among exact repeats deterministic.
EXPORT_TIE_BREAK = (
    "service_request_id",
    "funding_year",
    "form_status",
    "billed_entity_number",
    "billed_entity_name",
    "billed_entity_state",
    "service_category",
    "service_type",
    "quantity",
    "entities",
    "minimum_capacity",
    "maximum_capacity",
    "certified_date_time",
    "last_modified_date_time",
)


def preferred_export(export: DataFrame) -> DataFrame:
    """One export row per application: Current first, then the smallest service request id."""
    tie = [c for c in EXPORT_TIE_BREAK if c in export.columns]
    return preferred_version(export, tie_break=tie)


def export_month(c: Column | str = "certified_date_time") -> Column:
    """Month of export date-time text, ISO or ``MM/dd/yyyy hh:mm:ss AM`` as written."""
    return month_of(c, US_DATETIME_LAYOUT)


def export_audit(export: DataFrame, label: str, scale: int = 2) -> DataFrame:
    """One summary row of the export's preferred rows: row count, distinct applications and the
    mean non-NULL quantity per certification month, each month a fixed column.

    Everything is one global aggregate with conditional means, so the months need no pivot,
    no join and no collection on the driver.
    """
    p = preferred_export(export).select(
        APPLICATION_KEY, "quantity", export_month("certified_date_time").alias("month")
    )
    m, q = F.col("month"), F.col("quantity")
    months = [round_half_up(F.avg(F.when(m.isNull(), q)), scale).alias("unknown_month")]
    months += [
        round_half_up(F.avg(F.when(m == i, q)), scale).alias(n.capitalize())
        for i, n in enumerate(MONTH_NAMES, start=1)
    ]
    return p.agg(
        F.lit(label).alias("ano"),
        F.count(F.lit(1)).alias("row_count"),
        count_distinct_with_null(APPLICATION_KEY).alias("rfps_analyzed"),
        *months,
    )


def reconcile(raw_preferred: DataFrame, export_preferred: DataFrame) -> DataFrame:
    """Applications chosen differently, or present on one side only, between the two sources.

    Both inputs hold one row per application, so the full outer join is one-to-one.
    """
    raw = raw_preferred.where(F.col(APPLICATION_KEY).isNotNull()).select(
        F.col(APPLICATION_KEY).alias("k"),
        F.col("form_version").alias("raw_version"),
        F.col("service_request_id").cast("string").alias("raw_service_request_id"),
        F.lit(True).alias("__raw"),
    )
    exp = export_preferred.where(F.col(APPLICATION_KEY).isNotNull()).select(
        F.col(APPLICATION_KEY).cast("string").alias("k"),
        F.col("form_version").alias("export_version"),
        F.col("service_request_id").cast("string").alias("export_service_request_id"),
        F.lit(True).alias("__exp"),
    )
    j = raw.join(exp, "k", "full_outer")
    same = F.col("raw_version").eqNullSafe(F.col("export_version")) & F.col("raw_service_request_id").eqNullSafe(
        F.col("export_service_request_id")
    )
    status = (
        F.when(F.col("__exp").isNull(), F.lit("only_raw"))
        .when(F.col("__raw").isNull(), F.lit("only_export"))
        .when(~same, F.lit("differs"))
    )
    return j.select(
        F.col("k").alias(APPLICATION_KEY),
        status.alias("status"),
        "raw_version",
        "export_version",
        "raw_service_request_id",
        "export_service_request_id",
    ).where(F.col("status").isNotNull())


def monthly_compare(raw_months: DataFrame, export_months: DataFrame) -> DataFrame:
    """Rows per certification month on each side (NULL month a group), and their difference.

    Written as a union and one grouping instead of a join, so the NULL month needs no special
    join condition.
    """
    left = raw_months.groupBy("month").agg(F.count(F.lit(1)).alias("raw_rows"), F.lit(0).cast("long").alias("export_rows"))
    right = export_months.groupBy("month").agg(F.lit(0).cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("export_rows"))
    both = left.unionByName(right).groupBy("month").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("export_rows").cast("long").alias("export_rows")
    )
    return both.withColumn("difference", F.col("raw_rows") - F.col("export_rows"))


def monthly_avg_quantity(export_preferred: DataFrame, scale: int = 2) -> DataFrame:
    """Mean non-NULL quantity per certification month with capitalised month names."""
    df = export_preferred.withColumn("month", export_month("certified_date_time"))
    out = df.groupBy("month").agg(round_half_up(F.avg("quantity"), scale).alias("avg_quantity"))
    names = F.array(*[F.lit(n.capitalize()) for n in MONTH_NAMES])
    return out.select(
        F.col("month").cast("int"),
        F.when(F.col("month").between(1, 12), F.element_at(names, F.col("month"))).alias("month_name"),
        "avg_quantity",
    )

