"""Profiles of raw records and preferred rows: per-entity, per-year and per-version summaries.

All of them are grouped aggregates with map-side combining, so a hot group (one billed entity
holds about a tenth of all rows) is reduced to one partial row per map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions import (
    PREFERRED_VERSIONS,
    iso_date,
    month_of,
    round_half_up,
    suffix_number,
    suffix_unit,
    to_mbps,
    version_priority,
)
from filingflow.operators.tables import TOTAL_COLUMN, with_capacity_split, with_total_services
from filingflow.operators.versions import APPLICATION_KEY


def monthly_avg_by_year(preferred: DataFrame, scale: int = 2) -> DataFrame:
    """Mean services per funding year and calendar month ``yyyy-MM`` of certification."""
    df = with_total_services(preferred).withColumn(
        "cert_month", F.date_format(iso_date("certified_date_time"), "yyyy-MM")
    )
    return df.groupBy("funding_year", "cert_month").agg(
        F.count(F.lit(1)).alias("applications"),
        round_half_up(F.avg(TOTAL_COLUMN), scale).alias("avg_services_requested"),
    )


def state_monthly_services(preferred: DataFrame) -> DataFrame:
    """Preferred rows and services per billed-entity state (trimmed, upper case) and month."""
    df = with_total_services(preferred)
    return df.groupBy(
        F.upper(F.trim(F.col("billed_entity_state"))).alias("state"),
        month_of("certified_date_time").alias("month"),
    ).agg(F.count(F.lit(1)).alias("applications"), F.sum(TOTAL_COLUMN).cast("long").alias("total_services"))


def entity_filing_counts(preferred: DataFrame) -> DataFrame:
    """Applications and services requested per billed entity (NULL entity a group).

    Preferred rows hold one row per application, so the distinct count of non-NULL application
    numbers is a plain ``count`` and needs no distinct aggregation.
    """
    df = with_total_services(preferred)
    return df.groupBy("billed_entity_number").agg(
        F.count(APPLICATION_KEY).alias("applications"),
        F.sum(TOTAL_COLUMN).cast("long").alias("total_services"),
    )


def top_entities(entity_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` entities with the most services, ties by entity number; a top-k, then ranks."""
    top = (
        entity_counts.where(F.col("billed_entity_number").isNotNull())
        .orderBy(F.col("total_services").desc(), F.col("billed_entity_number").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("total_services").desc(), F.col("billed_entity_number").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "billed_entity_number", "total_services"
    )


def service_type_mix(raw: DataFrame) -> DataFrame:
    """Service lines and services per year, category and type over every line of each
    application's chosen version (Current if it has one, else Original).

    Copies of a record collapse in a hash aggregate (combined map-side, so even a record
    delivered very many times costs one row per task); each application's version is a
    map-side-combined minimum joined back on the application, a join whose skewed partitions
    adaptive execution can split.
    """
    cols = [
        "record_id",
        APPLICATION_KEY,
        "form_version",
        "funding_year",
        "service_category",
        "service_type",
        "quantity",
        "entities",
    ]
    eligible = raw.where(F.col("form_version").isin(*PREFERRED_VERSIONS) & F.col(APPLICATION_KEY).isNotNull())
    lines = eligible.select(*cols).distinct().withColumn("__priority", version_priority("form_version"))
    chosen = lines.groupBy(APPLICATION_KEY).agg(F.min("__priority").alias("__priority"))
    kept = with_total_services(lines.join(chosen, [APPLICATION_KEY, "__priority"]))
    return kept.groupBy("funding_year", "service_category", "service_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(TOTAL_COLUMN).cast("long").alias("total_services")
    )


def status_by_year(preferred: DataFrame) -> DataFrame:
    """Applications per funding year and form status."""
    return preferred.groupBy("funding_year", "fcc_form_470_status").agg(F.count(F.lit(1)).alias("applications"))


def capacity_unit_profile(preferred: DataFrame) -> DataFrame:
    """Rows and distinct values per minimum-capacity unit text ('' and NULL groups of their own)."""
    df = with_capacity_split(preferred, ["minimum_capacity"])
    return df.groupBy("minimum_capacity_unit").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("minimum_capacity_value").alias("distinct_values")
    )


def amended_applications(raw: DataFrame) -> DataFrame:
    """Applications with both an Original and a Current version and the line count of each.

    Lines are distinct service request ids per version, so copies of a record count once
    without a separate de-duplication.
    """
    df = raw.where(F.col("form_version").isin(*PREFERRED_VERSIONS) & F.col(APPLICATION_KEY).isNotNull())
    v = F.col("form_version")
    srid = F.col("service_request_id")
    out = df.groupBy(APPLICATION_KEY).agg(
        F.min("funding_year").alias("funding_year"),
        F.count_distinct(F.when(v == "Original", srid)).alias("original_lines"),
        F.count_distinct(F.when(v == "Current", srid)).alias("current_lines"),
        F.max(F.when(v == "Original", 1).otherwise(0)).alias("__has_original"),
        F.max(F.when(v == "Current", 1).otherwise(0)).alias("__has_current"),
    )
    return out.where((F.col("__has_original") == 1) & (F.col("__has_current") == 1)).select(
        APPLICATION_KEY,
        "funding_year",
        F.col("original_lines").cast("long"),
        F.col("current_lines").cast("long"),
    )


def version_history(raw: DataFrame) -> DataFrame:
    """Per application: distinct records, distinct version labels, a Current exists, last change."""
    df = raw.where(F.col(APPLICATION_KEY).isNotNull())
    return df.groupBy(APPLICATION_KEY).agg(
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("form_version").alias("version_labels"),
        F.max(F.coalesce(F.col("form_version") == "Current", F.lit(False))).alias("has_current"),
        F.max("last_modified_date_time").alias("last_modified"),
    )


def contract_wait_check(preferred: DataFrame, min_days: int = 28) -> DataFrame:
    """Preferred rows whose allowable contract date is less than ``min_days`` after certification."""
    df = preferred.select(
        APPLICATION_KEY,
        "funding_year",
        iso_date("certified_date_time").alias("certified_date"),
        iso_date("allowable_contract_date").alias("allowable_date"),
    ).where(F.col("certified_date").isNotNull() & F.col("allowable_date").isNotNull())
    df = df.withColumn("wait_days", F.datediff("allowable_date", "certified_date").cast("int"))
    return df.where(F.col("wait_days") < min_days)


def late_certifications(preferred: DataFrame) -> DataFrame:
    """Preferred rows certified outside the filing window of their funding year.

    The window of year Y runs from July 1 of Y - 1 to March 31 of Y, both included; days_outside
    is positive after the end and negative before the start.
    """
    year = F.col("funding_year")
    df = preferred.where(year.rlike(r"^[0-9]{4}\z")).select(
        APPLICATION_KEY, "funding_year", iso_date("certified_date_time").alias("certified_date")
    )
    df = df.where(F.col("certified_date").isNotNull())
    y = year.cast("int")
    start = F.concat(F.lpad((y - 1).cast("string"), 4, "0"), F.lit("-07-01")).try_cast("date")
    end = F.concat(year, F.lit("-03-31")).try_cast("date")
    d = F.col("certified_date")
    days = F.when(d < start, F.datediff(d, start)).when(d > end, F.datediff(d, end))
    return df.withColumn("days_outside", days.cast("int")).where(F.col("days_outside").isNotNull())


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Record ids delivered more than once, with the number of copies and whether they are equal.

    Only the ids are counted across the whole table; full rows are then compared for the repeated
    ids alone (a semi-join, which Spark can pre-filter with a runtime Bloom filter at scale).
    Grouping on every column treats NULLs as equal, which is the comparison wanted.
    """
    repeated = raw.groupBy("record_id").count().where(F.col("count") > 1).select("record_id")
    copies = raw.join(repeated, "record_id", "left_semi")
    variants = copies.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy("record_id").agg(
        F.sum("n").cast("long").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical")
    )


def entity_name_variants(raw: DataFrame) -> DataFrame:
    """Entities whose name is spelled in more than one way, with the most common spelling.

    Counts per (entity, name) are combined map-side, so the hot entity reaches the second
    grouping as one row per spelling.
    """
    counts = (
        raw.where(F.col("billed_entity_number").isNotNull() & F.col("billed_entity_name").isNotNull())
        .groupBy("billed_entity_number", "billed_entity_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("billed_entity_name").alias("name")))
    per = counts.groupBy("billed_entity_number").agg(F.count(F.lit(1)).alias("spellings"), best.alias("__best"))
    return per.where(F.col("spellings") >= 2).select(
        "billed_entity_number",
        F.col("spellings").cast("long"),
        F.col("__best.name").alias("canonical"),
        (-F.col("__best.neg")).cast("long").alias("canonical_rows"),
    )


def capacity_suffix_unit(raw: DataFrame, column: str = "minimum_capacity") -> DataFrame:
    """Capacity text as a number, its trailing unit letters and megabits per second."""
    df = raw.select("record_id", column, suffix_number(column).alias("number"), suffix_unit(column).alias("unit"))
    return df.withColumn("mbps", to_mbps(F.col("number"), F.col("unit")))



def column_profile(df: DataFrame, by: str, columns: Mapping[str, Column]) -> DataFrame:
    """Rows, missing and blank values, exact distinct values, extremes and greatest length per group and column.

    ``columns`` gives the text of each profiled column. All are read in one scan and counted by value
    first, so distinct values need no pass of their own and a frequent value is one row of the shuffle.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("column_name"), text.alias("value")) for name, text in columns.items()))
    values = df.select(by, F.explode(cells).alias("cell")).select(by, "cell.*").groupBy(by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return values.groupBy(by, "column_name").agg(
        F.sum("n").alias("rows"), rows_where(F.col("value").isNull()).alias("nulls"), rows_where(F.trim("value") == "").alias("blanks"),
        F.count("value").alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max(F.length("value")).alias("max_length"),
    )
