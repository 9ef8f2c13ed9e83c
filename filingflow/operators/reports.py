"""Monthly summaries, pivots, previews and counts over application-grain tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions import MONTH_NAMES, month_name, month_of, round_half_up

UNKNOWN_MONTH = "unknown_month"


def monthly_average(
    df: DataFrame,
    value_col: str,
    month: Column,
    scale: int = 0,
    avg_col: str = "avg_services_requested",
    name: Callable[[Column], Column] = month_name,
) -> DataFrame:
    """Mean of ``value_col`` per month (NULL month a group), rounded half up to ``scale`` places.

    Months of different years merge; months without rows are absent. NULL values are skipped.
    Columns: month_name, the average, month. A partial + final hash aggregate over at most 13 keys.
    """
    grouped = df.groupBy(month.alias("month")).agg(
        round_half_up(F.avg(F.col(value_col)), scale).alias(avg_col)
    )
    return grouped.select(name(F.col("month")).alias("month_name"), avg_col, F.col("month").cast("int"))


def month_order(summary: DataFrame, month_col: str = "month") -> DataFrame:
    """Calendar order by month number, the unknown (NULL) month first."""
    return summary.orderBy(F.col(month_col).asc_nulls_first())


def month_pivot(
    summary: DataFrame,
    value_col: str = "avg_services_requested",
    month_col: str = "month",
    names: Sequence[str] = MONTH_NAMES,
    unknown: str = UNKNOWN_MONTH,
) -> DataFrame:
    """One row with ``unknown`` then one double column per month name, NULL where absent.

    Written as a global conditional aggregate so the schema never depends on the months present
    and nothing is collected to the driver.
    """
    m = F.col(month_col)
    v = F.col(value_col).cast("double")
    cols = [F.max(F.when(m.isNull(), v)).alias(unknown)]
    cols += [F.max(F.when(m == i, v)).alias(n) for i, n in enumerate(names, start=1)]
    return summary.agg(*cols)


def limit_rows(df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``order_by`` the first ``n`` in that order (a top-k, not a sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def count_distinct_with_null(c: Column | str) -> Column:
    """Distinct values of a column with NULL counting as one value, as ``SELECT DISTINCT`` does."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("long")


def to_json_rows(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as JSON object text, NULL fields left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def monthly_services(preferred_table: DataFrame, scale: int = 0) -> DataFrame:
    """Monthly mean services requested of an application table (certification month as written)."""
    return monthly_average(
        preferred_table, "total_services_requested", month_of("certified_date_time"), scale
    )
