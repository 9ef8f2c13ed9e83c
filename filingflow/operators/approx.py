"""Approximate summaries that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles use Spark's Greenwald-Khanna summaries; both
are partial aggregates whose buffers have a fixed size, so a hot group costs no more than a
cold one and nothing but small sketches crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions import month_of
from filingflow.operators.tables import TOTAL_COLUMN, with_total_services


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (NULL group kept), as bigint."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("long").alias("estimate"))


def monthly_quantiles(
    preferred: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Exact row count and approximate quantiles of services requested per certification month.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group's rows.
    """
    df = with_total_services(preferred).withColumn("month", month_of("certified_date_time"))
    q = F.percentile_approx(TOTAL_COLUMN, list(probabilities), accuracy)
    out = df.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
    cols = [F.col("month"), F.col("rows")]
    cols += [F.col("__q")[i].cast("long").alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)]
    return out.select(*cols)


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, count_col: str = "rows_estimate") -> DataFrame:
    """Non-NULL keys holding more than ``share`` of all rows, with their row counts.

    Counts per key are combined map-side and the table total arrives as a scalar subquery, so no
    key's rows are ever gathered and no join is needed.
    """
    total: Column = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where(F.col(count_col) > F.lit(share) * total)
