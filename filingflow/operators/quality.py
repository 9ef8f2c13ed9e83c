"""Validation of raw records: every broken rule gives a reason; clean rows pass on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions import PREFERRED_VERSIONS, lenient_int, month_of

REASONS = "reasons"


def rules() -> list[tuple[str, Column]]:
    """(reason, broken) pairs, in the order reasons are reported."""
    app = F.col("application_number")
    quantity = F.col("quantity")
    certified = F.col("certified_date_time")
    return [
        ("null_key", app.isNull() | app.rlike("^ *$")),
        ("bad_version", ~F.coalesce(F.col("form_version").isin(*PREFERRED_VERSIONS), F.lit(False))),
        ("bad_quantity", quantity.isNotNull() & lenient_int(quantity).isNull()),
        ("bad_certified", certified.isNotNull() & month_of(certified).isNull()),
        ("bad_year", ~F.coalesce(F.col("funding_year").rlike(r"^[0-9]{4}\z"), F.lit(False))),
    ]


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of broken rules, empty for a clean row."""
    checks = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules()])
    return df.withColumn(REASONS, F.filter(checks, lambda r: r.isNotNull()))


def validate(df: DataFrame, path: str, flag: str = "quality") -> None:
    """Write clean rows and quarantined rows (with their reasons) in one pass, partitioned by
    ``flag`` = ``clean`` or ``quarantine``; together they hold every input row once."""
    checked = with_reasons(df)
    checked = checked.withColumn(flag, F.when(F.size(REASONS) == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
    checked.write.mode("overwrite").partitionBy(flag).parquet(path)


def reasons_of(quarantined: DataFrame) -> DataFrame:
    """One (record_id, reason) row per quarantined row and broken rule."""
    return quarantined.select("record_id", F.explode(REASONS).alias("reason"))
