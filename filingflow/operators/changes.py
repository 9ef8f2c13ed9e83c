"""What changed between two extracts of the same records, and between the two versions of a service line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.capacity import exact_kbps, suffix_number, suffix_unit, to_mbps
from filingflow.operators.versions import version_filter


def record_changes(old: DataFrame, new: DataFrame, key: str, fields: Mapping[str, Column]) -> DataFrame:
    """(key, change, field, old_value, new_value): records added or removed, and every field that changed.

    ``fields`` gives each compared field's text. Values compare exactly, and NULL equals only NULL. Both
    extracts hold a key once; copies equal in all fields may repeat, and rows without a key are left out.
    """
    values = F.array(*(value.alias(name) for name, value in fields.items()))
    side = lambda df, name: df.where(F.col(key).isNotNull()).select(key, values.alias(name)).distinct()
    both = side(old, "old").join(side(new, "new"), key, "full")
    changed = [
        F.struct(F.lit("changed").alias("change"), F.lit(name).alias("field"), F.col("old")[k].alias("old_value"), F.col("new")[k].alias("new_value"))
        for k, name in enumerate(fields)
    ]
    whole = lambda change: F.array(
        F.struct(F.lit(change).alias("change"), *(F.lit(None).cast("string").alias(c) for c in ("field", "old_value", "new_value")))
    )
    differing = F.filter(F.array(*changed), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    rows = F.when(F.col("old").isNull(), whole("added")).when(F.col("new").isNull(), whole("removed")).otherwise(differing)
    return both.select(key, F.explode(rows).alias("c")).select(key, "c.*")


def changed_capacities(df: DataFrame, alike: Sequence[str] = ("service_type", "entities")) -> DataFrame:
    """Service lines of applications with both versions whose stated capacity differs between them.

    Request ids differ between versions, so lines are matched by their number among the lines of one
    version that agree in ``alike``. Capacities compare as exact numbers, and NULL equals only NULL.
    """
    order = Window.partitionBy("application_number", "form_version", *alike).orderBy(F.asc_nulls_last("service_request_id"), "record_id")
    capacities = ("minimum", "maximum")
    mbps = lambda c: to_mbps(suffix_number(c), suffix_unit(c))
    lines = version_filter(df).where(F.col("application_number").isNotNull()).dropDuplicates(["record_id"]).select(
        "application_number", *alike, "form_version", "record_id", "service_request_id", F.row_number().over(order).alias("number"),
        *(mbps(f"{c}_capacity").alias(f"{c}_mbps") for c in capacities), *(exact_kbps(f"{c}_capacity").alias(f"{c}_exact") for c in capacities),
    )
    own = ("record_id", "service_request_id", *(f"{c}_{kind}" for kind in ("mbps", "exact") for c in capacities))
    keys = ("application_number", *alike, "number")
    version = lambda name: F.max(F.when(F.col("form_version") == name, F.struct(*own))).alias(name.lower())
    pairs = lines.groupBy(*keys).agg(version("Original"), version("Current")).where("original is not null and current is not null")
    differs = [~F.col(f"original.{c}_exact").eqNullSafe(F.col(f"current.{c}_exact")) for c in capacities]
    shown = own[:-2]
    return pairs.where(differs[0] | differs[1]).select(
        "application_number", "service_type", *(F.col(f"{v}.{c}").alias(f"{v}_{c}") for c in shown for v in ("original", "current"))
    )
