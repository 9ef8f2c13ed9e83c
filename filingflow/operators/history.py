"""Periods of equal state from reports at single times, and running counts of open periods by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(reports: DataFrame, key: str, state: str, time: str) -> DataFrame:
    """(key, state, valid_from, valid_to, reports): neighbouring reports of equal state as one period.

    ``reports`` has one row per key and time. A period lasts until the next one starts, the last one
    has no end, and ``reports`` counts the reports in it.
    """
    order = Window.partitionBy(key).orderBy(time)
    starts = reports.select(key, state, time, F.row_number().over(order).alias("number"), F.count(F.lit(1)).over(Window.partitionBy(key)).alias("total"),
                            F.lag(state).over(order).eqNullSafe(F.col(state)).alias("same")).where(~F.col("same") | (F.col("number") == 1))
    return starts.select(
        key, state, F.col(time).alias("valid_from"), F.lead(time).over(order).alias("valid_to"),
        (F.coalesce(F.lead("number").over(order), F.col("total") + 1) - F.col("number")).cast("long").alias("reports"),
    )


def open_by_day(spans: DataFrame, start: str, end: str) -> DataFrame:
    """(day, open, opened, closing): how many spans are open on each day, start on it and have it as their last.

    A span is open from ``start`` to the day before ``end``; one that does not end later than it starts
    is never open. Days without an open span have no row. Spans are added up by day before they are put
    in order, so the running sum goes over at most one row per calendar day.
    """
    spans = spans.where(F.col(start) < F.col(end))
    one, none = F.lit(1), F.lit(0)
    events = (
        spans.select(F.col(start).alias("day"), one.alias("change"), one.alias("opened"), none.alias("closing"))
        .unionAll(spans.select(F.date_sub(end, 1), none, none, one))
        .unionAll(spans.select(F.col(end), -one, none, none))
    )
    days = events.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("change", "opened", "closing")))
    order = Window.orderBy("day")
    changes = days.select("*", F.sum("change").over(order).alias("open"), F.lead("day").over(order).alias("next")).where("open > 0")
    every = changes.withColumn("first", F.col("day")).withColumn("day", F.explode(F.sequence("first", F.date_sub("next", 1))))
    on_first = lambda c: F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(0).cast("long").alias(c)
    return every.select("day", F.col("open").cast("long").alias("open"), on_first("opened"), on_first("closing"))
