"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

from pyspark.sql import Row


def normalise(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(sorted((k, normalise(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in records]


def assert_same_rows(spark_df, duck_con, sql: str, ordered: bool = False, max_show: int = 5):
    """The Spark DataFrame and the DuckDB query hold the same columns and rows."""
    rel = duck_con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rows_of(rel.fetchall())
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = rows_of(spark_df.collect())
    if ordered:
        assert spark_rows == duck_rows
        return
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:max_show]
        only_duck = list((b - a).elements())[:max_show]
        raise AssertionError(
            f"{len(spark_rows)} vs {len(duck_rows)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
