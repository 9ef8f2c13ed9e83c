"""Choosing one version of each application among its raw records.

Records of one application share ``application_number`` and differ in ``form_version``; a
``Current`` version supersedes the ``Original``. The choice is written as a top-1 row number per
application, which Catalyst plans as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it: every map task keeps at most one row per application, so even an application (or
the group of NULL keys) holding a large share of all rows reaches the shuffle pre-reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.rows import PREFERRED_VERSIONS, version_priority

APPLICATION_KEY = "application_number"
VERSION_COLUMN = "form_version"
# Raw records: after the version, the smallest service request id, then the record id.
RAW_TIE_BREAK = ("service_request_id", "record_id")
RANK_COLUMN = "version_rank"
# Rows of one key that a single window task still numbers comfortably; larger keys are split.
HOT_KEY_ROWS = 2_000_000


def version_filter(
    df: DataFrame, versions: Sequence[str] = PREFERRED_VERSIONS, version_col: str = VERSION_COLUMN
) -> DataFrame:
    """Rows whose version is exactly one of ``versions``; case and spaces matter, NULL is dropped."""
    return df.where(F.col(version_col).isin(*versions))


def _order(
    version_col: str, versions: Sequence[str], tie_break: Sequence[str | Column]
) -> list[Column]:
    order = [version_priority(version_col, versions)]
    for t in tie_break:
        order.append(F.col(t).asc_nulls_last() if isinstance(t, str) else t)
    return order


def version_rank(
    df: DataFrame,
    keys: Sequence[str] = (APPLICATION_KEY,),
    version_col: str = VERSION_COLUMN,
    versions: Sequence[str] = PREFERRED_VERSIONS,
    tie_break: Sequence[str | Column] = RAW_TIE_BREAK,
    rank_col: str = RANK_COLUMN,
    hot_rows: int | None = None,
) -> DataFrame:
    """Number each key's eligible rows from 1: preferred versions first, then ``tie_break``.

    NULL keys form one group; ties after ``tie_break`` are exact repeats of one record.

    With ``hot_rows`` set, keys holding more than ``hot_rows`` rows are numbered by
    ``rank_hot_keys`` across many tasks instead of one window task per key.
    """
    order = _order(version_col, versions, tie_break)
    eligible = version_filter(df, versions, version_col)
    w = Window.partitionBy(*keys).orderBy(*order)
    if hot_rows is None:
        return eligible.withColumn(rank_col, F.row_number().over(w))
    counts = eligible.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    # At most (rows / hot_rows) keys can be hot, so this set has a proven size bound; when it is
    # empty the plain window is the whole plan.
    hot_keys = [tuple(r) for r in counts.where(F.col("__n") > hot_rows).select(*keys).collect()]
    if not hot_keys:
        return eligible.withColumn(rank_col, F.row_number().over(w))
    spark = df.sparkSession
    hot = F.broadcast(spark.createDataFrame(hot_keys, ", ".join(f"__hot_{k} {eligible.schema[k].dataType.simpleString()}" for k in keys)))
    match = [F.col(k).eqNullSafe(F.col(f"__hot_{k}")) for k in keys]
    cold = eligible.join(hot, match, "left_anti").withColumn(rank_col, F.row_number().over(w))
    heavy = eligible.join(hot, match, "left_semi")
    return cold.unionByName(rank_hot_keys(heavy, keys, order, rank_col))


def rank_hot_keys(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    """Row numbers within keys so large that one task per key would not do.

    The rows are range-partitioned on (keys, order), which splits a hot key over many tasks, and
    sorted within each task; each row's rank is the number of rows of its key in earlier tasks plus
    its position in its own task. The per-(key, task) offsets form a small table (hot keys times
    tasks) that is broadcast back. The numbered rows are checkpointed so both uses see the same ids.
    """
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = df.repartitionByRange(*key_order, *order).sortWithinPartitions(*key_order, *order)
    ids = ranged.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    per_task = ids.groupBy(*keys, "__pid").agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).select(
        *[F.col(k).alias(f"__off_{k}") for k in keys], F.col("__pid").alias("__off_pid"), "__first", "__before"
    )
    match = [F.col(k).eqNullSafe(F.col(f"__off_{k}")) for k in keys] + [F.col("__pid") == F.col("__off_pid")]
    joined = ids.join(F.broadcast(offsets), match, "inner")
    rank = (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(rank_col))


def rank_filter(df: DataFrame, rank_col: str = RANK_COLUMN) -> DataFrame:
    """Keep rank 1 and drop the rank helper column."""
    return df.where(F.col(rank_col) == 1).drop(rank_col)


def preferred_version(
    df: DataFrame,
    keys: Sequence[str] = (APPLICATION_KEY,),
    version_col: str = VERSION_COLUMN,
    versions: Sequence[str] = PREFERRED_VERSIONS,
    tie_break: Sequence[str | Column] = RAW_TIE_BREAK,
) -> DataFrame:
    """Exactly one row per key: its first preferred version, ties broken by ``tie_break``.

    Keys without an eligible row vanish; NULL keys form one group. The result depends neither on
    row order, partitioning nor repeated records, and applying it again changes nothing.
    """
    helper = "__preferred_rank"
    ranked = version_rank(df, keys, version_col, versions, tie_break, rank_col=helper)
    return rank_filter(ranked, helper)


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated records. Copies of a record are equal in every column, so a ``distinct``
    over the (pruned) columns equals a de-duplication on ``record_id`` and runs as a hash
    aggregate with map-side combining."""
    return (df.select(*columns) if columns else df).distinct()


def chosen_lines(df: DataFrame, versions: Sequence[str] = PREFERRED_VERSIONS) -> DataFrame:
    """Every row of each application's first version among ``versions`` that it has; rows without an application go."""
    eligible = version_filter(df, versions).where(F.col(APPLICATION_KEY).isNotNull())
    first = F.rank().over(Window.partitionBy(APPLICATION_KEY).orderBy(version_priority(VERSION_COLUMN, versions)))
    return eligible.withColumn(RANK_COLUMN, first).where(F.col(RANK_COLUMN) == 1).drop(RANK_COLUMN)
