"""Refreshing kept records from the source: only later ones are asked for, and failures change nothing."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from filingflow.plans import jobs
from filingflow.sources.paged import HttpJsonPages, Later, ParquetPages
from filingflow.sources.runs import RecordRuns
from tests.helpers import multiset, odd_rows, records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WatchedPages:
    """Serves pages and checks the filter it is given; page ``broken`` never answers."""

    def __init__(self, path, than, broken=0):
        self.inner, self.than, self.broken = ParquetPages(path), than, broken

    def fetch(self, offset, limit, where=None):
        assert where == ({"last_modified_date_time": Later(self.than)} if self.than else None)
        if offset // limit + 1 == self.broken:
            raise ConnectionError("no answer")
        return self.inner.fetch(offset, limit, where)


def modified(spark, n, month, quantity="1"):
    """``n`` made-up records modified on the days of ``month``; every fifth has no time."""
    day = F.format_string(f"2024-{month}-%02dT00:00:00.000", F.col("record_id") % 28 + 1)
    rows = records(spark, n).withColumn("last_modified_date_time", F.when(F.col("record_id") % 5 > 0, day))
    return rows.withColumn("quantity", F.lit(quantity))


def source(path, **more):
    return {"transport": "parquet", "path": path, "limit": "20", "readers": "2", "attempts": "1", **more}


def refresh(spark, path, root, than, broken=0):
    jobs.refresh_records(spark, source(path), root, transport=WatchedPages(path, than, broken))


def test_refreshes_ask_for_later_records_only(spark, scratch_dir):
    kept = RecordRuns(f"{scratch_dir}/kept")
    old, new = modified(spark, 150, "03"), modified(spark, 60, "05", "2")
    old.union(old.limit(30)).union(odd_rows(spark).where("record_id < 3").withColumn("record_id", F.col("record_id") + 900)).write.parquet(f"{scratch_dir}/one")
    whole = spark.read.parquet(f"{scratch_dir}/one").distinct()
    assert kept.read(spark).count() == 0
    refresh(spark, f"{scratch_dir}/one", kept.root, None)
    assert multiset(kept.read(spark)) == multiset(whole)
    assert kept.modified(spark) == "2024-03-28T00:00:00.000"

    changed = whole.join(new.select("record_id"), "record_id", "left_anti").select(*whole.columns).union(new)
    changed.write.parquet(f"{scratch_dir}/two")
    with pytest.raises(Exception, match="no answer"):
        refresh(spark, f"{scratch_dir}/two", kept.root, "2024-03-28T00:00:00.000", broken=2)
    assert multiset(kept.read(spark)) == multiset(whole)
    assert kept.modified(spark) == "2024-03-28T00:00:00.000"

    refresh(spark, f"{scratch_dir}/two", kept.root, "2024-03-28T00:00:00.000")
    assert multiset(kept.read(spark)) == multiset(changed)
    refresh(spark, f"{scratch_dir}/two", kept.root, "2024-05-28T00:00:00.000")
    assert multiset(kept.read(spark)) == multiset(changed)
    kept.merge(spark)
    assert len(kept.entries(spark)) == 1 and kept.modified(spark) == "2024-05-28T00:00:00.000"
    assert multiset(kept.read(spark)) == multiset(changed)


def test_a_fetch_that_finds_nothing_keeps_the_records(spark, scratch_dir):
    kept = RecordRuns(f"{scratch_dir}/kept")
    rows = modified(spark, 40, "03").where("last_modified_date_time is not null")
    rows.write.parquet(f"{scratch_dir}/one")
    for _ in range(2):
        jobs.refresh_records(spark, source(f"{scratch_dir}/one"), kept.root)
        assert multiset(kept.read(spark)) == multiset(rows)
    assert len(kept.entries(spark)) == 1


def test_the_web_source_is_asked_with_quoted_values():
    assert HttpJsonPages.condition("a", Later("x' OR 1")) == "(a > 'x'' OR 1' OR a IS NULL)"
    assert HttpJsonPages.condition("a", "b") == "a = 'b'"
