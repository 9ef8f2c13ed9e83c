"""The paged source: every record once for any page size and reader count, source-side filters,
retries of transient failures and a failing job on a permanent one."""

from __future__ import annotations

import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from filingflow.sources.paged import PAGE_COLUMN, HttpJsonPages, ParquetPages, number_records, read_pages, records_to_arrow
from tests.helpers import multiset, records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _source(spark, scratch_dir, n):
    path = f"{scratch_dir}/source"
    records(spark, n).repartition(3).write.parquet(path)
    return path


@pytest.mark.parametrize("n", [0, 1, 2000, 2001, 6000])
@pytest.mark.parametrize("readers", [1, 4])
def test_every_record_exactly_once(spark, scratch_dir, n, readers):
    path = _source(spark, scratch_dir, n)
    df = read_pages(spark, {"transport": "parquet", "path": path, "readers": readers, "limit": 2000})
    expected = spark.read.parquet(path)
    assert multiset(df.drop(PAGE_COLUMN)) == multiset(expected.select(*df.drop(PAGE_COLUMN).columns))


@pytest.mark.parametrize("limit", [1, 7, 2001])
def test_any_page_size(spark, scratch_dir, limit):
    path = _source(spark, scratch_dir, 45)
    df = read_pages(spark, {"transport": "parquet", "path": path, "readers": 3, "limit": limit}).drop(PAGE_COLUMN)
    assert multiset(df) == multiset(spark.read.parquet(path).select(*df.columns))


@pytest.mark.parametrize("limit", [1, 7, 2001])
@pytest.mark.parametrize("asked", [{}, {"where_column": "funding_year", "where_value": "2024"}, {"later_column": "funding_year", "later_than": "2023"}])
def test_numbered_records_give_the_same_pages(spark, scratch_dir, limit, asked):
    path = _source(spark, scratch_dir, 45)
    options = {"transport": "parquet", "path": path, "readers": "3", "limit": str(limit), **asked}
    numbered = number_records(spark, options, f"{scratch_dir}/a folder")
    pages = lambda o: Counter((r["page"], r["record_id"]) for r in read_pages(spark, o).select("page", "record_id").collect())
    assert pages(numbered) == pages(options) != Counter()


def test_a_page_opens_only_its_part_of_the_index(spark, scratch_dir):
    path = _source(spark, scratch_dir, 6000)
    index = number_records(spark, {"path": path}, f"{scratch_dir}/index")["index"]
    served = ParquetPages(path, index=index)
    assert served.fetch(2000, 10)["record_id"].to_pylist() == ParquetPages(path).fetch(2000, 10)["record_id"].to_pylist()
    assert not served._orders
    assert served.fetch(6000, 10).num_rows == 0


def test_a_page_of_scattered_records_opens_one_row_group(spark, scratch_dir):
    path = _source(spark, scratch_dir, 6000)
    served = ParquetPages(path, index=number_records(spark, {"path": path}, f"{scratch_dir}/index")["index"])
    assert served.fetch(0, 10).to_pylist() == ParquetPages(path).fetch(0, 10).to_pylist()
    assert len(served._groups) == 1


class RecordingPages:
    """Serves a table and remembers the filters it was asked to apply."""

    def __init__(self, path):
        self.inner = ParquetPages(path)

    def fetch(self, offset, limit, where=None):
        if where != {"funding_year": "2024"}:
            raise AssertionError(f"the source did not receive the filter: {where}")
        return self.inner.fetch(offset, limit, where)


def test_filter_is_applied_by_the_source(spark, scratch_dir):
    path = _source(spark, scratch_dir, 300)
    options = {"path": path, "limit": 50, "readers": 2, "where_column": "funding_year", "where_value": "2024"}
    df = read_pages(spark, options, RecordingPages(path)).drop(PAGE_COLUMN)
    assert multiset(df) == multiset(spark.read.parquet(path).where("funding_year = '2024'").select(*df.columns))


def test_filter_value_is_data_not_query_text():
    assert HttpJsonPages.literal("2024' OR '1'='1") == "'2024'' OR ''1''=''1'"


class FlakyPages:
    """Fails the first ``failures`` requests of page ``page``; ``failures`` of 3 or more is permanent."""

    def __init__(self, path, limit, page, failures):
        self.inner, self.limit, self.page, self.failures, self.calls = ParquetPages(path), limit, page, failures, 0

    def fetch(self, offset, limit, where=None):
        if offset // self.limit + 1 == self.page:
            self.calls += 1
            if self.calls <= self.failures:
                raise ConnectionError("refused")
        return self.inner.fetch(offset, limit, where)


def test_transient_failures_are_retried(spark, scratch_dir):
    path = _source(spark, scratch_dir, 100)
    df = read_pages(spark, {"limit": 30, "readers": 2}, FlakyPages(path, 30, 2, 2)).drop(PAGE_COLUMN)
    assert multiset(df) == multiset(spark.read.parquet(path).select(*df.columns))


def test_permanent_failure_fails_the_job(spark, scratch_dir):
    path = _source(spark, scratch_dir, 100)
    df = read_pages(spark, {"limit": 30, "readers": 2}, FlakyPages(path, 30, 3, 99))
    with pytest.raises(Exception, match="page 3 failed after 3 attempts"):
        df.collect()


class DictPages:
    """Made-up ragged records as a JSON API would return them."""

    def fetch(self, offset, limit, where=None):
        rows = [
            {"record_id": 1, "quantity": 7, "funding_year": 2026, "rfp_documents": "https://docs.example/x", "extra": 1},
            {"record_id": "2", "application_number": "A2", "rfp_documents": {"url": "u"}},
            {"record_id": 3},
            {"record_id": "not a number", "application_number": "A4"},
        ]
        return rows[offset : offset + limit]


def test_ragged_records_fill_missing_fields_with_null(spark):
    df = read_pages(spark, {"limit": 2, "readers": 1}, DictPages())
    got = {r["record_id"]: r for r in df.collect()}
    assert got[1]["quantity"] == "7" and got[1]["funding_year"] == "2026"
    assert got[1]["rfp_documents"]["url"] == "https://docs.example/x"
    assert got[2]["rfp_documents"]["url"] == "u" and got[2]["quantity"] is None
    assert got[3]["application_number"] is None
    assert got[None]["application_number"] == "A4"
    assert records_to_arrow([]).num_rows == 0
