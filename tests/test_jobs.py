"""Year loads: guards before any write, resumable landing, year-scoped replacement and checks."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from filingflow.plans import jobs
from filingflow.sources import lake
from filingflow.sources.paged import ParquetPages
from tests.helpers import multiset, records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _source(spark, scratch_dir, n, years=("2023", "2024")):
    path = f"{scratch_dir}/source"
    records(spark, n, years).repartition(2).write.parquet(path)
    return {"transport": "parquet", "path": path, "limit": "25", "readers": "3"}, path


def test_ingest_lands_the_year_and_replaces_only_it(spark, scratch_dir):
    source, path = _source(spark, scratch_dir, 300)
    root = f"{scratch_dir}/layer"
    jobs.ingest_year(spark, source, root, "2023")
    jobs.ingest_year(spark, source, root, "2024", staging=f"{root}/staging-a")
    y2023 = multiset(lake.read_raw(spark, root, "2023"))
    jobs.ingest_year(spark, source, root, "2024", staging=f"{root}/staging-b")
    expected = spark.read.parquet(path).where("funding_year = '2024'")
    assert multiset(lake.read_raw(spark, root, "2024")) == multiset(expected)
    assert multiset(lake.read_raw(spark, root, "2023")) == y2023


def test_a_finished_landing_leaves_no_staged_copy(spark, scratch_dir):
    source, _ = _source(spark, scratch_dir, 100)
    root = f"{scratch_dir}/layer"
    jobs.ingest_year(spark, source, root, "2024")
    assert os.listdir(f"{root}/staging") == []


def test_every_run_fetches_again(spark, scratch_dir):
    source, path = _source(spark, scratch_dir, 60)
    root = f"{scratch_dir}/layer"
    with pytest.raises(lake.EmptyExtractError):
        jobs.ingest_year(spark, source, root, "2025")
    jobs.ingest_year(spark, source, root, "2024")
    records(spark, 90, ("2024", "2025")).write.mode("append").parquet(path)
    for year in ("2024", "2025"):
        jobs.ingest_year(spark, source, root, year)
        expected = spark.read.parquet(path).where(f"funding_year = '{year}'")
        assert multiset(lake.read_raw(spark, root, year)) == multiset(expected)


def test_empty_extract_fails_before_any_write(spark, scratch_dir):
    source, _ = _source(spark, scratch_dir, 50)
    root = f"{scratch_dir}/layer"
    jobs.ingest_year(spark, source, root, "2024")
    before = multiset(lake.read_raw(spark, root, "2024"))
    with pytest.raises(lake.EmptyExtractError):
        jobs.ingest_year(spark, source, root, "1999")
    with pytest.raises(lake.EmptyExtractError):
        jobs.load_year(spark, source, root, "1999")
    assert multiset(lake.read_raw(spark, root, "2024")) == before


def test_resumed_landing_equals_a_full_one(spark, scratch_dir):
    source, path = _source(spark, scratch_dir, 400)
    root = f"{scratch_dir}/layer"
    staging = f"{root}/staging/2024"
    with pytest.raises(jobs.IngestInterrupted):
        jobs.ingest_year(spark, source, root, "2024", staging, pages_per_chunk=2, stop_after_chunks=2)
    with pytest.raises(Exception):
        lake.read_raw(spark, root, "2024").collect()
    landed = jobs.Landing(staging).progress(spark)
    assert landed == (4, False)
    jobs.ingest_year(spark, source, root, "2024", staging, pages_per_chunk=2)
    expected = spark.read.parquet(path).where("funding_year = '2024'")
    assert multiset(lake.read_raw(spark, root, "2024")) == multiset(expected)


class BrokenPages:
    """Serves pages until ``page``, which never answers."""

    def __init__(self, path, limit, page):
        self.inner, self.limit, self.page = ParquetPages(path), limit, page

    def fetch(self, offset, limit, where=None):
        if offset // self.limit + 1 == self.page:
            raise TimeoutError("no answer")
        return self.inner.fetch(offset, limit, where)


def test_failed_page_keeps_earlier_output(spark, scratch_dir):
    source, path = _source(spark, scratch_dir, 200)
    root = f"{scratch_dir}/layer"
    jobs.ingest_year(spark, source, root, "2024")
    before = multiset(lake.read_raw(spark, root, "2024"))
    with pytest.raises(Exception, match="failed after 3 attempts"):
        jobs.ingest_year(spark, source, root, "2024", staging=f"{root}/again", transport=BrokenPages(path, 25, 2))
    assert multiset(lake.read_raw(spark, root, "2024")) == before


def test_year_load_writes_five_consistent_tables(spark, scratch_dir):
    source, _ = _source(spark, scratch_dir, 500)
    root = f"{scratch_dir}/layer"
    summary = jobs.load_year(spark, source, root, "2024").first()
    assert summary["ano"] == "2024" and summary["total_files_created"] == 4
    tables = {r["table_name"] for r in lake.layer_inventory(spark, lake.year_path(root, "2024")).collect()}
    assert tables == {"rfp_table", "billed_entities_table", "contacts_table", "services_table", "monthly_summary"}
    preferred = jobs.versions.preferred_version(lake.read_raw(spark, root, "2024"))
    checks = {r["check"]: r["passed"] for r in jobs.consistency_checks(spark, root, "2024", preferred).collect()}
    assert checks == {"equal_counts": True, "unique_ids": True, "one_row_per_application": True, "services_match": True}
    assert summary["rfps_analyzed"] == preferred.count()


def test_summary_without_monthly_table_counts_every_table(spark, scratch_dir):
    source, _ = _source(spark, scratch_dir, 100)
    raw = spark.read.parquet(source["path"]).where("funding_year = '2024'")
    root = f"{scratch_dir}/layer"
    tables = jobs.year_tables(jobs.versions.preferred_version(raw))
    tables.pop("monthly_summary")
    lake.write_tables(tables, root, "2024")
    row = jobs.summarize_layer(spark, root, "2024").first()
    assert row["total_files_created"] == 4 and row["january"] is None and row["unknown_month"] is None


def test_rewriting_one_year_keeps_the_others(spark, scratch_dir):
    raw = records(spark, 300, ("2022", "2023", "2024"))
    root = f"{scratch_dir}/years"
    jobs.write_years(raw, root)
    before = multiset(jobs.read_rfp_by_year(spark, root).where("funding_year <> '2024'"))
    jobs.rewrite_year(raw.where(F.col("record_id") < 150), root, "2024")
    after = jobs.read_rfp_by_year(spark, root)
    assert multiset(after.where("funding_year <> '2024'")) == before
    with pytest.raises(lake.EmptyExtractError):
        jobs.rewrite_year(raw, root, "1999")


def test_preview_of_unknown_table_is_an_error(spark, data_dir):
    with pytest.raises(KeyError):
        jobs.preview_table(spark, data_dir, "stats_table")


def test_validation_accounts_for_every_row(spark, data_dir, scratch_dir):
    from filingflow.operators import quality
    from filingflow.plans._sources import read_filings

    raw = read_filings(spark, data_dir)
    quality.validate(raw, f"{scratch_dir}/checked")
    checked = spark.read.parquet(f"{scratch_dir}/checked")
    assert checked.count() == raw.count()
    clean = checked.where("quality = 'clean'")
    assert clean.where(F.size("reasons") > 0).count() == 0
    assert checked.where("quality = 'quarantine'").where(F.size("reasons") == 0).count() == 0
    assert clean.where("form_version NOT IN ('Current', 'Original') OR application_number IS NULL").count() == 0


def test_preview_rows_come_from_the_written_table(spark, scratch_dir):
    import json
    from collections import Counter

    source, _ = _source(spark, scratch_dir, 400)
    root = f"{scratch_dir}/layer"
    jobs.load_year(spark, source, root, "2024")
    table = lake.read_table(spark, root, "2024", "rfp_table")
    preview = jobs.reports.to_json_rows(jobs.reports.limit_rows(table, 100))
    got = Counter(json.dumps(json.loads(r["value"]), sort_keys=True) for r in preview.collect())
    rows = Counter(
        json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in table.collect()
    )
    assert sum(got.values()) == min(100, table.count())
    assert not got - rows
    assert all(isinstance(json.loads(k)["total_services_requested"], int) for k in got)


def test_growing_chunks_land_every_page_once(spark, scratch_dir):
    path = f"{scratch_dir}/source"
    records(spark, 900, ("2024",)).repartition(2).write.parquet(path)
    source = {"transport": "parquet", "path": path, "limit": "2", "readers": "1"}
    landing = jobs.Landing(f"{scratch_dir}/staging")
    jobs.land_pages(spark, source, landing)
    pages = spark.read.parquet(landing.progress_path).where("rows > 0")
    assert [r["count"] for r in pages.groupBy("chunk").count().orderBy("chunk").collect()][:3] == [16, 32, 64]
    assert sorted(r["page"] for r in pages.collect()) == list(range(1, 451))
    assert len([f for f in os.listdir(landing.pages_path) if f.startswith("chunk=")]) == pages.select("chunk").distinct().count()
    assert multiset(jobs.landed_records(spark, landing)) == multiset(spark.read.parquet(path))
