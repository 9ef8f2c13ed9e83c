"""Raw and output layers: exact round trips, year-scoped overwrites, compaction and guards."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from filingflow.schema import RAW_SCHEMA
from filingflow.sources import lake
from tests.helpers import multiset, odd_rows, records


def test_raw_json_round_trip_keeps_every_value(spark, scratch_dir):
    rows = odd_rows(spark)
    lake.write_raw(rows, scratch_dir, "2024", "json")
    assert multiset(lake.read_raw(spark, scratch_dir, "2024")) == multiset(rows)
    assert glob.glob(f"{scratch_dir}/raw/load_year=2024/*.json.gz")


def test_raw_csv_round_trip_keeps_empty_strings_and_nulls_apart(spark, scratch_dir):
    rows = odd_rows(spark)
    for codec in ("none", "gzip"):
        root = os.path.join(scratch_dir, codec)
        lake.write_raw(rows, root, "2024", "csv", compression=codec)
        back = lake.read_raw(spark, root, "2024", fmt="csv")
        expected = rows.withColumn("rfp_documents", F.to_json("rfp_documents", {"ignoreNullFields": "false"}))
        assert multiset(back) == multiset(expected)
        header = sorted(glob.glob(f"{root}/raw_csv/load_year=2024/part-*"))[0]
        assert header.endswith(".csv.gz") == (codec == "gzip")


def test_unknown_raw_format_is_an_error(spark, scratch_dir):
    with pytest.raises(ValueError):
        lake.write_raw(odd_rows(spark), scratch_dir, "2024", "parquet")


def test_year_overwrite_keeps_other_years(spark, scratch_dir):
    recs = records(spark, 40, ("2023", "2024"))
    lake.write_raw(recs.where("funding_year = '2023'"), scratch_dir, "2023")
    lake.write_raw(recs.where("funding_year = '2024'"), scratch_dir, "2024")
    before_2023 = multiset(lake.read_raw(spark, scratch_dir, "2023"))
    fresh = recs.where("funding_year = '2024'").limit(3)
    lake.write_raw(fresh, scratch_dir, "2024")
    assert multiset(lake.read_raw(spark, scratch_dir, "2023")) == before_2023
    assert multiset(lake.read_raw(spark, scratch_dir, "2024")) == multiset(fresh)


def test_single_file_when_compacting(spark, scratch_dir):
    recs = records(spark, 200).repartition(6)
    lake.write_raw(recs, os.path.join(scratch_dir, "one"), "2024", single_file=True)
    lake.write_raw(recs, os.path.join(scratch_dir, "many"), "2024")
    assert len(glob.glob(f"{scratch_dir}/one/raw/load_year=2024/part-*")) == 1
    assert len(glob.glob(f"{scratch_dir}/many/raw/load_year=2024/part-*")) > 1
    assert multiset(lake.read_raw(spark, os.path.join(scratch_dir, "one"), "2024")) == multiset(recs)


def test_output_table_csv_round_trip(spark, scratch_dir):
    rows = odd_rows(spark).select(
        F.lit("id").alias("unique_id"), F.col("billed_entity_name").alias("service_category"),
        F.col("quantity").alias("service_type"), F.col("narrative").alias("service_request_id"),
    )
    lake.write_tables({"services_table": rows}, scratch_dir, "2024")
    assert multiset(lake.read_table(spark, scratch_dir, "2024", "services_table")) == multiset(rows)
    with pytest.raises(KeyError):
        lake.read_table(spark, scratch_dir, "2024", "stats_table")


def test_non_empty_guard(spark):
    with pytest.raises(lake.EmptyExtractError):
        lake.non_empty_guard(spark.createDataFrame([], RAW_SCHEMA))
    assert lake.non_empty_guard(records(spark, 1)).count() == 1


def test_layer_inventory_counts_data_files_only(spark, scratch_dir):
    recs = records(spark, 30).repartition(3)
    lake.write_tables({"rfp_table": recs.select("record_id"), "monthly_summary": recs.select("quantity").limit(2)}, scratch_dir, "2024")
    os.makedirs(f"{lake.year_path(scratch_dir, '2024')}/stats_table.csv")
    with open(f"{lake.year_path(scratch_dir, '2024')}/stats_table.csv/part-0.csv", "w") as fh:
        fh.write("a\n1\n")
    inv = {r["table_name"]: (r["files"], r["bytes"]) for r in lake.layer_inventory(spark, lake.year_path(scratch_dir, "2024")).collect()}
    assert set(inv) == {"rfp_table", "monthly_summary", "stats_table"}
    assert inv["stats_table"] == (1, 4)
