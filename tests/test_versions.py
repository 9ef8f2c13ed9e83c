"""Choosing the preferred version: hand-made edge rows, laws, a brute-force comparison and the plan."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingflow.operators import reports, tables, versions
from filingflow.schema import RAW_SCHEMA

# Made-up rows covering the version and tie-break rules (columns not given are NULL).
EDGE_ROWS = [
    ("s01", "A1", "Original", "9", "9", "50 Mbps", "2024-01-10T09:00:00.000"),
    ("s02", "A1", "Current", "2", "3", "100 Mbps", "2024-01-15T10:30:00.000"),
    ("s03", "A2", "Original", None, None, "1.5 Gbps", "2023-01-20T10:30:00.000"),
    ("s04", "A3", "Current", "2.9", "n/a", "1,000 Mbps", "2024-02-01T10:30:00.000"),
    ("s05", "A3", "Current", "7", "7", "10Gbps", "2024-02-01T10:30:00.000"),
    ("s06", "A4", "Draft", "1", "1", None, "2024-04-01T10:30:00.000"),
    ("s07", "A5", "current", "1", "1", None, "2024-04-01T10:30:00.000"),
    ("s08", "A6", None, "1", "1", None, "2024-04-01T10:30:00.000"),
    ("s09", "A7", "Original", "3", "1", "Unlimited", "2024-02-28T10:30:00.000"),
    ("s10", "A8", "Current", "0", "5", None, None),
    ("s11", None, "Original", "4", "1", "250", "2024-03-05T10:30:00.000"),
    ("s12", None, "Original", "8", "8", "1 Gbps", "2024-03-06T10:30:00.000"),
]


def edge_frame(spark):
    rows = []
    for i, (srid, app, version, q, e, cap, cert) in enumerate(EDGE_ROWS):
        row = {f.name: None for f in RAW_SCHEMA.fields}
        row.update(
            record_id=i, service_request_id=srid, application_number=app, form_version=version, quantity=q,
            entities=e, minimum_capacity=cap, certified_date_time=cert,
        )
        rows.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_edge_survivors_totals_and_capacities(spark):
    preferred = versions.preferred_version(edge_frame(spark))
    table = tables.with_capacity_split(tables.with_total_services(preferred), ["minimum_capacity"])
    got = {
        r["service_request_id"]: (r["total_services_requested"], r["minimum_capacity_value"], r["minimum_capacity_unit"])
        for r in table.collect()
    }
    assert got == {
        "s02": (6, "100", " Mbps"),
        "s03": (1, "1.5", "."),
        "s04": (2, "1", ","),
        "s09": (3, "", "Unlimited"),
        "s10": (0, None, None),
        "s11": (4, "250", ""),
    }


def test_edge_monthly_average(spark):
    preferred = tables.with_total_services(versions.preferred_version(edge_frame(spark)))
    got = {r["month"]: r["avg_services_requested"] for r in reports.monthly_services(preferred).collect()}
    assert got == {None: 0.0, 1: 4.0, 2: 3.0, 3: 4.0}


def test_preferred_version_is_idempotent_and_order_free(spark, data_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/filings.parquet")
    once = versions.preferred_version(raw)
    twice = versions.preferred_version(once)
    shuffled = versions.preferred_version(raw.repartition(7, F.rand(seed=3)).union(raw.limit(0)))
    doubled = versions.preferred_version(raw.unionByName(raw))
    base = sorted(map(tuple, once.select("record_id").collect()))
    for other in (twice, shuffled, doubled):
        assert sorted(map(tuple, other.select("record_id").collect())) == base
    keys = once.groupBy("application_number").count().where("count > 1").count()
    assert keys == 0


def brute_force(rows):
    best = {}
    for r in rows:
        if r["form_version"] not in ("Current", "Original"):
            continue
        key = (
            1 if r["form_version"] == "Current" else 2,
            r["service_request_id"] is None,
            r["service_request_id"] or "",
            r["record_id"],
        )
        app = r["application_number"]
        if app not in best or key < best[app][0]:
            best[app] = (key, r["record_id"])
    return sorted(v[1] for v in best.values())


row_strategy = st.fixed_dictionaries(
    {
        "application_number": st.sampled_from(["A", "B", "C", None]),
        "form_version": st.sampled_from(["Current", "Original", "current", "Current ", None]),
        "service_request_id": st.one_of(st.none(), st.sampled_from(["1", "2", "10", "b"])),
    }
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, max_size=12))
def test_preferred_version_matches_brute_force(spark, rows):
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in RAW_SCHEMA.fields}
        row.update(r, record_id=i)
        full.append(row)
    df = spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in full], RAW_SCHEMA)
    got = sorted(r[0] for r in versions.preferred_version(df).select("record_id").collect())
    assert got == brute_force(full)


def test_plan_limits_each_group_before_the_shuffle(spark, data_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/filings.parquet")
    plan = versions.preferred_version(raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_table_plans_hold_no_python(spark, data_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/filings.parquet")
    preferred = versions.preferred_version(raw)
    for df in tables.split_tables(preferred).values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_keys_are_ranked_across_tasks_like_one_window(spark, data_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/filings.parquet")
    plain = versions.version_rank(raw)
    split = versions.version_rank(raw, hot_rows=3)
    hot = raw.where(F.col("form_version").isin("Current", "Original")).groupBy("application_number").count()
    assert hot.where("count > 3").count() > 0
    pairs = lambda df: sorted((r["record_id"], r["version_rank"]) for r in df.select("record_id", "version_rank").collect())
    assert pairs(split) == pairs(plain)
    assert split.columns == plain.columns


def test_hot_null_key_group_is_ranked_like_one_window(spark):
    # Made-up records: the NULL application key holds a third of all rows, one key another third.
    n = 600
    df = spark.range(n).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, F.lit("HOT"))
        .otherwise(F.concat(F.lit("A"), (F.col("id") % 17).cast("string"))).alias("application_number"),
        F.when(F.col("id") % 4 == 0, F.lit("Current")).otherwise(F.lit("Original")).alias("form_version"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("service_request_id"),
    )
    for f in RAW_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df = df.select(*RAW_SCHEMA.fieldNames())
    pairs = lambda d: sorted((r["record_id"], r["version_rank"]) for r in d.select("record_id", "version_rank").collect())
    assert pairs(versions.version_rank(df, hot_rows=50)) == pairs(versions.version_rank(df))
