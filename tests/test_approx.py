"""Approximate queries against exact brute-force answers on the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from filingflow.plans import audit
from filingflow.plans._sources import read_filings
from filingflow.plans.core import preferred_filings
from filingflow.operators.tables import with_total_services
from filingflow.functions import month_of


def test_distinct_estimates_within_six_percent(spark, data_dir):
    est = {r[0]: r[1] for r in audit.approx_distinct_applications(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in audit.exact_distinct_applications(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.06 * max(n, 1), (year, est[year], n)


def test_heavy_entities_threshold_and_counts(spark, data_dir):
    raw = read_filings(spark, data_dir)
    n = raw.count()
    exact = {
        r[0]: r[1]
        for r in raw.where(F.col("billed_entity_number").isNotNull()).groupBy("billed_entity_number").count().collect()
    }
    got = {r[0]: r[1] for r in audit.approx_heavy_entities(spark, data_dir).collect()}
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n


def test_monthly_quantiles_rank_error(spark, data_dir):
    got = {r["month"]: r for r in audit.approx_monthly_quantiles(spark, data_dir).collect()}
    df = with_total_services(preferred_filings(spark, data_dir)).select(
        month_of("certified_date_time").alias("month"), "total_services_requested"
    )
    groups: dict = {}
    for m, t in df.collect():
        groups.setdefault(m, []).append(t)
    assert got.keys() == groups.keys()
    for m, values in groups.items():
        values.sort()
        rows = len(values)
        assert got[m]["rows"] == rows
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[m][col]
            assert v in values
            target = math.ceil(p * rows)
            lo = values.index(v) + 1
            hi = rows - values[::-1].index(v)
            slack = 0.01 * rows
            assert lo - slack <= target <= hi + slack, (m, col, v, target, lo, hi)
