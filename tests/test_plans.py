"""Plan shapes that matter at scale, checked on every batch query that builds a lazy plan."""

from __future__ import annotations

import importlib
import inspect

import pytest

from filingflow.plans import core, feed

LAZY_MODULES = [
    "filingflow.plans.core",
    "filingflow.plans.profiles",
    "filingflow.plans.audit",
    "filingflow.plans.insights",
]
# Queries that fit a model or read a whole-table scalar before returning.
EAGER = {"filing_volume_forecast", "approx_heavy_entities", "preferred_filings"}


def _queries():
    for mod_name in LAZY_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod_name or name.startswith("_") or name in EAGER:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                yield pytest.param(fn, id=name)


# Batch views of the feed (the streaming ones write through sinks instead).
FEED_VIEWS = [
    feed.records_to_table,
    feed.feed_cancellations,
    feed.feed_schema_drift,
    feed.feed_backlog,
    feed.feed_reopened,
]


@pytest.mark.parametrize("query", list(_queries()) + [pytest.param(f, id=f.__name__) for f in FEED_VIEWS])
def test_no_pairwise_joins_and_no_python_per_row(spark, data_dir, query):
    plan = query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_flagship_pushes_the_year_and_prunes_columns(spark, data_dir):
    plan = core.monthly_avg_services(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(funding_year,2024)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "narrative" not in scan and "billed_entity_name" not in scan
