"""Every query that has result SQL beside it returns the rows that SQL states, both on a
regular scale and on the small copy of the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import PROJECT_TABLES

MODULES = [
    "filingflow.plans.core",
    "filingflow.plans.profiles",
    "filingflow.plans.audit",
    "filingflow.plans.jobs",
    "filingflow.plans.feed",
    "filingflow.plans.quality",
    "filingflow.plans.insights",
    "filingflow.plans.applications",
]
ORDERED = {"month_order"}
DATASETS = ["sf0.01", "odd"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    for ds in DATASETS:
                        yield pytest.param(mod_name, name, ds, id=f"{name}-{ds}")


_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _connections:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in PROJECT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _connections[folder] = con
    return _connections[folder]


@pytest.mark.parametrize("mod_name,name,dataset", list(_cases()))
def test_query_matches_result_sql(spark, data_root, mod_name, name, dataset):
    folder = os.path.join(data_root, dataset)
    mod = importlib.import_module(mod_name)
    df = getattr(mod, name)(spark, folder)
    assert_same_rows(df, _duck(folder), getattr(mod, f"{name.upper()}_SQL"), ordered=name in ORDERED)
