"""Application-grain tables whose random ids rule out fixed results: their other columns, the
ids themselves and the JSON rendering of rows."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from filingflow.plans import core
from filingflow.schema import BILLED_ENTITY_COLUMNS, CONTACT_COLUMNS, SERVICE_COLUMNS

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.mark.parametrize(
    "query,columns",
    [
        (core.billed_entities_table, BILLED_ENTITY_COLUMNS),
        (core.contacts_table, CONTACT_COLUMNS),
        (core.services_table, SERVICE_COLUMNS),
    ],
    ids=["billed_entities_table", "contacts_table", "services_table"],
)
def test_keyed_tables_copy_preferred_rows_with_fresh_ids(spark, data_dir, query, columns):
    table = query(spark, data_dir)
    assert table.columns == ["unique_id", *columns]
    rows = table.collect()
    preferred = core.preferred_filings(spark, data_dir).select(*columns).collect()
    assert Counter(tuple(r[c] for c in columns) for r in rows) == Counter(map(tuple, preferred))
    ids = [r["unique_id"] for r in rows]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)
    again = {r["unique_id"] for r in query(spark, data_dir).collect()}
    assert not again & set(ids)


def test_surrogate_keys_are_distinct_across_tables(spark, data_dir):
    a = {r[0] for r in core.surrogate_key(spark, data_dir).select("unique_id").collect()}
    b = {r[0] for r in core.services_table(spark, data_dir).select("unique_id").collect()}
    assert len(a) == core.preferred_filings(spark, data_dir).count() and not a & b


def test_rows_to_json_parses_back_to_the_rows(spark, data_dir):
    table = core.normalize_filings(spark, data_dir)
    expected = Counter(
        json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in table.collect()
    )
    got = [json.loads(r["value"]) for r in core.rows_to_json(spark, data_dir).collect()]
    assert all(isinstance(o["total_services_requested"], int) for o in got if "total_services_requested" in o)
    assert Counter(json.dumps(o, sort_keys=True) for o in got) == expected


def test_keyed_tables_can_carry_the_application(spark, data_dir):
    from filingflow.operators import tables

    preferred = core.preferred_filings(spark, data_dir)
    linked = tables.services_table(preferred, with_application=True)
    assert linked.columns == ["unique_id", "application_number", *SERVICE_COLUMNS]
    pairs = Counter((r["application_number"], r["service_request_id"]) for r in linked.collect())
    assert pairs == Counter((r[0], r[1]) for r in preferred.select("application_number", "service_request_id").collect())


def test_limited_rows_are_rows_of_the_table(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/filings.parquet")
    some = core.limit_rows(spark, data_dir)
    assert some.count() == 100 and some.exceptAll(raw.select(*some.columns)).count() == 0
    assert "Sort" not in some._jdf.queryExecution().executedPlan().toString()
    first = core.limit_rows(spark, data_dir, 7, order_by=["record_id"])
    assert [r["record_id"] for r in first.collect()] == [r["record_id"] for r in raw.orderBy("record_id").limit(7).collect()]
