"""Networks, histories, calendars, changes and documents on small rows made up for each case."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from filingflow.operators import changes, history, networks, tables
from filingflow.operators.profiles import column_profile
from filingflow.operators.versions import chosen_lines
from filingflow.plans import applications
from filingflow.schema import RAW_SCHEMA


def filings(spark, rows):
    """Raw records with the given fields, all others NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in RAW_SCHEMA.fields) for row in rows], RAW_SCHEMA)


def written(spark, rows, folder):
    filings(spark, rows).write.parquet(f"{folder}/filings.parquet")
    return folder


def test_long_chains_and_hot_values_form_one_network_each(spark):
    chain = [("2024", f"c{k:03}", f"mail{k // 2}") for k in range(300)] + [("2024", f"c{k:03}", f"mail{(k + 1) // 2}x") for k in range(300)]
    hot = [("2024", f"h{k:04}", "shared") for k in range(2000)] * 2
    others = [("2025", "c000", "shared"), ("2025", "h0000", "own"), ("2024", "alone", None), ("2024", "alone", "none")]
    table = spark.createDataFrame(chain + hot + others, "year string, entity string, mail string").repartition(5)
    found = {(r["year"], r["entity"]): (r["network_id"], r["members"]) for r in networks.shared_value_networks(table, "year", "entity", F.col("mail")).collect()}
    assert len(found) == 300 + 2000 + 3
    assert {found["2024", f"c{k:03}"] for k in range(300)} == {("c000", 300)}
    assert {found["2024", f"h{k:04}"] for k in range(2000)} == {("h0000", 2000)}
    assert [found[k] for k in (("2025", "c000"), ("2025", "h0000"), ("2024", "alone"))] == [("c000", 1), ("h0000", 1), ("alone", 1)]


def test_connected_takes_the_smallest_id(spark):
    links = [(k + 1, k) for k in range(10, 60)] + [(5, 5), (None, 3), (4, None), (70, 80), (80, 90)]
    found = dict(map(tuple, networks.connected(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()))
    assert found == {**{k: 10 for k in range(10, 61)}, 5: 5, 70: 70, 80: 70, 90: 70}


def test_periods_have_no_gaps(spark):
    reports = [("A", s, str(t)) for t, s in enumerate("xxyyyxz")] + [("B", "x", "5")]
    found = history.periods(spark.createDataFrame(reports, "k string, s string, t string"), "k", "s", "t").orderBy("k", "valid_from").collect()
    assert [tuple(r) for r in found] == [("A", "x", "0", "2", 2), ("A", "y", "2", "5", 3), ("A", "x", "5", "6", 1), ("A", "z", "6", None, 1), ("B", "x", "5", None, 1)]


def test_open_days_add_up(spark):
    day = lambda n: datetime.date(2024, 2, 26) + datetime.timedelta(n) if n is not None else None
    spans = [(0, 3), (0, 3), (1, 2), (2, 2), (5, 1), (9, 12), (3, 4), (None, 4), (2, None)]
    table = spark.createDataFrame([(day(a), day(b)) for a, b in spans], "a date, b date")
    found = {r["day"]: tuple(r)[1:] for r in history.open_by_day(table, "a", "b").collect()}
    real = [(a, b) for a, b in spans if a is not None and b is not None and a < b]
    expected = {}
    for n in range(15):
        if count := sum(a <= n < b for a, b in real):
            expected[day(n)] = (count, sum(a == n for a, _ in real), sum(b - 1 == n for _, b in real))
    assert found == expected


def test_changes_between_extracts(spark):
    schema = "id long, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (2, "x", "y"), (3, "x", "y"), (None, "q", "q")], schema)
    new = spark.createDataFrame([(1, "x", ""), (2, "X", "y "), (4, "x", "y"), (4, "x", "y")], schema)
    fields = {"a": F.col("a"), "b": F.col("b")}
    found = {tuple(r) for r in changes.record_changes(old, new, "id", fields).collect()}
    assert found == {(1, "changed", "b", None, ""), (2, "changed", "a", "x", "X"), (2, "changed", "b", "y", "y "), (3, "removed", None, None, None), (4, "added", None, None, None)}
    assert changes.record_changes(old, old, "id", fields).count() == 0


def test_capacities_compare_as_numbers(spark):
    def line(record, version, low, high, entities="1", request=None):
        return {"record_id": record, "application_number": "A", "form_version": version, "service_type": "Voice", "entities": entities,
                "minimum_capacity": low, "maximum_capacity": high, "service_request_id": request}

    rows = [
        line(1, "Original", "2.3 Gbps", "10Gbps", request="1"), line(2, "Original", "100 Mbps", None, request="2"), line(3, "Original", "5 Mbps", "5 Mbps"),
        line(4, "Original", "1 Mbps", "1 Mbps", entities=None), line(5, "Current", "2,300 Mbps", "10 gbps", request="3"),
        line(6, "Current", "0.1 Gbps", "1 Gbps", request="4"), line(6, "Current", "0.1 Gbps", "1 Gbps", request="4"), line(7, "Current", "3 Mbps", "1000 kbps", entities=None),
        line(8, "current", "9 Mbps", "9 Mbps"),
    ]
    found = changes.changed_capacities(filings(spark, rows)).orderBy("original_record_id").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 6, "2", "4", 100.0, 100.0, None, 1000.0), (4, 7, None, None, 1.0, 3.0, 1.0, 1.0)]


def test_documents_hold_every_line_of_the_chosen_version(spark, scratch_dir):
    rows = [{"record_id": k, "application_number": "A", "form_version": "Current", "service_request_id": str(k % 700) if k % 9 else None,
             "quantity": "2", "contact_name": f"n{k}", "narrative": 'say "é"\n'} for k in range(1500)]
    rows += rows[:50] + [{"record_id": 9000, "application_number": "A", "form_version": "Original"}, {"record_id": 9001, "application_number": "B", "form_version": "Original"},
                         {"record_id": 9002, "form_version": "Original"}, {"record_id": 9003, "application_number": "C", "form_version": "current"}]
    found = {r["application_number"]: r for r in applications.application_documents(spark, written(spark, rows, scratch_dir)).collect()}
    assert set(found) == {"A", "B"} and found["B"]["contact"]["name"] is None and found["B"]["total_services"] == 1
    lines = [(r["service_request_id"], r["record_id"]) for r in found["A"]["lines"]]
    assert lines == sorted(((str(k % 700) if k % 9 else None, k) for k in range(1500)), key=lambda x: (x[0] is None, x[0] or "", x[1]))
    assert found["A"]["total_services"] == 3000 and found["A"]["contact"]["name"] == f"n{lines[0][1]}" and found["A"]["lines"][3]["narrative"] == 'say "é"\n'


def test_terms_count_at_the_start_of_words(spark, scratch_dir):
    texts = ["x " * 20000 + "Firewalls", "microfiber", "éfiber", "3fiber", "(FIBER)", "fıber", None, "wire less", "a.b+c\\E"]
    rows = [{"record_id": k, "application_number": f"A{k}", "form_version": "Current", "funding_year": "2024", "narrative": t} for k, t in enumerate(texts)]
    rows += [{**rows[4], "form_version": "Original", "narrative": "wireless"}, rows[4]]
    found = applications.narrative_search(spark, written(spark, rows, scratch_dir), ["fiber", "wireless", "firewall", "b+c\\E"]).collect()
    assert {tuple(r) for r in found} == {("2024", "firewall", 1), ("2024", "fiber", 1), ("2024", "b+c\\E", 1)}


def test_open_lines_need_both_dates(spark, scratch_dir):
    dates = [("2025-01-15T23:00:00-05:00", "2025-01-16"), ("2025-01-16", "2025-02-01"), ("2025-01-01", "2025-01-15"), ("01/01/2025", "2025-02-01"), ("2025-01-01", None), ("2025-01-01", "2025-02-30")]
    rows = [{"record_id": k, "application_number": "A", "form_version": "Current", "fcc_form_470_status": "Certified", "certified_date_time": a, "allowable_contract_date": b} for k, (a, b) in enumerate(dates)]
    rows += [rows[0], {**rows[0], "record_id": 8, "form_version": "Original"}, {**rows[0], "record_id": 9, "fcc_form_470_status": "Cancelled"}]
    found = applications.open_requests(spark, written(spark, rows, scratch_dir)).collect()
    assert [(r["record_id"], r["days_left"]) for r in found] == [(0, 1)]


def test_profiles_have_every_column_of_every_year(spark):
    rows = spark.createDataFrame([("2024", " ", None), ("2024", "é9", None), ("2024", "é9", None), (None, "", "x")], "year string, a string, b string")
    found = {tuple(r) for r in column_profile(rows, "year", {"a": F.col("a"), "b": F.col("b")}).collect()}
    assert found == {("2024", "a", 3, 0, 1, 2, " ", "é9", 2), ("2024", "b", 3, 3, 0, 0, None, None, None), (None, "a", 1, 0, 1, 1, "", "", 0), (None, "b", 1, 0, 0, 1, "x", "x", 1)}


def test_all_lines_of_the_first_version_stay(spark):
    rows = [{"record_id": k, "application_number": a, "form_version": v} for k, (a, v) in enumerate([("A", "Original"), ("A", "Current"), ("A", "Current"), ("B", "Original"), (None, "Current")])]
    assert sorted(r["record_id"] for r in chosen_lines(filings(spark, rows)).collect()) == [1, 2, 3]
    assert tables.application_documents(chosen_lines(filings(spark, []))).count() == 0
