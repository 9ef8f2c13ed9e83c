"""Feed streams: restarts land each event once, and answers over several micro-batches equal the
batch answers over the whole feed."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F
from filingflow.plans._sources import read_feed
from filingflow.schema import FEED_SCHEMA, RAW_SCHEMA
from filingflow.streaming import feed as streams


def _feed_parts(spark, data_dir, folder, parts=3):
    """Copy the feed into ``parts`` files in arrival order, as a queue would deliver it."""
    feed = read_feed(spark, data_dir)
    bounds = feed.approxQuantile("event_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("event_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("event_id") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, inbox, upto):
    for i in range(upto):
        target = os.path.join(inbox, f"batch{i}.parquet")
        if not os.path.exists(target):
            name = [f for f in os.listdir(src_paths[i]) if f.endswith(".parquet")][0]
            os.makedirs(inbox, exist_ok=True)
            os.link(os.path.join(src_paths[i], name), target)


def _stream(spark, inbox):
    return streams.read_feed_stream(spark, inbox, max_files_per_trigger=1)


def _payload(record, time, quantity, application="A1"):
    """A made-up feed payload."""
    return json.dumps({
        "record_id": record, "application_number": application, "form_version": "Current", "funding_year": "2026",
        "service_request_id": "7", "last_modified_date_time": time, "quantity": quantity, "certified_date_time": "2025-08-01T00:00:00.000",
    })


def test_ties_go_to_the_latest_first_arrival(spark, scratch_dir):
    """Made-up events: two states of a record with one modification time, the first one delivered again last."""
    at = datetime.datetime(2025, 1, 1)
    states = [
        (1, at, _payload(1, "2025-01-02", "10")), (2, at, _payload(1, "2025-01-02", "20")), (3, at, _payload(1, "2025-01-01", "30")),
        (4, at, _payload(2, None, "5", "A2")), (5, at, _payload(2, None, "6", "A2")), (6, at, "{broken"),
        (7, at, _payload(1, "2025-01-02", "10")), (8, at, _payload(2, None, "5", "A2")),
    ]
    for name, order in (("forward", states), ("backward", states[::-1])):
        inbox, paths = os.path.join(scratch_dir, name), streams.FeedPaths(os.path.join(scratch_dir, f"{name}-out"))
        for k, state in enumerate(order):
            spark.createDataFrame([state], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
            if k == 3:
                streams.store_records(spark.createDataFrame([], RAW_SCHEMA), paths)
            if k >= 3:
                streams.upsert_stream(spark, _stream(spark, inbox), paths)
                monthly = streams.monthly_avg_stream(spark, _stream(spark, inbox), paths, "2026")
        assert sorted((r["record_id"], r["quantity"]) for r in streams.read_records(spark, paths).collect()) == [(1, "20"), (2, "6")]
        assert [tuple(r) for r in monthly.collect()] == [("august", 13.0, 8)]


def test_bronze_keeps_microseconds_and_empty_years(spark, scratch_dir):
    """Made-up events with an exact arrival time and an empty, a missing and a plain funding year."""
    at = datetime.datetime(2025, 1, 1, 2, 3, 4, 123456)
    events = [(k, at, json.dumps({"record_id": k, "funding_year": year})) for k, year in enumerate(["", None, "2026"])]
    spark.createDataFrame(events, FEED_SCHEMA).write.parquet(f"{scratch_dir}/inbox")
    paths = streams.FeedPaths(f"{scratch_dir}/out")
    streams.land_feed(spark, _stream(spark, f"{scratch_dir}/inbox"), paths)
    found = streams.read_bronze(spark, paths).orderBy("event_id").selectExpr("event_id", "unix_micros(received_at) % 1000000 AS us", "funding_year")
    assert [tuple(r) for r in found.collect()] == [(0, 123456, ""), (1, 123456, None), (2, 123456, "2026")]
