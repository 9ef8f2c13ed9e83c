"""Vector, archive and mixing operators on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingflow.llm import archive, mixing, near_vectors, pivots, queries
from filingflow.llm.components import components

VECTORS = "vec_id long, embedding array<float>, label int"


def embedded(spark, n=300):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((n, 16)).astype(np.float32)
    rows[1::10] = rows[::10] + 0.05 * rng.standard_normal((n // 10, 16)).astype(np.float32)
    rows[2::10] = rows[::10]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [1.0, 2.0]]
    made = [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(n + i, r, None) for i, r in enumerate(odd)]
    return rows.astype(np.float64), spark.createDataFrame(made, VECTORS)


def test_near_vectors_find_the_links(spark):
    rows, table = embedded(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = near_vectors.near_vectors(table).orderBy("vec_id").collect()
    assert len(found) == len(rows) + 6
    assert [r["n_links"] for r in found] == [*linked.sum(1).tolist(), *[0] * 6]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert found[12]["component_id"] == found[11]["component_id"] == 10
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_close_vectors_share_a_cap_at_every_count():
    for dimension, count in ((64, 50_000), (64, 1_000_000), (64, 10_000_000), (16, 10_000_000), (2, 1000), (1, 1000)):
        caps = near_vectors.Caps(count, dimension)
        one, other = near_vectors.pairs_at(0.9, 4000, dimension, np.random.default_rng(7))
        missed = 0
        for at in range(0, 4000, 1000):
            places = [set(zip(*map(np.ndarray.tolist, caps.decode(side[at : at + 1000])))) for side in (one, other)]
            missed += 1000 - len({row for row, _ in places[0] & places[1]})
        assert missed <= 0.003 * 4000


def test_nearest_vectors_recall(spark):
    rows, table = embedded(spark)
    found = pivots.nearest(table, F.col("vec_id") % 20 == 0, k=20).collect()
    scores = rows @ rows.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for q in range(0, len(rows), 20):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 21))
        assert all(abs(s - scores[q, v]) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(len(rows)), -scores[q]))[:20].tolist()))
    assert hits >= 0.9 * 20 * 15
    assert pivots.nearest(table.limit(0), F.lit(True)).count() == 0


def test_archive_gives_every_page_back(spark, scratch_dir):
    long = "é" * 60
    pages = [(1, "u\n1", long, 0), (2, None, long, 0), (3, "u3", "short", 0), (4, "u4", "short", 0), (5, "u5", None, 0), (6, "u6", "", 0)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    archive.write_archive(table, f"{scratch_dir}/archive")
    found = {r["page_id"]: r for r in archive.read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert {i: bytes(r["payload"]) for i, r in found.items()} == {i: (html or "").encode() for i, _, html, _ in pages}
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in (1, 2, 3, 4)] == [
        ("response", None), ("revisit", 1), ("response", None), ("response", None)
    ]
    assert all(r["digest"] == hashlib.sha256(bytes(r["payload"])).hexdigest() for r in found.values())
    assert spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == 3
    assert bytes(found[3]["record"]).endswith(b"Content-Length: 5\r\n\r\nshort\r\n\r\n")


def furthest_off(weights, n):
    """Most blocks that a source is off its exact share after any number of the first ``n`` slots."""
    found = mixing.schedule(weights, [int(n * w / sum(weights)) + 2 for w in weights])
    assert sorted(k for own in found for k in own) == list(range(sum(map(len, found))))
    ends = np.arange(1, n + 1)
    return max(np.abs(np.searchsorted(own, ends) - ends * (w / sum(weights))).max() for own, w in zip(found, weights))


@pytest.mark.parametrize("weights, n", [
    ([5.0, 3.0, 1.5, 0.5], 200),
    ([1.0] * 19 + [1.97, 0.004], 50_000),
    ([k**0.5 for k in range(1, 400)], 20_000),
    ([1.0], 10),
])
def test_every_source_stays_within_a_block_of_its_share(weights, n):
    assert furthest_off(weights, n) < 1


def test_sources_that_run_out_leave_their_share(spark):
    found = mixing.schedule([2.0, 1.0, 1.0], [2, 50, 100])
    assert sorted(k for own in found for k in own) == list(range(152))
    assert found[0][-1] < 4 and abs(sum(k < 60 for k in found[1]) - 29) <= 1
    assert mixing.schedule([], []) == []


def test_every_source_keeps_its_own_weight(spark):
    table = spark.range(300 * 64).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("source"))
    found = queries.tempered_mix(table).groupBy("source").agg(F.first("mix_source").alias("own"), F.max("mix_slot").alias("slot")).collect()
    assert all(r["own"] == r["source"] for r in found)
    assert sorted(r["slot"] for r in found) == list(range(300))


def test_mixing_keeps_every_row(spark):
    rows = [(i % 400 if i else None, "t", "a" if i % 3 else None, 1, 2, 3) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_blocks int, key int, id int")
    found = mixing.mixed(table, {"a": 2.0, "unseen": 1.0}, other=1.0)
    assert Counter(tuple(r) for r in found.select(*table.columns).collect()) == Counter(rows)
    clashing = mixing.mixed(table.withColumn("mix_slot", F.lit("x")), {"a": 2.0}, other=1.0)
    assert clashing.columns == [*table.columns, "mix_source", "mix_block", "mix_slot"] and clashing.schema["mix_slot"].dataType.simpleString() == "bigint"
    assert mixing.mixed(table.limit(0), {"a": 1.0}, other=1.0).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, None), (200, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200}
