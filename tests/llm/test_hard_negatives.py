"""Hard negatives against all inner products."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor string, slot int"


def by_hand(rows, positives=5, negatives=10):
    """All results for anchors divisible by 10, from every pair of rows."""
    used = [(i, [floor(256 * float(x)) for x in v], label) for i, v, label in rows if v is not None and label is not None and all(x is not None and isfinite(x) for x in v)]
    found = []
    for i, v, label in used:
        if i % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in used if len(w) == len(v)]
        for score, positive, _ in sorted(s for s in scored if s[2] == label and s[1] != i)[:positives]:
            fits = sorted(s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score)
            found += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("chunk", [1 << 22, 100])
def test_negatives_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(mining, "CHUNK", chunk)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 20))
    rows = [(i, (centres[i % 4] + rng.standard_normal(20)).astype(np.float32).tolist(), int(rng.integers(3)) if i % 3 else i % 4) for i in range(300)]
    rows[50:60] = [(i, rows[40][1], i % 2) for i in range(50, 60)]  # ties
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [1.0] * 19 + [None], [float("-inf")] * 20, [1.0, 2.0], [2.0, 1.0], [1.0, 1.5], [1.5, 1.0]]
    rows += [(300 + i, v, i % 2) for i, v in enumerate(odd)] + [(320, rows[0][1], None), (330, [0.5, 0.5], 0)]
    table = spark.createDataFrame([(*r, "s", "a", 1) for r in rows], SCHEMA).repartition(5)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = sorted(map(tuple, found.collect()))
    assert found == by_hand(rows) and len(found) > 500
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_huge_components_do_not_fail(spark):
    rows = [(0, [3e38, 1.0], 0), (1, [3e38, 2.0], 0), (2, [1e38, -3e38], 1), (None, [1.0, 1.0], 1), (3, [1.0, 1.0], 0), (3, [1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(table, F.col("vec_id") == 0).count() >= 0
