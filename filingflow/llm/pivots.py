"""Nearest neighbours by largest inner product, found with a permutation index.

A vector is represented by the order of its nearest pivots, a small fixed sample of vectors. Each block
of the index posts its vectors in the inverted files of those pivots, with the pivot's place in the
order. A query adds up, over its own pivots' files, how far the places differ (the footrule distance).
The nearest share of a block by that distance is ranked again by the exact inner product.

The index suits vectors of similar length. Queries and index are compared block by block, each pair of
blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm import vectors

#: Pivots, and how many of them represent a vector.
PIVOTS, NEAREST = 128, 32
#: Share of a block that is ranked again, and the least number of vectors.
SHARE, LEAST = 0.3, 200
#: Vectors in a block of the index, and in a block of queries.
INDEX_BLOCK, QUERY_BLOCK = 16_384, 2048


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, the nearest first."""
    return np.argsort(-(vectors.directions(rows) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def search(queries: tuple[np.ndarray, np.ndarray], index: tuple[np.ndarray, np.ndarray], pivots: np.ndarray, k: int) -> Iterator[tuple]:
    """(query ids, neighbour ids, scores) of the ``k`` best neighbours of each query in one block of the index."""
    ids, rows = index
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    near = nearest_pivots(rows, pivots)
    depth = near.shape[1]
    by_pivot = np.argsort(near.ravel(), kind="stable")
    ends = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))
    member, place = (by_pivot // depth).astype(np.int32), (by_pivot % depth).astype(np.int16)
    most = min(len(ids), max(ceil(SHARE * len(ids)), LEAST + k))
    for query, row, own in zip(*queries, nearest_pivots(queries[1], pivots)):
        distance = np.zeros(len(ids), np.int16)
        for at, pivot in enumerate(own):  # a pivot that only one of the two has counts as if it came last in the other
            posted = slice(ends[pivot], ends[pivot + 1])
            distance[member[posted]] += np.abs(place[posted] - at) - (depth - at) - (depth - place[posted])
        edge = np.partition(distance, most - 1)[most - 1]
        kept = np.flatnonzero(distance <= edge)
        kept = kept[ids[kept] != query]
        scores = rows[kept] @ row
        best = np.lexsort((ids[kept], -scores))[:k]
        yield np.full(len(best), query), ids[kept][best], scores[best]


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each row that ``queries`` selects.

    ``queries`` is a condition on ``vec_id``. A query is not its own neighbour; with fewer than ``k``
    others all are returned. Equal scores rank by the smaller id. Vectors that cannot be compared (see
    ``vectors.usable``) take no part on either side.
    """
    rows = vectors.usable(embeddings, vec_id, embedding)
    asked = rows.where(queries)
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(PIVOTS).toArrow()
    pivots = vectors.directions(vectors.matrix(sample["vector"])) if len(sample) else np.zeros((0, 0))
    index_blocks, query_blocks = ceil(rows.count() / INDEX_BLOCK) or 1, ceil(asked.count() / QUERY_BLOCK) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("i", own(query_blocks)).withColumn("j", every(index_blocks)).groupBy("i", "j")
    right = rows.withColumn("j", own(index_blocks)).withColumn("i", every(query_blocks)).groupBy("i", "j")

    def block(a: pa.Table, b: pa.Table) -> pa.Table:
        schema = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})
        if not len(a) or not len(b):
            return schema.empty_table()
        read = lambda t: (t["vec_id"].to_numpy(), vectors.matrix(t["vector"]))
        found = list(search(read(a), read(b), pivots, k))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)

    found = left.cogroup(right).applyInArrow(block, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
