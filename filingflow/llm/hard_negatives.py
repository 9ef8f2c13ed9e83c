"""Hard negatives for training embedding models, mined by a vertical scan over columns of dimensions.

A positive of an anchor is one of its nearest rows with the same label. A hard negative has another label
and scores almost as high, but safely below the positive: within a window set by the positive's score.

Rows are scanned in blocks, column by column. Each anchor reads the columns in the order of its own
components, the largest first. What the unread columns can still add lies between bounds known from each
column's least and greatest value, so after a few columns most candidates can no longer reach the window
and leave the block's bitmap. Those left at the end have exact scores.

The table stays where it is: anchors come to it in chunks of bounded size, and only the best rows of each
partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm import vectors
from filingflow.session import shared_dir

#: Components of all anchors that are taken past the table together.
CHUNK = 1 << 22
#: Columns read between two looks at the bounds.
STEP = 8
FOUND = "anchor long, slot int, vec_id long, score long"
NONE = np.iinfo(np.int64)


class Columns:
    """Rows of one length as columns of whole numbers, with each column's least and greatest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vector: pa.Array, scale: float):
        self.ids, self.labels = ids, labels
        self.values = np.ascontiguousarray(whole(vectors.matrix(vector), scale).T)
        self.least, self.most = self.values.min(1), self.values.max(1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``alive`` rows whose inner product with ``anchor`` lies from ``low`` to ``high``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        rest_least, rest_most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
        at, score = np.flatnonzero(alive), np.zeros(np.count_nonzero(alive), np.int64)
        for start in range(0, len(order), STEP):
            read = order[start : start + STEP]
            for column in read:
                score += anchor[column] * self.values[column][at]
            end = start + len(read)
            kept = (score + rest_most[end] >= low) & (score + rest_least[end] <= high)
            at, score = at[kept], score[kept]
            if not len(at):
                break
        return at, score


def whole(rows: np.ndarray, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of every component, held within the size up to which inner products fit 64 bits."""
    most = isqrt((1 << 62) // max(rows.shape[1], 1))
    with np.errstate(over="ignore"):
        return np.clip(np.floor(rows * scale), -most, most).astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of highest score, equal ones by smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def scanned(
    rows: DataFrame, anchors: pa.Table, scale: float, k: int, same: bool, windows: list[list[tuple[int, int]]]
) -> DataFrame:
    """(anchor, slot, vec_id, score): the ``k`` best rows of each partition inside each window of each anchor.

    ``anchor`` is the place in ``anchors`` and ``slot`` that in its list of windows. ``same`` asks for rows
    of the anchor's label, else those of other labels.
    """
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    asked = [whole(v.values.to_numpy()[None], scale)[0] for v in anchors["vector"]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        held = {(a, s): nothing for a, own in enumerate(windows) for s in range(len(own))}
        for block in blocks(batches, scale):
            for a, own in enumerate(windows):
                if not own or len(asked[a]) != len(block.values):
                    continue
                lows = [max(low, held[a, s][1][-1]) if len(held[a, s][1]) == k else low for s, (low, _) in enumerate(own)]
                alive = (block.labels == own_labels[a]) == same
                if same:
                    alive &= block.ids != own_ids[a]
                at, score = block.scan(asked[a], alive, min(lows), max(high for _, high in own))
                for s, (low, (_, high)) in enumerate(zip(lows, own)):
                    fits = (score >= low) & (score <= high)
                    if fits.any():
                        ids, scores = held[a, s]
                        held[a, s] = best(np.append(ids, block.ids[at[fits]]), np.append(scores, score[fits]), k)
        found = [(a, s, ids, scores) for (a, s), (ids, scores) in held.items() if len(ids)]
        if found:
            a, s, ids, scores = zip(*found)
            n = [len(i) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(a, n)), pa.array(np.repeat(s, n).astype(np.int32)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))],
                ["anchor", "slot", "vec_id", "score"],
            )

    return rows.mapInArrow(search, FOUND)


def blocks(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[Columns]:
    """Each batch as columns, rows of different lengths apart."""
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            yield Columns(part["vec_id"].to_numpy(), part["label"].to_numpy(), part["vector"], scale)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and window over all partitions, with their ``rank``."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: float = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    ``anchors`` is a condition on ``vec_id``. A score is the inner product of two vectors whose components
    were scaled and rounded down, so it is exact and the same on every machine. Higher scores come first,
    equal ones by smaller id. Each anchor's ``positives`` best rows of its own label are its positives; for
    each of them, the ``negatives`` best rows of other labels count whose score is within ``window``, in
    percent of the positive's score. Both bounds belong to the window.

    Rows without an id, a label or a vector, or with a NULL or non-finite component, take no part. Vectors
    are compared with those of their own length. Rows that repeat an id are rows of their own, but never
    positives of an anchor with that id; an anchor given twice is answered twice. Other columns are not read.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(embedding).cast("array<double>").alias("vector")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    asked = rows.where(anchors)
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("longest")).first()
    chunks = -(-size["n"] * max(size["longest"] or 1, 1) // CHUNK) or 1
    chunk = F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(chunks))
    shared_dir(embeddings.sparkSession)
    parts = [mined(rows, asked.where(chunk == c), positives, negatives, window, scale).checkpoint() for c in range(chunks)]
    return reduce(DataFrame.unionAll, parts)


def mined(rows: DataFrame, asked: DataFrame, positives: int, negatives: int, window: tuple[int, int], scale: float) -> DataFrame:
    """``hard_negatives`` of one chunk of anchors: a scan for the positives, and one for the negatives in their windows."""
    anchors = asked.toArrow()
    near = ranked(scanned(rows, anchors, scale, positives, True, [[(NONE.min, NONE.max)]] * len(anchors)), positives)
    pairs = near.select("anchor", "rank", "vec_id", "score").toArrow().sort_by([("anchor", "ascending"), ("rank", "ascending")])
    windows: list[list[tuple[int, int]]] = [[] for _ in range(len(anchors))]
    slots = []
    for a, score in zip(pairs["anchor"].to_pylist(), pairs["score"].to_pylist()):
        slots.append(len(windows[a]))
        windows[a].append((-(-window[0] * score // 100), window[1] * score // 100))
    known = rows.sparkSession.createDataFrame(
        pa.table({
            "anchor": pairs["anchor"], "slot": pa.array(slots, pa.int32()), "anchor_id": anchors["vec_id"].take(pairs["anchor"]),
            "positive_id": pairs["vec_id"], "positive_score": pairs["score"],
        })
    )
    found = ranked(scanned(rows, anchors, scale, negatives, False, windows), negatives)
    return found.join(F.broadcast(known), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
