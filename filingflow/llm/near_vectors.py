"""Near copies among embeddings, joined on spherical caps.

A cap is all directions close enough to a filter direction. Filters are products of small random codes,
one per half of the rotated vector, so a vector is list-decoded to all caps it lies in without going
through every filter. Vectors that share a cap are compared exactly; near copies lie in many common
caps. A pair is counted only in the first cap it shares, so pairs are never written out.

Product codes leave some pairs without a common cap, the more the narrower the caps. Several codes with
rotations of their own miss different pairs, so as many are used as a simulation shows to be needed.

Caps get narrower and more numerous as the corpus grows, so that the vectors in one stay about as many.
A cap that holds more than ``GROUP`` is compared block by block in several tasks.
"""

from __future__ import annotations

from math import ceil, inf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from filingflow.llm import vectors
from filingflow.llm.components import components
from filingflow.session import shared_dir

LEAST_COSINE = 0.9
#: Share of the pairs at the least cosine that may have no common cap, and the random pairs it is measured on.
MISSED, PAIRS = 0.001, 20_000
#: Caps of one code that two vectors at the least cosine share on average, if fits were normal.
SHARED = 1.5
#: Share of the pairs that the first code may leave apart; beyond that, caps are widened.
MOST_LEFT = 0.85
#: Vectors that a cap holds on average, and most that are compared in one task.
HELD, GROUP = 500, 2048


class Caps:
    """The filter directions for a number of vectors of one dimension.

    Codes with rotations of their own are added until, of random pairs at the least cosine, no more than
    ``MISSED`` share no cap. Where caps are too narrow for that, as in few dimensions, they are widened.
    """

    def __init__(self, count: int, dimension: int):
        normal = NormalDist()
        rng = np.random.default_rng(dimension)
        inside = min(0.014, HELD / max(count, 1))
        rest = sqrt(1 - LEAST_COSINE**2)
        pairs = pairs_at(LEAST_COSINE, PAIRS, dimension, rng)
        apart = np.arange(PAIRS)
        self.codes: list[tuple[np.ndarray, np.ndarray]] = []
        while len(apart) > MISSED * PAIRS:
            if not self.codes:
                self.least = normal.inv_cdf(1 - inside) if inside < 0.5 else -inf
                grid = [max(self.least, -6) + (k + 0.5) / 100 for k in range(1200)]
                both = sum(normal.pdf(x) * normal.cdf((LEAST_COSINE * x - self.least) / rest) / 100 for x in grid)
                self.size = ceil(sqrt(SHARED / both))
            self.codes.append(self.code(dimension, rng))
            one, other = (self.within(side[apart], *self.codes[-1]) for side in pairs)
            met = np.intersect1d(*(row * self.size**2 + number for row, number in (one, other))) // self.size**2
            left = np.delete(apart, np.unique(met))
            if len(self.codes) == 1 and len(left) > MOST_LEFT * PAIRS:
                self.codes, inside = [], inside * 2
            else:
                apart = left

    def code(self, dimension: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Two sets of random directions at right angles to each other; a filter is the sum of one of each."""
        wide = max(dimension, 2)
        rotation = np.linalg.qr(rng.standard_normal((wide, wide)))[0][:dimension] * sqrt(wide / 2)
        first, second = (
            half @ vectors.directions(rng.standard_normal((self.size, half.shape[1]))).T for half in np.array_split(rotation, 2, axis=1)
        )
        return first, second

    def within(self, unit: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every cap of one code that each unit vector lies in."""
        a, b = unit @ first, unit @ second
        row, i = np.nonzero(a + b.max(1, keepdims=True) >= self.least)
        other, j = np.nonzero(b + a.max(1, keepdims=True) >= self.least)
        many = np.bincount(other, minlength=len(unit))
        each = many[row]
        left = np.repeat(np.arange(len(row)), each)
        right = np.arange(len(left)) + np.repeat((np.cumsum(many) - many)[row] - (np.cumsum(each) - each), each)
        kept = a[row, i][left] + b[other, j][right] >= self.least
        left, right = left[kept], right[kept]
        return row[left], i[left] * self.size + j[right]

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every cap that each vector lies in."""
        unit = vectors.directions(rows)
        found = [self.within(unit, *code) for code in self.codes]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] + k * self.size**2 for k, f in enumerate(found)])


def pairs_at(cosine: float, n: int, dimension: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random pairs of unit vectors at an angle of the given cosine; in one dimension, equal ones."""
    one, other = vectors.directions(rng.standard_normal((n, dimension))), rng.standard_normal((n, dimension))
    if dimension == 1:
        return one, one
    other = vectors.directions(other - (one * other).sum(1, keepdims=True) * one)
    return one, cosine * one + sqrt(1 - cosine**2) * other


def compare(table: pa.Table) -> pa.Table:
    """Links within a block of one cap: per vector, how many are first met here, and the least id of its group here."""
    cap, i, j = (table[c][0].as_py() for c in ("cap", "i", "j"))
    chunk, ids = table["chunk"].to_numpy(), table["vec_id"].to_numpy()
    unit = vectors.directions(vectors.matrix(table["vector"]))
    a, b = np.flatnonzero(chunk == i), np.flatnonzero(chunk == j)
    linked = unit[a] @ unit[b].T >= LEAST_COSINE
    if i == j:
        np.fill_diagonal(linked, False)
    a, b, linked = a[linked.any(1)], b[linked.any(0)], linked[linked.any(1)][:, linked.any(0)]
    used = np.union1d(a, b)
    caps = table["caps"].combine_chunks()
    lists = [caps[int(k)].values.to_numpy() for k in used]
    earlier = [own[own < cap] for own in lists]
    known, at, held = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
    shared = np.zeros((len(used), len(known)), np.float32)
    shared[np.repeat(np.arange(len(used)), [len(e) for e in earlier]), at] = 1
    shared = shared[:, held > 1]
    row_a, row_b = np.searchsorted(used, a), np.searchsorted(used, b)
    fresh = linked & (shared[row_a] @ shared[row_b].T == 0)
    copies = table["copies"].to_numpy()
    n = np.zeros(len(used), np.int64)
    n[row_a] += fresh @ copies[b]
    if i != j:
        n[row_b] += copies[a] @ fresh
    least, before = ids[used], None
    while before is None or (least != before).any():
        before = least.copy()
        none = np.iinfo(np.int64).max
        least[row_a] = np.minimum(least[row_a], np.where(linked, least[row_b][None], none).min(1, initial=none))
        least[row_b] = np.minimum(least[row_b], np.where(linked, least[row_a][:, None], none).min(0, initial=none))
    return pa.table({"vec_id": ids[used], "links": n, "least": least})


def near_vectors(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row: its near copies and the group they form.

    Two vectors link when their cosine is at least ``LEAST_COSINE``. ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the row that has it. Vectors that cannot be compared (see
    ``vectors.usable``) link with nothing. Equal vectors are compared once and counted fully. Rows that
    repeat an id should be removed first: they count as separate vectors with one id.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    rows = vectors.usable(embeddings, vec_id, embedding)
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    first = distinct.select(F.size("vector").alias("size")).first()
    caps = Caps(distinct.count(), first["size"] if first else 1)

    @F.arrow_udf(ArrayType(LongType()))
    def decoded(column: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.int64)]
        ends = [0]
        for at in range(0, len(column), 1024):
            part = vectors.matrix(column[at : at + 1024])
            row, number = caps.decode(part)
            order = np.lexsort((number, row))
            found.append(number[order])
            ends.extend(ends[-1] + np.cumsum(np.bincount(row, minlength=len(part))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    placed = distinct.withColumn("caps", decoded("vector")).checkpoint()
    inside = placed.select("*", F.explode("caps").alias("cap"))
    sizes = placed.select(F.explode("caps").alias("cap")).groupBy("cap").count().where("count > 1")
    sizes = sizes.select("cap", F.ceil(F.col("count") / GROUP).cast("int").alias("chunks"))
    chunked = inside.join(sizes, "cap").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
    blocks = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "cap", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "chunk", "vec_id", "copies", "vector", "caps"
    )
    met = blocks.groupBy("cap", "i", "j").applyInArrow(compare, "vec_id bigint, links bigint, least bigint").checkpoint()
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(met.where("vec_id <> least").distinct(), "vec_id", "least").withColumnRenamed("id", "vec_id")
    nodes = distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    found = rows.join(nodes, "vector").select(F.col("vec_id").alias("found_id"), "n_links", "component_id").distinct()
    own = F.coalesce("component_id", "vec_id")
    return (
        embeddings.select(F.col(vec_id).alias("vec_id"))
        .join(found, F.col("vec_id") == F.col("found_id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                F.coalesce(own == F.col("vec_id"), F.lit(False)).alias("kept"))
    )
