"""Near copies among texts: a Jaccard join of word-shingle sets by PartEnum signatures.

Two sets are linked when they share at least four fifths of their union. Sets of a size band differ in
at most ``k`` shingles then. The shingle domain is dealt into groups, enough that one group holds at
most one of the differences, and each group into parts. For every group, all subsets that leave out one
part are enumerated, and each gives a signature: linked sets share at least one. Signatures are joined,
and every pair they bring together is verified, first on small sketches that bound the difference, then on
the whole texts.

Sets of up to ``SMALL`` shingles differ in two at most. Each of them is a part of its own then, and all
ways to leave out so many are enumerated.

For sets of more than ``DOMAIN`` shingles a band looks only at a fixed share of the domain, so that a
long text has no more signatures than a short one, and a signature stands for two shingles at least, as
one alone mostly comes from a passage that unlike texts share. There, a pair at the very threshold is
missed with a chance of about one in 100,000; a pair well above it practically never. On request all of
the domain is looked at, at the price of a signature for every three shingles, and no pair is missed.

Texts with equal sets are one node from the start, so exact copies are never paired.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from filingflow.llm import hashing
from filingflow.llm.components import components
from filingflow.session import shared_dir

SHINGLE = 5
#: Least similarity, as a fraction.
LEAST = (4, 5)
#: Upper end of the largest size band whose whole shingle domain is looked at.
DOMAIN = 128
#: Size up to which similar sets differ in two shingles at most; the upper end of a band.
SMALL = 12
#: Signatures a band has at least.
SIGNATURES = 32
#: Upper ends of the size bands, each about 1.4 times the one before.
ENDS = sorted({ceil(2 ** (k / 2)) for k in range(90)})
ORDER = 0xD6E8FEB86659FD93
SETS = (
    StructType()
    .add("n_shingles", LongType())
    .add("high", LongType())
    .add("low", LongType())
    .add("signatures", ArrayType(LongType()))
    .add("sketch", ArrayType(LongType()))
)
#: Bits of a sketch. Each says whether an odd number of shingles falls on it, so two sets differ in at
#: least as many shingles as their sketches do in bits.
SKETCH = 512
#: Members of one signature that are compared with each other in one task, and sketches compared at a time.
BLOCK, COMPARED = 2048, 1 << 18


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one of none has none."""
    words, _, starts = hashing.word_hashes(column, hashing.SPACED)
    factors = hashing.powers(ORDER, SHINGLE)
    windows = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        windows += words[k : k + len(windows)] * factors[k]
    windows = hashing.mixed(windows)
    found = []
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start >= SHINGLE:
            found.append(np.unique(windows[start : end - SHINGLE + 1]))
        else:
            own = words[start:end]
            found.append(hashing.mixed((own * factors[: len(own)]).sum(keepdims=True, dtype=np.uint64))[: len(own)])
    return found


def bands(size: int) -> list[int]:
    """Upper ends of the size bands where a set looks for partners: its own, and the next if a partner may lie there."""
    own = bisect_left(ENDS, size)
    return ENDS[own : own + 2] if size * LEAST[1] > ENDS[own] * LEAST[0] else [ENDS[own]]


def reduced(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a small set: all of it, and what is left without any one or two shingles where a similar set may lack them."""
    size = len(shingles)
    mixed = hashing.mixed(shingles + np.uint64(SMALL))
    lacking = lambda n: (size - n) * LEAST[1] >= size * LEAST[0]
    found = [np.zeros(1, np.uint64)] if size * LEAST[1] >= (size + 1) * LEAST[0] else []
    if lacking(1):
        found.append(mixed)
    if lacking(2):
        i, j = np.triu_indices(size, 1)
        found.append(mixed[i] + mixed[j])
    return hashing.mixed(mixed.sum(dtype=np.uint64) - np.concatenate([*found, np.zeros(0, np.uint64)]))


def signatures(shingles: np.ndarray, domain: int = DOMAIN) -> np.ndarray:
    """PartEnum signatures of one set of hashes."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    found = [reduced(shingles)] if len(shingles) <= SMALL else []
    for band in bands(len(shingles)):
        if band <= SMALL:
            continue
        own = shingles[shingles <= np.uint64((1 << 64) * domain // band - 1)] if band > domain else shingles
        most = 2 * min(band, domain) * (LEAST[1] - LEAST[0]) // (LEAST[1] + LEAST[0])
        groups = most // 2 + 1
        parts = max(3, SIGNATURES // groups)
        mixed = hashing.mixed(own + np.uint64(band))
        cells = (mixed % np.uint64(groups * parts)).astype(np.int64)
        sums = np.zeros(groups * parts, np.uint64)
        np.add.at(sums, cells, mixed)
        sums, held = sums.reshape(groups, parts), np.bincount(cells, minlength=groups * parts).reshape(groups, parts)
        rest = (sums.sum(1, keepdims=True, dtype=np.uint64) - sums).ravel()
        enough = (held.sum(1, keepdims=True) - held).ravel() >= (2 if band > domain else 0)
        place = np.arange(groups * parts, dtype=np.uint64) + np.uint64(band << 16)
        found.append(hashing.mixed(rest + hashing.mixed(place))[enough])
    return np.concatenate([*found, np.zeros(0, np.uint64)])


def described(text: Column, domain: int = DOMAIN) -> Column:
    """Size, 128-bit digest, signatures and sketch of each text's shingle set."""

    @F.arrow_udf(SETS)
    def describe(column: pa.Array) -> pa.Array:
        sets = shingle_sets(column)
        total = lambda salt: pa.array(
            np.array([hashing.mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        )
        each = [signatures(s, domain) for s in sets]
        ends = np.concatenate([[0], np.cumsum([len(e) for e in each])]).astype(np.int32)
        flat = np.concatenate([*each, np.zeros(0, np.uint64)]).view(np.int64)
        odd = [np.packbits(np.bincount((s % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1) for s in sets]
        sketches = np.concatenate([*odd, np.zeros(0, np.uint8)]).astype(np.uint8).view(np.int64)
        places = np.arange(len(sets) + 1, dtype=np.int32) * (SKETCH // 64)
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()), total(1), total(2),
                pa.ListArray.from_arrays(ends, flat), pa.ListArray.from_arrays(places, sketches),
            ],
            ["n_shingles", "high", "low", "signatures", "sketch"],
        )

    return describe(text)


@F.arrow_udf(BooleanType())
def alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts share at least ``LEAST`` of the union of their shingles."""
    both = [
        (len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y))
        for x, y in zip(shingle_sets(a), shingle_sets(b))
    ]
    return pa.array([common > 0 and LEAST[1] * common >= LEAST[0] * (total - common) for common, total in both])


def similar_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", exact: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: the group of near copies that each text belongs to.

    ``component_id`` is the smallest id reachable over links. NULL and empty texts have no shingles and
    link with nothing. Rows that repeat an id are one document with several texts; a NULL id keeps a
    NULL ``component_id``. Other columns are not read. ``exact`` looks at all shingles of long texts too.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = rows.select("doc_id", described(F.col("text"), 1 << 62 if exact else DOMAIN).alias("set")).select("doc_id", "set.*").checkpoint()
    nodes = (
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy("high", "low", F.col("n_shingles").alias("n"))
        .agg(F.min("doc_id").alias("node"), F.first("signatures").alias("signatures"))
    )
    same = Window.partitionBy("signature")
    shared = (
        nodes.select(F.struct("node", "n").alias("own"), F.explode("signatures").alias("signature"))
        .select("own", "signature", F.min("own").over(same).alias("first"), F.max("own").over(same).alias("last"), F.count("own").over(same).alias("members"))
        .where("first <> last")
        .select("own", "signature", "first", "members")
        .checkpoint()
    )
    wanted = shared.select(F.col("own.node").alias("doc_id")).distinct().join(sets.select("doc_id", "sketch"), "doc_id")
    texts = rows.join(wanted, "doc_id").checkpoint()
    groups = components(verified(shared.select(F.col("first").alias("x"), F.col("own").alias("y")), texts), "a", "b")
    groups = groups.select(F.col("id").alias("node"), F.col("component_id").alias("at")).checkpoint()
    # The first member of a signature was compared with all others, so two members need no second look.
    apart = (
        shared.where("members > 2").select("signature", "own.*").join(groups, "node", "left").withColumn("at", F.coalesce("at", "node"))
        .select("*", F.min("at").over(same).alias("least"), F.max("at").over(same).alias("most"))
        .where("least <> most")
        .select("signature", "node", "n", "at")
        .join(texts.select(F.col("doc_id").alias("node"), "sketch"), "node")
    )
    rest = verified(close_pairs(apart), texts)
    for end in ("a", "b"):
        placed = groups.select(F.col("node").alias(end), F.col("at").alias(f"at_{end}"))
        rest = rest.join(placed, end, "left").withColumn(f"at_{end}", F.coalesce(f"at_{end}", end))
    merged = components(rest, "at_a", "at_b").withColumnRenamed("id", "at")
    return (
        sets.select("doc_id", "n_shingles", "high", "low")
        .join(nodes.select("high", "low", F.col("n").alias("n_shingles"), "node"), ["high", "low", "n_shingles"], "left")
        .join(groups, "node", "left")
        .withColumn("at", F.coalesce("at", "node", "doc_id"))
        .join(merged, "at", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "at").alias("component_id"))
    )


def close_pairs(members: DataFrame) -> DataFrame:
    """Pairs (x, y) that share a signature, lie in different groups so far (``at``) and have close sketches.

    Sketches are compared inside the tasks, so only close pairs become rows. A signature with more than
    ``BLOCK`` members is compared block by block in several tasks.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("signature")) / BLOCK).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("signature", F.least("block", "other"), F.greatest("block", "other")).alias("place"), "node", "n", "at", "sketch"
    )
    found = met.repartition("place").sortWithinPartitions("place").mapInArrow(compared, "a long, n_a long, b long, n_b long")
    end = lambda name: F.struct(F.col(name).alias("node"), F.col(f"n_{name}").alias("n"))
    return found.select(end("a").alias("x"), end("b").alias("y"))


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The close pairs among rows of one ``place``, which arrive one after the other."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        places = rows["place"].to_numpy()
        whole = int(np.searchsorted(places, places[-1])) if len(places) else 0
        yield from close_rows(rows.slice(0, whole))
        held = rows.slice(whole)
    if held:
        yield from close_rows(held)


def close_rows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The close pairs among rows sorted by ``place``, about ``COMPARED`` comparisons at a time."""
    if len(rows) < 2:
        return
    places, node, n, at = (rows[c].to_numpy() for c in ("place", "node", "n", "at"))
    sketch = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    later = np.searchsorted(places, places, "right") - np.arange(len(rows)) - 1  # rows of the same place still to come
    sums = np.concatenate([[0], np.cumsum(later)])
    start = 0
    while start < len(rows):
        end = max(start + 1, int(np.searchsorted(sums, sums[start] + COMPARED, "right")) - 1)
        a = np.repeat(np.arange(start, end), later[start:end])
        b = a + 1 + np.arange(len(a)) - (sums[a] - sums[start])
        near = (at[a] != at[b]) & (np.minimum(n[a], n[b]) * LEAST[1] >= np.maximum(n[a], n[b]) * LEAST[0])
        a, b = a[near], b[near]
        differing = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
        near = differing * (LEAST[1] + LEAST[0]) <= (n[a] + n[b]) * (LEAST[1] - LEAST[0])
        a, b = a[near], b[near]
        a, b = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[a], n[a], node[b], n[b])], ["a", "n_a", "b", "n_b"])
        start = end


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts are alike, among pairs of nodes ``x`` and ``y`` with their set sizes."""
    near = F.least("x.n", "y.n") * LEAST[1] >= F.greatest("x.n", "y.n") * LEAST[0]
    pairs = pairs.where(near & (F.col("x") != F.col("y"))).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), (F.col("x.n") + F.col("y.n")).alias("n")
    )
    side = lambda name, column: texts.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda n, x: n + x)
    possible = differing * (LEAST[1] + LEAST[0]) <= F.col("n") * (LEAST[1] - LEAST[0])
    close = pairs.distinct().join(side("a", "sketch"), "a").join(side("b", "sketch"), "b").where(possible).select("a", "b")
    both = close.join(side("a", "text"), "a").join(side("b", "text"), "b")
    return both.where(alike("text_a", "text_b")).select("a", "b").distinct().checkpoint()
