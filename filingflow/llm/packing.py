"""Packing documents into as few training sequences of one length as possible.

Texts become token ids with an end mark, and only those longer than a sequence are cut. How pieces share
sequences depends on their lengths alone, so it is planned on the number of pieces of each length, which
is small whatever the size of the corpus. Every planned sequence starts with the longest piece left. A
combination of one, two or three lengths that fills the gap exactly is looked up by its sum; if there is
none, the longest piece that fits goes in and the smaller gap is looked up again. The plan is laid out for
as many sequences at once as there are pieces for it.

Pieces are then numbered within their length, in all partitions at once, and each takes the place that
the plan has for its number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.token_ids import TokenIds
from filingflow.session import shared_dir

CAPACITY = 4096
END_ID = 1


class Places(NamedTuple):
    """Pieces number ``first`` up to ``first + times * each`` of one length, ``each`` to a sequence, side by side from ``offset``."""

    length: int
    first: int
    each: int
    times: int
    sequence: int
    offset: int


class Lengths:
    """Numbers of pieces still to be packed by length, with an index of the sums of two lengths."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.sums, self.indexed = np.zeros(len(counts), bool), -1

    def index(self) -> np.ndarray:
        """Which sums two pieces may have; built anew when a length has run out, so it never misses one."""
        lengths = np.flatnonzero(self.left)
        if len(lengths) != self.indexed:
            bits, found = int.from_bytes(np.packbits(self.left > 0, bitorder="little").tobytes(), "little"), 0
            for n in lengths.tolist():
                found |= bits << n
            size = len(self.left)
            held = (found & ((1 << size) - 1)).to_bytes(size // 8 + 1, "little")
            self.sums = np.unpackbits(np.frombuffer(held, np.uint8), count=size, bitorder="little").astype(bool)
            self.indexed = len(lengths)
        return self.sums

    def exact(self, gap: int, left: np.ndarray) -> list[int]:
        """One, two or three of the lengths ``left`` that add up to ``gap``, or none."""
        if left[gap]:
            return [gap]
        if pair := two(gap, left):
            return pair
        third = np.flatnonzero(left[: gap - 1])
        for n in third[self.index()[gap - third]][::-1].tolist():
            left[n] -= 1
            pair = two(gap - n, left)
            left[n] += 1
            if pair:
                return [n, *pair]
        return []


def two(total: int, left: np.ndarray) -> list[int]:
    """Two of the lengths ``left`` that add up to ``total``, as unequal as possible, or none."""
    large = np.flatnonzero(left[:total])
    large = large[2 * large >= total]
    fits = np.flatnonzero(left[total - large] > (2 * large == total))
    return [n := int(large[fits[-1]]), total - n] if len(fits) else []


def planned(counts: np.ndarray) -> list[Places]:
    """Places for ``counts[n]`` pieces of every length n; a sequence holds ``len(counts) - 1``."""
    lengths, used, sequence, plan = Lengths(counts), np.zeros_like(counts), 0, []
    for longest in range(len(counts) - 1, 0, -1):
        while lengths.left[longest]:
            left, gap, content = lengths.left.copy(), len(counts) - 1 - longest, {longest: 1}
            left[longest] -= 1
            while gap and len(fitting := np.flatnonzero(left[: gap + 1])):
                most = int(fitting[-1])
                beyond = min((gap - 1) // most - 2, int(left[most]))  # as many as three pieces can never fill
                filled = [most] * beyond if beyond > 0 else lengths.exact(gap, left) or [most]
                for n in filled:
                    content[n] = content.get(n, 0) + 1
                    left[n] -= 1
                    gap -= n
            times = min(int(lengths.left[n]) // each for n, each in content.items())
            offset = 0
            for n, each in content.items():
                plan.append(Places(n, int(used[n]), each, times, sequence, offset))
                used[n] += times * each
                lengths.left[n] -= times * each
                offset += n * each
            sequence += times
    return plan


def packed(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that each goes into, and its place there.

    Every length must be from 1 to ``capacity``. Sequences have no gap between pieces and no piece twice.
    Rows that repeat are pieces of their own. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    own = F.struct(*(F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")))
    rows = pieces.select(own.alias("piece"), F.col(f"`{length}`").cast("int").alias("n")).checkpoint()
    rows = rows.withColumn("part", F.spark_partition_id())
    parts = rows.groupBy("n", "part").agg(F.count(F.lit(1)).alias("held")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for n, held in parts.groupBy("n").agg(F.sum("held")).collect():
        counts[n] = held
    plan = sorted(planned(counts))
    firsts = np.array([p.length << 44 | p.first for p in plan], np.int64)
    table = np.array(plan, np.int64).reshape(-1, len(Places._fields)).T

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(n: pa.Array, number: pa.Array) -> pa.Array:
        n, number = n.to_numpy().astype(np.int64), number.to_numpy()
        _, first, each, _, sequence, offset = table[:, np.searchsorted(firsts, n << 44 | number, "right") - 1]
        number = number - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + number // each), pa.array(offset + number % each * n)], ["sequence_id", "offset"]
        )

    before = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("n", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("n", "part").orderBy(F.lit(0))) - 1
    numbered = rows.withColumn("inside", inside).join(starts, ["n", "part"])
    return numbered.select("piece", place("n", F.col("start") + F.col("inside")).alias("place")).select("piece.*", "place.*")


def pieces(documents: DataFrame, tokens: TokenIds, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids and an end mark, cut where they exceed a sequence.

    ``start`` counts the document's ids before the piece, and ``ids_crc32`` is the checksum of its ids as
    unsigned 32-bit integers, the lowest byte first. A NULL or empty text is one piece, its end mark.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, piece, starts, lengths, sums = [], [], [], [], []
            for row, ids in tokens.encode(batch["text"]):
                ids = np.append(ids, END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    rows.append(row)
                    piece.append(start // capacity)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")
