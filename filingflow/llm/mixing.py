"""Interleaving sources to target weights by proportionate fair scheduling.

Each source's documents are dealt into blocks of about equal size, and time into slots of one block. Block
k of a source with share w of the total weight may not come before slot k / w and has to come before slot
(k + 1) / w. Slots go to the released block with the earliest deadline, which meets every deadline. So
after any number of slots each source is less than one block off its exact share, however long the run.

Blocks grow with the corpus once there are ``BLOCKS`` of them, so the schedule stays small. One row per
source passes through Spark's driver.
"""

from __future__ import annotations

import heapq
from collections import Counter
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents in a block, on average, and the number of blocks from which on they hold more.
BLOCK, BLOCKS = 64, 1 << 18
MIX_COLUMNS = ("mix_source", "mix_block", "mix_slot")


def schedule(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """The slots of each source's blocks. A source that has run out leaves its share to the others."""
    if min(weights, default=1) <= 0:
        raise ValueError("weights must be positive")
    ratios = [float(w).as_integer_ratio() for w in weights]
    unit = max((d for _, d in ratios), default=1)  # denominators are powers of two
    parts = [n * (unit // d) for n, d in ratios]
    total = sum(parts)
    slots: list[list[int]] = [[] for _ in weights]
    waiting = [(0, s) for s, n in enumerate(blocks) if n]
    ready: list[tuple[int, int]] = []
    time = slot = 0
    while waiting or ready:
        if not ready:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * total // parts[s]), s))
        s = heapq.heappop(ready)[1]
        slots[s].append(slot)
        slot, time = slot + 1, time + 1
        if len(slots[s]) < blocks[s]:
            heapq.heappush(waiting, (len(slots[s]) * total // parts[s], s))
    return slots


def source_sizes(documents: DataFrame, source: str = "source") -> dict[str, int]:
    """Documents of each source."""
    return {r[0]: r[1] for r in documents.where(F.col(source).isNotNull()).groupBy(source).count().collect()}


def mixed(documents: DataFrame, weights: dict[str, float], other: float, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``documents`` with the columns ``mix_source``, ``mix_block`` and ``mix_slot``, sorted by slot.

    Sources without a weight, and a NULL source, share the weight ``other`` as one source whose
    ``mix_source`` is NULL. Every row stays, once. Rows that repeat an id fall into one block. Columns of
    ``documents`` named like the new ones are replaced.
    """
    named = {r[0]: (r[0] if r[0] in weights else None, r[1]) for r in documents.groupBy(source).count().collect()}
    sizes: Counter[str | None] = Counter()
    for s, n in named.values():
        sizes[s] += n
    size = max(BLOCK, ceil(sum(sizes.values()) / BLOCKS))
    slots = schedule([other if s is None else weights[s] for s in sizes], [ceil(n / size) for n in sizes.values()])
    by_source = dict(zip(sizes, slots))
    rows = {
        "key": pa.array(named, pa.string()),
        "mix_source": pa.array([s for s, _ in named.values()], pa.string()),
    }
    sources = documents.sparkSession.createDataFrame(pa.table(rows))
    planned = documents.sparkSession.createDataFrame(
        pa.table({"mixed": pa.array(by_source, pa.string()), "slots": pa.array(by_source.values(), pa.list_(pa.int32()))})
    )
    sources = sources.join(planned, F.col("mix_source").eqNullSafe(F.col("mixed")))
    kept = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c.lower() not in MIX_COLUMNS))
    held = documents.select(kept.alias("document"), F.col(doc_id).alias("id"), F.col(source).alias("source"))
    return (
        held.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("key")))
        .withColumn("mix_block", F.pmod(F.xxhash64("id"), F.size("slots").cast("long")))
        .select("document", "id", "mix_source", "mix_block", F.get("slots", F.col("mix_block").cast("int")).cast("long").alias("mix_slot"))
        .sort("mix_slot", F.xxhash64("id", F.lit(1)))
        .select("document.*", *MIX_COLUMNS)
    )
