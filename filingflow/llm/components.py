"""Connected components of links held in a DataFrame, by contraction on the executors.

Every round each vertex moves to the neighbour of smallest priority, and links are rewritten between the
places moved to. Priorities are the ids themselves in even rounds, which contracts a group around its
smallest id at once, and random in odd ones, so that long chains take logarithmically many rounds. Sums run before each shuffle, so a vertex with very many links does
not gather them in one task, and each round's links are cut off with a checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.session import shared_dir


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component_id) for every id in a link; component_id is the smallest id reachable.

    Links with a NULL end are left out, and links of an id with itself only name the id.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    edges = edges.distinct().checkpoint()
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)
        chance = lambda c: F.xxhash64(F.col(c), F.lit(turn)) if turn % 2 else F.lit(0)
        priority = lambda c: F.struct(chance(c).alias("h"), F.col(c).alias("id"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = (
            both.groupBy(F.col("a").alias("at"))
            .agg(F.min(priority("b")).alias("near"))
            .select("at", F.least(F.col("near"), priority("at"))["id"].alias("to"))
            .checkpoint()
        )
        steps.append(step)
        edges = (
            edges.join(step.select(F.col("at").alias("a"), F.col("to").alias("c")), "a")
            .join(step.select(F.col("at").alias("b"), F.col("to").alias("d")), "b")
            .where("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    placed = steps.pop().withColumnRenamed("at", "id")
    while steps:
        onward = placed.select(F.col("id").alias("to"), F.col("to").alias("next"))
        placed = steps.pop().join(onward, "to", "left").select(F.col("at").alias("id"), F.coalesce("next", "to").alias("to"))
    placed = placed.checkpoint()
    least = placed.groupBy("to").agg(F.min("id").alias("component_id"))
    return placed.join(least, "to").select("id", "component_id")
