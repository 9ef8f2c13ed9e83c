"""Groups connected by links, however long the chains between their members.

Links are moved towards the smallest id of each group until every member is linked to it alone. A round
first links each vertex's larger neighbours to its smallest one, then its smaller ones, which halves the
length of chains. Each round is cut off with a checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.session import shared_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (at, near): every ``near``, and ``at`` itself, linked to the smallest id among them."""
    least = links.groupBy("at").agg(F.least(F.min("near"), F.first("at")).alias("least"))
    return links.join(least, "at")


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, least) for every id in a link; ``least`` is the smallest id that links lead to, itself included.

    Ids may be of any type with an order, structs too. Links with a NULL end are left out.
    """
    shared_dir(links.sparkSession)
    named = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null").distinct().checkpoint()
    ids = named.select(F.col("a").alias("id")).union(named.select("b")).distinct()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("at", "near").cast("decimal(38,0)")))
    edges = named.where("a <> b").select(F.greatest("a", "b").alias("at"), F.least("a", "b").alias("near")).distinct()
    before = None
    while (now := edges.agg(state).first()[0]) != before:
        before = now
        both = edges.union(edges.select("near", "at"))
        larger = _to_smallest(both).where("near > at").select(F.col("near").alias("at"), F.col("least").alias("near")).distinct()
        smaller = _to_smallest(larger)
        moved = smaller.select("near", "least").union(smaller.select("at", "least")).toDF("at", "near")
        edges = moved.where("at <> near").distinct().checkpoint()
    return ids.join(edges, F.col("id") == F.col("at"), "left").select("id", F.coalesce("near", "id").alias("least"))


def shared_value_networks(rows: DataFrame, scope: str, member: str, value: Column) -> DataFrame:
    """(scope, member, network_id, members): members that share a value within a scope, directly or through others.

    ``network_id`` is a network's smallest member and ``members`` its size; scopes never mix. A member
    whose values are all NULL is a network of its own. Everyone with a value is linked to the smallest
    member that has it, so a value of many members makes no more links than it has members.
    """
    named = rows.select(F.struct(F.col(scope).alias("scope"), F.col(member).alias("member")).alias("own"), value.alias("value")).distinct()
    named = named.checkpoint()
    valued = named.where(F.col("value").isNotNull())
    first = valued.groupBy(F.col("own.scope").alias("scope"), "value").agg(F.min("own").alias("first"))
    links = valued.withColumn("scope", F.col("own.scope")).join(first, ["scope", "value"]).select("own", "first")
    members = named.select("own").distinct().join(connected(links, "own", "first"), F.col("own") == F.col("id"), "left")
    members = members.select("own", F.coalesce("least", "own").alias("least"))
    sizes = members.groupBy("least").agg(F.count(F.lit(1)).alias("members"))
    return members.join(sizes, "least").select(
        F.col("own.scope").alias(scope), F.col("own.member").alias(member), F.col("least.member").alias("network_id"), "members"
    )
