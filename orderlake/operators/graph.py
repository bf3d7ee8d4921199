"""Connected components of a graph by alternating large-star and small-star steps.

Each step points a node's neighbours at the smallest id around them, so chains shorten by about
half a round and the number of rounds grows with the logarithm of the longest chain. Rounds repeat
until the edges no longer change; there is no limit on them. Each round's edges are written to the
shared checkpoint folder, so a lost executor costs one round and not a replay of all of them.
Only minima are aggregated per node (partly before the shuffle); neighbours are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored


def chat_edges(messages: DataFrame) -> DataFrame:
    """Distinct (customer, courier) pairs of chat messages with both ids present."""
    return (
        messages.where(F.col("customer_id").isNotNull() & F.col("courier_id").isNotNull())
        .select(F.col("customer_id").alias("src"), F.col("courier_id").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest id among the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("best"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.least("src", "best").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; edges run from large to small."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("best"))
    moved = edges.join(smallest, "src").select(F.col("dst").alias("src"), F.col("best").alias("dst"))
    return moved.where(F.col("src") != F.col("dst")).unionByName(smallest.withColumnRenamed("best", "dst")).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (bigint columns ``src``, ``dst``): ``node`` and ``component_id``.

    ``component_id`` is the smallest id reachable from the node, itself included. Rows with a null
    end are ignored; a node that only has an edge to itself is its own component.
    """
    given = stored(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    links = given.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    before = None
    while True:
        links = stored(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = given.select(F.col("src").alias("node")).unionByName(given.select(F.col("dst").alias("node"))).distinct()
    return nodes.join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component_id")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per user of ``edges`` (columns ``src``, ``dst``): ``user_id`` and ``component_id``."""
    return smallest_reachable(edges).withColumnRenamed("node", "user_id")
