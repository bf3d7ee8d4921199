"""Near-duplicate vectors with a hierarchical navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. A task builds a shard's graph, audits it with
vectors that lie just within the threshold of stored ones, and widens the search beam until it
finds nearly all of them; the widest beam is the whole shard. Every vector is then searched in
every shard, in blocks, and all hits are checked by cosine in double precision.

A group of copies is never expanded into pairs. Within a shard, linked vectors get one label, and a
vector from elsewhere records how many it links with and one edge for each label among them.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.graph import smallest_reachable
from orderlake.session import stored

COSINE = 0.95
SHARD_VECTORS, LEAST_SHARDS = 50_000, 6
NEIGHBOURS, LEVEL_SHARE, BUILD_BEAM = 16, 16, 32
FIRST_BEAM = 32
EXPANDED = 4
BLOCK = 1024
AUDITED, RECALL = 512, 0.995
SLACK = 1e-4


def _search(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` nodes found for each query and their similarities, best first; -1 for none.

    All queries advance together: each step opens the best few unopened nodes of every query.
    """
    count, lines = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True
    ids = np.full((count, beam), -1, np.int64)
    values = np.full((count, beam), -np.inf, np.float32)
    opened = np.ones((count, beam), bool)
    width = min(entries.shape[1], beam)
    ids[:, :width] = entries[:, :width]
    values[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("qmd,qd->qm", vectors[ids[:, :width]], queries), -np.inf)
    opened[:, :width] = ids[:, :width] < 0
    seen[lines, ids[:, :width]] = True
    while not opened.all():
        best = np.argsort(np.where(opened, np.inf, -values), axis=1)[:, :EXPANDED]
        nodes = np.where(np.take_along_axis(opened, best, 1), -1, np.take_along_axis(ids, best, 1))
        np.put_along_axis(opened, best, True, 1)
        found = np.sort(np.where(nodes[:, :, None] >= 0, near[nodes], -1).reshape(count, -1), axis=1)
        fresh = ~seen[lines, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[lines, found] = True
        similar = np.where(fresh, np.einsum("qmd,qd->qm", vectors[found], queries, optimize=True), -np.inf)
        all_values = np.concatenate([values, similar], axis=1)
        top = np.argsort(-all_values, axis=1)[:, :beam]
        values = np.take_along_axis(all_values, top, 1)
        ids = np.take_along_axis(np.concatenate([ids, np.where(fresh, found, -1)], axis=1), top, 1)
        opened = np.take_along_axis(np.concatenate([opened, ~fresh], axis=1), top, 1)
    return ids, values


def _diverse(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, values: np.ndarray, most: int) -> np.ndarray:
    """Neighbours for each node: close ones that are not closer to a chosen one, then the closest left."""
    order = np.argsort(-values, axis=1)
    candidates, values = np.take_along_axis(candidates, order, 1), np.take_along_axis(values, order, 1)
    among = np.einsum("qad,qbd->qab", vectors[candidates], vectors[candidates], optimize=True)
    usable = (candidates >= 0) & (candidates != own[:, None]) & np.isfinite(values)
    chosen = np.zeros_like(usable)
    for k in range(candidates.shape[1]):
        closest = np.where(chosen, among[:, k], -np.inf).max(axis=1)
        chosen[:, k] = usable[:, k] & (values[:, k] > closest) & (chosen.sum(axis=1) < most)
    rank = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :most]
    picked = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(candidates, rank, 1), -1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def _layer(vectors: np.ndarray, entries_for) -> np.ndarray:
    """Neighbour lists of one layer, built by inserting blocks of nodes into the graph so far."""
    size, most = len(vectors), 2 * NEIGHBOURS
    near = np.full((size, most), -1, np.int64)
    for begin in range(0, size, BLOCK):
        block = np.arange(begin, min(size, begin + BLOCK))
        own = vectors[block] @ vectors[block].T
        np.fill_diagonal(own, -np.inf)
        top = np.argsort(-own, axis=1)[:, :BUILD_BEAM]
        candidates, values = block[top], np.take_along_axis(own, top, 1)
        if begin:
            ids, found = _search(vectors[:begin], near[:begin], vectors[block], entries_for(vectors[block], begin), BUILD_BEAM)
            candidates, values = np.concatenate([candidates, ids], axis=1), np.concatenate([values, found], axis=1)
        near[block, :NEIGHBOURS] = _diverse(vectors, block, candidates, values, NEIGHBOURS)
        # Links run both ways; a node with too many keeps the most diverse.
        source, target = np.repeat(block, NEIGHBOURS), near[block, :NEIGHBOURS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        nodes, starts, counts = np.unique(target[order], return_index=True, return_counts=True)
        for first in range(0, len(nodes), BLOCK):
            part = slice(first, first + BLOCK)
            room = min(int(counts[part].max()), 4 * most)
            steps = np.arange(room)
            back = np.where(steps < counts[part, None], source[order][np.minimum(starts[part, None] + steps, len(order) - 1)], -1)
            together = np.sort(np.concatenate([near[nodes[part]], back], axis=1), axis=1)
            together[:, 1:][together[:, 1:] == together[:, :-1]] = -1
            similar = np.einsum("qmd,qd->qm", vectors[together], vectors[nodes[part]], optimize=True)
            near[nodes[part]] = _diverse(vectors, nodes[part], together, np.where(together >= 0, similar, -np.inf), most)
    return near


@dataclass
class Graph:
    """A shard: ids, unit vectors, their group within the shard, layers from the top, and the beam."""

    ids: np.ndarray
    vectors: np.ndarray
    groups: np.ndarray
    layers: list[np.ndarray]
    beam: int

    def entries(self, queries: np.ndarray, layers: int) -> np.ndarray:
        """Where to enter the layer below the first ``layers``. A layer holds the first nodes of the next."""
        found = np.zeros((len(queries), 1), np.int64)
        for near in self.layers[:layers]:
            found = _search(self.small[: len(near)], near, queries, found, 4)[0]
        return found

    @property
    def small(self) -> np.ndarray:
        return self.__dict__.setdefault("_small", self.vectors.astype(np.float32))

    def links(self, queries: np.ndarray) -> list[np.ndarray]:
        """Positions of all vectors at COSINE or above, for each of a block of queries."""
        if self.beam >= len(self.ids):
            return [np.flatnonzero(row) for row in queries @ self.vectors.T >= COSINE]
        narrow = queries.astype(np.float32)
        ids, values = _search(self.small, self.layers[-1], narrow, self.entries(narrow, len(self.layers) - 1), self.beam)
        found: list[np.ndarray] = []
        for query, near, value in zip(queries, ids, values):
            if value[-1] >= COSINE - SLACK:
                # The beam is full of links, so there may be more: widen it to the whole shard.
                near = np.flatnonzero(self.small @ query.astype(np.float32) >= COSINE - SLACK)
            else:
                near = near[value >= COSINE - SLACK]
            found.append(near[self.vectors[near] @ query >= COSINE])
        return found


def built(ids: np.ndarray, vectors: np.ndarray) -> Graph:
    """The audited graph of a shard, with its vectors grouped by the links among them."""
    draw = np.random.default_rng(len(ids))
    order = draw.permutation(len(ids))
    graph = Graph(ids[order], vectors[order], np.arange(len(ids)), [], FIRST_BEAM)
    sizes = [len(ids)]
    while sizes[0] > BLOCK:
        sizes.insert(0, -(-sizes[0] // LEVEL_SHARE))
    for size in sizes:
        above = len(graph.layers)
        graph.layers.append(_layer(graph.small[:size], lambda q, limit, above=above: np.minimum(graph.entries(q, above), limit - 1)))

    chosen = graph.vectors[draw.choice(len(ids), min(AUDITED, len(ids)), replace=False)]
    noise = draw.normal(size=chosen.shape)
    noise -= (noise * chosen).sum(axis=1, keepdims=True) * chosen
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    level = COSINE + (1 - COSINE) / 10
    probes = level * chosen + (1 - level**2) ** 0.5 * noise
    wanted = (probes @ graph.vectors.T >= COSINE).sum()
    while graph.beam < len(ids) and sum(map(len, graph.links(probes))) < RECALL * wanted:
        graph.beam *= 2

    for begin in range(0, len(ids), BLOCK):
        for node, near in enumerate(graph.links(graph.vectors[begin : begin + BLOCK]), begin):
            joined = np.unique(graph.groups[np.append(near, node)])
            if len(joined) > 1:
                graph.groups[np.isin(graph.groups, joined)] = joined[0]
    return graph


def _unit(embeddings: pd.Series) -> np.ndarray:
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_groups(vectors: DataFrame) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more, and the groups these links connect.

    Takes ``vec_id`` and ``embedding``. Returns a row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id of its group) and ``kept`` (whether it
    is this vector). Vectors that are null, zero or hold null or non-finite components link with
    nothing, nor do those without an id, which are kept. Only vectors of equal length are compared.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    good = given.where("usable and vec_id is not null").select("vec_id", "embedding", F.size("embedding").alias("length"))
    shards = max(LEAST_SHARDS, 1 + good.count() // SHARD_VECTORS)
    dealt = good.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        graph = built(group["vec_id"].to_numpy(), _unit(group["embedding"]))
        return pd.DataFrame({"length": group["length"].iloc[:1], "shard": group["shard"].iloc[:1], "graph": [pickle.dumps(graph)]})

    def look_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int | None]] = []
        if len(left) and len(right):
            graph = pickle.loads(left["graph"].iloc[0])
            ids, queries = right["vec_id"].to_numpy(), _unit(right["embedding"])
            for begin in range(0, len(ids), BLOCK):
                for vec_id, near in zip(ids[begin : begin + BLOCK], graph.links(queries[begin : begin + BLOCK])):
                    heads = graph.ids[np.unique(graph.groups[near])]
                    found += [(vec_id, len(near) if k == 0 else 0, head) for k, head in enumerate(heads)]
        return pd.DataFrame(found, columns=["vec_id", "n", "head"]).astype("int64")

    graphs = stored(dealt.groupBy("length", "shard").applyInPandas(build, "length int, shard long, graph binary"))
    blocks = 1 + good.count() // SHARD_VECTORS
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("piece")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    asked = good.select("*", everywhere).withColumn("piece", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks)))
    keys = ["length", "shard", "piece"]
    hits = stored(
        graphs.select("*", pieces).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(look_up, "vec_id long, n long, head long")
    )
    components = smallest_reachable(hits.select(F.col("vec_id").alias("src"), F.col("head").alias("dst"))).withColumnRenamed("node", "vec_id")
    repeated = good.groupBy("vec_id").agg(F.count("*").alias("times"))
    counts = hits.groupBy("vec_id").agg(F.sum("n").alias("n")).join(repeated, "vec_id").select("vec_id", (F.col("n") / F.col("times") - 1).cast("long").alias("n"))
    known = counts.join(components, "vec_id").withColumn("usable", F.lit(True))
    component = F.coalesce("component_id", "vec_id")
    return given.join(known, ["vec_id", "usable"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link the near-duplicate vectors of ``embeddings`` and mark the one of each group to keep."""
    return vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
