"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size says how often each of its documents should be taken, mostly
a fraction. The whole part is taken outright. The remaining probabilities are settled in pairs:
mass in words moves at random from one document to the other until one of them is taken or not
taken. That keeps every document's expectation and, at each step, the words taken in all, so a
source ends within one document of its target.

Pairs are settled within groups of bounded size. The one document that each group leaves open goes
up to the next level of a tree, until one is left for each source.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_DOCUMENTS = 20_000


def word_count(text: Column) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most_copies: float = MOST_COPIES) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``most_copies`` times its own size.

    What a source cannot take goes to the others by weight, until none is above its limit.
    """
    found = [0.0] * len(sizes)
    open_sources, left = set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        total = sum(weights[k] for k in open_sources)
        full = {k for k in open_sources if left * weights[k] / total > most_copies * sizes[k]}
        for k in full or open_sources:
            found[k] = float(most_copies * sizes[k]) if full else left * weights[k] / total
        if not full:
            break
        left -= sum(found[k] for k in full)
        open_sources -= full
    return found


def _settled(group: pd.DataFrame) -> pd.DataFrame:
    """Settle all documents of a group but one, which keeps a probability between 0 and 1."""
    group = group.sort_values(["doc_id", "size", "mass"], na_position="last", ignore_index=True)
    seed = zlib.crc32(repr(group[["source_rank", "branch", "level"]].iloc[0].tolist()).encode())
    draws = np.random.default_rng(seed).random(len(group)).tolist()
    chances, masses = group["chance"].tolist(), group["mass"].tolist()
    pending = None
    for k, draw in enumerate(draws):
        if not 0 < chances[k] < 1:
            continue
        if not masses[k]:
            chances[k] = float(draw < chances[k])
            continue
        if pending is None:
            pending = k
            continue
        a, b = masses[pending], masses[k]
        up = min(a * (1 - chances[pending]), b * chances[k])
        down = min(a * chances[pending], b * (1 - chances[k]))
        moved = up if draw * (up + down) < down else -down
        for x, change in ((pending, moved / a), (k, -moved / b)):
            chances[x] = min(1.0, max(0.0, chances[x] + change))
            if min(chances[x], 1 - chances[x]) < 1e-9:
                chances[x] = float(round(chances[x]))
        unsettled = [x for x in (pending, k) if 0 < chances[x] < 1]
        pending = unsettled[0] if unsettled else None
    return group.assign(chance=chances)


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``source`` and ``size``. Sources in the order of their names, null last, have
    the ``weights`` in turn. Returns distinct ``doc_id``, ``source`` and ``size`` with
    ``source_size``, ``target`` and ``copies``. Rows that agree in all three columns are taken
    equally often. The totals per source go through the driver; their number is that of sources.
    Equal inputs give equal results, however they are partitioned.
    """
    spark = docs.sparkSession
    units = stored(docs.groupBy("doc_id", "source", "size").agg((F.count("*") * F.col("size")).alias("mass")))
    totals = units.groupBy("source").agg(F.sum("mass"), F.count("*")).collect()
    totals.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in totals]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(totals))], most_copies)
    rates = [t / s if s else 0.0 for t, s in zip(wanted, sizes)]
    recipe = spark.createDataFrame(
        [(r[0], k, sizes[k], wanted[k], int(rates[k]), rates[k] % 1, 1 + r[2] // GROUP_DOCUMENTS) for k, r in enumerate(totals)],
        "name string, source_rank int, source_size long, target double, whole int, chance double, branches long",
    )
    state = units.join(recipe, F.col("source").eqNullSafe(F.col("name"))).drop("name").select(
        "*", F.pmod(F.xxhash64("doc_id", "size"), "branches").alias("branch"), F.lit(0).alias("level")
    )
    branches = max([1, *(1 + r[2] // GROUP_DOCUMENTS for r in totals)])
    done = None
    while True:
        state = stored(state.groupBy("source_rank", "branch").applyInPandas(_settled, state.schema))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        closed = state.where(~is_open)
        done = closed if done is None else done.unionByName(closed)
        state = state.where(is_open)
        if branches == 1:
            break
        branches = 1 + (branches - 1) // GROUP_DOCUMENTS
        state = state.withColumns({"branch": F.floor(F.col("branch") / GROUP_DOCUMENTS), "level": F.col("level") + 1})
    # The last open document of a source is taken with the chance it has left.
    last = (F.pmod(F.xxhash64("doc_id", "size", "source_rank"), F.lit(1 << 30)) / (1 << 30) < F.col("chance")).cast("double")
    return done.unionByName(state.withColumn("chance", last)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken. Needs doc_id, source and text."""
    given = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mixed_copies(given.select("doc_id", "source", "size"))
    chosen = copies.where("copies > 0").select(*(F.col(c).alias(f"{c}_") for c in ("doc_id", "source", "size")), "copies")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in ("doc_id", "source", "size")]
    repeated = F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("taken")
    return given.join(chosen, same).select("document", repeated).select("document.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of ``documents``: its source's size and target, and the words the mix takes of it."""
    docs = stored(
        spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    copies = mixed_copies(docs)
    same = [docs[c].eqNullSafe(copies[c]) for c in ("doc_id", "source", "size")]
    return docs.join(copies, same).select(
        docs["doc_id"], docs["size"], "source_size", "target", (docs["size"] * F.col("copies")).alias("taken"), docs["source"], "copies"
    )
