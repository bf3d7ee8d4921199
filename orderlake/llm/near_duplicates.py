"""Near-duplicate documents by HyperMinHash signatures, confirmed on whole shingle sets.

1. Every text becomes a set of five-word shingles. One pass keeps the smallest hash of each of 180
   buckets as a 16-bit register: its count of leading zeros and its next ten bits.
2. Texts with equal sets form one class; only one document of a class goes on.
3. Registers are banded, by as many as let all bands of a pair at the least similarity differ with a
   chance below one in a million: six at 0.85, five at 0.8. Buckets are never expanded into pairs.
4. Among the classes that share a band, shingles that only one class has are counted. A class with
   too many of them cannot reach the similarity with any other and is left out, which is exact.
5. In each band the class with the fewest such shingles is the hub, and the others are compared
   with it: first on registers, corrected for chance collisions, then on whole sets.
6. Where that leaves a cluster in several parts, every class outside its largest part is compared
   with the whole cluster, block by block, so no link between two parts is lost.

Everything between documents travels as rows of Spark tables in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.words import NOT_WHITE_SPACE, hashed_words, mixed, windows
from orderlake.operators.graph import smallest_reachable
from orderlake.session import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
CORPUS_SIMILARITY_PERCENT = 80
REGISTERS = 180
MISSED_PAIRS = 1e-6
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
MEMBERS_PER_BLOCK = 2000
_EDGES = (np.arange(REGISTERS, dtype=object) * (1 << 64) // REGISTERS).astype(np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word runs, in lower case for A-Z.

    A text of fewer words is one shingle; one without words has none.
    """
    for words in hashed_words(texts, NOT_WHITE_SPACE, lower=True):
        runs = windows(words.hashes, SHINGLE_WORDS)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(runs[begin : end - SHINGLE_WORDS + 1])
            else:
                yield windows(words.hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of 64-bit hashes."""
    first = np.searchsorted(shingles, _EDGES)
    after = np.append(first[1:], len(shingles))
    smallest = shingles[np.minimum(first, len(shingles) - 1)] - _EDGES
    # A float's exponent is the place of the highest bit, and its fraction holds the bits that follow.
    fraction, exponent = np.frexp(smallest.astype(np.float64) + 1)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    packed = ((64 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | np.minimum(mantissa, 1023).astype(np.uint16)
    return np.where(first < after, packed, EMPTY)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixes, registers = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64)))
            mixes.append(int(np.bitwise_xor.reduce(mixed(shingles)))) if len(shingles) else mixes.append(0)
            registers.append(registers_of(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixes, np.uint64).view(np.int64)),
                pa.array(registers, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_sum", "set_mix", "registers"],
        )


def registers_per_band(percent: int) -> int:
    """The most registers a band can have so that pairs of this similarity nearly always share one."""
    fits = [
        size for size in range(1, REGISTERS + 1)
        if REGISTERS % size == 0 and (1 - (percent / 100) ** size) ** (REGISTERS // size) < MISSED_PAIRS
    ]
    if not fits:
        raise ValueError(f"{REGISTERS} registers do not find pairs that are {percent}% the same")
    return max(fits)


def _bands(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = registers_per_band(percent)
    bands = REGISTERS // size

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each band of each class that has a shingle in it."""
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, bands, size)
            keys = np.arange(bands, dtype=np.uint64)[None, :] + np.uint64(1)
            for k in range(size):
                keys = mixed(keys ^ table[:, :, k].astype(np.uint64))
            filled = (table != EMPTY).any(axis=2)
            nodes = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), bands).reshape(-1, bands)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[filled]), pa.array(keys[filled].view(np.int64))], ["node", "band"])

    return banded


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.view(np.int64) for x in shingle_sets(batch.column(1))]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["node", "shingles"])


def _likely(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    least = percent / 100

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose registers allow the similarity, five standard errors below it at the least."""
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 3))
            used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
            equal = ((a == b) & (a != EMPTY)).sum(axis=1)
            chance = 1 / (3 << MANTISSA_BITS)  # two different minima agree in zeros and mantissa about this often
            estimate = (equal / used - chance) / (1 - chance)
            yield batch.filter(pa.array(estimate >= least - 5 * np.sqrt(least * (1 - least) / used) - 1 / used))

    return likely


def _linked_in_block(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def linked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Links between the left classes and right classes of other components, on whole sets."""
        found: list[tuple[int, int]] = []
        if len(left) and len(right):
            values, ids = np.unique(np.concatenate(list(right["shingles"])), return_inverse=True)
            sizes = right["shingles"].map(len).to_numpy()
            begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            nodes, parts = right["node"].to_numpy(), right["component_id"].to_numpy()
            for node, part, shingles in zip(left["node"], left["component_id"], left["shingles"]):
                at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                has = np.zeros(len(values), np.int32)
                has[at[values[at] == shingles]] = 1
                common = np.add.reduceat(has[ids], begins)
                close = (100 * common >= percent * (sizes + len(shingles) - common)) & (parts != part)
                found += [(node, other) for other in nodes[close]]
        return pd.DataFrame(found, columns=["src", "dst"]).astype("int64")

    return linked


def _links_between_parts(clusters: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect what ``links`` leave apart within a cluster."""
    parts = smallest_reachable(links)
    members = clusters.join(parts, "node", "left").select("cluster", "node", F.coalesce("component_id", "node").alias("component_id"))
    sizes = members.groupBy("cluster", "component_id").count()
    most = sizes.groupBy("cluster").agg(
        F.max(F.struct("count", "component_id")).alias("top"), F.sum("count").alias("members"), F.count("*").alias("parts")
    )
    split = most.where("parts > 1").select(
        "cluster",
        F.col("top.component_id").alias("largest"),
        F.ceil(F.col("members") / MEMBERS_PER_BLOCK).alias("blocks"),
        F.ceil((F.col("members") - F.col("top.count")) / MEMBERS_PER_BLOCK).alias("outer_blocks"),
    )
    placed = stored(members.join(split, "cluster").join(sets.select("node", "shingles"), "node"))
    place, first = F.xxhash64("node"), F.lit(0).cast("long")
    outer = placed.where("component_id != largest").select(
        "cluster", "node", "component_id", "shingles",
        F.pmod(place, "outer_blocks").alias("i"), F.explode(F.sequence(first, F.col("blocks") - 1)).alias("j"),
    )
    all_members = placed.select(
        "cluster", "node", "component_id", "shingles",
        F.explode(F.sequence(first, F.col("outer_blocks") - 1)).alias("i"), F.pmod(place, "blocks").alias("j"),
    )
    keys = ["cluster", "i", "j"]
    return outer.groupBy(*keys).cogroup(all_members.groupBy(*keys)).applyInPandas(_linked_in_block(percent), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Connected groups of documents whose shingle sets are at least ``percent`` % the same.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns a row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` of the group) and ``kept``
    (whether it is this document). Texts that are null or have no words link with nothing. Rows
    that share a ``doc_id`` belong to one group. Rows without a ``doc_id`` are kept, with a null
    ``component_id``. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = stored(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_sum long, set_mix long, registers binary")
    )
    same_set = ["n_shingles", "set_sum", "set_mix"]
    worded = signatures.where("doc_id is not null and n_shingles > 0")
    classes = stored(worded.groupBy(*same_set).agg(F.min("doc_id").alias("node")))
    chosen = stored(
        worded.withColumnRenamed("doc_id", "node").join(classes, ["node", *same_set], "left_semi").select("node", "n_shingles", "registers")
    )

    bands = chosen.select("node", "registers").mapInArrow(_bands(percent), "node long, band long")
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = stored(bands.join(shared.select("band"), "band", "left_semi"))
    candidates = members.select("node").distinct()
    sets = stored(
        texts.withColumnRenamed("doc_id", "node")
        .join(candidates, "node", "left_semi")
        .mapInArrow(_sets, "node long, shingles array<long>")
        .dropDuplicates(["node"])
    )
    lonely = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("other"))
        .where("node = other")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    linkable = stored(
        sets.select("node", F.size("shingles").alias("n"))
        .join(lonely, "node", "left")
        .select("node", (F.coalesce("own", F.lit(0)) / F.col("n")).alias("own_share"))
        .where(F.col("own_share") <= 1 - percent / 100 + 1e-9)
    )

    banded = members.join(linkable, "node")
    hubs = banded.groupBy("band").agg(F.min(F.struct("own_share", "node")).alias("hub"))
    pairs = stored(
        banded.join(hubs, "band").select(F.col("node").alias("src"), F.col("hub.node").alias("dst")).where("src != dst").distinct()
    )
    registers = chosen.select("node", "registers").dropDuplicates(["node"])
    likely = (
        pairs.join(registers.toDF("src", "a"), "src").join(registers.toDF("dst", "b"), "dst").select("src", "dst", "a", "b")
        .mapInArrow(_likely(percent), "src long, dst long, a binary, b binary")
    )
    common = F.size(F.array_intersect("x", "y"))
    links = stored(
        likely.select("src", "dst")
        .join(sets.toDF("src", "x"), "src")
        .join(sets.toDF("dst", "y"), "dst")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
        .select("src", "dst")
    )
    clusters = smallest_reachable(pairs).withColumnRenamed("component_id", "cluster")
    more = _links_between_parts(clusters, links, sets, percent)

    own = worded.join(classes, same_set).select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    groups = smallest_reachable(links.unionByName(more).unionByName(own.where("src != dst")))
    component = F.coalesce("component_id", "doc_id")
    return (
        signatures.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = CORPUS_SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``; all columns as they came.

    Of rows that share a ``doc_id`` and text one stays; unlike texts under one ``doc_id`` all stay or go
    together. Rows without a ``doc_id`` all stay.
    """
    groups = stored(near_duplicate_groups(docs, percent).where("doc_id is not null").select("doc_id", "kept"))
    left_out = groups.where("not kept").select("doc_id").distinct()
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)
    once = docs.join(left_out.unionByName(repeated), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents of the ``documents`` table and mark the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
