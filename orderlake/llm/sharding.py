"""Shards of near equal size by histogram sort.

Every row gets a 64-bit sort key. Splitters between shards are found without sorting: each round
counts the exact bytes below a set of probes in every partition and adds the counts up, then
probes again between the two nearest ones, until each splitter meets its tolerance. After that one
exchange moves every row to its place.

The upper bits of the key come from the text and the lower ones from the document id, so equal
texts lie side by side. Shards are cut between texts, and through a group of equal ones only where
keeping it whole would leave the sizes uneven.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import stored

SHARDS = 8
TOLERANCE = 0.001
# A shard may be off by this share of its size to keep equal texts together.
WHOLE_GROUPS = 0.01
RANGE_BYTES = 64 << 20
PROBES = 32
ID_BITS = 23
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def _counts(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows in each interval between sorted ``probes``, counted where the rows are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(totals[0], at, batch["size"].to_numpy())
            np.add.at(totals[1], at, 1)
        used = np.flatnonzero(totals[1])
        yield pd.DataFrame({"interval": used, "bytes": totals[0][used], "n": totals[1][used]})

    summed = sizes.mapInPandas(count, "interval long, bytes long, n long").groupBy("interval").agg(F.sum("bytes"), F.sum("n"))
    found = np.zeros((2, len(probes) + 1), np.int64)
    for interval, size, rows in summed.collect():
        found[:, interval] = size, rows
    return found[0], found[1]


def splitters(sizes: DataFrame, shards: int, pieces: int, total: int) -> np.ndarray:
    """Sorted keys that cut the rows into ``shards * pieces`` ranges.

    Between shards the bytes below a key differ from the ideal by at most TOLERANCE of a shard, or by
    WHOLE_GROUPS where equal texts stay together; within a shard by a quarter of a range. Where a
    single key is larger than that, the nearest cut beside it is taken.
    """
    count = shards * pieces
    goals = [total * k / count for k in range(1, count)]
    slack = [total / shards * TOLERANCE if k % pieces == 0 else total / count / 4 for k in range(1, count)]
    # For each goal: the nearest keys below and above it, and the bytes below these keys.
    near = [[LEAST, 0, MOST, total] for _ in goals]
    while True:
        probes = set()
        for k, ((low, below, high, above), goal, free) in enumerate(zip(near, goals, slack), 1):
            # The first keys of texts strictly between the two; without one, they part a single text.
            first, last = (low >> ID_BITS) + 1, (high - 1) >> ID_BITS
            if first > last and k % pieces == 0:
                free = max(free, total / shards * WHOLE_GROUPS)
            if min(goal - below, above - goal) > free and high - low > 1:
                if first <= last:
                    probes.update((first + (last - first) * i // (PROBES - 1)) << ID_BITS for i in range(PROBES))
                else:
                    probes.update(max(low + 1, low + (high - low) * i // (PROBES + 1)) for i in range(1, PROBES + 1))
        if not probes:
            break
        keys = sorted(probes)
        bytes_below = np.cumsum(_counts(sizes, np.array(keys, np.int64))[0])[:-1]
        for place, at in zip(near, np.searchsorted(bytes_below, goals, side="right").tolist()):
            if at and keys[at - 1] > place[0]:
                place[:2] = keys[at - 1], int(bytes_below[at - 1])
            if at < len(keys) and keys[at] < place[2]:
                place[2:] = keys[at], int(bytes_below[at])
    return np.maximum.accumulate(
        np.array([low if goal - below <= above - goal else high for (low, below, high, above), goal in zip(near, goals)], np.int64)
    )


def into_shards(rows: DataFrame, size: Column, text_hash: Column, row_hash: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    The sum of ``size`` is near equal in all shards. ``text_hash`` and ``row_hash`` are 64-bit
    hashes: rows that agree in the first stay together, and the second orders them. Columns of the
    rows named shard or slot are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    low_bits = (1 << ID_BITS) - 1
    key = text_hash.bitwiseAND(F.lit(~low_bits)).bitwiseOR(row_hash.bitwiseAND(F.lit(low_bits)))
    keyed = rows.drop("shard", "slot").select(F.struct("*").alias("row"), size.cast("long").alias("size"), key.alias("key"))
    sizes = stored(keyed.select("size", "key"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    pieces = 1 + total // (shards * RANGE_BYTES)
    cuts = splitters(sizes, shards, pieces, total)
    counts = _counts(sizes, cuts)[1].reshape(shards, pieces)
    offsets = (np.cumsum(counts, axis=1) - counts).ravel()
    sent = spark.sparkContext.broadcast((cuts, offsets))

    @F.pandas_udf("range long, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(sent.value[0], keys.to_numpy(), side="right")
        return pd.DataFrame({"range": at, "before": sent.value[1][at]})

    placed = keyed.withColumn("place", place("key"))
    order = F.row_number().over(Window.partitionBy("place.range").orderBy("key", "size"))
    return placed.select(
        "row.*", F.floor(F.col("place.range") / pieces).cast("int").alias("shard"), (F.col("place.before") + order - 1).alias("slot")
    )


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one more for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Documents in ``shards`` shards of near equal size. Needs the columns doc_id and text."""
    return into_shards(docs, text_size(F.col("text")), F.xxhash64("text"), F.xxhash64("doc_id"), shards)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of ``documents``: its shard out of eight and its place there."""
    text = F.col("text")
    docs = stored(
        spark.read.parquet(f"{source_dir}/documents.parquet").select(
            "doc_id", text_size(text).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
        )
    )
    found = into_shards(docs, F.col("size"), F.col("text_hash"), F.xxhash64("doc_id"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
