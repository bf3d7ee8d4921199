"""Hard negatives: for an anchor and a positive, the most similar rows of another label.

Every anchor is compared with all rows, but few pairs need an inner product. A vector is cut into
segments, and each segment is summed up by its mean and its deviation, the length of what is left
without the mean. The inner product of two segments lies within the product of their deviations of
the product of their means times the segment's length. That bounds the score of a pair; pairs that
could still matter get finer segments, and those that remain an exact score.

Anchors are sent to the tasks in blocks of a set size, and each task keeps the best matches of its
own rows, so vectors are never shuffled and only matches travel. The rows are read twice a block:
once for the positives, and once for the negatives that their scores admit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.fixed_point import in_steps, lengths_of, matrix
from orderlake.session import stored

BLOCK_BYTES = 1 << 25
TILE_PAIRS = 1 << 20
# Numbers of segments, from coarse to fine.
LEVELS = (4, 16)
# Above this share of pairs left, one matrix product is cheaper than scoring pairs one by one.
DENSE_SHARE = 0.05
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
MATCHES = "anchor_id long, window int, match_id long, score long"


def segment_summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean, scaled by the root of the segment's length, and deviation of each segment of each row."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    sums = np.add.reduceat(x, edges[:-1], axis=1)
    centred = x - np.repeat(sums / sizes, sizes, axis=1)
    return sums / np.sqrt(sizes), np.sqrt(np.add.reduceat(centred * centred, edges[:-1], axis=1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, in floating point where that loses nothing."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


@dataclass
class Block:
    """Some anchors, with the scores admitted in each of their windows: ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Best:
    """The best matches so far of each anchor and window."""

    def __init__(self, block: Block, count: int):
        self.block, self.count = block, count
        # The lowest score that can still enter a window.
        self.least = block.low.copy()
        self.found = [tuple(np.zeros(0, np.int64) for _ in range(3)) for _ in range(block.low.shape[1])]

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        for window, kept in enumerate(self.found):
            fits = (scores >= self.least[anchors, window]) & (scores <= self.block.high[anchors, window])
            if not fits.any():
                continue
            a, s, i = (np.concatenate([old, new[fits]]) for old, new in zip(kept, (anchors, scores, ids)))
            order = np.lexsort((i, -s, a))
            a, s, i = a[order], s[order], i[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            full = place == self.count - 1
            self.least[a[full], window] = s[full]
            self.found[window] = tuple(values[place < self.count] for values in (a, s, i))

    def batch(self) -> pa.RecordBatch:
        windows = np.repeat(np.arange(len(self.found), dtype=np.int32), [len(a) for a, _, _ in self.found])
        a, s, i = (np.concatenate(parts) for parts in zip(*self.found))
        return pa.RecordBatch.from_pydict({"anchor_id": self.block.ids[a], "window": windows, "match_id": i, "score": s})


def _possible(block: Block, summaries: list, best: _Best, same_label: bool, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
    """Pairs of anchor and row whose bounds admit a score that some window still takes."""
    least, most = best.least.min(axis=1), block.high.max(axis=1)
    pairs = ((block.labels[:, None] == labels) == same_label) & (block.ids[:, None] != ids)
    for level, (means, deviations) in zip(LEVELS, summaries):
        row_means, row_deviations = segment_summaries(x, level)
        if pairs.mean() > DENSE_SHARE:
            middle, reach = means @ row_means.T, deviations @ row_deviations.T
            reach += 1 + 1e-9 * np.abs(middle)
            pairs &= (middle + reach >= least[:, None]) & (middle - reach <= most[:, None])
        else:
            a, r = np.nonzero(pairs)
            middle = np.einsum("ij,ij->i", means[a], row_means[r])
            reach = np.einsum("ij,ij->i", deviations[a], row_deviations[r])
            reach += 1 + 1e-9 * np.abs(middle)
            pairs[a, r] = (middle + reach >= least[a]) & (middle - reach <= most[a])
    return pairs


def _matches(rows: DataFrame, block: Block, count: int, same_label: bool) -> DataFrame:
    """For each anchor and window of the block the ``count`` best rows of the same or of another label."""
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        best = _Best(block, count)
        summaries = [segment_summaries(block.x, level) for level in LEVELS]
        step = max(1, TILE_PAIRS // len(block.ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, labels, x = part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(2))
                pairs = _possible(block, summaries, best, same_label, ids, labels, x)
                a, r = np.nonzero(pairs)
                scores = _products(block.x, x)[a, r] if pairs.mean() > DENSE_SHARE else np.einsum("ij,ij->i", block.x[a], x[r])
                best.add(a, scores, ids[r])
        yield best.batch()

    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "match_id")
    return rows.mapInArrow(match, MATCHES).withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _blocks(anchors: DataFrame, count: int, length: int) -> Iterator[pa.Table]:
    """The anchors, some at a time, each anchor id once."""
    blocks = -(-count * length * 8 // BLOCK_BYTES)
    for k in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k)
        yield chosen.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("v")).select("vec_id", "v.label", "v.x").toArrow().combine_chunks()


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """The rows of another label that are closest to each anchor, but less close than its positives.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored. ``is_anchor`` is a
    condition on ``vec_id``. Scores are inner products of the vectors in steps of 1/256, so they are whole
    numbers; higher ones come first, and of equal ones the smaller ``vec_id``. An anchor's positives are
    its first rows of the same label. Each positive admits negatives that score ``least_percent`` to
    ``most_percent`` of what it does; the first of them are returned: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``. A positive that scores
    below 0 admits none.

    Rows take no part without an id or a label, or if their vector is null, empty or holds a null, a NaN or
    an infinity. Vectors of different lengths are not compared. A row with the anchor's own id is not its
    partner; other rows that share an id count one by one. Of anchors that share an id, the smallest
    label and vector is taken. An empty table gives no rows.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), in_steps("embedding").alias("x"))
    usable = stored(usable.dropna())
    anchors = usable.where(is_anchor)
    found = []
    for length, count in lengths_of(anchors).items():
        alike = usable.where(F.size("x") == length)
        for table in _blocks(anchors.where(F.size("x") == length), count, length):
            if table.num_rows:
                found.append(_block_negatives(alike, table, positives, negatives, least_percent, most_percent))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], NEGATIVES)


def _block_negatives(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    x = matrix(anchors["x"].combine_chunks())
    everything = np.iinfo(np.int64)
    open_window = np.full((len(ids), 1), everything.min), np.full((len(ids), 1), everything.max)
    closest = stored(_matches(rows, Block(ids, labels, x, *open_window), positives, same_label=True))

    # At most ``positives`` rows an anchor. A window that admits nothing has its ends crossed.
    hits = closest.select("anchor_id", "place", "score").toPandas()
    low, high = np.full((len(ids), positives), everything.max), np.full((len(ids), positives), everything.min)
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, hits["anchor_id"], sorter=order)], hits["place"].to_numpy() - 1
    scores = hits["score"].to_numpy()
    low[at], high[at] = -(-scores * least_percent // 100), scores * most_percent // 100
    negative = _matches(rows, Block(ids, labels, x, low, high), negatives, same_label=False)
    positive = closest.select("anchor_id", (F.col("place") - 1).alias("window"), F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return stored(
        negative.join(positive, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
