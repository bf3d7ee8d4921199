"""Removal of passages that already occur earlier in the corpus, down to the word.

A window is a run of 20 words. Most windows occur once, and a count-min sketch finds out cheaply
which: every partition counts the anchors of its windows, the partition sketches are merged, and a
window whose anchor is counted once cannot repeat. A window's anchor is the run of eight words in
it with the smallest hash, so windows that are equal have equal anchors, and about one position in
seven is counted. Estimates are never too low, so no repeated window is lost.

A second pass groups the windows that may repeat by a 128-bit hash and finds the first document of
each. The last pass joins these back to the documents and removes every word covered by a window
that started earlier. A sketch too small for its input only sends more windows to the second pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.words import NOT_WHITE_SPACE, Words, hashed_words, windows
from orderlake.session import stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
ANCHORS = WINDOW_WORDS - ANCHOR_WORDS + 1
BLOCK_CELLS = 1 << 23
MAX_CELLS = 1 << 28
MERGED_AT_ONCE = 64
MERGED_CELLS = 1 << 21


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over each run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the anchor hash of each window, and the hashes to count for them."""
    if len(words.hashes) < WINDOW_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = windows(words.hashes, ANCHOR_WORDS)
    smallest = _sliding(runs, ANCHORS, np.minimum)
    whole = np.ones(len(smallest), bool)
    for end in words.bounds[1:]:
        whole[max(0, end - WINDOW_WORDS + 1) : end] = False
    # A run is counted if it is the smallest of any whole window around it.
    padded = np.zeros(len(runs) + ANCHORS - 1, np.uint64)
    padded[ANCHORS - 1 : ANCHORS - 1 + len(smallest)] = np.where(whole, smallest, 0)
    counted = runs == _sliding(padded, ANCHORS, np.maximum)
    starts = np.flatnonzero(whole)
    return starts, smallest[starts], runs[counted]


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's cell in each of the two rows of the sketch."""
    mask = np.uint64(cells - 1)
    return (anchors & mask).astype(np.int64), ((anchors >> np.uint64(32)) & mask).astype(np.int64)


def _packed(bits: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _counted(once: np.ndarray, again: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cells counted at all, and those counted more than once, after ``more`` have been added."""
    cells, times = np.unique(np.concatenate([once, again, *more]), return_counts=True)
    return cells, cells[times > 1]


def _sketches(cells: int):
    """A function that gives the sketch of a partition: cells counted once, and more than once.

    Only occupied cells are held, so a task's memory follows its texts and not the size of the sketch.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = again = np.zeros(0, np.uint32)
        more, waiting = [], 0
        for batch in batches:
            for words in hashed_words(batch.column(0), NOT_WHITE_SPACE):
                first, second = _cells(_anchored(words)[2], cells)
                more += [first.astype(np.uint32), (second + cells).astype(np.uint32)]
                waiting += 2 * len(first)
                if waiting > max(MERGED_CELLS, len(once)):
                    once, again = _counted(once, again, more)
                    more, waiting = [], 0
        once, again = _counted(once, again, more)
        part, size = TaskContext.get().partitionId(), min(cells, BLOCK_CELLS)
        for k in np.unique(once // size).tolist():
            bits = np.zeros((2, size), bool)
            for row, occupied in zip(bits, (once, again)):
                begin, end = np.searchsorted(occupied, [k * size, (k + 1) * size])
                row[occupied[begin:end] - k * size] = True
            yield pa.RecordBatch.from_pydict({"block": [k], "part": [part], "once": [_packed(bits[0])], "again": [_packed(bits[1])]})

    return sketch


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    once, again = None, None
    for a, b in zip(parts["once"], parts["again"]):
        a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
        once, again = (a, b) if once is None else (once | a, again | b | (once & a))
    packed = [zlib.compress(x.tobytes(), 1) for x in (once, again)]
    return pd.DataFrame({"block": parts["block"].iloc[:1], "part": parts["part"].iloc[:1] // MERGED_AT_ONCE, "once": packed[:1], "again": packed[1:]})


def _repeated_cells(texts: DataFrame, cells: int) -> np.ndarray:
    """Packed bits of the merged sketch: which cells count two or more."""
    schema = "block long, part long, once binary, again binary"
    sketches = stored(texts.mapInArrow(_sketches(cells), schema))
    parts = sketches.agg(F.max("part")).first()[0] or 0
    while True:
        sketches = sketches.groupBy("block", F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(_merged, schema)
        if parts < MERGED_AT_ONCE:
            break
        parts //= MERGED_AT_ONCE
        sketches = stored(sketches)
    bits = np.zeros(2 * cells // 8, np.uint8)
    size = min(cells, BLOCK_CELLS) // 8
    for row in sketches.select("block", "again").toLocalIterator():
        bits[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(zlib.decompress(row["again"]), np.uint8)
    return bits


def _maybe_repeated(words: Words, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and both hashes of the windows that the sketch cannot rule out."""
    starts, anchors, _ = _anchored(words)
    cells = len(bits) * 4
    first, second = _cells(anchors, cells)
    second += cells
    chosen = ((bits[first >> 3] << (first & 7).astype(np.uint8)) & (bits[second >> 3] << (second & 7).astype(np.uint8)) & 128) > 0
    starts = starts[chosen]
    return starts, windows(words.hashes, WINDOW_WORDS)[starts], windows(words.hashes, WINDOW_WORDS, 1)[starts]


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the words of any 20-word passage that starts earlier in the corpus.

    Takes ``doc_id`` and ``text``; earlier means a smaller ``doc_id``, or the same document and an
    earlier word. Words are separated by white space and compared as they are. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words left with one space between them. Null texts
    count as empty. Rows that share a ``doc_id`` do not remove each other's words, and those
    without one come after all others.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = 1 << min(MAX_CELLS.bit_length() - 1, max(16, int(size // 8).bit_length()))
    sent = spark.sparkContext.broadcast(_repeated_cells(texts.select("text"), cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for words in hashed_words(batch.column(1), NOT_WHITE_SPACE):
                starts, first, second = _maybe_repeated(words, sent.value)
                rows = np.searchsorted(words.bounds, starts, side="right") - 1
                arrays = first.view(np.int64), second.view(np.int64), places[words.rows][rows]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["first", "second", "place"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), NOT_WHITE_SPACE):
                starts, first, _ = _maybe_repeated(words, sent.value)
                cuts = np.searchsorted(starts, words.bounds)
                removed, texts = [], []
                for row, begin, end, a, b in zip(range(words.rows.start, words.rows.stop), words.bounds[:-1], words.bounds[1:], cuts[:-1], cuts[1:]):
                    spoken = words.data[words.starts[begin] : words.ends[end - 1]].split() if end > begin else []
                    owned = np.asarray(batch.column(2)[row].values if batch.column(2)[row].is_valid else [], np.int64).view(np.uint64)
                    hashes, earliest = np.unique(first[a:b], return_index=True)
                    kept = earliest[np.isin(hashes, owned)]
                    change = np.zeros(end - begin + 1, np.int64)
                    gone = np.delete(starts[a:b], kept) - begin
                    change[gone] += 1
                    np.subtract.at(change, gone + WINDOW_WORDS, 1)
                    left = np.cumsum(change[:-1]) == 0
                    removed.append(int(len(left) - left.sum()))
                    texts.append(b" ".join(compress(spoken, left) if removed[-1] else spoken))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.rows], pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["place", "n_words", "n_removed", "text"],
                )

    first_documents = (
        texts.mapInArrow(candidates, "first long, second long, place long").groupBy("first", "second").agg(F.min("place").alias("place"))
    )
    owned = first_documents.groupBy("place").agg(F.collect_list("first").alias("owned"))
    return (
        texts.join(owned, "place", "left")
        .select("place", "text", "owned")
        .mapInArrow(cleaned, "place long, n_words long, n_removed long, text string")
        .select(F.when(F.col("place") < (1 << 63) - 1, F.col("place")).alias("doc_id"), "n_words", "n_removed", "text")
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of ``documents``: words removed as repeated passages, and a digest of the rest."""
    cleaned = without_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
