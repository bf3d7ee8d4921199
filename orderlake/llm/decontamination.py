"""Verbatim benchmark passages in documents, found with suffix arrays.

The documents are read in shards of a few megabytes of text. Each shard writes its words in the
benchmark's own vocabulary and sorts the suffixes that can match at all: those that begin a long
enough run of such words. Every suffix of every benchmark item is then looked up by binary search,
which gives all places where it occurs. Only the benchmark travels to the shards; documents are
never shuffled. A benchmark over BLOCK_BYTES is searched in several blocks, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm.words import ALPHANUMERIC, Words, hashed_words
from orderlake.session import stored

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
OVERLAP = (
    "n_words long, n_hit long, items array<string>, longest_words long, longest_item string, longest_at long, hits binary"
)


@dataclass
class Items:
    """A block of benchmark items: the suffixes to look up and the vocabulary they use."""

    vocabulary: np.ndarray
    names: np.ndarray
    keys: np.ndarray
    upper: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def _packed(codes: np.ndarray, at: np.ndarray, room: np.ndarray, filler: int) -> np.ndarray:
    """The next WINDOW_WORDS codes from each place as one sortable key; ``filler`` beyond its room."""
    steps = np.arange(WINDOW_WORDS)
    rows = np.where(steps < room[:, None], codes[np.minimum(at[:, None] + steps, len(codes) - 1)], filler)
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * WINDOW_WORDS}").ravel()


def prepared(names: list[str | None], texts: list[str | None]) -> Items:
    """Items ready for lookup. A window is ten words, or the whole of a shorter item."""
    hashes, owners, starts, room = [np.zeros(0, np.uint64)], [], [], []
    done = 0
    for words in hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True):
        hashes.append(words.hashes)
        for item, begin, end in zip(range(words.rows.start, words.rows.stop), words.bounds[:-1], words.bounds[1:]):
            length = min(WINDOW_WORDS, end - begin)
            for at in range(begin, end - length + 1 if length else begin):
                owners.append(item)
                starts.append(done + at)
                room.append(length)
        done += len(words.hashes)
    vocabulary, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    owner, start, length = (np.array(x, np.int64) for x in (owners, starts, room))
    if not len(start):
        empty = np.zeros(0, f"S{4 * WINDOW_WORDS}")
        return Items(vocabulary, np.array(names, object), empty, empty, length, owner, start)
    codes = codes + 1
    keys, upper = _packed(codes, start, length, 0), _packed(codes, start, length, 0xFFFFFFFF)
    # A gap between items keeps a match from running on from one item into the next.
    return Items(vocabulary, np.array(names, object), keys, upper, length, owner, start + owner)


def _occurrences(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an item suffix and a word position where its window occurs."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(items.keys) or not len(words.hashes):
        return none
    at = np.minimum(np.searchsorted(items.vocabulary, words.hashes), len(items.vocabulary) - 1)
    codes = np.where(items.vocabulary[at] == words.hashes, at + 1, 0)
    # Room: words until the next one outside the vocabulary or the end of the document.
    stops = np.union1d(np.flatnonzero(codes == 0), words.bounds[1:])
    places = np.flatnonzero(codes)
    room = stops[np.searchsorted(stops, places, side="right")] - places if len(places) else places
    able = room >= items.lengths.min()
    places, room = places[able], room[able]
    if not len(places):
        return none
    suffixes = _packed(codes, places, room, 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes, places = suffixes[order], places[order]
    low = np.searchsorted(suffixes, items.keys, side="left")
    high = np.searchsorted(suffixes, items.upper, side="right")
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    offsets = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return which, places[low[which] + offsets]


def _overlaps(words: Words, items: Items, before: list[dict | None]) -> Iterator[dict]:
    """What each document of a shard shares with the items, added to what was found ``before``."""
    which, places = _occurrences(words, items)
    docs = np.searchsorted(words.bounds, places, side="right") - 1
    lengths = items.lengths[which]
    # Matches that continue each other lie on one diagonal, one word apart.
    diagonal = items.places[which] - places
    order = np.lexsort((places, diagonal, docs))
    which, places, docs, lengths, diagonal = (x[order] for x in (which, places, docs, lengths, diagonal))
    breaks = np.flatnonzero((np.diff(docs) != 0) | (np.diff(diagonal) != 0) | (np.diff(places) != 1)) + 1
    begins = np.concatenate([[0], breaks]).astype(np.int64) if len(docs) else np.zeros(0, np.int64)
    runs = np.diff(np.append(begins, len(docs))) + lengths[begins] - 1
    cuts, run_cuts = (np.searchsorted(x, np.arange(len(words.bounds))) for x in (docs, docs[begins]))
    for doc, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        old = before[doc] or {"items": [], "longest_words": 0, "longest_item": None, "longest_at": None, "hits": b""}
        found = slice(cuts[doc], cuts[doc + 1])
        row = old | {"n_words": int(end - start)}
        if found.start == found.stop and not old["hits"]:
            yield row | {"n_hit": 0}
            continue
        change = np.zeros(end - start + 1, np.int64)
        np.add.at(change, places[found] - start, 1)
        np.add.at(change, places[found] + lengths[found] - start, -1)
        hit = np.cumsum(change[:-1]) > 0
        if old["hits"]:
            hit |= np.unpackbits(np.frombuffer(old["hits"], np.uint8), count=end - start).astype(bool)
        names = {str(items.names[k]) for k in np.unique(items.owners[which[found]]) if items.names[k] is not None}
        row |= {"items": sorted({*old["items"], *names}), "n_hit": int(hit.sum()), "hits": np.packbits(hit).tobytes()}
        own = runs[run_cuts[doc] : run_cuts[doc + 1]]
        if len(own) and own.max() > old["longest_words"]:
            first = begins[run_cuts[doc] + int(own.argmax())]
            row |= {
                "longest_words": int(own.max()),
                "longest_item": items.names[items.owners[which[first]]],
                "longest_at": int(places[first] - start),
            }
        yield row


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document shares word for word with the items of ``benchmark``.

    ``docs`` needs a column ``text``, ``benchmark`` the columns ``item_id`` and ``text``. Returns a
    row per document with two structs: ``document``, its columns as they came, and ``overlap``:
    ``n_words``, ``n_hit`` (words inside any ten-word window of an item), ``items`` (their ids),
    and the longest match: ``longest_words``, ``longest_item`` and ``longest_at`` (its first word,
    from 0). Case is ignored for A-Z. Null and empty texts have no words and share nothing; an item
    without words is never found, and one without an id is found but not named.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    state = docs.select(F.struct("*").alias("document"), F.lit(None).cast(StructType.fromDDL(OVERLAP)).alias("overlap"))
    overlap_type = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("longest_words", pa.int64()),
        ("longest_item", pa.string()), ("longest_at", pa.int64()), ("hits", pa.binary()),
    ])
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast(prepared(chosen["item_id"].tolist(), chosen["text"].tolist()))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before = batch.column(1).to_pylist()
                found = [
                    row for words in hashed_words(batch.column(0).field("text"), ALPHANUMERIC, lower=True)
                    for row in _overlaps(words, sent.value, before[words.rows])
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, overlap_type)], batch.schema.names)

        state = state.mapInArrow(search, state.schema)
        if block < blocks - 1:
            state = stored(state)
    return state


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no ten-word window with the benchmark."""
    return benchmark_overlaps(docs, benchmark).where("overlap.n_hit = 0").select("document.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of ``documents``: how much of it comes from ``benchmark``, and from which items."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlaps(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "document.doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.longest_words",
        "overlap.longest_item",
        "overlap.longest_at",
    )
