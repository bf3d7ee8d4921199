"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus.

A line counts by its words, in lower case and without punctuation; in scripts that put no spaces
between words, each character counts as one. Equal lines are found by a hash of all their words,
however short they are. Every distinct line that can be similar to another one also gets a 64-bit
SimHash of its words, in which the second "is" of a line is another word than the first: a phrase
said sixty times would otherwise outweigh all else and make unlike lines alike.

Two hashes that differ in at most two bits always agree in two of four blocks, so lines are matched
on each pair of blocks. An edit of one word in ten turns about nine bits, which blocks seldom
survive. Lines are therefore also matched on anchors: three pairs of neighbouring words, chosen by
their smallest hashes, so that inserted or deleted words elsewhere do not move them. Only keys that
two lines share are followed. Each has a hub, its most frequent line, with which its other lines are
compared; where lines stay apart, those outside the largest group are compared with the rest. A link
needs an edit similarity of 0.9 over the words.

Many unlike lines can share a key, because of a common phrase. Two lines that at most k edits part
also share one of the k + 1 rarest words of each, so with such a key only lines that do are compared.
This loses no link, whichever words are taken for rare, as long as all lines go by the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orderlake.llm.words import ALPHANUMERIC, Words, hashed_words, mixed
from orderlake.operators.graph import smallest_reachable
from orderlake.session import stored

# One edit in ten words is the most that the edit similarity allows, so shorter lines have only copies.
LEAST_WORDS = 9
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
WIDE_PUNCTUATION = r"[\x{2010}-\x{205E}\x{3000}-\x{3003}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
# An edit of one word in ten turns about nine of the 64 bits, and more than this in hardly any line.
MOST_BITS = 24
BLOCK_BITS = 16
ANCHORS, PAIRS = 8, 3
PART_WORDS = 1 << 14
EDIT_SIMILARITY = 0.9
# The weight of a word by its bytes. Short words are the frequent ones of most languages; at full
# weight they would make unrelated lines alike.
WEIGHTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8], np.uint64)
# The lines of a key with more than these are compared only if they share a rare word.
CROWD = 32
COMMON_WORDS = 100_000
FIRST_WORDS = 32
# Up to so many hashes (16 MB) go to every task, which spares a shuffle of all lines or keys.
BROADCAST_HASHES = 2_000_000
_ORDERS = np.random.default_rng(20_240_907).integers(1, 1 << 63, (ANCHORS, PAIRS), np.uint64) * np.uint64(2) + np.uint64(1)
FOUND = StructType()
for _name in ("doc_id", "number", "line", "simhash", *(f"anchor_{k}" for k in range(ANCHORS))):
    FOUND.add(_name, LongType())


def _line_words(texts: pa.Array) -> Iterator[Words]:
    """The words of texts, and the single characters of scripts without spaces."""
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, WIDE_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \0 ")
    return hashed_words(texts, ALPHANUMERIC, lower=True)


def _lines(words: Words, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents, line numbers and word limits of all lines of at least so many words."""
    breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == 10)
    line = np.searchsorted(breaks, words.starts)
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    ends = np.append(begins[1:], len(line))
    docs = np.searchsorted(words.bounds, begins, side="right") - 1
    first_line = np.searchsorted(breaks, words.text_starts[docs])
    long_enough = ends - begins >= least
    return tuple(x[long_enough] for x in (docs, line[begins] - first_line, begins, ends))


def _identities(words: Words, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each line's word sequence, where the lines start among their words, and those words."""
    sizes = ends - begins
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    own = np.repeat(begins, sizes) + at
    return mixed(np.add.reduceat(words.hashes[own] * (mixed(at.astype(np.uint64)) | np.uint64(1)), starts)), starts, own


def _told_apart(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of words, other ones for each further time that a word comes in its line."""
    line = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(starts, append=len(hashes)))
    keys = hashes ^ mixed(line)
    order = np.argsort(keys)
    at = np.arange(len(keys))
    first = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    times = np.empty(len(keys), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(times > 0, mixed(hashes + times), hashes)


def _simhashes(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line the bits that most of its words' hashes have, by weight; two bits are counted at a time."""
    half, low = np.add.reduceat(weights, starts) // np.uint64(2), np.uint64(0xFFFFFFFF)
    found = np.zeros(len(starts), np.uint64)
    for bit in range(32):
        votes = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(0x100000001)) * weights, starts)
        found |= (votes & low > half).astype(np.uint64) << np.uint64(bit)
        found |= (votes >> np.uint64(32) > half).astype(np.uint64) << np.uint64(bit + 32)
    return found


def _anchors(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """ANCHORS keys for each line, each made of PAIRS pairs of neighbouring words."""
    inside = np.ones(len(hashes), bool)
    inside[np.append(starts[1:], len(hashes)) - 1] = False
    pairs = mixed(hashes[:-1] + mixed(hashes[1:]))[inside[:-1]]
    starts = starts - np.arange(len(starts))
    found = []
    for k, orders in enumerate(_ORDERS):
        key = np.full(len(starts), k, np.uint64)
        for order in orders:
            key = mixed(key + np.minimum.reduceat(pairs * order, starts))
        found.append(key)
    return found


def _parts(begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lines in parts of about PART_WORDS words, whose arrays fit a processor's cache."""
    part = np.cumsum(ends - begins) // PART_WORDS
    cuts = np.flatnonzero(np.diff(part)) + 1
    return zip(np.split(begins, cuts), np.split(ends, cuts))


def _comparable(words: Words, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The SimHash of each line and, in further rows, its anchors."""
    _, starts, own = _identities(words, begins, ends)
    hashes, weights = words.hashes[own], WEIGHTS[np.minimum(words.ends[own] - words.starts[own], len(WEIGHTS) - 1)]
    return np.stack([_simhashes(_told_apart(hashes, starts), weights, starts), *_anchors(hashes, starts)])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in _line_words(batch.column(1)):
            docs, numbers, begins, ends = _lines(words)
            if len(docs):
                identity, _, _ = _identities(words, begins, ends)
                hashes, long = np.zeros((1 + ANCHORS, len(docs)), np.uint64), ends - begins >= LEAST_WORDS
                if long.any():
                    hashes[:, long] = np.concatenate([_comparable(words, *part) for part in _parts(begins[long], ends[long])], axis=1)
                arrays = [batch.column(0)[words.rows].take(pa.array(docs)), pa.array(numbers), pa.array(identity.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*arrays, *(pa.array(x.view(np.int64), mask=~long) for x in hashes)], FOUND.names)


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in _line_words(batch.column(0)):
            _, _, begins, ends = _lines(words, LEAST_WORDS)
            if len(begins):
                identity, starts, own = _identities(words, begins, ends)
                limits = np.append(starts, len(own)).astype(np.int32) * 4
                values = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(limits), pa.py_buffer(words.hashes[own].astype(np.uint32))])
                yield pa.RecordBatch.from_arrays([pa.array(identity.view(np.int64)), values], ["line", "words"])


def _same_ahead(a: np.ndarray, b: np.ndarray, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """How far ``a`` goes on like ``b`` from each place ``at``, which is ``at + shift`` in ``b``."""
    at = at.copy()
    going = np.flatnonzero((at >= 0) & (at < len(a)) & (at + shift < len(b)))
    while len(going) > 2:
        places = at[going]
        going = going[a[places] == b[places + shift[going]]]
        at[going] += 1
        going = going[(at[going] < len(a)) & (at[going] + shift[going] < len(b))]
    for k in going:
        step = 16
        while True:
            left, right = a[at[k] : at[k] + step], b[at[k] + shift[k] : at[k] + shift[k] + step]
            size = min(len(left), len(right))
            differ = np.flatnonzero(left[:size] != right[:size])
            at[k] += differ[0] if len(differ) else size
            if len(differ) or size < step:
                break
            step *= 2
    return at


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Fewest words to insert, delete or replace to turn one line into the other; None if over ``most``.

    For each number of edits it holds how far every diagonal of the table of both lines can be
    followed, so the work grows with the edits and not with the product of both lengths.
    """
    last, middle = len(b) - len(a), most + 1
    if abs(last) > most:
        return None
    shift = np.arange(-middle, middle + 1)
    reach = np.full(len(shift), -(1 << 40))
    reach[middle] = _same_ahead(a, b, np.zeros(1, np.int64), np.zeros(1, np.int64))[0]
    for edits in range(1, most + 1):
        if reach[middle + last] >= len(a):
            return edits - 1
        # Only diagonals from which the last one is still in reach with the edits that are left.
        low, high = middle + max(-edits, last - most + edits), middle + min(edits, last + most - edits) + 1
        further = np.maximum(np.maximum(reach[low:high], reach[low + 1 : high + 1]) + 1, reach[low - 1 : high - 1])
        own = shift[low:high]
        reach[low:high] = _same_ahead(a, b, np.minimum(further, np.minimum(len(a), len(b) - own)), own)
    return most if reach[middle + last] >= len(a) else None


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            a, b = memoryview(left).cast("I"), memoryview(right).cast("I")
            most = int((1 - EDIT_SIMILARITY) * max(len(a), len(b)) + 1e-9)
            # Each word that the other line lacks takes an edit, which rules out most unlike lines at once.
            able = abs(len(a) - len(b)) <= most and len(set(a).difference(b)) <= most and len(set(b).difference(a)) <= most
            close.append(able and edit_distance(np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32), most) is not None)
        yield batch.select([0, 1]).filter(pa.array(close, pa.bool_()))


def _sent(hashes: DataFrame) -> DataFrame:
    """The same rows, marked for sending to every task if they are few."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes


def _word_sequences(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The words, as 32-bit hashes, of the given ``line`` identities."""
    return stored(texts.mapInArrow(_spelled, "line long, words binary").join(_sent(lines), "line", "left_semi").dropDuplicates(["line"]))


def _links(pairs: DataFrame, spelled: DataFrame) -> DataFrame:
    """The pairs of lines whose words are similar enough."""
    both = pairs.distinct().join(spelled.toDF("src", "a"), "src").join(spelled.toDF("dst", "b"), "dst").select("src", "dst", "a", "b")
    return stored(both.mapInArrow(_similar, "src long, dst long"))


def _most_edits(words: np.ndarray) -> np.ndarray:
    return ((1 - EDIT_SIMILARITY) * words + 1e-9).astype(np.int64)


def _numbered(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all lines, told apart within each, and where lines start among them and their sizes."""
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    starts = np.cumsum(sizes) - sizes
    return _told_apart(np.frombuffer(b"".join(lines.to_pylist()), np.uint32).astype(np.uint64), starts).view(np.int64), starts, sizes


def _repeated_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, times = np.unique(_numbered(batch.column(1))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words[times > 1]), pa.array(times[times > 1])], ["word", "times"])


def _rarest(common: np.ndarray, times: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds one more of each line's rarest words than it may have edits; ``common`` words are sorted."""
    common, times = np.append(common, 0), np.append(times, 0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, starts, sizes = _numbered(batch.column(1))
                at = np.searchsorted(common[:-1], words)
                line = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((words, np.where(common[at] == words, times[at], 0), line))
                taken = _most_edits(sizes) + 1
                first = np.arange(len(words)) - starts[line] < taken[line]
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)), pa.int32()), pa.array(words[order][first]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), rare], ["line", "size", "rare"])

    return found


def _across_parts(rows: DataFrame, on: list[str]) -> DataFrame:
    """Pairs of lines of different parts that agree in ``on`` and nearly in their SimHashes."""
    others = rows.where("outer").select(*on, *(F.col(c).alias(f"other_{c}") for c in rows.columns if c not in on))
    once = ~F.col("outer") | (F.col("line") < F.col("other_line"))
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other_simhash"))) <= MOST_BITS
    return rows.join(others, on).where((F.col("part") != F.col("other_part")) & once & near)


def _with_rare_words(crowded: DataFrame, spelled: DataFrame) -> DataFrame:
    """Pairs of lines of different parts that share a key and a rare word, each pair once."""
    lines = stored(spelled.join(crowded.groupBy("line").agg(F.collect_set("key").alias("keys")), "line"))
    words = lines.select("line", "words")
    common = words.mapInArrow(_repeated_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    common = common.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    rare = words.mapInArrow(_rarest(common["word"].to_numpy(), common["times"].to_numpy()), "line long, size long, rare array<long>")
    rows = crowded.join(rare.join(lines.select("line", "keys"), "line"), "line")
    rows = stored(rows.select(*crowded.columns, "keys", "size", F.slice("rare", 1, FIRST_WORDS).alias("first"), F.explode("rare").alias("word")))
    first_key = F.array_min(F.array_intersect("keys", "other_keys")) == F.col("key")
    first_word = F.coalesce(F.get(F.array_intersect("first", "other_first"), F.lit(0)), "word") == F.col("word")
    sizes = F.abs(F.col("size") - F.col("other_size")) <= (1 - EDIT_SIMILARITY) * F.greatest("size", "other_size") + 1e-9
    return _across_parts(rows, ["key", "word"]).where(sizes & first_key & first_word)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document the numbers of its lines (from 0) that an earlier line already says.

    Takes ``doc_id`` and ``text``. Of each connected group of equal or similar lines the one in the
    smallest ``doc_id`` that comes first there stays; rows without a ``doc_id`` come last. Lines
    without a letter or digit say nothing and stay, and null or empty texts have none that count.
    Returns ``doc_id`` and ``lines``, only for documents that have such lines, so nothing for an
    empty table. Rows that share a ``doc_id`` are one document.
    """
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_occurrences, FOUND))
    hashes = FOUND.names[3:]
    distinct = stored(found.where("simhash is not null").groupBy("line").agg(F.count("*").alias("times"), *(F.min(c).alias(c) for c in hashes)))
    blocks = [F.shiftrightunsigned("simhash", at).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for at in range(0, 64, BLOCK_BITS)]
    agreeing = [F.shiftleft(a, 24).bitwiseOR(F.shiftleft(b, 8)).bitwiseOR(F.lit(k)) for k, (a, b) in enumerate(combinations(blocks, 2))]
    keyed = distinct.select("line", F.explode(F.array(*agreeing, *hashes[1:])).alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key"))
    members = stored(keyed.join(_sent(shared), "key").join(distinct.select("line", "simhash", "times"), "line"))
    hubs = members.groupBy("key").agg(F.max(F.struct("times", "line", "simhash")).alias("hub")).select("key", F.col("hub.line").alias("hub"), F.col("hub.simhash").alias("hub_hash"))
    spelled = _word_sequences(docs.select("text"), stored(members.select("line").distinct()))
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS
    stars = (
        members.join(hubs, "key")
        .where((F.col("line") != F.col("hub")) & near("simhash", "hub_hash"))
        .select(F.col("line").alias("src"), F.col("hub").alias("dst"))
    )
    links = _links(stars, spelled)

    parts = smallest_reachable(links).withColumnRenamed("node", "line")
    grouped = stored(members.join(parts, "line", "left").select("key", "line", "simhash", F.coalesce("component_id", "line").alias("part")))
    divided = (
        grouped.groupBy("key", "part").count().groupBy("key")
        .agg(F.max(F.struct("count", "part")).alias("top"), F.count("*").alias("parts"), F.sum("count").alias("lines")).where("parts > 1")
        .select("key", F.col("top.part").alias("largest"), "lines")
    )
    apart = stored(grouped.join(divided, "key").select("key", "line", "simhash", "part", (F.col("part") != F.col("largest")).alias("outer"), "lines"))
    few, many = (apart.where(where).drop("lines") for where in (F.col("lines") <= CROWD, F.col("lines") > CROWD))
    ends = [F.least("line", "other_line").alias("src"), F.greatest("line", "other_line").alias("dst")]
    more = _links(_across_parts(few, ["key"]).select(*ends).unionByName(_with_rare_words(many, spelled).select(*ends)), spelled)

    groups = smallest_reachable(links.unionByName(more)).withColumnRenamed("node", "line")
    placed = found.select("doc_id", "number", "line").join(groups, "line", "left").select(
        F.coalesce("component_id", "line").alias("group"), "doc_id", "number", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place")
    )
    first = placed.groupBy("group").agg(F.min(F.struct("place", "number")).alias("first"), F.count("*").alias("times")).where("times > 1")
    return (
        placed.join(first, "group").where((F.col("place") != F.col("first.place")) | (F.col("number") != F.col("first.number")))
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("number")).alias("lines"))
    )


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of ``documents``: its number of lines, and which of them repeat earlier ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    lines = F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("long")
    counted = docs.select("doc_id", lines.alias("n_lines"))
    found = repeated_lines(docs).withColumnRenamed("doc_id", "found_id")
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"), F.coalesce("lines", F.array().cast("array<long>")).alias("removed_lines")
    )
