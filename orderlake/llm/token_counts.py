"""Number of tokens that a byte-level BPE tokenizer makes of each text, without making the tokens.

Every merge joins two symbols into one, so a word's tokens are its bytes less its merges. Only the
merges are found: a heap holds the rank and place of each adjacent pair, a linked list the symbols
that are left. The lowest rank is popped and merged until no pair of the vocabulary remains, which
takes n log n steps however long the word is. Words repeat, so each task remembers their counts.

The vocabulary, the special tokens and the way to split texts into words come from the tokenizer's
own file. The driver reads it once; tasks get the merges, whose number the file bounds.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words of byte-level tokenizers: endings after an apostrophe, letters, numbers, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_WORDS = 1 << 19
REMEMBERED_LENGTH = 64


def merged_length(word: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Symbols left of ``word`` once every possible merge is made, lowest rank first, then leftmost."""
    symbols = [word[i : i + 1] for i in range(len(word))]
    left = len(symbols)
    before, after = list(range(-1, left - 1)), list(range(1, left + 1))
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    end = left
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        # A pair is out of date if one of its symbols has been merged since.
        if symbols[i] is None or j == end or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = after[j]
        left -= 1
        if after[i] < end:
            before[after[i]] = i
            if (rank := ranks.get((symbols[i], symbols[after[i]]))) is not None:
                heappush(heap, (rank, i))
        if before[i] >= 0 and (rank := ranks.get((symbols[before[i]], symbols[i]))) is not None:
            heappush(heap, (rank, before[i]))
    return left


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it prints, else one from 256 up."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(others)}


def _checked(path: str) -> dict:
    """The tokenizer file's contents; ValueError if it is of another kind than described above."""
    with open(path, encoding="utf-8") as file:
        read = json.load(file)
    model, split = read["model"], read["pre_tokenizer"] or {}
    unusual = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges") if model.get(k)]
    stripping = [a["content"] for a in read["added_tokens"] if a["single_word"] or a["lstrip"] or a["rstrip"]]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    if model["type"] != "BPE" or unusual or stripping or not plain or read["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return read


def _read_differently(splitter: ByteLevel) -> frozenset[str]:
    """Letters and numbers too new for the tokenizer's tables of characters, which it takes for signs."""
    unknown = "".join(c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Cn")
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", unknown) if len(splitter.pre_tokenize_str(f"{c}a1")) != len(WORD.findall(f"{c}a1")))


class _Lengths(dict):
    """Tokens of each word seen, within bounded memory."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        length = merged_length(word.encode(), self.ranks)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = length
        return length


def with_token_counts(texts: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """``texts`` with ``n_tokens``: how many tokens the tokenizer makes of ``column``.

    Tokens that open or close a text are not counted. The text of a special token counts as that one
    token, as the tokenizers library has it by default. Null and empty texts have no tokens. An
    existing column ``n_tokens`` is replaced. No rows move between tasks.
    """
    read = _checked(tokenizer_file)
    letters = _byte_letters()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"]]
    ranks = {tuple(bytes(letters[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)}
    special = sorted((a["content"] for a in read["added_tokens"]), key=len, reverse=True)
    odd = _read_differently(Tokenizer.from_file(tokenizer_file).pre_tokenizer)
    sent = texts.sparkSession.sparkContext.broadcast((ranks, special, odd))

    @F.arrow_udf("long")
    def tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, special, odd = sent.value
        lengths, splitter = _Lengths(ranks), ByteLevel(add_prefix_space=False)
        apart = regex.compile("|".join(map(regex.escape, special))) if special else None

        def tokens(text: str) -> int:
            if odd.isdisjoint(text):
                return sum(lengths[word.group()] for word in WORD.finditer(text))
            return sum(lengths[text[a:b]] for _, (a, b) in splitter.pre_tokenize_str(text))

        for batch in batches:
            counts = []
            for value in batch:
                parts = [value.as_py() or ""]
                if apart is not None and apart.search(parts[0]):
                    parts = apart.split(parts[0])
                counts.append(len(parts) - 1 + sum(map(tokens, parts)))
            yield pa.array(counts, pa.int64())

    return texts.withColumn("n_tokens", tokens_of(F.col(column)))


# Longest text, in tokens, that training takes in one piece.
TOKEN_LIMIT = 512


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they are more than a training sequence holds.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the default is the folder that the environment
    variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = with_token_counts(sized, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
