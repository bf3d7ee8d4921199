"""Token counts equal those of the tokenizers library."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.token_counts import merged_length, with_token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def by_library(tokenizer_file, texts):
    library = Tokenizer.from_file(tokenizer_file)
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


ODD_TEXTS = [
    None, "", " ", "\n\n  \t x", "it's they'll 12345 ½ Ⅷ", "naïve café 你好世界 สวัสดี \U0001f468‍\U0001f469‍\U0001f467",
    "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "a" * 50_000, "ab " * 20_000, "\x00\x1c\x85　﻿",
    # Letters of a Unicode version that the library may not know.
    "x՘y ꟎1 \U00010940\U00010941 z",
]


def test_counts_equal_the_library(spark, tokenizer_file):
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS * 2)], "id int, text string, n_tokens int")
    got = with_token_counts(rows, tokenizer_file).orderBy("id").collect()
    assert [r["n_tokens"] for r in got] == by_library(tokenizer_file, ODD_TEXTS * 2)
    assert [r["text"] for r in got] == ODD_TEXTS * 2
    assert with_token_counts(rows.limit(0), tokenizer_file).count() == 0


def test_whole_documents_equal_the_library(spark, sf_small, tokenizer_file):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("text")
    got = with_token_counts(docs, tokenizer_file).collect()
    assert [r["n_tokens"] for r in got] == by_library(tokenizer_file, [r["text"] for r in got])


def test_other_kinds_of_tokenizer_are_refused(spark, tokenizer_file):
    with pytest.raises(ValueError):
        with_token_counts(spark.createDataFrame([("a",)], "text string"), os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json"))


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=30).map(lambda b: bytes(97 + x % 3 for x in b)), st.permutations(range(8)))
def test_merging_equals_repeated_scans(word, order):
    """Against a version that looks through the whole word for each merge."""
    pairs = [(b"a", b"b"), (b"b", b"a"), (b"a", b"a"), (b"ab", b"a"), (b"aa", b"a"), (b"b", b"c"), (b"ab", b"c"), (b"aa", b"aa")]
    ranks = dict(zip(pairs, order))
    symbols = [word[i : i + 1] for i in range(len(word))]
    while found := [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]:
        i = min(found)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert merged_length(word, ranks) == len(symbols)
