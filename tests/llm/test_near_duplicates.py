"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from orderlake.llm.near_duplicates import REGISTERS, near_duplicate_groups, registers_per_band, without_near_duplicates


def _set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").split(" ")
    words = [w for part in words for w in part.split("\n") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = [_set(text) for _, text in rows]
    group = {i: i for i in range(len(rows))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            same = len(sets[i] & sets[j])
            if sets[i] and 100 * same >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_match_all_pairs(spark, percent):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(5))
    texts = [None, "", "  \n", "one", "ONE", "one two", "a b c d e", "A b c\td e"]
    for size in (12, 60, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            chain = list(base)
            for k in range(25):
                copy = list(chain if k % 3 else base)
                for _ in range(draw.choice([0, 1, 1, 2, 5, 12])):
                    copy[draw.randrange(len(copy))] = word()
                chain = copy if k % 4 == 0 else chain
                texts.append(" ".join(copy))
    ids = draw.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")
    found = near_duplicate_groups(docs.repartition(5), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _expected(rows, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (4, 1, False)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents_that_are_four_fifths_the_same_stay_once(spark):
    words = [f"w{i}" for i in range(104)]
    # Two words that differ are in ten of 110 distinct shingles on each side: 90 of 110 are common.
    edited = [*words[:30], "x", *words[31:60], "y", *words[61:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "something else")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in without_near_duplicates(docs).collect()) == [1, 3]
    assert all(r["kept"] for r in near_duplicate_groups(docs).collect())


def test_bands_miss_fewer_than_one_pair_in_a_million():
    for percent in (50, 80, 85, 95):
        size = registers_per_band(percent)
        assert (1 - (percent / 100) ** size) ** (REGISTERS // size) < 1e-6


def test_unlike_texts_under_one_id_stay(spark):
    words = lambda start: " ".join(map(str, range(start, start + 40)))
    rows = [(1, words(0)), (1, words(500)), (1, words(500)), (2, words(900)), (3, words(900))]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({(1, words(0)), (1, words(500)), (2, words(900))})
