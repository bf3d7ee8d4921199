"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

from orderlake.llm.repeated_passages import without_repeated_passages


def _expected(rows):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = [w for part in (text or "").replace("\t", "\n").split("\n") for w in part.split(" ") if w]
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        found[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return found


def test_removed_words_match_a_plain_search(spark):
    draw = random.Random(9)
    some = lambda n: [draw.choice("abcdefghÉ") * draw.choice([1, 2]) for _ in range(n)]
    passages = [some(n) for n in (19, 20, 21, 60, 300)]
    texts = [None, "", " \t\n", "a", " ".join("x" * 90), " ".join("x" * 25), " ".join("xy" * 30)]
    for _ in range(120):
        words = some(draw.choice([0, 5, 40]))
        for _ in range(draw.choice([0, 1, 2])):
            part = draw.choice(passages)
            words += part[draw.choice([0, 0, 1, 7]) :] + some(draw.choice([0, 3]))
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    rows = list(zip(draw.sample(range(9999), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, place long")
    found = without_repeated_passages(docs.repartition(4)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == _expected(rows)


def test_missing_and_repeated_ids(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in without_repeated_passages(docs).collect())
    assert found == [(0, 30), (3, 0), (3, 0), (5, 30)]
    assert without_repeated_passages(docs.limit(0)).count() == 0
