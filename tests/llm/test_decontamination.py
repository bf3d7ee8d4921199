"""Benchmark overlaps against a search of every window in every document."""

from __future__ import annotations

import random
import re

from orderlake.llm.decontamination import benchmark_overlaps, without_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, names, longest = _words(text), set(), set(), 0
    for name, item in items:
        item = _words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
                    n = size
                    while j + n < len(words) and i + n < len(item) and words[j + n] == item[i + n]:
                        n += 1
                    longest = max(longest, n)
    return len(words), len(hit), sorted(names - {None}), longest


def test_overlaps_match_a_plain_search(spark):
    draw = random.Random(5)
    some = lambda n: [draw.choice(["a", "b", "Ça", "d9", "e", "f", "g"]) for _ in range(n)]
    items = [(str(i), " ".join(some(draw.choice([4, 9, 10, 11, 25, 40])))) for i in range(12)]
    items += [("12", None), ("13", "  -- "), (None, "zz yy xx"), ("15", items[0][1])]
    texts = [None, "", "...", "zz, YY-xx"]
    for _ in range(60):
        words = some(draw.choice([3, 12, 60]))
        for _ in range(draw.choice([0, 1, 3])):
            part = (draw.choice(items)[1] or "").split()
            cut = draw.randrange(len(part) + 1)
            words += part[cut:] + some(2)
        texts.append(draw.choice([" ", ", ", "\n"]).join(words).upper() if draw.random() < 0.3 else " ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, overlap string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    wanted = {i: _expected(t, items) for i, t in enumerate(texts)}
    for block_bytes in (1 << 20, 300):
        found = benchmark_overlaps(docs.repartition(3), benchmark, block_bytes).collect()
        got = {
            r.document.doc_id: (r.overlap.n_words, r.overlap.n_hit, list(r.overlap["items"]), r.overlap.longest_words)
            for r in found
        }
        assert got == wanted
    clean = {r["doc_id"] for r in without_benchmark_passages(docs, benchmark).collect()}
    assert clean == {i for i, w in wanted.items() if not w[1]}
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == len(texts)
