"""Repeated lines on texts made up for the test."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from orderlake.llm import fuzzy_lines
from orderlake.llm.fuzzy_lines import FOUND, MOST_BITS, _occurrences, edit_distance, repeated_lines


def test_edit_distance_matches_the_plain_recurrence():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in "ab")
        table = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i * j}
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        for most in range(10):
            wanted = table[len(a), len(b)] if table[len(a), len(b)] <= most else None
            assert edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), most) == wanted


@pytest.mark.parametrize("edits", [3, 3900, 40_000])
def test_very_long_lines_are_compared_quickly(edits):
    draw = np.random.default_rng(edits)
    a = draw.integers(0, 1 << 32, 40_000)
    b = a.copy()
    b[draw.choice(len(a), edits, replace=False)] = 7
    began = time.process_time()
    assert edit_distance(a, b, 4000) == (edits if edits <= 4000 else None)
    assert time.process_time() - began < 1


def test_later_copies_of_lines_are_found(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    long = [word() for _ in range(200)]
    near = [*long[:100], "other", *long[101:]]
    notice = "All Rights reserved, by the authors!"
    texts = {
        3: f"one of a kind line here\n{notice}\n" + " ".join(long),
        5: f"\n{notice.upper()}\nshort line\nshort line\n" + " ".join(near),
        7: " ".join(word() for _ in range(30)),
        8: None,
        9: "",
        2: f"{notice}\n{notice}",
    }
    docs = spark.createDataFrame([*texts.items(), (None, notice)], "doc_id long, text string")
    found = {r["doc_id"]: r["lines"] for r in repeated_lines(docs.repartition(3)).collect()}
    assert found == {2: [1], 3: [1], 5: [1, 3, 4], None: [0]}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_most_lines_with_one_other_word_are_found(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    rows = []
    for i in range(200):
        line = [word() for _ in range(60)]
        rows += [(i, " ".join(line)), (1000 + i, " ".join([*line[:30], word(), *line[31:]]))]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["doc_id"] >= 1000 and r["lines"] == [0] for r in found)
    assert len(found) >= 198


def test_a_phrase_said_many_times_does_not_make_lines_alike(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    rows = [(i, " ".join([*(word() for _ in range(40)), *["is onhe"] * 40])) for i in range(100)]
    assert repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    simhashes = [r["simhash"] for r in spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(_occurrences, FOUND).collect()]
    apart = [((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(simhashes, simhashes[1:])]
    assert sum(apart) / len(apart) > 10


def test_copies_of_one_line_with_different_edits_are_one_group(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    line = [word() for _ in range(100)]
    rows = [(i, " ".join([*line[:i], *([word()] if i else line[:1]), *line[i + 1 :]])) for i in range(0, 60)]
    found = {r["doc_id"] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 0 not in found and len(found) >= 50


def test_unlike_lines_with_a_common_phrase_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(10)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    phrase, compared = [word() for _ in range(30)], []
    rows = []
    for i in range(300):
        line = [*phrase, *(word() for _ in range(12))]
        rows.append((i, " ".join(line)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join([*line[:35], word(), *line[36:]])))
    links = fuzzy_lines._links
    monkeypatch.setattr(fuzzy_lines, "_links", lambda pairs, spelled: compared.append(pairs.distinct().count()) or links(pairs, spelled))
    found = {r["doc_id"] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i for i, _ in rows if i >= 1000}
    assert sum(compared) < 3 * len(rows)


def test_similar_lines_share_a_rare_word_whatever_counts_as_common():
    draw = random.Random(11)
    for common in ([], range(40), range(5, 60, 3)):
        common = np.array(common, np.int64)
        rarest = fuzzy_lines._rarest(common, common[::-1] + 2)
        for _ in range(200):
            line = [draw.randrange(60) for _ in range(draw.randrange(9, 50))]
            edited = list(line)
            for _ in range(len(line) // 10):
                at = draw.randrange(len(edited))
                edited[at : at + draw.randrange(2)] = [draw.randrange(60)] * draw.randrange(2)
            sides = pa.array([np.array(x, np.uint32).tobytes() for x in (line, edited)])
            (batch,) = rarest(iter([pa.RecordBatch.from_arrays([pa.array([1, 2]), sides], ["line", "words"])]))
            first, second = batch.column(2).to_pylist()
            assert set(first) & set(second) and len(first) == len(line) // 10 + 1


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    # The notices are made up for the test.
    chinese = "本网站的所有内容均受版权保护未经许可不得转载或用于商业用途"
    thai = "สงวนลิขสิทธิ์ห้ามคัดลอกเนื้อหาโดยไม่ได้รับอนุญาต"
    rows = [
        (1, f"Read more\n{chinese}\n{thai}\n---"),
        (2, f"read more!\n{chinese.replace('商业', '商务')}。\n{thai[:20]}{thai[21:]}\n---"),
        (3, "Read less\n今天的天气很好我们决定一起去公园散步然后回家吃晚饭"),
    ]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines"][0] for r in found} == {2: 0}
    assert set(found[0]["lines"]) <= {0, 1, 2}
    copies = [(i, f"Home\n{chinese}\n{thai}") for i in (1, 2)]
    found = repeated_lines(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["lines"]) for r in found] == [(2, [0, 1, 2])]


@pytest.mark.parametrize("size", [10, 20, 40, 100])
@pytest.mark.parametrize("kinds", ["replace", "insert", "delete", "replace insert delete"])
def test_lines_with_as_many_edits_as_may_be_become_candidates(size, kinds):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 10)))
    sides = [], []
    for _ in range(1500):
        line = [word() for _ in range(size)]
        edited = [[x] for x in line]
        for at in draw.sample(range(size), size // 10):
            kind = draw.choice(kinds.split())
            edited[at] = {"replace": [word()], "insert": [word(), line[at]], "delete": []}[kind]
        for texts, words in zip(sides, (line, sum(edited, []))):
            texts.append(" ".join(words))
    rows = []
    for texts in sides:
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
        rows.append([r for b in _occurrences(iter([batch])) for r in b.to_pylist()])
    anchors = FOUND.names[4:]
    found = sum(
        any(a[k] == b[k] for k in anchors) and ((a["simhash"] ^ b["simhash"]) & (1 << 64) - 1).bit_count() <= MOST_BITS
        for a, b in zip(*rows)
    )
    assert found >= 0.9 * len(rows[0])
