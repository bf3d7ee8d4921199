"""Mixes and shards against the sums they promise."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from orderlake.llm import mixing
from orderlake.llm.mixing import mixed_copies, mixed_documents, targets
from orderlake.llm.sharding import into_shards, sharded_documents
from pyspark.sql import functions as F


def test_targets_share_the_excess_by_weight():
    assert targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    found = targets([10, 100, 890], [5, 2, 1])
    assert found == [30.0, 300.0, 670.0]
    assert targets([], []) == []
    assert targets([0, 5], [5, 2]) == [0.0, 5.0]


@pytest.mark.parametrize("group", [20_000, 40])
def test_sources_end_within_a_document_of_their_target(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP_DOCUMENTS", group)
    rows = [(i, None if i % 11 == 0 else f"s{min(i % 7, 3)}", (i * 37) % 200) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixed_copies(docs.repartition(3)).collect()
    assert len(found) == 1500
    taken, wanted = defaultdict(int), {}
    for r in found:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        wanted[r["source"]] = r["target"]
    assert all(abs(taken[s] - wanted[s]) <= 200 for s in wanted)
    assert sorted(map(repr, found)) == sorted(map(repr, mixed_copies(docs.repartition(5)).collect()))


def test_mixed_documents_repeat_whole_rows(spark):
    rows = [(1, "a", "x y", 1), (1, "a", "x y", 1), (None, None, None, 2), (3, "b", "", 3), (4, "b", "z " * 50, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} <= set(rows)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = [("same text " * 20) if i % 3 == 0 else f"{i} " * (i % 40) for i in range(6000)] + [None, None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    found = sharded_documents(docs.repartition(4)).collect()
    assert len(found) == len(texts)
    size, slots = Counter(), defaultdict(list)
    for r in found:
        size[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
    ideal = sum(size.values()) / 8
    assert len(size) == 8 and all(abs(n - ideal) < 0.01 * ideal + 200 for n in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = defaultdict(set)
    for r in found:
        homes[r["text"]].add(r["shard"])
    assert [t for t, h in homes.items() if len(h) > 1] == [texts[0]]


def test_one_key_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 20, "doc_id long, text string")
    assert sharded_documents(docs).count() == 20
    assert sharded_documents(docs.limit(0)).count() == 0
    one = into_shards(docs, F.lit(1), F.xxhash64("text"), F.xxhash64("doc_id"), 1).collect()
    assert sorted(r["slot"] for r in one) == list(range(20))
