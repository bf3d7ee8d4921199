"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives as module
from orderlake.llm.hard_negatives import hard_negatives, segment_summaries

ROWS = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, is_anchor):
    usable = [(i, [math.floor(256 * c) for c in v], l) for i, v, l in rows if i is not None and l is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for i, v, l in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in usable if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == l][:5]:
            hard = [(n, k) for n, k, m in scored if m != l and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(hard, 1)]
    return sorted(out)


def some_rows(count, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    # Rounded, so that scores tie.
    vectors = np.round(centres[rng.integers(0, 5, count)] + rng.normal(size=(count, width)) * 0.5, 1)
    return [(i, list(map(float, np.float32(v))), int(l)) for i, (v, l) in enumerate(zip(vectors, rng.integers(0, 4, count)))]


@pytest.mark.parametrize("width", [3, 20])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, width):
    rows = some_rows(300, width, width)
    rows += [(300 + i, rows[7][1], 1) for i in range(100)]
    rows += [(None, rows[0][1], 1), (900, None, 1), (910, [None] * width, 1), (920, [math.nan] * width, 1), (930, rows[0][1], None), (940, [1.0, 2.0], 2), (950, [], 1)]
    monkeypatch.setattr(module, "BLOCK_BYTES", 10 * width * 8)
    frame = spark.createDataFrame([(*r, "other") for r in rows], ROWS).repartition(5)
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_empty_table_and_lone_rows(spark):
    frame = spark.createDataFrame([(0, [1.0], 1, "a"), (1, [1.0], 2, "b")], ROWS)
    assert hard_negatives(frame, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 0).columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    ]


def test_segments_bound_the_score():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 50, 13)) * rng.integers(1, 100, 13)
    exact = a @ b.T
    for segments in (1, 4, 13, 40):
        (m, d), (n, e) = segment_summaries(a, segments), segment_summaries(b, segments)
        assert (np.abs(m @ n.T - exact) <= d @ e.T + 1e-6).all()
