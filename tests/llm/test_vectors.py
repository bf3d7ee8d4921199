"""Vector groups against all pairs."""

from __future__ import annotations

import numpy as np
from orderlake.llm.vectors import built, vector_groups


def _clustered(count, size, seed):
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(count, size))
    for k in range(count // 3):
        rows[k] = rows[draw.integers(count // 3, count // 3 + 12)] + draw.normal(size=size) * draw.choice([0.05, 0.2, 0.33])
    return draw.permutation(rows)


def test_search_finds_nearly_all_links():
    rows = _clustered(6000, 48, 4)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    graph = built(np.arange(len(rows)), rows)
    exact = rows @ rows.T >= 0.95
    found = sum(len(near) for begin in range(0, 6000, 1000) for near in graph.links(rows[begin : begin + 1000]))
    assert 0.98 * exact.sum() <= found <= exact.sum()


def test_groups_match_all_pairs(spark):
    rows = _clustered(900, 24, 8)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    while True:
        smaller = np.where(linked, label, len(rows)).min(axis=1)
        if (smaller == label).all():
            break
        label = smaller
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] + [1.0] * 23), (2003, [float("nan")] * 24), (2004, []), (2005, [1.0, 2.0]), (None, rows[0].tolist())]
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + odd
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_groups(frame).collect()}
    assert len(found) == len(data)
    assert all(found[i]["n_links"] == linked[i].sum() - 1 and found[i]["component_id"] == label[i] for i in range(len(rows)))
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, _ in odd)
    assert vector_groups(frame.limit(0)).count() == 0
