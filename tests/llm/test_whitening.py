"""Whitened components against a plain numpy version on small vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlake.llm.whitening import SCHEMA, whitened_vectors

ROWS = "vec_id long, embedding array<float>, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "other") for i, v in enumerate(vectors)], ROWS)


@pytest.mark.parametrize("count_copies", [False, True])
def test_components_equal_a_plain_version(spark, count_copies):
    rng = np.random.default_rng(3)
    base = np.float32(rng.normal(size=(60, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 1)
    vectors = [list(map(float, v)) for v in [*base, *[base[0]] * 40, *base[:7]]]
    odd = [None, [], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    got = whitened_vectors(frame(spark, vectors + odd), count_copies=count_copies).collect()
    assert len(got) == 4 * len(vectors)

    x = np.floor(np.float64(np.float32(vectors)) * 256).astype(int)
    fit = x if count_copies else np.unique(x, axis=0)
    totals = fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for row in got:
        e, v = values[-row["component"]], directions[:, -row["component"]]
        whitened = (x[row["vec_id"]] - totals / len(fit)) @ v / math.sqrt(e)
        assert abs(row["whitened"]) == pytest.approx(abs(whitened), abs=1e-8)
        assert row["deviation"] == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(x[row["vec_id"]], totals))
        assert row["explained"] == pytest.approx(e / values.sum(), rel=1e-9)
        assert row["n"] == len(fit) and row["identity_error"] < 1e-9


def test_vectors_without_enough_spread(spark):
    flat = whitened_vectors(frame(spark, [[1.0, 1.0, 0.0], [2.0, 2.0, 0.0], [4.0, 4.0, 0.0]]))
    assert {r["component"] for r in flat.collect()} == {1}
    for vectors in ([], [None], [[1.0, 2.0]] * 3, [[]]):
        empty = whitened_vectors(frame(spark, vectors))
        assert empty.count() == 0 and empty.schema == spark.createDataFrame([], SCHEMA).schema


def test_deviation_beyond_long_is_null(spark):
    rows = whitened_vectors(frame(spark, [[3e7, 1.0], [-3e7, 2.0], [0.0, 3.0]])).collect()
    assert {r["vec_id"]: r["deviation"] is None for r in rows} == {0: True, 1: True, 2: False}
