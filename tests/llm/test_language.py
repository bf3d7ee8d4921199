"""The language network: gradients against numeric ones, and languages made up for the test."""

from __future__ import annotations

import random

import numpy as np

from orderlake.llm import language
from orderlake.llm.language import HIDDEN, fitted_model, languages_of


def test_gradients_equal_numeric_ones():
    """One direction of the network, with a random linear function of its states as the loss."""
    draw = np.random.default_rng(2)
    codes = draw.integers(0, 256, (5, 3))
    inputs, recurrent = draw.normal(0, 0.5, (3 * HIDDEN, 256)), draw.normal(0, 0.5, (3 * HIDDEN, HIDDEN))
    weights = draw.normal(size=(5, HIDDEN, 3))
    loss = lambda: float((language._run(codes, inputs, recurrent)[0].astype(float) * weights).sum())
    steps = language._run(codes, inputs, recurrent, keep=True)[1]
    for values, gradient in zip((inputs, recurrent), language._back(codes, inputs, recurrent, steps, weights)):
        places = np.argwhere(np.abs(gradient) > 0.05)
        for i, j in places[draw.choice(len(places), 20)]:
            kept, ends = values[i, j], []
            for step in (0.01, -0.01):
                values[i, j] = kept + step
                ends.append(loss())
            values[i, j] = kept
            assert abs((ends[0] - ends[1]) / 0.02 - gradient[i, j]) < 0.01 + 0.02 * abs(gradient[i, j])


def test_unseen_texts_and_odd_ones(spark):
    draw = random.Random(4)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ei", "ung", "ver"], "cc": ["привет", "мир", "да"]}
    text = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, draw.choice([3, 30, 300])), lang) for i, lang in enumerate(draw.choices(sorted(syllables), k=300))]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", "bb"), (902, text("aa", 5), None)], "doc_id long, text string, lang string")
    model = fitted_model(docs.where("doc_id >= 100"))
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "12 !? 3", "x"), (1003, text("bb", 60_000), "bb")]
    unseen = docs.where("doc_id < 100").unionByName(spark.createDataFrame(odd, docs.schema))
    found = {r["document"]["doc_id"]: (r["lang_pred"], r["score"]) for r in languages_of(unseen, model).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows[:100]) >= 97
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0)
    assert found[1003][0] == "bb" and 0.9 < found[1003][1] <= 1
    assert languages_of(docs.limit(0), model).count() == 0
    assert fitted_model(docs.limit(0)) is None
    assert {r["lang_pred"] for r in languages_of(docs, None).collect()} == {"und"}
