"""Toxicity on texts made up for the test, with invented words standing for insults."""

from __future__ import annotations

import random

from orderlake.llm.toxicity import document_toxicity, fitted_model, toxicity_scores


def test_unseen_forms_of_a_stem_are_found(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeioumnrst") for _ in range(6))
    common = [word() for _ in range(300)]
    rows = []
    for i in range(900):
        words = [draw.choice(common) for _ in range(draw.choice([5, 40, 200]))]
        toxic = i % 6 == 0
        for _ in range(draw.choice([1, 3]) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["zbrak", "qwolx"]) + word()[:3])
        rows.append((i, " ".join(words), draw.choice(["en", "de", None]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fitted_model(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(9000, None), (9001, ""), (9002, "...")], "doc_id long, text string")
    scores = toxicity_scores(docs.where("doc_id >= 600").select("doc_id", "text").unionByName(odd), model)
    found = {r["document"]["doc_id"]: r["score"] for r in scores.collect()}
    right = sum((found[i] >= 0.7) == bool(toxic) for i, _, _, toxic in rows[600:])
    assert right >= 0.97 * 300
    assert all(0 <= found[i] < 0.7 for i in (9000, 9001, 9002))
    assert toxicity_scores(docs.limit(0), model).count() == 0


def test_every_document_gets_a_score(spark, odd_dir):
    found = document_toxicity(spark, odd_dir)
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1 or held_out is null").count() == 0
