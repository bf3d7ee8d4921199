"""Toxicity scores from a convolutional text classifier, trained here in numpy.

A word is the sum of three hashed embeddings: of the word, of its first four and of its first five
bytes, so unseen forms of a known stem are recognised. Filters one, two and three words wide run
over the whole text, each keeps its largest value, and a linear layer turns these into a score.
Embeddings start from how much likelier a word is in toxic documents; training then adjusts
everything together.

Scores are calibrated by language: held-back documents give each language a threshold, and the
score is shifted so that this threshold reads 0.7. The language is itself guessed from the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, DoubleType

from orderlake.llm.words import ALPHANUMERIC, Words, hashed_words

BUCKETS = 1 << 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIXES = (4, 5)
SMOOTHING = 5.0
EPOCHS, BATCH, STEP = 5, 64, 0.03
BLOCK_WORDS = 1 << 15
# The classifier is fitted on at most so many documents of each label, and none over this size.
SAMPLE_PER_LABEL = 4000
SAMPLE_TEXT_BYTES = 200_000
THRESHOLD = 0.7


@dataclass
class Model:
    table: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    profiles: np.ndarray
    shifts: np.ndarray


def features(words: Words) -> np.ndarray:
    """Embedding rows of each word: itself and its prefixes."""
    kinds = [words.hashes, *words.prefixes]
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in kinds], axis=1)


def _responses(embedded: np.ndarray, ends: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Every filter at every word; -inf where it would reach over the end of a document."""
    parts = embedded @ filters.transpose(1, 0, 2).reshape(SIZE, -1)
    found, used = [], 0
    for width in WIDTHS:
        total = parts[:, used * FILTERS : (used + 1) * FILTERS].copy()
        for k in range(1, width):
            total[:-k] += parts[k:, (used + k) * FILTERS : (used + k + 1) * FILTERS]
            total[np.maximum(ends - k, 0)] = -np.inf
        found.append(total)
        used += width
    return np.concatenate(found, axis=1)


def _raw_scores(model: Model, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds and guessed language of documents; ``bounds`` are their word limits in ``rows``."""
    count = len(bounds) - 1
    pooled = np.zeros((count, FILTERS * len(WIDTHS)), np.float32)
    languages = np.zeros((count, model.profiles.shape[1]), np.float32)
    first = 0
    while first < count:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_WORDS, side="right")) - 1)
        own = np.flatnonzero(np.diff(bounds[first : last + 1])) + first
        if len(own):
            begin = bounds[first]
            block = rows[begin : bounds[last]]
            embedded = model.table[block[:, 0]] + model.table[block[:, 1]] + model.table[block[:, 2]]
            values = _responses(embedded, bounds[own + 1] - begin, model.filters)
            pooled[own] = np.maximum.reduceat(values, bounds[own] - begin, axis=0)
            languages[own] = np.add.reduceat(model.profiles[block[:, 0]], bounds[own] - begin, axis=0)
        first = last
    return np.maximum(pooled + model.offsets, 0) @ model.weights + model.bias, languages.argmax(axis=1)


def _scores(model: Model, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    odds, language = _raw_scores(model, rows, bounds)
    return 1 / (1 + np.exp(-np.clip(odds.astype(np.float64) - model.shifts[language], -40, 40)))


def _best_threshold(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap in the scores that gives the best F1."""
    order = np.argsort(-odds)
    odds, toxic = odds[order], toxic[order]
    hits = np.cumsum(toxic)
    quality = 2 * hits / (np.arange(1, len(odds) + 1) + hits[-1])
    quality[:-1][odds[:-1] == odds[1:]] = -1
    cut = int(quality.argmax())
    return float((odds[cut] + odds[cut + 1]) / 2) if cut + 1 < len(odds) else float(odds[cut] - 1)


def train(docs: list[np.ndarray], toxic: np.ndarray, languages: list[str | None]) -> Model:
    """Fit the classifier to word features of labelled documents; every fifth calibrates it."""
    draw = np.random.default_rng(7)
    names = sorted({x for x in languages if x}) or [""]
    model = Model(
        draw.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32),
        draw.normal(0, 0.1, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32),
        np.full(FILTERS * len(WIDTHS), -0.5, np.float32),
        np.full(FILTERS * len(WIDTHS), 0.2, np.float32),
        -1.0,
        np.zeros((BUCKETS, len(names)), np.float32),
        np.zeros(len(names)),
    )
    held_back = np.arange(len(docs)) % 5 == 4
    fitted = [k for k in np.flatnonzero(~held_back) if len(docs[k])]
    if not fitted or len(set(toxic[fitted].tolist())) < 2:
        return model

    seen = np.full((2, BUCKETS), SMOOTHING)
    spoken = np.full((len(names), BUCKETS), 0.1)
    for k in fitted:
        seen[int(toxic[k])][np.unique(docs[k])] += 1
        if languages[k]:
            np.add.at(spoken[names.index(languages[k])], docs[k][:, 0], 1)
    share = [max(1, int((toxic[fitted] == x).sum())) for x in (0, 1)]
    model.table[:, 0] = (np.log(seen[1] / (share[1] + SMOOTHING)) - np.log(seen[0] / (share[0] + SMOOTHING))) / 2
    model.filters[[0, 1, 3], 0] += 0.5
    model.profiles = np.log(spoken / spoken.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()

    tiny = 1e-6
    squares = [np.full(x.shape, tiny, np.float32) for x in (model.table, model.filters, model.offsets, model.weights)]
    bias_square = tiny
    for _ in range(EPOCHS):
        order = draw.permutation(fitted)
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            rows = np.concatenate([docs[k] for k in chosen])
            bounds = np.concatenate([[0], np.cumsum([len(docs[k]) for k in chosen])])
            embedded = model.table[rows[:, 0]] + model.table[rows[:, 1]] + model.table[rows[:, 2]]
            values = _responses(embedded, bounds[1:], model.filters)
            peaks = np.stack([begin + values[begin:end].argmax(axis=0) for begin, end in zip(bounds[:-1], bounds[1:])])
            top = np.take_along_axis(values, peaks, axis=0) + model.offsets
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(active @ model.weights + model.bias))) - toxic[chosen]).astype(np.float32) / len(chosen)

            back = np.where(top > 0, error[:, None] * model.weights, 0).astype(np.float32)
            filter_change = np.zeros_like(model.filters)
            places, changes, used = [], [], 0
            for n, width in enumerate(WIDTHS):
                part = slice(n * FILTERS, (n + 1) * FILTERS)
                for k in range(width):
                    spots = np.minimum(peaks[:, part] + k, len(rows) - 1)
                    filter_change[used] = np.einsum("df,dfe->ef", back[:, part], embedded[spots])
                    places.append(spots.ravel())
                    changes.append((back[:, part, None] * model.filters[used].T[None]).reshape(-1, SIZE))
                    used += 1
            touched = rows[np.concatenate(places)].ravel()
            buckets, which = np.unique(touched, return_inverse=True)
            table_change = np.zeros((len(buckets), SIZE), np.float32)
            np.add.at(table_change, which, np.repeat(np.concatenate(changes), rows.shape[1], axis=0))
            squares[0][buckets] += table_change**2
            model.table[buckets] -= STEP * table_change / np.sqrt(squares[0][buckets])
            for value, square, change in zip(
                (model.filters, model.offsets, model.weights), squares[1:], (filter_change, back.sum(axis=0), active.T @ error)
            ):
                square += change**2
                value -= STEP * change / np.sqrt(square)
            bias_square += float(error.sum()) ** 2
            model.bias -= STEP * float(error.sum()) / bias_square**0.5

    checked = np.flatnonzero(held_back)
    if len(checked) < 10 or not 0 < toxic[checked].sum() < len(checked):
        checked = np.arange(len(docs))
    rows = np.concatenate([docs[k] for k in checked])
    odds, guessed = _raw_scores(model, rows, np.concatenate([[0], np.cumsum([len(docs[k]) for k in checked])]))
    reads = np.log(THRESHOLD / (1 - THRESHOLD))
    model.shifts[:] = _best_threshold(odds, toxic[checked]) - reads
    for k in range(len(names)):
        own = guessed == k
        if 10 <= toxic[checked][own].sum() < own.sum():
            model.shifts[k] = _best_threshold(odds[own], toxic[checked][own]) - reads
    return model


def fitted_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model fitted to ``labels`` (``doc_id``, ``toxic``) of ``docs`` (``doc_id``, ``text``, ``lang``).

    It learns from a sample in the order of a hash, bounded by SAMPLE_PER_LABEL.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("toxic = 0").orderBy(*order).limit(SAMPLE_PER_LABEL).unionByName(
        known.where("toxic = 1").orderBy(*order).limit(SAMPLE_PER_LABEL)
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                features(words)[begin:end].tobytes()
                for words in hashed_words(batch.column(3), ALPHANUMERIC, lower=True, prefixes=PREFIXES)
                for begin, end in zip(words.bounds[:-1], words.bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], ["doc_id", "toxic", "lang", "words"])

    rows = (
        docs.select("doc_id", "text", "lang")
        .where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.col("lang").cast("string").alias("lang"), "text")
        .mapInArrow(described, "doc_id long, toxic int, lang string, words binary")
        .collect()
    )
    rows.sort(key=lambda r: (hash((r["doc_id"], 1)), r["doc_id"], r["toxic"], bytes(r["words"])))
    found = [np.frombuffer(r["words"], np.int32).reshape(-1, 1 + len(PREFIXES)) for r in rows]
    return train(found, np.array([r["toxic"] for r in rows], np.float64), [r["lang"] for r in rows])


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: structs ``document`` (the columns as they came) with ``score``.

    Only the column ``text`` is used. The score runs from 0 to 1; 0.7 or more means toxic. Null and
    empty texts get the score of a text in which no filter finds anything.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for words in hashed_words(batch.column(0).field("text"), ALPHANUMERIC, lower=True, prefixes=PREFIXES):
                found.append(_scores(sent.value, features(words), words.bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["document", "score"])

    given = docs.select(F.struct("*").alias("document"))
    return given.mapInArrow(score, StructType([*given.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def without_toxic_documents(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """The documents that score under the threshold of a model fitted to ``labels``.

    Null and empty texts stay, as nothing in them is toxic. An empty table stays empty.
    """
    model = fitted_model(labelled_docs.select("doc_id", "text", "lang"), labels.where(~held_out()))
    return toxicity_scores(docs, model).where(F.col("score") < THRESHOLD).select("document.*")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learnt from two thirds of ``labels``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fitted_model(docs.select("doc_id", "text", "lang"), labels.where(~held_out()))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "document.doc_id",
        held_out("document.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
