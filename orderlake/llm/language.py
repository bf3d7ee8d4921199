"""Language of texts from a bidirectional gated recurrent network over bytes, trained in numpy.

Texts are cut into windows of 64 bytes, and every byte of every window gets a probability for each
language from what stands before and after it. A document's probabilities are the mean over its
bytes. Thousands of windows run side by side, so a step of the network is a few matrix operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WINDOW_BYTES = 64
HIDDEN = 8
SIDE_BY_SIDE = 2048
SLICE_BYTES = 1 << 22
STEPS, BATCH, RATE = 700, 192, 0.01
# The network is fitted on at most so many documents of each language and windows of each document.
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_WINDOWS = 6
UNDETERMINED = "und"


@dataclass
class Model:
    """Per direction: input columns for each byte value and recurrent weights; then the output layer."""

    languages: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def values(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, self.output, self.bias]


def _run(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each byte; ``codes`` has a row for each step and a column for each window."""
    state = np.zeros((HIDDEN, codes.shape[1]), np.float32)
    states, steps = np.empty((len(codes), *state.shape), np.float32), []
    for t, row in enumerate(codes):
        given, carried = inputs.take(row, axis=1), recurrent @ state
        gates = given[: 2 * HIDDEN]
        gates += carried[: 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        fresh = given[2 * HIDDEN :]
        fresh += gates[HIDDEN:] * carried[2 * HIDDEN :]
        np.tanh(fresh, out=fresh)
        if keep:
            steps.append((state, gates, fresh, carried[2 * HIDDEN :]))
        state = fresh + gates[:HIDDEN] * (state - fresh)
        states[t] = state
    return states, steps


def _probabilities(model: Model, states: list[np.ndarray]) -> np.ndarray:
    """Chances of each language at each step and window: (steps, languages, windows)."""
    odds = model.output[:, :HIDDEN] @ states[0]
    odds += model.output[:, HIDDEN:] @ states[1]
    odds += model.bias[:, None]
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def _back(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, steps: list, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: gradients of the input columns and the recurrent weights."""
    input_change, recurrent_change = np.zeros_like(inputs), np.zeros_like(recurrent)
    later = np.zeros_like(change[0])
    for t in range(len(codes) - 1, -1, -1):
        before, gates, fresh, carried = steps[t]
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        total = change[t] + later
        inner = total * (1 - update) * (1 - fresh**2)
        gate_change = np.concatenate([total * (before - fresh) * update * (1 - update), inner * carried * reset * (1 - reset)])
        through = np.concatenate([gate_change, inner * reset])
        recurrent_change += through @ before.T
        later = total * update + recurrent.T @ through
        np.add.at(input_change.T, codes[t], np.concatenate([gate_change, inner]).T)
    return input_change, recurrent_change


def train(windows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, languages: list[str]) -> Model:
    """Fit the network to windows (one a row) of known language; languages are drawn equally often."""
    draw = np.random.default_rng(11)
    normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
    model = Model(languages, [normal(3 * HIDDEN, 256) for _ in "ab"], [normal(3 * HIDDEN, HIDDEN) for _ in "ab"], normal(len(languages), 2 * HIDDEN), np.zeros(len(languages), np.float32))
    values = model.values()
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    by_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([draw.choice(own, BATCH // len(languages) + 1) for own in by_language])
        codes = windows[chosen].T
        mask = (np.arange(WINDOW_BYTES)[:, None] < sizes[chosen]).astype(np.float32)
        runs = [_run(c, i, r, keep=True) for c, i, r in zip((codes, codes[::-1]), model.inputs, model.recurrent)]
        states = [runs[0][0], runs[1][0][::-1]]
        error = _probabilities(model, states)
        error[:, labels[chosen], np.arange(len(chosen))] -= 1
        error *= mask[:, None, :] / mask.sum()
        back = [np.einsum("lh,tlb->thb", model.output[:, part], error, optimize=True) for part in (slice(0, HIDDEN), slice(HIDDEN, None))]
        first = _back(codes, model.inputs[0], model.recurrent[0], runs[0][1], back[0])
        second = _back(codes[::-1], model.inputs[1], model.recurrent[1], runs[1][1], back[1][::-1])
        output = np.concatenate([np.einsum("tlb,thb->lh", error, s, optimize=True) for s in states], axis=1)
        rate = RATE * min(1, 3 * (1 - step / (STEPS + 1)))
        for value, mean, square, change in zip(values, means, squares, (first[0], second[0], first[1], second[1], output, error.sum(axis=(0, 2)))):
            mean += 0.1 * (change - mean)
            square += 0.01 * (change**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return model


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of WINDOW_BYTES, each text from a new row on, and the rows' limits per text."""
    counts = np.array([-(-len(x) // WINDOW_BYTES) for x in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    padded = b"".join(x.ljust(int(n) * WINDOW_BYTES, b"\0") for x, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), bounds


def _scores(model: Model, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    rows, bounds = _windows(texts)
    sizes = np.full(len(rows), WINDOW_BYTES)
    filled = np.flatnonzero(np.diff(bounds))
    lengths = np.array([len(x) for x in texts])
    sizes[bounds[filled + 1] - 1] = (lengths[filled] - 1) % WINDOW_BYTES + 1
    summed = np.zeros((len(rows), len(model.languages)))
    for at in range(0, len(rows), SIDE_BY_SIDE):
        codes = np.ascontiguousarray(rows[at : at + SIDE_BY_SIDE].T)
        states = [_run(codes, model.inputs[0], model.recurrent[0])[0], _run(codes[::-1], model.inputs[1], model.recurrent[1])[0][::-1]]
        chances = _probabilities(model, states)
        short = np.flatnonzero(sizes[at : at + SIDE_BY_SIDE] < WINDOW_BYTES)
        for k in short:
            chances[sizes[at + k] :, :, k] = 0
        summed[at : at + SIDE_BY_SIDE] = chances.sum(axis=0).T
    found = np.zeros((len(texts), len(model.languages)))
    if len(filled):
        found[filled] = np.add.reduceat(summed, bounds[filled], axis=0) / lengths[filled, None]
    return found


def fitted_model(docs: DataFrame) -> Model | None:
    """A network fitted to ``docs`` (``doc_id``, ``text``, ``lang``); None if no language is known.

    It learns from a bounded sample: SAMPLE_PER_LANGUAGE documents and SAMPLE_WINDOWS windows of each,
    spread evenly over the text.
    """
    known = docs.where("doc_id is not null and lang is not null and octet_length(text) > 0")
    place = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # Sixteen parts a language keep a very common one from being ranked in a single task.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16)).alias("part")
    chosen = known.select("doc_id", "lang", part).withColumn("n", place).where(F.col("n") <= SAMPLE_PER_LANGUAGE // 16 + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                starts = np.linspace(0, max(0, len(data) - WINDOW_BYTES), SAMPLE_WINDOWS).astype(int)
                found += [(doc_id, lang, data[s : s + WINDOW_BYTES]) for s in sorted(set(starts.tolist()))]
            yield pa.RecordBatch.from_pydict({"doc_id": [x[0] for x in found], "lang": [x[1] for x in found], "data": [x[2] for x in found]})

    rows = (
        known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
        .select("doc_id", "lang", "text").mapInArrow(cut, "doc_id long, lang string, data binary").collect()
    )
    rows.sort(key=lambda r: (r["lang"], r["doc_id"], bytes(r["data"])))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    data = [bytes(r["data"]) for r in rows]
    labels = np.array([languages.index(r["lang"]) for r in rows])
    return train(_windows(data)[0], np.array([len(x) for x in data]), labels, languages)


def languages_of(docs: DataFrame, model: Model | None) -> DataFrame:
    """``document`` (a struct of the columns as they came), ``lang_pred`` and ``score`` of every text.

    Only the column ``text`` is used. A null text, or one without any letter, is ``und`` with a
    score of 0. Otherwise the score is the mean probability of the language over the text's bytes.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            lettered, texts = batch.column(1).to_pylist(), batch.column(0).field("text").cast(pa.large_binary())
            names, scores, first = [], [], 0
            while first < len(texts):
                last, size, block = first, 0, []
                while last < len(texts) and (not block or size < SLICE_BYTES):
                    block.append(texts[last].as_py() if model and lettered[last] else b"")
                    size += len(block[-1])
                    last += 1
                found = _scores(model, block) if model else np.zeros((len(block), 1))
                names += [model.languages[k] if x else UNDETERMINED for k, x in zip(found.argmax(axis=1), block)]
                scores.append(found.max(axis=1))
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.minimum(np.concatenate([np.zeros(0), *scores]), 1))],
                ["document", "lang_pred", "score"],
            )

    given = docs.select(F.struct("*").alias("document"), F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered"))
    return given.mapInArrow(predict, StructType([given.schema[0], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fitted_model(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return languages_of(docs.select("doc_id", "text"), model).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "lang_pred", "score"
    )
