"""Language identification with averaged subword embeddings.

A word gives five subwords: itself and its first and last two and four bytes.
Each is hashed to a row of an embedding table; a text is the mean of its rows,
and a linear softmax turns that mean into one probability per language. Table
and softmax are trained together by stochastic gradient descent in numpy, on a
bounded sample of texts with a known language. A tenth of the sample is held
back: it sets the temperature that makes the probabilities honest and the least
probability at which a prediction is accepted.

Defined cases: a null text or one without a letter is ``und`` with score 0; a
table without any labelled text makes every text ``und``. Very long texts are
read whole. Rows are scored one by one, so repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.samples import fold, training_sample
from tickflow.llm.words import hashed_words, in_slices

BUCKETS = 1 << 16
DIMENSIONS = 16
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 20_000
UNDETERMINED = "und"
PREDICTION = "lang string, score double, accepted boolean"


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _subwords(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    words = hashed_words(texts, heads=(2, 4), tails=(2, 4))
    kinds = [words.hashes, *words.heads.values(), *words.tails.values()]
    return [((h + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16) for k, h in enumerate(kinds)], words.rows


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The subwords of each text and the share each has in it."""
    bags = []
    for part in in_slices(texts):
        kinds, rows = _subwords(part)
        for a, b in zip(rows[:-1], rows[1:]):
            ids, counts = np.unique(np.concatenate([ids[a:b] for ids in kinds]), return_counts=True)
            bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    return bags


@dataclass
class LanguageModel:
    """Per-bucket scores of each language (embedding times softmax weights)."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([self._logits(part) for part in in_slices(texts)])

    def _logits(self, texts: pa.Array) -> np.ndarray:
        kinds, rows = _subwords(texts)
        counts = np.maximum(np.diff(rows), 1)[:, None] * len(kinds)
        total = np.zeros((len(rows) - 1, len(self.languages)), np.float64)
        for ids in kinds:
            sums = np.zeros((len(ids) + 1, len(self.languages)))
            np.cumsum(self.scores[ids], axis=0, out=sums[1:])
            total += sums[rows[1:]] - sums[rows[:-1]]
        return (total / counts + self.bias) / self.temperature

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its probability, for each text."""
        p = softmax(self.logits(texts))
        return p.argmax(1), p.max(1)


def fit(texts: pa.Array, languages: list[str], epochs: int = 3, rate: float = 0.1) -> LanguageModel | None:
    """Trains on the given texts; None if there are none."""
    names = sorted(set(languages))
    if not names:
        return None
    labels = np.searchsorted(names, languages)
    bags = _bags(texts)
    rng = np.random.default_rng(7)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    held = np.arange(len(labels)) % 10 == 9
    usable = np.array([len(ids) > 0 for ids, _ in bags])
    past = np.full(BUCKETS, 1e-8, np.float32)  # squared gradients so far, one sum for each row
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~held & usable)):
            ids, share = bags[i]
            mean = share @ table[ids]
            error = softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            past[ids] += share**2 * (back @ back)
            table[ids] -= rate * (share / np.sqrt(past[ids]))[:, None] * back
    model = LanguageModel(names, table @ weights, bias)
    check = np.flatnonzero(held & usable)
    if len(check):
        logits = model.logits(texts.take(pa.array(check)))
        grid = np.geomspace(0.05, 5, 40)
        loss = [-np.log(softmax(logits / t)[np.arange(len(check)), labels[check]] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
        p = softmax(logits / model.temperature)
        wrong = p.max(1)[p.argmax(1) != labels[check]]
        model.least = float(np.quantile(wrong, 0.9)) if len(wrong) else 1 / len(names)
    return model


def fit_on(documents: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel | None:
    """Fits on about ``sample_rows`` documents of at most ``sample_bytes`` bytes with a known ``lang``."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = training_sample(known, "doc_id", sample_rows, sample_bytes)
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def predictor(model: LanguageModel | None) -> Callable[[Column], Column]:
    """A column function from text to ``struct<lang, score, accepted>``."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return lambda text: nothing

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        best, p = model.predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages).take(pa.array(best)), pa.array(p), pa.array(p >= model.least)], ["lang", "score", "accepted"]
        )

    return lambda text: F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.

    Learns from two thirds of the documents, by a hash of their id; ``held_out``
    marks the rest, on which the accuracy can be measured.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    predict = predictor(fit_on(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
