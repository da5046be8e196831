"""Toxicity scores from a convolutional text classifier trained in numpy.

A word is the sum of three hashed embedding rows: the whole word and its first
four and six bytes, so inflected and compound forms share what is known of
their stem. Filters over one, two and three neighbouring words run along the
text; the greatest answer of each filter (max pooling) feeds a logistic output.
Embeddings, filters and output are trained by stochastic gradient descent: first on
a bounded sample, for a common start, then in rounds on all labelled documents. In a
round every task goes on from the same model with its share of the documents, and each
parameter becomes the mean of what the tasks that changed it made of it. A
fifth of all labelled documents, held back, sets one threshold for each language, where
the language is the one identified from the text itself (by a model fitted on the
sample); scores are shifted so that 0.5 is that threshold.

Defined cases: null and empty texts score like a text on which no filter
answers; without labelled documents every score is 0. Very long texts are read
whole, repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.language_id import LanguageModel
from tickflow.llm.language_id import fit as fit_language
from tickflow.llm.row_marks import rows_marked
from tickflow.llm.samples import fold, training_sample
from tickflow.llm.words import hashed_words, in_slices
from tickflow.session import cut_lineage

BUCKETS = 1 << 16
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
SAMPLE_ROWS = 5000
SAMPLE_BYTES = 20_000
BLOCK = 1 << 16
ROWS_PER_TASK = 10_000
ROUNDS = 2
GRID = np.linspace(-3, 3, 61)


def _rows_of_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hashed_words(texts, heads=(4, 6))
    kinds = [words.hashes, *words.heads.values()]
    return np.stack([((h + np.uint64(k)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.uint16) for k, h in enumerate(kinds)], 1), words.rows


@dataclass
class ToxicityModel:
    """``taps`` holds, for each width and place in the window, one column per filter."""

    table: np.ndarray
    taps: np.ndarray
    shifts: np.ndarray
    output: np.ndarray
    bias: float
    languages: LanguageModel | None = None
    thresholds: np.ndarray | None = None

    def parameters(self) -> np.ndarray:
        """All that is trained, in rows as wide as an embedding."""
        rest = [self.taps.T, self.shifts.reshape(-1, DIMENSIONS), self.output.reshape(-1, DIMENSIONS)]
        return np.concatenate([self.table, *rest, np.full((1, DIMENSIONS), self.bias, np.float32)])

    def with_parameters(self, rows: np.ndarray) -> ToxicityModel:
        table, taps, shifts, output, bias = np.split(rows.copy(), np.cumsum([len(self.table), self.taps.shape[1], self.shifts.size // DIMENSIONS, self.output.size // DIMENSIONS]))
        return replace(self, table=table, taps=taps.T.copy(), shifts=shifts.reshape(self.shifts.shape), output=output.ravel(), bias=float(bias[0, 0]))

    def embed(self, ids: np.ndarray) -> np.ndarray:
        return self.table[ids[:, 0]] + self.table[ids[:, 1]] + self.table[ids[:, 2]]

    def answers(self, x: np.ndarray) -> list[np.ndarray]:
        """Each width's filter answers at every place of a text."""
        parts, out, at = x @ self.taps, [], 0
        for k, width in enumerate(WIDTHS):
            n = max(0, len(x) - width + 1)
            total = parts[:n, at : at + FILTERS] + self.shifts[k]
            for j in range(1, width):
                total += parts[j : j + n, at + j * FILTERS : at + (j + 1) * FILTERS]
            out.append(total)
            at += width * FILTERS
        return out

    def pooled(self, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Greatest answer of every filter in every text, at least 0."""
        out = np.zeros((len(rows) - 1, FILTERS * len(WIDTHS)), np.float32)
        text = np.repeat(np.arange(len(rows) - 1, dtype=np.int32), np.diff(rows))
        for at in range(0, len(ids), BLOCK):  # bounded scratch memory, overlapping by the widest filter
            owner = text[at : at + BLOCK + max(WIDTHS) - 1]
            for k, answer in enumerate(self.answers(self.embed(ids[at : at + len(owner)]))):
                n = len(answer)
                if not n:
                    continue
                answer[owner[:n] != owner[len(owner) - n :]] = 0
                begins = np.flatnonzero(np.r_[True, owner[1:n] != owner[: n - 1]])
                here, part = owner[begins], out[:, k * FILTERS : (k + 1) * FILTERS]
                part[here] = np.maximum(part[here], np.maximum.reduceat(answer, begins))
        return out

    def logits(self, texts: pa.Array) -> np.ndarray:
        pooled = [self.pooled(*_rows_of_words(part)) for part in in_slices(texts)]
        return np.concatenate(pooled) @ self.output + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = self.logits(texts)
        if self.languages is not None:
            logits = logits - self.thresholds[self.languages.predict(texts)[0]]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class _Training:
    """Gradient descent on single texts, each parameter's step shrinking with its past gradients."""

    def __init__(self, model: ToxicityModel, rate: float, past: float = 1e-3):
        self.model, self.rate = model, rate
        self.past = {name: np.full_like(getattr(model, name), past) for name in ("table", "taps", "shifts", "output")}

    def step(self, name: str, gradient: np.ndarray, at=...) -> None:
        past = self.past[name]
        past[at] += gradient * gradient
        getattr(self.model, name)[at] -= self.rate * gradient / np.sqrt(past[at])

    def learn(self, ids: np.ndarray, label: int) -> None:
        m, filters = self.model, np.arange(FILTERS)
        best = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
        places = [None] * len(WIDTHS)
        for begin in range(0, len(ids), BLOCK):  # bounded scratch memory, overlapping by the widest filter
            for k, answer in enumerate(m.answers(m.embed(ids[begin : begin + BLOCK + max(WIDTHS) - 1]))):
                if len(answer):
                    here = answer.argmax(0)
                    top = answer[here, filters]
                    places[k] = here + begin if places[k] is None else np.where(top > best[k], here + begin, places[k])
                    best[k] = np.maximum(best[k], top)
        pooled = np.maximum(best, 0).ravel()
        weight = 3.0 if label else 1.0
        error = weight * (1 / (1 + np.exp(-np.clip(pooled @ m.output + m.bias, -30, 30))) - label)
        if abs(error) < 0.02:
            return
        back = (error * m.output * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
        taps, rows, changes, at = np.zeros_like(m.taps), [], [], 0
        for k, width in enumerate(WIDTHS):
            for j in range(width):
                if places[k] is not None:
                    columns, words = slice(at, at + FILTERS), places[k] + j
                    taps[:, columns] = m.embed(ids[words]).T * back[k]
                    rows.append(ids[words])
                    changes.append((m.taps[:, columns] * back[k]).T)
                at += FILTERS
        if rows:
            touched, inverse = np.unique(np.concatenate(rows).ravel(), return_inverse=True)
            gradient = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(gradient, inverse, np.repeat(np.concatenate(changes), rows[0].shape[1], 0))
            self.step("table", gradient, touched)
            self.step("taps", taps)
            self.step("shifts", back)
        self.step("output", error * pooled)
        m.bias -= 0.5 * self.rate * error


def _texts_of_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for ids, rows in map(_rows_of_words, in_slices(texts)):
        yield from (ids[a:b] for a, b in zip(rows[:-1], rows[1:]))


def fit(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], epochs: int = 8, rate: float = 0.05) -> ToxicityModel | None:
    """Trains on labelled texts held in memory; None if there are none."""
    if not len(toxic):
        return None
    rng = np.random.default_rng(11)
    words = list(_texts_of_words(texts))
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.3, (DIMENSIONS, FILTERS * sum(WIDTHS))).astype(np.float32),
        np.zeros((len(WIDTHS), FILTERS), np.float32),
        np.full(FILTERS * len(WIDTHS), 0.3, np.float32),
        -2.0,
    )
    training = _Training(model, rate)
    for epoch in range(epochs):
        training.rate = rate * (1 - 0.8 * epoch / epochs)
        for i in rng.permutation(len(words)):
            training.learn(words[i], toxic[i])
    known = [k for k, lang in enumerate(languages) if lang is not None]
    model.languages = fit_language(texts.take(pa.array(known, pa.int64())), [languages[k] for k in known])
    return model


def _round(model: ToxicityModel, labelled: DataFrame, rate: float) -> ToxicityModel:
    """The model after every task went once through its share of ``labelled``."""
    columns = [f"v{k}" for k in range(DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = model.parameters()
        training = _Training(model.with_parameters(before), rate, past=1.0)
        for batch in batches:
            for ids, label in zip(_texts_of_words(batch.column("text")), batch.column("toxic").to_pylist()):
                training.learn(ids, label)
        after = training.model.parameters()
        changed = np.flatnonzero((after != before).any(1))
        yield pa.record_batch([pa.array(changed), *(pa.array(v) for v in after[changed].T.copy())], ["parameter", *columns])

    changes = labelled.select("text", "toxic").mapInArrow(learn, "parameter bigint, " + ", ".join(f"{c} float" for c in columns))
    means = changes.groupBy("parameter").agg(*[F.avg(c).alias(c) for c in columns]).toArrow()
    parameters = model.parameters()
    parameters[means["parameter"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], 1)
    return model.with_parameters(parameters)


def _thresholds(model: ToxicityModel, held: DataFrame) -> np.ndarray:
    """For each language the logit that errs least on all held-back texts, drawn towards 0."""

    @F.arrow_udf("struct<language: int, step: int>")
    def place(texts: pa.Array) -> pa.Array:
        steps = np.searchsorted(GRID, model.logits(texts), "right")  # so many thresholds call the text toxic
        return pa.StructArray.from_arrays([pa.array(model.languages.predict(texts)[0], pa.int32()), pa.array(steps, pa.int32())], ["language", "step"])

    counts = np.zeros((len(model.languages.languages), len(GRID) + 1, 2))
    for language, step, toxic, n in held.select(place("text").alias("p"), (F.col("toxic") > 0).cast("int").alias("toxic")).groupBy("p.language", "p.step", "toxic").count().collect():
        counts[language, step, toxic] = n
    up_to = counts.cumsum(1)[:, :-1]
    errors = up_to[:, :, 1] + counts[:, :, 0].sum(1, keepdims=True) - up_to[:, :, 0] + 0.2 * np.abs(GRID)
    return GRID[errors.argmin(1)]


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a label, stored in shares for the tasks that learn from them.

    Most documents without one are left out first, by a bit for the hash of each labelled id. The
    exact labels then go to the shares of their texts, so that a text moves only once.
    """
    known = cut_lineage(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    count = known.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(16 * max(1, count))).alias("place")
    likely = rows_marked(documents.select("doc_id", "text", "lang", place), "place", known.select(place)).drop("place")
    likely = likely.withColumn("share", F.xxhash64("doc_id", "text"))
    toxic = likely.select("doc_id", "share").join(known, "doc_id").withColumn("is_label", F.lit(True))
    shared = likely.withColumn("is_label", F.lit(False)).unionByName(toxic, allowMissingColumns=True).repartition(1 + count // ROWS_PER_TASK, "share")
    labelled = shared.withColumn("toxic", F.max("toxic").over(Window.partitionBy("share", "doc_id"))).where("toxic is not null and not is_label")
    return cut_lineage(labelled.drop("is_label").sortWithinPartitions("share"))


def fit_on(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel | None:
    """Fits on all labelled documents, from a start on about ``sample_rows`` of them of at most ``sample_bytes`` bytes each."""
    labelled = _labelled(documents, labels)
    held = F.pmod("share", F.lit(5)) == 4
    training = labelled.where(~held)
    sample = training_sample(training.drop("share"), "doc_id", sample_rows, sample_bytes)
    model = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), sample["lang"].to_pylist())
    if model is None:
        return None
    for k in range(ROUNDS):
        model = _round(model, training, 0.05 / (k + 1))
    if model.languages is not None:
        model.thresholds = _thresholds(model, labelled.where(held))
    return model


def scorer(model: ToxicityModel | None) -> Callable[[Column], Column]:
    """A column function from text to the probability that it is toxic."""
    if model is None:
        return lambda text: F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with the model trained on the labelled ones among them."""
    return documents.where(scorer(fit_on(documents, labels))(F.col("text")) < 0.5)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document.

    Learns from labelled documents in four of five folds of the id's hash;
    ``held_out`` marks the fifth, on which the accuracy can be measured.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    score = scorer(fit_on(documents.where(~held_out), spark.read.parquet(f"{root}/labels.parquet")))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
