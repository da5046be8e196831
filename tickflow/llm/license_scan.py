"""Finds licence notices in texts, paragraph by paragraph.

Texts are read as words without punctuation. A paragraph goes on over line breaks
up to a line without words, so a notice may be wrapped or stand in a comment; it
is reported at the line where it begins. Candidates are places that share enough word pairs
with some notice below, or that grant or reserve rights in any words.

A sparse logistic regression over hashed words and word pairs classifies every candidate.
Its classes are the licence families, another licence, and none. It is trained in
numpy on the notices, whole and with words left out or put around them, on notices whose
licence was given another name, and on a bounded sample of ordinary paragraphs from
the corpus. A family is reported if it is the likeliest class, more probable than any
wrong answer on held-back examples, and confirmed by likeness to one of its notices;
otherwise the candidate is ``unknown``.

Defined cases: null and empty texts have no notice; a notice repeated in a text
is reported each time; paragraphs of any length are read whole.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.samples import training_sample
from tickflow.llm.words import Words, buffer_of, hashed_words, in_slices, mix


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {long} 4.0 International License."]


#: Notices as projects and authors commonly put them, by licence family.
NOTICES = {
    "agpl": [
        "SPDX-License-Identifier: AGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "apache": [
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "boost": ["SPDX-License-Identifier: BSL-1.0", "Distributed under the Boost Software License, Version 1.0."],
    "bsd": [
        "SPDX-License-Identifier: BSD-3-Clause",
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "epl": [
        "SPDX-License-Identifier: EPL-2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "gpl": [
        "SPDX-License-Identifier: GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "isc": [
        "SPDX-License-Identifier: ISC",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "lgpl": [
        "SPDX-License-Identifier: LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "mpl": [
        "SPDX-License-Identifier: MPL-2.0",
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "Licensed under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "reserved": ["All rights reserved."],
}
FAMILIES = sorted(NOTICES)
OTHER, NONE = len(FAMILIES), len(FAMILIES) + 1  #: a licence of no family, and no licence
UNKNOWN = "unknown"
#: Word pairs that grant or reserve rights by themselves, and those that do if one of ``CLOSING`` follows soon.
GRANTS = ["licensed under", "licenced under", "license identifier", "licence identifier", "hereby granted", "rights reserved"]
LEADING = [f"{word} under" for word in "available covered distributed governed it offered provided published redistributed released shared used".split()] + ["permission to", "permission is"]
CLOSING = "license licence licenses licences granted".split()
SOON = 12
BUCKETS = 1 << 16
SAMPLE_ROWS = 300
SAMPLE_BYTES = 20_000
CONFIRMED = 0.6
FOUND = "array<struct<paragraph: int, family: string, probability: double, similarity: double>>"

_BLANKS = str.maketrans(string.punctuation, " " * len(string.punctuation))
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(string.punctuation.encode())] = 32


def _words(texts: pa.Array) -> Words:
    """Words without punctuation, so that quotes, commas and comment marks make no difference."""
    data, offsets = buffer_of(texts)
    if not len(data):
        return hashed_words(texts)
    return hashed_words(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data])]))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] + np.uint64(3) * hashes[1:])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _bag(hashes: np.ndarray) -> np.ndarray:
    return np.unique(_bucket(np.r_[hashes, _pairs(hashes)]))


def _hashes(phrases: list[str]) -> list[np.ndarray]:
    return [_words(pa.array([phrase])).hashes for phrase in phrases]


class Templates:
    """The word pairs of all notices in sorted order, each with its notice and its place there."""

    def __init__(self) -> None:
        words = [h for family in FAMILIES for h in _hashes(NOTICES[family])]
        notices = [_pairs(h) for h in words]
        self.family = np.repeat(np.arange(OTHER), [len(NOTICES[family]) for family in FAMILIES])
        self.sizes = np.array([len(n) for n in notices])
        pairs = np.concatenate(notices)
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.notice = np.repeat(np.arange(len(notices)), self.sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in self.sizes])[order]
        self.grants, self.leading = (np.concatenate([_pairs(h) for h in _hashes(phrases)]) for phrases in (GRANTS, LEADING))
        self.closing = np.concatenate(_hashes(CLOSING))
        self.seen = np.zeros(BUCKETS, bool)
        self.seen[_bucket(np.concatenate([self.pairs, self.grants, self.leading]))] = True

    def hits(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every way in which one of ``pairs`` is one of a notice: its index and the index here."""
        first = np.searchsorted(self.pairs, pairs)
        count = np.searchsorted(self.pairs, pairs, "right") - first
        return np.repeat(np.arange(len(pairs)), count), np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)

    def similarity(self, hashes: np.ndarray) -> np.ndarray:
        """For every family, the greatest part of a notice's word pairs that is there."""
        _, hit = self.hits(np.unique(_pairs(hashes)))
        part = np.bincount(self.notice[hit], minlength=len(self.sizes)) / self.sizes
        return np.maximum.reduceat(part, np.searchsorted(self.family, np.arange(OTHER)))

    def loose(self, at: np.ndarray, hit: np.ndarray, line: np.ndarray) -> np.ndarray:
        """Spans within one line, in any order and with words between."""
        found = self._spans(at, hit, line)
        return found[found[:, 1] - found[:, 0] <= 3 * (self.sizes[found[:, 2]] + 1)]

    def close(self, at: np.ndarray, hit: np.ndarray, paragraph: np.ndarray) -> np.ndarray:
        """Spans in which the notice's words stand about as far apart as in the notice."""
        start, notice = at - self.place[hit], self.notice[hit]
        order = np.lexsort((start, paragraph, notice))
        at, hit, paragraph, start, notice = (x[order] for x in (at, hit, paragraph, start, notice))
        apart = (np.diff(start) > np.maximum(1, self.sizes[notice[1:]] // 3)) | (np.diff(paragraph) != 0) | (np.diff(notice) != 0)
        return self._spans(at, hit, np.cumsum(np.r_[False, apart])[: len(at)])

    def _spans(self, at: np.ndarray, hit: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Begin, end and notice wherever hits with an equal ``key`` hold enough of one notice."""
        if not len(at):
            return np.zeros((0, 3), np.int64)
        order = np.lexsort((at, key, self.notice[hit]))
        at, hit, key = at[order], hit[order], key[order]
        new = np.r_[True, (np.diff(key) != 0) | (np.diff(self.notice[hit]) != 0)]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        held = np.bincount(np.unique(group * len(self.pairs) + hit) // len(self.pairs))
        notice = self.notice[hit[first]]
        return np.c_[at[first], at[np.r_[first[1:], len(at)] - 1] + 2, notice][held / self.sizes[notice] >= CONFIRMED]


@dataclass
class LicenceModel:
    weights: np.ndarray
    bias: np.ndarray
    least: float
    templates: Templates

    def probabilities(self, bag: np.ndarray) -> np.ndarray:
        """Of every family, of another licence, and of no licence."""
        logits = self.weights[bag].sum(0) + self.bias
        e = np.exp(logits - logits.max())
        return e / e.sum()

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words, known = _words(texts), self.templates
        if len(words.hashes) < 2:
            return out
        breaks, text = np.flatnonzero(words.data == 10), words.row_of_word()
        line = np.searchsorted(breaks, words.begins)
        top = np.searchsorted(breaks, np.r_[words.begins, len(words.data)][words.rows[:-1]])
        row = line + text  # both only grow, so equal sums are the same line of the same text
        part = np.cumsum(np.r_[True, (np.diff(line) > 1) | (np.diff(text) > 0)])  # neighbouring lines, up to one without words
        pairs = _pairs(words.hashes)
        near = np.flatnonzero(known.seen[_bucket(pairs)] & (part[1:] == part[:-1]))
        of, hit = known.hits(pairs[near])
        at = near[of]
        found = np.r_[known.loose(at, hit, row[at]), known.close(at, hit, part[at])]
        places: list[tuple[int, int]] = []
        for begin, end, _ in found[np.argsort(found[:, 0], kind="stable")].tolist():
            first, last = places[-1] if places else (0, 0)
            if 2 * (last - begin) > min(end - begin, last - first):
                places[-1] = (first, max(last, end))
            else:  # a notice right after another may seem to begin in it
                places.append((max(begin, last), end))
        taken = np.array(places, np.int64).reshape(-1, 2)
        lines = set()
        for k in self._grants(words.hashes, near, pairs[near], part):
            before = np.searchsorted(taken[:, 0], k + 1, "right") - 1
            if (before < 0 or taken[before, 1] <= k) and row[k] not in lines:
                lines.add(row[k])
                places.append((k, k + int((part[k : k + SOON] == part[k]).sum())))
        for begin, end in sorted(places):
            p, similarity = self.probabilities(_bag(words.hashes[begin:end])), known.similarity(words.hashes[begin:end])
            best = int(p[:OTHER].argmax())
            sure = p.argmax() == best and p[best] >= self.least and similarity[best] >= CONFIRMED
            name = FAMILIES[best] if sure else UNKNOWN
            out[text[begin]].append({"paragraph": int(line[begin] - top[text[begin]]), "family": name, "probability": float(p[best]), "similarity": float(similarity[best])})
        return out

    def _grants(self, hashes: np.ndarray, near: np.ndarray, pairs: np.ndarray, part: np.ndarray) -> list[int]:
        """Where rights are granted or reserved, in any words."""
        known = self.templates
        leading = near[np.isin(pairs, known.leading)]
        soon = [k for k in leading if np.isin(hashes[k : k + SOON][part[k : k + SOON] == part[k]], known.closing).any()]
        return sorted([*near[np.isin(pairs, known.grants)].tolist(), *soon])


def _examples(templates: Templates, ordinary: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Notices as they are and altered, as long as they are nearest to their own family, and ordinary paragraphs.

    Notices of other licences are made from known ones: words that no other family
    uses, such as a licence's name, give way to words that stand for other names.
    """
    texts, labels = [], []
    used = {family: {w for notice in NOTICES[family] for w in _split(notice)} for family in FAMILIES}
    for label, family in enumerate(FAMILIES):
        own = used[family].difference(*(used[other] for other in FAMILIES if other != family))
        for notice in NOTICES[family]:
            words = notice.split()
            for copy in range(60):
                kept = " ".join(w for w in words if copy < 10 or rng.random() > 0.08)
                around = [ordinary[k] for k in rng.integers(0, len(ordinary), 2)] if ordinary and copy % 3 == 2 else ["", ""]
                similarity = templates.similarity(_words(pa.array([kept])).hashes)
                if similarity[label] > np.delete(similarity, label).max():
                    texts.append(" ".join([*around[0].split()[-6:], kept, *around[1].split()[:6]]))
                    labels.append(label)
                if copy % 2 and own.intersection(_split(notice)):
                    texts.append(" ".join(f"name{rng.integers(1 << 30)}" if w in own else w for w in _split(notice)))
                    labels.append(OTHER)
    return texts + ordinary, np.array(labels + [NONE] * len(ordinary))


def _split(notice: str) -> list[str]:
    return notice.lower().translate(_BLANKS).split()


def fit(ordinary: list[str], epochs: int = 4, rate: float = 0.3) -> LicenceModel:
    """Trains on the notices against ordinary paragraphs, which may themselves hold a few notices."""
    model = LicenceModel(np.zeros((BUCKETS, NONE + 1), np.float32), np.zeros(NONE + 1, np.float32), 0.5, Templates())
    clean = [text for text, found in zip(ordinary, model.scan(pa.array(ordinary, pa.string()))) if not found]
    rng = np.random.default_rng(5)
    texts, labels = _examples(model.templates, clean, rng)
    words = _words(pa.array(texts, pa.string()))
    bags = [_bag(words.hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
    held = np.arange(len(labels)) % 5 == 4
    past = np.full(model.weights.shape, 1e-2, np.float32)
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~held)):
            error = model.probabilities(bags[i])
            error[labels[i]] -= 1
            past[bags[i]] += error**2
            model.weights[bags[i]] -= rate * error / np.sqrt(past[bags[i]]) / max(1, len(bags[i])) ** 0.5
            model.bias -= 0.02 * error
    p = np.array([model.probabilities(bags[i]) for i in np.flatnonzero(held)])
    wrong = p.max(1)[(p.argmax(1) != labels[held]) & (p.argmax(1) < OTHER)]
    model.least = float(np.clip(wrong.max(initial=0.5), 0.5, 0.9))
    return model


def fit_on(documents: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> LicenceModel:
    """Fits against the paragraphs of about ``sample_rows`` documents of at most ``sample_bytes`` bytes."""
    sample = training_sample(documents.select("doc_id", "text").where("text is not null"), "doc_id", sample_rows, sample_bytes)
    return fit([line for text in sample["text"].to_pylist() for line in text.split("\n") if line.strip()])


def finder(model: LicenceModel) -> Callable[[Column], Column]:
    """A column function from text to the notices found in it."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())])
        return pa.array([found for part in in_slices(texts) for found in model.scan(part)], pa.list_(kind))

    return find


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """One row for each licence notice in any document: where it is and which family it names."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", finder(fit_on(documents))(F.col("text")).alias("found"))
    return found.select("doc_id", F.inline("found"))
