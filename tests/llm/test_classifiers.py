"""Language, toxicity and licence models: held-out accuracy and odd rows."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rows import ODD_TEXTS, documents
from tickflow.llm import language_id, license_scan, toxicity

# Made-up words of two invented languages, and made-up words that stand for abuse.
STEMS = {"aa": ["balo", "miru", "tane", "soki", "reda", "luni"], "bb": ["grasht", "worn", "kelp", "thrum", "drost", "vinck"]}
ABUSE = ["zzvile", "zzfoul", "zzrank"]


def sentence(rng, lang, n=40):
    return " ".join(rng.choice(STEMS[lang]) + rng.choice(["", "s", "en"]) for _ in range(n))


def test_languages_of_new_texts_are_found(spark):
    rng = random.Random(1)
    langs = [rng.choice(["aa", "bb"]) for _ in range(400)]
    texts = [sentence(rng, lang) for lang in langs]
    model = language_id.fit_on(documents(spark, texts[:300], langs[:300]))
    predict = language_id.predictor(model)
    rows = documents(spark, texts[300:] + ODD_TEXTS).select("doc_id", "text", predict(F.col("text")).alias("p")).collect()
    found = {r.doc_id: r.p for r in rows}
    assert sum(found[i].lang == langs[300 + i] for i in range(100)) >= 98
    for row in rows:
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.p.lang, row.p.score) == ("und", 0.0)
        assert 0 <= row.p.score <= 1


def test_without_known_languages_all_are_undetermined(spark):
    rows = documents(spark, ["some text", None])
    predict = language_id.predictor(language_id.fit_on(rows))
    assert {r.lang for r in rows.select(predict(F.col("text")).alias("p")).select("p.lang").collect()} == {"und"}


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        words, toxic = sentence(rng, rng.choice(["aa", "bb"])).split(), int(i % 4 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(ABUSE)
        texts.append(" ".join(words))
        labels.append(toxic)
    rows = documents(spark, texts, ["aa"] * 600)
    known = spark.createDataFrame([(i, None, labels[i]) for i in range(450)] + [(None, None, 1), (3, None, None)], "doc_id bigint, quality int, toxic int")
    score = toxicity.scorer(toxicity.fit_on(rows, known))
    found = {r.doc_id: r.s for r in rows.select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert sum((found[i] >= 0.5) == labels[i] for i in range(450, 600)) >= 145
    odd = documents(spark, ODD_TEXTS).select(score(F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    kept = toxicity.drop_toxic(rows.withColumn("score", F.lit("mine")), known)
    assert kept.columns == [*rows.columns, "score"]


def test_without_labels_nothing_is_toxic(spark):
    rows = documents(spark, ["some text", None])
    assert toxicity.drop_toxic(rows, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 2


def test_held_out_documents_of_the_sample_tables(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = language_id.identify_languages(spark, root).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    rows = toxicity.score_toxicity(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.9 * len(rows)


@pytest.fixture(scope="module")
def licences():
    rng = random.Random(3)
    return license_scan.fit([sentence(rng, rng.choice(["aa", "bb"])) for _ in range(300)])


def test_licence_notices_are_found_where_they_are(spark, licences):
    rng = random.Random(4)
    texts, expected = list(ODD_TEXTS), set()
    for family, notices in license_scan.NOTICES.items():
        for notice in notices:
            expected |= {(len(texts), 1, family), (len(texts), 3, family)}
            texts.append(f"{sentence(rng, 'aa')}\n{notice}\n\n{notice.upper()}\n{sentence(rng, 'bb')}")
    texts += [sentence(rng, "aa"), "The licence of a driver is not a licence of a program."]
    find = license_scan.finder(licences)
    rows = documents(spark, texts).select("doc_id", F.inline(find(F.col("text")))).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == expected


def licences_in(model, text):
    return [(found["paragraph"], found["family"]) for found in model.scan(pa.array([text]))[0]]


def test_reserved_rights_and_licences_without_a_template_are_reported(licences):
    assert licences_in(licences, "Copyright 2020 A. Writer\nAll rights reserved.") == [(1, "reserved")]
    assert licences_in(licences, "Licensed under the Mozilla Public License, version 2.0.") == [(0, "mpl")]
    assert licences_in(licences, "Licensed under CC BY-SA 4.0.") == [(0, "cc-by-sa")]
    # Licences made up for the test.
    for notice in ("Licensed under the Zork Public License, version 2.0.", "Released under the terms of the Zork licence", "SPDX-License-Identifier: Zork"):
        assert licences_in(licences, f"first line\n{notice}") == [(1, "unknown")]
    for ordinary in ("The film was released under another title.", "All rights and duties of a tenant", "She has a licence to fish."):
        assert licences_in(licences, ordinary) == []


@pytest.mark.parametrize("family", ["apache", "epl", "lgpl", "mpl"])
def test_notices_of_a_family_that_was_held_back_are_unknown(monkeypatch, family):
    notices = license_scan.NOTICES[family]
    rest = {name: known for name, known in license_scan.NOTICES.items() if name != family}
    for name, value in {"NOTICES": rest, "FAMILIES": sorted(rest), "OTHER": len(rest), "NONE": len(rest) + 1}.items():
        monkeypatch.setattr(license_scan, name, value)
    rng = random.Random(3)
    model = license_scan.fit([sentence(rng, rng.choice(["aa", "bb"])) for _ in range(300)])
    found = [name for notice in notices for _, name in licences_in(model, notice)]
    assert found and set(found) == {"unknown"}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_wrapped_notices_are_found_once_where_they_begin(licences, mark):
    rng = random.Random(5)
    for family, notices in license_scan.NOTICES.items():
        for notice in notices:
            for width in (40, 75):
                wrapped = textwrap.wrap(notice, width)
                before, after = (textwrap.wrap(sentence(rng, "aa", 400), width) for _ in range(2))
                text = "\n".join(mark + line for line in [*before, *wrapped, *wrapped, *after])
                assert licences_in(licences, text) == [(len(before), family), (len(before) + len(wrapped), family)]


def test_licence_scan_of_an_empty_table(spark):
    rows = documents(spark, [])
    find = license_scan.finder(license_scan.fit_on(rows))
    assert rows.select(F.inline(find(F.col("text")))).count() == 0


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    """Few texts are in the sample, and the words that mark toxic ones are made up for the test."""
    rng = random.Random(5)
    texts = [" ".join([*(f"w{rng.randrange(200)}" for _ in range(20)), f"{'bad' if i % 3 == 0 else 'good'}{i % 8}"]) for i in range(1500)]
    known = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1500)], "doc_id bigint, toxic int")
    model = toxicity.fit_on(documents(spark, texts), known, sample_rows=10)
    assert ((model.scores(pa.array(texts)) >= 0.5) == [i % 3 == 0 for i in range(1500)]).mean() > 0.9


def test_thresholds_err_least_on_all_held_back_texts(spark):
    texts = [f"text number {i}" for i in range(300)]
    model = toxicity.fit(pa.array(texts), np.arange(300) % 2, ["aa", "bb"] * 150, epochs=1)
    held = spark.createDataFrame([(t, int(i % 5 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    logits, found = model.logits(pa.array(texts)), model.languages.predict(pa.array(texts))[0]
    toxic = np.arange(300) % 5 == 0
    for k, threshold in enumerate(toxicity._thresholds(model, held)):
        x, y = logits[found == k], toxic[found == k]
        errors = [((x >= t) != y).sum() + 0.2 * abs(t) for t in toxicity.GRID]
        assert threshold == toxicity.GRID[int(np.argmin(errors))]


def test_labelled_texts_move_once_however_many_labels_there_are(spark, monkeypatch, capsys):
    ids = [0, 1, 2, 2, 2, 3, None, None, *range(4, 60)]
    texts = [None, "", "one", "one", "two", *(f"text {k}" for k in range(len(ids) - 5))]
    rows = spark.createDataFrame([(i, t, "aa") for i, t in zip(ids, texts)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 0), (99, 1)], "doc_id bigint, toxic int")
    stored = []
    monkeypatch.setattr(toxicity, "cut_lineage", lambda df: stored.append(df) or df.checkpoint())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more labels than can be sent to every task
    try:
        found = toxicity._labelled(rows, labels).select("doc_id", "text", "toxic").collect()
        stored[-1].select("*").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    toxic = {0: 1, 1: 0, 2: 1, 9: 0}
    expected = [(i, t, toxic[i]) for i, t in zip(ids, texts) if i in toxic]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("text#" in columns for columns in moved) == 1
