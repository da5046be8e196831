"""Training samples of tables whose ids are missing or repeated."""

from __future__ import annotations

import pytest

from rows import documents, prose
from tickflow.llm.samples import training_sample


@pytest.mark.parametrize("doc_id", [None, 3, 4])
def test_a_sample_is_bounded_and_filled_whatever_the_ids_are(spark, doc_id):
    rows = [(doc_id, prose(seed, 20), None, None, None) for seed in range(600)]
    copies = [(doc_id, "the same text", None, None, None)] * 600
    table = spark.createDataFrame(rows + copies, documents(spark, []).schema)
    sample = training_sample(table, "doc_id", 100, 20_000)
    assert 80 <= len(sample) <= 100
    assert len(set(sample["text"].to_pylist())) == len(sample)
    assert sample.equals(training_sample(table.repartition(7), "doc_id", 100, 20_000))


def test_rows_with_a_known_key_get_its_columns(spark):
    rows = [(k % 50 if k % 3 else None, prose(k, 20), None, None, None) for k in range(300)]
    table = spark.createDataFrame(rows, documents(spark, []).schema)
    known = spark.createDataFrame([(k, k % 2) for k in range(0, 60, 2)], "doc_id bigint, toxic int")
    sample = training_sample(table, "doc_id", 1000, 20_000, known).to_pylist()
    expected = {(row[0], row[1], row[0] % 2) for row in rows if row[0] is not None and row[0] % 2 == 0}
    assert {(r["doc_id"], r["text"], r["toxic"]) for r in sample} == expected
    assert len(training_sample(table, "doc_id", 30, 20_000, known)) <= 30
