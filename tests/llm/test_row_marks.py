"""Rows picked by number, without a shuffle of the table they stand in."""

import pytest
from pyspark.sql import functions as F

from rows import documents, prose
from tickflow.llm import row_marks
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.row_marks import rows_marked


@pytest.mark.parametrize("most", [row_marks.MOST_BITMAPS, 0])
def test_marked_rows_equal_those_of_a_join(spark, monkeypatch, most):
    monkeypatch.setattr(row_marks, "MOST_BITMAPS", most)
    rows = spark.range(0, 100_000, 1, 3).select("id", F.monotonically_increasing_id().alias("n"), F.lit("own").alias("bits"), F.lit(1).alias("bucket"))
    chosen = rows.where("id % 7 = 0 or id between 100 and 300").select("n")
    expected = {i for i in range(100_000) if i % 7 == 0 or 100 <= i <= 300}
    assert {r.id for r in rows_marked(rows, "n", chosen.union(chosen)).collect()} == expected
    assert {r.id for r in rows_marked(rows, "n", chosen, "left_anti").collect()} == set(range(100_000)) - expected
    assert rows_marked(rows, "n", chosen.limit(0)).count() == 0


def test_documents_that_stay_are_not_shuffled(spark):
    plan = drop_near_duplicates(documents(spark, [prose(k % 30, 50) for k in range(40)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
