from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rows import documents
from tickflow.llm.sharding import grown, number_slots, place, regular_tree, shard_documents
from tickflow.session import cut_lineage


def test_shares_follow_weights(spark):
    tree = [replace(s, weight=3.0) if s.number == 5 else s for s in regular_tree()]
    rows = place(spark.range(52_000), "id", tree, "shard").groupBy("shard").count().collect()
    found = {r.shard: r["count"] for r in rows}
    assert sorted(found) == list(range(24))
    assert abs(found[5] - 6000) < 400 and all(abs(n - 2000) < 250 for s, n in found.items() if s != 5)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = place(place(spark.range(20_000), "id", regular_tree(), "old"), "id", grown(regular_tree()), "new")
    moved = rows.where("old != new").groupBy("new").count().collect()
    assert [r.new for r in moved] == [24] and 600 < moved[0]["count"] < 1000


def test_a_changed_weight_moves_rows_only_into_its_subtree(spark):
    heavier = [replace(s, weight=2.0) if s.number == 9 else s for s in regular_tree()]
    rows = place(place(spark.range(20_000), "id", regular_tree(), "old"), "id", heavier, "new").where("old != new")
    regions = {s.number: s.region for s in heavier}
    assert {regions[r.new] for r in rows.select("new").distinct().collect()} == {regions[9]}


@pytest.fixture
def many_ranges(spark):
    """Small tables are cut into as many ranges as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_slots_have_no_gaps(spark, many_ranges):
    rows = place(spark.range(5000).union(spark.range(50)), "id", regular_tree(), "shard")
    found = number_slots(rows, "shard", "id").groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()
    assert all(sorted(r.slots) == list(range(len(r.slots))) for r in found) and sum(len(r.slots) for r in found) == 5050


def test_equal_rows_are_numbered_by_several_tasks(spark, many_ranges, monkeypatch):
    stored = []
    monkeypatch.setattr("tickflow.llm.order.cut_lineage", lambda rows: stored.append(cut_lineage(rows)) or stored[-1])
    rows = place(spark.range(6000).select(F.lit(None).cast("long").alias("id")), "id", regular_tree(), "shard")
    assert sorted(r.slot for r in number_slots(rows, "shard", "id").collect()) == list(range(6000))
    assert max(r["count"] for r in stored[0].groupBy("start_part").count().collect()) < 3000


def test_documents_with_odd_rows(spark, tmp_path):
    rows = documents(spark, [None, "", "ü", "same", "same"]).union(documents(spark, ["again"])).withColumn("bucket", F.lit("mine"))
    rows.union(rows.withColumn("doc_id", F.lit(None).cast("long"))).write.parquet(str(tmp_path / "documents.parquet"))
    found = shard_documents(spark, str(tmp_path)).collect()
    assert len(found) == 12 and len({(r.shard, r.slot) for r in found}) == 12
    assert {r.doc_id: r["size"] for r in found if r.doc_id in (1, 2)} == {1: 8, 2: 10}
    rows.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert shard_documents(spark, str(tmp_path / "none")).count() == 0
