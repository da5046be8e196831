"""The as-of join against a brute-force answer, across bucket boundaries."""

from __future__ import annotations

import datetime as dt
import random

from tickflow.operators.asof import asof_join
from tickflow.operators.pairs import pair_with_all

T0 = dt.datetime(2024, 1, 1)


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    right = [(rnd.choice("ABC"), T0 + dt.timedelta(seconds=rnd.randint(0, 5000)), rnd.randint(0, 3), float(i))
             for i in range(300)]
    right.append((None, T0, 9, -1.0))  # a right row with no key never matches
    left = [(i, rnd.choice("ABCD"), T0 + dt.timedelta(seconds=rnd.randint(-100, 5200))) for i in range(200)]
    left.append((999, None, T0))
    rdf = spark.createDataFrame(right, "k string, t timestamp, o int, v double")
    ldf = spark.createDataFrame(left, "id int, k string, at timestamp")
    fixed = {r["id"]: r["_v"] for r in asof_join(ldf, rdf, ["k"], "at", "t", ["v"], ("o",), 600, "_").collect()}
    balanced = {r["id"]: r["_v"] for r in
                asof_join(ldf, rdf, ["k"], "at", "t", ["v"], ("o",), prefix="_", buckets=7).collect()}
    assert fixed == balanced
    got = fixed

    def brute(k, at):
        cand = [r for r in right if r[0] == k and r[0] is not None and r[1] <= at]
        if not cand:
            return None
        return max(cand, key=lambda r: (r[1], r[2]))[3]

    assert len(got) == len(left)
    for i, k, at in left:
        assert got[i] == brute(k, at), (i, k, at)


def test_pairs_cover_every_combination_once(spark):
    left = spark.createDataFrame([(i,) for i in range(13)], "a int")
    right = spark.createDataFrame([(f"s{j}",) for j in range(7)], "b string")
    want = sorted((i, f"s{j}") for i in range(13) for j in range(7))
    for limit in (1000, 3):  # broadcast right side, then a shuffle join when it is too big
        joined = pair_with_all(left, right, groups=4, max_broadcast_rows=limit)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (limit == 1000)
        assert sorted((r["a"], r["b"]) for r in joined.collect()) == want
