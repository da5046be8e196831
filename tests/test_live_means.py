"""Live window means on hand-built ticks: what a request sees depends on what had arrived by then."""

from __future__ import annotations

import datetime as dt

from tickflow.plans.live_means import applied_ticks, states_at, windows_seen

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_requests_see_only_ticks_that_had_arrived_in_open_windows(spark):
    # Made-up ticks: symbol, tick time, price, arrival, watermark met on arrival.
    ticks = [
        ("A", at(5), 2.0, at(6), None),
        ("A", at(10), 8.0, at(100), None),           # late, but its windows are open
        ("A", at(20), 5.0, at(1000), at(330)),       # misses all windows that end at or before 330 s: all ten
        ("A", at(70), 6.0, at(1001), at(330)),       # stays in the windows that end after 330 s
        ("B", at(5), None, at(7), None),
    ]
    applied = applied_ticks(spark.createDataFrame(ticks, "symbol_coin string, timestamp timestamp, price double, publish_time timestamp, watermark timestamp"))
    by_tick = {r["publish_time"]: r["count"] for r in applied.groupBy("publish_time").count().collect()}
    assert by_tick == {at(6): 10, at(7): 10, at(100): 10, at(1001): 1}

    asked = [(1, "A", at(31)), (2, "A", at(101)), (3, "A", at(1000)), (4, "A", at(1001)), (5, "A", at(29)), (6, "B", at(40)), (7, "C", at(40))]
    requests = spark.createDataFrame(asked, "request_id bigint, symbol_coin string, received_at timestamp")
    seen = {r.request_id: r for r in states_at(windows_seen(requests, applied), applied).collect()}
    found = {k: (r.end_time, r.stream_ticks, r.stream_arithmetic_mean) for k, r in seen.items()}
    assert found == {
        1: (at(30), 1, 2.0), 2: (at(90), 2, 5.0), 3: (at(300), 2, 5.0), 4: (at(360), 1, 6.0),
        5: (None, 0, None), 6: (at(30), 1, None), 7: (None, 0, None),
    }
    assert abs(seen[2].stream_geometric_mean - 4.0) < 1e-12 and abs(seen[2].stream_harmonic_mean - 3.2) < 1e-12
