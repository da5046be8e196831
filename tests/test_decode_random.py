"""Decoding randomly perturbed records, checked against a plain Python decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

from tickflow.sources.topic import decode_records
from tickflow.settings import TICK_FIELDS

SCHEMA = "topic string, partition int, offset bigint, publish_time timestamp, key binary, value binary"
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
STRINGS = ("name_coin", "symbol_coin", "uuid")
LONGS = ("id", "number_of_markets", "volume", "market_cap")
DOUBLES = ("total_supply", "percent_change_24hr")


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63


def expected(value):
    """(reason, fields) by the decoding rules, written without Spark."""
    if value is None:
        return "null_value", None
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "unreadable", None
    if not isinstance(doc, dict):
        return "unreadable", None
    out = {}
    for f in STRINGS:
        out[f] = doc.get(f) if isinstance(doc.get(f), str) else None
    for f in LONGS:
        out[f] = doc.get(f) if is_int(doc.get(f)) else None
    for f in DOUBLES:
        v = doc.get(f)
        ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(float(v))
        out[f] = float(v) if ok else None
    p = doc.get("price")
    if isinstance(p, str):
        out["price"] = float(p) if NUMBER.match(p) and math.isfinite(float(p)) else None
    elif isinstance(p, (int, float)) and not isinstance(p, bool):
        out["price"] = float(p) if math.isfinite(float(p)) else None
    else:
        out["price"] = None
    t = doc.get("timestamp")
    out["timestamp"] = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)) if is_int(t) and 0 <= t < 4e9 else None
    if out["symbol_coin"] is None or out["timestamp"] is None:
        return "no_key", None
    return None, out


def random_value(rnd: random.Random):
    # Made-up records for the test, good and broken.
    base = {"name_coin": "Asset", "symbol_coin": rnd.choice(["A", "a*", "B ", "Ñu"]), "id": 7, "uuid": "u",
            "number_of_markets": 3, "volume": 10 ** 11, "market_cap": 5, "total_supply": 1.5e9,
            "price": "12.5", "percent_change_24hr": -1.25, "timestamp": 1704067200 + rnd.randint(0, 999)}
    odd = [None, "", "n/a", "NaN", "1e-3", " 2.5 ", "-0", 7, 2.5, True, [1], {"x": 1}, "7", 1.5, 1e300]
    for f in list(base):
        r = rnd.random()
        if r < 0.08:
            del base[f]
        elif r < 0.25:
            base[f] = rnd.choice(odd)
    kind = rnd.random()
    if kind < 0.05:
        return None
    if kind < 0.1:
        return b"\xff\xfe" + json.dumps(base).encode()
    if kind < 0.15:
        return json.dumps(base).encode()[: rnd.randint(1, 40)]
    if kind < 0.2:
        return json.dumps([base]).encode()
    return json.dumps(base).encode()


def test_random_records_decode_as_the_rules_say(spark):
    rnd = random.Random(11)
    values = [random_value(rnd) for _ in range(400)]
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("t", 0, i, t, None, v) for i, v in enumerate(values)], SCHEMA)
    got = {r["offset"]: r for r in decode_records(df).collect()}
    for i, v in enumerate(values):
        reason, fields = expected(v)
        row = got[i]
        assert row["reason"] == reason, (v, row)
        if fields is not None:
            for f in TICK_FIELDS:
                assert row[f] == fields[f], (f, v, row[f], fields[f])
