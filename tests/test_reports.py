"""Display text, exported JSON documents and approximate quantiles."""

from __future__ import annotations

import json
import math
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal

from conftest import data_dir

from tickflow.plans import dashboard, means, store
from tickflow.session import checkpoint_root

ISO = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$")
PLAIN = re.compile(r"^-?\d+(\.\d*[1-9])?$")
TICK_KEYS = ["symbol_coin", "timestamp", "id", "market_cap", "name_coin", "number_of_markets",
             "percent_change_24hr", "price", "total_supply", "uuid", "volume"]


def test_exported_tick_documents(spark):
    root = data_dir("sf0.001")
    docs = {r["symbol_coin"]: json.loads(r["json"]) for r in dashboard.response_export_ticks(spark, root).collect()}
    latest = {r["symbol_coin"]: r for r in store.latest_ticks(spark, root).collect()}
    assert docs.keys() == latest.keys()
    for sym, d in docs.items():
        assert list(d) == TICK_KEYS
        row = latest[sym]
        assert ISO.match(d["timestamp"])
        for k in ("id", "market_cap", "number_of_markets", "volume", "percent_change_24hr", "price", "total_supply"):
            if row[k] is None:
                assert d[k] is None
            else:
                assert isinstance(d[k], str) and PLAIN.match(d[k]), (k, d[k])
                assert float(d[k]) == float(row[k])


def test_exported_means_documents_and_folder(spark):
    root = data_dir("sf0.001")
    out = dashboard.response_export_means(spark, root)
    newest = {r["symbol_coin"]: r for r in means.newest_windows(spark, root).collect()}
    for r in out.collect():
        d = json.loads(r["json"])
        assert list(d) == ["symbol_coin", "end_time", "arithmetic_mean", "geometric_mean", "harmonic_mean",
                           "start_time"]
        for k in ("arithmetic_mean", "geometric_mean", "harmonic_mean"):
            exact = newest[r["symbol_coin"]][k]
            if exact is None:
                assert d[k] is None
            else:
                assert PLAIN.match(d[k]) and len(d[k].split(".")[-1]) <= 18
                assert math.isclose(float(d[k]), exact, rel_tol=1e-9)
    folder = f"{checkpoint_root(spark)}/export-{uuid.uuid4().hex[:8]}"
    dashboard.write_json_lines(out, folder)
    assert spark.read.text(folder).count() == out.count()


def test_card_text(spark):
    root = data_dir("sf0.001")
    cards = {r["symbol_coin"]: r for r in dashboard.asset_cards(spark, root).collect()}
    for r in dashboard.card_report(spark, root).collect():
        card = cards[r["symbol_coin"]]
        for text_col, col in (("price_text", "price"), ("arithmetic_text", "arithmetic_mean")):
            value = card[col] if card[col] is not None else 0.0
            want = Decimal(repr(value)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
            assert r[text_col] == f"{want}$"
        assert r["change_text"].endswith("%")
        assert "," not in r["cap_text"] and "E" not in r["supply_text"]
        assert (r["time_text"] is None) == (card["timestamp"] is None)
