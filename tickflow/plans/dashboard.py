"""Jobs answering what the dashboard shows: asset cards, their display text,
chart series, logged read requests, and the JSON responses of the read API.

The dashboard itself asks one symbol at a time; these jobs answer every card,
chart point and logged request at once, as set-based joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import means as M
from tickflow.functions import numtext as N
from tickflow.functions.timecols import clock_label, floor_to, iso_millis, second_text
from tickflow.operators import latest as L
from tickflow.operators import windows as Wn
from tickflow.operators.asof import asof_join
from tickflow.operators.pairs import pair_with_all
from tickflow.plans import means as means_jobs
from tickflow.plans.clock import store_now
from tickflow.plans.snapshots import catalogue_scan
from tickflow.plans.sqlparts import DECODED_TICKS_CTE, RESOLVED_STORE_CTE, SLIDING_MEANS_CTE
from tickflow.plans.store import STORE_COLUMNS
from tickflow.session import cut_lineage, use_utc
from tickflow.settings import CHART_STEP_SECONDS, DEFAULT_WINDOWS, WindowSettings
from tickflow.sources import snapshots as S
from tickflow.sources import tables

CARD_COLUMNS = (
    "id", "symbol_coin", "name_coin", "timestamp", "price", "percent_change_24hr", "total_supply",
    "market_cap", "volume", "arithmetic_mean", "geometric_mean", "harmonic_mean",
)


def _buckets(spark: SparkSession) -> int:
    """Time buckets for as-of joins: one per shuffle partition, equal in rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _as_of(spark: SparkSession, root: str, as_of) -> Column:
    if as_of is None:
        return store_now(spark, root)
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def _cards(spark: SparkSession, root: str, as_of=None, settings: WindowSettings = DEFAULT_WINDOWS,
           means_path: str | None = None, ticks_path: str | None = None) -> DataFrame:
    """The asset cards with the end of the window behind their means."""
    use_utc(spark)
    as_of = _as_of(spark, root, as_of)
    cat = L.top1(catalogue_scan(spark, root, as_of), ["symbol_coin"], [F.col("position")])
    newest = L.latest_ticks(tables.tick_store(spark, root), as_of).select(
        "symbol_coin", "timestamp", "price", "percent_change_24hr", "total_supply", "market_cap", "volume")
    end = floor_to(as_of, settings.slide)
    if means_path is not None:
        window = means_jobs.stored_window(spark, means_path, end)
    else:
        window = Wn.window_ending(means_jobs.narrow_ticks(spark, root, ticks_path=ticks_path), end, settings)
    return cat.select("id", "symbol_coin", "name_coin").join(newest, "symbol_coin", "left") \
        .join(window.select("symbol_coin", *M.MEAN_COLUMNS, "end_time"), "symbol_coin", "left")


def asset_cards(spark: SparkSession, root: str, as_of=None, settings: WindowSettings = DEFAULT_WINDOWS,
                means_path: str | None = None, ticks_path: str | None = None) -> DataFrame:
    """One card per catalogue asset as of a time: the newest stored tick up to
    then and the last closed window's three means.

    Assets without ticks or without that window keep their card, with NULLs.
    A symbol listed twice gives one card, from its lowest position. With
    ``means_path`` the window is read from a stored window-means table.
    """
    return _cards(spark, root, as_of, settings, means_path, ticks_path).select(*CARD_COLUMNS)


def card_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each asset card as display text: dollar amounts to five decimals, the
    change with a percent sign, supply, cap and volume as plain numbers.
    NULL numbers count as 0."""
    cards = asset_cards(spark, root, as_of)

    def dollars(c: str) -> Column:
        return F.concat(N.fixed_decimals(F.coalesce(F.col(c), F.lit(0.0))), F.lit("$"))

    def plain(c: str) -> Column:
        return N.plain_decimal(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))

    return cards.select(
        "symbol_coin", "name_coin",
        second_text(F.col("timestamp")).alias("time_text"),
        dollars("price").alias("price_text"),
        F.concat(plain("percent_change_24hr"), F.lit("%")).alias("change_text"),
        plain("total_supply").alias("supply_text"),
        F.coalesce(F.col("market_cap"), F.lit(0)).cast("string").alias("cap_text"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("string").alias("volume_text"),
        dollars("arithmetic_mean").alias("arithmetic_text"),
        dollars("geometric_mean").alias("geometric_text"),
        dollars("harmonic_mean").alias("harmonic_text"),
    )


def _requests(spark: SparkSession, root: str, route: str) -> DataFrame:
    use_utc(spark)
    reqs = tables.dashboard_requests(spark, root).where(F.col("route") == F.lit(route))
    return reqs.dropDuplicates(["request_id"]).select("request_id", "received_at", "symbol_param")


def _not_found_rows(all_symbol: DataFrame, answered: DataFrame, extra: dict[str, str]) -> DataFrame:
    """All-symbol requests that matched no symbol: one row each, not found."""
    missing = all_symbol.join(answered.select("request_id").distinct(), "request_id", "left_anti")
    return missing.select(
        "request_id", F.lit(None).cast("string").alias("symbol_coin"), F.lit(False).alias("found"),
        *[F.lit(None).cast(t).alias(c) for c, t in extra.items()],
    )


def dashboard_price_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged latest-price request with the newest stored tick
    at or before its arrival.

    A request naming a symbol gets one row (found or not; the name must match
    exactly). A request for all symbols gets one row per symbol that has
    ticked by then, or one not-found row.
    """
    reqs = _requests(spark, root, "latestPrice")
    log = tables.tick_store(spark, root)
    named = reqs.where(F.col("symbol_param").isNotNull()).select(
        "request_id", "received_at", F.col("symbol_param").alias("symbol_coin"))
    all_symbol = reqs.where(F.col("symbol_param").isNull()).select("request_id", "received_at")
    firsts = log.groupBy("symbol_coin").agg(F.min("timestamp").alias("_first"))
    paired = pair_with_all(all_symbol, firsts).where(F.col("_first") <= F.col("received_at")).drop("_first")
    left = named.unionByName(paired.select("request_id", "received_at", "symbol_coin"))
    answered = asof_join(left, log, ["symbol_coin"], "received_at", "timestamp", ["timestamp", "price"],
                         order_cols=("batch_id", "seq"), prefix="_", buckets=_buckets(spark))
    rows = answered.select(
        "request_id", "symbol_coin", F.col("_timestamp").isNotNull().alias("found"),
        F.col("_timestamp").alias("tick_time"), F.col("_price").alias("price"))
    return rows.unionByName(_not_found_rows(all_symbol, paired, {"tick_time": "timestamp", "price": "double"}))


DASHBOARD_PRICE_ANSWERS_SQL = "WITH " + RESOLVED_STORE_CTE + r""",
reqs AS (SELECT DISTINCT request_id, received_at, symbol_param FROM dashboard_requests WHERE route = 'latestPrice'),
lefts AS (
  SELECT request_id, received_at, symbol_param AS symbol_coin FROM reqs WHERE symbol_param IS NOT NULL
  UNION ALL
  SELECT r.request_id, r.received_at, s.symbol_coin FROM reqs r
  JOIN (SELECT symbol_coin, min("timestamp") AS f FROM resolved GROUP BY symbol_coin) s ON s.f <= r.received_at
  WHERE r.symbol_param IS NULL
),
answered AS (
  SELECT l.request_id, l.symbol_coin, t."timestamp" IS NOT NULL AS found, t."timestamp" AS tick_time, t.price
  FROM lefts l ASOF LEFT JOIN resolved t ON l.symbol_coin = t.symbol_coin AND l.received_at >= t."timestamp"
)
SELECT * FROM answered
UNION ALL
SELECT request_id, NULL, false, NULL, NULL FROM reqs
WHERE symbol_param IS NULL AND request_id NOT IN (SELECT request_id FROM answered)
"""


def dashboard_aggregate_answers(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS,
                                means_path: str | None = None) -> DataFrame:
    """Answer every logged latest-aggregate request with the window its
    arrival time selects.

    A request naming a symbol gets the window ending exactly at its arrival
    floored to the slide (or a not-found row). A request for all symbols gets,
    per symbol, the newest window ending at or before its arrival.
    """
    reqs = _requests(spark, root, "latestAggregate")
    # Four branches read the windows: compute them once.
    last = reqs.agg(F.max("received_at")).first()[0] if means_path else None
    windows = cut_lineage(means_jobs.window_means(spark, root, settings, means_path, F.lit(last) if last else None))
    win_cols = [*M.MEAN_COLUMNS, "start_time", "end_time"]
    named = reqs.where(F.col("symbol_param").isNotNull()).select(
        "request_id", F.col("symbol_param").alias("symbol_coin"),
        floor_to(F.col("received_at"), settings.slide).alias("end_time"))
    found = F.col("start_time").isNotNull()
    exact = named.join(windows, ["symbol_coin", "end_time"], "left").select(
        "request_id", "symbol_coin", found.alias("found"), *M.MEAN_COLUMNS, "start_time",
        F.when(found, F.col("end_time")).alias("end_time"))
    all_symbol = reqs.where(F.col("symbol_param").isNull()).select("request_id", "received_at")
    firsts = windows.groupBy("symbol_coin").agg(F.min("end_time").alias("_first"))
    paired = pair_with_all(all_symbol, firsts).where(F.col("_first") <= F.col("received_at")).drop("_first")
    latest = asof_join(paired, windows, ["symbol_coin"], "received_at", "end_time", win_cols, prefix="_",
                       buckets=_buckets(spark))
    newest = latest.select("request_id", "symbol_coin", F.lit(True).alias("found"),
                           *[F.col("_" + c).alias(c) for c in win_cols])
    missing = _not_found_rows(all_symbol, paired, {c: "double" for c in M.MEAN_COLUMNS}
                              | {"start_time": "timestamp", "end_time": "timestamp"})
    return exact.unionByName(newest).unionByName(missing)


DASHBOARD_AGGREGATE_ANSWERS_SQL = "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + r""",
reqs AS (SELECT DISTINCT request_id, received_at, symbol_param FROM dashboard_requests
         WHERE route = 'latestAggregate'),
exact AS (
  SELECT r.request_id, r.symbol_param AS symbol_coin, w.start_time IS NOT NULL AS found,
         w.arithmetic_mean, w.geometric_mean, w.harmonic_mean, w.start_time, w.end_time
  FROM reqs r LEFT JOIN windows w ON w.symbol_coin = r.symbol_param
   AND epoch(w.end_time)::BIGINT = floor(epoch(r.received_at) / 30)::BIGINT * 30
  WHERE r.symbol_param IS NOT NULL
),
pairs AS (
  SELECT r.request_id, r.received_at, s.symbol_coin FROM reqs r
  JOIN (SELECT symbol_coin, min(end_time) AS f FROM windows GROUP BY symbol_coin) s ON s.f <= r.received_at
  WHERE r.symbol_param IS NULL
),
newest AS (
  SELECT p.request_id, p.symbol_coin, true AS found, w.arithmetic_mean, w.geometric_mean, w.harmonic_mean,
         w.start_time, w.end_time
  FROM pairs p ASOF JOIN windows w ON p.symbol_coin = w.symbol_coin AND p.received_at >= w.end_time
)
SELECT * FROM exact UNION ALL SELECT * FROM newest
UNION ALL
SELECT request_id, NULL, false, NULL, NULL, NULL, NULL, NULL FROM reqs
WHERE symbol_param IS NULL AND request_id NOT IN (SELECT request_id FROM pairs)
"""


def chart_samples(sessions: DataFrame, end: Column, step_seconds: int = CHART_STEP_SECONDS,
                  chunk: int = 360) -> DataFrame:
    """Sample times ``opened_at + step * k`` up to ``end``, for ``k`` from the
    first sample at or after ``_first`` (the symbol's first tick) and at least 1.

    Long sessions are first cut into chunks of ``chunk`` samples, spread over
    the cluster, and only then expanded, so one session never fills a task.
    """
    step_us = step_seconds * 1000000
    opened = F.unix_micros("opened_at")
    last = F.floor((F.unix_micros(end) - opened) / F.lit(step_us)).cast("bigint")
    first = F.greatest(F.lit(1).cast("bigint"),
                       F.ceil((F.unix_micros("_first") - opened) / F.lit(step_us)).cast("bigint"))
    s = sessions.withColumn("_lo", first).withColumn("_hi", last).where(F.col("_hi") >= F.col("_lo"))
    n_chunks = F.floor((F.col("_hi") - F.col("_lo")) / F.lit(chunk)).cast("bigint")
    chunks = s.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)))
    chunks = chunks.repartition("session_id", "_c")
    lo = F.col("_lo") + F.col("_c") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk - 1), F.col("_hi"))
    samples = chunks.withColumn("_k", F.explode(F.sequence(lo, hi)))
    sample_time = F.timestamp_micros(opened + F.col("_k") * F.lit(step_us))
    first_point = F.timestamp_micros(opened + F.col("_lo") * F.lit(step_us))
    return samples.withColumn("sample_time", sample_time).withColumn("_first_point", first_point) \
        .drop("_lo", "_hi", "_c", "_k")


def chart_series(spark: SparkSession, root: str, as_of=None,
                 settings: WindowSettings = DEFAULT_WINDOWS, means_path: str | None = None) -> DataFrame:
    """For every chart session, one point per 10 s: the newest stored tick at
    that moment and the last closed window.

    Points start once the symbol has ticked. When the window ending at the
    sample's slide boundary is missing, the session's previous point's means
    are kept (NULL before any): that is the newest existing window ending
    between the session's first point and the sample, found by an as-of join.
    """
    use_utc(spark)
    as_of = _as_of(spark, root, as_of)
    sessions = tables.chart_sessions(spark, root)
    by_id = S.coin_symbols_by_id(tables.market_polls(spark, root))
    sessions = sessions.join(by_id, sessions["coin_id"] == by_id["id"]).drop("id")
    log = tables.tick_store(spark, root)
    firsts = log.groupBy("symbol_coin").agg(F.min("timestamp").alias("_first"))
    # Sessions (not samples) meet the per-symbol first tick, before expanding.
    sessions = cut_lineage(sessions.select("session_id", "symbol_coin", "opened_at", "closed_at").join(firsts, "symbol_coin"))
    samples = chart_samples(sessions, F.coalesce(F.col("closed_at"), as_of))
    samples = samples.select("session_id", "symbol_coin", "sample_time",
                             floor_to(F.col("sample_time"), settings.slide).alias("_boundary"),
                             floor_to(F.col("_first_point"), settings.slide).alias("_lower"))
    with_tick = asof_join(samples, log, ["symbol_coin"], "sample_time", "timestamp", ["timestamp", "price"],
                          order_cols=("batch_id", "seq"), prefix="_", buckets=_buckets(spark))
    # The second as-of join reads both inputs twice: compute each once.
    with_tick = cut_lineage(with_tick)
    windows = cut_lineage(means_jobs.window_means(spark, root, settings, means_path))
    with_means = asof_join(with_tick, windows, ["symbol_coin"], "_boundary", "end_time",
                           [*M.MEAN_COLUMNS, "end_time"], prefix="_w_", buckets=_buckets(spark))
    keep = F.col("_w_end_time") >= F.col("_lower")
    return with_means.select(
        "session_id", "sample_time", "symbol_coin",
        clock_label(F.col("_timestamp")).alias("label"),
        F.col("_price").alias("price"),
        *[F.when(keep, F.col("_w_" + c)).alias(c) for c in M.MEAN_COLUMNS],
    )


def response_export_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The newest tick of every symbol as the JSON document the price route
    returns: keys in a fixed order, every value as text, NULL as null."""
    newest = L.latest_ticks(tables.tick_store(spark, root)).select(*STORE_COLUMNS)
    use_utc(spark)
    doc = F.struct(
        F.col("symbol_coin"),
        iso_millis(F.col("timestamp")).alias("timestamp"),
        N.integer_text(F.col("id")).alias("id"),
        N.integer_text(F.col("market_cap")).alias("market_cap"),
        F.col("name_coin"),
        N.integer_text(F.col("number_of_markets")).alias("number_of_markets"),
        N.plain_decimal(F.col("percent_change_24hr")).alias("percent_change_24hr"),
        N.plain_decimal(F.col("price")).alias("price"),
        N.plain_decimal(F.col("total_supply")).alias("total_supply"),
        F.col("uuid"),
        N.integer_text(F.col("volume")).alias("volume"),
    )
    return newest.select("symbol_coin", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def response_export_means(spark: SparkSession, root: str, means_path: str | None = None) -> DataFrame:
    """The newest window of every symbol as the JSON document the aggregate
    route returns: keys in a fixed order, every value as text."""
    newest = means_jobs.newest_windows(spark, root, means_path=means_path)
    doc = F.struct(
        F.col("symbol_coin"),
        iso_millis(F.col("end_time")).alias("end_time"),
        *[N.short_decimal(F.col(c)).alias(c) for c in M.MEAN_COLUMNS],
        iso_millis(F.col("start_time")).alias("start_time"),
    )
    return newest.select("symbol_coin", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write one JSON document per line to a folder (overwriting it)."""
    docs.select("json").write.mode("overwrite").text(path)


ASSET_CARDS_SQL = "WITH " + DECODED_TICKS_CTE + "," + RESOLVED_STORE_CTE + r""",
clock AS (SELECT max("timestamp") AS now FROM tick_store),
""" + r"""
polls AS (SELECT DISTINCT * FROM market_polls),
parsed AS (
  SELECT poll_id, fetched_at,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data.coins') = 'ARRAY'
              THEN json_extract(payload, '$.data.coins') END AS coins
  FROM polls, clock WHERE fetched_at <= clock.now
),
chosen AS (
  SELECT coins FROM parsed WHERE coins IS NOT NULL AND json_array_length(coins) > 0
  ORDER BY fetched_at DESC, poll_id DESC LIMIT 1
),
cat AS (
  SELECT CAST(r.i AS INTEGER) AS position, json_extract(c.coins, r.i::BIGINT) AS coin
  FROM chosen c, range(CAST(json_array_length(c.coins) AS BIGINT)) AS r(i)
),
cards AS (
  SELECT CASE WHEN json_type(coin, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(coin ->> '$.id' AS BIGINT) END AS id,
         CASE WHEN json_type(coin, '$.symbol') = 'VARCHAR' THEN coin ->> '$.symbol' END AS symbol_coin,
         CASE WHEN json_type(coin, '$.name') = 'VARCHAR' THEN coin ->> '$.name' END AS name_coin,
         position
  FROM cat
),
one_card AS (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY symbol_coin ORDER BY position) = 1),
newest AS (
  SELECT r.* FROM resolved r, clock WHERE r."timestamp" <= clock.now
  QUALIFY row_number() OVER (PARTITION BY symbol_coin ORDER BY "timestamp" DESC) = 1
),
win AS (
  SELECT symbol_coin, avg(price) AS arithmetic_mean,
         CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
              ELSE exp(avg(ln(CASE WHEN price > 0 THEN price END))) END AS geometric_mean,
         CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
              ELSE count(price) / sum(1 / CASE WHEN price > 0 THEN price END) END AS harmonic_mean
  FROM ticks, clock
  WHERE epoch(ticks."timestamp") >= floor(epoch(clock.now) / 30) * 30 - 300
    AND epoch(ticks."timestamp") < floor(epoch(clock.now) / 30) * 30
  GROUP BY symbol_coin
)
SELECT c.id, c.symbol_coin, c.name_coin, n."timestamp", n.price, n.percent_change_24hr, n.total_supply,
       n.market_cap, n.volume, w.arithmetic_mean, w.geometric_mean, w.harmonic_mean
FROM one_card c LEFT JOIN newest n ON c.symbol_coin = n.symbol_coin LEFT JOIN win w ON c.symbol_coin = w.symbol_coin
"""

CHART_SERIES_SQL = "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + "," + RESOLVED_STORE_CTE + r""",
clock AS (SELECT max("timestamp") AS now FROM tick_store),
polls AS (SELECT DISTINCT * FROM market_polls),
parsed AS (
  SELECT CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data.coins') = 'ARRAY'
              THEN json_extract(payload, '$.data.coins') END AS coins
  FROM polls
),
coins AS (
  SELECT json_extract(p.coins, r.i::BIGINT) AS coin
  FROM parsed p, range(CAST(json_array_length(p.coins) AS BIGINT)) AS r(i) WHERE p.coins IS NOT NULL
),
ids AS (
  SELECT TRY_CAST(coin ->> '$.id' AS BIGINT) AS id, min(coin ->> '$.symbol') AS symbol_coin FROM coins
  WHERE json_type(coin, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(coin, '$.symbol') = 'VARCHAR'
  GROUP BY 1
),
sessions AS (
  SELECT s.session_id, i.symbol_coin, s.opened_at, coalesce(s.closed_at, clock.now) AS ends
  FROM chart_sessions s JOIN ids i ON s.coin_id = i.id, clock
),
samples AS (
  SELECT session_id, symbol_coin, opened_at + to_microseconds(k * 10000000) AS sample_time
  FROM sessions, generate_series(1, CAST(floor((epoch_us(ends) - epoch_us(opened_at)) / 10000000) AS BIGINT)) AS g(k)
),
points AS (
  SELECT s.session_id, s.sample_time, s.symbol_coin, strftime(t."timestamp", '%H:%M:%S') AS label, t.price
  FROM samples s ASOF JOIN resolved t ON s.symbol_coin = t.symbol_coin AND s.sample_time >= t."timestamp"
),
with_window AS (
  SELECT p.*, w.arithmetic_mean AS a, w.geometric_mean AS g, w.harmonic_mean AS h, w.end_time AS e
  FROM points p LEFT JOIN windows w ON w.symbol_coin = p.symbol_coin
   AND epoch(w.end_time)::BIGINT = floor(epoch(p.sample_time) / 30)::BIGINT * 30
)
SELECT session_id, sample_time, symbol_coin, label, price,
  CASE WHEN e IS NOT NULL THEN a ELSE last_value(a IGNORE NULLS) OVER prior END AS arithmetic_mean,
  CASE WHEN e IS NOT NULL THEN g ELSE last_value(g IGNORE NULLS) OVER prior END AS geometric_mean,
  CASE WHEN e IS NOT NULL THEN h ELSE last_value(h IGNORE NULLS) OVER prior END AS harmonic_mean
FROM with_window
WINDOW prior AS (PARTITION BY session_id ORDER BY sample_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""




def _card_sql() -> str:
    """The asset-card SQL with its result named ``card_rows``, for the text view."""
    head, sep, tail = ASSET_CARDS_SQL.rpartition("\nSELECT c.id, c.symbol_coin")
    return head + ",\ncard_rows AS (SELECT c.id, c.symbol_coin" + tail + ")"


def _five(col: str) -> str:
    return (f"CAST(CAST(round(CAST(CAST(coalesce({col}, 0) AS VARCHAR) AS DECIMAL(38, 12)), 5) "
            f"AS DECIMAL(38, 5)) AS VARCHAR) || '$'")


def _digits(col: str) -> str:
    """The double's shortest text as an exact decimal, without trailing zeros or dot."""
    text = f"CAST({col} AS VARCHAR)"
    exact = f"CASE WHEN abs({col}) < 10 THEN CAST(CAST({text} AS DECIMAL(38, 37)) AS VARCHAR) ELSE CAST(CAST({text} AS DECIMAL(38, 18)) AS VARCHAR) END"
    return f"regexp_replace({exact}, '\\.?0+$', '')"


def _plain(col: str) -> str:
    return _digits(f"coalesce({col}, 0)::DOUBLE")


# The cards as display text. Five-decimal amounts: the double's shortest
# decimal text read as an exact decimal, rounded half up. Plain numbers: the
# same text as an exact decimal, without trailing zeros or dot.
CARD_REPORT_SQL = _card_sql() + f"""
SELECT symbol_coin, name_coin, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS time_text,
  {_five("price")} AS price_text, {_plain("percent_change_24hr")} || '%' AS change_text,
  {_plain("total_supply")} AS supply_text, CAST(coalesce(market_cap, 0) AS VARCHAR) AS cap_text,
  CAST(coalesce(volume, 0) AS VARCHAR) AS volume_text, {_five("arithmetic_mean")} AS arithmetic_text,
  {_five("geometric_mean")} AS geometric_text, {_five("harmonic_mean")} AS harmonic_text
FROM card_rows
"""


def _iso(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def _exact(col: str) -> str:
    return f"CASE WHEN {col} IS NOT NULL THEN {_digits(col)} END"


# The newest stored tick of every symbol as a JSON document of text values.
RESPONSE_EXPORT_TICKS_SQL = "WITH " + RESOLVED_STORE_CTE + f""",
newest AS (SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY symbol_coin ORDER BY "timestamp" DESC) = 1)
SELECT symbol_coin, CAST(json_object('symbol_coin', symbol_coin, 'timestamp', {_iso('"timestamp"')},
  'id', CAST(id AS VARCHAR), 'market_cap', CAST(market_cap AS VARCHAR), 'name_coin', name_coin,
  'number_of_markets', CAST(number_of_markets AS VARCHAR), 'percent_change_24hr', {_exact("percent_change_24hr")},
  'price', {_exact("price")}, 'total_supply', {_exact("total_supply")}, 'uuid', uuid,
  'volume', CAST(volume AS VARCHAR)) AS VARCHAR) AS json
FROM newest
"""


def card_staleness(spark: SparkSession, root: str, as_of=None, limit: int = DEFAULT_WINDOWS.slide) -> DataFrame:
    """Seconds between each card's newest tick and the end of its last closed
    window; cards where they are more than ``limit`` apart are flagged, since
    their price and their means speak of different times. NULL without either."""
    lag = F.unix_seconds("timestamp") - F.unix_seconds("end_time")
    cards = _cards(spark, root, as_of).select(
        "symbol_coin", F.col("timestamp").alias("tick_time"), F.col("end_time").alias("window_end"), lag.alias("lag_seconds"))
    return cards.withColumn("flagged", F.abs("lag_seconds") > F.lit(limit))


CARD_STALENESS_SQL = "WITH cards AS (" + ASSET_CARDS_SQL + "), windows AS (" + means_jobs.SLIDING_MEANS_SQL + r"""),
clock AS (SELECT floor(epoch(max("timestamp")) / 30)::BIGINT * 30 AS e FROM tick_store),
ends AS (SELECT symbol_coin, end_time FROM windows, clock WHERE epoch(end_time)::BIGINT = e),
lags AS (SELECT c.symbol_coin, c."timestamp" AS tick_time, e.end_time AS window_end,
                CAST(epoch(c."timestamp") - epoch(e.end_time) AS BIGINT) AS lag_seconds
         FROM cards c LEFT JOIN ends e ON c.symbol_coin = e.symbol_coin)
SELECT *, abs(lag_seconds) > 30 AS flagged FROM lags
"""


def route_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests and different clients per UTC hour, route and HTTP status.

    A request for all symbols always succeeds (201); one that names a symbol for which
    there is nothing to return gets 404.
    """
    use_utc(spark)
    log = tables.dashboard_requests(spark, root).where(F.col("route").isin("latestPrice", "latestAggregate"))
    requests = log.dropDuplicates(["request_id"])
    answers = [answer(spark, root).where("symbol_coin is not null").select("request_id", "found")
               for answer in (_named_price_answers, _named_aggregate_answers)]
    answered = requests.join(answers[0].unionByName(answers[1]), "request_id", "left")
    status = F.when(F.col("symbol_param").isNull() | F.col("found"), 201).otherwise(404)
    return answered.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"), "route", status.alias("status")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("client_id").alias("clients"))


def _named(spark: SparkSession, root: str, route: str) -> DataFrame:
    named = _requests(spark, root, route).where(F.col("symbol_param").isNotNull())
    return named.withColumnRenamed("symbol_param", "symbol_coin")


def _named_price_answers(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request that names a symbol found a tick by then: its first tick decides."""
    first = tables.tick_store(spark, root).groupBy("symbol_coin").agg(F.min("timestamp").alias("_first"))
    return _named(spark, root, "latestPrice").join(first, "symbol_coin", "left").withColumn(
        "found", F.coalesce(F.col("_first") <= F.col("received_at"), F.lit(False)))


def _named_aggregate_answers(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """Whether each request that names a symbol found its window: any tick in the window's panes makes it."""
    step, panes = settings.slide, settings.panes
    ticks = means_jobs.narrow_ticks(spark, root, ("symbol_coin", "timestamp"))
    filled = ticks.select("symbol_coin", F.floor(F.unix_seconds("timestamp") / step).alias("_pane")).distinct()
    named = _named(spark, root, "latestAggregate").withColumn("_last", F.floor(F.unix_seconds("received_at") / step) - 1)
    wanted = named.select("request_id", "symbol_coin", F.explode(F.sequence(F.col("_last") - (panes - 1), F.col("_last"))).alias("_pane"))
    found = wanted.join(filled, ["symbol_coin", "_pane"], "left_semi").select("request_id").distinct().withColumn("found", F.lit(True))
    return named.join(found, "request_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))


ROUTE_STATUS_REPORT_SQL = "WITH prices AS (" + DASHBOARD_PRICE_ANSWERS_SQL + "), aggregates AS (" + DASHBOARD_AGGREGATE_ANSWERS_SQL + r"""),
requests AS (SELECT DISTINCT * FROM dashboard_requests WHERE route IN ('latestPrice', 'latestAggregate')),
answered AS (
  SELECT r.*, CASE WHEN symbol_param IS NULL OR request_id IN (SELECT request_id FROM prices WHERE found UNION ALL
                                                               SELECT request_id FROM aggregates WHERE found)
              THEN 201 ELSE 404 END AS status
  FROM requests r
)
SELECT date_trunc('hour', received_at) AS hour_start, route, status, count(*) AS requests, count(DISTINCT client_id) AS clients
FROM answered GROUP BY ALL
"""
