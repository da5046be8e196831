"""Jobs over the archived asset-list snapshots: ingest, rejects, publishing,
poll quality and the asset catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.plans.sqlparts import DECODED_TICKS_CTE
from tickflow.session import use_utc
from tickflow.settings import TICK_FIELDS
from tickflow.sources import snapshots as S
from tickflow.sources import tables

SNAPSHOT_TICK_COLUMNS = ("poll_id", "position", *TICK_FIELDS)
CATALOGUE_COLUMNS = (
    "position", "id", "uuid", "symbol_coin", "name_coin", "color", "description",
    "icon_url", "website_url", "links",
)


def _polls(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.market_polls(spark, root)


def _coins(spark: SparkSession, root: str) -> DataFrame:
    parsed = S.parse_polls(S.distinct_polls(_polls(spark, root)).select("poll_id", "fetched_at", "payload"))
    return S.explode_coins(parsed)


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Archived asset-list snapshots to normalised, time-stamped ticks, one per
    listed asset that holds every required key."""
    return S.coin_ticks(_coins(spark, root)).select(*SNAPSHOT_TICK_COLUMNS)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list: unusable polls, and assets lacking a required key."""
    parsed = S.parse_polls(S.distinct_polls(_polls(spark, root)).select("poll_id", "fetched_at", "payload"))
    return S.poll_rejects(parsed).unionByName(S.coin_rejects(S.explode_coins(parsed)))


def tick_publish(spark: SparkSession, root: str) -> DataFrame:
    """Each normalised snapshot tick as a wire message keyed by its symbol.

    The value is UTF-8 JSON with all eleven fields (nulls written, never
    omitted): price as a decimal string that reads back as the same double,
    timestamp as integer epoch seconds.
    """
    return S.wire_messages(snapshot_ingest(spark, root))


def publish_messages(messages: DataFrame, path: str | None = None, topic: str | None = None,
                     servers: str | None = None) -> None:
    """Append wire messages to a JSON-lines folder, or to a Kafka topic.

    The Kafka path needs the Kafka connector on the class path.
    """
    if topic is not None:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(path)


def poll_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct poll: whether it parsed, its asset and reject counts, and
    how long after the fetch it was archived."""
    parsed = S.parse_polls(S.distinct_polls(_polls(spark, root)))
    rejected = F.size(F.filter("coins", lambda c: F.size(S.missing_keys(c)) > 0))
    delay = (F.unix_micros("archived_at") - F.unix_micros("fetched_at")) / F.lit(1000000.0)
    return parsed.select(
        "poll_id", "fetched_at", "status", "usable",
        F.when(F.col("usable"), F.size("coins")).cast("int").alias("coins"),
        F.when(F.col("usable"), rejected).cast("int").alias("rejected"),
        delay.alias("archive_delay_seconds"),
    )


def catalogue_scan(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    """The asset catalogue: one descriptive record per element of the newest
    usable snapshot (optionally the newest fetched at or before ``as_of``)."""
    return S.catalogue(_polls(spark, root), as_of).select(*CATALOGUE_COLUMNS)


def catalogue_links(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    """Per catalogue asset, its website and first reddit, github and twitter link."""
    cat = catalogue_scan(spark, root, as_of)

    def first_url(kind: str) -> Column:
        hits = F.filter(F.coalesce("links", F.array().cast(S.LINK_TYPE)), lambda l: l["type"] == F.lit(kind))
        return F.try_element_at(hits, F.lit(1))["url"]

    return cat.select(
        "position", "symbol_coin", "website_url",
        first_url("reddit").alias("reddit_url"),
        first_url("github").alias("github_url"),
        first_url("twitter").alias("twitter_url"),
    )


def first_listed_id(spark: SparkSession, root: str) -> int | None:
    row = catalogue_scan(spark, root).orderBy("position").select("id").first()
    return None if row is None else row["id"]


def catalogue_lookup(spark: SparkSession, root: str, coin_id: int | None = None) -> DataFrame:
    """One asset's catalogue record by numeric id (none if it is not listed).

    Without ``coin_id`` the id of the first listed asset is used.
    """
    if coin_id is None:
        coin_id = first_listed_id(spark, root)
    return catalogue_scan(spark, root).where(F.col("id") == F.lit(coin_id).cast("bigint"))


def catalogue_without_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Listed assets that have never ticked (verbatim symbol match)."""
    from tickflow.sources.topic import decode_records, ticks_of

    cat = catalogue_scan(spark, root)
    # Distinct symbols do not depend on record copies: no de-duplication shuffle.
    symbols = ticks_of(decode_records(tables.tick_messages(spark, root)), ("symbol_coin",)).distinct()
    return cat.join(symbols, "symbol_coin", "left_anti").select("position", "id", "symbol_coin", "name_coin")


def _narrow_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tick records reduced to address, symbol and time before the
    de-duplication shuffle, for per-symbol counts."""
    from tickflow.sources.topic import decode_records, distinct_records, ticks_of

    return distinct_records(ticks_of(decode_records(tables.tick_messages(spark, root)),
                                     ("topic", "partition", "offset", "symbol_coin", "timestamp")))


def unlisted_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that tick but appear in no usable snapshot, so they get no card."""
    use_utc(spark)
    per_symbol = _narrow_ticks(spark, root).groupBy("symbol_coin").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("timestamp").alias("first_tick"),
        F.max("timestamp").alias("last_tick"),
    )
    listed = S.listed_symbols(_polls(spark, root))
    return per_symbol.join(listed, "symbol_coin", "left_anti")


def fold_symbol(symbol: Column) -> Column:
    """Loose form of a symbol: outer blanks and trailing '*' removed, lower case."""
    return F.lower(F.regexp_replace(symbol, r"^\s+|[\s*]+$", ""))


def symbol_identity_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct verbatim symbols that share a folded form with another symbol.

    Identity is the verbatim symbol, so ``ABC``, ``ABC*`` and ``abc`` are three
    assets; this flags them because clients mistype them.
    """
    use_utc(spark)
    ticked = _narrow_ticks(spark, root).groupBy("symbol_coin").agg(
        F.count(F.lit(1)).alias("ticks"))
    listed = catalogue_scan(spark, root).select("symbol_coin").where(F.col("symbol_coin").isNotNull()) \
        .distinct().withColumn("listed", F.lit(True))
    symbols = ticked.join(listed, "symbol_coin", "full_outer").select(
        "symbol_coin",
        F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    ).withColumn("folded", fold_symbol(F.col("symbol_coin")))
    shared = symbols.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return symbols.join(shared, "folded", "left_semi").select("folded", "symbol_coin", "ticks", "listed")


# SQL of the expected results ------------------------------------------------

POLLS_CTE = r"""
polls AS (SELECT DISTINCT * FROM market_polls),
parsed AS (
  SELECT poll_id, fetched_at, archived_at, status,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data.coins') = 'ARRAY'
              THEN json_extract(payload, '$.data.coins') END AS coins
  FROM polls
),
elements AS (
  SELECT p.poll_id, p.fetched_at, CAST(r.i AS INTEGER) AS position, json_extract(p.coins, r.i::BIGINT) AS coin
  FROM parsed p, range(CAST(json_array_length(p.coins) AS BIGINT)) AS r(i)
  WHERE p.coins IS NOT NULL
),
checked AS (
  SELECT *, list_filter(['name', 'symbol', 'id', 'uuid', 'numberOfMarkets', 'volume', 'marketCap',
                         'totalSupply', 'price', 'change'],
                        lambda k: NOT list_contains(CASE WHEN json_type(coin) = 'OBJECT'
                                                    THEN json_keys(coin) ELSE [] END, k)) AS missing
  FROM elements
)
"""

SNAPSHOT_INGEST_SQL = "WITH " + POLLS_CTE + r"""
SELECT poll_id, position,
  CASE WHEN json_type(coin, '$.name') = 'VARCHAR' THEN coin ->> '$.name' END AS name_coin,
  CASE WHEN json_type(coin, '$.symbol') = 'VARCHAR' THEN coin ->> '$.symbol' END AS symbol_coin,
  CASE WHEN json_type(coin, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(coin ->> '$.id' AS BIGINT) END AS id,
  CASE WHEN json_type(coin, '$.uuid') = 'VARCHAR' THEN coin ->> '$.uuid' END AS uuid,
  CASE WHEN json_type(coin, '$.numberOfMarkets') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(coin ->> '$.numberOfMarkets' AS BIGINT) END AS number_of_markets,
  CASE WHEN json_type(coin, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(coin ->> '$.volume' AS BIGINT) END AS volume,
  CASE WHEN json_type(coin, '$.marketCap') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(coin ->> '$.marketCap' AS BIGINT) END AS market_cap,
  CASE WHEN json_type(coin, '$.totalSupply') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(coin ->> '$.totalSupply' AS DOUBLE) END AS total_supply,
  CASE WHEN json_type(coin, '$.price') = 'VARCHAR'
            AND regexp_full_match(coin ->> '$.price', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            AND isfinite(TRY_CAST(trim(coin ->> '$.price') AS DOUBLE))
       THEN TRY_CAST(trim(coin ->> '$.price') AS DOUBLE)
       WHEN json_type(coin, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(coin ->> '$.price' AS DOUBLE) END AS price,
  CASE WHEN json_type(coin, '$.change') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(coin ->> '$.change' AS DOUBLE) END AS percent_change_24hr,
  make_timestamp(CAST(round_even(epoch_us(fetched_at)::DECIMAL(20, 0) / 1000000, 0) AS BIGINT) * 1000000)
    AS "timestamp"
FROM checked WHERE len(missing) = 0
"""

SNAPSHOT_REJECTS_SQL = "WITH " + POLLS_CTE + r"""
SELECT poll_id, CAST(NULL AS INTEGER) AS position, 'bad_snapshot' AS reason,
       CAST(NULL AS VARCHAR[]) AS missing_keys
FROM parsed WHERE coins IS NULL
UNION ALL
SELECT poll_id, position, 'missing_keys' AS reason, missing AS missing_keys FROM checked WHERE len(missing) > 0
"""

POLL_QUALITY_SQL = "WITH " + POLLS_CTE + r"""
SELECT p.poll_id, p.fetched_at, p.status, p.coins IS NOT NULL AS usable,
       CAST(CASE WHEN p.coins IS NOT NULL THEN json_array_length(p.coins) END AS INTEGER) AS coins,
       CAST(CASE WHEN p.coins IS NOT NULL THEN
              (SELECT count(*) FROM checked c WHERE c.poll_id = p.poll_id AND len(c.missing) > 0) END
            AS INTEGER) AS rejected,
       (epoch_us(p.archived_at) - epoch_us(p.fetched_at)) / 1000000.0 AS archive_delay_seconds
FROM parsed p
"""

CATALOGUE_CTE = POLLS_CTE + r""",
chosen AS (
  SELECT poll_id FROM parsed WHERE coins IS NOT NULL AND json_array_length(coins) > 0
  ORDER BY fetched_at DESC, poll_id DESC LIMIT 1
),
catalogue AS (
  SELECT e.position,
    CASE WHEN json_type(coin, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(coin ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(coin, '$.uuid') = 'VARCHAR' THEN coin ->> '$.uuid' END AS uuid,
    CASE WHEN json_type(coin, '$.symbol') = 'VARCHAR' THEN coin ->> '$.symbol' END AS symbol_coin,
    CASE WHEN json_type(coin, '$.name') = 'VARCHAR' THEN coin ->> '$.name' END AS name_coin,
    CASE WHEN json_type(coin, '$.color') = 'VARCHAR' THEN coin ->> '$.color' END AS color,
    CASE WHEN json_type(coin, '$.description') = 'VARCHAR' THEN coin ->> '$.description' END AS description,
    CASE WHEN json_type(coin, '$.iconUrl') = 'VARCHAR' THEN coin ->> '$.iconUrl' END AS icon_url,
    CASE WHEN json_type(coin, '$.websiteUrl') = 'VARCHAR' THEN coin ->> '$.websiteUrl' END AS website_url,
    CASE WHEN json_type(coin, '$.links') = 'ARRAY'
         THEN json_transform(json_extract(coin, '$.links'), '[{"type": "VARCHAR", "url": "VARCHAR"}]') END AS links
  FROM elements e JOIN chosen c ON e.poll_id = c.poll_id
)
"""

CATALOGUE_SCAN_SQL = "WITH " + CATALOGUE_CTE + " SELECT * FROM catalogue"

CATALOGUE_LINKS_SQL = "WITH " + CATALOGUE_CTE + r"""
SELECT position, symbol_coin, website_url,
       list_filter(links, lambda l: l.type = 'reddit')[1].url AS reddit_url,
       list_filter(links, lambda l: l.type = 'github')[1].url AS github_url,
       list_filter(links, lambda l: l.type = 'twitter')[1].url AS twitter_url
FROM catalogue
"""

CATALOGUE_LOOKUP_SQL = "WITH " + CATALOGUE_CTE + r"""
SELECT * FROM catalogue WHERE id = (SELECT id FROM catalogue ORDER BY position LIMIT 1)
"""

CATALOGUE_WITHOUT_TICKS_SQL = "WITH " + DECODED_TICKS_CTE + "," + CATALOGUE_CTE + r"""
SELECT position, id, symbol_coin, name_coin FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM ticks t WHERE t.symbol_coin = c.symbol_coin)
"""

UNLISTED_SYMBOLS_SQL = "WITH " + DECODED_TICKS_CTE + "," + POLLS_CTE + r""",
listed AS (
  SELECT DISTINCT coin ->> '$.symbol' AS symbol_coin FROM elements WHERE json_type(coin, '$.symbol') = 'VARCHAR'
)
SELECT symbol_coin, count(*) AS ticks, min("timestamp") AS first_tick, max("timestamp") AS last_tick
FROM ticks WHERE symbol_coin NOT IN (SELECT symbol_coin FROM listed) GROUP BY symbol_coin
"""

SYMBOL_IDENTITY_VARIANTS_SQL = "WITH " + DECODED_TICKS_CTE + "," + CATALOGUE_CTE + r""",
ticked AS (SELECT symbol_coin, count(*) AS n FROM ticks GROUP BY symbol_coin),
listed AS (SELECT DISTINCT symbol_coin FROM catalogue WHERE symbol_coin IS NOT NULL),
symbols AS (
  SELECT coalesce(t.symbol_coin, l.symbol_coin) AS symbol_coin, coalesce(t.n, 0) AS ticks,
         l.symbol_coin IS NOT NULL AS listed
  FROM ticked t FULL OUTER JOIN listed l ON t.symbol_coin = l.symbol_coin
),
folded AS (SELECT lower(regexp_replace(symbol_coin, '^\s+|[\s*]+$', '', 'g')) AS folded, * FROM symbols)
SELECT folded, symbol_coin, ticks, listed FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) >= 2)
"""


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived poll (copies collapsed): when it was fetched and
    landed, its status, whether it is usable and how many assets it lists."""
    parsed = S.parse_polls(S.distinct_polls(_polls(spark, root)))
    return parsed.select("poll_id", "fetched_at", "archived_at", "status", "usable",
                         F.size("coins").cast("int").alias("coins"))


def snapshot_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every usable poll's coin array, with its
    position and the element as JSON text (keys in sorted order); no element
    is dropped, complete or not."""
    coins = _coins(spark, root)
    return coins.select("poll_id", "position", F.to_json("coin").alias("coin_json"))



SNAPSHOT_SCAN_SQL = "WITH " + POLLS_CTE + r"""
SELECT poll_id, fetched_at, archived_at, status, coins IS NOT NULL AS usable,
       CAST(json_array_length(coins) AS INTEGER) AS coins
FROM parsed
"""
