"""Archived asset-list snapshots: parsing, normalised ticks, rejects, catalogue.

A snapshot is usable when its payload is a JSON object with an array at
``data.coins``. Each element of that array is an asset; an asset becomes a
tick when it holds all ten required keys (a key present with JSON null still
counts). Everything is read through VARIANT, so a field of the wrong JSON
type reads as NULL without losing the rest of the asset.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonfields as J
from tickflow.functions.timecols import round_half_even_seconds
from tickflow.operators.sizing import is_small
from tickflow.session import cut_lineage
from tickflow.settings import REQUIRED_COIN_KEYS

LINK_TYPE = "array<struct<type:string,url:string>>"


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id``; polls archived twice are exact copies.

    Payloads are large, so they stay where they are read: the copies to leave out
    are found by file and row on narrow rows, and the few repeated ids are
    broadcast once they prove few. Rows that don't come from Parquet files, such
    as those of a stream's batch, have no such place and are compared by a shuffle.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    try:
        placed = polls.select("*", place)
    except AnalysisException:
        return polls.dropDuplicates(["poll_id"])
    repeated = placed.groupBy("poll_id").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(repeated.where("_n > 1").drop("_n"))
    if is_small(repeated):
        repeated = F.broadcast(repeated)
    stays = F.col("_first").isNull() | (F.col("_place") == F.col("_first"))
    return placed.join(repeated, "poll_id", "left").where(stays).select(*polls.columns)


def parse_polls(polls: DataFrame) -> DataFrame:
    """Adds ``coins`` (ARRAY<VARIANT>, NULL when the poll is unusable) and
    ``usable``; drops the raw payload.

    The payload is read once, straight into one VARIANT per element of
    ``data.coins``; anything but one whole JSON object is unusable. A VARIANT
    can't hold an object that repeats a key: polls with such an element are read
    again with each element as text, so that it costs the others nothing.
    """
    keep = [c for c in polls.columns if c != "payload"]

    def read(element: str) -> Column:
        return J.read_list(F.col("payload"), f"data: struct<coins: array<{element}>>")

    def coins(read: Column) -> Column:
        return J.only_object(read)["data"]["coins"]

    staged = polls.select(*keep, "payload", read("variant").alias("_read"))
    again = F.transform(coins(read("string")), J.last_members)
    staged = staged.select(*keep, F.coalesce(coins(F.col("_read")), again).alias("coins"))
    return staged.withColumn("usable", F.col("coins").isNotNull())


def explode_coins(parsed: DataFrame, keep: list[str] | tuple[str, ...] = ("poll_id", "fetched_at")) -> DataFrame:
    """One row per element of every usable poll's coins, with its position."""
    return parsed.where(F.col("usable")).select(
        *keep, F.posexplode("coins").alias("position", "coin")
    ).withColumn("position", F.col("position").cast("int"))


# Upstream key of each tick field, in tick order.
TICK_KEYS = (
    ("name_coin", "name"), ("symbol_coin", "symbol"), ("id", "id"), ("uuid", "uuid"),
    ("number_of_markets", "numberOfMarkets"), ("volume", "volume"), ("market_cap", "marketCap"),
    ("total_supply", "totalSupply"), ("price", "price"), ("percent_change_24hr", "change"),
)
_TEXT = {"name", "symbol", "uuid"}
_LONG = {"id", "numberOfMarkets", "volume", "marketCap"}


def _members(coins: DataFrame, keep: list[str]) -> DataFrame:
    """Each required member of every element as its own VARIANT column
    (``_m_<key>``, NULL when absent or when the element is not an object),
    then its JSON kind (``_k_<key>``), each computed once per element."""
    coin = F.col("coin")
    staged = coins.select(*keep, *[J.member(coin, k).alias(f"_m_{k}") for k in REQUIRED_COIN_KEYS])
    kinds = [F.schema_of_variant(F.col(f"_m_{k}")).alias(f"_k_{k}") for k in REQUIRED_COIN_KEYS]
    return staged.select("*", *kinds)


def _missing(present_prefix: str = "_m_") -> Column:
    """Required keys absent from the element, in their listed order."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"{present_prefix}{k}").isNull(), F.lit(k)) for k in REQUIRED_COIN_KEYS]))


def missing_keys(coin: Column) -> Column:
    """Required keys absent from one element (a VARIANT), in listed order."""
    return F.array_compact(F.array(*[F.when(J.member(coin, k).isNull(), F.lit(k)) for k in REQUIRED_COIN_KEYS]))


def _value(key: str) -> Column:
    m, k = F.col(f"_m_{key}"), F.col(f"_k_{key}")
    if key in _TEXT:
        return F.when(k == F.lit("STRING"), F.try_variant_get(m, "$", "string"))
    if key in _LONG:
        return F.when(J.is_integer_kind(k), F.try_variant_get(m, "$", "bigint"))
    if key == "price":
        return (F.when(k == F.lit("STRING"), J.number_text_to_double(F.try_variant_get(m, "$", "string")))
                .when(J.is_number_kind(k), J.finite(F.try_variant_get(m, "$", "double"))))
    return J.finite(F.when(J.is_number_kind(k), F.try_variant_get(m, "$", "double")))


def coin_ticks(coins: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised ticks of the elements that hold every required key.

    Renames the upstream keys to the tick fields and stamps each tick with
    the fetch time rounded to the nearest second, halves to even. ``keep`` names
    further columns: ``fetched_at``.
    """
    staged = _members(coins, ["poll_id", "position", "fetched_at"])
    complete = staged.where(F.size(_missing()) == 0)
    return complete.select(
        "poll_id", "position", *[_value(key).alias(field) for field, key in TICK_KEYS],
        round_half_even_seconds(F.col("fetched_at")).alias("timestamp"), *keep,
    )


def coin_rejects(coins: DataFrame) -> DataFrame:
    """Elements lacking at least one required key, with the absent keys."""
    staged = coins.select("poll_id", "position", *[J.member(F.col("coin"), k).alias(f"_m_{k}")
                                                   for k in REQUIRED_COIN_KEYS])
    return staged.select("poll_id", "position", _missing().alias("missing_keys")).where(
        F.size("missing_keys") > 0
    ).select("poll_id", "position", F.lit("missing_keys").alias("reason"), "missing_keys")


def poll_rejects(parsed: DataFrame) -> DataFrame:
    """Unusable polls: NULL payload, not JSON, not an object, or no coins array."""
    return parsed.where(~F.col("usable")).select(
        "poll_id",
        F.lit(None).cast("int").alias("position"),
        F.lit("bad_snapshot").alias("reason"),
        F.lit(None).cast("array<string>").alias("missing_keys"),
    )


def catalogue_columns(coins: DataFrame) -> DataFrame:
    """Descriptive record of each element (missing keys and nulls give NULL)."""
    c = F.col("coin")
    return coins.select(
        "position",
        J.long_field(c, "id").alias("id"),
        J.text_field(c, "uuid").alias("uuid"),
        J.text_field(c, "symbol").alias("symbol_coin"),
        J.text_field(c, "name").alias("name_coin"),
        J.text_field(c, "color").alias("color"),
        J.text_field(c, "description").alias("description"),
        J.text_field(c, "iconUrl").alias("icon_url"),
        J.text_field(c, "websiteUrl").alias("website_url"),
        F.when(J.kind(c, "links").startswith("ARRAY"), F.try_variant_get(c, "$.links", LINK_TYPE)).alias("links"),
    )


def newest_usable_poll_id(polls: DataFrame, as_of: Column | None = None,
                          recent_seconds: int = 86400) -> int | None:
    """Id of the poll the catalogue comes from: usable with a non-empty coins
    array, newest by ``fetched_at``, ties to the greater ``poll_id``.

    Payloads are large, so only the polls of the last ``recent_seconds``
    before the newest fetch are parsed first (the time filter reaches the
    Parquet scan); the whole archive is searched only when none of those is
    usable. A global aggregate returns the single id to the caller, and the
    catalogue scan then filters on it.
    """
    cand = polls.select("poll_id", "fetched_at", "payload")
    if as_of is not None:
        cand = cand.where(F.col("fetched_at") <= as_of)
    newest = cand.agg(F.max(F.unix_micros("fetched_at")).alias("t")).first()["t"]
    if newest is None:
        return None

    def best(frame: DataFrame):
        parsed = parse_polls(frame).where(F.col("usable") & (F.size("coins") > 0))
        top = parsed.agg(F.max(F.struct("fetched_at", "poll_id")).alias("_b")).first()["_b"]
        return None if top is None else top["poll_id"]

    since = F.timestamp_micros(F.lit(newest - recent_seconds * 1000000))
    found = best(cand.where(F.col("fetched_at") >= since))
    return found if found is not None else best(cand.where(F.col("fetched_at") < since))


def catalogue(polls: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The asset catalogue: the coins of the newest usable poll, one row per
    element (in array order, ``position`` 0-based)."""
    poll_id = newest_usable_poll_id(polls, as_of)
    if poll_id is None:
        picked = polls.where(F.lit(False))
    else:
        picked = distinct_polls(polls.where(F.col("poll_id") == F.lit(poll_id).cast("bigint")))
    parsed = parse_polls(picked.select("poll_id", "payload"))
    return catalogue_columns(explode_coins(parsed, keep=("poll_id",)))


def listed_symbols(polls: DataFrame) -> DataFrame:
    """Every distinct symbol value of any coin in any usable poll."""
    parsed = parse_polls(polls.select("poll_id", "payload"))
    coins = explode_coins(parsed, keep=("poll_id",))
    return coins.select(J.text_field(F.col("coin"), "symbol").alias("symbol_coin")).where(
        F.col("symbol_coin").isNotNull()
    ).distinct()


def coin_symbols_by_id(polls: DataFrame) -> DataFrame:
    """``(id, symbol_coin)`` pairs of the coins of all usable polls; an
    asset's id and symbol are fixed, so there is one symbol per id."""
    parsed = parse_polls(polls.select("poll_id", "payload"))
    coins = explode_coins(parsed, keep=("poll_id",))
    c = F.col("coin")
    pairs = coins.select(J.long_field(c, "id").alias("id"), J.text_field(c, "symbol").alias("symbol_coin"))
    pairs = pairs.where(F.col("id").isNotNull() & F.col("symbol_coin").isNotNull())
    return pairs.groupBy("id").agg(F.min("symbol_coin").alias("symbol_coin"))


def wire_messages(ticks: DataFrame, keep: tuple[str, ...] = ("poll_id", "position")) -> DataFrame:
    """Each normalised tick as a wire message keyed by its symbol.

    The value is UTF-8 JSON with all eleven fields (nulls written, never
    omitted): price as a decimal string that reads back as the same double,
    timestamp as integer epoch seconds, other numbers as JSON numbers.
    """
    wire = F.struct(
        "name_coin", "symbol_coin", "id", "uuid", "number_of_markets", "volume", "market_cap",
        "total_supply", F.col("price").cast("string").alias("price"), "percent_change_24hr",
        F.unix_seconds("timestamp").alias("timestamp"),
    )
    return ticks.select(
        *keep,
        F.encode("symbol_coin", "UTF-8").alias("key"),
        F.encode(F.to_json(wire, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


def read_landed_responses(spark, folder: str, stream: bool = False) -> DataFrame:
    """Raw API responses landed as one file per poll, in the shape of the
    archived polls table: ``poll_id`` is a 64-bit hash of the file path,
    ``fetched_at`` and ``archived_at`` the file's modification time,
    ``status`` unknown (NULL) and ``payload`` the whole file text.

    With ``stream=True`` new files are picked up as a stream.
    """
    reader = (spark.readStream if stream else spark.read).option("wholetext", True)
    raw = reader.text(folder).select("value", "_metadata.file_path", "_metadata.file_modification_time")
    return raw.select(
        F.xxhash64("file_path").alias("poll_id"),
        F.col("file_modification_time").alias("fetched_at"),
        F.col("file_modification_time").alias("archived_at"),
        F.lit(None).cast("int").alias("status"),
        F.col("value").alias("payload"),
    )
