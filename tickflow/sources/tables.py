"""Readers of the stored tables, with declared schemas.

Every reader takes the folder holding the tables (``root``) and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the Parquet scan.
A declared schema keeps a job from inferring types from whatever files exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKET_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

TICK_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TICK_STORE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol_coin", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("name_coin", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("number_of_markets", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("percent_change_24hr", T.DoubleType()),
])

DASHBOARD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("symbol_param", T.StringType()),
])

CHART_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("coin_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
])

SCHEMAS = {
    "market_polls": MARKET_POLLS,
    "tick_messages": TICK_MESSAGES,
    "tick_store": TICK_STORE,
    "tick_store_month": TICK_STORE,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "chart_sessions": CHART_SESSIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name from ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def market_polls(spark: SparkSession, root: str) -> DataFrame:
    """Archived responses of the asset-list API, one row per landed poll."""
    return read_table(spark, root, "market_polls")


def tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of the tick topic: address, publish time, key and value bytes."""
    return read_table(spark, root, "tick_messages")


def tick_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored tick table's write log, one row per row a micro-batch wrote."""
    return read_table(spark, root, "tick_store")


def dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests to the read API (latest price, latest aggregate)."""
    return read_table(spark, root, "dashboard_requests")


def chart_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Chart pages clients opened, with the asset id and open and close times."""
    return read_table(spark, root, "chart_sessions")
