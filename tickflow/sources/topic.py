"""Raw tick-topic records to typed ticks and quarantined rejects.

A record is a tick when its value is UTF-8 text of a JSON object holding a
string ``symbol_coin`` and an integer ``timestamp`` (epoch seconds). Fields are
read by name with their JSON type checked; one bad field nulls that field
only. Every other record is a reject with a reason:

- ``null_value``: the value is NULL;
- ``unreadable``: not UTF-8, not JSON, or JSON that is not an object;
- ``no_key``: an object whose symbol or timestamp is missing, null, of the
  wrong JSON type or, for the timestamp, not an integer.

The same code runs on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonfields as J
from tickflow.settings import TICK_FIELDS

ADDRESS = ("topic", "partition", "offset")


STRING_FIELDS = ("name_coin", "symbol_coin", "uuid")
LONG_FIELDS = ("id", "number_of_markets", "volume", "market_cap")
DOUBLE_FIELDS = ("total_supply", "percent_change_24hr")
CHECKED_FIELDS = (*STRING_FIELDS, "price")

# Numbers are typed by the JSON reader itself, which reads a quoted or
# fractional number in an integer member (or a quoted one in a double member)
# as NULL for that member alone. Text members and the price are read as
# VARIANT, so their JSON kind can be checked.
_TYPES = {f: "variant" for f in CHECKED_FIELDS} | {f: "bigint" for f in LONG_FIELDS} | {
    f: "double" for f in DOUBLE_FIELDS} | {"timestamp": "bigint"}
MEMBERS = ", ".join(f"`{f}`: {_TYPES[f]}" for f in TICK_FIELDS)


def _price_kind(kind: Column, price: Column) -> Column:
    """The form a price arrived in: missing, null, number, zero, negative, text
    (other numeric text) or unreadable."""
    return (
        F.when(kind.isNull(), F.lit("missing"))
        .when(kind == F.lit("VOID"), F.lit("null"))
        .when(J.is_number_kind(kind), F.lit("number"))
        .when(price.isNull(), F.lit("unreadable"))
        .when(price == F.lit(0.0), F.lit("zero"))
        .when(price < F.lit(0.0), F.lit("negative"))
        .otherwise(F.lit("text"))
    )


def decode_records(records: DataFrame, value_col: str = "value", price_kind: bool = False) -> DataFrame:
    """Decode every record; adds ``reason`` (NULL for ticks) and the tick fields,
    and on request ``price_kind``, the form the price arrived in.

    Keeps the record's other columns (address, publish time). Works on
    streams. Duplicated records are not removed here.

    The text is parsed once, and strictly: anything but one JSON object from
    its first to its last character is not a tick. The JSON kinds of the checked members are computed in their own projection, so
    each is evaluated once per record rather than once per use.
    """
    keep = [c for c in records.columns if c not in ("key", value_col)]
    raw = F.col(value_col)
    text = raw.cast("string")
    read = J.read_list(F.when(F.is_valid_utf8(text), text), MEMBERS)
    step = records.select(*keep, raw.isNull().alias("_null"), read.alias("_read"))
    step = step.select(*keep, "_null", J.only_object(F.col("_read")).alias("_j"))
    is_object = F.col("_j").isNotNull().alias("_obj")
    members = [F.col(f"_j.{f}").alias(f"_m_{f}") for f in TICK_FIELDS]
    step = step.select(*keep, "_null", is_object, *members)
    kinds = [F.schema_of_variant(F.col(f"_m_{f}")).alias(f"_k_{f}") for f in CHECKED_FIELDS]
    step = step.select(*keep, "_null", "_obj", *[F.col(f"_m_{f}") for f in TICK_FIELDS], *kinds)

    def m(f):
        return F.col(f"_m_{f}")

    def k(f):
        return F.col(f"_k_{f}")

    values = {}
    for f in STRING_FIELDS:
        values[f] = F.when(k(f) == F.lit("STRING"), F.try_variant_get(m(f), "$", "string"))
    for f in LONG_FIELDS:
        values[f] = m(f)
    for f in DOUBLE_FIELDS:
        values[f] = J.finite(m(f))
    values["price"] = (
        F.when(k("price") == F.lit("STRING"), J.number_text_to_double(F.try_variant_get(m("price"), "$", "string")))
        .when(J.is_number_kind(k("price")), J.finite(F.try_variant_get(m("price"), "$", "double")))
    )
    secs = m("timestamp")
    values["timestamp"] = J.timestamp_of(secs)
    obj = F.col("_obj")
    kind = [k("price").alias("_k_price")] if price_kind else []
    typed = step.select(*keep, "_null", "_obj", *[F.when(obj, values[f]).alias(f) for f in TICK_FIELDS], *kind)
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(~F.col("_obj"), F.lit("unreadable"))
        .when(F.col("symbol_coin").isNull() | F.col("timestamp").isNull(), F.lit("no_key"))
    )
    kind = [_price_kind(F.col("_k_price"), F.col("price")).alias("price_kind")] if price_kind else []
    return typed.select(*keep, reason.alias("reason"), *TICK_FIELDS, *kind)


def _split(decoded: DataFrame, want_ticks: bool, columns: list[str]) -> DataFrame:
    """Rows of one side of the tick/reject split.

    A plain filter on ``reason`` would be pushed below the decoding
    projections, and Catalyst would then evaluate the JSON parse once in the
    filter and again in the projection. Selecting rows through a generator
    (a one-element array, or an empty one) keeps the decoded values computed
    once: predicates cannot be pushed beneath the generator.
    """
    keep = F.col("reason").isNull() if want_ticks else F.col("reason").isNotNull()
    row = F.struct(*[F.col(c) for c in columns])
    empty = F.array().cast(f"array<{row_type(decoded, columns)}>")
    return decoded.select(F.inline(F.when(keep, F.array(row)).otherwise(empty)))


def row_type(df: DataFrame, columns: list[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"`{c}`:{fields[c]}" for c in columns) + ">"


def ticks_of(decoded: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Decoded records that are ticks, without the reason column.

    Naming the needed ``columns`` lets Catalyst skip decoding the others.
    """
    cols = list(columns) if columns else [c for c in decoded.columns if c != "reason"]
    return _split(decoded, True, cols)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Decoded records that are not ticks: address and reason."""
    return _split(decoded, False, [*ADDRESS, "reason"])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record address; exact archive copies count once.

    Copies of a record are equal in every column, so whole rows are compared;
    Spark hashes them, where keeping the other columns of an address would sort.
    It does so map-side first: each task sends at most one row per record, so
    even a record repeated very many times never lands whole in one task.
    """
    return df.distinct()


def decoded_ticks(records: DataFrame) -> DataFrame:
    """The ``tick_decode`` result: one row per distinct record address that is
    a tick, with address, publish time and the eleven tick fields."""
    return distinct_records(ticks_of(decode_records(records)))


def record_rejects(records: DataFrame) -> DataFrame:
    """The quarantine list: one row per distinct record that is not a tick."""
    return distinct_records(rejects_of(decode_records(records)))
