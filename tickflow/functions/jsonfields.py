"""Typed reads of JSON members, strict about the JSON type of each member.

Raw text is parsed once into a VARIANT (``try_parse_json``). A member is then
read only when its JSON type fits: a quoted or fractional number in an integer
field, or a number in a text field, reads as NULL for that field alone, while
the other fields of the same object are kept. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict decimal number text: optional sign, digits with an optional fraction
# (or a leading-dot fraction), optional exponent. Surrounding blanks are
# allowed, as a numeric cast allows them.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """VARIANT of the text, or NULL when the text is not JSON."""
    return F.try_parse_json(text)


#: Text that is JSON only by a lenient reader counts as not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_list(text: Column, members: str) -> Column:
    """The text as the only element of a list, with a mark after it.

    The JSON reader stops after the first object it finds. The mark is read
    only if nothing but that object stands before it.
    """
    wrapped = F.concat(F.lit('{"list":['), text, F.lit('],"end":1}'))
    return F.from_json(wrapped, f"list array<struct<{members}>>, end int", STRICT)


def only_object(read: Column) -> Column:
    """The members of a text read by ``read_list``; NULL unless it is exactly one JSON object."""
    return F.when((read["end"] == 1) & (F.size(read["list"]) == 1), F.get(read["list"], F.lit(0)))


def last_members(text: Column) -> Column:
    """VARIANT of a JSON text; of an object's members with the same name, the last one counts.

    NULL if a member itself can't be read.
    """
    entries = F.map_entries(F.from_json(text, "map<string,variant>", STRICT))
    names = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.coalesce(parse(text), F.to_variant_object(F.map_from_entries(last)))


def is_object_text(text: Column) -> Column:
    """True when the text opens and closes a JSON object (blanks aside).

    The parser accepts a valid prefix followed by junk; requiring the closing
    brace at the end rejects such text as not JSON.
    """
    return F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{")) & F.regexp_like(text, F.lit(r"\}[ \t\n\r]*$"))


def member(doc: Column, name: str) -> Column:
    """The member as a VARIANT; SQL NULL when absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(doc: Column, name: str) -> Column:
    """JSON kind of a member: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID for JSON null, OBJECT<...>/ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(member(doc, name))


def is_integer_kind(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS)


def is_number_kind(k: Column) -> Column:
    return is_integer_kind(k) | k.startswith("DECIMAL") | (k == F.lit("DOUBLE")) | (k == F.lit("FLOAT"))


def text_field(doc: Column, name: str) -> Column:
    """A JSON string member; any other JSON type gives NULL."""
    return F.when(kind(doc, name) == F.lit("STRING"), F.try_variant_get(doc, f"$.{name}", "string"))


def long_field(doc: Column, name: str) -> Column:
    """A JSON integer member that fits 64 bits; anything else gives NULL."""
    return F.when(is_integer_kind(kind(doc, name)), F.try_variant_get(doc, f"$.{name}", "bigint"))


def finite(x: Column) -> Column:
    """NULL for NaN and infinities."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def number_text_to_double(text: Column) -> Column:
    """Finite double of strict decimal number text; NULL for NaN, '', 'n/a'."""
    return finite(F.when(F.regexp_like(text, F.lit(NUMBER_TEXT)), F.trim(text).try_cast("double")))


def epoch_seconds_field(doc: Column, name: str) -> Column:
    """A JSON integer of epoch seconds as a TIMESTAMP; other forms give NULL."""
    secs = long_field(doc, name)
    return timestamp_of(secs)


def timestamp_of(secs: Column) -> Column:
    """Epoch seconds as a TIMESTAMP; NULL only beyond what 64-bit microseconds hold."""
    return F.when(secs.between(F.lit(-9223372036854), F.lit(9223372036854)), F.timestamp_seconds(secs))
