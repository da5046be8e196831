"""Numbers as display and export text, built from column expressions.

A double's string cast reads back to the same double, but is in exponent form
outside ``[1e-3, 1e7)`` (``1.0E-5``, ``2.8475829187E10``) and at times longer than
needed (``1.9999999999999998E23``). ``plain_decimal`` prints the fewest digits
without an exponent and without trailing zeros or dot, whatever the size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_NORMAL = 2.2250738585072014e-308


def shortest_text(x: Column) -> Column:
    """The text with the fewest significant digits, in exponent form, that reads back to ``x``.

    Trailing zeros may pad it to 15 digits. Doubles too small to have that many
    digits are tried from one digit on.
    """
    forms = [F.format_string(f"%.{digits - 1}e", x) for digits in (15, 16, 17)]
    tiny = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda d: F.call_function("format_string", F.concat(F.lit("%."), d, F.lit("e")), x))
    few = F.get(F.filter(tiny, lambda s: s.try_cast("double") == x), F.lit(0))
    return F.when((x != 0) & (F.abs(x) < F.lit(LEAST_NORMAL)), few).otherwise(
        F.coalesce(*[F.when(s.try_cast("double") == x, s) for s in forms[:2]], forms[2]))


def plain_decimal(x: Column) -> Column:
    """Round-trip decimal text of a double without exponent, e.g. ``0.00001``,
    ``28475829187``, ``-0.58``; zero of either sign is ``0``, NULL stays NULL.

    The point is moved within the digits, so none is ever lost or rounded.
    """
    parts = F.split(F.ltrim(shortest_text(x), F.lit("-")), "e")
    digits = F.rtrim(F.replace(parts[0], F.lit("."), F.lit("")), F.lit("0"))

    def moved(d: Column) -> Column:
        before, size = d["before"], F.length(d["digits"])  # how many digits stand before the point
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -before), d["digits"])
        whole = F.concat(d["digits"], F.repeat(F.lit("0"), before - size))
        mixed = F.concat(F.left(d["digits"], before), F.lit("."), F.substr(d["digits"], before + 1))
        return F.when(before <= 0, small).when(before >= size, whole).otherwise(mixed)

    # A list of one, so that the digits are worked out once.
    one = F.array(F.struct(digits.alias("digits"), (parts[1].cast("int") + 1).alias("before")))
    text = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.get(F.transform(one, moved), F.lit(0)))
    odd = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(x == 0, F.lit("0")).when(odd, x.cast("string")).when(x.isNotNull(), text)


def short_decimal(x: Column, places: int = 18) -> Column:
    """As ``plain_decimal``, but fractions longer than ``places`` digits are rounded half up."""
    text = plain_decimal(x)
    rounded = F.regexp_replace(text.try_cast(f"decimal(38,{places})").cast("string"), r"\.?0+$", "")
    longer = F.length(F.substring_index(text, ".", -1)) > places
    return F.when(text.contains(".") & longer & (F.abs(x) < F.lit(10.0 ** (38 - places))), rounded).otherwise(text)


def integer_text(x: Column) -> Column:
    return x.cast("bigint").cast("string")


def fixed_decimals(x: Column, places: int = 5) -> Column:
    """The value's round-trip decimal rounded half up to exactly ``places``
    decimals, e.g. 2.000005 -> ``2.00001``, 0 -> ``0.00000``. It is rounded once."""
    text, size = x.cast("string"), F.abs(x)
    whole = text.try_cast("decimal(38,0)").cast("string")
    return (
        F.when(size < F.lit(1e12), F.round(text.try_cast("decimal(38,25)"), places).cast(f"decimal(38,{places})").cast("string"))
        .when(size < F.lit(10.0 ** (37 - places)), text.try_cast(f"decimal(38,{places})").cast("string"))
        .when(size < F.lit(1e37), F.concat(whole, F.lit("." + "0" * places)))
    )
