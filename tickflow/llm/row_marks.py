"""Picks rows of a wide table by their numbers without moving the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.sizing import is_small
from tickflow.session import cut_lineage

MOST_BITMAPS = 16_384  # of 4 KB each


def rows_marked(rows: DataFrame, number: str, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``number`` is in ``chosen``, or with ``left_anti`` all others.

    Numbers are whole, at least 0 and nearly gapless, as those of
    ``monotonically_increasing_id`` are within a partition. Every chosen one becomes a bit
    of a bitmap, and the bitmaps are sent to the rows. Where they would be
    too many, the rows are joined with the numbers instead.
    """
    bit = chosen.select(F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"))
    bitmaps = cut_lineage(bit.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    if not is_small(bitmaps, MOST_BITMAPS):
        return rows.join(chosen.select(number), number, how)
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(number) == bitmaps["bucket"]) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), marked, how)
