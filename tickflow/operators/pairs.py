"""Pair every row of one side with every row of another, spread over tasks.

Some answers are defined per pair, such as an all-symbol request answered
once per symbol. Joining both sides on one constant key would put every pair
in one task; instead the right side is cut into ``groups`` by a hash of its
row and each left row is repeated once per group, so an ordinary equi-join on
the group number spreads the pairs over up to ``groups`` tasks. Every pair is
produced exactly once and the work equals the size of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.sizing import DEFAULT_MAX_ROWS, is_small


def pair_with_all(left: DataFrame, right: DataFrame, groups: int = 64,
                  max_broadcast_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """All ``(left row, right row)`` pairs, as an equi-join on a group number.

    The right side is broadcast only when a bounded count shows it is small,
    and then each left row meets all right rows through one hash lookup;
    otherwise left rows are repeated once per group and the repeated side is
    never broadcast.
    """
    small = is_small(right, max_broadcast_rows)
    # A broadcast right side needs no spreading: one group, no repeated rows.
    groups = 1 if small else groups
    r = right.withColumn("_g", F.pmod(F.hash(*[F.col(c) for c in right.columns]), F.lit(groups)))
    l = left.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    if small:
        r = F.broadcast(r)
    else:
        l = l.hint("shuffle_hash")
    return l.join(r, "_g").drop("_g")
