"""Bounded training samples and deterministic folds of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import cut_lineage


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null ids fall into fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def training_sample(rows: DataFrame, key: str, size: int, longest: int, known: DataFrame | None = None):
    """At most ``size`` different rows, chosen by a hash of ``key`` and text, as an Arrow table on the driver.

    Only rows whose text has at most ``longest`` bytes can be chosen, so the
    table has a known bound, also if keys are missing or repeated; it serves for
    fitting a model and nothing else. With ``known``, which has one row for a key, only
    rows with a key in it are chosen and get its columns; texts take no part in that join.
    """
    hashed = rows.where(F.octet_length("text") <= longest).withColumn("chosen_by", F.xxhash64(key, "text"))
    candidates = hashed if known is None else cut_lineage(hashed.select(key, "chosen_by").join(known, key).drop(key))
    count = candidates.agg(F.approx_count_distinct("chosen_by", 0.02)).first()[0]
    likely = F.pmod("chosen_by", F.lit(max(1, count))) < size + size // 5
    chosen = candidates.where(likely).distinct()
    if known is not None:
        few = chosen.orderBy("chosen_by").limit(size)  # a bounded number of narrow rows
        chosen = hashed.where(likely).join(F.broadcast(few), "chosen_by").distinct()
    return chosen.orderBy("chosen_by").limit(size).drop("chosen_by").toArrow().sort_by([(key, "ascending"), ("text", "ascending")])
