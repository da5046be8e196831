"""Shared pieces of the DuckDB SQL that states what the jobs must return.

Each job module keeps the SQL of what its job computes next to the job, as a
``*_SQL`` constant written independently of the Spark code (DuckDB's own JSON
functions and integer arithmetic). The SQL runs over the stored tables,
registered as views under their names.
"""

from __future__ import annotations

# Decoded ticks: one row per distinct record address whose value is a JSON
# object with a string symbol_coin and an integer timestamp.
DECODED_TICKS_CTE = r"""
tm_records AS (
  SELECT DISTINCT topic, "partition", "offset", publish_time, value FROM tick_messages
),
tm_text AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS t FROM tm_records
),
tm_doc AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM tm_text
),
tm_fields AS (
  SELECT topic, "partition", "offset", publish_time, value, t, j,
    CASE WHEN json_type(j, '$.name_coin') = 'VARCHAR' THEN j ->> '$.name_coin' END AS name_coin,
    CASE WHEN json_type(j, '$.symbol_coin') = 'VARCHAR' THEN j ->> '$.symbol_coin' END AS symbol_coin,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(j, '$.uuid') = 'VARCHAR' THEN j ->> '$.uuid' END AS uuid,
    CASE WHEN json_type(j, '$.number_of_markets') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.number_of_markets' AS BIGINT) END AS number_of_markets,
    CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.volume' AS BIGINT) END AS volume,
    CASE WHEN json_type(j, '$.market_cap') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.market_cap' AS BIGINT) END AS market_cap,
    CASE WHEN json_type(j, '$.total_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(j ->> '$.total_supply' AS DOUBLE) END AS total_supply,
    CASE WHEN json_type(j, '$.price') = 'VARCHAR'
              AND regexp_full_match(j ->> '$.price', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(j ->> '$.price') AS DOUBLE)
         WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(j ->> '$.price' AS DOUBLE) END AS price_raw,
    CASE WHEN json_type(j, '$.percent_change_24hr') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(j ->> '$.percent_change_24hr' AS DOUBLE) END AS percent_change_24hr,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN make_timestamp(CAST(j ->> '$.timestamp' AS BIGINT) * 1000000) END AS "timestamp"
  FROM tm_doc
),
ticks AS (
  SELECT topic, "partition", "offset", publish_time, name_coin, symbol_coin, id, uuid,
         number_of_markets, volume, market_cap, total_supply,
         CASE WHEN isfinite(price_raw) THEN price_raw END AS price,
         percent_change_24hr, "timestamp"
  FROM tm_fields
  WHERE j IS NOT NULL AND symbol_coin IS NOT NULL AND "timestamp" IS NOT NULL
)
"""

# tick_store resolved to one row per (symbol_coin, timestamp): greatest
# batch_id, then greatest seq.
RESOLVED_STORE_CTE = r"""
resolved AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT DISTINCT *, row_number() OVER (
      PARTITION BY symbol_coin, "timestamp" ORDER BY batch_id DESC, seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM tick_store)
  ) WHERE rn = 1
)
"""

# Sliding windows of 300 s every 30 s over the decoded ticks, in integer
# seconds: a tick at second s lies in the windows starting at
# (s div 30 - k) * 30 for k = 0..9.
SLIDING_MEANS_CTE = r"""
assigned AS (
  SELECT symbol_coin, price, (floor(epoch("timestamp") / 30)::BIGINT - k) * 30 AS start_s
  FROM ticks, range(10) AS r(k)
),
windows AS (
  SELECT symbol_coin,
         avg(price) AS arithmetic_mean,
         CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
              ELSE exp(avg(ln(CASE WHEN price > 0 THEN price END))) END AS geometric_mean,
         CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
              ELSE count(price) / sum(1 / CASE WHEN price > 0 THEN price END) END AS harmonic_mean,
         make_timestamp(start_s * 1000000) AS start_time,
         make_timestamp((start_s + 300) * 1000000) AS end_time,
         count(*) AS n_ticks, count(price) AS n_priced
  FROM assigned
  GROUP BY symbol_coin, start_s
)
"""
