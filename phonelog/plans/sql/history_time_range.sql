, inside AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS INTEGER) AS v
  FROM resolved WHERE ts >= TIMESTAMP '2025-03-15 00:00:00' AND ts < TIMESTAMP '2025-03-22 00:00:00'
)
SELECT row_key, family, qualifier, ts, v AS version, value FROM inside WHERE v <= 100
