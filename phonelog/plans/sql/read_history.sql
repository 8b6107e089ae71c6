, earlier AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, load_id) AS value
  FROM history_cells
  WHERE load_id <= 6 AND row_key >= '2' AND row_key < 'E'
    AND ts >= TIMESTAMP '2025-03-05 00:00:00' AND ts < TIMESTAMP '2025-04-15 00:00:00'
  GROUP BY ALL
)
SELECT row_key, family, qualifier,
       CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS INTEGER) AS version, ts, value
FROM earlier QUALIFY version <= 100
