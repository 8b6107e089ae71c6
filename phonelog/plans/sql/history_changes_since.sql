, older AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, load_id) AS old_value
  FROM history_cells WHERE load_id <= 4 GROUP BY ALL
)
SELECT row_key, family, qualifier, ts, ts_millis,
       CASE WHEN old_value IS NULL THEN 'added' ELSE 'corrected' END AS change, old_value, value
FROM resolved LEFT JOIN older USING (row_key, family, qualifier, ts)
WHERE old_value IS DISTINCT FROM value
