, dumped AS (
  SELECT row_number() OVER (ORDER BY row_key, family, qualifier, ts DESC) AS k,
         'rowKey: ' || row_key || 'family: ' || family || ' qualifier: ' || qualifier
           || ' timestamp: ' || strftime(ts, '%Y/%m/%d %H:%M:%S') AS header,
         value
  FROM versioned WHERE version <= 100
)
SELECT 2 * k - 1 AS position, header AS text FROM dumped
UNION ALL
SELECT 2 * k AS position, value AS text FROM dumped
