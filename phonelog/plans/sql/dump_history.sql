SELECT row_number() OVER (ORDER BY row_key, family, qualifier, ts DESC) AS position,
       row_key, family, qualifier, ts, version,
       'rowKey: ' || row_key || 'family: ' || family || ' qualifier: ' || qualifier
         || ' timestamp: ' || strftime(ts, '%Y/%m/%d %H:%M:%S') AS header,
       value
FROM versioned WHERE version <= 100
