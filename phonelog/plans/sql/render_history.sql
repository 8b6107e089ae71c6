SELECT row_key, family, qualifier, ts,
       'rowKey: ' || row_key || 'family: ' || family || ' qualifier: ' || qualifier
         || ' timestamp: ' || strftime(ts, '%Y/%m/%d %H:%M:%S') AS header,
       value
FROM resolved
