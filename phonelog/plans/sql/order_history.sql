SELECT row_number() OVER (ORDER BY row_key, family, qualifier, ts DESC) AS position,
       row_key, family, qualifier, ts, value
FROM resolved
