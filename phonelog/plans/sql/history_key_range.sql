SELECT row_number() OVER (ORDER BY row_key, family, qualifier, ts DESC) AS position,
       row_key, family, qualifier, ts, version, value
FROM versioned WHERE version <= 100 AND row_key >= '4' AND row_key < '8'
