, spelled AS (
  SELECT translate(regexp_replace(tel, '^ +| +$', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS norm, tel
  FROM judged WHERE n_fields >= 2
), per AS (
  SELECT norm, tel, count(*) AS n FROM spelled WHERE norm <> '' GROUP BY norm, tel
), ranked AS (
  SELECT norm, tel, n, row_number() OVER (PARTITION BY norm ORDER BY n DESC, tel) AS r FROM per
)
SELECT norm, count(*) AS n_spellings, sum(n) AS n_records, max(CASE WHEN r = 1 THEN tel END) AS top_spelling
FROM ranked GROUP BY norm HAVING count(*) >= 2
