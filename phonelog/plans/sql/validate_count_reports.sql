, judged AS (SELECT *, cnt IS NOT NULL AND n <= 2 AS ok FROM typed),
per_key AS (
  SELECT report, CASE WHEN ok THEN key END AS k, count(*) AS n_lines,
         count(*) FILTER (WHERE NOT ok) AS n_malformed, count(*) FILTER (WHERE ok) AS n_ok,
         sum(CASE WHEN ok THEN cnt END) AS total
  FROM judged GROUP BY 1, 2
)
SELECT report, sum(n_lines) AS n_lines, sum(n_malformed) AS n_malformed,
       count(*) FILTER (WHERE n_ok > 1) AS n_repeated_keys, coalesce(sum(total), 0) AS total
FROM per_key GROUP BY report
