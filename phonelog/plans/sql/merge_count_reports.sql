, merged AS (SELECT split_part(report, '/', 1) AS kind, key, sum(cnt) AS cnt FROM typed GROUP BY 1, 2)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY cnt DESC, key) AS position, key, cnt
FROM merged
