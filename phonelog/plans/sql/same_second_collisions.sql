SELECT tel, ts, count(*) AS n_records, count(DISTINCT line) AS n_distinct_lines, max(line) AS kept_value
FROM accepted GROUP BY tel, ts HAVING count(DISTINCT line) >= 2
