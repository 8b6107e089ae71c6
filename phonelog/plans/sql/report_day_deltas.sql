, daily AS (
  SELECT split_part(report, '/', 2) AS day, key, CAST(sum(cnt) AS BIGINT) AS cnt
  FROM typed WHERE report LIKE 'tel/%/%' GROUP BY ALL
),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM (SELECT DISTINCT day FROM daily)),
both_days AS (
  SELECT d.day, d.prev_day, c.key FROM days d JOIN daily c ON c.day = d.day WHERE d.prev_day IS NOT NULL
  UNION
  SELECT d.day, d.prev_day, c.key FROM days d JOIN daily c ON c.day = d.prev_day
)
SELECT b.day, b.prev_day, b.key, coalesce(p.cnt, 0) AS prev_cnt, coalesce(c.cnt, 0) AS cnt, coalesce(c.cnt, 0) - coalesce(p.cnt, 0) AS delta
FROM both_days b LEFT JOIN daily p ON p.day = b.prev_day AND p.key = b.key LEFT JOIN daily c ON c.day = b.day AND c.key = b.key
