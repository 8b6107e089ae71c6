, gaps AS (
  SELECT tel, ts, ts - lag(ts) OVER w > INTERVAL 30 MINUTE AS pause FROM accepted WINDOW w AS (PARTITION BY tel ORDER BY ts)
),
numbered AS (
  SELECT tel, ts, count(*) FILTER (WHERE pause) OVER (PARTITION BY tel ORDER BY ts) AS session FROM gaps
)
SELECT tel, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_records FROM numbered GROUP BY tel, session
