, active AS (
  SELECT DISTINCT row_key, CAST(date_trunc('week', ts) AS DATE) AS week FROM history_cells
),
firsts AS (SELECT row_key, min(week) AS cohort_week FROM active GROUP BY row_key),
cohorts AS (SELECT cohort_week, count(*) AS n_tels FROM firsts GROUP BY cohort_week),
weeks AS (
  SELECT cohort_week, n_tels, CAST(unnest(generate_series(cohort_week, (SELECT max(week) FROM active), INTERVAL 7 DAY)) AS DATE) AS week
  FROM cohorts
)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, n_tels,
       (SELECT count(*) FROM firsts f JOIN active a USING (row_key) WHERE f.cohort_week = w.cohort_week AND a.week = w.week) AS n_active
FROM weeks w
