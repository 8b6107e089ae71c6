SELECT tel, count(*) AS n_records,
       count(*) FILTER (WHERE reject_reason IS NULL) AS n_accepted,
       count(DISTINCT ts) FILTER (WHERE reject_reason IS NULL) AS n_cells
FROM judged WHERE n_fields >= 2 GROUP BY tel
