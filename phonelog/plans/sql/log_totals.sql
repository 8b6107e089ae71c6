SELECT (SELECT count(*) FROM visible) AS n_lines,
       (SELECT count(*) FROM activity_log) - (SELECT count(*) FROM visible) AS n_skipped,
       (SELECT count(*) FROM visible WHERE length(line) = 0) AS n_empty,
       (SELECT count(*) FROM judged) AS n_records,
       (SELECT count(*) FROM judged WHERE n_fields < 2) AS tel_errors,
       (SELECT count(*) FROM judged WHERE n_fields < 3 OR regexp_full_match(ts_text, ' +')) AS day_errors,
       (SELECT count(*) FROM accepted) AS n_accepted,
       (SELECT count(*) FROM judged WHERE reject_reason IS NOT NULL) AS n_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT tel, ts FROM accepted)) AS n_cells
