SELECT src_file, line, count(*) AS n_copies FROM judged GROUP BY src_file, line HAVING count(*) >= 2
