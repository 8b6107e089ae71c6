, paths AS (
  SELECT run_id, attempt, trim(unnest(string_split(input_paths, ','))) AS path FROM load_runs
), pats AS (
  SELECT run_id, attempt,
         '^' || replace(replace(regexp_replace(path, '([.^$+(){}\[\]|\\])', '\\\1', 'g'), '?', '[^/]'), '*', '[^/]*') || '$' AS rx
  FROM paths
), dirs AS (
  SELECT regexp_extract(src_file, '^(.*)/[^/]*$', 1) AS dir, count(*) AS n_lines,
         count(*) FILTER (WHERE length(line) > 0) AS n_records
  FROM visible GROUP BY 1
), m AS (
  SELECT p.run_id, p.attempt, d.n_lines, d.n_records FROM pats p JOIN dirs d ON regexp_full_match(d.dir, p.rx)
)
SELECT r.run_id, r.attempt, coalesce(sum(m.n_lines), 0) AS n_lines, coalesce(sum(m.n_records), 0) AS n_records
FROM load_runs r LEFT JOIN m ON r.run_id = m.run_id AND r.attempt = m.attempt
GROUP BY r.run_id, r.attempt
