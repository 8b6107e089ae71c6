, paths AS (
  SELECT run_id, attempt, trim(unnest(string_split(input_paths, ','))) AS path FROM load_runs
), pats AS (
  SELECT run_id, attempt,
         '^' || replace(replace(regexp_replace(path, '([.^$+(){}\[\]|\\])', '\\\1', 'g'), '?', '[^/]'), '*', '[^/]*') || '$' AS rx
  FROM paths
), keys AS (
  SELECT regexp_extract(src_file, '^(.*)/[^/]*$', 1) AS dir, tel_key AS key, count(*) AS cnt FROM judged GROUP BY 1, 2
), dirlist AS (
  SELECT DISTINCT dir FROM keys
), m AS (
  SELECT p.run_id, p.attempt, d.dir, count(*) AS mult
  FROM pats p JOIN dirlist d ON regexp_full_match(d.dir, p.rx) GROUP BY 1, 2, 3
), c AS (
  SELECT run_id, attempt, key, sum(cnt * mult) AS cnt FROM m JOIN keys USING (dir) GROUP BY 1, 2, 3
)
SELECT run_id, attempt, row_number() OVER (PARTITION BY run_id, attempt ORDER BY cnt DESC, key) AS position, key, cnt
FROM c
