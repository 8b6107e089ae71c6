-- Lines of stored count reports split into key and count.
WITH parts AS (
  SELECT report, line,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM count_reports
),
typed AS (
  SELECT report, f[1] AS key,
         CASE WHEN regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cnt,
         len(f) AS n
  FROM parts
)
