-- History cells resolved per identity: highest load_id wins, then the greatest value.
WITH resolved AS (
  SELECT row_key, family, qualifier, ts,
         arg_max(ts_millis, struct_pack(l := load_id, v := value)) AS ts_millis,
         arg_max(value, struct_pack(l := load_id, v := value)) AS value,
         max(load_id) AS load_id
  FROM history_cells GROUP BY row_key, family, qualifier, ts
),
versioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS INTEGER) AS version
  FROM resolved
)
