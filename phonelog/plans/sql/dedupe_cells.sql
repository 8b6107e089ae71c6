SELECT tel AS row_key, ts, epoch_ms(ts) AS ts_millis, max(line) AS value, count(*) AS n_records
FROM accepted GROUP BY tel, ts
