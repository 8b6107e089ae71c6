SELECT line, ts, epoch_ms(timezone('America/New_York', ts)) AS ts_millis
FROM judged WHERE n_fields >= 3
