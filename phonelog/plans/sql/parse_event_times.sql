SELECT line, ts_text, ts, ts_millis FROM judged WHERE n_fields >= 3
