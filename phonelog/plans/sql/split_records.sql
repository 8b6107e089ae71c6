SELECT line, fields, n_fields, tel, ts_text FROM judged
