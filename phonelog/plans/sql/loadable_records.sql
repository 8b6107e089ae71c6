SELECT line, tel, ts, ts_millis, reject_reason FROM judged
