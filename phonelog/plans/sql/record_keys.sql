SELECT line, tel_key, day_key FROM judged
