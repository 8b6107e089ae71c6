SELECT src_file, line, reject_reason FROM judged WHERE reject_reason IS NOT NULL
