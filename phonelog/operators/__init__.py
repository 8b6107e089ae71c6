"""DataFrame operators: records, reports, history versions, runs, analyses and estimates."""
