"""Sources and sinks: log files and tables, count report files, the history table."""
