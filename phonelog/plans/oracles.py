"""Reference SQL for DuckDB that states what each query returns.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and runs
over DuckDB views named after the tables (``activity_log``,
``history_cells``, ``count_reports``, ``load_runs``). Queries over the log
start with the shared record definitions of ``sql/log_records.sql``, queries
over the history table with ``sql/resolved_cells.sql``, and queries over
stored reports with ``sql/count_report_lines.sql``. The SQL is a second,
independent statement of each result, used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

PREFIXES = {
    "log_records": [
        "tel_report",
        "day_report",
        "tel_report_multipart",
        "top_tels",
        "split_records",
        "record_keys",
        "parse_event_times",
        "parse_event_times_new_york",
        "loadable_records",
        "load_rejects",
        "to_cells",
        "dedupe_cells",
        "records_table",
        "tel_day_counts",
        "distinct_tels_per_day",
        "calendar_day_counts",
        "hourly_activity",
        "file_quality_report",
        "reject_reason_summary",
        "duplicate_lines",
        "same_second_collisions",
        "late_records",
        "tel_load_reconciliation",
        "tel_spelling_variants",
        "log_totals",
        "run_input_lines",
        "run_tel_reports",
        "new_tels_per_day",
        "file_arrival_delays",
        "reject_examples",
        "records_with_last_version",
        "tel_sessions",
    ],
    "resolved_cells": [
        "scan_history",
        "latest_versions",
        "order_history",
        "render_history",
        "dump_history",
        "history_text_dump",
        "latest_version_per_key",
        "history_as_of",
        "history_time_range",
        "history_key_range",
        "compact_history",
        "trim_history_versions",
        "load_changes",
        "keys_over_version_limit",
        "tel_activity_span",
        "history_version_gaps",
        "read_history",
        "history_changes_since",
        "weekly_tel_retention",
        "weekly_tel_features",
    ],
}


def read_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """Full DuckDB SQL of ``query``: its shared prefix followed by its own part."""
    for prefix, names in PREFIXES.items():
        if query in names:
            return read_sql(prefix) + "\n" + read_sql(query)
    raise KeyError(query)


def all_reference_sql() -> dict[str, str]:
    """DuckDB SQL of every query that has one."""
    return {name: reference_sql(name) for names in PREFIXES.values() for name in names}
