"""Queries over the stored history cells: scans, version views and audits.

Every function takes ``(spark, tables_dir)`` and reads the ``history_cells``
table; none writes. The table jobs in :mod:`phonelog.plans.jobs` run the same
operators on a live history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phonelog.operators import history as h
from phonelog.operators.records import accepted_records
from phonelog.plans.tables import history_cells, log_lines

# Point in time of the as-of view, and the time and key ranges of the range scans.
AS_OF = "2025-04-01 00:00:00"
TIME_RANGE = ("2025-03-15 00:00:00", "2025-03-22 00:00:00")
KEY_RANGE = ("4", "8")
# A read of an earlier state, and the load that changes are listed from.
EARLIER_READ = {"load_id": 6, "rows": ("2", "E"), "times": ("2025-03-05 00:00:00", "2025-04-15 00:00:00")}
COPIED_LOAD = 4


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell identity once, later loads replacing earlier cells."""
    return h.resolve_cells(history_cells(spark, tables_dir)).select(*h.CELL_COLUMNS, "load_id")


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 versions of every key, numbered newest first."""
    return h.latest_versions(history_cells(spark, tables_dir)).select(
        *h.IDENTITY, "version", "value"
    )


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolved cell with its place in scan order."""
    ordered = h.order_history(h.resolve_cells(history_cells(spark, tables_dir)))
    return ordered.select("position", *h.IDENTITY, "value")


def render_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolved cell with its printable header."""
    rendered = h.render_history(h.resolve_cells(history_cells(spark, tables_dir)))
    return rendered.select(*h.IDENTITY, "header", "value")


def dump_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 versions of every key, rendered, in scan order."""
    dumped = h.dump_history(history_cells(spark, tables_dir))
    return dumped.select("position", *h.IDENTITY, "version", "header", "value")


def history_text_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump as text lines: header, then stored line, per cell."""
    return h.text_dump(h.dump_history(history_cells(spark, tables_dir)))


def latest_version_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every key and its version count."""
    return h.latest_version_per_key(history_cells(spark, tables_dir))


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every key recorded before the as-of time."""
    return h.history_as_of(history_cells(spark, tables_dir), AS_OF)


def history_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions recorded inside the time range, newest 100 per key."""
    ranged = h.history_time_range(history_cells(spark, tables_dir), *TIME_RANGE)
    return ranged.select(*h.IDENTITY, "version", "value")


def history_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inside the row-key range, newest 100 versions, in scan order."""
    ranged = h.history_key_range(history_cells(spark, tables_dir), *KEY_RANGE)
    return ranged.select("position", *h.IDENTITY, "version", "value")


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells a compaction keeps: every resolved cell once."""
    return h.compact_cells(history_cells(spark, tables_dir))


def trim_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells a retention of 100 versions per key keeps."""
    return h.trim_versions(history_cells(spark, tables_dir))


def load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored load: new cells, plain reloads and corrections."""
    return h.load_changes(history_cells(spark, tables_dir))


def keys_over_version_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with more than 100 versions, and what a default read hides."""
    return h.keys_over_version_limit(history_cells(spark, tables_dir))


def tel_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier: first and last version, versions and active days."""
    return h.activity_span(history_cells(spark, tables_dir))


def history_version_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier: versions and the widest gap between consecutive ones."""
    return h.version_gaps(history_cells(spark, tables_dir))


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions inside a key range and a time range, as the table stood after an earlier load."""
    found = h.select_versions(history_cells(spark, tables_dir), **EARLIER_READ)
    return found.select(*h.KEY, "version", "ts", "value")


def history_changes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells added or corrected since an earlier load, to bring a copy up to date."""
    return h.changes_since(history_cells(spark, tables_dir), COPIED_LOAD)


def weekly_tel_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers by the week they first appear in, and how many stay active."""
    return h.weekly_retention(history_cells(spark, tables_dir))


def records_with_last_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log records beside their identifier's last stored version."""
    return h.with_last_version(accepted_records(log_lines(spark, tables_dir)), history_cells(spark, tables_dir))


def weekly_tel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier and Monday, its recent activity as known then, for scoring models."""
    return h.weekly_features(history_cells(spark, tables_dir))
