"""Locations of the stored tables inside a tables folder.

A tables folder holds one Parquet table per name:

* ``activity_log``: one row per text line of a delivered log file
  (``src_file``, ``file_mtime``, ``line``);
* ``history_cells``: the versioned history table as earlier loads left it;
* ``count_reports``: lines of count reports written by earlier runs
  (``report``, ``line``);
* ``load_runs``: loader runs into the history table, in submission order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phonelog.sources.lines import read_log_table, spread


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible ``(src_file, line)`` rows of the activity log."""
    return read_log_table(spark, table_path(tables_dir, "activity_log"))


def all_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``(src_file, line)`` row of the activity log, hidden files included."""
    return spread(read_table(spark, tables_dir, "activity_log").select("src_file", "line"))


def history_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_cells")


def count_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_reports").select("report", "line")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")
