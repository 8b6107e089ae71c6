"""Queries over the recorded loader runs and the log directories they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.functions import tel_key
from phonelog.operators.records import log_records
from phonelog.operators.reports import rank_counts
from phonelog.operators.runs import per_directory, run_input_lines as count_run_lines, run_key_counts
from phonelog.plans.tables import load_runs, log_lines


def run_input_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loader attempt: lines and records its input path list reads."""
    return count_run_lines(load_runs(spark, tables_dir), log_lines(spark, tables_dir))


def run_tel_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-identifier report of every loader attempt's input, ranked within the attempt."""
    lines = per_directory(log_lines(spark, tables_dir))
    keyed = log_records(lines).select("dir", tel_key(F.col("fields")).alias("key"))
    directories = lines.select("dir").distinct()
    counts = run_key_counts(load_runs(spark, tables_dir), keyed, directories)
    ranked = rank_counts(counts, within=("run_id", "attempt"))
    return ranked.select("run_id", "attempt", "position", "key", "cnt")
