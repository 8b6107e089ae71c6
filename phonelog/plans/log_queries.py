"""Queries over the activity log table: reports, record views and analyses.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; none
writes. The jobs in :mod:`phonelog.plans.jobs` run the same plans on log
files and write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.functions import delivery_day
from phonelog.operators import analysis, estimates
from phonelog.operators.history import dedupe_cells, to_cells
from phonelog.operators.records import (
    accepted_records,
    log_records,
    parse_event_times,
    with_record_keys,
    with_verdict,
)
from phonelog.operators.reports import day_counts, rank_counts, tel_counts, top_with_ties
from phonelog.plans.tables import all_log_lines, log_lines, read_table

NEW_YORK = "America/New_York"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_records(log_lines(spark, tables_dir))


def tel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers ranked by record count, with the error bucket."""
    ranked = rank_counts(tel_counts(_records(spark, tables_dir)))
    return ranked.select("position", "key", "cnt")


def day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text days ranked by record count, with the error bucket."""
    ranked = rank_counts(day_counts(_records(spark, tables_dir)))
    return ranked.select("position", "key", "cnt")


def tel_report_multipart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identifier ranking, as written in ordered parts for very many keys.

    The rows equal :func:`tel_report`; :func:`phonelog.plans.jobs.tel_report`
    with ``single_file=False`` writes them as range-partitioned, sorted part
    files whose name order is rank order.
    """
    return tel_report(spark, tables_dir)


def top_tels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most active identifiers, keeping ties with the hundredth."""
    return top_with_ties(tel_counts(_records(spark, tables_dir)), 100).select("key", "cnt", "rank")


def split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record split into fields, with identifier and time text."""
    return _records(spark, tables_dir).select("line", "fields", "n_fields", "tel", "ts_text")


def record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the keys the two count reports give it."""
    return with_record_keys(_records(spark, tables_dir)).select("line", "tel_key", "day_key")


def parse_event_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient record times of records with a time field, epoch milliseconds in UTC."""
    records = _records(spark, tables_dir).where(F.col("n_fields") >= 3)
    return parse_event_times(records).select("line", "ts_text", "ts", "ts_millis")


def parse_event_times_new_york(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient record times with epoch milliseconds read in America/New_York."""
    records = _records(spark, tables_dir).where(F.col("n_fields") >= 3)
    return parse_event_times(records, NEW_YORK).select("line", "ts", "ts_millis")


def loadable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its load verdict (null reason = accepted)."""
    judged = with_verdict(_records(spark, tables_dir))
    return judged.select("line", "tel", "ts", "ts_millis", "reject_reason")


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the history load leaves out, each with its first reason."""
    judged = with_verdict(_records(spark, tables_dir))
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "src_file", "line", "reject_reason"
    )


def to_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history cell per accepted record, before deduplication."""
    return to_cells(accepted_records(log_lines(spark, tables_dir)))


def dedupe_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of one load collapsed per (identifier, second), with collapsed counts."""
    cells = to_cells(accepted_records(log_lines(spark, tables_dir)))
    return dedupe_cells(cells, with_counts=True).select(
        "row_key", "ts", "ts_millis", "value", "n_records"
    )


def records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed records table: keys, parsed time and load verdict per record."""
    return typed_records(log_lines(spark, tables_dir))


def typed_records(lines: DataFrame) -> DataFrame:
    """Parse raw lines once into the typed records layout."""
    judged = with_verdict(with_record_keys(log_records(lines)))
    return judged.select(
        "src_file",
        delivery_day(F.col("src_file")).alias("delivery_day"),
        "line",
        "n_fields",
        "tel",
        "tel_key",
        "day_key",
        "ts",
        "reject_reason",
    )


def tel_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per identifier key and text day key."""
    return analysis.tel_day_counts(_records(spark, tables_dir))


def distinct_tels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text day key: records and distinct identifiers."""
    return analysis.distinct_tels_per_day(_records(spark, tables_dir))


def calendar_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar date of the parsed time: records and distinct identifiers."""
    return analysis.calendar_day_counts(_records(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day of the parsed time: records and distinct identifiers."""
    return analysis.hourly_activity(_records(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, hidden ones included: volumes, errors and load verdicts."""
    return analysis.file_quality_report(all_log_lines(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per delivery day and reason."""
    return analysis.reject_reason_summary(_records(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once within one file, with their copies."""
    return analysis.duplicate_lines(log_lines(spark, tables_dir))


def same_second_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier-seconds where different accepted lines collapse into one cell."""
    return analysis.same_second_collisions(accepted_records(log_lines(spark, tables_dir)))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records dated before their delivery day, by days of lateness."""
    return analysis.late_records(accepted_records(log_lines(spark, tables_dir)))


def tel_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier: records, accepted records and stored cells."""
    return analysis.tel_load_reconciliation(_records(spark, tables_dir))


def tel_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers spelled several ways by case or surrounding spaces."""
    return analysis.tel_spelling_variants(_records(spark, tables_dir))


def log_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row check of a delivery; fails when the report totals disagree."""
    return analysis.log_totals(all_log_lines(spark, tables_dir))


def approx_distinct_tels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct identifiers (within 2%) and the exact record count."""
    return estimates.approx_distinct_tels(_records(spark, tables_dir))


def approx_distinct_tels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct identifiers per text day key (within 5%)."""
    return estimates.approx_distinct_tels_per_day(_records(spark, tables_dir))


def approx_top_tels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 heaviest identifiers with estimated counts, from one sketch pass."""
    return estimates.approx_top_tels(_records(spark, tables_dir))


def approx_tel_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of records per identifier, with the exact maximum."""
    return estimates.approx_tel_count_quantiles(_records(spark, tables_dir))


def new_tels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: records, identifiers, and identifiers seen for the first time."""
    return analysis.new_tels_per_day(_records(spark, tables_dir))


def file_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: hours between the end of its day and its modification time."""
    log = read_table(spark, tables_dir, "activity_log").select("src_file", "file_mtime", "line")
    return analysis.file_arrival_delays(log)


def reject_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five example lines per delivery day and reject reason, with the group's count."""
    return analysis.reject_examples(_records(spark, tables_dir))


def tel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identifier's phases of use, separated by pauses of more than 30 minutes."""
    return analysis.tel_sessions(accepted_records(log_lines(spark, tables_dir)))
