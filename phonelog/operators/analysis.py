"""Analyses of a delivered log: volumes, data quality, late data and identifiers.

Each function takes ``(src_file, line)`` rows of visible files (or, where
noted, all files) and returns an aggregate. Every aggregate is a hash
aggregate with map-side partial results, so hot identifiers, hot days and
large files are pre-aggregated before the shuffle. Exact distinct counts are
planned by Spark as two aggregation levels, shuffling on (group, value), so
one hot group never holds its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonelog.functions import day_key, delivery_day, is_hidden_file, only_spaces, tel_key
from phonelog.operators.records import (
    BAD_TIMESTAMP,
    EMPTY_KEY,
    TOO_FEW_FIELDS,
    split_records,
    with_verdict,
)
from phonelog.operators.reports import count_by, day_counts, tel_counts


def _ones(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def has_day_text(records: DataFrame) -> DataFrame:
    """Records with at least three fields whose field 2 is not only spaces."""
    return records.where((F.col("n_fields") >= 3) & ~only_spaces(F.col("ts_text")))


def tel_day_counts(records: DataFrame) -> DataFrame:
    """Records per (identifier key, text day key), error buckets included."""
    keyed = records.select(
        tel_key(F.col("fields")).alias("tel_key"), day_key(F.col("fields")).alias("day_key")
    )
    return count_by(keyed, "tel_key", "day_key")


def distinct_tels_per_day(records: DataFrame) -> DataFrame:
    """Per text day key: records and distinct identifiers (exact bytes)."""
    dated = has_day_text(records).select(
        F.substring_index("ts_text", " ", 1).alias("day_key"), "tel"
    )
    return dated.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("tel").alias("n_tels")
    )


def parsed_records(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Records with at least three fields whose time parses (empty identifiers kept)."""
    judged = with_verdict(records, zone)
    return judged.where((F.col("n_fields") >= 3) & F.col("ts").isNotNull())


def calendar_day_counts(records: DataFrame) -> DataFrame:
    """Per calendar date of the parsed time: records and distinct identifiers."""
    return (
        parsed_records(records)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.count_distinct("tel").alias("n_tels"))
    )


def hourly_activity(records: DataFrame) -> DataFrame:
    """Per hour of day of the parsed time: records and distinct identifiers."""
    return (
        parsed_records(records)
        .groupBy(F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.count_distinct("tel").alias("n_tels"))
    )


def file_quality_report(all_lines: DataFrame) -> DataFrame:
    """Per delivered file, hidden ones included: volumes, malformed records, load verdicts."""
    judged = with_verdict(split_records(all_lines))
    is_record = F.length("line") > 0
    reason = F.col("reject_reason")
    return judged.groupBy("src_file").agg(
        F.first(is_hidden_file(F.col("src_file"))).alias("skipped"),
        F.count(F.lit(1)).alias("n_lines"),
        _ones(~is_record).alias("n_empty"),
        _ones(is_record & (F.col("n_fields") < 2)).alias("n_tel_errors"),
        _ones(is_record & ((F.col("n_fields") < 3) | only_spaces(F.col("ts_text")))).alias(
            "n_day_errors"
        ),
        _ones(is_record & (reason == TOO_FEW_FIELDS)).alias("n_too_few_fields"),
        _ones(is_record & (reason == BAD_TIMESTAMP)).alias("n_bad_timestamp"),
        _ones(is_record & (reason == EMPTY_KEY)).alias("n_empty_key"),
        _ones(is_record & reason.isNull()).alias("n_accepted"),
    )


def reject_reason_summary(records: DataFrame) -> DataFrame:
    """Rejected records per (delivery day, reason)."""
    rejected = with_verdict(records).where(F.col("reject_reason").isNotNull())
    return count_by(
        rejected.select(delivery_day(F.col("src_file")).alias("delivery_day"), "reject_reason"),
        "delivery_day",
        "reject_reason",
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines occurring more than once in the same file, with their copies."""
    counted = lines.where(F.length("line") > 0).groupBy("src_file", "line").agg(
        F.count(F.lit(1)).alias("n_copies")
    )
    return counted.where(F.col("n_copies") >= 2)


def same_second_collisions(accepted: DataFrame) -> DataFrame:
    """Identifier-seconds where several different accepted lines collapse into one cell."""
    per_line = accepted.groupBy("tel", "ts", "line").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_line.groupBy("tel", "ts").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct_lines"),
        F.max("line").alias("kept_value"),
    )
    return grouped.where(F.col("n_distinct_lines") >= 2)


def late_records(accepted: DataFrame) -> DataFrame:
    """Accepted records dated before their delivery day, by days of lateness."""
    lateness = F.date_diff(F.col("delivery_day"), F.to_date("ts")).cast("int")
    dated = accepted.select(
        delivery_day(F.col("src_file")).alias("delivery_day"), F.col("ts")
    ).select("delivery_day", lateness.alias("lateness_days"))
    return count_by(dated.where(F.col("lateness_days") >= 1), "delivery_day", "lateness_days")


def tel_load_reconciliation(records: DataFrame) -> DataFrame:
    """Per identifier: records seen by the report, records accepted, cells stored.

    Two aggregation levels: first per (tel, second) so that the distinct
    seconds of a hot identifier are counted without collecting them, then per
    identifier.
    """
    judged = with_verdict(records.where(F.col("n_fields") >= 2))
    accepted = F.col("reject_reason").isNull()
    per_second = judged.groupBy("tel", F.when(accepted, F.col("ts")).alias("cell_ts")).agg(
        F.count(F.lit(1)).alias("n_records"), _ones(accepted).alias("n_accepted")
    )
    return per_second.groupBy("tel").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_accepted").alias("n_accepted"),
        F.count("cell_ts").alias("n_cells"),
    )


def normalized_tel(tel: Column) -> Column:
    """Identifier with surrounding U+0020 spaces removed and ASCII a-z upper-cased."""
    trimmed = F.regexp_replace(tel, r"\A +| +\z", "")
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def tel_spelling_variants(records: DataFrame) -> DataFrame:
    """Identifiers written in several spellings that differ by case or surrounding spaces.

    The most used spelling of each group wins, ties going to the smallest
    spelling by bytes (``min_by`` over ``(-records, spelling)``).
    """
    spelled = records.where(F.col("n_fields") >= 2).select(
        normalized_tel(F.col("tel")).alias("norm"), "tel"
    ).where(F.col("norm") != "")
    per_spelling = spelled.groupBy("norm", "tel").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").alias("n_records"),
        F.min_by(F.col("tel"), F.struct((-F.col("n")).alias("neg_n"), F.col("tel"))).alias(
            "top_spelling"
        ),
    )
    return grouped.where(F.col("n_spellings") >= 2)


def log_totals(
    all_lines: DataFrame, tel_report: DataFrame | None = None, day_report: DataFrame | None = None
) -> DataFrame:
    """One-row validation of a delivery: lines, records, report totals, load verdicts.

    ``all_lines`` holds the lines of every delivered file, hidden ones
    included. The counts of both reports are added up and compared with the
    number of records; a mismatch fails the job. ``tel_report`` and
    ``day_report`` (``key, cnt``) may be given as written; by default they
    are counted from the same lines.
    """
    visible = ~is_hidden_file(F.col("src_file"))
    judged = with_verdict(split_records(all_lines))
    is_record = visible & (F.length("line") > 0)
    accepted = is_record & F.col("reject_reason").isNull()
    totals = judged.agg(
        _ones(visible).alias("n_lines"),
        _ones(~visible).alias("n_skipped"),
        _ones(visible & (F.length("line") == 0)).alias("n_empty"),
        _ones(is_record).alias("n_records"),
        _ones(is_record & (F.col("n_fields") < 2)).alias("tel_errors"),
        _ones(is_record & ((F.col("n_fields") < 3) | only_spaces(F.col("ts_text")))).alias(
            "day_errors"
        ),
        _ones(accepted).alias("n_accepted"),
        F.count_distinct(F.when(accepted, F.struct("tel", "ts"))).alias("n_cells"),
    )
    records = split_records(all_lines.where(visible & (F.length("line") > 0)))
    reports = {
        "tel_total": tel_counts(records) if tel_report is None else tel_report,
        "day_total": day_counts(records) if day_report is None else day_report,
    }
    for name, report in reports.items():
        # One row on either side.
        totals = totals.crossJoin(report.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias(name)))
    mismatch = (F.col("tel_total") != F.col("n_records")) | (F.col("day_total") != F.col("n_records"))
    checked = F.when(
        mismatch, F.raise_error(F.lit("report totals differ from the number of records"))
    ).otherwise(F.col("n_records"))
    return totals.select(
        "n_lines",
        "n_skipped",
        "n_empty",
        checked.cast("bigint").alias("n_records"),
        "tel_errors",
        "day_errors",
        "n_accepted",
        (F.col("n_records") - F.col("n_accepted")).alias("n_rejected"),
        "n_cells",
    )


def check_report_totals(report: DataFrame, n_records: int) -> None:
    """Fail when the counts of a written report (``key``, ``cnt``) do not add up to ``n_records``."""
    total = report.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    if total != n_records:
        raise ValueError(f"report total {total} differs from {n_records} records")


def new_tels_per_day(records: DataFrame) -> DataFrame:
    """Per delivery day: records, distinct identifiers, and identifiers seen for the first time.

    Records with at least two fields count; an identifier is new on the
    earliest delivery day holding one of its records. Records are first
    counted per (identifier, day), so a hot identifier is combined map-side;
    the two per-day results are joined on the day, one row per day each.
    """
    per_tel_day = (
        records.where(F.col("n_fields") >= 2)
        .select("tel", delivery_day(F.col("src_file")).alias("delivery_day"))
        .groupBy("tel", "delivery_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_tel_day.groupBy("delivery_day").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_tels")
    )
    first_days = per_tel_day.groupBy("tel").agg(F.min("delivery_day").alias("delivery_day"))
    new = first_days.groupBy("delivery_day").agg(F.count(F.lit(1)).alias("n_new_tels"))
    return (
        per_day.join(new, "delivery_day", "left")
        .select(
            "delivery_day",
            "n_records",
            "n_tels",
            F.coalesce("n_new_tels", F.lit(0)).cast("bigint").alias("n_new_tels"),
        )
    )


def file_arrival_delays(log: DataFrame) -> DataFrame:
    """Per visible delivered file: its day, modification time, lines, and hours past its day's end.

    ``log`` has ``src_file``, ``file_mtime`` and ``line``. A positive delay
    means the file was written after the end of the day it belongs to.
    """
    per_file = log.where(~is_hidden_file(F.col("src_file"))).groupBy("src_file").agg(
        F.max("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("n_lines")
    )
    day = delivery_day(F.col("src_file"))
    day_end = F.to_timestamp_ntz(F.date_add(day, 1))
    delay = F.timestamp_diff("SECOND", day_end, F.col("file_mtime")) / 3600.0
    return per_file.select("src_file", day.alias("delivery_day"), "file_mtime", "n_lines", delay.alias("delay_hours"))


def reject_examples(records: DataFrame, per_group: int = 5) -> DataFrame:
    """Up to ``per_group`` example lines per (delivery day, reject reason), for triage.

    Examples are the smallest lines by bytes (then file), so the choice is
    deterministic; ``n_rejected`` is the group's full count. The per-group
    limit is a window that Spark pre-limits before the shuffle, so a large
    group never reaches one task whole.
    """
    rejected = with_verdict(records).where(F.col("reject_reason").isNotNull()).select(
        delivery_day(F.col("src_file")).alias("delivery_day"), "reject_reason", "src_file", "line"
    )
    group = ["delivery_day", "reject_reason"]
    first = Window.partitionBy(*group).orderBy("line", "src_file")
    examples = rejected.withColumn("example", F.row_number().over(first)).where(
        F.col("example") <= per_group
    )
    sizes = count_by(rejected.select(*group), *group).withColumnRenamed("cnt", "n_rejected")
    return examples.join(sizes, group).select(
        *group, F.col("example").cast("int").alias("example"), "src_file", "line", "n_rejected"
    )


def tel_sessions(accepted: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions of each identifier: records with no more than ``pause_minutes`` between one and the next.

    Records in the same time slot of that length always share a session. So
    they are added up per slot first, and only slots are put in order: an
    identifier with very many records has 48 slots a day at most.
    """
    pause = pause_minutes * 60
    at = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    slots = accepted.groupBy("tel", F.floor(at / pause).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("tel").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = F.coalesce(F.timestamp_diff("SECOND", before, F.col("first")) > pause, F.lit(False))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("tel", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_records")
    ).drop("session")
