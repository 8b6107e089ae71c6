"""Record-level operators: from raw lines to typed, validated log records.

All operators are ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions, so they compose with :meth:`DataFrame.transform` and stay inside
whole-stage code generation; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonelog.functions import day_key, epoch_millis, field, split_fields, tel_key
from phonelog.functions.times import from_epoch_seconds, lenient_seconds

# Reasons a record is left out of the history load, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
EMPTY_KEY = "empty_key"


def evaluate_once(df: DataFrame) -> DataFrame:
    """Fence computed columns so later filters use them instead of recomputing them.

    Catalyst pushes a filter below the projection that defines its columns
    and inlines their expressions, so a filter on a parsed time would run the
    split and the time pattern again. Passing the rows through a generator
    (``inline`` of a one-element array) keeps the filter above it: every
    expression is evaluated once per row, still inside generated code.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Keep lines of length above 0; whitespace-only lines are records."""
    return lines.where(F.length("line") > 0)


def split_records(records: DataFrame) -> DataFrame:
    """Add ``fields``, ``n_fields``, ``tel`` (field 1) and ``ts_text`` (field 2).

    Fields follow the log's tab rule (trailing empty fields dropped); absent
    fields are null.
    """
    with_fields = evaluate_once(records.withColumn("fields", split_fields(F.col("line"))))
    return (
        with_fields.withColumn("n_fields", F.size("fields"))
        .withColumn("tel", field(F.col("fields"), 1))
        .withColumn("ts_text", field(F.col("fields"), 2))
    )


def with_record_keys(records: DataFrame) -> DataFrame:
    """Add ``tel_key`` and ``day_key`` as the two count reports assign them.

    ``records`` must carry ``fields`` (see :func:`split_records`).
    """
    return records.withColumn("tel_key", tel_key(F.col("fields"))).withColumn(
        "day_key", day_key(F.col("fields"))
    )


def tel_keys(records: DataFrame) -> DataFrame:
    """Records keyed for the per-identifier report: ``key`` is field 1 or the error key."""
    return records.withColumn("key", tel_key(F.col("fields")))


def day_keys(records: DataFrame) -> DataFrame:
    """Records keyed for the per-day report: ``key`` is the text day or the error key."""
    return records.withColumn("key", day_key(F.col("fields")))


def parse_event_times(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``ts`` (lenient wall-clock parse of ``ts_text``) and ``ts_millis`` in ``zone``."""
    seconds = evaluate_once(records.withColumn("__seconds", lenient_seconds(F.col("ts_text"))))
    parsed = seconds.withColumn("ts", from_epoch_seconds(F.col("__seconds")))
    if zone == "UTC":
        millis = F.col("__seconds") * 1000
    else:
        millis = epoch_millis(F.col("ts"), zone)
    return parsed.withColumn("ts_millis", millis).drop("__seconds")


def reject_reason() -> F.Column:
    """First reason the history load rejects a parsed record, null when accepted.

    Needs ``n_fields``, ``tel`` and ``ts``.
    """
    return (
        F.when(F.col("n_fields") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("tel") == F.lit(""), F.lit(EMPTY_KEY))
    )


def with_verdict(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse times and label each record with its ``reject_reason`` (null = accepted)."""
    return parse_event_times(records, zone).withColumn("reject_reason", reject_reason())


def loadable_records(records: DataFrame, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Split split records into ``(accepted, rejected)`` for the history load.

    Accepted records have at least three fields, a parseable time and a
    non-empty identifier; every other record is rejected with its first
    reason. The two parts add up to all records.
    """
    judged = with_verdict(records, zone)
    accepted = judged.where(F.col("reject_reason").isNull())
    rejected = judged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def log_records(lines: DataFrame) -> DataFrame:
    """Non-empty lines split into fields: the common start of every log job."""
    return split_records(drop_empty_lines(lines))


def accepted_records(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Records the history load accepts, with ``tel``, ``ts``, ``ts_millis``."""
    accepted, _ = loadable_records(log_records(lines), zone)
    return accepted
