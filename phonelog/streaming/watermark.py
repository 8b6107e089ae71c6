"""Per-date record counts with a watermark, dropping records that arrive too late.

Files arrive in steps: all files with one modification time form one step.
The watermark at a step is the greatest record time of all earlier steps
minus the delay (48 hours); there is none at the first step. A record is
dropped when the end of its date (the next midnight) is at or before the
watermark of its step, and a date is final once the watermark passes its
end.

The same per-step rule serves a whole table at once (:func:`watermarked_day_counts`)
and a stream, where every micro-batch continues from the state of the last
one (:func:`start_watermarked_stream`). The watermark of each step comes
from a running maximum over the steps' greatest record times (one row per
step), which is sent to the records; the per-date state is one row per date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonelog.operators.analysis import parsed_records
from phonelog.operators.records import log_records
from phonelog.sources import storage
from phonelog.streaming.logs import latest_snapshot_path, stream_log_lines

# How far the watermark trails the newest record time seen.
WATERMARK_DELAY_HOURS = 48


def _wall_clock(value: datetime) -> F.Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def step_maxima(timed: DataFrame) -> DataFrame:
    """``(file_mtime, step_max)``: the greatest record time of every arrival step."""
    return timed.groupBy("file_mtime").agg(F.max("ts").alias("step_max"))


def step_watermarks(steps: DataFrame) -> DataFrame:
    """``(file_mtime, watermark)`` of every step, from the steps' greatest record times.

    The watermark of a step is the greatest record time of all strictly
    earlier steps minus the delay. The running maximum is taken in two
    levels, so no single task sees all steps: a prefix over arrival days (one
    row per day, broadcast after a size check) and a window over the steps of
    each day.
    """
    steps = steps.withColumn("arrival_day", F.to_date("file_mtime"))
    days = steps.groupBy("arrival_day").agg(F.max("step_max").alias("day_max"))
    before_day = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = days.select("arrival_day", F.max("day_max").over(before_day).alias("before_day"))
    earlier_today = (
        Window.partitionBy("arrival_day")
        .orderBy("file_mtime")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = steps.withColumn("earlier_today", F.max("step_max").over(earlier_today))
    seen = F.greatest(F.col("before_day"), F.col("earlier_today"))
    return within.join(day_prefix, "arrival_day").select(
        "file_mtime", (seen - F.expr(f"INTERVAL {WATERMARK_DELAY_HOURS} HOURS")).alias("watermark")
    )


def classify_timed(timed: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """``(day, dropped)`` of parsed ``(file_mtime, ts)`` records under the step watermarks.

    ``steps`` holds the greatest record time of every step seen so far
    (default: the steps of ``timed`` alone).
    """
    marks = step_watermarks(steps if steps is not None else step_maxima(timed))
    day_end = F.to_timestamp_ntz(F.date_add(F.to_date("ts"), 1))
    # There are fewer steps than files. Left to choose, Spark may send round the records instead.
    return timed.join(F.broadcast(marks), "file_mtime").select(
        F.to_date("ts").alias("day"),
        F.coalesce(day_end <= F.col("watermark"), F.lit(False)).alias("dropped"),
    )


def classify_late(lines: DataFrame) -> DataFrame:
    """Parsed records of ``(src_file, file_mtime, line)`` rows with ``day`` and ``dropped``."""
    return classify_timed(parsed_records(log_records(lines)).select("file_mtime", "ts"))


def day_totals(classified: DataFrame) -> DataFrame:
    """``(day, cnt, n_dropped)`` of classified records."""
    return classified.groupBy("day").agg(
        F.count_if(~F.col("dropped")).cast("bigint").alias("cnt"),
        F.count_if(F.col("dropped")).cast("bigint").alias("n_dropped"),
    )


def watermarked_day_counts(lines: DataFrame) -> DataFrame:
    """Kept and dropped records per calendar date over a whole table of arrivals."""
    return day_totals(classify_late(lines))


def _merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's totals to the state; what comes for a final date counts as dropped."""
    if previous is None:
        return batch
    closed = previous.where("final").select("day", F.lit(True).alias("closed"))
    late = F.when(F.col("closed"), F.col("cnt")).otherwise(0)
    batch = batch.join(closed, "day", "left").select(
        "day", (F.col("cnt") - late).alias("cnt"), (F.col("n_dropped") + late).alias("n_dropped")
    )
    both = previous.select("day", "cnt", "n_dropped").unionByName(batch)
    return both.groupBy("day").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.sum("n_dropped").cast("bigint").alias("n_dropped")
    )


def update_state(batch: DataFrame, batch_id: int, out: str) -> None:
    """Fold one micro-batch into the per-date state published under ``out``.

    The state is the per-date counts (kept, dropped, and whether the date is
    final) plus the greatest record time of every arrival step seen so far,
    one row per step, kept in the snapshot's ``_steps`` folder. Steps are
    kept rather than one running maximum, so files of one step that land in
    two batches still share one watermark. A date is final once the steps
    before the last one close it, and its count then never changes: a file
    older than those already seen can only add to what is dropped. A batch
    whose snapshot exists is skipped.
    """
    spark = batch.sparkSession
    target = f"{out.rstrip('/')}/batch={batch_id:012d}"
    if storage.exists(spark, target):
        return
    previous_path = latest_snapshot_path(spark, out)
    previous = spark.read.parquet(previous_path) if previous_path else None
    # The batch is read for its steps and its records: parse it once.
    timed = parsed_records(log_records(batch)).select("file_mtime", "ts").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        steps = step_maxima(timed)
        if previous_path and storage.exists(spark, f"{previous_path}/_steps"):
            earlier = spark.read.parquet(f"{previous_path}/_steps")
            steps = step_maxima(
                earlier.unionByName(steps).select("file_mtime", F.col("step_max").alias("ts"))
            )
        steps = steps.persist(StorageLevel.MEMORY_AND_DISK)
        # More files of the last step may come in the next batch, under the watermark of the steps before.
        last_step = steps.agg(F.max("file_mtime").alias("last_step"))
        newest = steps.join(F.broadcast(last_step), F.col("file_mtime") < F.col("last_step")).agg(F.max("step_max")).first()[0]
        state = _merge(previous, day_totals(classify_timed(timed, steps)))
        _publish_state(state, steps, newest, out, target)
        steps.unpersist()
    finally:
        timed.unpersist()


def _publish_state(
    state: DataFrame, steps: DataFrame, newest: datetime | None, out: str, target: str
) -> None:
    spark = state.sparkSession
    if newest is not None:
        closed = _wall_clock(newest) - F.expr(f"INTERVAL {WATERMARK_DELAY_HOURS} HOURS")
        state = state.withColumn("final", F.to_timestamp_ntz(F.date_add("day", 1)) <= closed)
    else:
        state = state.withColumn("final", F.lit(False))
    storage.mkdirs(spark, out)
    staging = storage.staging_path(out, "state")
    state.write.option("compression", storage.PARQUET_CODEC).parquet(staging)
    steps.write.option("compression", storage.PARQUET_CODEC).parquet(f"{staging}/_steps")
    storage.rename(spark, staging, target)


def start_watermarked_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start counting records per date of files arriving under ``root``, with the watermark."""
    writer = (
        stream_log_lines(spark, root, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: update_state(batch, batch_id, out))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
