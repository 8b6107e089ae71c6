"""Structured Streaming over a log directory that keeps receiving files.

Log files land in ``<root>/<yyyy-MM-dd>/<name>``. The stream source watches
``<root>/*`` with Spark's file source, which picks up every new file once,
oldest modification time first, and skips files named '.*' or '_*'. Each
line carries its file's path and modification time (the arrival step).

Sinks use ``foreachBatch`` and are idempotent per batch id: a restarted query
may run its last batch again, and the sink then recognises it as already
published. Progress lives in the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.sources import storage


def stream_log_lines(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``(src_file, file_mtime, line)`` rows of files arriving under ``root/<day>/``."""
    # By default, files more than a week older than the newest one are never read.
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{root.rstrip('/')}/*").select(
        F.col("_metadata.file_path").alias("src_file"),
        # In UTC: the session's clock would show some hours twice a year.
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), timestamp_ntz'1970-01-01')"
        ).alias("file_mtime"),
        F.col("value").alias("line"),
    )


def _snapshot_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def publish_snapshot(df: DataFrame, out: str, batch_id: int) -> None:
    """Publish the full result after batch ``batch_id`` as a new snapshot under ``out``.

    Written to staging and renamed into place; a snapshot that already exists
    (the batch ran before a restart) is left as it is, but computed again.
    """
    spark = df.sparkSession
    target = f"{out.rstrip('/')}/{_snapshot_name(batch_id)}"
    if storage.exists(spark, target):
        # Spark can't commit a stateful batch that was never computed.
        df.write.format("noop").mode("overwrite").save()
        return
    storage.mkdirs(spark, out)
    staging = storage.staging_path(out, "snapshot")
    df.write.option("compression", storage.PARQUET_CODEC).parquet(staging)
    storage.rename(spark, staging, target)


def latest_snapshot_path(spark: SparkSession, out: str) -> str | None:
    """Path of the newest published snapshot under ``out``, or None."""
    names = sorted(n for n in storage.list_dirs(spark, out) if n.startswith("batch="))
    return f"{out.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest published snapshot under ``out``, or None before the first batch."""
    path = latest_snapshot_path(spark, out)
    return spark.read.parquet(path) if path else None
