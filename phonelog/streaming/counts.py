"""Streaming count reports that stay current while log files arrive.

The running counts are a streaming aggregation: state lives in the query's
state store (choose the RocksDB provider for very many keys), and partial
counts are combined before the shuffle. The query runs in update mode:
after every micro-batch only the keys whose counts changed are published,
as one folder per batch, so a batch costs what it touched, not the size of
the whole report. Readers take, per key, the count of the latest batch
(:func:`current_counts`); they always see the counts of a whole number of
arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonelog.functions import day_key, tel_key
from phonelog.operators.records import log_records
from phonelog.streaming.logs import publish_snapshot, stream_log_lines
from phonelog.sources import storage

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 8


def streaming_counts(lines: DataFrame, kind: str) -> DataFrame:
    """Streaming ``(key, cnt)`` of the per-identifier (``tel``) or per-day (``day``) report."""
    key = {"tel": tel_key, "day": day_key}[kind]
    records = log_records(lines)
    return records.groupBy(key(F.col("fields")).alias("key")).agg(F.count(F.lit(1)).alias("cnt"))


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core, and no more than Spark's shuffle partitions.

    Every batch writes files for each state partition, also for those without
    a changed key, so more of them only take time. As the number stays for
    good, it is not taken from a cluster that has hardly any executors yet.
    """
    cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    return min(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def start_count_stream(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    kind: str = "tel",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping a count report of files under ``root`` current at ``out``.

    ``checkpoint`` holds the query's progress and state; restarting with the
    same checkpoint resumes without losing or double counting a record. The
    first start splits the state into ``state_partitions`` for good (default:
    see :func:`default_state_partitions`).
    """
    counts = streaming_counts(stream_log_lines(spark, root, max_files_per_trigger), kind)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: publish_changes(batch, out, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query takes the session's settings over when it starts; this one gives the number of state partitions.
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions or default_state_partitions(spark))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions)


def publish_changes(changed: DataFrame, out: str, batch_id: int) -> None:
    """Publish the counts a micro-batch changed, tagged with the batch id."""
    publish_snapshot(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out, batch_id)


def _numbered(spark: SparkSession, out: str, prefix: str) -> list[int]:
    return sorted(
        int(name.split("=", 1)[1])
        for name in storage.list_dirs(spark, out)
        if name.startswith(prefix + "=")
    )


def current_counts(spark: SparkSession, out: str) -> DataFrame | None:
    """The current ``(key, cnt)`` table: per key, the count of its latest published batch.

    Starts from the newest base written by :func:`compact_counts`, if any, and
    reads only the batches after it (partition pruning on the batch number).
    """
    batches = _numbered(spark, out, "batch")
    bases = _numbered(spark, out, "base")
    parts = []
    after = -1
    if bases:
        after = bases[-1]
        base = spark.read.parquet(f"{out.rstrip('/')}/base={after:012d}")
        parts.append(base.select("key", "cnt", F.lit(after).cast("bigint").alias("batch_id")))
    if any(b > after for b in batches):
        changes = spark.read.option("basePath", out).parquet(f"{out.rstrip('/')}/batch=*")
        parts.append(changes.where(F.col("batch") > after).select("key", "cnt", "batch_id"))
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return merged.groupBy("key").agg(F.max_by("cnt", "batch_id").alias("cnt"))


def compact_counts(spark: SparkSession, out: str) -> int | None:
    """Fold every published batch into one base folder, so reads start from it.

    The base is written to staging and renamed to ``base=<last batch id>``;
    batches up to that id are no longer read. Returns the base's batch id.
    """
    batches = _numbered(spark, out, "batch")
    if not batches:
        return None
    last = batches[-1]
    target = f"{out.rstrip('/')}/base={last:012d}"
    if storage.exists(spark, target):
        return last
    current = current_counts(spark, out)
    staging = storage.staging_path(out, "base")
    current.write.option("compression", storage.PARQUET_CODEC).parquet(staging)
    storage.rename(spark, staging, target)
    return last
