"""Continuous history load: every micro-batch of arriving log files is one load.

Each batch is judged like a batch load, deduplicated per (identifier,
second) and published atomically as the next load, with its rejects
quarantined. Inside a batch, a cell keeps the line of the latest-arriving
file, ties going to the greatest line, so the table reads as if every file
had been loaded on its own in arrival order. Stored cells keep their file's
time, so this also holds for files of one time that two batches share. The batch id is stored inside
the published load; a batch run again after a restart finds its load and
publishes nothing more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonelog.operators import history as h
from phonelog.plans.jobs import judged_rows, publish_load, table_zone_for_load
from phonelog.sources import history as store
from phonelog.streaming.logs import stream_log_lines


def with_same_step(rows: DataFrame, table: str, first: datetime | None) -> DataFrame:
    """The rows of a batch, with the cells they meet that earlier batches loaded from files of the same time.

    ``first`` is the oldest file time of the batch. Files arrive in order, so
    only a step that two batches share can have cells of that time or later.
    """
    if first is None:
        return rows
    earlier = store.cells_arrived_since(rows.sparkSession, table, first)
    if earlier.isEmpty():
        return rows
    same = earlier.join(rows.where("record is null").select(*h.IDENTITY), h.IDENTITY, "left_semi")
    return rows.unionByName(same, allowMissingColumns=True)


def load_batch(batch: DataFrame, batch_id: int, table: str, zone: str, query_tag: str) -> None:
    """Publish one micro-batch as one load, unless it was published before a restart."""
    spark = batch.sparkSession
    if store.batch_applied(spark, table, query_tag, batch_id):
        return
    # The rows are read for their times, for the ranges of keys and to be stored: read and parse the files once.
    judged = judged_rows(batch, zone).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = judged.agg(F.min("arrived")).first()[0]
        publish_load(with_same_step(judged, table, first), table, source=(query_tag, batch_id))
    finally:
        judged.unpersist()


def start_load_stream(
    spark: SparkSession,
    root: str,
    table: str,
    checkpoint: str,
    zone: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start loading files arriving under ``root`` into the history table ``table``."""
    zone = table_zone_for_load(spark, table, zone)
    query_tag = checkpoint.rstrip("/")
    writer = (
        stream_log_lines(spark, root, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: load_batch(batch, batch_id, table, zone, query_tag))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
