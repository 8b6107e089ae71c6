"""Jobs that take data back out of the stores.

* :func:`erase_inactive_tels` writes the log and the history table anew
  without the identifiers that have not been active for long;
* :func:`undo_load` takes one faulty load out of the history table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.functions import field, is_hidden_file, split_fields
from phonelog.operators import history as h
from phonelog.operators.records import log_records, parse_event_times
from phonelog.sources import history as store
from phonelog.sources import storage


def inactive_tels(lines: DataFrame, cells: DataFrame, cutoff: datetime) -> DataFrame:
    """``tel, last_ts, n_records, n_cells`` of the identifiers whose last time lies before ``cutoff``.

    Times come from the log records and the history cells alike. An
    identifier without any time is not listed.
    """
    count = lambda n: F.lit(n).cast("long")
    records = parse_event_times(log_records(lines)).where("tel <> ''")
    uses = records.select("tel", "ts", count(1).alias("record"), count(0).alias("cell"))
    uses = uses.union(cells.select("row_key", "ts", count(0), count(1)))
    activity = uses.groupBy("tel").agg(F.max("ts").alias("last_ts"), F.sum("record").alias("n_records"), F.sum("cell").alias("n_cells"))
    return activity.where(F.col("last_ts") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))


def erase_inactive_tels(spark: SparkSession, log: DataFrame, table: str, cutoff: datetime, out: str) -> DataFrame:
    """Write both stores without the identifiers inactive since ``cutoff``; returns what was erased.

    ``log`` has ``src_file`` and ``line``, and keeps its other columns. Below
    ``out`` appear, in this order and each with one rename,

    * ``erased``: the list of :func:`inactive_tels`;
    * ``log``: the log without their records, as Parquet;
    * ``history``: a history table without their cells and rejected records.
      It holds no older snapshots, and takes new loads like the old one.

    A stopped run is repeated with the same ``out``: it keeps the list and
    writes what is missing. Load nothing in between. The old stores stay as
    they are; their owner removes them once readers have moved. Hidden files,
    which are still being delivered, are copied whole.
    """
    out = out.rstrip("/")
    storage.mkdirs(spark, out)
    hidden = is_hidden_file(F.col("src_file"))

    def write_once(rows: DataFrame, name: str) -> None:
        if not storage.exists(spark, f"{out}/{name}"):
            staging = storage.staging_path(out, name)
            rows.write.option("compression", storage.PARQUET_CODEC).parquet(staging)
            storage.rename(spark, staging, f"{out}/{name}")

    write_once(inactive_tels(log.where(~hidden), store.read_history(spark, table), cutoff), "erased")
    erased = spark.read.parquet(f"{out}/erased")
    gone = erased.select(F.col("tel").alias("__tel"))
    tel_of = lambda line: field(split_fields(F.col(line)), 1)
    write_once(log.withColumn("__of", F.when(~hidden, tel_of("line"))).join(gone, F.col("__of") == F.col("__tel"), "left_anti").drop("__of"), "log")
    if not storage.exists(spark, f"{out}/history"):
        staging = storage.staging_path(out, "history")
        # Rejected records have no key: their identifier stands in the line.
        tel = F.coalesce("row_key", tel_of("value"))
        store.copy_table(spark, table, staging, lambda rows: rows.withColumn("__of", tel).join(gone, F.col("__of") == F.col("__tel"), "left_anti").drop("__of"))
        storage.rename(spark, staging, f"{out}/history")
    return erased


def undo_load(spark: SparkSession, table: str, load_id: int) -> DataFrame:
    """Take a load out of the history table; returns the cells that now read differently.

    The other loads keep their cells and ids. Readers switch to the table
    without the load with one rename, so a stopped run has changed nothing.
    Undoing a load that the table lacks changes nothing either. Its rejected
    records stay in the quarantine.
    """
    cells = store.read_history(spark, table)
    if load_id in store.load_ids(spark, table):
        store.replace_cells(cells.where(F.col("load_id") != load_id), table)
    # No rewrite changes a file, so these are still the cells from before.
    return h.changes_without(cells, load_id)
