"""Raw log sources: text files on a file system, or a table of their lines.

Every log job starts from a DataFrame of ``(src_file, line)`` rows, one per
text line of a delivered log file, with the line break removed and nothing
trimmed. Two sources produce it:

* :func:`scan_lines` reads the delivered files themselves. Lines end at LF,
  CRLF or CR, ``.gz`` files are decompressed, and files whose name starts
  with '.' (in progress) or '_' (being copied) are skipped by the directory
  listing, as in every Hadoop-style reader.
* :func:`table_lines` reads a table that already holds the lines of those
  files together with their path (``src_file``), and applies the same
  hidden-file rule to the path.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.functions import is_hidden_file


def input_paths(paths: str | Iterable[str]) -> list[str]:
    """Normalise input paths: one comma-separated string, or a list of paths.

    Order and repeats are kept: the inputs form a bag, so a path given twice
    is read twice.
    """
    if isinstance(paths, str):
        items = paths.split(",")
    else:
        items = [p for item in paths for p in item.split(",")]
    items = [p.strip() for p in items if p.strip()]
    if not items:
        raise ValueError("no input paths given")
    return items


def scan_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read log files (files, directories or globs) into ``(src_file, line)`` rows.

    All paths are read by one text scan. The scan lists every given path on
    its own, so a path given twice, or two globs matching one directory,
    contribute its lines twice.
    """
    scan = spark.read.text(input_paths(paths)).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line")
    )
    return spread(scan)


def spread(lines: DataFrame) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    Parsing is CPU work, and a scan of unsplittable files (gzip) or of a
    table stored in a few row groups yields only a few partitions. When the
    scan has at most a quarter as many partitions as the cluster has cores,
    it is redistributed round-robin over all cores: the shuffle is small and
    parsing gets at least four times the parallelism. A larger scan is
    returned unchanged, so no shuffle of raw lines is added at scale.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() * 4 <= cores:
        return lines.repartition(cores)
    return lines


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """Treat several line inputs as one bag (``UNION ALL``, repeats kept)."""
    if not inputs:
        raise ValueError("no inputs to combine")
    return reduce(lambda a, b: a.unionByName(b), inputs)


def table_lines(log: DataFrame) -> DataFrame:
    """Lines of a log table that a directory reader would see.

    ``log`` has at least ``src_file`` and ``line``; rows of files whose base
    name starts with '.' or '_' are left out.
    """
    return log.where(~is_hidden_file(F.col("src_file")))


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The visible ``(src_file, line)`` rows of a Parquet log table."""
    return spread(table_lines(spark.read.parquet(path).select("src_file", "line")))
