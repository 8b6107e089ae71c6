"""File-system helpers over the Hadoop FileSystem API of the Spark session.

Jobs publish their output by writing into a staging directory and renaming
it into place, so readers see all of an output or none of it. This relies on
a file system with atomic directory rename (HDFS, local disks, ABFS with
hierarchical namespace); on object stores without it, the rename is a copy
and is not atomic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Compression of the Parquet data the jobs keep (history loads, quarantines,
# records tables, published snapshots): zstd stores about 40% less than the
# default snappy for log lines, at a small cost in CPU.
PARQUET_CODEC = "zstd"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; ``dst`` must not exist yet."""
    fs = _fs(spark, src)
    if fs.exists(_path(spark, dst)):
        raise FileExistsError(dst)
    if not fs.rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories directly under ``path``."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (a few bytes) through the file system API."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read a small metadata file written by :func:`write_small_text`, or None."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def staging_path(parent: str, tag: str) -> str:
    """A fresh staging directory name beside ``parent``'s contents.

    The name starts with '_', so Spark's file readers skip it.
    """
    return f"{parent.rstrip('/')}/_staging_{tag}_{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage data write below it. It must be on a
    file system every executor can reach.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return str(spark.sparkContext.getCheckpointDir())
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder; the file system removes it when the session ends."""
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _fs(spark, path).deleteOnExit(_path(spark, path))
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and safe if executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", PARQUET_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
