"""Loader run inputs: which log directories a recorded input path list reads.

A run's ``input_paths`` is a comma-separated list of directories under the
log root, where '*' matches any run of characters and '?' one character,
both within one path segment. The inputs form a bag: a path listed twice, or
two patterns matching one directory, read that directory twice.

Matching works on the distinct directories of the log, not on lines. A plain
path (no wildcard) matches by an equality join on the directory. A path with
wildcards matches directories of the same depth (an equality join on the
number of path segments, since '*' and '?' never cross a '/') whose path fits
its pattern. The patterns come from the small runs table and are broadcast
after a size check. The resulting (run, directory, multiplicity) table is
joined back to per-directory aggregates of the log on the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelog.functions import parent_dir

RUN_KEY = ["run_id", "attempt"]


def glob_regex(pattern: Column) -> Column:
    """Anchored regular expression of a path glob ('*' and '?' within a segment)."""
    trimmed = F.regexp_replace(pattern, r"/+\z", "")
    escaped = F.regexp_replace(trimmed, r"([\\^$.|+(){}\[\]])", r"\\$1")
    single = F.regexp_replace(escaped, r"\?", "[^/]")
    anywhere = F.regexp_replace(single, r"\*", "[^/]*")
    return F.concat(F.lit(r"\A"), anywhere, F.lit(r"\z"))


def depth(path: Column) -> Column:
    """Number of '/'-separated segments of a path."""
    return F.size(F.split(path, "/"))


def run_patterns(runs: DataFrame) -> DataFrame:
    """One row per listed path of every run attempt.

    Columns: ``run_id``, ``attempt``, ``slot`` (position in the list),
    ``path`` (trailing '/' removed), ``wild`` (has '*' or '?'), ``depth``
    and ``regex``.
    """
    listed = runs.select(
        *RUN_KEY, F.posexplode(F.split("input_paths", ",")).alias("slot", "path")
    ).withColumn("path", F.regexp_replace(F.trim(F.col("path")), r"/+\z", ""))
    return listed.select(
        *RUN_KEY,
        "slot",
        "path",
        F.col("path").rlike(r"[*?]").alias("wild"),
        depth(F.col("path")).alias("depth"),
        glob_regex(F.col("path")).alias("regex"),
    )


def run_directories(runs: DataFrame, directories: DataFrame) -> DataFrame:
    """``(run_id, attempt, dir, n_reads)``: how many listed paths of an attempt match a directory.

    ``directories`` has one row per distinct directory (column ``dir``).
    """
    patterns = run_patterns(runs)
    plain = directories.join(
        patterns.where(~F.col("wild")), F.col("dir") == F.col("path")
    ).select(*RUN_KEY, "slot", "dir")
    dirs = directories.withColumn("dir_depth", depth(F.col("dir")))
    wild = dirs.join(
        patterns.where(F.col("wild")),
        (F.col("dir_depth") == F.col("depth")) & F.regexp_like(F.col("dir"), F.col("regex")),
    ).select(*RUN_KEY, "slot", "dir")
    matched = plain.unionByName(wild)
    return matched.groupBy(*RUN_KEY, "dir").agg(F.count(F.lit(1)).alias("n_reads"))


def per_directory(lines: DataFrame) -> DataFrame:
    """Lines with their directory (``dir``) added."""
    return lines.withColumn("dir", parent_dir(F.col("src_file")))


def run_input_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per run attempt: lines and non-empty lines its input path list reads (as a bag)."""
    dir_counts = per_directory(lines).groupBy("dir").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.length("line") > 0).alias("n_records")
    )
    reads = run_directories(runs, dir_counts.select("dir"))
    weighted = reads.join(dir_counts, "dir").groupBy(*RUN_KEY).agg(
        F.sum(F.col("n_lines") * F.col("n_reads")).alias("n_lines"),
        F.sum(F.col("n_records") * F.col("n_reads")).alias("n_records"),
    )
    return (
        runs.select(*RUN_KEY)
        .distinct()
        .join(weighted, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        )
    )


def run_key_counts(
    runs: DataFrame, keyed: DataFrame, directories: DataFrame | None = None
) -> DataFrame:
    """Per run attempt and key: records read by its input path list (as a bag).

    ``keyed`` has ``(dir, key)`` per record. Records are first counted per
    (directory, key), so the join with the runs multiplies counts, not rows.
    ``directories`` (one row per ``dir``) may be given from the raw lines, so
    listing directories does not parse the records.
    """
    dir_keys = keyed.groupBy("dir", "key").agg(F.count(F.lit(1)).alias("cnt"))
    if directories is None:
        directories = keyed.select("dir").distinct()
    reads = run_directories(runs, directories)
    joined = dir_keys.join(reads, "dir")
    return joined.groupBy(*RUN_KEY, "key").agg(
        F.sum(F.col("cnt") * F.col("n_reads")).alias("cnt")
    )
