"""Blocks of integer vectors, for searches that read some blocks and skip others.

A search first asks which blocks a vector must read, by bounds on the scores
in a block, and then visits them. Both steps stream rows past a block that is
held in memory, so a task holds one block and one batch whatever the tables'
sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelog.llm.common import stored

# Vectors of a block: 2 to the power of this.
BLOCK_BITS = 11
# Rows that are compared with a set of block bounds in one group, and blocks in such a set.
GROUP = 1024


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id, label, vector`` with every component x of ``embedding`` as floor(scale * x).

    Left out are rows without an id, and vectors that are null, empty, hold a
    null or a number that isn't finite, or have another length than most. Of
    rows with equal ids, the greatest vector counts. Without a column
    ``label``, it is null.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label").cast("long") if "label" in vectors.columns else F.lit(None).cast("long")
    rows = vectors.where(finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(whole.alias("vector"), label.alias("label")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.label", "row.vector"), "integer-vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``block``: neighbours in the given order share one. Written as Parquet in that order."""
    laid = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(laid.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "vector-blocks")


def zone_maps(blocks: DataFrame, column: str, *more: Column) -> DataFrame:
    """``block, least, most``: the least and greatest value at each place of an array column, and further aggregates."""
    first = blocks.select(F.size(column).alias("n")).first()
    places = [F.col(column)[at] for at in range(first.n if first else 1)]
    return stored(blocks.groupBy("block").agg(F.array(*map(F.min, places)).alias("least"), F.array(*map(F.max, places)).alias("most"), *more), "zone-maps")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The arrays of a column as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, as exact integers."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if size < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def visit(members: DataFrame, visitors: DataFrame, group: str, look: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Stream the visitors of each group past its members.

    ``look`` gets a group's members once and returns what handles a batch of
    visitors. Members must be few enough for memory, visitors need not be.
    """
    both = members.withColumn("_visits", F.lit(False)).unionByName(visitors.withColumn("_visits", F.lit(True)), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own, answer = None, [], None
        for batch in batches:
            groups, visits = (batch.column(name).to_numpy(zero_copy_only=False) for name in (group, "_visits"))
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (visits[1:] != visits[:-1])) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(groups)]):
                part = batch.slice(start, end - start)
                if groups[start] != now:
                    now, own, answer = groups[start], [], None
                if not visits[start]:
                    own.append(part)
                elif own:
                    answer = answer or look(pa.Table.from_batches(own))
                    yield answer(part)

    # A given number of tasks is kept: few bytes can be much work here.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(tasks, group).sortWithinPartitions(group, "_visits").mapInArrow(walk, schema)


def blocks_to_read(zones: DataFrame, visitors: DataFrame, reaches: Callable[[pa.Table], Callable[[pa.RecordBatch], np.ndarray]]) -> DataFrame:
    """``visitors`` once for every block whose bounds they reach, with its number as ``block``.

    ``reaches`` gives a matrix of truth values, one row per visitor and one
    column per zone. Visitors and zones meet in groups of about ``GROUP`` of
    each. ``visitors`` must be stored.
    """
    sets, parts = (-(-table.count() // GROUP) or 1 for table in (zones, visitors))
    pair = lambda zone_set, part: (zone_set * parts + part).alias("group")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    some = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    members = zones.withColumn("_part", every(parts)).select(zones["*"], pair(some("block", sets), F.col("_part")))
    guests = visitors.withColumn("_set", every(sets)).select(visitors["*"], pair(F.col("_set"), some("id", parts)))

    def look(zones: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        numbers, check = zones["zone"].to_numpy(), reaches(zones)

        def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
            visitor, zone = np.nonzero(check(batch))
            return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(visitor)), pa.array(numbers[zone])], ["of", "block"])

        return choose

    chosen = visit(members.withColumnRenamed("block", "zone"), guests, "group", look, "of long, block long")
    return visitors.drop("block").join(chosen, F.col("id") == F.col("of")).drop("of")
