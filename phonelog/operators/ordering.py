"""Distributed row numbering in a total order.

``row_number()`` over a window without ``PARTITION BY`` moves every row into
one task. :func:`with_position` cuts the order into ranges instead, numbers
the rows inside each range, and adds the number of rows in the ranges before.

The bounds of the ranges come from a sample of the rows: those with the
smallest hashes of their keys. That depends on the rows alone, so every task,
and every repetition after a lost executor, sees the same ranges, and nothing
has to be written down to fix them. Positions don't depend on the bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled rows for each range: with 32, most ranges differ from the mean size by less than a fifth.
SAMPLED = 32


def downwards(time: Column) -> Column:
    """A key that puts later times first."""
    return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _bounds_up_to(key: Column, bounds: Column, most: int) -> Column:
    """How many of the ascending ``bounds`` a key reaches, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length()))])
    step = lambda at, size: F.when(F.get(bounds, at + size - 1) <= key, at + size).otherwise(at)
    return F.coalesce(F.aggregate(steps, F.lit(0), step), F.lit(0))


def with_position(
    df: DataFrame,
    keys: Sequence[Column],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based BIGINT ``name`` column numbering rows by ascending ``keys``.

    The keys must tell all rows apart, so that positions are deterministic.
    With ``within``, numbering restarts at 1 in every group of those columns.
    There are as many ranges as shuffle partitions.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("__key", F.struct(*within, *keys))
    sample = keyed.select("__key").orderBy(F.xxhash64("__key"), "__key").limit(SAMPLED * ranges)
    bounds = sample.agg(F.sort_array(F.collect_list("__key")).alias("__bounds")).select(
        F.filter("__bounds", lambda key, at: at % SAMPLED == SAMPLED - 1).alias("__bounds")
    )
    # The bounds are one row.
    placed = keyed.crossJoin(F.broadcast(bounds)).withColumn(
        "__range", _bounds_up_to(F.col("__key"), F.col("__bounds"), ranges)
    )
    group = [*within, "__range"]
    before = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("__key"))
    numbered = placed.select(*df.columns, "__range", inside.alias("__inside")).join(offsets, group)
    return numbered.select(*df.columns, (F.col("__before") + F.col("__inside")).alias(name))
