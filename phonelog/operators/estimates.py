"""Bounded-error estimates over log records, for inputs too large to count exactly.

* Distinct identifiers use HyperLogLog sketches (``hll_sketch_agg``, a
  binary sketch of 2^lgConfigK registers per group, merged map-side, never a
  set of values). The relative standard error, about 1.04 / sqrt(2^lgConfigK),
  is at most a sixth of the stated bound (0.2% against 2% for the total,
  0.8% against 5% per day), so the bound holds with a wide margin. Small
  groups are counted exactly by the sketch's list and set modes.
* Quantiles of records per identifier use ``percentile_approx`` with
  accuracy 10,000, a rank error of at most 0.01% of the keys.
* The heaviest identifiers come from ``approx_top_k``, a frequent-items
  sketch (DataSketches) filled in one pass with a fixed number of tracked
  items per task and merged across tasks. Its count error is about
  3.5 N / tracked items, so tracking 8,192 items keeps it near 0.00043 N,
  within the stated 0.001 N; ranking by estimate then lists every key well
  above the k-th count and none well below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonelog.operators.analysis import has_day_text
from phonelog.operators.records import tel_keys
from phonelog.operators.reports import tel_counts

# Register counts (log2) of the HyperLogLog sketches.
TOTAL_DISTINCT_LG_K = 18
PER_DAY_DISTINCT_LG_K = 14

# Items tracked by the frequent-items sketch of the heaviest identifiers.
TOP_ITEMS_TRACKED = 8192

# Quantiles of records per identifier, and the accuracy of their estimate.
COUNT_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int) -> F.Column:
    """BIGINT estimate of the distinct non-null values of ``column`` (exact bytes).

    The sketch skips empty strings, so every value is prefixed with one
    constant character first; the mapping is one-to-one and '' counts too.
    """
    marked = F.concat(F.lit("v"), F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)).cast("bigint")


def approx_distinct_tels(records: DataFrame) -> DataFrame:
    """Estimated distinct identifiers among records with a field 1, and the exact record count."""
    with_tel = records.where(F.col("n_fields") >= 2)
    return with_tel.agg(
        distinct_estimate("tel", TOTAL_DISTINCT_LG_K).alias("n_tels_est"),
        F.count(F.lit(1)).alias("n_records"),
    )


def approx_distinct_tels_per_day(records: DataFrame) -> DataFrame:
    """Estimated distinct identifiers per text day key."""
    dated = has_day_text(records).select(
        F.substring_index("ts_text", " ", 1).alias("day_key"), "tel"
    )
    return dated.groupBy("day_key").agg(
        distinct_estimate("tel", PER_DAY_DISTINCT_LG_K).alias("n_tels_est")
    )


def approx_top_tels(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest identifier keys with estimated counts, from one sketch pass."""
    keys = tel_keys(records).select("key")
    top = keys.agg(F.expr(f"approx_top_k(key, {k}, {TOP_ITEMS_TRACKED})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("key"), F.col("count").cast("bigint").alias("est_cnt")
    )


def approx_tel_count_quantiles(records: DataFrame) -> DataFrame:
    """Quantiles of records per identifier key, with the exact largest count."""
    counts = tel_counts(records)
    qs = F.array(*[F.lit(q) for q in COUNT_QUANTILES])
    summary = counts.agg(
        F.percentile_approx("cnt", qs, QUANTILE_ACCURACY).alias("cnts"),
        F.max("cnt").alias("max_cnt"),
    )
    return summary.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("cnts").alias("cnt"))), "max_cnt"
    ).select(F.col("q").cast("double"), F.col("cnt").cast("bigint"), "max_cnt")
