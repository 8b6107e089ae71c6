"""Mixing documents so that each source gets its share of the words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonelog.llm.common import stored, table, words

# Ranks are counted in this many bins before the one that holds the cut is sorted.
BINS = 1 << 12


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``, one row per source.

    Sources in order of code points, null last, take the weights in turn and
    share the sum of all sizes by them. None gets more than ``most`` times
    its size; what is over goes to the others by weight. So there is a level
    such that a source gets its weight times the level or, if less, its
    limit: the lowest ones, by limit over weight, are full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    full_at = Window.orderBy("full_at")
    full = sources.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    levels = full.select(
        "full_at",
        (
            (F.sum("source_size").over(Window.partitionBy()) - F.sum(most * F.col("source_size")).over(full_at) + F.sum(most * F.col("source_size")).over(Window.partitionBy("full_at")))
            / (F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(full_at) + F.sum("weight").over(Window.partitionBy("full_at")))
        ).alias("level"),
    )
    level = levels.where("level <= full_at").agg(F.min_by("level", "full_at").alias("level"))
    target = F.least(most * F.col("source_size"), F.col("weight") * F.coalesce("level", F.lit(0.0)))
    return full.join(F.broadcast(level)).select("source", "source_size", target.alias("target"))


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def _rank(docs: DataFrame) -> DataFrame:
    """Whole copies of each document, and its random odds over the odds of one more copy."""
    copies = F.coalesce(F.least("most", F.col("ratio") * F.col("importance")), F.lit(0.0))
    part, chance = F.col("copies") - F.floor("copies"), F.col("chance")
    odds = F.when(part > 0, (chance / (1 - chance)) / (part / (1 - part)))
    return docs.withColumn("copies", copies).withColumn("odds", odds).withColumn("whole", F.floor("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 1, importance: str | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times a document is taken.

    ``size`` counts words. A source with ``r`` times its size as target takes
    every document floor(r) times for certain. For the rest, Pareto sampling:
    documents are ranked by random odds over the odds of their inclusion, and
    taken in that order until their words come nearest to what is missing.
    ``importance`` names a positive column that raises a document's expected
    copies within its source (null: 1); no document is taken more than
    ``most`` times.

    The random odds come from ``seed`` and the row's ``doc_id`` and text, so
    reruns agree and equal rows are taken alike. Null texts have size 0, and
    null sources are one source. Columns of ``docs`` with the added names are
    replaced. The cut is found from counts of ranks per source, so that only
    one bin of each source is ever sorted.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    docs = docs.drop("size", "source_size", "target", "copies").withColumns(
        {
            "size": F.size(words()).cast("long"),
            "chance": chance,
            "importance": F.coalesce(F.col(importance).cast("double"), F.lit(1.0)) if importance else F.lit(1.0),
            "most": F.lit(float(most)),
        }
    )
    sized = stored(docs.select("source", "size", "chance", "importance", "most"), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("importance")).alias("weighed"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    targets = targets.join(sources.drop("source_size").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = stored(targets.withColumn("ratio", F.when(F.col("weighed") > 0, F.col("target") / F.col("weighed"))).drop("weighed"), "targets")

    ranked = _rank(sized.join(targets, _same_source(sized, targets)).drop(targets["source"]))
    bins = ranked.withColumn("bin", F.floor(F.col("odds") / (1 + F.col("odds")) * BINS))
    counts = bins.groupBy("source", "bin").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"), F.first("target").alias("target")
    )
    source, ordered = Window.partitionBy("source"), Window.partitionBy("source").orderBy(F.col("bin").asc_nulls_first())
    missing = F.col("target") - F.sum("certain").over(source)
    drawn = F.sum(F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0)).over(ordered)
    cuts = counts.select("source", "bin", (missing - drawn + F.col("words")).alias("missing"), (drawn - missing).alias("over"))
    # The first bin that reaches what is missing, or the last one.
    cuts = cuts.where("bin is not null and missing > 0").groupBy("source").agg(F.max_by(F.struct("bin", "missing"), "bin").alias("cut"))
    cuts = cuts.select(F.col("source").alias("of"), "cut.*")
    near = bins.join(cuts.withColumnRenamed("bin", "cut_bin"), F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("cut_bin")))
    running = near.select("source", "odds", "bin", "missing", F.sum("size").over(Window.partitionBy("source").orderBy("odds")).alias("drawn"))
    last = running.groupBy("source").agg(
        F.min_by("odds", F.struct(F.abs(F.col("missing") - F.col("drawn")), "odds")).alias("nearest"),
        F.min(F.abs(F.col("missing") - F.col("drawn"))).alias("off"),
        F.first("missing").alias("missing"),
        F.first("bin").alias("bin"),
    )
    # Without any document of this bin, the cut lies at its lower end.
    end = F.col("bin") / BINS
    cut = F.when(F.col("off") < F.col("missing"), F.col("nearest")).otherwise(end / (1 - end) * (1 - 1e-12))
    last = last.select(F.col("source").alias("of"), cut.alias("cut"))
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of")
    # Read back with a known size, one row per source can go to all tasks, and texts stay where they are.
    plan = stored(plan, "mixing-plan")

    taken = _rank(docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    copies = F.col("whole") + F.coalesce(F.col("odds") <= F.col("cut"), F.lit(False)).cast("long")
    return taken.withColumn("copies", copies).drop("chance", "importance", "most", "ratio", "cut", "odds", "whole")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mix_sources(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
