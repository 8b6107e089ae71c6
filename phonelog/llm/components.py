"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonelog.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the BIGINT edges ``(a, b)`` that isn't its component's smallest.

    Alternates two steps until nothing changes. In the first, every node
    hands its larger neighbours to the smallest node it knows; in the
    second, its smaller ones. What is left is a star around each
    component's smallest node. Both steps are an aggregate and a join on the
    node, so a node with very many neighbours is pre-aggregated, and split
    by adaptive execution. Edges that are null or join a node with itself
    are ignored.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "edges",
    )
    state = _state(now)
    while state[0]:
        both = now.union(now.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        after = small.select("hi", F.col("m").alias("lo")).union(small.select("lo", "m").where("lo <> m"))
        after = stored(after.distinct(), "edges")
        before, state = state, _state(after)
        now = after
        if state == before:
            break
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())
