"""Near-duplicate vectors, found among neighbours in random sort orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import stored, table
from phonelog.llm.components import connected_components

# Sort orders, and the neighbours on each side that a vector is compared with in each (up to twice as many).
PASSES = 24
WINDOW = 256
# Where all pairs of some vectors are compared, they meet in blocks of about this many.
BLOCK = 2048
# Tasks for the pairs of blocks at most; each then takes several pairs.
TASKS = 10_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _joined(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """``a, b`` for the linked places ``a`` and ``b``: every id with the smallest that it reaches."""
    roots = ids.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
    moved = roots != ids
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(roots[moved])], ["a", "b"])


def _windows(ids: np.ndarray, rows: np.ndarray, similarity: float, window: int) -> pa.RecordBatch:
    """Links between rows in the same block of ``window`` rows or in two adjacent ones."""
    found, single = [], rows.astype(np.float32)
    for start in range(0, len(ids), window):
        before = max(start - window, 0)
        # Single precision finds the candidates, double precision decides.
        a, b = np.nonzero(single[start : start + window] @ single[before : start + window].T >= similarity - 1e-4)
        a, b = a + start, b + before
        a, b = a[b < a], b[b < a]
        near = np.concatenate([np.einsum("ij,ij->i", rows[a[i : i + 8192]], rows[b[i : i + 8192]]) for i in range(0, len(a) or 1, 8192)]) >= similarity
        found.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return _joined(ids, a, b)


def sorted_passes(vectors: DataFrame, similarity: float, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Edges ``(a, b)`` that join the similar vectors of ``id, vector`` standing close in one of the sort orders.

    In each pass a vector's key is 64 bits, each the side of a random plane
    on which it lies. Similar vectors agree on most bits, so they often sort
    near each other. Every vector is compared with at least ``window``
    neighbours on both sides, also over the border of two partitions. Only
    pairs whose cosine is at least ``similarity`` are joined. The work grows
    with the number of vectors, not of pairs.
    """
    kind = vectors.schema["vector"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            for number in range(passes):
                planes = np.random.default_rng([11, number]).standard_normal((rows.shape[1], 64))
                key = np.packbits(rows @ planes > 0, axis=1).view(">i8")[:, 0].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), number)), pa.array(key), *batch.columns], ["pass", "key", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges, and the partition's first and last rows, by the number of the border at which they lie."""
        part = TaskContext.get().partitionId()

        def at_border(rows: pa.Table, border: int) -> Iterator[pa.RecordBatch]:
            none = pa.nulls(len(rows), pa.int64())
            both = pa.table([rows["id"], none, pa.array(np.full(len(rows), border)), rows["vector"]], names)
            yield from both.combine_chunks().to_batches()

        names, first, last = ["a", "b", "border", "vector"], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = pa.Table.from_batches([batch]).select(["id", "vector"])
            if first is None or len(first) < window:
                first = (now if first is None else pa.concat_tables([first, now])).slice(0, window)
            now = now if last is None else pa.concat_tables([last, now])
            now = now.combine_chunks()
            edges = _windows(now["id"].to_numpy(), _matrix(now["vector"].chunk(0)), similarity, window)
            none = [pa.nulls(len(edges), pa.int64()), pa.nulls(len(edges), batch.schema.field("vector").type)]
            yield pa.RecordBatch.from_arrays([*edges.columns, *none], names)
            last = now.slice(max(len(now) - window, 0))
        if first is not None:
            yield from at_border(first, part)
            yield from at_border(last, part + 1)

    def over_border(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        vectors = _matrix(rows["vector"].chunk(0))
        return pa.Table.from_batches([_windows(rows["a"].to_numpy(), vectors, similarity, 2 * window)])

    ordered = vectors.select("id", "vector").mapInArrow(keys, f"pass long, key long, id long, vector {kind}").repartitionByRange("pass", "key", "id")
    found = ordered.sortWithinPartitions("pass", "key", "id").mapInArrow(compare, f"a long, b long, border long, vector {kind}")
    found = stored(found, "sorted-passes")
    borders = found.where("border is not null").groupBy("border").applyInArrow(over_border, "a long, b long")
    return found.where("border is null").select("a", "b").union(borders).distinct()


def all_pairs(vectors: DataFrame, similarity: float) -> DataFrame:
    """Edges ``(a, b)`` that join all similar vectors of ``id, vector``; the time grows with the square of their number."""
    blocks = -(-vectors.count() // BLOCK) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    members = vectors.groupBy(block).agg(F.collect_list(F.struct("id", "vector")).alias("members"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = members.select(F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "members")

    def compare(pair: pa.Table) -> pa.Table:
        sides = [pair["members"].slice(at, 1).combine_chunks().flatten() for at in range(len(pair))]
        left, right = sides[0], sides[-1]
        a, b = np.nonzero(_matrix(left.field("vector")) @ _matrix(right.field("vector")).T >= similarity)
        ids = np.concatenate([side.field("id").to_numpy() for side in (left, right)])
        return pa.Table.from_batches([_joined(ids, a, b + len(left))])

    tasks = min(blocks * (blocks + 1) // 2, TASKS)
    return pairs.repartition(tasks, "left", "right").groupBy("left", "right").applyInArrow(compare, "a long, b long")


def count_links(members: DataFrame, similarity: float) -> DataFrame:
    """``id, links`` for ``id, component, copies, vector``: the copies of all similar vectors of the component, its own included.

    Vectors within half the angle of the component's middle are all similar
    to each other, and counted without being compared. Only the others are
    compared, with all vectors of their component, block by block.
    """
    half = float(np.arccos(similarity) / 2 - 1e-6)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    unit = members.withColumn("norm", F.sqrt(squares))
    middle = unit.select("component", "copies", "norm", F.posexplode("vector").alias("place", "x")).groupBy("component", "place").agg(
        F.sum(F.col("x") / F.col("norm")).alias("x")
    )
    middle = middle.groupBy("component").agg(F.array_sort(F.collect_list(F.struct("place", "x"))).alias("middle"))
    middle = middle.withColumn("middle_norm", F.sqrt(F.aggregate("middle", F.lit(0.0), lambda total, m: total + m["x"] * m["x"])))
    product = F.aggregate(F.zip_with("vector", "middle", lambda x, m: x * m["x"]), F.lit(0.0), lambda total, x: total + x)
    cosine = product / (F.col("norm") * F.col("middle_norm"))
    unit = unit.join(middle, "component").withColumn("inner", F.coalesce(cosine >= float(np.cos(half)), F.lit(False)))
    unit = stored(unit.select("id", "component", "copies", "vector", "inner"), "members")
    sizes = unit.groupBy("component").agg(F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("near"), F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    unit = unit.join(sizes.withColumn("blocks", blocks), "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # Only components with outer vectors have anything to compare.
    outer = unit.where("not inner").select("component", own.alias("left"), every.alias("right"), "id", "copies", "vector", F.lit(True).alias("asks"))
    wanted = outer.select("component", "left", "right").distinct()
    others = unit.select("component", own.alias("right"), "id", "copies", "vector", F.lit(False).alias("asks")).join(wanted, ["component", "right"])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(block["vector"]).astype(float)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        asks = block["asks"].to_numpy()
        near = rows[asks] @ rows[~asks].T >= similarity
        pairs = near @ block["copies"].to_numpy()[~asks]
        # An inner vector doesn't ask: what it has with outer ones is counted here.
        inner = block["copies"].to_numpy()[asks] @ near
        return pd.DataFrame({"id": np.concatenate([block["id"][asks], block["id"][~asks]]), "found": np.concatenate([pairs, inner]), "asked": np.repeat([True, False], [asks.sum(), (~asks).sum()])})

    pairs = outer.unionByName(others).groupBy("component", "left", "right").applyInPandas(compare, "id long, found long, asked boolean")
    pairs = pairs.groupBy("id", "asked").agg(F.sum("found").alias("found"))
    both = unit.join(pairs.withColumnRenamed("id", "of"), (F.col("id") == F.col("of")) & (F.col("asked") != F.col("inner")), "left")
    return both.select("id", (F.coalesce("found", F.lit(0)) + F.when(F.col("inner"), F.col("near")).otherwise(0)).alias("links"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, exact: bool = False) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors with a cosine of at least ``similarity`` are linked. Groups come
    from the sorted passes, or with ``exact`` from comparing all pairs;
    ``n_links`` then counts all links inside a group. The passes find nearly
    all links: of those with a cosine of 0.955 in a crowd of vectors that all
    have one near 0.8 with each other, they find 99.9% among 20,000 vectors
    and 95% among 200,000. Where vectors are spread evenly, they find more.
    ``component_id`` is the group's smallest ``vec_id`` and ``kept`` marks
    that row. Equal vectors are handled as one, so a vector repeated very
    often costs no more than one. Vectors that are null, all zero, of another
    length than most, or that hold a null or a number that isn't finite link
    with nothing.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("vector"))
    length = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("vector", F.when(F.size("vector") == (length.n if length else 0), F.col("vector")))
    rows = rows.withColumn("print", F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.hash("vector"))))
    distinct = rows.where("vector is not null").groupBy("print").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct.withColumn("id", F.xxhash64("print")), "vectors")
    roots = connected_components((all_pairs if exact else sorted_passes)(distinct, similarity))
    classes = distinct.join(roots, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    classes = stored(classes.select("print", "id", "first", "copies", "component"), "vector-classes")
    groups = classes.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("size"))
    several = classes.join(groups.where("size > 1").select("component"), "component").join(distinct.select("id", "vector"), "id")
    links = count_links(several.select("id", "component", "copies", "vector"), similarity)
    classes = classes.join(groups, "component").join(links, "id", "left")
    found = classes.select("print", "component_id", (F.coalesce("links", "copies") - 1).alias("n_links"))
    both = rows.join(found, "print", "left")
    component = F.coalesce("component_id", "vec_id")
    return both.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
