"""Exact search for the vectors with the highest inner products.

With one more component, which gives all vectors the same length, the highest
product becomes the smallest distance. Each vector's distances to a table of
pivots are computed once. The triangle inequality turns each of them into a
lower bound on its distance to a query, and the greatest of these bounds into
an upper bound on the score. Candidates are scored in the order of their
bounds until no bound reaches the scores found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonelog.llm.common import stored, table
from phonelog.llm.vector_blocks import best, blocks_to_read, in_blocks, integer_vectors, matrix, products, visit, zone_maps

PIVOTS = 64
# Candidates scored first; each further step takes twice as many.
STEP = 64
FOUND = "query_id long, vec_id long, score long"
# The answer for the queries of nearest_embeddings(), by comparing all pairs.
NEAREST_SQL = (Path(__file__).parent / "sql" / "nearest_embeddings.sql").read_text(encoding="utf-8")


class Pivots:
    """Distances to pivots, and the scores that they leave possible."""

    def __init__(self, pivots: np.ndarray, square: float):
        # ``square`` is the greatest squared length of any vector.
        self.pivots, self.square = pivots, square
        self.height = self._height(pivots)

    def _height(self, rows: np.ndarray) -> np.ndarray:
        """The added component of candidates; a query's is 0."""
        return np.sqrt(np.maximum(self.square - (rows**2).sum(axis=1), 0))

    def distances(self, rows: np.ndarray, height: np.ndarray | float = 0.0) -> np.ndarray:
        flat = (rows**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * rows @ self.pivots.T
        return np.sqrt(np.maximum(flat + (np.reshape(height, (-1, 1)) - self.height) ** 2, 0))

    def candidates(self, rows: np.ndarray) -> np.ndarray:
        return self.distances(rows, self._height(rows))

    def highest_scores(self, queries: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Upper bounds on scores from lower bounds on distances, with room for rounding."""
        squares = (queries**2).sum(axis=1)[:, None] + self.square
        return (squares - nearest**2) / 2 + 1 + 1e-9 * squares


def score_in_order(pivots: Pivots, k: int) -> Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]:
    """The best ``k`` candidates of a block for each query, none below the query's ``floor``."""

    def look(block: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        ids, rows, known = block["id"].to_numpy(), matrix(block["vector"]), matrix(block["distances"])

        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            queries, found = matrix(batch.column("vector")), []
            to_pivots = pivots.distances(queries)
            for number, (query_id, floor) in enumerate(zip(batch.column("id").to_pylist(), batch.column("floor").to_pylist())):
                one = queries[number : number + 1]
                bounds = pivots.highest_scores(one, np.abs(known - to_pivots[number]).max(axis=1)[None])[0]
                order, at, size = np.argsort(-bounds), 0, STEP
                top_ids, top = np.empty(0, np.int64), np.empty(0, np.int64)
                while at < len(order) and (floor is None or bounds[order[at]] >= floor):
                    some = order[at : at + size]
                    some = some[ids[some] != query_id]
                    top_ids, top = np.append(top_ids, ids[some]), np.append(top, products(one, rows[some])[0])
                    kept = best(top, top_ids, k)
                    top_ids, top = top_ids[kept], top[kept]
                    if len(top) == k:
                        floor = int(top[-1]) if floor is None else max(floor, int(top[-1]))
                    at, size = at + size, 2 * size
                found.append((np.full(len(top), query_id), top_ids, top))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

        return search

    return look


def highest_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the highest product for each query.

    ``queries`` is a condition on ``id``, the ``vec_id`` of ``vectors``. The
    score is the inner product of the vectors ``floor(scale * embedding)``,
    which must fit into a BIGINT; ties go to the smaller id. See
    :func:`integer_vectors` for the rows that take no part, as queries or as
    candidates. The result is exact: ``pivots``, the number of vectors drawn
    as pivots, changes the time only. A query first searches its own block,
    which holds the vectors around it, then all blocks whose bounds reach the
    scores found there.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, scale)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    drawn = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(pivots).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = Pivots(np.array([r.vector for r in drawn], float), rows.agg(F.max(square)).first()[0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = known.candidates(matrix(batch.column("vector")))
            near = distances.argmin(axis=1)
            arrays = pa.ListArray.from_arrays(np.arange(0, distances.size + 1, distances.shape[1], np.int32), distances.ravel())
            columns = [batch.column("id"), batch.column("vector"), arrays, pa.array(near.astype(np.int64)), pa.array(distances.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "distances", "cell", "off"])

    measured = rows.select("id", "vector").mapInArrow(measure, "id long, vector array<long>, distances array<double>, cell long, off double")
    blocks = in_blocks(measured, "cell", "off", "id").select("block", "id", "vector", "distances")
    search = score_in_order(known, k)
    asking = blocks.where(queries).select("block", "id", "vector", F.lit(None).cast("long").alias("floor"))
    near = stored(visit(blocks, asking, "block", search, FOUND), "near")

    floors = near.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    asking = asking.withColumnRenamed("block", "home").drop("floor").join(floors.drop("n"), F.col("id") == F.col("query_id"), "left")
    asking = stored(asking.select("id", "vector", "home", "floor"), "queries")

    def reaches(zones: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
        low, high, numbers = matrix(zones["least"]), matrix(zones["most"]), zones["zone"].to_numpy()

        def check(batch: pa.RecordBatch) -> np.ndarray:
            rows = matrix(batch.column("vector"))
            own = known.distances(rows)
            nearest = np.stack([np.maximum(lo - own, own - hi).max(axis=1, initial=0) for lo, hi in zip(low, high)], axis=1)
            floor = batch.column("floor").to_numpy(zero_copy_only=False).astype(float)[:, None]
            bounded = known.highest_scores(rows, nearest) < floor  # false without a floor
            return ~bounded & (numbers != batch.column("home").to_numpy()[:, None])

        return check

    far = visit(blocks, blocks_to_read(zone_maps(blocks, "distances"), asking, reaches), "block", search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.union(far).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest others of every fiftieth embedding."""
    return highest_products(table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)
