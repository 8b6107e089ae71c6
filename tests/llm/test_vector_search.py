from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from phonelog.llm import vector_blocks
from phonelog.llm.exact_search import NEAREST_SQL, highest_products, nearest_embeddings
from phonelog.llm.hard_negatives import hard_negatives, hilbert_index, score_range
from tests.compare import diff, duckdb_rows, spark_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def some_vectors(n=600):
    """Groups of neighbours, many copies of one vector, and odd rows."""
    random = np.random.default_rng(3)
    vectors = random.standard_normal((20, 6))[random.integers(0, 20, n)] * 2 + random.standard_normal((n, 6)) * 0.3
    vectors[: n // 3] = vectors[0]
    rows = [(i, np.float32(v).tolist(), int(random.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 6, [float("-inf")] + [1.0] * 5, [None] + [1.0] * 5, [1.0] * 3]
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    return rows + [(1000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0] * 6, 1)], whole


def first(scores, fits, k=5):
    return sorted((-int(scores[i]), int(i)) for i in np.flatnonzero(fits))[:k]


def test_highest_products_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_BITS", 5)
    monkeypatch.setattr(vector_blocks, "GROUP", 4)
    rows, whole = some_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as id", "0 as block")
    got = [tuple(r) for r in highest_products(vectors.union(vectors), F.col("id") % 10 == 0).collect()]
    scores = whole @ whole.T
    want = [(q, rank, i, -s) for q in range(0, 600, 10) for rank, (s, i) in enumerate(first(scores[q], np.arange(600) != q), 1)]
    assert sorted(got) == want
    assert highest_products(vectors.limit(0), F.lit(True)).count() == 0
    assert highest_products(vectors.where("vec_id < 3"), F.lit(True)).count() == 6


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_BITS", 5)
    rows, whole = some_vectors()
    vectors = spark.createDataFrame([*rows, (2000, [1.0] * 6, None)], SCHEMA)
    got = [tuple(r) for r in hard_negatives(vectors, F.col("id") % 20 == 0).collect()]
    labels, scores, want = np.array([r[2] for r in rows[:600]]), whole @ whole.T, []
    for anchor in range(0, 600, 20):
        own, same = scores[anchor], labels == labels[anchor]
        for high, positive in first(own, same & (np.arange(600) != anchor)):
            negatives = first(own, ~same & (80 * -high <= 100 * own) & (own <= -high))
            want += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(negatives, 1)]
    assert sorted(got) == sorted(want)
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_far_blocks_are_not_read(spark):
    """Two distant groups, each a block: vectors of one never meet the other."""
    zones = spark.createDataFrame([(0, [0, 0], [1, 1]), (1, [90, 90], [99, 99])], "block long, least array<long>, most array<long>")
    visitors = spark.createDataFrame([(7, [1, 1], 50), (8, [-1, 0], -20)], "id long, vector array<long>, low long")

    def reaches(zones):
        low, high = vector_blocks.matrix(zones["least"]), vector_blocks.matrix(zones["most"])
        return lambda batch: score_range(vector_blocks.matrix(batch.column("vector")), low, high)[1] >= batch.column("low").to_numpy()[:, None]

    got = vector_blocks.blocks_to_read(zones, visitors, reaches).select("id", "block").collect()
    assert sorted(map(tuple, got)) == [(7, 1), (8, 0)]


def test_score_range_holds_all_scores():
    random = np.random.default_rng(4)
    anchors, block = random.integers(-99, 99, (20, 5)).astype(float), random.integers(-99, 99, (50, 5)).astype(float)
    low, high = score_range(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    assert (low <= anchors @ block.T).all() and (anchors @ block.T <= high).all()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    got, want = spark_rows(nearest_embeddings(spark, tables_dir)), duckdb_rows(tables_dir, NEAREST_SQL)
    assert got == want, diff(got, want)
