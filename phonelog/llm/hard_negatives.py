"""Mining hard negatives: vectors of another label that score almost as high as one of the same label.

Candidates lie in Parquet blocks along a Hilbert curve, so that a block holds
neighbours, each with the least and greatest value per dimension. Interval
arithmetic turns these into the lowest and highest score that a block can give
an anchor. A block is read only if scores that the anchor still looks for lie
between the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonelog.llm.common import stored
from phonelog.llm.vector_blocks import best, blocks_to_read, in_blocks, integer_vectors, matrix, products, visit, zone_maps

# The curve runs through the dimensions with the widest range, each cut into 2 to the power of CURVE_BITS steps.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
# Windows scored at once in a task.
SOME = 512
ANY = (-(1 << 63), (1 << 63) - 1)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of the rows of ``cells``, integers below 2**bits."""
    axes = cells.T.astype(np.int64)
    flips = [1 << bit for bit in range(bits - 1, 0, -1)]
    for flip in flips:
        for axis in axes:
            # Turn the first axis over where this one lies in its upper half, else swap the two.
            upper = axis & flip != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & (flip - 1))
            axes[0] ^= np.where(upper, flip - 1, swap)
            if axis is not axes[0]:
                axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(len(cells), np.int64)
    for flip in flips:
        turn ^= np.where(axes[-1] & flip, flip - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` (``id, label, vector``) in blocks along the curve."""
    ranges = zone_maps(rows.withColumn("block", F.lit(0)), "vector").first()
    low, high = (np.array(x if ranges else [0], float) for x in (ranges and ranges.least, ranges and ranges.most))
    widest = np.sort(np.argsort(low - high, kind="stable")[:CURVE_DIMENSIONS])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (matrix(batch.column("vector"))[:, widest] - low[widest]) / (high - low + 1)[widest]
            places = hilbert_index((steps * (1 << CURVE_BITS)).astype(np.int64), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    placed = rows.select("id", "label", "vector").mapInArrow(place, "id long, label long, vector array<long>, place long")
    return in_blocks(placed, "place", "id").drop("place")


def score_range(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest product of each anchor with any vector between ``low`` and ``high``, per zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def best_in_windows(blocks: DataFrame, zones: DataFrame, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``window, rank, vec_id, score``: the ``k`` highest scores inside each window of scores.

    ``windows`` has ``id, anchor_id, label, vector, home, low, high``. Only
    vectors of the anchor's label count, or only those of others. The anchor's
    own block, ``home``, is read first; what it gives narrows the window.
    """

    def look(block: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        ids, labels, rows = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])

        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            for start in range(0, len(batch), SOME):
                part = batch.slice(start, SOME)
                scores = products(matrix(part.column("vector")), rows)
                asked = zip(*(part.column(name).to_pylist() for name in ("id", "anchor_id", "label", "low", "high")), scores)
                for window, anchor, label, low, high, own in asked:
                    fits = np.flatnonzero((own >= low) & (own <= high) & ((labels == label) == same_label) & (ids != anchor))
                    fits = fits[best(own[fits], ids[fits], k)]
                    found.append((np.full(len(fits), window), ids[fits], own[fits]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["window", "vec_id", "score"])

        return search

    def reaches(zones: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
        low, high = matrix(zones["least"]), matrix(zones["most"])
        numbers, first, last = (zones[name].to_numpy() for name in ("zone", "first_label", "last_label"))

        def check(batch: pa.RecordBatch) -> np.ndarray:
            column = lambda name: batch.column(name).to_numpy()[:, None]
            least, most = score_range(matrix(batch.column("vector")), low, high)
            label = column("label")
            labelled = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
            return labelled & (most >= column("low")) & (least <= column("high")) & (numbers != column("home"))

        return check

    kinds = "window long, vec_id long, score long"
    near = stored(visit(blocks, windows.withColumn("block", F.col("home")), "block", look, kinds), "near")
    floors = near.groupBy("window").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    narrow = windows.join(floors, F.col("id") == F.col("window"), "left").withColumn("low", F.greatest("low", "floor"))
    narrow = stored(narrow.select(windows.columns), "windows")
    far = visit(blocks, blocks_to_read(zones, narrow, reaches), "block", look, kinds)
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return near.union(far).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, k: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    ``anchors`` is a condition on ``id``, the ``vec_id``. An anchor's
    positives are the ``k`` other vectors of its label with the highest
    scores. For each of them, the negatives are the ``k`` highest of another
    label that score between ``percent`` of the positive and the positive
    itself; a positive below zero has none. Scores are inner products of the
    vectors ``floor(scale * embedding)``, which must fit into a BIGINT; ties
    go to the smaller id. Rows without a label take no part, nor do those that
    :func:`integer_vectors` leaves out.
    """
    blocks = along_curve(integer_vectors(vectors, scale).where("label is not null"))
    zones = zone_maps(blocks, "vector", F.min("label").alias("first_label"), F.max("label").alias("last_label"))

    whole = [F.lit(end).cast("long").alias(name) for name, end in zip(("low", "high"), ANY)]
    asking = stored(blocks.where(anchors).select("id", F.col("id").alias("anchor_id"), "label", "vector", F.col("block").alias("home"), *whole), "anchors")
    positives = best_in_windows(blocks, zones, asking, True, k).select("window", F.col("vec_id").alias("positive_id"), F.col("score").alias("high"))

    # The least whole number that is at least this share of the positive's score.
    low = F.expr(f"(high * {percent} + 99) div 100").alias("low")
    windows = asking.drop("high", "low").join(positives.where("high >= 0"), F.col("id") == F.col("window")).drop("id", "window")
    windows = stored(windows.select(F.monotonically_increasing_id().alias("id"), "*", low), "negative-windows")
    found = best_in_windows(blocks, zones, windows, False, k).join(windows, F.col("window") == F.col("id"))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
