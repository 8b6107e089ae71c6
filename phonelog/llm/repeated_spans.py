"""Removing long word sequences that occur more than once in a corpus.

Windows of ``LENGTH`` words are the edges of a De Bruijn graph. Consecutive
windows of a document that share their smallest 8-word seed form one path, and
equal windows always share that seed, wherever they occur. So a path stands
for up to 28 windows, and seeds bring together all that can be equal:

* a path found twice or more repeats with all its windows;
* a seed with a single path does not branch, and needs nothing else;
* where a seed branches into several paths, these are taken apart into their
  windows, once each, read again from the place where they were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import stored, table

LENGTH = 35
SEED = 8
# A place is one integer: a window's number times STEP, plus how many windows from there on.
STEP = 64


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive items, built from halves."""
    if size == 1:
        return hashes
    half = _rolling(hashes, size // 2)
    whole = _mix(half[: len(half) - size // 2], half[size // 2 :])
    return _mix(whole[: len(hashes) - size + 1], hashes[size - 1 :]) if size % 2 else whole


def paths(text: str | None, length: int = LENGTH) -> tuple[np.ndarray, ...] | None:
    """``start, count, seed, path`` of a text's paths, and the hash of each window; None if it has no window."""
    words = (text or "").encode().split()
    if len(words) < length:
        return None
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    windows, seeds = _rolling(hashes, length), _rolling(hashes, SEED)
    at = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(seeds, length - SEED + 1).argmin(axis=1)
    start = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    count = np.diff(np.append(start, len(windows)))
    path = np.add.reduceat(_mix(windows, windows), start)
    return start, count, seeds[at[start]].view(np.int64), path.view(np.int64), windows.view(np.int64)


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_hash, places`` for every text with a window that also starts elsewhere.

    Equal rows of ``docs`` (``doc_id, text, text_hash``) share one row here.
    """

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                if found := paths(text.as_py(), length):
                    same = [pa.array([x.as_py()] * len(found[0]), pa.int64()) for x in (doc_id, text_hash)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(found[0] * STEP + found[1]), *map(pa.array, found[2:4])], names)

    names = ["doc_id", "text_hash", "place", "seed", "path"]
    found = docs.select("doc_id", "text_hash", "text").mapInArrow(_joined(compact), ", ".join(f"{n} long" for n in names))
    found = stored(found, "paths").withColumn("source", F.xxhash64("doc_id", "text_hash", "place"))

    counts = found.groupBy("seed", "path").agg(F.count("*").alias("times"), F.min("source").alias("example"))
    branches = counts.groupBy("seed").count().where("count > 1").select("seed", F.lit(True).alias("branches"))
    known = counts.join(branches, "seed", "left").where("times > 1 or branches")
    # A path that repeats is taken apart at one example only.
    known = found.join(known, ["seed", "path"]).select(
        "doc_id",
        "text_hash",
        F.when(F.col("times") > 1, F.col("place")).alias("repeats"),
        F.when(F.col("branches") & (F.col("source") == F.col("example")), F.col("place")).alias("open"),
    )
    known = stored(known.where("repeats is not null or open is not null"), "known-paths")

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text_hash, text, opened, repeated = (column[row].as_py() for column in batch.columns)
                start, count, seed, _, windows = paths(text, length)
                chosen = np.flatnonzero(np.isin(start * STEP + count, opened))
                at = np.concatenate([np.arange(start[i], start[i] + count[i]) for i in chosen])
                whole = np.isin(start * STEP + count, repeated)
                pick = lambda values: pa.array(np.repeat(values[chosen], count[chosen]))
                same = [pa.array([x] * len(at), pa.int64()) for x in (doc_id, text_hash)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(at * STEP + 1), pick(seed), pa.array(windows[at]), pick(whole)], edge_names)

    edge_names = ["doc_id", "text_hash", "place", "seed", "window", "repeats"]
    opened = known.where("open is not null").groupBy("doc_id", "text_hash").agg(F.collect_set("open").alias("open"), F.collect_set("repeats").alias("repeats"))
    texts = docs.join(opened.toDF("of_doc", "of_text", "open", "repeats"), _same_document()).dropDuplicates(["doc_id", "text_hash"])
    edges = texts.select("doc_id", "text_hash", "text", "open", "repeats").mapInArrow(
        _joined(take_apart), "doc_id long, text_hash long, place long, seed long, window long, repeats boolean"
    )
    edges = stored(edges, "windows")
    again = edges.groupBy("seed", "window").agg(F.count("*").alias("times"), F.bool_or("repeats").alias("any"))
    again = again.where("times > 1 or any").select("seed", "window")
    single = edges.where("not repeats").join(again, ["seed", "window"]).select("doc_id", "text_hash", "place")
    places = known.where("repeats is not null").select("doc_id", "text_hash", "repeats").union(single)
    return places.groupBy("doc_id", "text_hash").agg(F.collect_set("repeats").alias("places"))


def _same_document():
    return F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))


def _joined(make):
    """Join the small batches that ``make`` gives for each document into larger ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in make(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` without the words of windows that occur more than once.

    Words are split at ASCII white space and joined by one blank. A window is
    ``length`` consecutive words (35 to 71) of one document; it repeats if the same words
    start anywhere else, in the same document too. All its occurrences go,
    the first included. Windows are judged on the text as it came. Null and
    empty texts give an empty text without words; rows that are repeated
    whole lose all that lies in a window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                if places.is_valid:
                    start, count = np.divmod(places.values.to_numpy(), STEP)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count + length - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                kept.append(b" ".join(word for word, k in zip(words, keep.tolist()) if k).decode())
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    repeats = find_repeats(docs, length).toDF("of_doc", "of_text", "places")
    both = docs.join(repeats, _same_document(), "left").select("doc_id", "text", "places")
    return both.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once repeated passages of 35 words are gone."""
    left = remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
