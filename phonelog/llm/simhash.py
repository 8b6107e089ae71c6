"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from phonelog.llm.common import stored, table
from phonelog.llm.components import connected_components

SEED = 42
# Node pairs walked at once, and rows gathered before a walk: they bound a task's memory.
PAIRS = 1 << 20
ROWS = 1 << 18
_TOP = -(1 << 63)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles of ``shingle`` lower-cased words; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 100_000):
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + 100_000], ends[at : at + 100_000])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` (BIGINT holding the 64 bits) in place of ``text``."""
    docs = docs.drop("fingerprint")
    rest = [i for i, name in enumerate(docs.columns) if name != "text"]
    at, names = docs.columns.index("text"), [*docs.drop("text").columns, "fingerprint"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(at)], np.uint64)
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in rest], pa.array(values.view(np.int64))], names)

    return docs.mapInArrow(compute, StructType([*docs.drop("text").schema.fields, StructField("fingerprint", LongType())]))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the ends of each pair, and all that they are linked with, the smallest label among them."""
    while len(a):
        x, y = labels[a], labels[b]
        if not (open_ := x != y).any():
            break
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def walk_tries(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> np.ndarray:
    """Labels that join the values of each group linked by at most ``budget`` differing bits.

    ``values`` (unsigned) ascend within every group ``[start, end)``, so each
    node of a group's binary trie is a range. Pairs of nodes go down
    together, one bit at a time; a pair on different branches spends one bit
    of the budget and is dropped beyond it, or once all its values are known
    to be linked.
    """
    labels = np.arange(len(values))
    several = ends - starts > 1
    start = np.stack([starts[several], ends[several]] * 2 + [np.zeros(several.sum(), np.int64)])
    todo = [(63, start)]
    while todo:
        bit, pairs = todo.pop()
        # Where labels change: equal counts at both ends mean one label throughout.
        changes = np.concatenate([[0, 0], np.cumsum(labels[1:] != labels[:-1])])
        while pairs.shape[1]:
            a, a_end, b, b_end, spent = pairs
            linked = (labels[a] == labels[b]) & (changes[a_end] == changes[a + 1]) & (changes[b_end] == changes[b + 1])
            pairs = pairs[:, ~linked]
            if bit < 0:
                labels = merge_labels(labels, pairs[0], pairs[2])
                break
            if pairs.shape[1] > PAIRS:
                todo += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
                break
            a, a_end, b, b_end, spent = pairs
            zeros = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & np.uint64(1) == 0)])
            a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
            twice = a != b
            pairs = np.concatenate(
                [
                    np.stack([a, a_mid, b, b_mid, spent]),
                    np.stack([a_mid, a_end, b_mid, b_end, spent]),
                    np.stack([a, a_mid, b_mid, b_end, spent + 1]),
                    np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, twice],
                ],
                axis=1,
            )
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)]
            bit -= 1
    return labels


def linked_fingerprints(prints: DataFrame, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct BIGINT ``fingerprint`` values at most ``distance`` bits apart.

    With the 64 bits cut into ``blocks``, two such values agree on at least
    ``blocks - distance`` of them. So for every choice of that many blocks,
    values that agree there share a trie, whose pairs are walked in one task.
    A trie gives no more edges than it has values: enough to connect them,
    not all pairs.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    ones = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(ones, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def edges(last: bool) -> pa.RecordBatch | None:
            rows = np.concatenate(held, axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            bounds = np.concatenate([[0], new, [rows.shape[1]]])
            if not last:  # the last trie may go on in the next batch
                bounds = bounds[:-1]
            held[:] = [rows[:, bounds[-1] :]]
            values = (rows[2, : bounds[-1]] ^ _TOP).view(np.uint64)
            labels = walk_tries(values, bounds[:-1], bounds[1:], distance)
            found = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_pydict({"a": values[found].view(np.int64), "b": values[labels[found]].view(np.int64)})

        size = 0
        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]))
            size += batch.num_rows
            if size >= ROWS:
                yield edges(last=False)
                size = 0
        if held:
            yield edges(last=True)

    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])
    # With the top bit turned over, signed order is the order of the unsigned values.
    tries = prints.select(F.explode(choices).alias("trie"), F.col("fingerprint").bitwiseXOR(F.lit(_TOP)).alias("value"))
    tries = tries.select("trie.choice", "trie.shared", "value").repartition("choice", "shared")
    return tries.sortWithinPartitions("choice", "shared", "value").mapInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without its text, with ``fingerprint, component_id, group``.

    Documents are linked if their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` reachable,
    and ``group`` the smallest fingerprint.
    Documents with equal fingerprints are handled as one. Texts that are
    null, empty or without a word have fingerprint 0, which links like any
    other. Repeated rows each keep their row; a null ``doc_id`` is never a
    component's id unless it has no other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    classes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return prints.drop("component_id", "group").join(classes, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Of several rows with that id, one stays. All columns stay.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = near_duplicates(keyed.select("doc_id", "text", "_text"), shingle, distance)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group")
    first = first.agg(F.min(F.struct("doc_id", "_text")).alias("kept")).select(F.col("kept.doc_id").alias("_id"), F.col("kept._text").alias("_hash"))
    same = keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["_text"] == F.col("_hash"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    found = near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
