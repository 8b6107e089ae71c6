"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import stored, table
from phonelog.llm.encoding import tokenizer_json, word_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# The open windows of this many partitions are merged together.
MERGED = 64
_SCHEMA = pa.schema(
    [(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
)


class OpenWindows:
    """At most ``limit`` partly filled windows; ``add`` returns those that are done.

    A piece is a list ``[doc_id, start, length, ids, doc_tokens]``.
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.made = size, limit, 0
        self.free: list[tuple[int, int]] = []
        self.pieces: dict[int, list] = {}

    def add(self, doc_id: int | None, ids: bytes) -> list[list]:
        total, done = len(ids) // 4, []
        cut = lambda a, b: [doc_id, a, b - a, ids[4 * a : 4 * b], total]
        whole = total - total % self.size
        done += [[cut(a, a + self.size)] for a in range(0, whole, self.size)]
        start = whole
        while start < total:
            # The window with the least room that takes all of the rest.
            best = bisect_left(self.free, (total - start, -1))
            if best == len(self.free) and len(self.free) < self.limit:
                self.free.append((self.size, self.made))
                self.pieces[self.made] = []
                self.made += 1
            # None takes it: the fullest one is topped up with its head and leaves.
            room, window = self.free.pop(best if best < len(self.free) else 0)
            end = min(total, start + room)
            self.pieces[window].append(cut(start, end))
            if end - start == room:
                done.append(self.pieces.pop(window))
            else:
                insort(self.free, (room - end + start, window))
            start = end
        return done

    def rest(self) -> list[list]:
        return [self.pieces[window] for _, window in self.free]


def _rows(windows: list[list], first: int) -> pa.RecordBatch:
    """``first`` is the sequence id of the first window."""
    rows = []
    for number, pieces in enumerate(windows, first):
        offset = 0
        for piece in pieces:
            rows.append((*piece, number, offset))
            offset += piece[2]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 1024, open_windows: int = 64) -> DataFrame:
    """Pieces of documents, each with its sequence and its place there.

    A document's ids end with ``end_id``; a null text is an empty one. Full
    windows are cut from a long document at once. What remains goes to the
    open window that it fills best; if none has room, the fullest is topped
    up and leaves. So memory holds ``open_windows`` windows per task. What is
    still open at the end of the partitions is merged, ``MERGED`` partitions
    at a time, by laying the pieces end to end: only the last sequence of
    each merge is short. Returns ``doc_id, start, length, ids`` (little-endian
    unsigned 32-bit), ``doc_tokens, sequence_id, offset``.
    """
    definition = tokenizer_json(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = word_encoder(definition), OpenWindows(size, open_windows)
        first = TaskContext.get().partitionId() << 32
        ready: list[list] = []
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ready += windows.add(doc_id, packed + end)
                if len(ready) >= 1000:
                    yield _rows(ready, first)
                    first, ready = first + len(ready), []
        if ready:
            yield _rows(ready, first)
        if rest := windows.rest():
            yield _rows(rest, -first - len(rest) - 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, number, room, now = None, 0, size, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["merged"] != group:
                    if now:
                        yield _rows([now], number)
                    group, number, room, now = row["merged"], (1 << 62) + (row["merged"] << 32), size, []
                at = 0
                while at < row["length"]:
                    take = min(room, row["length"] - at)
                    now.append([row["doc_id"], row["start"] + at, take, row["ids"][4 * at : 4 * (at + take)], row["doc_tokens"]])
                    at, room = at + take, room - take
                    if not room:
                        yield _rows([now], number)
                        number, room, now = number + 1, size, []
        if now:
            yield _rows([now], number)

    # Sequences below zero are still open; their number names the partition.
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES), "packed")
    merged = F.shiftright(-F.col("sequence_id"), 32 + MERGED.bit_length() - 1)
    left = pieces.where("sequence_id < 0").withColumn("merged", merged)
    left = left.repartition("merged").sortWithinPartitions("merged", "sequence_id", "offset")
    return pieces.where("sequence_id >= 0").unionByName(left.mapInArrow(merge, PIECES))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum for each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
