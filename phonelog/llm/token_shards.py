"""Token ids of a corpus in searchable binary files.

Every shard is one file that holds a wavelet matrix: one bit-plane for each
bit of an id, highest first, where each plane orders the ids by the bits
above it. With running counts of ones it gives the id at any position, the
number of times an id occurs before a position, and the place of its n-th
occurrence, without unpacking the file.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonelog.llm.common import scratch_path, stored, table
from phonelog.llm.encoding import tokenizer_json, word_encoder

MAGIC = b"WMTX"
# Ones are counted up to the start of every block of this many bytes.
BLOCK = 64
SHARD_TOKENS = 1 << 20


class WaveletMatrix:
    """Access, counting and occurrence lookup over one sequence of ids."""

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = [length - int(o[-1]) for o in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        now, planes, ones = ids, [], []
        for level in reversed(range(max(1, int(ids.max()).bit_length()) if len(ids) else 1)):
            bit = (now >> level & 1).astype(bool)
            planes.append(plane := np.packbits(bit, bitorder="little"))
            ones.append(_ones(plane))
            # Faster than picking by a mask.
            now = np.concatenate([now.take(np.flatnonzero(side)) for side in (~bit, bit)])
        return cls(len(ids), planes, ones)

    def to_bytes(self) -> bytes:
        head = struct.pack("<QI", self.length, len(self.planes))
        return head + b"".join(part.tobytes() for pair in zip(self.ones, self.planes) for part in pair)

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        (length, levels), at = struct.unpack_from("<QI", data), 12
        size, planes, ones = (length + 7) // 8, [], []
        for _ in range(levels):
            count = -(-size // BLOCK) + 1
            ones.append(np.frombuffer(data, "<u4", count, at))
            planes.append(np.frombuffer(data, np.uint8, size, at + 4 * count))
            at += 4 * count + size
        return cls(length, planes, ones)

    def _rank(self, level: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        block, plane = end // (8 * BLOCK), self.planes[level]
        whole = int.from_bytes(plane[block * BLOCK : end // 8].tobytes(), "little").bit_count()
        rest = int(plane[end // 8]) & ((1 << end % 8) - 1) if end % 8 else 0
        return int(self.ones[level][block]) + whole + rest.bit_count()

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level, plane in enumerate(self.planes):
            bit, before = int(plane[position // 8]) >> position % 8 & 1, self._rank(level, position)
            position = self.zeros[level] + before if bit else position - before
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (default: in all)."""
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """Position of occurrence ``nth`` of ``token``, counted from 0; -1 if there are fewer."""
        low, high = 0, self.length
        if nth < 0 or nth >= self.count(token):
            return -1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > nth else (middle, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the planes from the lowest bit up."""
        now = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(now)
            above[~bit] = now[: self.zeros[level]]
            above[bit] = now[self.zeros[level] :] | (1 << (len(self.planes) - 1 - level))
            now = above
        return now


def _ones(plane: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(plane) // BLOCK) * BLOCK, np.uint8)
    padded[: len(plane)] = plane
    counts = np.bitwise_count(padded).reshape(-1, BLOCK).sum(axis=1, dtype=np.uint32)
    return np.concatenate([[0], np.cumsum(counts)]).astype("<u4")


def _shard(order: tuple[int, int], documents: list, ids: list[bytes]) -> bytes:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    tokens = tokens.astype(np.uint16) if not len(tokens) or tokens.max() < 1 << 16 else tokens
    head = json.dumps({"order": order, "documents": documents}).encode()
    return MAGIC + struct.pack("<I", len(head)) + head + WaveletMatrix.build(tokens).to_bytes()


def open_shard(content: bytes) -> tuple[dict, WaveletMatrix]:
    """A shard's header (its place in the corpus, ids and lengths of its documents) and its tokens."""
    if content[:4] != MAGIC:
        raise ValueError("not a token shard")
    size = struct.unpack_from("<I", content, 4)[0]
    return json.loads(content[8 : 8 + size]), WaveletMatrix.from_bytes(memoryview(content)[8 + size :])


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``text`` of every row and write the ids below ``path``, in ascending order of ``doc_id``.

    A document ends with ``end_id``; a null text is an empty one. Null ids
    come first; rows with equal ids follow the hash of their texts. A shard
    closes after the document that brings it to ``shard_tokens``, so it
    holds whole documents. Spark's own text writer stores each shard as one
    file and commits it, on any file system; it ends the file with a line
    feed, which readers ignore.
    """
    definition = tokenizer_json(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        number, documents, ids, size = 0, [], [], 0
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids.append(packed + end)
                documents.append([doc_id, len(ids[-1]) // 4])
                size += documents[-1][1]
                if size >= shard_tokens:
                    yield pa.RecordBatch.from_pydict({"content": [_shard((part, number), documents, ids)]})
                    number, documents, ids, size = number + 1, [], [], 0
        if documents:
            yield pa.RecordBatch.from_pydict({"content": [_shard((part, number), documents, ids)]})

    order = ["doc_id", F.xxhash64("text")]
    shards = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (
        shards.mapInArrow(encode, "content binary")
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id, start, n_tokens, ids_crc32``, from the files that :func:`write_token_shards` left.

    ``start`` counts the ids of all documents before it. An empty corpus
    gives no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                head, matrix = open_shard(content.as_py())
                ids, lengths = matrix.decode().astype("<u4"), [n for _, n in head["documents"]]
                starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([head["order"][0]] * len(lengths), pa.int32()),
                        "shard": pa.array([head["order"][1]] * len(lengths), pa.int32()),
                        "doc_id": pa.array([i for i, _ in head["documents"]], pa.int64()),
                        "inner": starts[:-1],
                        "n_tokens": pa.array(lengths, pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64()),
                    }
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    kinds = "part int, shard int, doc_id long, inner long, n_tokens long, ids_crc32 long"
    documents = stored(files.mapInArrow(decode, kinds), "shard-documents")
    # One row per shard, then one per partition: the running totals stay small.
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = documents.groupBy("part", "shard").agg(F.sum("n_tokens").alias("size"))
    parts = shards.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("first"))
    shards = shards.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("second"))
    return (
        documents.join(shards, ["part", "shard"])
        .join(parts, "part")
        .select("doc_id", (F.col("first") + F.col("second") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
    )


def corpus_token_positions(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the corpus, read back from the shards written for it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-shards")
    write_token_shards(table(spark, tables_dir, "documents"), path, f"{folder}/word_bpe_49k.json", end_id=2)
    return read_token_shards(spark, path)
