"""Language identification with high-dimensional random vectors.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector: the product of their vectors, each rotated by its
place. A text is the sum of the vectors of all its letter triples, a language
the sum over its texts, and the nearest language by cosine wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from phonelog.llm.common import table

DIMENSIONS = 1024
UNKNOWN = "und"
# Vectors of letter triples kept per task; rarer ones are made anew each time.
KEPT_TRIPLES = 20_000
# Triples of the first letters by number, which are the Latin ones, are looked up without a dictionary.
COMMON_LETTERS = 128
# Texts whose vectors are computed together.
BLOCK = 256


class TextVectors:
    """Vectors of whole texts."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.matrix = np.zeros((KEPT_TRIPLES, dimensions), np.float32)
        # Letters are numbered as they are met. All else is 0, a blank, which marks the ends of words.
        self.codes = [ord(" ")]
        self.numbers = np.zeros(0x110000, np.int32)
        self.seen = np.zeros(0x110000, bool)
        self.common = np.full((COMMON_LETTERS,) * 3, -1, np.int32)
        self._numbers("".join(map(chr, range(0x180))))

    def _letter(self, number: int) -> np.ndarray:
        if number not in self.letters:
            signs = np.random.default_rng([7, self.codes[number]]).integers(0, 2, self.matrix.shape[1], np.int8)
            self.letters[number] = 2 * signs - 1
        return self.letters[number]

    def _triple(self, key: int) -> np.ndarray:
        a, b, c = key >> 42, key >> 21 & 0x1FFFFF, key & 0x1FFFFF
        return np.roll(self._letter(a), 2) * np.roll(self._letter(b), 1) * self._letter(c)

    def _row(self, key: int) -> int:
        """The triple's row in the matrix, -1 if that is full."""
        row = self.rows.get(key, -1)
        if row < 0 and len(self.rows) < len(self.matrix):
            row = self.rows[key] = len(self.rows)
            self.matrix[row] = self._triple(key)
            letters = key >> 42, key >> 21 & 0x1FFFFF, key & 0x1FFFFF
            if max(letters) < COMMON_LETTERS:
                self.common[letters] = row
        return row

    def _numbers(self, text: str | None) -> np.ndarray:
        """The text's letters by number, with one blank between words."""
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
        if not self.seen[codes].all():
            for code in np.unique(codes[~self.seen[codes]]).tolist():
                self.seen[code] = True
                if chr(code).isalpha():
                    self.numbers[code] = len(self.codes)
                    self.codes.append(code)
        numbers = self.numbers[codes]
        return numbers[np.concatenate([[True], (numbers[1:] | numbers[:-1]) != 0])]

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, all zero for a text without letters."""
        counts = np.zeros((len(texts), len(self.matrix)), np.float32)
        total = np.zeros((len(texts), self.matrix.shape[1]))
        for at, text in enumerate(texts):
            numbers = self._numbers(text)
            triples = numbers[:-2], numbers[1:-1], numbers[2:]
            if numbers.max() < COMMON_LETTERS:
                rows = self.common[triples]
                found = np.bincount(rows[rows >= 0])
                counts[at, : len(found)] = found
                triples = tuple(x[rows < 0] for x in triples)
            a, b, c = (x.astype(np.int64) for x in triples)
            for key, n in zip(*(x.tolist() for x in np.unique(a << 42 | b << 21 | c, return_counts=True))):
                if (row := self._row(key)) >= 0:
                    counts[at, row] += n
                else:
                    total[at] += n * self._triple(key).astype(float)
        return total + counts[:, : len(self.rows)] @ self.matrix[: len(self.rows)]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in blocks, each with its first place."""
    return ((first, texts.slice(first, BLOCK).to_pylist()) for first in range(0, len(texts), BLOCK))


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """One vector per ``lang`` over all rows with a ``text`` and a ``lang``.

    Each task sums its texts by language and Spark adds up the sums, so the
    driver gets one vector per language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TextVectors(), {}
        for batch in batches:
            for first, texts in _blocks(batch.column(1)):
                for lang, vector in zip(batch.column(0).slice(first, BLOCK).to_pylist(), vectors.vectors(texts)):
                    if vector.any():
                        sums[lang] = sums.get(lang, 0) + vector.round().astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    sums = docs.where("text is not null and lang is not null").select("lang", "text").mapInArrow(bundle, "lang string, vector array<long>")
    by_place = sums.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = by_place.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("vector")).collect()
    return {row.lang: np.array([v.value for v in row.vector], float) for row in sorted(rows)}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language (0 if negative).

    The language is ``und`` with score 0 if ``text`` is null or without a
    letter, or if no profile was learned. Of equal languages the first in
    order of code points wins. Columns of ``docs`` with these two names are
    replaced; all others stay.
    """
    names = list(profiles)
    matrix = np.array([p / max(np.linalg.norm(p), 1e-9) for p in profiles.values()])
    docs = docs.drop("lang_pred", "score")
    columns, at = [*docs.columns, "lang_pred", "score"], docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TextVectors()
        for batch in batches:
            found, scores = [], []
            for _, texts in _blocks(batch.column(at)):
                for vector in vectors.vectors(texts):
                    if not names or not vector.any():
                        found.append(UNKNOWN), scores.append(0.0)
                        continue
                    cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                    best = int(cosines.argmax())
                    found.append(names[best]), scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], columns
            )

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    profiles = learn_profiles(docs.where("doc_id is not null and not held_out"))
    return identify_language(docs.select("doc_id", "text", "held_out"), profiles).select("doc_id", "held_out", "lang_pred", "score")
