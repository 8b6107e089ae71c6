"""Tokenizing many texts that share most of their words."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Where a text can be cut without changing its ids: before white space, and
# between a Latin letter and ASCII punctuation. A word then has one entry,
# whatever mark stands behind it. The places are found in the UTF-8 bytes of
# many texts at once, by the kinds of two bytes in a row.
_OTHER, _SPACE, _MARK, _LETTER, _WIDE = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[*b"\t\n\v\f\r "]] = _SPACE
_KINDS[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = _MARK
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_KINDS[128:] = _WIDE
# Behind a character of several bytes (2), it depends on the character.
_PAIRS = np.zeros((5, 5), np.uint8)
_PAIRS[[_OTHER, _MARK, _LETTER], _SPACE] = _PAIRS[_LETTER, _MARK] = 1
_PAIRS[_WIDE, [_SPACE, _MARK]] = 2
_utf8 = lambda characters: [int.from_bytes(c.encode(), "big") for c in characters]
_WIDE_SPACES = _utf8("\x85\xa0"), _utf8("\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))))
_FIRST_LETTER, _LAST_LETTER = _utf8("\u00c0\u024f")
# The small form of a capital I with a dot ends with a mark that joins the punctuation.
_NO_LETTERS = _utf8("\u00d7\u00f7\u0130")
# Bytes of texts that are searched for new words at once, and words encoded in one call.
_BYTES = 1 << 23
_TOGETHER = 100


def tokenizer_json(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, from a local path or any file system that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _cuts(text: np.ndarray) -> np.ndarray:
    """For every byte of a UTF-8 text, whether a piece starts there."""
    kinds = _KINDS[text]
    pairs = _PAIRS.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
    cuts = np.concatenate([[True], pairs == 1])
    at = np.flatnonzero(pairs == 2) + 1
    two = text[at - 2].astype(np.int32) << 8 | text[at - 1]
    three = text[np.maximum(at - 3, 0)].astype(np.int32) << 16 | two
    letter = (two >= _FIRST_LETTER) & (two <= _LAST_LETTER) & ~np.isin(two, _NO_LETTERS)
    space = np.isin(two, _WIDE_SPACES[0]) | np.isin(three, _WIDE_SPACES[1])
    cuts[at] = np.where(kinds[at] == _SPACE, ~space, letter)
    return cuts


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    Tokenizers that split a text into words before they merge letters give a
    text the ids of its words in turn, so a word is encoded when it is first
    met and looked up from then on. A text that spells out a token added to
    the vocabulary, such as an end mark, is encoded whole. Once more than
    ``limit`` pieces are known, those that the texts at hand lack are forgotten.

    A piece includes the white space before it. ``encoder[word]`` gives the
    ids of a known word behind a space.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def __contains__(self, word: str) -> bool:
        return f" {word}" in self.known

    def __getitem__(self, word: str) -> bytes:
        return self.known[f" {word}"]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, new: list[str]) -> None:
        """Encode new words together, which takes half the time of one by one."""
        words = [piece for piece in new if piece[0] == " " and piece[1:].isalpha()]
        for start in range(0, len(words), _TOGETHER):
            some = words[start : start + _TOGETHER]
            encoding = self.tokenizer.encode_batch(["".join(some)], add_special_tokens=False)[0]
            ids, of = np.array(encoding.ids, "<u4").tobytes(), np.array(encoding.word_ids)
            ends = [0, *(4 * np.flatnonzero(of[1:] != of[:-1]) + 4).tolist(), len(ids)]
            # A tokenizer that takes some of them apart gets them one by one.
            if len(ends) == len(some) + 1:
                self.known.update((word, ids[a:b]) for word, a, b in zip(some, ends, ends[1:]))
        self.known.update((piece, self._ids(piece)) for piece in new if piece not in self.known)

    def encode(self, texts: Iterable[str | None] | pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        texts = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        texts, start = pc.fill_null(texts, ""), 0
        while start < len(texts):
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _BYTES, "right")) - 1)
            yield from self._encode_some(texts.slice(start, stop - start), offsets[start : stop + 1])
            start = stop

    def _encode_some(self, texts: pa.Array, offsets: np.ndarray) -> Iterator[bytes]:
        """Looks up each different piece once; Arrow puts the ids in the places of the pieces."""
        ends = offsets[1:] - offsets[0]
        if not ends[-1]:
            yield from [b""] * len(texts)
            return
        joined = texts.buffers()[2].slice(int(offsets[0]), int(ends[-1]))
        cuts = np.append(_cuts(np.frombuffer(joined, np.uint8)), True)
        cuts[ends] = True
        places = np.flatnonzero(cuts)
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), joined).dictionary_encode()
        # Much faster than to_pylist().
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.limit:
            self.known = {piece: self.known[piece] for piece in different if piece in self.known}
        self._learn([piece for piece in different if piece not in self.known])
        found = pa.array([self.known[piece] for piece in different], pa.large_binary()).take(pieces.indices)
        _, places_of_ids, packed = found.buffers()
        ends = np.frombuffer(places_of_ids, np.int64)[np.searchsorted(places, ends)].tolist()
        packed = packed.to_pybytes()
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        for at, (start, end) in enumerate(zip([0, *ends], ends)):
            yield self._ids(texts[at].as_py()) if whole[at] else packed[start:end]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process: later tasks of a worker find the words of earlier ones."""
    return WordEncoder(definition)
