"""Token shards and packed sequences hold exactly what the tokenizer gives."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from phonelog.llm.encoding import WordEncoder
from phonelog.llm.packing import pack_documents
from phonelog.llm.token_shards import WaveletMatrix, open_shard, read_token_shards, write_token_shards


def encoded(name, rows, end):
    tokenizer = Tokenizer.from_file(path := os.path.join(os.environ["TOKENIZER_DIR"], name))
    return path, [np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end], "<u4") for row in rows]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_looked_up_equal_whole_texts(name):
    """On deliberately odd strings, made up for the test."""
    parts = [" ", " ", "  ", "\n", "\n\n", "\t", "\u00a0", "\x1c", "a", "The", "n\u00e9", "e\u0301", "\u0130", "\u4e2d", "12", "'s", ",", "!?", "<|endoftext|>"]
    pick = random.Random(5)
    texts = ["", *("".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(3000))]
    path, _ = encoded(name, [], 0)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    plain = Tokenizer.from_file(path)
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        assert packed == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_at_hand_are_not_forgotten():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), limit=2)
    list(encoder.encode(["one two three four"]))
    known = encoder["two"]
    list(encoder.encode(["five two"]))
    assert encoder["two"] is known and "three" not in encoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_have_one_entry_whatever_mark_follows(name):
    """On texts made up for the test, with wide letters, marks and spaces."""
    path, _ = encoded(name, [], 0)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    parts = ["One", " one", " na\u00efve", "\u00e9", "\u0130", "\u00d7", "\u03a3", "\u2019", "\u3000", "\u2003", "\x85", "\u4e2d", "\U0001f600", "\u0301", " ", "\n", ",", ".", "'s"]
    pick = random.Random(7)
    texts = [" one, one. one; one\none", None, *("".join(pick.choices(parts, k=12)) for _ in range(2000))]
    plain = Tokenizer.from_file(path)
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        assert packed == np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes(), text
    assert "one" in encoder and "one," not in encoder and "one\none" not in encoder


@pytest.mark.parametrize("ids", [[], [0], [5, 5, 5], list(range(70)), [70_000, 1, 70_000]])
def test_wavelet_matrix(ids):
    ids = np.array(ids, np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert matrix.decode().tolist() == ids.tolist() == [matrix.access(i) for i in range(len(ids))]


def test_wavelet_matrix_search():
    ids = np.random.default_rng(1).zipf(1.3, 5000).clip(0, 40_000).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    for token in (1, 2, 17, 39_999, 65_000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1234) == (places < 1234).sum()
        assert [matrix.find(token, n) for n in range(min(3, len(places)))] == places[:3].tolist()
        assert matrix.find(token, len(places)) == -1


@pytest.mark.parametrize("shard_tokens", [1, 1 << 20])
def test_shards_round_trip(spark, odd_docs, odd_rows, workdir, shard_tokens):
    path, ids = encoded("word_bpe_49k.json", odd_rows, 2)
    write_token_shards(odd_docs.repartition(3), f"{workdir}/shards", path, 2, shard_tokens)
    got = sorted(read_token_shards(spark, f"{workdir}/shards").collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(row[0]), len(i), zlib.crc32(i)) for row, i in zip(odd_rows, ids))
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    with pytest.raises(ValueError):
        open_shard(b"something else")


def test_packed_pieces_cover_every_document_once(odd_docs, odd_rows, no_docs):
    path, ids = encoded("byte_bpe_50k.json", odd_rows, 0)
    pieces = pack_documents(odd_docs.repartition(3), path, open_windows=2).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    wanted = {(row[0], len(i)): i for row, i in zip(odd_rows, ids)}
    sequences = defaultdict(list)
    for p in pieces:
        assert bytes(p.ids) == wanted[p.doc_id, p.doc_tokens][p.start : p.start + p.length].tobytes()
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
    assert sorted(sum(n for _, n in own) for own in sequences.values())[1:] == [1024] * (len(sequences) - 1)
    assert pack_documents(no_docs, path).count() == 0


def test_no_documents_in_shards(spark, no_docs, workdir):
    path, _ = encoded("word_bpe_49k.json", [], 2)
    write_token_shards(no_docs, f"{workdir}/none", path, 2)
    assert read_token_shards(spark, f"{workdir}/none").count() == 0
