from __future__ import annotations

from collections import Counter

from phonelog.llm.repeated_spans import remove_repeats
from tests.llm.conftest import COLUMNS, sentence


def brute_force(texts, length=35):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        yield b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)


def check(docs, rows):
    got = Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == Counter((row[0], *left) for row, left in zip(rows, brute_force([row[1] for row in rows])))


def test_odd_rows(odd_docs, odd_rows):
    check(odd_docs, odd_rows)


def test_passages_that_branch(spark):
    # The same passage between different words, with one word changed, and cut at its ends.
    passage = sentence(5, 90).split()
    texts = [sentence(100 + i, 10 * i) + " " + " ".join(passage[i : 90 - i]) + " " + sentence(200 + i, 20) for i in range(12)]
    texts += [" ".join([*passage[:40], "changed", *passage[41:]]), " ".join(passage[:35]), " ".join(passage[1:35]), "a b c " * 30]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows, COLUMNS), rows)


def test_no_rows(no_docs):
    assert remove_repeats(no_docs).count() == 0
