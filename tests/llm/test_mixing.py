from __future__ import annotations

import pytest

from phonelog.llm.mixing import mix_sources, source_targets
from tests.llm.conftest import COLUMNS, sentence


def test_targets_share_by_weight_up_to_the_limit(spark):
    sizes = [("a", 1000), ("b", 10), ("c", 500), (None, 90), ("é", 400)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size long"), (1, 2, 3), 3).collect()}
    # Weights are 1, 2, 3, 1, 2; b, c's neighbours in turn, and null reach three times their size.
    order = ["a", "b", "c", "é", None]
    want, size = {}, dict(sizes)
    left, open_ = 2000.0, dict(zip(order, (1, 2, 3, 1, 2)))
    while True:
        level = left / sum(open_.values())
        full = [s for s in open_ if open_[s] * level > 3 * size[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * size[s]
            left -= want[s]
            del open_[s]
    want |= {s: w * level for s, w in open_.items()}
    assert got == pytest.approx(want)


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rows = [(i, sentence(i, 20 + i % 50), "en", "abbbbcccccccc"[i % 13]) for i in range(3000)]
    docs = spark.createDataFrame(rows, COLUMNS)
    first, again = (sorted(map(tuple, mix_sources(d).select("doc_id", "size", "copies", "target", "source").collect())) for d in (docs, docs.repartition(7)))
    assert first == again
    for source in "abc":
        own = [r for r in first if r[4] == source]
        assert sum(r[1] * r[2] for r in own) == pytest.approx(own[0][3], abs=70)
    assert max(r[2] for r in first) <= 3


def test_importance_raises_the_odds(spark):
    rows = [(i, "ten words of text that are all counted as one", "en", "ab"[i % 2], 1.0 + 2 * (i % 4 // 2)) for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, COLUMNS + ", worth double"), importance="worth")
    taken = {(r.source, r.worth): r.n for r in mixed.groupBy("source", "worth").agg({"copies": "sum"}).toDF("source", "worth", "n").collect()}
    assert taken["a", 3.0] == pytest.approx(3 * taken["a", 1.0], rel=0.15)


def test_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs.selectExpr("*", "'x' as size", "'x' as copies")).collect()
    assert len(mixed) == 12 and all(0 <= r.copies <= 3 and r.size >= 0 for r in mixed)
    assert mix_sources(no_docs).count() == 0
