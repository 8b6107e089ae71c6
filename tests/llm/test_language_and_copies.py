from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from phonelog.llm.language import identify_language, learn_profiles
from phonelog.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, walk_tries
from tests.llm.conftest import COLUMNS


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = identify_language(docs.where("doc_id % 4 = 2"), learn_profiles(docs.where("doc_id % 4 <> 2")))
    assert found.selectExpr("avg(if(lang = lang_pred, 1, 0))").first()[0] > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_language_of_odd_rows(odd_docs, no_docs):
    profiles = learn_profiles(odd_docs)
    assert sorted(profiles) == ["en", "fr"]
    got = identify_language(odd_docs.selectExpr("*", "1 as score"), profiles).collect()
    assert sorted(str(r.doc_id) for r in got if r.lang_pred == "und") == ["3", "4", "5", "9"]
    assert {r.lang_pred for r in identify_language(odd_docs, learn_profiles(no_docs)).collect()} == {"und"}


def test_documents_stay_when_none_has_a_language(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source")
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "1", "2", "6", "6", "7", "8", "None"]


def test_trie_walk_equals_all_pairs():
    random = np.random.default_rng(2)
    flips = (np.uint64(1) << random.integers(0, 64, (3000, 3)).astype(np.uint64))
    values = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ random.integers(0, 1 << 62, 20).astype(np.uint64)[random.integers(0, 20, 3000)])
    labels = walk_tries(values, np.array([0]), np.array([len(values)]), 4)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    want = np.arange(len(values))
    while (next_ := np.where(near, want, len(values)).min(axis=1)).tolist() != want.tolist():
        want = next_
    assert labels.tolist() == want.tolist()


def test_near_duplicates_equal_all_pairs(odd_docs, odd_rows, no_docs):
    got = near_duplicates(odd_docs.select("doc_id", "text")).collect()
    prints = [(row[0], fingerprint(row[1])) for row in odd_rows]
    group = {p: p for _, p in prints}
    for _ in group:
        group = {p: min(group[o] for o in group if (o ^ p).bit_count() <= 4) for p in group}
    want = sorted((str(i), p, str(min((j for j, o in prints if group[o] == group[p] and j is not None), default=None))) for i, p in prints)
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in got) == want
    assert fingerprint(None) == fingerprint(" \n") == 0 and fingerprint("A b") == fingerprint("a  B")
    assert drop_near_duplicates(odd_docs).count() == len(set(group.values()))
    assert near_duplicates(no_docs).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd_docs, no_docs):
    for docs in (odd_docs.selectExpr("*", "length(text) as n_chars", "'x' as size"), spark.createDataFrame([], COLUMNS + ", n_chars long")):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns, name
            docs = stage(spark, docs, "")
        assert "sequence_id" in docs.columns and docs.count() >= 0
