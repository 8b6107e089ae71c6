"""Secrets and personal data. All keys, numbers and addresses are made up for the tests."""

from __future__ import annotations

import re
import time

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from phonelog.llm.common import find_all
from phonelog.llm.personal_data import estimate_truth, personal_data
from phonelog.llm.secret_scan import FEATURES, MASK, describe, mask_secrets, scan_secrets, starter_findings, train_filter


def spans(row, text, kind):
    return [text[s.start : s.end] for s in row[kind]]


def test_exact_kinds(spark, odd_docs, no_docs):
    text = (
        "😀 mail a.b@x-y.org, c@d.e+f@g.hh. no@dot and 10.0.0.255 or 1.2.3.256 1.2.3.4.5.6.7.8 "
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112 call +1 (017) 555-7713 or +12 34"
    )
    texts = [text, None, "", "1" * 50_000, "a" * 50_000 + "@", "+" * 1000]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert spans(got[0], text, "email") == ["a.b@x-y.org", "c@d.e", "+f@g.hh"]
    assert spans(got[0], text, "ip") == ["10.0.0.255", "1.2.3.4", "5.6.7.8"]
    assert spans(got[0], text, "card") == ["4111 1111 1111 1111"]
    assert spans(got[0], text, "phone") == ["+1 (017) 555-7713"]
    assert not any(got[i][kind] for i in range(1, 6) for kind in ("email", "ip", "card", "phone"))
    assert personal_data(odd_docs.selectExpr("*", "1 as email")).count() == 12
    assert personal_data(no_docs).count() == 0


def test_places_of_all_matches(spark):
    texts = ["", "none", "a1b22c333", "1" * 5, "é1 😀22 " * 400, "7 " * 129]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", find_all(F.col("text"), "[0-9]+").alias("found"))
    for row in df.collect():
        text = texts[row.id]
        want = [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)]
        assert [tuple(s)[:3] for s in row.found] == want
        assert all(text[: s.start].endswith(s.before) and (s.before or not s.start) for s in row.found)


def test_very_many_matches_take_seconds(spark):
    text = " ".join(f"a{i}@b.org, 10.0.{i % 250}.1 and card {i:07d} 1;" for i in range(60_000)) + " a.b@c.de" * 140_000
    docs = spark.createDataFrame([(1, text, "src")], "doc_id long, text string, source string")
    began = time.monotonic()
    found = personal_data(docs).select(F.size("email"), F.size("ip")).first()
    assert tuple(found) == (200_000, 60_000)
    assert scan_secrets(docs, train_filter(starter_findings(spark)), ["doc_id"]).count() == 0
    assert time.monotonic() - began < 120


def test_numbers_near_telling_words_are_added(spark):
    texts = [f"my phone 001-555-{i:04d} ok" for i in range(40)] + [f"call +1 (017) 555-{i:04d}" for i in range(40)]
    texts += [f"in total 9{i:02d} 812 77{i:02d}3 units" for i in range(80)]
    got = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert all(len(r.number) == (r.doc_id < 40) for r in got)


def test_votes_of_better_labelers_count_more():
    # The first two agree with each other, the third votes at random.
    truth = estimate_truth({(1, 1, 0): 45, (1, 1, 1): 45, (0, 0, 0): 50, (0, 0, 1): 50, (1, 0, 1): 5, (0, 1, 0): 5})
    assert truth[1, 1, 0] > 0.9 and truth[0, 0, 1] < 0.1


def test_secrets_are_found_and_masked(spark, odd_docs, no_docs):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'set token = "{key}" here', f"commit {key}", "see default_template_handler_list2 in /home/user/project/config/file1", None, ""]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    model = train_filter(starter_findings(spark))
    found = scan_secrets(docs, model, ["doc_id"]).collect()
    assert [(r.doc_id, r.value, texts[0][r.start : r.end]) for r in found] == [(0, key, key)]
    masked = {r.doc_id: r.text for r in mask_secrets(docs, model).collect()}
    assert masked == {0: f'set token = "{MASK}" here', **dict(list(enumerate(texts))[1:])}
    assert mask_secrets(odd_docs, model).exceptAll(odd_docs).count() == 0
    assert mask_secrets(odd_docs, model).count() == 12 and mask_secrets(no_docs, model).count() == 0


def test_short_secrets_behind_telling_words(spark):
    # Made-up passwords.
    hidden = {
        "set password=Tr0ub4dor&3 now": "Tr0ub4dor&3",
        "see postgres://app:s3Kr!t9x@db.host/main": "s3Kr!t9x",
        'pwd: "qX7#pL2v".': "qX7#pL2v",
    }
    plain = ["password: required", "the token is missing", "secret = ${SECRET}"]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate([*hidden, *plain])], "doc_id long, text string, source string")
    got = [r.text for r in mask_secrets(docs, train_filter(starter_findings(spark))).orderBy("doc_id").collect()]
    assert got == [t.replace(secret, MASK) for t, secret in hidden.items()] + plain


def test_filter_on_findings_it_has_not_seen(spark):
    labelled = starter_findings(spark, 6000)
    model = train_filter(labelled.where("xxhash64(value) % 3 <> 0"))
    unseen = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(describe(labelled.where("xxhash64(value) % 3 = 0")))
    right = model.transform(unseen).selectExpr("avg(if((prediction = 1) = is_secret, 1, 0))").first()[0]
    assert right > 0.95
