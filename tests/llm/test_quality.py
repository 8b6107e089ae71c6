from __future__ import annotations

import re
from collections import Counter

from phonelog.llm.quality import RULES, apply_rules, order_rules, text_counts


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_version(spark, odd_rows):
    texts = [row[1] for row in odd_rows] + ["a b c a b c d\n\n#a\n#a\n \n \nfff fff f", "off\ftuff f", "x y z x y z x y", "a a a a"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for row in text_counts(docs).collect():
        assert tuple(row)[2:] == brute_force(texts[row.doc_id]), texts[row.doc_id]


def test_verdicts_do_not_depend_on_the_order(odd_docs, no_docs):
    counted = text_counts(odd_docs)
    order = order_rules(counted, RULES)
    assert sorted(order) == sorted(RULES)
    verdicts = [
        sorted((str(r.doc_id), r.n_words, r.rejected_by is None) for r in apply_rules(counted, RULES, names).collect()) for names in (order, order[::-1])
    ]
    assert verdicts[0] == verdicts[1]
    assert apply_rules(text_counts(no_docs)).count() == 0


def test_junk_is_rejected_and_prose_kept(spark):
    prose = " ".join(f"This is sentence number {i} of a plain text about the river." for i in range(9))
    texts = [prose, prose.upper(), prose.replace(" ", "$$$ "), prose.replace(" ", "!! "), "\n".join(["Same line again."] * 20)]
    got = apply_rules(text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))).collect()
    assert [r.rejected_by for r in sorted(got)] == [None, "capitals", "symbols", "exclamations", "repeated_lines"]


def test_prose_of_other_scripts_is_kept(spark):
    # Made-up sentences, each repeated.
    hindi, urdu, thai, none = "नदी के पास एक गाँव है। ", "دریا کے پاس گاؤں ہے۔ ", "มี หมู่บ้าน อยู่ ใกล้ แม่น้ำ ", "list of words without any end "
    docs = spark.createDataFrame(list(enumerate(text * 9 for text in (hindi, urdu, thai, none))), "doc_id int, text string")
    got = apply_rules(text_counts(docs), {"no_sentence": RULES["no_sentence"]}).collect()
    assert [r.rejected_by for r in sorted(got)] == [None, None, None, "no_sentence"]


def test_of_rules_that_reject_alike_the_cheaper_goes_first(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('some words ', 200) as text")
    dear = "length(" + "sha2(" * 20 + "text" + ", 512)" * 20 + ") > 0"
    assert order_rules(docs, {"never": "text is null", "dear": dear, "cheap": "length(text) > 0"}) == ["cheap", "dear", "never"]
