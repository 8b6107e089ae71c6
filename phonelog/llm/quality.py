"""Quality rules for documents, run cheapest rejection first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import has_word, stored, table, words

# Rows on which the rules are timed, and how often each is judged there. They settle the order of the rules only, never a verdict.
SAMPLE = 1000
REPEATS = 20

# Marks that end a sentence or clause: Latin and Greek, Chinese and Japanese, Devanagari, Arabic and Urdu,
# Ethiopic, Armenian, Burmese, Khmer and Tibetan. Thai and Lao write none.
SENTENCE_MARKS = ".!?:;…。！？｡।॥؟۔።፧։՞၊။។།"

# What makes a document fail, on its text and the counts of text_counts().
RULES = {
    "symbols": "n_symbols > 0.3 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "repeated_lines": r"n_dup_lines > 0.4 * size(split(text, '\n'))",
    "capitals": "length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) > 0.4 * word_chars",
    "exclamations": "length(text) - length(replace(text, '!', '')) > 0.5 * n_words",
    "no_sentence": rf"not text rlike '[{SENTENCE_MARKS}\\p{{IsThai}}\\p{{IsLao}}]'",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of ``text`` (null: all 0).

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in windows of three that occur twice or
    more in the text. Columns with these names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = "coalesce(text, '')"
    counted = docs.drop(*made).withColumn("_words", words()).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.expr(rf"cast(length(translate({text}, ' \t\n\u000B\u000C\r', '')) as bigint)"),
            "n_symbols": F.expr(f"cast(length({text}) - length(translate({text}, '#*$%&|<>', '')) as bigint)"),
            "_lines": F.expr(rf"filter(split({text}, '\n'), line -> {has_word('line')})"),
            "_windows": F.expr(
                "if(size(_words) < 3, cast(array() as array<bigint>), transform(slice(_words, 1, size(_words) - 2),"
                " (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))))"
            ),
        }
    )
    # Equal windows become neighbours; texts without any skip the sort.
    counted = counted.withColumns(
        {
            "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"),
            "_sorted": F.expr("if(size(array_distinct(_windows)) = size(_windows), null, sort_array(transform(_windows, (h, i) -> struct(h, i))))"),
        }
    )
    repeated = "sort_array(filter(transform(_sorted, (w, j) -> if(w.h = get(_sorted, j - 1).h or w.h = get(_sorted, j + 1).h, w.i, null)), p -> p is not null))"
    counted = counted.withColumn("_repeated", F.expr(repeated))
    covered = "aggregate(_repeated, struct(0L as n, -3 as last), (s, p) -> struct(s.n + least(3, p - s.last) as n, p as last), s -> s.n)"
    counted = counted.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long")))
    return counted.select(*docs.drop(*made).columns, *made)


def order_rules(docs: DataFrame, rules: dict[str, str], sample: int = SAMPLE) -> list[str]:
    """Rule names by documents rejected per second on a sample, highest first.

    A rule's time is what it adds to a job that only reads the texts. Each
    document is judged ``REPEATS`` times, so that this outweighs the noise.
    """
    some = stored(docs.limit(sample), "rule-sample").withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def judge(fails: str) -> tuple[int, float]:
        seconds = []
        for _ in range(3):
            began = time.perf_counter()
            rejected = some.agg(F.count_if(F.expr(fails))).first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, reading = judge("text is null")
    found = {name: judge(fails) for name, fails in rules.items()}
    # No rule is taken as faster than a thousandth of a second.
    worth = {name: rejected / max(seconds - reading, 0.001) for name, (rejected, seconds) in found.items()}
    return sorted(rules, key=worth.get, reverse=True)


def apply_rules(docs: DataFrame, rules: dict[str, str] = RULES, order: list[str] | None = None) -> DataFrame:
    """Add ``rejected_by``: the first rule that a document fails, null if it passes all.

    Once a rule rejects a document, later ones are not evaluated for it. A
    rule that gives null does not reject. Whether a document is rejected
    doesn't depend on the order.
    """
    verdict: Column = F
    for name in order or rules:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    return docs.withColumn("rejected_by", verdict if rules else F.lit(None).cast("string"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = text_counts(docs).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    order = order_rules(text_counts(docs.limit(SAMPLE)), RULES)
    # Documents that fail the base need no further rule.
    judged = apply_rules(counted, {"base": "base_failed", **RULES}, ["base", *order])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.isnull("rejected_by").alias("kept")
    )
