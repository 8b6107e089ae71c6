"""Personal data in texts: exact patterns, and a classifier taught by weak votes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import bind, find_all, reached, stored, table

# Quantifiers don't give back what they took, and matches start where a run
# starts, so that very long runs take linear time. \G is the end of the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Other groups of digits that may be somebody's number.
LOOSE = r"(?<![0-9A-Za-z+.,-])[0-9](?:[\x20./()-]?[0-9]){6,}+"

# Votes on a candidate: its shape, what it starts with, and the words before it.
SHAPE = r"^(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:[0-9]{4}[ -]?){3}[0-9]{4}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})$"
# Card issuers' first digits, and dialling codes.
GAZETTEER = r"^(?:\+|3[47]|4|5[1-5]|6011|65|001|0033|0034|0039|0044|0049)"
CONTEXT = r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|card|visa|born|birth|passport|ssn|account|iban|telefon|karte|geboren|carte|tarjeta|contact)\b"
VOTES = ("shape", "gazetteer", "context")
FEATURES = (*VOTES, "digits", "separators")
# Candidates that the classifier is fitted on at most; votes are counted over all.
TRAINING_ROWS = 20_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check of card numbers."""
    reverse = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(value)).otherwise(False)
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def exact_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind, leftmost first and without overlap."""
    return F.filter(find_all(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))


def _candidate(span: Column, exact: bool = False) -> Column:
    """A span with its votes (0 or 1) and features."""
    value, before = span["value"], span["before"]
    digits = F.length(_digits(value))
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        (F.lit(exact) | F.rlike(value, F.lit(SHAPE))).cast("double").alias("shape"),
        F.rlike(value, F.lit(GAZETTEER)).cast("double").alias("gazetteer"),
        F.rlike(before, F.lit(CONTEXT)).cast("double").alias("context"),
        digits.cast("double").alias("digits"),
        (F.length(value) - digits).cast("double").alias("separators"),
    )


def estimate_truth(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a candidate is personal data, for each combination of votes.

    Expectation-maximisation over the labelers' unknown reliabilities: how
    often each votes for true and for false candidates. The first guess is
    that two votes make a candidate likely true.
    """
    truth = {votes: 0.9 if sum(votes) >= 2 else 0.1 for votes in counts}
    for _ in range(rounds):
        # One imagined vote of each kind keeps the rates away from 0 and 1.
        yes = sum(n * truth[v] for v, n in counts.items())
        no = sum(counts.values()) - yes
        hit = [(1 + sum(n * truth[v] * v[i] for v, n in counts.items())) / (2 + yes) for i in range(len(VOTES))]
        slip = [(1 + sum(n * (1 - truth[v]) * v[i] for v, n in counts.items())) / (2 + no) for i in range(len(VOTES))]
        for votes in counts:
            a = (1 + yes) * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
            b = (1 + no) * math.prod(s if v else 1 - s for v, s in zip(votes, slip))
            truth[votes] = a / (a + b)
    return truth


def fit_classifier(found: DataFrame) -> Callable[[Column], Column] | None:
    """A condition on a candidate struct, or None if the votes call all candidates alike.

    The exact cards and phone numbers (``found.sure``) are candidates too,
    so that the labelers are judged on numbers that are personal. Counts of
    the votes on all candidates give each combination its probability. A logistic regression then learns it from
    the features, with every candidate once as true and once as false,
    weighted by that probability.
    """
    candidates = found.select(F.explode(F.concat("sure", "loose")).alias("c")).select("c.*")
    counts = {tuple(int(row[v]) for v in VOTES): row["count"] for row in candidates.groupBy(*VOTES).count().collect()}
    truth = estimate_truth(counts) if counts else {}
    if not truth or max(truth.values()) < 0.5 or min(truth.values()) >= 0.5:
        return None
    likely = F.lit(0.0)
    for votes, probability in truth.items():
        same = [F.col(name) == value for name, value in zip(VOTES, votes)]
        likely = F.when(same[0] & same[1] & same[2], probability).otherwise(likely)
    rows = candidates.limit(TRAINING_ROWS).withColumn("likely", likely)
    likelihood = lambda label, weight: F.struct(F.lit(label).alias("label"), weight.alias("weight"))
    both = F.array(likelihood(1.0, F.col("likely")), likelihood(0.0, 1 - F.col("likely")))
    rows = rows.withColumn("as", F.explode(both))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select(*FEATURES, "as.*"))
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25).fit(rows)
    return lambda c: sum((c[f] * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept))) > 0


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with one array of spans ``start, end`` for each exact kind and for ``number``.

    ``number`` holds further groups of digits that the classifier takes for
    personal; none overlaps an exact span. A null text has no spans. Columns
    with the names of the kinds are replaced.
    """
    kinds, text = list(PATTERNS), F.coalesce("text", F.lit(""))
    kept = docs.drop(*kinds, "number", "loose", "sure").columns
    digit = F.rlike(text, F.lit("[0-9]"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    # Most texts have neither an at sign nor a digit, and cost one look.
    hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    spans = [F.when(hint.get(k, digit), exact_spans(text, k)).otherwise(none).alias(k) for k in kinds]
    found = docs.select(*kept, *spans, F.when(digit, find_all(text, LOOSE)).otherwise(none).alias("loose"))
    exact = lambda end: F.sort_array(F.transform(F.concat(*kinds), lambda span: span[end]))

    def apart(starts: Column, ends: Column) -> Column:
        """Spans that overlap none: as many start before their end as end before their start."""
        return F.filter("loose", lambda span: reached(starts, span["end"] - 1) == reached(ends, span["start"]))

    loose = bind(exact("start"), lambda starts: bind(exact("end"), lambda ends: apart(starts, ends)))
    loose = F.transform(loose, lambda span: _candidate(span))
    sure = F.transform(F.concat("card", "phone"), lambda span: _candidate(span, exact=True))
    found = stored(found.withColumns({"loose": loose, "sure": sure}).drop("text"), "personal-data")
    personal = fit_classifier(found)
    return found.withColumn("number", F.filter("loose", personal) if personal else F.slice("loose", 1, 0)).drop("loose", "sure")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))

    def places(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    def listed(kinds: list[str]) -> Column:
        return F.concat_ws(",", *map(places, kinds))

    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed([*PATTERNS]), 256).alias("base_sha256"), listed([*PATTERNS, "number"]).alias("spans"))
