"""Secrets left in texts: candidates by pattern, false alarms removed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import bind, find_all, reached, stored, table

# Long runs of the characters that keys and tokens are made of.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
# Values of any length: behind a telling word, or behind the user in a URL.
TELLING = (
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private)[_-]?key)[\w-]{0,20}+(?:\x20(?:key|code|token|phrase))?+[\"']?+"
    r"(?:\s{0,9}+(?:=>|:=|[:=])\s{0,9}+|\s{1,9}+is\s{1,9}+|\s{1,9}+(?=[^\s\"'<>;,:=]*[0-9]))[\"']?+"
)
USER = r"://[^\s/:@]{0,100}+:"
# A quoted value ends at its quote, others before white space and closing marks.
VALUE = r"(?:(?<=\")[^\"\r\n]++|(?<=')[^'\r\n]++|(?<![\"'])[^\s\"'<>;,]*[^\s\"'<>;,.)\]}]\}?)"
NAMED = rf"(?:{TELLING}{VALUE}|{USER}[^\s/]+(?=@))"
MASK = "[secret]"
# Shorter secrets may be ordinary words elsewhere in a text.
LONG = 16
# Fragments of ordinary names: a candidate made of them is no secret.
DICTIONARY = """about account action address admin after all and api app array base before block body button cache call
change check class client code color column config content control count create data date debug default delete
document element error event example export field file filter first format from function get group handler header
home html http image import index info input item java key last left length level library line link list load local
login main make manager map message method model module name new node null number object option order output package
page param parse path plugin point print process product project property public query read release remove report
request reset response result return right root row script search select server service session set size source start
state status string style system table target template test text the time title tree type update user util value
version view width window with word write""".split()
NEAR_SECRET = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api_?key|access|auth|credential|bearer|private)[\w-]*[\"']?\s*(?:[:=]|=>)?\s*[\"']?$"
NEAR_OTHER = r"(?i)(?:sha\d*|md5|commit|checksum|digest|hash|revision|uuid|integrity|etag|version|href|src)[\w-]*[\"']?\s*(?:[:=-]|=>)?\s*[\"']?$"
EXAMPLE_PATH = r"(?i)(?:test|example|sample|fixture|mock|docs?)(?:s?[/._-]|$)"
FEATURES = ("length", "transitions", "digits", "coverage", "slashes", "example_path", "near_secret", "near_other")


def describe(findings: DataFrame) -> DataFrame:
    """Add the features of ``value``, of the text ``before`` it and of the document's ``path``."""
    letters, value = "abcdefghijklmnopqrstuvwxyz", F.col("value")
    kinds = F.translate(value, letters + letters.upper() + "0123456789", "a" * 26 + "A" * 26 + "0" * 10)
    changes = F.length(F.regexp_replace(kinds, r"(.)\1++", "$1")) - 1
    uncovered = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    size = F.length(value)
    flag = lambda column, pattern: F.coalesce(F.rlike(column, F.lit(pattern)), F.lit(False)).cast("double")
    return findings.withColumns(
        {
            "length": size.cast("double"),
            "transitions": changes / size,
            "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
            "coverage": 1 - F.length(uncovered) / size,
            "slashes": (size - F.length(F.translate(value, "/_-", ""))) / size,
            "example_path": flag(F.col("path"), EXAMPLE_PATH),
            "near_secret": flag(F.col("before"), NEAR_SECRET),
            "near_other": flag(F.col("before"), NEAR_OTHER),
        }
    )


def starter_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Made-up labelled findings to begin with: ``value, before, path, is_secret``.

    Half are random keys in hexadecimal or base 64, mostly behind a word such
    as token. The others are names, paths, numbers, filler and checksums,
    mostly behind words that announce them. Half as many again are short
    values behind words such as password.
    """
    pick = lambda choices, salt: F.element_at(F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(choices))) + 1).cast("int"))
    cut = lambda text, salt: F.substring(text, F.lit(1), (20 + F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(24))).cast("int"))
    random = F.sha2(F.concat(F.lit("finding "), F.col("id").cast("string")), 256)
    secret = F.when(F.col("id") % 4 == 0, cut(random, 1)).when(F.col("id") % 4 == 2, cut(F.regexp_replace(F.base64(F.unhex(random)), "=", ""), 2))
    name = F.concat(F.concat_ws("_", *[pick(DICTIONARY, salt) for salt in (3, 4, 5, 6)]), pick(["", "2", "10", "_v3"], 13))
    other = (
        F.when(F.col("id") % 10 == 1, name)
        .when(F.col("id") % 10 == 3, F.concat(F.lit("/"), F.translate(name, "_", "/")))
        .when(F.col("id") % 10 == 5, F.translate(cut(random, 7), "abcdef", "123456"))
        .when(F.col("id") % 10 == 7, F.repeat(pick(["x", "=", "-", "ab", "0"], 8), 20))
        .otherwise(F.substring(random, 1, 40))
    )
    cues = ['token = "', "secret: ", "password=", "api_key = '", "Authorization: Bearer ", "access_key: ", "with ", "is "]
    checks = ["commit ", "sha256:", "checksum ", "md5 = ", "revision "]
    plain = ["see ", "the ", "in ", "of ", "<a href=", "version "]
    before = F.when(F.col("id") % 2 == 0, pick(cues, 9)).when(F.col("id") % 10 == 9, pick(checks, 10)).otherwise(pick(plain, 11))
    path = pick(["src/main", "conf/app", "web", "docs/readme", "tests/data"], 12)
    long = spark.range(rows).select(F.coalesce(secret, other).alias("value"), before.alias("before"), path.alias("path"), (F.col("id") % 2 == 0).alias("is_secret"))
    # Behind a telling word: passwords, and words, calls and placeholders that are none.
    mixed = F.base64(F.unhex(random))
    part = lambda start, salt: F.substring(mixed, F.lit(start), (3 + F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(5))).cast("int"))
    mark, number = pick(["", "!", "&", "#", "$", "-", "."], 14), F.pmod(F.xxhash64("id", F.lit(15)), F.lit(9999)).cast("string")
    foreign = F.translate(F.substring(random, F.lit(9), (3 + F.pmod(F.xxhash64("id", F.lit(24)), F.lit(7))).cast("int")), "0123456789", "ghilmnorst")
    word = F.when(F.xxhash64("id", F.lit(25)) % 2 == 0, foreign).otherwise(pick([*DICTIONARY, "required", "none", "missing", "your"], 16))
    password = F.when(F.col("id") % 4 == 0, F.concat(part(1, 17), mark, part(20, 18))).when(F.col("id") % 4 == 2, F.concat(F.initcap(F.substring(random, 1, 5)), word, mark, number))
    none = (
        F.when(F.col("id") % 10 == 1, word)
        .when(F.col("id") % 10 == 3, F.concat(word, F.lit("."), pick(DICTIONARY, 19), F.lit("()")))
        .when(F.col("id") % 10 == 5, F.concat(F.lit("${"), F.upper(word), F.lit("}")))
        .when(F.col("id") % 10 == 7, F.concat_ws("_", word, pick(DICTIONARY, 20), pick(DICTIONARY, 21)))
        .otherwise(pick(["********", "xxxxxx", "...", "null", "None", "True", "0", "12"], 22))
    )
    cue = pick(["password=", "pwd: ", 'secret = "', "password is ", "postgres://app:", "token: "], 23)
    return long.union(spark.range(rows // 2).select(F.coalesce(password, none), cue, path, F.col("id") % 2 == 0))


def train_filter(labelled: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """A random forest on labelled findings (``value, before, path, is_secret``)."""
    rows = describe(labelled).withColumn("label", F.col("is_secret").cast("double"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("features", "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(rows)


def scan_secrets(docs: DataFrame, model: RandomForestClassificationModel, keys: list[str], path: str = "source") -> DataFrame:
    """One row per secret: the columns ``keys`` of its row, ``start, end`` (code points), ``value, score``.

    Candidates are runs of 16 or more key characters with a digit or mixed
    case, and values of any length behind a telling word or a user in a URL. Those that the forest gives a score below one half are false
    alarms. Null texts have none; equal rows give equal findings.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.filter(find_all(text, CANDIDATE), lambda s: F.rlike(s["value"], F.lit("[0-9]|[a-z][A-Z]")))
    prefix = lambda s: F.length(F.regexp_extract(s["value"], f"^(?:{TELLING}|{USER})", 0))
    # The telling word belongs to what stands before the value.
    cut = lambda s, n: F.struct(
        (s["start"] + n).alias("start"),
        s["end"].alias("end"),
        F.substring(s["value"], n + 1, F.length(s["value"])).alias("value"),
        F.substring(F.concat(s["before"], F.left(s["value"], n)), -40, 40).alias("before"),
    )
    named = F.transform(find_all(text, NAMED), lambda s: bind(prefix(s), lambda n: cut(s, n)))

    def without_named(named: Column) -> Column:
        """A run that is such a value, or its word and the value, is no candidate of its own."""

        def alone(starts: Column) -> Column:
            # Of the values that start inside a run, only the last can reach its end.
            last = lambda s: F.get(named, reached(starts, F.least(s["end"], s["start"] + LONG) - 1) - 1)
            same = lambda s, n: F.coalesce((n["start"] >= s["start"]) & (n["end"] >= s["end"]), F.lit(False))
            return F.filter(spans, lambda s: ~same(s, last(s)))

        return F.concat(named, bind(F.transform(named, lambda n: n["start"]), alone))

    found = bind(named, without_named)
    rows = docs.select(*[F.col(k).alias(f"key_{k}") for k in keys], F.col(path).cast("string").alias("path"), F.explode(found).alias("span"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(describe(rows.select("*", "span.*").drop("span")))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1]).where("score >= 0.5")
    return scored.select(*[F.col(f"key_{k}").alias(k) for k in keys], "start", "end", "value", "score")


def mask_secrets(docs: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; all rows and columns stay."""
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    found = stored(scan_secrets(keyed, model, ["doc_id", "_hash"]), "secrets")
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "value")))
    found = found.groupBy("doc_id", "_hash").agg(spans.alias("_secrets")).toDF("_doc", "_text", "_secrets")
    both = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_text")), "left")

    def hide(done: Column, span: Column) -> Column:
        between = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.when(span["start"] >= done["at"], between).otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.aggregate("_secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), hide, rest)
    # Long ones are hidden wherever they stand; longest first, so that none is cut by a shorter one inside it.
    long = F.array_distinct(F.transform(F.filter("_secrets", lambda s: F.length(s["value"]) >= LONG), lambda s: s["value"]))
    long = F.array_sort(long, lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(long, clean, lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    return both.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in the documents, with its place and score."""
    model = train_filter(starter_findings(spark))
    found = scan_secrets(table(spark, tables_dir, "documents"), model, ["doc_id"])
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")
