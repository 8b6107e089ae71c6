"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.sources.storage import scratch_path, stored

__all__ = ["bind", "find_all", "has_word", "reached", "scratch_path", "stored", "table", "words"]

# Numbers that are added up together.
BLOCK = 128

# Between words stand only the six ASCII white-space characters.


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _white(text: str = "text") -> str:
    """SQL for ``text`` without white space at its ends, an empty text if null."""
    return rf"btrim(coalesce({text}, ''), ' \t\n\u000B\u000C\r')"


def words(text: str = "text") -> Column:
    """The words of a text; none for a null text."""
    return F.expr(rf"if({_white(text)} = '', cast(array() as array<string>), split({_white(text)}, '[ \\t-\\r]+'))")


def has_word(text: str) -> str:
    """SQL that tells whether a text holds a word."""
    return f"{_white(text)} <> ''"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever loop it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def reached(ascending: Column, value: Column) -> Column:
    """How many numbers of an ascending array are at most ``value``, by binary search."""
    step = lambda at, size: F.when(F.get(ascending, at + size - 1) <= value, at + size).otherwise(at)
    return F.aggregate(F.array(*[F.lit(1 << bit) for bit in range(30, -1, -1)]), F.lit(0), step)


def running_sums(numbers: Column) -> Column:
    """The sum of an INT array up to each of its places.

    Loops over arrays copy what they gather at every step. So sums run within
    blocks of ``BLOCK`` numbers, and then over the blocks.
    """
    more = lambda sums, number: F.concat(sums, F.array(F.element_at(sums, -1) + number))
    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))

    def whole(inner: Column) -> Column:
        last = F.transform(starts, lambda start: F.get(inner, F.least(start + (BLOCK - 1), F.size(inner)) - 1))
        before = F.aggregate(last, F.array(F.lit(0)), more)
        return bind(before, lambda before: F.transform(inner, lambda total, at: total + F.get(before, F.floor(at / BLOCK).cast("int"))))

    sums = lambda block: F.slice(F.aggregate(block, F.array(F.lit(0)), more), 2, BLOCK)
    return bind(F.flatten(F.transform(starts, lambda start: sums(F.slice(numbers, start, F.lit(BLOCK))))), whole)


def find_all(text: Column, pattern: str) -> Column:
    """Every match of a pattern from left to right, as structs ``start, end, value, before``.

    Places are in code points; ``before`` is the text of up to 40 characters
    that ends where the match starts, and reaches back over one earlier match
    at most. Spark has no function that gives the places of all matches. They
    follow from the lengths of the matches and of the pieces between them.
    """

    def places(values: Column, gaps: Column) -> Column:
        def span(value: Column, at: Column, ends: Column) -> Column:
            near = F.concat(F.coalesce(F.get(values, at - 1), F.lit("")), F.get(gaps, at))
            end = F.get(ends, at)
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), F.substring(near, -40, 40).alias("before"))

        sizes = F.transform(values, lambda value, at: F.length(F.get(gaps, at)) + F.length(value))
        ends = bind(sizes, running_sums)
        return bind(ends, lambda ends: F.transform(values, lambda value, at: span(value, at, ends)))

    pieces = F.split(text, pattern, -1)
    some = lambda values: F.when(F.size(values) > 0, bind(pieces, lambda gaps: places(values, gaps)))
    found = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), some)
    return F.coalesce(found, F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))
