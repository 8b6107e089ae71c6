"""Lenient record-time parsing and time formatting.

The log's record time is read the way a lenient ``yyyy-MM-dd HH:mm:ss``
date parser reads it: from the start of the text, optional spaces, then
year '-' month '-' day, one or more spaces, hour ':' minute ':' second.
Spaces may follow each separator, every number has 1 to 4 ASCII digits,
the second must not be followed by another digit, and anything after the
second (such as a ``.0`` fraction) is ignored. Out-of-range fields roll over
into the next unit: month 13 is January of the next year, hour 24 the next
day. Bare dates, ``T`` separators and other text do not parse.

Everything here is built from Spark SQL expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a lenient record time; groups are year, month, day, hour,
# minute and second.
LENIENT_TIME_PATTERN = (
    r"\A *([0-9]{1,4})- *([0-9]{1,4})- *([0-9]{1,4}) +"
    r"([0-9]{1,4}): *([0-9]{1,4}): *([0-9]{1,4})(?![0-9])"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _floor_div(a: Column, b: int) -> Column:
    return (a - F.pmod(a, F.lit(b))) / b


def _days_from_civil(year: Column, month: Column) -> Column:
    """Days from 1970-01-01 to the first day of (year, month), proleptic Gregorian.

    ``month`` is 1-12 and ``year`` may be 0 or -1. The usual era arithmetic:
    years are counted from March, so leap days fall at the end of a year.
    """
    y = year - (month <= 2).cast("long")
    era = _floor_div(y, 400).cast("long")
    year_of_era = y - era * 400
    day_of_year = ((F.pmod(month + 9, F.lit(12)) * 153 + 2) / 5).cast("long")
    day_of_era = (
        year_of_era * 365
        + (year_of_era / 4).cast("long")
        - (year_of_era / 100).cast("long")
        + day_of_year
    )
    return era * 146097 + day_of_era - 719468


def lenient_seconds(text: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 of a lenient record time read as UTC, or null.

    The time is January 1 of its year, plus (month - 1) months, (day - 1)
    days and the hours, minutes and seconds, so every field rolls over like a
    lenient calendar (proleptic Gregorian). The regular expression runs once:
    it extracts the matched prefix, whose six numbers are split apart at the
    separators; the rest is integer arithmetic.
    """
    prefix = F.regexp_extract(text, LENIENT_TIME_PATTERN, 0)
    numbers = F.split(F.ltrim(prefix), "[^0-9]+")

    def part(i: int) -> Column:
        return F.get(numbers, i).try_cast("long")

    # No CASE around the arithmetic: an unmatched text splits into [''],
    # whose parts are null, so the result is null; and without a conditional
    # branch, Spark evaluates each repeated part once per row.
    months = part(1) - 1
    year = part(0) + _floor_div(months, 12).cast("long")
    month = F.pmod(months, F.lit(12)) + 1
    days = _days_from_civil(year, month) + part(2) - 1
    return days * 86400 + part(3) * 3600 + part(4) * 60 + part(5)


def from_epoch_seconds(seconds: Column) -> Column:
    """TIMESTAMP_NTZ of a count of seconds from 1970-01-01 00:00:00."""
    return F.expr(_EPOCH) + seconds * F.expr("INTERVAL '1' SECOND")


def lenient_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a lenient record time at whole seconds, or null."""
    return from_epoch_seconds(lenient_seconds(text))


def epoch_millis(ts: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of a whole-second wall-clock TIMESTAMP_NTZ read in ``zone``.

    Independent of the session time zone: the wall time is moved to UTC with
    ``convert_timezone`` (explicit source and target zones), then counted as
    days since 1970-01-01 plus the time of day, with no cast through the
    session zone. A wall time inside a daylight-saving gap is read with the
    offset before the gap (02:30 in a gap that skips 02:00-03:00 is the
    instant of 03:30 after it); a repeated wall time takes the earlier offset.
    """
    utc = ts if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    days = F.date_diff(F.to_date(utc), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc)
    return days * 86_400_000 + seconds.cast("bigint") * 1000


def slash_time(ts: Column) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` text of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), "-", "/")


def cell_header(row_key: Column, family: Column, qualifier: Column, ts: Column) -> Column:
    """Printable header of a history cell, as the store's console dump writes it.

    There is no space between the row key and ``family:``.
    """
    return F.concat(
        F.lit("rowKey: "),
        row_key,
        F.lit("family: "),
        family,
        F.lit(" qualifier: "),
        qualifier,
        F.lit(" timestamp: "),
        slash_time(ts),
    )
