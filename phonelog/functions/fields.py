"""Column expressions for the tab-separated log record layout.

A record is one non-empty text line, read by position:

    0  record serial (opaque)
    1  tel, the phone identifier (opaque; never trimmed or case folded)
    2  record time text, ``yyyy-MM-dd HH:mm:ss`` with optional fraction
    3+ optional fields (kept only inside the whole line)

Splitting follows the log's own rule: split at every tab and drop trailing
empty fields, so ``'a\\tb\\t'`` has two fields and a line of only tabs has
none. Leading and inner empty fields stay, and quotes are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key that collects records too short to carry the grouping field.
ERROR_KEY = "Error_Record"

# Row key family and qualifier of every history cell.
FAMILY = "f"
QUALIFIER = "q"


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of tab fields with trailing empty fields removed."""
    stripped = F.rtrim(line, F.lit("\t"))
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, "\t", -1)
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split record, null when absent."""
    return F.get(fields, index)


def tel_key(fields: Column) -> Column:
    """Key of the per-identifier report: field 1 as written, else the error key."""
    return F.coalesce(field(fields, 1), F.lit(ERROR_KEY))


def only_spaces(text: Column) -> Column:
    """True when ``text`` is one or more U+0020 spaces and nothing else."""
    return text.rlike(r"\A +\z")


def day_key(fields: Column) -> Column:
    """Key of the per-day report: field 2 up to its first space, not parsed.

    Records under three fields and records whose field 2 is only spaces go to
    the error key; an empty field 2, or one starting with a space, gives ''.
    """
    ts_text = field(fields, 2)
    return F.when(ts_text.isNull() | only_spaces(ts_text), F.lit(ERROR_KEY)).otherwise(
        F.substring_index(ts_text, " ", 1)
    )


def base_name(path: Column) -> Column:
    """Text after the last '/' of a file path."""
    return F.substring_index(path, "/", -1)


def is_hidden_file(path: Column) -> Column:
    """Files named '.*' (in progress) or '_*' (being copied), which readers skip."""
    return base_name(path).rlike(r"\A[._]")


def parent_dir(path: Column) -> Column:
    """The path of the directory holding a file (everything before the last '/')."""
    return F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1)


def delivery_day(path: Column) -> Column:
    """DATE named by the directory of a log file (``.../<yyyy-MM-dd>/<name>``)."""
    day_text = F.regexp_extract(path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\z", 1)
    return F.try_to_date(F.nullif(day_text, F.lit("")), "yyyy-MM-dd")


def parse_count(text: Column) -> Column:
    """BIGINT of a decimal integer with optional sign, null when not one."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
