"""Erased identifiers, undone loads, sessions and weekly features. The log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from phonelog.operators.analysis import tel_sessions
from phonelog.operators.records import accepted_records

T = dt.datetime
CUTOFF = T(2025, 4, 1)
LOG = [
    ("logs/a.log", "1\told\t2025-03-01 10:00:00"),
    ("logs/a.log", "2\told\tno time"),
    ("logs/a.log", "3\told"),
    ("logs/a.log", "4\tnew\t2025-04-01 00:00:00"),
    ("logs/a.log", "5\tstored\t2025-03-01 10:00:00"),
    ("logs/a.log", "6\ttimeless\tno time"),
    ("logs/a.log", "short"),
    ("logs/a.log", ""),
    ("logs/.b.log", "7\told\t2025-05-01 10:00:00"),
]
STORED = [("x", "8\tstored\t2025-04-02 10:00:00"), ("x", "9\tgone\t2025-02-01 10:00:00")]


def lines(spark, rows):
    return spark.createDataFrame(rows, "src_file string, line string")


def test_sessions_end_after_more_than_the_pause(spark):
    times = ["09:59:59", "10:29:59", "10:59:59", "11:30:00", "11:30:00"]
    rows = [(f"{i}", f"0\tA\t2025-03-01 {time}") for i, time in enumerate(times)] + [("x", "0\tB\t1969-12-31 23:50:00"), ("x", "0\tB\t1970-01-01 00:10:00")]
    got = tel_sessions(accepted_records(lines(spark, rows))).collect()
    assert sorted(map(tuple, got)) == [
        ("A", T(2025, 3, 1, 9, 59, 59), T(2025, 3, 1, 10, 59, 59), 3),
        ("A", T(2025, 3, 1, 11, 30), T(2025, 3, 1, 11, 30), 2),
        ("B", T(1969, 12, 31, 23, 50), T(1970, 1, 1, 0, 10), 2),
    ]
