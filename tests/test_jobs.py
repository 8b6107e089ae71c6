"""File-level behaviour of the report jobs and the log and report sources."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from phonelog.sources.lines import scan_lines

# Made-up log lines with malformed records of every kind.
FIXTURE_LINES = [
    "1\tAAA\t2016-08-19 22:51:32.0",
    "2\tAAA\t2016-08-19 22:51:32.9\tx",
    "3\tAAA\t2016-08-20 00:00:00",
    "4\tBBB\t2016-08-20",
    "",
    " ",
    "7",
    "8\tBBB",
    "9\tBBB\t",
    "10\t\t",
    "\t\t\t",
    "12\t\t2016-08-19 01:02:03",
    "13\tCCC\t\tx",
    "14\tCCC\t   ",
    "15\tCCC\t 2016-08-19 01:02:03",
    "16\tDDD\t2016-13-32 25:61:61",
    "17\tDDD\t2016-8-9 1:2:3",
    "18\tDDD\t2016-08-19T22:51:32",
    "19\tError_Record\tgarbage",
    '20\t"电话"\t2016-08-19 10:00:00',
]

TEL_REPORT = 'Error_Record\t5\nAAA\t3\nBBB\t3\nCCC\t3\nDDD\t3\n\t1\n"电话"\t1\n'
DAY_REPORT = (
    "Error_Record\t7\n2016-08-19\t4\n\t2\n2016-08-20\t2\n"
    "2016-08-19T22:51:32\t1\n2016-13-32\t1\n2016-8-9\t1\ngarbage\t1\n"
)


def write_log(path: str, lines: list[str], ending: str = "\n", final: bool = True) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = ending.join(lines) + (ending if final else "")
    if path.endswith(".gz"):
        with gzip.open(path, "wb") as handle:
            handle.write(text.encode("utf-8"))
    else:
        with open(path, "wb") as handle:
            handle.write(text.encode("utf-8"))
    return path


def report_text(out: str) -> str:
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_line_endings_compression_and_hidden_files(spark, workdir):
    day = os.path.join(workdir, "logs", "2025-03-01")
    write_log(os.path.join(day, "lf.log"), ["a", "", "b"])
    write_log(os.path.join(day, "crlf.log"), ["c", "", "d"], "\r\n")
    write_log(os.path.join(day, "cr.log"), ["e", "", "f"], "\r")
    write_log(os.path.join(day, "nofinal.log"), ["g", "h"], final=False)
    write_log(os.path.join(day, "zipped.log.gz"), ["i", "j"])
    write_log(os.path.join(day, ".inprogress.log.tmp"), ["hidden1"])
    write_log(os.path.join(day, "_copying.log"), ["hidden2"])
    got = sorted(r.line for r in scan_lines(spark, day).collect())
    assert got == sorted(["a", "", "b", "c", "", "d", "e", "", "f", "g", "h", "i", "j"])
