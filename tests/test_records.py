"""Record operators on hand-made edge-case lines."""

from __future__ import annotations

import datetime as dt

import pytest

from phonelog.operators.analysis import log_totals
from phonelog.operators.records import log_records, with_record_keys, with_verdict

T = dt.datetime

# Made-up log lines covering the tab rule, the error buckets and the lenient
# time parse: (line, tel key, day key, parsed time or reject reason).
EDGE_LINES = [
    ("1\tAAA\t2016-08-19 22:51:32.0", "AAA", "2016-08-19", T(2016, 8, 19, 22, 51, 32)),
    ("2\tAAA\t2016-08-19 22:51:32.9\tx", "AAA", "2016-08-19", T(2016, 8, 19, 22, 51, 32)),
    ("3\tAAA\t2016-08-20 00:00:00", "AAA", "2016-08-20", T(2016, 8, 20, 0, 0, 0)),
    ("4\tBBB\t2016-08-20", "BBB", "2016-08-20", "bad_timestamp"),
    ("", None, None, None),
    (" ", "Error_Record", "Error_Record", "too_few_fields"),
    ("7", "Error_Record", "Error_Record", "too_few_fields"),
    ("8\tBBB", "BBB", "Error_Record", "too_few_fields"),
    ("9\tBBB\t", "BBB", "Error_Record", "too_few_fields"),
    ("10\t\t", "Error_Record", "Error_Record", "too_few_fields"),
    ("\t\t\t", "Error_Record", "Error_Record", "too_few_fields"),
    ("12\t\t2016-08-19 01:02:03", "", "2016-08-19", "empty_key"),
    ("13\tCCC\t\tx", "CCC", "", "bad_timestamp"),
    ("14\tCCC\t   ", "CCC", "Error_Record", "bad_timestamp"),
    ("15\tCCC\t 2016-08-19 01:02:03", "CCC", "", T(2016, 8, 19, 1, 2, 3)),
    ("16\tDDD\t2016-13-32 25:61:61", "DDD", "2016-13-32", T(2017, 2, 2, 2, 2, 1)),
    ("17\tDDD\t2016-8-9 1:2:3", "DDD", "2016-8-9", T(2016, 8, 9, 1, 2, 3)),
    ("18\tDDD\t2016-08-19T22:51:32", "DDD", "2016-08-19T22:51:32", "bad_timestamp"),
    ("19\tError_Record\tgarbage", "Error_Record", "garbage", "bad_timestamp"),
    ('20\t"电话"\t2016-08-19 10:00:00', '"电话"', "2016-08-19", T(2016, 8, 19, 10, 0, 0)),
    ("21\tEEE\t2016- 8- 9 1: 2: 3", "EEE", "2016-", T(2016, 8, 9, 1, 2, 3)),
    ("22\tEEE\t2016-08-19 22:51:32123", "EEE", "2016-08-19", "bad_timestamp"),
    ("24\tEEE\t2016-08-19 22:51:321", "EEE", "2016-08-19", T(2016, 8, 19, 22, 56, 21)),
    ("23\tEEE\t2016-08-19  22:51:32abc", "EEE", "2016-08-19", T(2016, 8, 19, 22, 51, 32)),
]


@pytest.fixture()
def edge(spark):
    rows = [("logs/2016-08-20/a.log", line) for line, *_ in EDGE_LINES]
    return spark.createDataFrame(rows, "src_file string, line string")


def test_split_fields_follow_the_tab_rule(spark):
    lines = spark.createDataFrame(
        [("f", "a\tb\t"), ("f", "a\t\tc"), ("f", "\t\t\t"), ("f", " "), ("f", '"q"\tx')],
        "src_file string, line string",
    )
    got = {r.line: list(r.fields) for r in log_records(lines).collect()}
    assert got == {
        "a\tb\t": ["a", "b"],
        "a\t\tc": ["a", "", "c"],
        "\t\t\t": [],
        " ": [" "],
        '"q"\tx': ['"q"', "x"],
    }


def test_report_keys(edge):
    got = {r.line: (r.tel_key, r.day_key) for r in with_record_keys(log_records(edge)).collect()}
    want = {line: (tel, day) for line, tel, day, _ in EDGE_LINES if line}
    assert got == want


def test_times_and_reject_reasons(edge):
    got = {r.line: (r.ts, r.reject_reason) for r in with_verdict(log_records(edge)).collect()}
    for line, _, _, outcome in EDGE_LINES:
        if not line:
            assert line not in got
            continue
        ts, reason = got[line]
        if isinstance(outcome, dt.datetime):
            assert ts == outcome, line
            assert reason in (None, "empty_key"), line
        else:
            assert reason == outcome, line


def test_epoch_millis_in_utc_and_new_york(spark):
    lines = spark.createDataFrame(
        [
            ("f", "1\tA\t2016-08-19 22:51:32.0"),
            ("f", "2\tA\t2025-03-09 01:59:59"),
            ("f", "3\tA\t2025-03-09 02:30:00"),
            ("f", "4\tA\t2025-03-09 03:00:00"),
        ],
        "src_file string, line string",
    )
    utc = {r.line[0]: r.ts_millis for r in with_verdict(log_records(lines)).collect()}
    ny = {r.line[0]: r.ts_millis for r in with_verdict(log_records(lines), "America/New_York").collect()}
    assert utc["1"] == 1471647092000
    assert ny["1"] == 1471647092000 + 4 * 3600_000
    assert ny["2"] == int(dt.datetime(2025, 3, 9, 6, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    # 02:30 does not exist in New York on that day; it reads as 02:30 at -05:00.
    assert ny["3"] == int(dt.datetime(2025, 3, 9, 7, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert ny["4"] == int(dt.datetime(2025, 3, 9, 7, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_millis_do_not_depend_on_the_session_zone(spark):
    lines = spark.createDataFrame(
        [("f", "3\tA\t2025-03-09 02:30:00"), ("f", "1\tA\t2016-08-19 22:51:32")],
        "src_file string, line string",
    )
    before = sorted((r.line, r.ts_millis) for r in with_verdict(log_records(lines), "America/New_York").collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted((r.line, r.ts_millis) for r in with_verdict(log_records(lines), "America/New_York").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_delivery_check_fails_on_a_report_that_does_not_add_up(spark):
    lines = spark.createDataFrame([("logs/2016-08-20/a", "1\tA\t2016-08-20 00:00:00"), ("logs/2016-08-20/a", "x")], "src_file string, line string")
    assert log_totals(lines).first().n_records == 2
    faulty = spark.createDataFrame([("A", 1)], "key string, cnt long")
    with pytest.raises(Exception, match="report totals differ"):
        log_totals(lines, day_report=faulty).collect()
