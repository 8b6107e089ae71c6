"""Streaming jobs: restart from a checkpoint without loss or double counting."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from phonelog.streaming.counts import current_counts, start_count_stream
from phonelog.streaming.logs import read_latest
from phonelog.streaming.watermark import classify_timed, start_watermarked_stream, update_state, watermarked_day_counts
from tests.test_jobs import write_log
from tests.test_plans import plan_text

T = dt.datetime


def _set_mtime(path: str, when: dt.datetime) -> None:
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def _arrive(root: str, day: str, name: str, lines: list[str], when: dt.datetime) -> str:
    path = write_log(os.path.join(root, day, name), lines)
    _set_mtime(path, when)
    return path


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def _brute_force(steps):
    """Per date (kept, dropped) by replaying arrival steps one by one."""
    seen_max = None
    result = {}
    for _, times in sorted(steps.items()):
        watermark = None if seen_max is None else seen_max - dt.timedelta(hours=48)
        for ts in times:
            day = ts.date()
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            kept, dropped = result.get(day, (0, 0))
            if watermark is not None and end <= watermark:
                dropped += 1
            else:
                kept += 1
            result[day] = (kept, dropped)
        seen_max = max([seen_max] + times) if seen_max else max(times)
    return result


def test_watermark_matches_a_step_by_step_replay(spark, workdir):
    steps = {
        T(2025, 3, 2, 1): [T(2025, 3, 1, 10), T(2025, 3, 1, 23)],
        T(2025, 3, 5, 1): [T(2025, 3, 4, 12), T(2025, 3, 1, 5), T(2025, 3, 2, 23, 59, 59)],
        T(2025, 3, 6, 1): [T(2025, 3, 2, 12), T(2025, 3, 3, 0, 0, 0), T(2025, 3, 5, 1), T(2025, 3, 1, 8)],
        T(2025, 3, 9, 1): [T(2025, 3, 3, 1), T(2025, 3, 8, 0, 0, 0), T(2025, 3, 2, 5)],
        # The watermark here is exactly 2025-03-06 00:00, the end of March 5.
        T(2025, 3, 10, 1): [T(2025, 3, 5, 12), T(2025, 3, 6, 0, 0, 0)],
    }
    rows = []
    for i, (mtime, times) in enumerate(steps.items()):
        for j, ts in enumerate(times):
            rows.append((f"logs/x/f{i}.log", mtime, f"{j}\tT\t{ts:%Y-%m-%d %H:%M:%S}"))
    rows.append(("logs/x/f9.log", T(2025, 3, 9, 1), "bad\tT\tnot a time"))
    lines = spark.createDataFrame(rows, "src_file string, file_mtime timestamp_ntz, line string")
    want = _brute_force(steps)
    got = {r.day: (r.cnt, r.n_dropped) for r in watermarked_day_counts(lines).collect()}
    assert got == want
    assert any(dropped for _, dropped in want.values())

    root = os.path.join(workdir, "logs")
    for i, (mtime, times) in enumerate(steps.items()):
        _arrive(root, "x", f"f{i}.log", [f"{j}\tT\t{ts:%Y-%m-%d %H:%M:%S}" for j, ts in enumerate(times)], mtime)
    out, checkpoint = os.path.join(workdir, "state"), os.path.join(workdir, "checkpoint")
    _run(start_watermarked_stream(spark, root, out, checkpoint, 1, available_now=True))
    state = read_latest(spark, out)
    assert {r.day: (r.cnt, r.n_dropped) for r in state.collect()} == want
    final_days = {r.day for r in state.where(F.col("final")).collect()}
    assert dt.date(2025, 3, 1) in final_days


def test_files_of_one_step_share_a_watermark_across_batches(spark, workdir):
    root = os.path.join(workdir, "logs")
    _arrive(root, "x", "a.log", ["1\tT\t2025-03-01 00:00:00"], T(2025, 3, 2))
    # Two files of one step, each with a new and an older record, one file per batch.
    same_step = ["2\tT\t2025-03-12 00:00:00", "3\tT\t2025-03-08 01:00:00"]
    _arrive(root, "x", "b.log", same_step, T(2025, 3, 13))
    _arrive(root, "x", "c.log", same_step, T(2025, 3, 13))
    out, checkpoint = os.path.join(workdir, "state"), os.path.join(workdir, "checkpoint")
    _run(start_watermarked_stream(spark, root, out, checkpoint, 1, available_now=True))
    got = {r.day: (r.cnt, r.n_dropped) for r in read_latest(spark, out).collect()}
    assert got == {
        dt.date(2025, 3, 1): (1, 0),
        dt.date(2025, 3, 8): (2, 0),
        dt.date(2025, 3, 12): (2, 0),
    }


def test_count_stream_restarts_after_a_stop_before_the_commit(spark, workdir):
    root, out, checkpoint = (os.path.join(workdir, name) for name in ("logs", "counts", "checkpoint"))
    for day in (19, 20):
        _arrive(root, f"2016-08-{day}", "a.log", [f"1\tA\t2016-08-{day} 00:00:00"], T(2016, 8, day + 1))
        _run(start_count_stream(spark, root, out, checkpoint, available_now=True))
    commits = os.path.join(checkpoint, "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    _run(start_count_stream(spark, root, out, checkpoint, available_now=True))
    assert [(r.key, r.cnt) for r in current_counts(spark, out).collect()] == [("A", 2)]


def test_final_counts_never_change(spark, workdir):
    out = os.path.join(workdir, "state")
    seen = []
    # (arrival, record date): the second arrival step spans two batches, and the last file comes out of order.
    batches = [[(1, 5), (3, 20)], [(3, 5)], [(4, 21)], [(2, 5)]]
    for number, batch in enumerate(batches):
        rows = [("a", dt.datetime(2025, 4, step), f"0\tA\t2025-03-{day:02} 00:00:00") for step, day in batch]
        update_state(spark.createDataFrame(rows, "src_file string, file_mtime timestamp_ntz, line string"), number, out)
        row = read_latest(spark, out).where("day = '2025-03-05'").first()
        seen.append((row.cnt, row.n_dropped, row.final))
    assert seen == [(1, 0, False), (2, 0, False), (2, 0, True), (2, 1, True)]


def test_the_watermarks_go_to_the_records_and_not_the_other_way(spark):
    timed = spark.sql("select timestamp_ntz'2025-03-02 00:00:00' file_mtime, timestamp_ntz'2025-03-01 00:00:00' ts from range(3)")
    plan = plan_text(classify_timed(timed.cache()), "simple")
    timed.unpersist()
    assert "BuildRight" in next(line for line in plan.splitlines() if "Join" in line)
