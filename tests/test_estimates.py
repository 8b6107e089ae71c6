"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from phonelog.plans import log_queries as lq
from phonelog.plans.oracles import read_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


def _exact(tables_dir: str, body: str) -> list:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW activity_log AS SELECT * FROM read_parquet('{tables_dir}/activity_log.parquet')")
    return con.execute(read_sql("log_records") + "\n" + body).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_tels_within_two_percent(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    row = lq.approx_distinct_tels(spark, tables_dir).first()
    exact, n_records = _exact(
        tables_dir, "SELECT count(DISTINCT tel), count(*) FROM judged WHERE n_fields >= 2"
    )[0]
    assert row.n_records == n_records
    assert abs(row.n_tels_est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_tels_per_day_within_five_percent(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    got = {r.day_key: r.n_tels_est for r in lq.approx_distinct_tels_per_day(spark, tables_dir).collect()}
    want = dict(
        _exact(
            tables_dir,
            "SELECT split_part(ts_text, ' ', 1), count(DISTINCT tel) FROM judged "
            "WHERE n_fields >= 3 AND NOT regexp_full_match(ts_text, ' +') GROUP BY 1",
        )
    )
    assert set(got) == set(want)
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.05 * exact, day


@pytest.mark.parametrize("scale", SCALES)
def test_top_tels_estimate_bounds(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    got = {r.key: r.est_cnt for r in lq.approx_top_tels(spark, tables_dir).collect()}
    counts = dict(_exact(tables_dir, "SELECT tel_key, count(*) FROM judged GROUP BY 1"))
    n = sum(counts.values())
    e = 0.001 * n
    ordered = sorted(counts.values(), reverse=True)
    c100 = ordered[min(99, len(ordered) - 1)]
    assert len(got) == min(100, len(counts))
    for key, est in got.items():
        assert abs(est - counts[key]) <= e
        assert counts[key] >= c100 - 2 * e
    for key, cnt in counts.items():
        if cnt > c100 + 2 * e:
            assert key in got


@pytest.mark.parametrize("scale", SCALES)
def test_count_quantiles_rank_error(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    rows = lq.approx_tel_count_quantiles(spark, tables_dir).collect()
    counts = sorted(c for (c,) in _exact(tables_dir, "SELECT count(*) FROM judged GROUP BY tel_key"))
    k = len(counts)
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.max_cnt == counts[-1]
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.cnt]
        assert ranks, r
        assert min(abs(rank - r.q * k) for rank in ranks) <= 0.001 * k + 1
