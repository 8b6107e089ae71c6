"""Physical plans: no Python evaluation, partial aggregation, pushed-down filters, limits."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from phonelog.plans import history_queries as hq
from phonelog.plans import log_queries as lq
from tests.compare import spark_rows


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_version_limit_is_applied_before_the_shuffle(spark, tables):
    text = plan_text(hq.latest_versions(spark, tables), "simple")
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_key_range_filter_reaches_the_scan(spark, tables):
    from phonelog.operators import history as h
    from phonelog.plans.tables import history_cells

    df = h.latest_versions(history_cells(spark, tables).where("row_key >= '4' AND row_key < '8'"))
    text = plan_text(df, "simple")
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,4), LessThan(row_key,8)]" in text


def test_results_do_not_depend_on_the_session_zone(spark, tables):
    before = spark_rows(hq.dump_history(spark, tables))
    loads = spark_rows(lq.parse_event_times_new_york(spark, tables))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark_rows(hq.dump_history(spark, tables)) == before
        assert spark_rows(lq.parse_event_times_new_york(spark, tables)) == loads
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_filters_on_parsed_times_do_not_parse_again(spark, tables):
    from phonelog.operators.records import accepted_records
    from phonelog.plans.tables import log_lines

    text = plan_text(accepted_records(log_lines(spark, tables)), "simple")
    filters = [line for line in text.splitlines() if "Filter" in line]
    assert filters
    for line in filters:
        assert "regexp_extract" not in line
        assert "split(" not in line
