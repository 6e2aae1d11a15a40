"""Physical plans: scans read only the columns they need, rankings limit rows before the
shuffle, hot keys are pre-aggregated, and no Python code runs per row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from viewtally.plans import counting, ranking, views


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_record_scan_reads_only_needed_columns(spark, small_tables):
    df = counting.hourly_view_counts(spark, small_tables)
    plan = _plan(df)
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema is not None
    assert "key" not in schema.group(1) and "timestampType" not in schema.group(1)


def test_per_window_top_k_limits_before_the_shuffle(spark, small_tables):
    df = ranking.get_top_k_hour(spark, small_tables)
    df.count()
    plan = _plan(df)
    assert plan.count("WindowGroupLimit") >= 2


def test_counts_aggregate_partially_before_shuffling(spark, small_tables):
    df = counting.total_view_counts(spark, small_tables)
    df.count()
    plan = _plan(df)
    assert "partial_count" in plan


def test_all_time_top_is_a_bounded_sort(spark, small_tables):
    plan = _plan(ranking.get_top_k_all_time(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_sliding_copies_never_cross_a_shuffle(spark, small_tables):
    """Counts are copied over windows (Generate) only after the last exchange."""
    plan = counting.sliding_hour_view_counts(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    copies = plan.index("Generate explode(")
    assert "Exchange" not in plan[:copies] and "Exchange" in plan[copies:]


@pytest.mark.parametrize("report", [
    counting.sliding_hour_view_counts,
    counting.sliding_day_view_counts,
], ids=lambda f: f.__name__)
def test_window_rows_are_written_out_last(spark, small_tables, report):
    """Nothing gathers, sorts or adds up the rows of single windows."""
    plan = report(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Aggregate|Sort|Exchange", plan[:plan.index("Generate explode(")])


def test_trailing_top_filters_before_the_shuffle(spark, small_tables):
    plan = ranking.get_top_k_trailing_as_of(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert "2025-10-19 12:34:00" in below
