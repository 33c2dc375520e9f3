"""Physical plans: no single-partition steps, no row-at-a-time Python, skew-safe merge keys."""

import re

import pytest

from barwise.plans import inputs, queries

PLANNED = [
    "vendor_bars_latest",
    "bar_revision_audit",
    "symbol_coverage",
    "sma_10",
    "rsi_14",
    "newest_bar_summary",
    "prediction_log_dedup",
    "align_predictions",
    "error_histogram",
    "error_extremes_profile",
    "log_column_profile",
    "feature_correlations",
    "log_data_drift",
    "latest_predictions",
    "latest_close_asof",
    "return_signals",
    "rotation_sells",
    "portfolio_valuation",
    "team_exposure",
    "stale_prediction_logs",
    "zscore_features",
    "vendor_indicator_check",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_single_partition_step_and_no_row_udf(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_delivery_merge_shuffles_on_symbol_and_date(spark, small_dir):
    plan = _plan(inputs.current_bars(spark, small_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert shuffles, plan
    assert all("date" in keys for keys in shuffles), shuffles


def test_symbol_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(inputs.current_bars(spark, small_dir, symbols=["QVRA"]))
    assert re.search(r"PushedFilters: \[[^\]]*In\(symbol", plan) or "EqualTo(symbol,QVRA)" in plan, plan


def test_log_is_shuffled_once_for_dedup_and_alignment(spark, small_dir):
    plan = _plan(queries.align_predictions(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
