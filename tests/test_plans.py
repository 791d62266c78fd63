"""Plan shape: no Python evaluation, no unpartitioned window, no product of
fact tables, and filters and projections pushed into the scans."""

from __future__ import annotations

import inspect

import pytest

from enerflow import jobs
from tests.helpers import data_dir

CHECKED = ["clean_stock_prices", "energy_overview", "trade_analysis", "benchmark_price_trends",
           "stock_performance", "monthly_scorecard_history", "crisis_analysis", "crisis_window_prices",
           "validate_price_quotes", "quote_revisions", "load_run_counts", "ingest_status_report",
           "country_profile", "daily_active_tickers_approx", "return_quantiles_approx",
           "benchmark_crisis_response", "energy_import_exposure", "fx_volatility"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, name):
    text = plan_text(inspect.unwrap(getattr(jobs, name))(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert banned not in text, f"{name} plan has {banned}"
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only a global aggregate (partial, then final) may gather to one
            # partition; a window or sort over one partition may not.
            parent = lines[i - 1] if i else ""
            assert "Aggregate" in parent, f"{name}: single partition under {parent.strip()}"


def test_no_join_forms_crisis_instrument_pairs(spark):
    text = plan_text(inspect.unwrap(jobs.crisis_window_prices)(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in text


def test_price_scan_prunes_columns(spark):
    df = jobs.late_arriving_quotes(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "open_price" not in text and "close_price" not in text
