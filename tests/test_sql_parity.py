"""Every job equals its reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import inspect

import pytest

from enerflow import jobs
from enerflow.plans import clean, crisis, energy, market, merge, profile, quality, refresh
from enerflow.sources import payloads
from enerflow.streaming import jobs as streams
from tests.helpers import assert_same_rows, data_dir

SQL_MODULES = (clean, energy, market, crisis, quality, profile, merge, refresh, payloads, streams)
# Jobs that write tables as a side effect and take longer; run on the smallest data only.
WRITERS = {"nightly_refresh", "merge_price_batch", "merge_fx_batch", "stream_payload_ingest",
           "stream_latest_quotes", "stream_fx_rates", "stream_monthly_price_bars",
           "stream_energy_observations"}


def job_names() -> list[str]:
    return [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]]


def sql_for(name: str) -> str | None:
    """The reference SQL of a job, if its module states one."""
    return next((getattr(m, f"{name.upper()}_SQL") for m in SQL_MODULES if hasattr(m, f"{name.upper()}_SQL")), None)


@pytest.mark.parametrize("name", [n for n in job_names() if sql_for(n)])
def test_job_matches_sql_smallest(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql_for(name))


ODD_CHECKED = ["clean_fx_rates", "clean_stock_prices", "clean_energy_observations",
               "clean_macro_indicators", "macro_indicators_by_priority", "energy_overview",
               "trade_analysis", "stock_performance", "crisis_analysis", "validate_price_quotes",
               "quote_revisions", "ingest_price_payloads", "ingest_indicator_payloads",
               "ingest_status_report", "energy_value_markers", "load_run_counts"]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql_for(name))
