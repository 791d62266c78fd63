"""Worked cases of the studies across feeds; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import inspect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from enerflow import jobs
from enerflow.plans import crisis, studies
from enerflow.sources import payloads
from tests.helpers import data_dir

D = dt.date
EVENTS = "crisis_id bigint, crisis_name string, start_date date, end_date date"


def prices(spark, rows):
    return spark.createDataFrame([(t, d, None if p is None else Decimal(p)) for t, d, p in rows],
                                 "ticker string, trade_date date, close_price_usd decimal(18,6)")


def test_versions_follow_each_other(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    figure = ("EXA", "57", "Production", "TBPD", "2023-01")
    loads = [(1, None), (2, "5"), (2, "5"), (3, "5"), (4, "--"), (5, "5"), (6, None), (7, "")]
    raw = spark.createDataFrame([(*figure, value, at(day)) for day, value in loads],
                                ", ".join(f"{c} string" for c in studies.FIGURE) + ", value string, api_fetched_at timestamp")
    got = [(r.value, r.valid_from.day, r.valid_to and r.valid_to.day, r.releases)
           for r in studies.energy_release_history(raw).orderBy("valid_from").collect()]
    assert got == [(None, 1, 2, 1), ("5", 2, 4, 2), ("--", 4, 5, 1), ("5", 5, 6, 1), (None, 6, 7, 1), ("", 7, None, 1)]


def test_trade_before_and_after_a_crisis(spark):
    events = spark.createDataFrame([(1, "Closed", D(2020, 3, 1), D(2021, 2, 1)), (2, "Open", D(2022, 3, 1), None)], EVENTS)
    balance = spark.createDataFrame(
        [(7, "Exaland", 2019, 1, "Oil", 100.0, 50.0, 0.0), (7, "Exaland", 2022, 1, "Oil", 100.0, 75.0, 5.0),
         (7, "Exaland", 2021, 1, "Oil", 0.0, 10.0, None), (7, "Exaland", 2022, 2, "Oil", 10.0, 1.0, 1.0)],
        "country_id bigint, country_name string, year int, energy_product_id bigint, energy_product string, "
        "consumption_volume double, import_volume double, export_volume double")
    got = {(r.crisis_id, r.energy_product_id): r for r in studies.crisis_trade_shift(events, balance).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    both = got[1, 1]
    assert (both.before_year, both.after_year, both.import_change_pct, both.export_change_pct) == (2019, 2022, 50.0, None)
    assert (both.dependency_before_pct, both.dependency_after_pct, both.dependency_change_points) == (50.0, 75.0, 25.0)
    assert (got[1, 2].import_before, got[1, 2].import_after) == (None, 1.0)
    assert (got[2, 1].after_year, got[2, 1].import_before, got[2, 1].dependency_before_pct) == (None, 10.0, None)


def test_buying_at_the_outbreak(spark):
    events = spark.createDataFrame([(1, "Short", D(2024, 1, 10), D(2024, 1, 20)), (2, "Inverted", D(2024, 2, 1), D(2024, 1, 1))], EVENTS)
    rows = [("A", D(2024, 1, 9), "50"), ("A", D(2024, 1, 10), None), ("A", D(2024, 1, 11), "0"), ("A", D(2024, 1, 12), "100"),
            ("A", D(2024, 1, 25), "80"), ("A", D(2024, 2, 11), "120"), ("A", D(2024, 2, 12), "500"), ("B", D(2024, 2, 1), "9")]
    got = {r.horizon_days: r for r in studies.crisis_buying_outcomes(events, prices(spark, rows), (30, 90)).collect()}
    assert set(got) == {30, 90}
    month = got[30]
    assert (month.entry_date, month.exit_date, month.return_pct, month.worst_loss_pct) == (D(2024, 1, 12), D(2024, 2, 11), 20.0, -20.0)
    assert (got[90].entry_date, got[90].exit_date, got[90].return_pct, got[90].worst_loss_pct) == (D(2024, 1, 12), None, None, None)


def test_exposure_on_calm_and_crisis_days(spark):
    events = spark.createDataFrame([(1, "One", D(2024, 1, 4), D(2024, 1, 6)), (2, "Overlap", D(2024, 1, 5), D(2024, 1, 6))], EVENTS)
    products = spark.createDataFrame([("OIL",), ("OIL",), (None,)], "benchmark_ticker string")
    returns = {"OIL": [1.0, 2.0, 3.0, 1.0, 1.0, None], "A": [2.0, 4.0, 6.0, 5.0, 7.0, 1.0]}
    frame = spark.createDataFrame([(t, D(2024, 1, 1 + i), r) for t, own in returns.items() for i, r in enumerate(own)],
                                  "ticker string, trade_date date, daily_return_pct double")
    (row,) = studies.price_shock_exposure(frame, products, events).collect()
    assert (row.ticker, row.benchmark_ticker, row.calm_days, row.crisis_days) == ("A", "OIL", 3, 2)
    assert (row.calm_correlation, row.calm_beta) == (pytest.approx(1.0), pytest.approx(2.0))
    assert (row.crisis_correlation, row.crisis_beta) == (None, None)


def test_price_pass_through_skips_gaps_and_yearly_figures(spark):
    countries = spark.createDataFrame([(7, "Exaland")], "country_id bigint, country_name string")
    products = spark.createDataFrame([(1, "Oil", "OIL"), (2, "Coal", None)],
                                     "energy_product_id bigint, product_name string, benchmark_ticker string")
    months = {"2024-01": 100, "2024-02 ": 110, "2024-03": 99, "2024-05": 50, "2024-06": 60, "2024": 999, "2024-13": 5}
    kept = spark.createDataFrame(
        [(7, p, Decimal(v), 1, product, "Consumption") for p, v in months.items() for product in (1, 2)],
        "country_id bigint, period string, raw_value decimal(18,4), annual_conversion_factor int, energy_product_id bigint, "
        "activity_name string").withColumns({c: F.lit("x") for c in ("unit", "annual_unit", "data_flag_description")})
    closes = spark.createDataFrame([("OIL", D(2024, m, 2), Decimal(p)) for m, p in ((1, 10), (2, 12), (3, 9), (4, 9), (5, 9), (6, 9))],
                                   "ticker string, trade_date date, close_price decimal(18,6)")
    (row,) = studies.energy_price_pass_through(kept, closes, countries, products).collect()
    assert (row.energy_product, row.benchmark_ticker, row.months) == ("Oil", "OIL", 3)
    # Changes: price 20, -25, 0; consumption 10, -10, 20.
    assert row.correlation == pytest.approx(0.7017, abs=1e-4)


def test_ranks_match_brute_force(spark):
    values = [(c, f"T{i}", v) for c in (1, 2) for i, v in enumerate([0.4, -0.4, 0.0, 2.5, 2.5, 2.4, -99.0, 1e17, None, 0.4])]
    frame = spark.createDataFrame(values, "crisis_id bigint, ticker string, crisis_return_pct double")
    got = {(r.crisis_id, r.ticker): (r.best_rank, r.worst_rank) for r in crisis.crisis_ranking(frame).collect()}
    known = [v for c, _, v in values if c == 1 and v is not None]
    assert got == {(c, t): (1 + sum(o > v for o in known), 1 + sum(o < v for o in known)) for c, t, v in values if v is not None}


def test_estimates_are_checked_for_every_country(spark):
    body = '{"values": {"NGDPD": {"AAA": {"2025": 1.5}, "BBB": {"2025": 0}, "ZZZ": {"2025": 3}}}}'
    landed = spark.createDataFrame([("gdp_estimates", body, dt.datetime(2025, 1, 1))], "feed string, body string, api_fetched_at timestamp")
    countries = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), (None,)], "eia_code string")
    got = {r.request_key: (r.status, r.rows) for r in payloads.estimate_status(landed, countries).collect()}
    assert got == {"AAA": ("OK", 1), "BBB": ("MISSING", 0), "CCC": ("MISSING", 0)}


@pytest.mark.parametrize("name", ["country_profile", "energy_import_exposure", "monthly_scorecard_history", "crisis_window_prices",
                                  "crisis_buying_outcomes", "price_shock_exposure"])
def test_stored_prices_are_not_scanned_again(spark, name):
    plan = inspect.unwrap(getattr(jobs, name))(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "api_fetched_at" not in plan, "a raw feed is still read beside its stored copy"


def test_grid_reaches_the_scan(spark):
    plan = jobs.select_energy_series(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_id,57)" in plan
