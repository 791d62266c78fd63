"""Each past crisis report equals the report made from only the rows loaded by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from enerflow.plans import clean, crisis, history
from enerflow.sources.tables import Tables
from tests.helpers import data_dir
from tests.test_incremental import rows_of

COLUMNS = ["crisis_id", "ticker", *history.FIGURES]


def _report_of(t, day):
    known = [rows.filter(F.to_date("api_fetched_at") <= F.lit(day)) for rows in (t.price_quotes, t.fx_quotes)]
    prices = clean.clean_stock_prices(known[0], t.instruments, clean.clean_fx_rates(known[1]))
    return crisis.crisis_event_summary(crisis.crisis_window_prices(t.crisis_events, t.instruments, prices)).select(*COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_reproduces_past_reports(spark, folder):
    t = Tables(spark, data_dir(folder))
    found = history.crisis_report_history(t.crisis_events, t.instruments, t.price_quotes, t.fx_quotes).persist()
    changes = sorted({r.known_from for r in found.select("known_from").distinct().collect()})
    for day in (changes[1], changes[len(changes) // 2], changes[-1] - dt.timedelta(1), changes[-1]):
        stood = (F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(day)))
        assert rows_of(found.filter(stood).select(*COLUMNS)) == rows_of(_report_of(t, day)), day
    again = found.groupBy("crisis_id", "ticker", "known_from").count().filter("count > 1")
    assert again.isEmpty() and found.filter("known_to <= known_from").isEmpty()
    found.unpersist()


def test_revised_rates_and_withdrawn_prices_begin_versions(spark):
    # Quotes, rates and a crisis made up for the test.
    at = lambda day, hour=9: dt.datetime(2024, 5, day, hour)
    instruments = spark.createDataFrame([("A", "INR"), ("B", "USD")], "ticker string, currency string")
    quotes = [("A", "2024-04-01", "100", at(1)), ("A", "2024-04-01", "100", at(2)), ("A", "2024-04-01", None, at(7)),
              ("B", "2024-04-01", "5", at(1)), ("B", "2024-04-02", "4", at(3)), ("B", "2024-04-02", "9", at(3, 18)), ("B", "2024-04-02", "6", at(3, 12))]
    rates = [("USD/INR", "2024-04-01", "80", at(3)), ("USD/INR", "2024-04-01", "50", at(5))]
    events = spark.createDataFrame([(1, "c", dt.date(2024, 4, 1), dt.date(2024, 4, 9), 0)],
                                   "crisis_id long, crisis_name string, start_date date, end_date date, is_ongoing int")
    found = history.crisis_report_history(
        events, instruments, spark.createDataFrame(quotes, "ticker string, trade_date string, close_price string, api_fetched_at timestamp"),
        spark.createDataFrame(rates, "currency_pair string, trade_date string, close_rate string, api_fetched_at timestamp"))
    shown = [(r.ticker, r.known_from.day, r.known_to and r.known_to.day, float(r.pre_crisis_price), float(r.post_crisis_price), r.crisis_return_pct)
             for r in found.orderBy("ticker", "known_from").collect()]
    assert shown == [("A", 3, 5, 1.25, 1.25, 0.0), ("A", 5, 7, 2.0, 2.0, 0.0), ("B", 1, 3, 5.0, 5.0, 0.0), ("B", 3, None, 5.0, 9.0, 80.0)]


def test_only_quotes_of_crisis_days_are_followed(spark):
    # Quotes and crises made up for the test; the second crisis ends before it starts.
    day = dt.date
    windows = spark.createDataFrame([(1, day(2024, 4, 2), day(2024, 4, 4)), (2, day(2024, 6, 9), day(2024, 6, 1)), (3, day(2024, 4, 4), day(2024, 4, 5))],
                                    "crisis_id long, analysis_window_start date, analysis_window_end date")
    instruments = spark.createDataFrame([("A", "USD")], "ticker string, currency string")
    loaded = dt.datetime(2024, 7, 1)
    schema = "ticker string, trade_date string, close_price string, api_fetched_at timestamp"
    dates = ["2024-04-01", "2024-04-02", "2024-04-04", "2024-04-05", "2024-04-06", "2024-06-05", None]
    quotes = spark.createDataFrame([("A", date, "5", loaded) for date in dates], schema)
    rates = spark.createDataFrame([], "currency_pair string, trade_date string, close_rate string, api_fetched_at timestamp")
    found = history.usd_versions(quotes, instruments, rates, windows)
    assert sorted(r.trade_date for r in found.collect()) == [day(2024, 4, 2), day(2024, 4, 4), day(2024, 4, 5)]
    # Malformed texts fail the job on any day.
    for bad in (("A", "2024-04-01", "n/a", loaded), ("A", "soon", "5", loaded)):
        with pytest.raises(PySparkException):
            history.usd_versions(quotes.unionByName(spark.createDataFrame([bad], schema)), instruments, rates, windows).collect()


def test_series_of_loads_are_ordered_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    found = history.crisis_report_history(t.crisis_events, t.instruments, t.price_quotes, t.fx_quotes)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [lag(") == 2  # prices and rates
