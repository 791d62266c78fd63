"""Rows without a date survive merges and streams, and broken responses yield no rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from enerflow import schemas
from enerflow.plans import clean, merge
from enerflow.sources import payloads
from enerflow.streaming import jobs as streams
from tests.test_incremental import rows_of


def _quote(ticker, day, close, fetched):
    return (ticker, day, close, close, close, close, "1", dt.datetime(2024, 1, fetched))


FIRST = [_quote("A", None, "3", 1), _quote("A", "2024-01-02", "4", 1), _quote("B", "2024-01-02", "8", 1)]
SECOND = [_quote("B", None, "7", 5), _quote("A", None, "5", 6), _quote("B", "2024-01-03", "9", 5)]


def test_merge_keeps_undated_rows(spark, scratch):
    quotes = spark.createDataFrame(FIRST + SECOND, schemas.PRICE_QUOTES)
    instruments = spark.createDataFrame([("A", "a", 1, "", "Stock", "", "USD", 1), ("B", "b", 1, "", "Stock", "", "USD", 1)], schemas.INSTRUMENTS)
    rates = spark.createDataFrame([], schemas.FX_QUOTES)
    merged = merge.merge_price_batch(spark, quotes, instruments, rates, scratch, "2024-01-04 00:00:00")
    full = clean.clean_stock_prices(quotes, instruments, clean.clean_fx_rates(rates))
    assert full.count() == 5 and rows_of(merged) == rows_of(full)


def test_streams_keep_undated_rows(spark, scratch):
    instruments = spark.createDataFrame([("A",), ("B",)], "ticker string")
    for n, rows in enumerate((FIRST, SECOND)):
        spark.createDataFrame(rows, schemas.PRICE_QUOTES).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
        latest = streams.stream_latest_quotes(spark, f"{scratch}/landing/*", f"{scratch}/latest", f"{scratch}/c1")
        bars = streams.stream_monthly_price_bars(spark, f"{scratch}/landing/*", instruments, f"{scratch}/bars", f"{scratch}/c2")
    assert latest.count() == 5
    assert {(r.ticker, r.period, r.avg_close) for r in bars.collect()} == {
        ("A", None, 5.0), ("B", None, 7.0), ("A", dt.date(2024, 1, 1), 4.0), ("B", dt.date(2024, 1, 1), 8.5)}


def test_energy_stream_without_files_is_empty(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    countries = spark.createDataFrame([], schemas.COUNTRIES)
    products = spark.createDataFrame([], schemas.ENERGY_PRODUCTS)
    for _ in range(2):
        assert streams.stream_energy_observations(spark, f"{scratch}/landing", countries, products, f"{scratch}/out", f"{scratch}/c").count() == 0


BODIES = {"prices": '{"values": [{"datetime": "2024-01-02", "close": "1"}]}', "fx": '{"values": [{"datetime": "2024-01-02", "close": "1"}]}',
          "indicators": '[{"page": 1}, [{"date": "2020", "value": 5}]]', "gdp_estimates": '{"values": {"NGDPD": {"XX": {"2025": 3}}}}'}


def _landed(spark, *rows):
    return spark.createDataFrame([(feed, "T", "P", "XX", "x", "I", "i", body, dt.datetime(2024, 1, 1)) for feed, body in rows], schemas.API_PAYLOADS)


@pytest.mark.parametrize("feed", BODIES)
def test_text_after_a_body_makes_it_invalid(spark, feed):
    countries = spark.createDataFrame([(1, "x", "XX", "x", "XX", "r", "USD", 1)], schemas.COUNTRIES)
    flatten = {"prices": payloads.flatten_prices, "fx": payloads.flatten_fx, "indicators": payloads.flatten_indicators,
               "gdp_estimates": lambda rows: payloads.extract_gdp_estimates(rows, countries)}[feed]
    assert flatten(_landed(spark, (feed, BODIES[feed] + " \n"))).count() == 1
    assert flatten(_landed(spark, *((feed, BODIES[feed] + after) for after in (" x", "]", "}", ", 1", "{}")), (feed, None), (feed, ""))).count() == 0


def test_failed_requests_tell_why(spark):
    countries = spark.createDataFrame([], schemas.COUNTRIES)
    rows = _landed(spark, ("indicators", '[{"message": [{"id": "120", "value": "Invalid value"}]}]'), ("indicators", '[{"message": [{"value": 7}]}]'),
                   ("prices", '{"message": "No such symbol", "status": "error"}'), ("fx", '{"message": 5}'), ("fx", '{"message": "x"} y'))
    assert sorted(r.message for r in payloads.ingest_status(rows, countries).collect()) == ["Invalid value", "No such symbol"] + ["Unknown error"] * 3
