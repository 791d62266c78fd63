"""The nightly run around the build: loading lists and responses, checking the result."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from enerflow import schemas
from enerflow.plans import ingest, quality, refresh
from enerflow.sources.lists import LISTS, list_values, load_lists
from enerflow.sources.tables import read_table
from tests.helpers import data_dir
from tests.test_incremental import rows_of

# Text invented for the test, with everything that CSV files have to quote.
ODD_TEXT = ['a,b', 'say "hi"', '"', "back\\slash\\", "two\nlines", "old\r\nlines", "  spaced  ", " ", "\u0930\u0941\u092a\u092f\u093e", "#x", "NULL"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_lists_from_csv_files_keep_text_and_types(spark, scratch, end):
    rows = {name: [] for name in LISTS}
    rows["risk_free_rates"] = [(2**40 + i, i / 7, text) for i, text in enumerate(ODD_TEXT)] + [(1, None, None)]
    rows["crisis_events"] = [(7, "c", dt.date(2020, 2, 29), None, 1, None, "t")]
    for name in LISTS:
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator=end).writerows([schemas.TABLES[name].names, *rows[name]])
    # In files whose lines end as on Windows, so do the lines inside a text; both are read as plain line feeds.
    rows["risk_free_rates"] = [(y, r, t and t.replace("\r\n", "\n") if end == "\r\n" else t) for y, r, t in rows["risk_free_rates"]]
    for _ in range(2):
        tables = load_lists(spark, scratch, f"{scratch}/tables")
        for name in LISTS:
            assert sorted(map(tuple, tables[name].collect())) == sorted(rows[name])
            assert tables[name].schema == schemas.TABLES[name]
    found = {(r.table_name, r.row_key, r.column_name): tuple(r)[3:] for r in list_values(tables).collect()}
    assert len(found) == 3 * len(rows["risk_free_rates"]) + 7
    assert found["crisis_events", "7", "start_date"] == (None, None, dt.date(2020, 2, 29), None)
    assert found["crisis_events", "7", "is_ongoing"] == (1, None, None, None)
    assert found["risk_free_rates", "1", "source"] == (None,) * 4


def test_list_with_another_header_is_refused(spark, scratch):
    with open(f"{scratch}/countries.csv", "w") as out:
        out.write("name,id\nx,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_lists(spark, scratch, f"{scratch}/tables")


def test_stopped_ingest_lands_each_response_once(spark, scratch, monkeypatch):
    folder, flatten = data_dir("sf0.001"), ingest.feed_rows

    def stopped(payloads, countries, feed, year):
        if feed == "indicators":
            raise InterruptedError
        return flatten(payloads, countries, feed, year)

    monkeypatch.setattr(ingest, "feed_rows", stopped)
    with pytest.raises(InterruptedError):
        ingest.nightly_ingest(spark, folder, scratch)
    monkeypatch.undo()
    found = {r.feed: r for r in ingest.nightly_ingest(spark, folder, scratch).collect()}
    assert found == {r.feed: r for r in ingest.nightly_ingest(spark, folder, scratch).collect()}
    payloads, countries = read_table(spark, folder, "api_payloads"), read_table(spark, folder, "countries")
    for feed, table in ingest.FEED_TABLES.items():
        assert found[feed].rows_appended == flatten(payloads, countries, feed).count()
        added = sum(r.rows_appended for r in found.values() if r.table_name == table)
        assert found[feed].table_rows == read_table(spark, folder, table).count() + added
        assert ingest.landed_table(spark, folder, scratch, table).count() == found[feed].table_rows
        status = ingest.feed_status(payloads, countries, feed)
        assert (found[feed].requests, found[feed].failed_requests) == (status.count(), status.filter("status <> 'OK'").count())


def test_checks_count_every_failing_row(spark):
    table = spark.createDataFrame(
        [("A", 1.0, "Producer"), ("A", 0.0, None), ("B", None, "Both"), (None, 2.0, "Consumer"), (None, 3.0, "Consumer")],
        "ticker string, current_price_usd double, energy_role string")
    rules = quality.NIGHTLY_RULES["stock_performance"]
    found = {r.check_name: (r.rows_checked, r.failed_rows, r.passed) for r in quality.verify_table(table, "t", *rules).collect()}
    assert found == {"unique": (5, 4, 0), "not_null": (5, 2, 0), "accepted_values": (5, 1, 0), "plausible": (5, 1, 0)}
    empty = quality.verify_table(table.drop("energy_role").limit(0), "t", *rules).collect()
    assert {tuple(r)[1:] for r in empty} == {(c, 0, 0, 1) for c in ("unique", "not_null", "plausible")}


def test_cycle_builds_from_landed_rows_and_resumes(spark, scratch):
    folder = os.path.join(scratch, "raw")
    for name in schemas.TABLES:
        rows = read_table(spark, data_dir("sf0.001"), name)
        if name == "api_payloads":
            # A response made up for the test: two closes fetched at the same time, on a day without others.
            ticker = read_table(spark, data_dir("sf0.001"), "price_quotes").join(
                read_table(spark, data_dir("sf0.001"), "instruments"), "ticker").first().ticker
            body = '{"values": [{"datetime": "2031-01-06", "close": "9.5"}, {"datetime": "2031-01-06", "close": "12"}]}'
            rows = spark.createDataFrame([("prices", ticker, None, None, None, None, None, body, dt.datetime(2031, 1, 7))], rows.schema)
        rows.write.parquet(f"{folder}/{name}.parquet")
    stopped = refresh.nightly_cycle(spark, folder, f"{scratch}/a", stop_after="clean_stock_prices")
    assert {r.table_name for r in stopped.collect()} == {"clean_fx_rates", "clean_stock_prices"}
    resumed = refresh.nightly_cycle(spark, folder, f"{scratch}/a")
    assert rows_of(resumed) == rows_of(refresh.nightly_cycle(spark, folder, f"{scratch}/b"))
    built = refresh.read_built_table(spark, f"{scratch}/a", "stock_performance").filter(F.col("ticker") == ticker).first()
    assert (built.price_date, float(built.current_price)) == (dt.date(2031, 1, 6), 12.0)
    report = {(r.table_name, r.column_name): r for r in resumed.collect()}
    prices = refresh.read_built_table(spark, f"{scratch}/a", "clean_stock_prices")
    assert report["clean_stock_prices", "volume"].filled_rows == prices.filter("volume is not null").count()
    assert report["clean_stock_prices", "ticker"].mean_value is None
