"""Odd feed text, inverted windows, rounding and shared partitions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from enerflow.functions.columns import normalize_period, round_half_up, strict_date
from enerflow.operators.intervals import interval_join
from enerflow.plans import clean
from enerflow.streaming import jobs as streams
from tests.test_incremental import rows_of


def test_odd_periods_are_null(spark):
    texts = ["2023-05", "2023", "2023-05  ", "202305", "2023-Q1", "2023-13", "n.a.", "", None, "2023-5x"]
    df = spark.createDataFrame([(t,) for t in texts], "p string").select(normalize_period("p").alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2023, 5, 1), dt.date(2023, 1, 1), dt.date(2023, 5, 1)] + [None] * 7


@pytest.mark.parametrize("text", ["2024", "2024-05", "2024-01-02 15:30:00", "02.01.2024"])
def test_malformed_dates_fail(spark, text):
    with pytest.raises(Exception, match="CANNOT_PARSE|PARSE_DATETIME|CAST_INVALID|INCONSISTENT"):
        spark.createDataFrame([(text,)], "d string").select(strict_date("d")).collect()


def test_inverted_window_holds_no_rows(spark):
    rows = spark.createDataFrame([(dt.date(2024, 3, 5),)], "day date")
    windows = spark.createDataFrame([(1, dt.date(2024, 5, 1), dt.date(2024, 1, 1)), (2, dt.date(2024, 3, 1), dt.date(2024, 3, 9))],
                                    "id int, a date, b date")
    assert [r.id for r in interval_join(rows, windows, "day", "a", "b").collect()] == [2]


def test_rounding_keeps_large_values_and_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1e17,), (-0.03125,), (0.03125,)], "x double")
    assert [r.x for r in df.select(round_half_up(F.col("x"), 4).alias("x")).collect()] == [1e17, -0.0313, 0.0313]


def test_fx_pairs_that_share_a_partition_all_stay(spark, scratch):
    landing = os.path.join(scratch, "landing")
    schema = ("currency_pair string, trade_date string, open_rate string, high_rate string, low_rate string, "
              "close_rate string, api_fetched_at timestamp")
    for n in range(9):
        rows = [(f"C{n:02d}/INR", day, "1", "1", "1", str(80 + n), dt.datetime(2024, 1, 4)) for day in ("2024-01-02", "2024-01-03")]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    got = streams.stream_fx_rates(spark, f"{landing}/*.parquet", os.path.join(scratch, "fx"), os.path.join(scratch, "ckpt"),
                                  max_files_per_trigger=1)
    assert got.select("currency_pair").distinct().count() == 9
    assert rows_of(got) == rows_of(clean.clean_fx_rates(spark.read.parquet(landing)))
