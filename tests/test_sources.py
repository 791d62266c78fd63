"""Readers and sinks: CSV reference lists, appends and atomic replacement."""

from __future__ import annotations

import os

from enerflow import schemas
from enerflow.plans import ingest
from enerflow.sources.sinks import append_table
from enerflow.sources.tables import read_seed, read_table
from tests.helpers import data_dir


def test_read_seed_quoted_comma_and_empty_field(spark, scratch):
    path = os.path.join(scratch, "rates.csv")
    with open(path, "w") as fh:
        # Rates invented for the test; the source text holds a quoted comma.
        fh.write('year,rate_pct,source\n2024,4.25,"Treasury 10Y, daily"\n2025,,"Agency"\n')
    rows = sorted(read_seed(spark, path, schemas.RISK_FREE_RATES).collect())
    assert [tuple(r) for r in rows] == [(2024, 4.25, "Treasury 10Y, daily"), (2025, None, "Agency")]


def test_append_counts_only_the_batch(spark, scratch):
    path = os.path.join(scratch, "raw")
    df = spark.range(4).toDF("x")
    assert append_table(df, path) == 4
    assert append_table(df, path) == 4
    assert spark.read.parquet(path).count() == 8


def test_load_feed_round_trip(spark, scratch):
    folder = data_dir("sf0.001")
    pay = read_table(spark, folder, "api_payloads")
    countries = read_table(spark, folder, "countries")
    status = os.path.join(scratch, "status")
    first = ingest.load_feed(spark, pay, countries, "prices", scratch, status)
    expected = ingest.feed_rows(pay, countries, "prices").count()
    assert first.rows_appended == expected
    second = ingest.load_feed(spark, pay, countries, "prices", scratch, status)
    assert second.rows_appended == expected
    assert read_table(spark, scratch, "price_quotes").count() == 2 * expected
    n_requests = pay.filter("feed = 'prices'").count()
    assert spark.read.parquet(status).count() == 2 * n_requests


def test_combine_indicator_sources_keeps_both(spark):
    folder = data_dir("sf0.01")
    pay = read_table(spark, folder, "api_payloads")
    countries = read_table(spark, folder, "countries")
    primary = ingest.feed_rows(pay, countries, "indicators")
    estimates = ingest.feed_rows(pay, countries, "gdp_estimates")
    both = ingest.combine_indicator_sources(primary, estimates)
    assert both.count() == primary.count() + estimates.count()
    assert {r.data_source for r in both.select("data_source").distinct().collect()} <= {"World Bank", "IMF"}


def test_scale_conf_sizes_partitions():
    from enerflow.session import scale_conf
    conf = scale_conf(100 * 2**40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"


def test_command_line_lists_jobs(capsys):
    from enerflow.__main__ import main
    assert main(["list"]) == 0
    assert "energy_overview" in capsys.readouterr().out.split()
