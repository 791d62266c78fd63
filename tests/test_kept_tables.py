"""Jobs that keep tables: a second run replaces, appends or resumes."""

from __future__ import annotations

import shutil

import pytest

from enerflow import jobs
from enerflow.plans import ingest
from enerflow.plans.refresh import BUILD_ORDER, nightly_refresh, read_built_table
from enerflow.session import table_root
from enerflow.sources.sinks import read_current, read_manifest
from enerflow.sources.tables import read_table
from tests.helpers import data_dir


@pytest.mark.parametrize("name", ["clean_fx_rates", "trade_analysis"])
def test_second_run_replaces_the_table(spark, name):
    folder = data_dir("sf0.001")
    first = getattr(jobs, name)(spark, folder).count()
    versions = read_manifest(spark, table_root(spark, folder, name)).count()
    again = getattr(jobs, name)(spark, folder)
    stored = read_current(spark, table_root(spark, folder, name))
    assert again.count() == first == stored.count() and stored.exceptAll(again).isEmpty()
    assert read_manifest(spark, table_root(spark, folder, name)).count() == versions + 1


def test_estimates_are_appended_beside_indicators(spark, scratch):
    folder = data_dir("sf0.01")
    landed, countries = read_table(spark, folder, "api_payloads"), read_table(spark, folder, "countries")
    loads = [ingest.load_feed(spark, landed, countries, feed, scratch, f"{scratch}/status")
             for feed in ("indicators", "gdp_estimates", "gdp_estimates")]
    assert [ingest.loaded_rows(spark, load).count() for load in loads] == [load.rows_appended for load in loads]
    assert loads[1].rows_appended == loads[2].rows_appended > 0
    stored = read_table(spark, scratch, "indicator_values")
    assert stored.count() == sum(load.rows_appended for load in loads)
    assert {r.data_source for r in stored.select("data_source").distinct().collect()} == {"World Bank", "IMF"}


def test_restarted_stream_reads_only_new_files(spark, scratch):
    shutil.copy(f"{data_dir('sf0.001')}/fx_quotes.parquet", f"{scratch}/fx_quotes.parquet")
    first = jobs.stream_fx_rates(spark, scratch).count()
    later = read_table(spark, scratch, "fx_quotes").limit(1)
    later.selectExpr("'AAA/BBB' AS currency_pair", *later.columns[1:]).write.parquet(f"{scratch}/fx_quotes_later.parquet")
    assert jobs.stream_fx_rates(spark, scratch).count() == first + 1


def test_nightly_build_without_id_resumes_a_stopped_run(spark, scratch):
    folder = data_dir("sf0.001")
    nightly_refresh(spark, folder, scratch, stop_after="clean_fx_rates")
    before = read_built_table(spark, scratch, "clean_fx_rates").inputFiles()
    assert nightly_refresh(spark, folder, scratch).count() == len(BUILD_ORDER)
    assert read_built_table(spark, scratch, "clean_fx_rates").inputFiles() == before
