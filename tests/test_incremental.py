"""Merges, the nightly build and streams: results equal full rebuilds and
repeating or resuming a run changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from enerflow import jobs
from enerflow.operators import upsert
from enerflow.operators.dedup import latest_per_key
from enerflow.plans import clean, merge, refresh
from enerflow.sources.sinks import read_current, replace_table
from enerflow.sources.tables import Tables
from enerflow.streaming import jobs as streams
from tests.helpers import data_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.fixture()
def written(monkeypatch):
    """The folders written to as Parquet, in order."""
    folders, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        folders.append(path)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return folders


def test_merge_writes_rows_only_to_the_table(spark, scratch, written):
    root, part, schema = os.path.join(scratch, "table"), upsert.by_month("day"), "key string, day string, value int"
    rows = spark.createDataFrame([("a", "2024-01-01", 1), ("a", "2024-02-01", 2), (None, None, 3)], schema)
    upsert.write_partitioned(rows, root, part)
    batch = spark.createDataFrame([("a", "2024-02-02", 4), (None, None, 5)], schema)
    written.clear()
    touched = upsert.merge_batch(spark, root, rows.schema, batch, part, lambda current, new: current.unionByName(new))
    assert written == [root]
    assert sorted(touched) == [upsert.UNDATED, "2024-02"]
    merged = rows_of(rows.unionByName(batch))
    assert rows_of(upsert.read_partitioned(spark, root, rows.schema, part)) == merged
    # A merge that fails while it reads and rewrites the table leaves it as it was.
    broken = F.when(F.col("value") == 5, F.raise_error(F.lit("broken"))).otherwise(F.col("value")).cast("int")
    with pytest.raises(PySparkException, match="broken"):
        upsert.merge_batch(spark, root, rows.schema, batch, part, lambda current, _: current.withColumn("value", broken))
    assert rows_of(upsert.read_partitioned(spark, root, rows.schema, part)) == merged


def test_price_merge_writes_rows_only_to_the_table_and_its_index(spark, scratch, written):
    t = Tables(spark, data_dir("sf0.001"))
    root, fx = os.path.join(scratch, "prices"), clean.clean_fx_rates(t.fx_quotes)
    before, batch = merge.split_at(t.price_quotes, merge.DEFAULT_CUTOFF)
    merge.write_price_table(clean.clean_stock_prices(before, t.instruments, fx), root)
    written.clear()
    merged = merge.merge_price_rows(spark, root, batch, t.instruments, fx)
    assert written == [f"{root}/table", f"{root}/index"]
    index = merge.read_partitioned(spark, f"{root}/index", merge.INDEX_SCHEMA, upsert.by_month("month"))
    assert rows_of(index) == rows_of(merge.month_index(merged))


def test_price_merge_is_idempotent(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    root = os.path.join(scratch, "prices")
    merged = rows_of(merge.merge_price_batch(spark, t.price_quotes, t.instruments, t.fx_quotes, root))
    _, batch = merge.split_at(t.price_quotes, merge.DEFAULT_CUTOFF)
    again = merge.merge_price_rows(spark, root, batch, t.instruments, clean.clean_fx_rates(t.fx_quotes))
    assert rows_of(again) == merged
    full = clean.clean_stock_prices(t.price_quotes, t.instruments, clean.clean_fx_rates(t.fx_quotes))
    assert rows_of(full) == merged


def test_fx_merge_in_two_batches_equals_rebuild(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    root = os.path.join(scratch, "fx")
    merge.merge_fx_batch(spark, t.fx_quotes, root, "2024-01-01 00:00:00")
    _, later = merge.split_at(t.fx_quotes, "2025-06-01 00:00:00")
    got = merge.merge_fx_rows(spark, root, later)
    assert rows_of(got) == rows_of(clean.clean_fx_rates(t.fx_quotes))


def test_replace_table_versions(spark, scratch):
    root = os.path.join(scratch, "table")
    replace_table(spark.range(3).toDF("x"), root, "run-1")
    entry = replace_table(spark.range(5).toDF("x"), root, "run-2")
    assert entry["row_count"] == 5
    assert read_current(spark, root).count() == 5


def test_nightly_refresh_resumes(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "nightly")
    partial = refresh.nightly_refresh(spark, folder, out, run_id="r1", stop_after="clean_macro_indicators")
    assert partial.count() == 4
    full = {r.table_name: r.row_count for r in refresh.nightly_refresh(spark, folder, out, run_id="r1").collect()}
    fresh = {r.table_name: r.row_count
             for r in refresh.nightly_refresh(spark, folder, os.path.join(scratch, "n2"), run_id="r2").collect()}
    assert full == fresh
    assert list(full) == list(refresh.BUILD_ORDER)
    assert full["clean_stock_prices"] == jobs.clean_stock_prices(spark, folder).count()
    assert refresh.read_built_table(spark, out, "stock_performance").count() == full["stock_performance"]


def _land(spark, folder, table, target, parts, which):
    """Write batch ``which`` of ``parts`` of a raw table as one landed file."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    chunk = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == which)
    chunk.coalesce(1).write.parquet(os.path.join(target, f"{table}-{which}.parquet"))


def test_latest_quotes_stream_restart(spark, scratch):
    folder = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    root, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    pattern = f"{landing}/*.parquet"
    # The first run sees one landed batch; the restart sees two more.
    _land(spark, folder, "price_quotes", landing, 3, 0)
    streams.stream_latest_quotes(spark, pattern, root, ckpt, max_files_per_trigger=1)
    _land(spark, folder, "price_quotes", landing, 3, 1)
    _land(spark, folder, "price_quotes", landing, 3, 2)
    got = streams.stream_latest_quotes(spark, pattern, root, ckpt, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{folder}/price_quotes.parquet")
    expected = latest_per_key(raw, ["ticker", "trade_date"], "api_fetched_at")
    assert rows_of(got) == rows_of(expected)


def test_energy_stream_counts_each_row_once(spark, scratch):
    folder = data_dir("sf0.001")
    land = os.path.join(scratch, "land")
    for part in range(3):
        _land(spark, folder, "energy_series", land, 3, part)
    t = Tables(spark, folder)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    pattern = os.path.join(scratch, "land", "*.parquet")
    streams.stream_energy_observations(spark, pattern, t.countries, t.energy_products, out, ckpt, 1)
    got = streams.stream_energy_observations(spark, pattern, t.countries, t.energy_products, out, ckpt, 1)
    assert rows_of(got) == rows_of(jobs.clean_energy_observations(spark, folder))


def test_payload_stream_restart_appends_each_payload_once(spark, scratch):
    folder = data_dir("sf0.01")
    landing = os.path.join(scratch, "landing")
    raw, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    pattern = f"{landing}/*.parquet"
    _land(spark, folder, "api_payloads", landing, 2, 0)
    streams.stream_payload_ingest(spark, pattern, raw, ckpt, max_files_per_trigger=1)
    _land(spark, folder, "api_payloads", landing, 2, 1)
    got = streams.stream_payload_ingest(spark, pattern, raw, ckpt, max_files_per_trigger=1)
    expected = streams.payload_rows(spark.read.parquet(f"{folder}/api_payloads.parquet"))
    assert rows_of(got) == rows_of(expected)
    assert spark.read.parquet(os.path.join(raw, "price_quotes.parquet")).select("load_batch").distinct().count() == 2


def test_price_merges_in_several_batches_equal_rebuild(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    fx = clean.clean_fx_rates(t.fx_quotes)
    full = rows_of(clean.clean_stock_prices(t.price_quotes, t.instruments, fx))
    root = os.path.join(scratch, "prices")
    cuts = ["2021-01-01 00:00:00", "2024-06-01 00:00:00", "2026-01-01 00:00:00"]
    first, _ = merge.split_at(t.price_quotes, cuts[0])
    merge.write_price_table(clean.clean_stock_prices(first, t.instruments, fx), root)
    for lo, hi in zip(cuts, cuts[1:] + [None]):
        _, rest = merge.split_at(t.price_quotes, lo)
        batch = rest if hi is None else merge.split_at(rest, hi)[0]
        got = rows_of(merge.merge_price_rows(spark, root, batch, t.instruments, fx))
    assert got == full


def test_fx_stream_with_late_batches_equals_rebuild(spark, scratch):
    folder = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    root, ckpt = os.path.join(scratch, "fx"), os.path.join(scratch, "ckpt")
    pattern = f"{landing}/*.parquet"
    for part in range(3):
        _land(spark, folder, "fx_quotes", landing, 3, part)
        got = streams.stream_fx_rates(spark, pattern, root, ckpt, max_files_per_trigger=1)
        got_rows = rows_of(got)
    fx = spark.read.parquet(f"{folder}/fx_quotes.parquet")
    assert got_rows == rows_of(clean.clean_fx_rates(fx))
