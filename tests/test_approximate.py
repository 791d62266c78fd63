"""Approximate jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from enerflow import jobs
from tests.helpers import data_dir


def test_return_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    approx = {(r.asset_type, r.year): r for r in jobs.return_quantiles_approx(spark, folder).collect()}
    rows = (jobs.clean_stock_prices(spark, folder).filter(F.col("daily_return_pct").isNotNull())
            .select("asset_type", F.year("trade_date").alias("year"), "daily_return_pct").collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.asset_type, r.year), []).append(r.daily_return_pct)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        got = approx[key]
        assert got.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, name in ((0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            value = getattr(got, name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{key} {name} {value} is not a value of the group"
            assert min(abs(r - exact_rank) for r in ranks) <= tol, (key, name)


def test_daily_active_tickers_are_exact(spark):
    folder = data_dir("sf0.01")
    got = {r.trade_date: (r.rows, r.approx_tickers) for r in jobs.daily_active_tickers_approx(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/price_quotes.parquet")
    assert got == {r.trade_date: (r.rows, r.n) for r in raw.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("n")).collect()}
