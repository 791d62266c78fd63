"""Statistics of any range of months, from monthly summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sizes of the sketches (about 0.8 percent standard error for tickers, 0.1 percent of the ranks for returns).
TICKER_SKETCH_BITS = 14
RETURN_SKETCH_ITEMS = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_summaries(prices: DataFrame) -> DataFrame:
    """Per calendar month of clean prices: row counts, a sketch of its tickers and one of its daily returns.

    Sketches are built in each input task and merged, so a month's rows never meet in one
    task. ``returns`` is NULL in a month without any; rows without a date are left out.
    """
    return (prices.filter("trade_date IS NOT NULL").groupBy(F.trunc("trade_date", "month").alias("month"))
            .agg(F.count("*").alias("price_rows"), F.count("daily_return_pct").alias("return_rows"),
                 F.hll_sketch_agg("ticker", F.lit(TICKER_SKETCH_BITS)).alias("tickers"),
                 F.kll_sketch_agg_double("daily_return_pct", F.lit(RETURN_SKETCH_ITEMS)).alias("returns"))
            .withColumn("returns", F.when(F.col("return_rows") > 0, F.col("returns"))))


def range_statistics(summaries: DataFrame) -> DataFrame:
    """One row per pair of months, the first not after the last, from ``monthly_summaries``.

    For each first month, the summaries are merged once along the months that follow, and every
    step answers one range. The work depends on the number of months, not on that of prices.
    """
    # The list of months is as short as the calendar.
    months = summaries.agg(F.collect_set("month")).scalar()
    ranges = summaries.withColumn("months", months).withColumn(
        "first_month", F.explode(F.filter("months", lambda first: first <= F.col("month"))))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = ranges.select(
        "first_month", F.col("month").alias("last_month"),
        *(F.sum(c).over(so_far).alias(c) for c in ("price_rows", "return_rows")),
        F.hll_union_agg("tickers").over(so_far).alias("tickers"),
        F.kll_merge_agg_double("returns").over(so_far).alias("returns"))
    quantile = lambda q: F.when(F.col("return_rows") > 0, F.kll_sketch_get_quantile_double("returns", F.lit(q)))
    return merged.select("first_month", "last_month", "price_rows", "return_rows", F.hll_sketch_estimate("tickers").alias("approx_tickers"),
                         *(quantile(q).alias(name) for name, q in QUANTILES.items()))
