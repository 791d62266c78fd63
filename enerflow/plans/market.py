"""Price, exchange-rate and scorecard tables built on the clean prices.

``prices`` is always the clean stock price table (``plans.clean``); every
window here runs over one instrument's de-duplicated daily series, whose length
is bounded by the trading calendar rather than by the feed volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import exact_mean, month_start, pct_change
from enerflow.operators.timeseries import asof_backward, frame_stats_at
from enerflow.plans.clean import CLEAN_FX_RATES_CTE, CLEAN_STOCK_PRICES_CTE, USD_INR
from enerflow.plans.energy import OVERVIEW_BASE
from enerflow.plans.sqltext import with_ctes

TRADING_DAYS = 252
SQRT_TRADING_DAYS = math.sqrt(TRADING_DAYS)


def _benchmark_months(prices: DataFrame, energy_products: DataFrame,
                      tickers: Sequence[str]) -> DataFrame:
    rows = prices.filter(F.col("ticker").isin(*tickers) & F.col("close_price").isNotNull())
    monthly = (rows.groupBy("ticker", month_start("trade_date").alias("period"))
               .agg(exact_mean("close_price").alias("avg_monthly_price"),
                    F.max("close_price").alias("high_monthly_price"),
                    F.min("close_price").alias("low_monthly_price")))
    prods = F.broadcast(energy_products.select(
        F.col("product_name").alias("energy_product"), F.col("benchmark_ticker").alias("ticker"),
        "price_unit"))
    return monthly.join(prods, "ticker", "inner")


def benchmark_price_trends(prices: DataFrame, energy_products: DataFrame,
                           tickers: Sequence[str] = ("CL", "NG"),
                           lag_by: str = "product") -> DataFrame:
    """Monthly mean, high and low benchmark close per energy product with
    month-on-month and year-on-year (12 rows back) changes.

    A benchmark shared by two products gives both the same figures. With
    ``lag_by='product'`` changes compare within a product; with
    ``lag_by='ticker'`` all rows of a benchmark form one sequence ordered by
    month, then product, so a shared benchmark's second product shows no
    monthly change and twelve rows back is six months.
    """
    months = _benchmark_months(prices, energy_products, tickers)
    if lag_by == "ticker":
        w = Window.partitionBy("ticker").orderBy("period", "energy_product")
    else:
        w = Window.partitionBy("energy_product").orderBy("period")
    avg = F.col("avg_monthly_price")
    return months.select(
        "energy_product", "period", F.year("period").alias("year"),
        F.month("period").alias("month"), F.col("ticker").alias("benchmark_ticker"),
        "avg_monthly_price", "high_monthly_price", "low_monthly_price", "price_unit",
        pct_change(avg, F.lag(avg, 1).over(w)).alias("price_mom_change_pct"),
        pct_change(avg, F.lag(avg, 12).over(w)).alias("price_yoy_change_pct"))


def monthly_price_bars(prices: DataFrame, with_usd: bool = True) -> DataFrame:
    """Monthly bars per instrument: native (and US-dollar) mean, high and low
    close, total volume and trading days."""
    native = [exact_mean("close_price").alias("avg_close"),
              F.max("close_price").alias("high_close"),
              F.min("close_price").alias("low_close")]
    usd = [exact_mean("close_price_usd").alias("avg_close_usd"),
           F.max("close_price_usd").alias("high_close_usd"),
           F.min("close_price_usd").alias("low_close_usd")] if with_usd else []
    return (prices.groupBy("ticker", month_start("trade_date").alias("period"))
            .agg(*native, *usd,
                 F.sum("volume").alias("total_volume"),
                 F.count("close_price").alias("trading_days")))


def fx_monthly_rates(fx_rates: DataFrame) -> DataFrame:
    """Monthly mean, high and low close per currency pair with the change of
    the monthly mean against the pair's previous existing month."""
    monthly = (fx_rates.filter(F.col("close_rate").isNotNull())
               .groupBy("currency_pair", month_start("trade_date").alias("month"))
               .agg(exact_mean("close_rate").alias("avg_rate"),
                    F.max("close_rate").alias("high_rate"),
                    F.min("close_rate").alias("low_rate"),
                    F.count(F.lit(1)).alias("trading_days")))
    w = Window.partitionBy("currency_pair").orderBy("month")
    avg = F.col("avg_rate")
    return monthly.withColumn("mom_change_pct", pct_change(avg, F.lag(avg).over(w)))


def latest_quote_per_ticker(prices: DataFrame) -> DataFrame:
    """The newest clean bar of each instrument, whatever its prices."""
    cols = ["close_price", "close_price_usd", "volume", "daily_return_pct"]
    packed = F.max(F.struct("trade_date", *cols)).alias("r")
    return (prices.groupBy("ticker").agg(packed)
            .select("ticker", "r.trade_date", *[f"r.{c}" for c in cols]))


def year_ago_cutoff(date_col) -> F.Column:
    """The same day one calendar year earlier (29 February becomes the 28th)."""
    return F.add_months(date_col, -12)


def year_ago_prices(prices: DataFrame) -> DataFrame:
    """Per instrument: the last US-dollar close on or before one year before
    its latest date, however old."""
    w = Window.partitionBy("ticker")
    rows = prices.select("ticker", "trade_date", "close_price_usd",
                         year_ago_cutoff(F.max("trade_date").over(w)).alias("cutoff_date"))
    before = F.when(F.col("trade_date") <= F.col("cutoff_date"), F.col("trade_date"))
    return (rows.groupBy("ticker")
            .agg(F.max("trade_date").alias("latest_date"),
                 F.first("cutoff_date").alias("cutoff_date"),
                 F.max(before).alias("year_ago_date"),
                 F.max_by("close_price_usd", before).alias("year_ago_price_usd"))
            .select("ticker", "latest_date", "cutoff_date", "year_ago_date", "year_ago_price_usd"))


def _volatility(returns) -> F.Column:
    return F.stddev_samp(returns) * F.lit(SQRT_TRADING_DAYS)


def int_mean(volume) -> F.Column:
    """Integer mean: sum of the non-NULL values divided by their count,
    truncated; NULL over no values."""
    n = F.count(volume)
    return F.when(n > 0, F.call_function("div", F.sum(volume), n))


def trailing_stats(prices: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Range, volatility and mean volume over each instrument's newest ``n`` rows."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    newest = prices.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    return (newest.groupBy("ticker")
            .agg(F.count(F.lit(1)).cast("int").alias("rows_used"),
                 F.min("trade_date").alias("window_start"),
                 F.max("close_price_usd").alias("high_usd"),
                 F.min("close_price_usd").alias("low_usd"),
                 _volatility(F.col("daily_return_pct")).alias("volatility"),
                 int_mean(F.col("volume")).alias("avg_daily_volume")))


def scorecard_metrics(prices: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Latest price, one-year US-dollar return, ``n``-row range, volatility and
    mean volume per instrument, from one window pass and one aggregate.

    The year-ago row is looked up over the whole series, not only the newest
    ``n`` rows, since it can lie beyond them.
    """
    w_all = Window.partitionBy("ticker")
    w_new = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    rows = prices.select(
        "ticker", "trade_date", "close_price", "close_price_usd", "volume", "daily_return_pct",
        F.row_number().over(w_new).alias("rn"),
        year_ago_cutoff(F.max("trade_date").over(w_all)).alias("cutoff"))
    recent = F.col("rn") <= n
    before = F.when(F.col("trade_date") <= F.col("cutoff"), F.col("trade_date"))
    return (rows.groupBy("ticker")
            .agg(F.max("trade_date").alias("price_date"),
                 F.max_by("close_price", "trade_date").alias("current_price"),
                 F.max_by("close_price_usd", "trade_date").alias("current_price_usd"),
                 F.max_by("close_price_usd", before).alias("year_ago_price_usd"),
                 F.max(F.when(recent, F.col("close_price_usd"))).alias("week_52_high"),
                 F.min(F.when(recent, F.col("close_price_usd"))).alias("week_52_low"),
                 _volatility(F.when(recent, F.col("daily_return_pct"))).alias("volatility"),
                 int_mean(F.when(recent, F.col("volume"))).alias("avg_daily_volume"))
            .withColumn("yoy_return_pct",
                        pct_change(F.col("current_price_usd"), F.col("year_ago_price_usd"))))


def attach_role(df: DataFrame, instruments: DataFrame, countries: DataFrame,
                energy_products: DataFrame, overview: DataFrame, year_col: str) -> DataFrame:
    """Add ``country_name`` and the ``energy_role`` of the instrument's country
    and primary product in year ``year_col`` (left lookups; NULL keys never match).

    ``df`` must carry ``country_id`` and ``primary_energy_product_id``.
    """
    ctry = countries.select("country_id", "country_name")
    prods = F.broadcast(energy_products.select(
        F.col("energy_product_id").alias("primary_energy_product_id"),
        F.col("product_name").alias("_product")))
    roles = overview.select(F.col("country_id").alias("_c"), F.col("year").alias("_y"),
                            F.col("energy_product").alias("_p"), F.col("energy_role"))
    out = (df.join(ctry, "country_id", "left")
             .join(prods, "primary_energy_product_id", "left"))
    cond = ((out.country_id == roles._c) & (F.col(year_col) == roles._y)
            & (out._product == roles._p))
    return out.join(roles, cond, "left").drop("_c", "_y", "_p", "_product")


def stock_performance(instruments: DataFrame, prices: DataFrame, countries: DataFrame,
                      energy_products: DataFrame, rates: DataFrame,
                      overview: DataFrame) -> DataFrame:
    """Per-instrument scorecard: latest price, one-year US-dollar return,
    52-week (252-row) range, annualised volatility, Sharpe ratio against the
    risk-free rate of the latest price's year, and mean volume.

    Every instrument keeps a row; one without prices has NULL metrics.
    """
    metrics = scorecard_metrics(prices)
    rate = F.broadcast(rates.select(F.col("year").alias("_rate_year"),
                                    F.col("rate_pct").alias("risk_free_rate_used")))
    spine = instruments.select("ticker", "company_name", "country_id", "asset_type", "category",
                               "currency", "primary_energy_product_id")
    joined = spine.join(metrics, "ticker", "left").withColumn("_year", F.year("price_date"))
    joined = joined.join(rate, joined._year == rate._rate_year, "left")
    joined = attach_role(joined, instruments, countries, energy_products, overview, "_year")
    return joined.select(
        "ticker", "company_name", "country_id", "country_name", "energy_role", "asset_type",
        "category", "currency", "current_price", "current_price_usd", "yoy_return_pct",
        "week_52_high", "week_52_low", "volatility",
        F.try_divide(F.col("yoy_return_pct") - F.col("risk_free_rate_used"),
                     F.col("volatility")).alias("sharpe_ratio"),
        "risk_free_rate_used", "avg_daily_volume", "price_date")


def sector_performance(performance: DataFrame) -> DataFrame:
    """Scorecards rolled up by asset type and category, with the best instrument."""
    yoy = F.col("yoy_return_pct")
    best = F.min(F.when(yoy.isNotNull(), F.struct((-yoy).alias("k"), F.col("ticker").alias("t"))))
    return (performance.groupBy("asset_type", "category")
            .agg(F.count(F.lit(1)).alias("instruments"),
                 F.count("price_date").alias("priced"),
                 F.avg("yoy_return_pct").alias("mean_yoy_return_pct"),
                 F.avg("volatility").alias("mean_volatility"),
                 F.avg("sharpe_ratio").alias("mean_sharpe_ratio"),
                 best.alias("b"))
            .select("asset_type", "category", "instruments", "priced", "mean_yoy_return_pct",
                    "mean_volatility", "mean_sharpe_ratio", F.col("b.t").alias("best_ticker")))


def monthly_scorecard_history(prices: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """The scorecard recomputed as of every month end with a row.

    Each ticker-month is anchored at its last row. Range and volatility over
    the newest ``n`` rows come from ``frame_stats_at`` (a bucketed equi-join
    that evaluates frames only at the anchors) and the year-ago price from a
    sort-based as-of lookup, so the cost stays linear in an instrument's rows.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    numbered = prices.select(
        "ticker", "trade_date", "close_price_usd", "daily_return_pct",
        F.row_number().over(order).alias("rn"),
        F.lead("trade_date").over(order).alias("_next"))
    month_end = (F.col("_next").isNull()
                 | (month_start("_next") != month_start("trade_date")))
    ends = numbered.filter(month_end).select(
        "ticker", F.col("rn").alias("end_rn"), month_start("trade_date").alias("month"),
        F.col("trade_date").alias("price_date"), F.col("close_price_usd").alias("current_price_usd"),
        year_ago_cutoff(F.col("trade_date")).alias("_cutoff"))
    stats = frame_stats_at(
        numbered, ends, ["ticker"], "rn", "end_rn", n,
        [F.max("close_price_usd").alias("week_52_high"),
         F.min("close_price_usd").alias("week_52_low"),
         _volatility(F.col("daily_return_pct")).alias("volatility")])
    looked = asof_backward(ends, prices, ["ticker"], "_cutoff", "trade_date",
                           ["close_price_usd"], prefix="_ago_")
    return looked.join(stats, ["ticker", "end_rn"], "inner").select(
        "ticker", "month", "price_date", "current_price_usd",
        pct_change(F.col("current_price_usd"), F.col("_ago_close_price_usd")).alias("yoy_return_pct"),
        "week_52_high", "week_52_low", "volatility")


def restate_usd_in_inr(prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every clean US-dollar close in rupees at the same day's USD/INR close."""
    usd_inr = (fx_rates.filter(F.col("currency_pair") == USD_INR)
               .select("trade_date", F.col("close_rate").alias("usd_inr_rate")))
    joined = prices.select("ticker", "trade_date", "close_price_usd").join(usd_inr, "trade_date", "left")
    return joined.select("ticker", "trade_date", "close_price_usd", "usd_inr_rate",
                         (F.col("close_price_usd") * F.col("usd_inr_rate")).cast("double")
                         .alias("close_price_inr"))


def missing_fx_days(prices: DataFrame, instruments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Trading days on which rupee or euro instruments lack a needed same-day rate."""
    from enerflow.plans.clean import fx_by_date
    cur = instruments.select("ticker", "currency").filter(F.col("currency").isin("INR", "EUR"))
    rows = prices.select("ticker", "trade_date").join(cur, "ticker", "inner")
    joined = rows.join(fx_by_date(fx_rates), "trade_date", "left")
    missing = F.array_compact(F.array(
        F.when(F.col("usd_inr").isNull(), F.lit("USD/INR")),
        F.when((F.col("currency") == "EUR") & F.col("eur_inr").isNull(), F.lit("EUR/INR"))))
    lacking = joined.withColumn("missing", missing).filter(F.size("missing") > 0)
    return (lacking.groupBy("trade_date")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing"))))
                 .alias("missing_pairs"),
                 F.count(F.lit(1)).alias("affected_rows")))


def price_series_gaps(prices: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Gaps longer than ``max_gap_days`` calendar days between consecutive rows."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    rows = prices.select("ticker", F.lag("trade_date").over(w).alias("gap_start"),
                         F.col("trade_date").alias("gap_end"))
    gaps = rows.withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    return gaps.filter(F.col("gap_days") > max_gap_days).select("ticker", "gap_start", "gap_end", "gap_days")


QUANTILES = (0.01, 0.05, 0.50, 0.95, 0.99)


def return_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentiles of daily returns
    per asset type and year, from mergeable quantile sketches (no sort of a
    whole group). Rank error is at most ``n / accuracy``."""
    rows = prices.filter(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx("daily_return_pct", list(QUANTILES), accuracy)
    agg = (rows.groupBy("asset_type", F.year("trade_date").alias("year"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.select("asset_type", "year", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def fx_volatility(fx_rates: DataFrame) -> DataFrame:
    """Currency risk per pair and calendar year: trading days with a close,
    mean daily change and the annualised volatility of daily changes
    (sample standard deviation x sqrt(252); NULL below two changes)."""
    chg = F.col("daily_change_pct")
    return (fx_rates.groupBy("currency_pair", F.year("trade_date").alias("year"))
            .agg(F.count("close_rate").alias("trading_days"),
                 F.count(chg).alias("changes"),
                 F.avg(chg).alias("mean_change_pct"),
                 _volatility(chg).alias("volatility_pct"),
                 F.min(chg).alias("worst_change_pct"),
                 F.max(chg).alias("best_change_pct")))


# ---- reference SQL (DuckDB) ------------------------------------------------

PRICE_BASE = (CLEAN_FX_RATES_CTE, CLEAN_STOCK_PRICES_CTE)


def _pct(cur: str, prev: str) -> str:
    return f"CAST({cur} - {prev} AS DOUBLE) / NULLIF(CAST({prev} AS DOUBLE), 0) * 100"


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / NULLIF(count({col}), 0)"


def benchmark_sql(partition: str, order: str) -> str:
    return with_ctes(*PRICE_BASE, select=f"""SELECT energy_product, period, CAST(year(period) AS INTEGER) AS year,
       CAST(month(period) AS INTEGER) AS month, benchmark_ticker, avg_monthly_price,
       high_monthly_price, low_monthly_price, price_unit,
       {_pct('avg_monthly_price', f'lag(avg_monthly_price, 1) OVER (PARTITION BY {partition} ORDER BY {order})')}
           AS price_mom_change_pct,
       {_pct('avg_monthly_price', f'lag(avg_monthly_price, 12) OVER (PARTITION BY {partition} ORDER BY {order})')}
           AS price_yoy_change_pct
FROM (
  SELECT p.product_name AS energy_product, m.period, m.ticker AS benchmark_ticker,
         m.avg_monthly_price, m.high_monthly_price, m.low_monthly_price, p.price_unit
  FROM (SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS period,
               {_mean('close_price')} AS avg_monthly_price,
               max(close_price) AS high_monthly_price, min(close_price) AS low_monthly_price
        FROM clean_stock_prices WHERE ticker IN ('CL', 'NG') AND close_price IS NOT NULL
        GROUP BY ALL) m
  JOIN energy_products p ON p.benchmark_ticker = m.ticker)""")


BENCHMARK_PRICE_TRENDS_SQL = benchmark_sql("energy_product", "period")
BENCHMARK_PRICE_TRENDS_BY_TICKER_SQL = benchmark_sql("benchmark_ticker", "period, energy_product")

MONTHLY_PRICE_BARS_SQL = with_ctes(*PRICE_BASE, select=f"""SELECT ticker,
       CAST(date_trunc('month', trade_date) AS DATE) AS period,
       {_mean('close_price')} AS avg_close, max(close_price) AS high_close, min(close_price) AS low_close,
       {_mean('close_price_usd')} AS avg_close_usd, max(close_price_usd) AS high_close_usd,
       min(close_price_usd) AS low_close_usd, CAST(sum(volume) AS BIGINT) AS total_volume,
       count(close_price) AS trading_days
FROM clean_stock_prices GROUP BY ALL""")

FX_MONTHLY_RATES_SQL = with_ctes(CLEAN_FX_RATES_CTE, select=f"""SELECT *,
       {_pct('avg_rate', 'lag(avg_rate) OVER (PARTITION BY currency_pair ORDER BY month)')} AS mom_change_pct
FROM (SELECT currency_pair, CAST(date_trunc('month', trade_date) AS DATE) AS month,
             {_mean('close_rate')} AS avg_rate, max(close_rate) AS high_rate,
             min(close_rate) AS low_rate, count(*) AS trading_days
      FROM clean_fx_rates WHERE close_rate IS NOT NULL GROUP BY ALL)""")

LATEST_QUOTE_PER_TICKER_SQL = with_ctes(*PRICE_BASE, select="""SELECT ticker, trade_date, close_price,
       close_price_usd, volume, daily_return_pct
FROM clean_stock_prices
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1""")

YEAR_AGO_CTE = """year_ago AS (
  SELECT l.ticker, l.latest_date, l.cutoff_date, a.trade_date AS year_ago_date,
         a.close_price_usd AS year_ago_price_usd
  FROM (SELECT ticker, max(trade_date) AS latest_date,
               CAST(max(trade_date) - INTERVAL 1 YEAR AS DATE) AS cutoff_date
        FROM clean_stock_prices GROUP BY ticker) l
  LEFT JOIN LATERAL (
    SELECT trade_date, close_price_usd FROM clean_stock_prices p
    WHERE p.ticker = l.ticker AND p.trade_date <= l.cutoff_date
    ORDER BY trade_date DESC LIMIT 1) a ON TRUE)"""

YEAR_AGO_PRICES_SQL = with_ctes(*PRICE_BASE, YEAR_AGO_CTE, select="SELECT * FROM year_ago")

TRAILING_CTE = """trailing_stats AS (
  SELECT ticker, CAST(count(*) AS INTEGER) AS rows_used, min(trade_date) AS window_start,
         max(close_price_usd) AS high_usd, min(close_price_usd) AS low_usd,
         stddev_samp(daily_return_pct) * sqrt(252) AS volatility,
         CAST(CASE WHEN count(volume) > 0 THEN trunc(sum(volume) / count(volume)) END AS BIGINT)
             AS avg_daily_volume
  FROM (SELECT * FROM clean_stock_prices
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 252)
  GROUP BY ticker)"""

TRAILING_252_STATS_SQL = with_ctes(*PRICE_BASE, TRAILING_CTE, select="SELECT * FROM trailing_stats")

STOCK_PERFORMANCE_CTE = f"""stock_performance AS (
  SELECT i.ticker, i.company_name, i.country_id, c.country_name, o.energy_role, i.asset_type,
         i.category, i.currency, lt.close_price AS current_price, lt.close_price_usd AS current_price_usd,
         {_pct('lt.close_price_usd', 'ya.year_ago_price_usd')} AS yoy_return_pct,
         tr.high_usd AS week_52_high, tr.low_usd AS week_52_low, tr.volatility,
         ({_pct('lt.close_price_usd', 'ya.year_ago_price_usd')} - r.rate_pct)
             / NULLIF(tr.volatility, 0) AS sharpe_ratio,
         r.rate_pct AS risk_free_rate_used, tr.avg_daily_volume, lt.trade_date AS price_date
  FROM instruments i
  LEFT JOIN (SELECT * FROM clean_stock_prices
             QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1) lt
         ON lt.ticker = i.ticker
  LEFT JOIN year_ago ya ON ya.ticker = i.ticker
  LEFT JOIN trailing_stats tr ON tr.ticker = i.ticker
  LEFT JOIN risk_free_rates r ON r.year = year(lt.trade_date)
  LEFT JOIN countries c ON c.country_id = i.country_id
  LEFT JOIN energy_products ep ON ep.energy_product_id = i.primary_energy_product_id
  LEFT JOIN energy_overview o ON o.country_id = i.country_id AND o.year = year(lt.trade_date)
                             AND o.energy_product = ep.product_name)"""

PERFORMANCE_BASE = (*OVERVIEW_BASE, YEAR_AGO_CTE, TRAILING_CTE, STOCK_PERFORMANCE_CTE)

STOCK_PERFORMANCE_SQL = with_ctes(*PERFORMANCE_BASE, select="SELECT * FROM stock_performance")

SECTOR_PERFORMANCE_SQL = with_ctes(*PERFORMANCE_BASE, select="""SELECT asset_type, category,
       count(*) AS instruments, count(price_date) AS priced,
       avg(yoy_return_pct) AS mean_yoy_return_pct, avg(volatility) AS mean_volatility,
       avg(sharpe_ratio) AS mean_sharpe_ratio,
       arg_min(ticker, (-yoy_return_pct, ticker)) FILTER (WHERE yoy_return_pct IS NOT NULL) AS best_ticker
FROM stock_performance GROUP BY asset_type, category""")

RESTATE_USD_IN_INR_SQL = with_ctes(*PRICE_BASE, select="""SELECT p.ticker, p.trade_date, p.close_price_usd,
       f.close_rate AS usd_inr_rate,
       CAST(CAST(p.close_price_usd AS DECIMAL(38,6)) * CAST(f.close_rate AS DECIMAL(38,6)) AS DOUBLE)
           AS close_price_inr
FROM clean_stock_prices p
LEFT JOIN clean_fx_rates f ON f.trade_date = p.trade_date AND f.currency_pair = 'USD/INR'""")

MISSING_FX_DAYS_SQL = with_ctes(*PRICE_BASE, select="""SELECT trade_date,
       list_sort(list_distinct(flatten(list(missing)))) AS missing_pairs, count(*) AS affected_rows
FROM (
  SELECT p.trade_date,
         list_filter([CASE WHEN u.close_rate IS NULL THEN 'USD/INR' END,
                      CASE WHEN i.currency = 'EUR' AND e.close_rate IS NULL THEN 'EUR/INR' END],
                     lambda x: x IS NOT NULL) AS missing
  FROM clean_stock_prices p JOIN instruments i ON i.ticker = p.ticker
  LEFT JOIN clean_fx_rates u ON u.trade_date = p.trade_date AND u.currency_pair = 'USD/INR'
  LEFT JOIN clean_fx_rates e ON e.trade_date = p.trade_date AND e.currency_pair = 'EUR/INR'
  WHERE i.currency IN ('INR', 'EUR'))
WHERE len(missing) > 0
GROUP BY trade_date""")

PRICE_SERIES_GAPS_SQL = with_ctes(*PRICE_BASE, select="""SELECT ticker, gap_start, gap_end,
       CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM (SELECT ticker, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS gap_start,
             trade_date AS gap_end FROM clean_stock_prices)
WHERE gap_end - gap_start > 5""")

MONTHLY_SCORECARD_HISTORY_SQL = with_ctes(*PRICE_BASE, select=f"""SELECT e.ticker, e.month, e.price_date,
       e.current_price_usd, {_pct('e.current_price_usd', 'a.close_price_usd')} AS yoy_return_pct,
       e.week_52_high, e.week_52_low, e.volatility
FROM (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, trade_date AS price_date,
         close_price_usd AS current_price_usd, week_52_high, week_52_low, volatility,
         CAST(trade_date - INTERVAL 1 YEAR AS DATE) AS cutoff
  FROM (SELECT *, max(close_price_usd) OVER f AS week_52_high, min(close_price_usd) OVER f AS week_52_low,
               stddev_samp(daily_return_pct) OVER f * sqrt(252) AS volatility,
               max(trade_date) OVER (PARTITION BY ticker, date_trunc('month', trade_date)) AS month_last
        FROM clean_stock_prices
        WINDOW f AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
  WHERE trade_date = month_last) e
LEFT JOIN LATERAL (
  SELECT close_price_usd FROM clean_stock_prices p
  WHERE p.ticker = e.ticker AND p.trade_date <= e.cutoff
  ORDER BY p.trade_date DESC LIMIT 1) a ON TRUE""")

FX_VOLATILITY_SQL = with_ctes(CLEAN_FX_RATES_CTE, select="""SELECT currency_pair,
       CAST(year(trade_date) AS INTEGER) AS year, count(close_rate) AS trading_days,
       count(daily_change_pct) AS changes, avg(daily_change_pct) AS mean_change_pct,
       stddev_samp(daily_change_pct) * sqrt(252) AS volatility_pct,
       min(daily_change_pct) AS worst_change_pct, max(daily_change_pct) AS best_change_pct
FROM clean_fx_rates GROUP BY currency_pair, year(trade_date)""")
