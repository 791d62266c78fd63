"""Crisis event studies: prices around each crisis, return, drawdown and recovery.

Every crisis window is padded by ``pad_days`` on both sides; an open crisis
runs to ``as_of``. Per (crisis, instrument) metrics come from one window pass
over the priced rows of that pair -- one shuffle -- and the windows hold at
most the days of one padded crisis window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import exact_mean, pct_change
from enerflow.operators.intervals import interval_join
from enerflow.plans.market import attach_role
from enerflow.plans.clean import CLEAN_FX_RATES_CTE, CLEAN_STOCK_PRICES_CTE
from enerflow.plans.energy import OVERVIEW_BASE
from enerflow.plans.sqltext import with_ctes

DEFAULT_AS_OF = "2026-03-31"
PAD_DAYS = 30
PAIR = ["crisis_id", "ticker"]

WINDOW_PRICE_COLUMNS = [
    "crisis_id", "crisis_name", "start_date", "end_date", "is_ongoing", "crisis_duration_days",
    "analysis_window_start", "analysis_window_end", "ticker", "company_name", "country_id",
    "asset_type", "category", "trade_date", "close_price_usd"]


def crisis_windows(events: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                   pad_days: int = PAD_DAYS) -> DataFrame:
    """Crises with their length and padded analysis window."""
    as_of_date = F.lit(str(as_of)).cast("date")
    return events.select(
        "crisis_id", "crisis_name", "start_date", "end_date", "is_ongoing",
        F.datediff("end_date", "start_date").alias("crisis_duration_days"),
        F.date_sub("start_date", pad_days).alias("analysis_window_start"),
        F.date_add(F.coalesce(F.col("end_date"), as_of_date), pad_days).alias("analysis_window_end"))


def crisis_window_prices(events: DataFrame, instruments: DataFrame, prices: DataFrame,
                         as_of: str | dt.date = DEFAULT_AS_OF,
                         pad_days: int = PAD_DAYS) -> DataFrame:
    """Every instrument's US-dollar closes inside each padded crisis window.

    Priced rows come from a bucketed interval join of the price table to the
    crisis windows. A (crisis, instrument) pair with no price row in its window
    gets one row with NULL date and price: each instrument explodes the crisis
    ids it has no prices for (the crisis list, a fixed handful of ids, enters
    as a scalar subquery minus the ids the instrument was priced in), so no
    join forms all crisis-instrument pairs.
    """
    windows = F.broadcast(crisis_windows(events, as_of, pad_days))
    attrs = instruments.select("ticker", "company_name", "country_id", "asset_type", "category")
    priced = interval_join(prices.select("ticker", "trade_date", "close_price_usd"),
                           windows, "trade_date", "analysis_window_start", "analysis_window_end",
                           broadcast_windows=True)
    priced = priced.join(attrs, "ticker", "inner").select(*WINDOW_PRICE_COLUMNS)
    all_ids = windows.select(F.collect_list("crisis_id")).scalar()
    priced_ids = priced.groupBy("ticker").agg(F.collect_set("crisis_id").alias("_priced"))
    none = F.array().cast("array<bigint>")
    missing = (attrs.join(priced_ids, "ticker", "left")
               .select(*attrs.columns,
                       F.explode(F.array_except(all_ids, F.coalesce(F.col("_priced"), none)))
                       .alias("crisis_id")))
    empty = (missing.join(windows, "crisis_id", "inner")
             .withColumn("trade_date", F.lit(None).cast("date"))
             .withColumn("close_price_usd", F.lit(None).cast("decimal(18,6)"))
             .select(*WINDOW_PRICE_COLUMNS))
    return priced.unionByName(empty)


def pair_metrics(window_prices: DataFrame) -> DataFrame:
    """Priced rows of each (crisis, instrument) with that pair's metrics attached.

    Adds pre/post dates and prices (first and last priced day), low and high,
    ``first_low_date`` (earliest day at the low) and ``recovery_date`` (first
    day after the earliest low priced at or above the first price). All are
    window aggregates over the same partitioning, so the plan has one shuffle.
    """
    rows = window_prices.filter(F.col("close_price_usd").isNotNull() & F.col("trade_date").isNotNull())
    w = Window.partitionBy(*PAIR)
    price, date = F.col("close_price_usd"), F.col("trade_date")
    stage1 = rows.select(
        "*",
        F.min(date).over(w).alias("pre_crisis_date"),
        F.max(date).over(w).alias("post_crisis_date"),
        F.min_by(price, date).over(w).alias("pre_crisis_price"),
        F.max_by(price, date).over(w).alias("post_crisis_price"),
        F.min(price).over(w).alias("crisis_low"),
        F.max(price).over(w).alias("crisis_high"),
        F.count(F.lit(1)).over(w).alias("priced_days"))
    stage2 = stage1.withColumn(
        "first_low_date", F.min(F.when(price == F.col("crisis_low"), date)).over(w))
    rebound = (date > F.col("first_low_date")) & (price >= F.col("pre_crisis_price"))
    return stage2.withColumn("recovery_date", F.min(F.when(rebound, date)).over(w))


def crisis_event_summary(window_prices: DataFrame) -> DataFrame:
    """First and last priced dates, their prices, low, high and priced days per pair."""
    rows = window_prices.filter(F.col("close_price_usd").isNotNull() & F.col("trade_date").isNotNull())
    price, date = F.col("close_price_usd"), F.col("trade_date")
    return (rows.groupBy(*PAIR)
            .agg(F.min(date).alias("pre_crisis_date"), F.max(date).alias("post_crisis_date"),
                 F.min_by(price, date).alias("pre_crisis_price"),
                 F.max_by(price, date).alias("post_crisis_price"),
                 F.min(price).alias("crisis_low"), F.max(price).alias("crisis_high"),
                 F.count(F.lit(1)).alias("priced_days")))


def crisis_low_dates(window_prices: DataFrame) -> DataFrame:
    """Every date at which an instrument touched its crisis-window low."""
    m = pair_metrics(window_prices)
    lows = m.filter(F.col("close_price_usd") == F.col("crisis_low"))
    w = Window.partitionBy(*PAIR).orderBy("trade_date")
    return lows.select(*PAIR, F.col("trade_date").alias("crisis_low_date"), "crisis_low",
                       F.row_number().over(w).alias("low_rank"))


def crisis_first_recovery(window_prices: DataFrame) -> DataFrame:
    """First date after the earliest low on which the price regained its first level."""
    m = pair_metrics(window_prices).filter(F.col("trade_date") == F.col("pre_crisis_date"))
    return m.select(*PAIR, F.col("first_low_date").alias("earliest_low_date"), "pre_crisis_price",
                    "recovery_date",
                    F.datediff("recovery_date", "first_low_date").alias("days_to_recover"))


ANALYSIS_COLUMNS = [
    "crisis_id", "crisis_name", "is_ongoing", "crisis_duration_days", "start_date", "ticker",
    "company_name", "country_id", "asset_type", "category", "pre_crisis_date",
    "post_crisis_date", "crisis_low", "crisis_high", "pre_crisis_price", "post_crisis_price",
    "country_name", "energy_role", "crisis_return_pct", "max_drawdown_pct", "has_recovered",
    "crisis_low_date", "recovery_days"]


def crisis_analysis(window_prices: DataFrame, instruments: DataFrame, countries: DataFrame,
                    energy_products: DataFrame, overview: DataFrame,
                    low_ties: str = "all") -> DataFrame:
    """Return, drawdown from the first price, recovery flag and days from the
    low to the first rebound, per crisis and instrument.

    With ``low_ties='all'`` a low reached on several days gives one row per
    such day, all measured to the rebound after the earliest low (so days can
    be negative); ``low_ties='first'`` keeps only the earliest low.
    The role is the instrument country's role for its primary product in the
    crisis start year.
    """
    m = pair_metrics(window_prices)
    lows = m.filter(F.col("close_price_usd") == F.col("crisis_low"))
    if low_ties == "first":
        lows = lows.filter(F.col("trade_date") == F.col("first_low_date"))
    pre, post, low = F.col("pre_crisis_price"), F.col("post_crisis_price"), F.col("crisis_low")
    base = lows.select(
        *[c for c in ANALYSIS_COLUMNS if c in lows.columns and c != "country_name"],
        F.col("trade_date").alias("crisis_low_date"), "recovery_date")
    base = base.join(instruments.select("ticker", "primary_energy_product_id"), "ticker", "left")
    base = base.withColumn("_year", F.year("start_date"))
    with_role = attach_role(base, instruments, countries, energy_products, overview, "_year")
    return with_role.select(
        *[c for c in ANALYSIS_COLUMNS[:17]],
        "energy_role",
        pct_change(post, pre).alias("crisis_return_pct"),
        pct_change(low, pre).alias("max_drawdown_pct"),
        F.when(post >= pre, 1).otherwise(0).alias("has_recovered"),
        "crisis_low_date",
        F.datediff("recovery_date", "crisis_low_date").alias("recovery_days"))


def crisis_ranking(first_low: DataFrame) -> DataFrame:
    """Instruments ranked by crisis return within each crisis, from best and worst.

    Instruments are sorted within bands of one percentage point. A rank is the
    place in the band plus the number of instruments in all better (or worse)
    bands, so no task sorts all instruments of a crisis; only the band counts
    of a crisis are added up together. ``first_low`` is read twice.
    """
    r = F.col("crisis_return_pct")
    rows = first_low.filter(r.isNotNull()).select("crisis_id", "ticker", r, F.round(r, 0).alias("band"))
    by_band = Window.partitionBy("crisis_id").orderBy("band")
    counts = rows.groupBy("crisis_id", "band").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        "crisis_id", "band",
        F.coalesce(F.sum("n").over(by_band.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.coalesce(F.sum("n").over(by_band.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("above"))
    in_band = Window.partitionBy("crisis_id", "band")
    return rows.join(counts, ["crisis_id", "band"]).select(
        "crisis_id", "ticker", r,
        (F.rank().over(in_band.orderBy(r.desc())) + F.col("above")).cast("int").alias("best_rank"),
        (F.rank().over(in_band.orderBy(r.asc())) + F.col("below")).cast("int").alias("worst_rank"))


def role_vs_return(first_low: DataFrame) -> DataFrame:
    """Count, mean return, mean drawdown and recovered share per crisis and role."""
    return (first_low.groupBy("crisis_id", "energy_role")
            .agg(F.count(F.lit(1)).alias("instruments"),
                 F.avg("crisis_return_pct").alias("mean_return_pct"),
                 F.avg("max_drawdown_pct").alias("mean_drawdown_pct"),
                 F.avg(F.col("has_recovered").cast("double")).alias("recovered_share")))


def crisis_country_summary(first_low: DataFrame) -> DataFrame:
    """How each country's instruments fared in each crisis."""
    return (first_low.filter(F.col("country_id").isNotNull())
            .groupBy("crisis_id", "country_id")
            .agg(F.max("country_name").alias("country_name"),
                 F.count(F.lit(1)).alias("instruments"),
                 F.avg("crisis_return_pct").alias("mean_return_pct"),
                 F.min("max_drawdown_pct").alias("worst_drawdown_pct"),
                 F.count(F.when(F.col("has_recovered") == 1, 1)).alias("recovered")))


def max_drawdown_running_peak(window_prices: DataFrame) -> DataFrame:
    """Deepest fall from a running peak inside each padded window, with the
    peak and trough dates."""
    rows = window_prices.filter(F.col("close_price_usd").isNotNull() & F.col("trade_date").isNotNull())
    price, date = F.col("close_price_usd"), F.col("trade_date")
    running = (Window.partitionBy(*PAIR).orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w = Window.partitionBy(*PAIR)
    s1 = rows.select(*PAIR, "trade_date", "close_price_usd",
                     F.max(price).over(running).alias("peak"))
    s2 = s1.withColumn("dd", pct_change(price, F.col("peak")))
    s3 = s2.withColumn("max_dd", F.min("dd").over(w))
    s4 = s3.withColumn("trough_date", F.min(F.when(F.col("dd") == F.col("max_dd"), date)).over(w))
    s5 = s4.withColumn("trough_peak", F.max(F.when(date == F.col("trough_date"), F.col("peak"))).over(w))
    at_peak = (date <= F.col("trough_date")) & (price == F.col("trough_peak"))
    return (s5.groupBy(*PAIR)
            .agg(F.max("max_dd").alias("max_drawdown_pct"),
                 F.min(F.when(at_peak, date)).alias("peak_date"),
                 F.max("trough_date").alias("trough_date")))


def benchmark_crisis_response(events: DataFrame, prices: DataFrame, energy_products: DataFrame,
                              as_of: str | dt.date = DEFAULT_AS_OF,
                              pad_days: int = PAD_DAYS) -> DataFrame:
    """Each benchmark's monthly path through every padded crisis window.

    Per crisis, benchmark ticker and calendar month touched by the window:
    the mean native close of the days inside the window, the number of those
    days, the month's offset from the window's first month, and the mean
    indexed to the first month that has prices (= 100), so crises can be laid
    on a common time axis.
    """
    benchmarks = (energy_products.filter(F.col("benchmark_ticker").isNotNull())
                  .select(F.col("benchmark_ticker").alias("ticker")).distinct())
    rows = (prices.join(F.broadcast(benchmarks), "ticker", "left_semi")
            .filter(F.col("close_price").isNotNull())
            .select("ticker", "trade_date", "close_price"))
    windows = crisis_windows(events, as_of, pad_days).select(
        "crisis_id", "analysis_window_start", "analysis_window_end")
    inside = interval_join(rows, windows, "trade_date", "analysis_window_start",
                           "analysis_window_end", broadcast_windows=True)
    monthly = (inside.groupBy("crisis_id", F.col("ticker").alias("benchmark_ticker"),
                              F.trunc("trade_date", "month").alias("month"),
                              F.trunc("analysis_window_start", "month").alias("_first"))
               .agg(exact_mean("close_price").alias("avg_close"),
                    F.count(F.lit(1)).alias("trading_days")))
    w = Window.partitionBy("crisis_id", "benchmark_ticker").orderBy("month")
    first = F.first("avg_close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "crisis_id", "benchmark_ticker", "month",
        F.months_between("month", "_first").cast("int").alias("month_offset"),
        "avg_close", "trading_days",
        (F.try_divide(F.col("avg_close"), first) * F.lit(100.0)).alias("indexed_close"))


# ---- reference SQL (DuckDB) ------------------------------------------------


def _pct(cur: str, prev: str) -> str:
    return f"CAST({cur} - {prev} AS DOUBLE) / NULLIF(CAST({prev} AS DOUBLE), 0) * 100"


CRISIS_WINDOW_PRICES_CTE = f"""crisis_window_prices AS (
  SELECT w.crisis_id, w.crisis_name, w.start_date, w.end_date, w.is_ongoing, w.crisis_duration_days,
         w.analysis_window_start, w.analysis_window_end, i.ticker, i.company_name, i.country_id,
         i.asset_type, i.category, p.trade_date, p.close_price_usd
  FROM (SELECT crisis_id, crisis_name, start_date, end_date, is_ongoing,
               CAST(end_date - start_date AS INTEGER) AS crisis_duration_days,
               CAST(start_date - INTERVAL {PAD_DAYS} DAY AS DATE) AS analysis_window_start,
               CAST(coalesce(end_date, DATE '{DEFAULT_AS_OF}') + INTERVAL {PAD_DAYS} DAY AS DATE)
                   AS analysis_window_end
        FROM crisis_events) w
  CROSS JOIN instruments i
  LEFT JOIN clean_stock_prices p ON p.ticker = i.ticker
        AND p.trade_date BETWEEN w.analysis_window_start AND w.analysis_window_end)"""

WINDOW_BASE = (CLEAN_FX_RATES_CTE, CLEAN_STOCK_PRICES_CTE, CRISIS_WINDOW_PRICES_CTE)

CRISIS_WINDOW_PRICES_SQL = with_ctes(*WINDOW_BASE, select="SELECT * FROM crisis_window_prices")

PAIR_METRICS_CTE = """pair_metrics AS (
  WITH r AS (SELECT * FROM crisis_window_prices WHERE close_price_usd IS NOT NULL),
  s AS (SELECT crisis_id, ticker, min(trade_date) AS pre_crisis_date, max(trade_date) AS post_crisis_date,
               arg_min(close_price_usd, trade_date) AS pre_crisis_price,
               arg_max(close_price_usd, trade_date) AS post_crisis_price,
               min(close_price_usd) AS crisis_low, max(close_price_usd) AS crisis_high,
               count(*) AS priced_days
        FROM r GROUP BY crisis_id, ticker),
  l AS (SELECT r.crisis_id, r.ticker, min(r.trade_date) AS first_low_date
        FROM r JOIN s USING (crisis_id, ticker) WHERE r.close_price_usd = s.crisis_low
        GROUP BY r.crisis_id, r.ticker),
  rec AS (SELECT r.crisis_id, r.ticker, min(r.trade_date) AS recovery_date
          FROM r JOIN s USING (crisis_id, ticker) JOIN l USING (crisis_id, ticker)
          WHERE r.trade_date > l.first_low_date AND r.close_price_usd >= s.pre_crisis_price
          GROUP BY r.crisis_id, r.ticker)
  SELECT s.*, l.first_low_date, rec.recovery_date
  FROM s JOIN l USING (crisis_id, ticker) LEFT JOIN rec USING (crisis_id, ticker))"""

CRISIS_EVENT_SUMMARY_SQL = with_ctes(*WINDOW_BASE, PAIR_METRICS_CTE, select="""SELECT crisis_id, ticker,
       pre_crisis_date, post_crisis_date, pre_crisis_price, post_crisis_price, crisis_low, crisis_high,
       priced_days FROM pair_metrics""")

CRISIS_LOW_DATES_SQL = with_ctes(*WINDOW_BASE, PAIR_METRICS_CTE, select="""SELECT r.crisis_id, r.ticker,
       r.trade_date AS crisis_low_date, m.crisis_low,
       CAST(row_number() OVER (PARTITION BY r.crisis_id, r.ticker ORDER BY r.trade_date) AS INTEGER) AS low_rank
FROM crisis_window_prices r JOIN pair_metrics m USING (crisis_id, ticker)
WHERE r.close_price_usd = m.crisis_low""")

CRISIS_FIRST_RECOVERY_SQL = with_ctes(*WINDOW_BASE, PAIR_METRICS_CTE, select="""SELECT crisis_id, ticker,
       first_low_date AS earliest_low_date, pre_crisis_price, recovery_date,
       CAST(recovery_date - first_low_date AS INTEGER) AS days_to_recover
FROM pair_metrics""")


def analysis_cte(name: str, first_only: bool) -> str:
    extra = "AND r.trade_date = m.first_low_date" if first_only else ""
    return f"""{name} AS (
  SELECT r.crisis_id, r.crisis_name, r.is_ongoing, r.crisis_duration_days, r.start_date, r.ticker,
         r.company_name, r.country_id, r.asset_type, r.category, m.pre_crisis_date, m.post_crisis_date,
         m.crisis_low, m.crisis_high, m.pre_crisis_price, m.post_crisis_price, c.country_name,
         o.energy_role,
         {_pct('m.post_crisis_price', 'm.pre_crisis_price')} AS crisis_return_pct,
         {_pct('m.crisis_low', 'm.pre_crisis_price')} AS max_drawdown_pct,
         CASE WHEN m.post_crisis_price >= m.pre_crisis_price THEN 1 ELSE 0 END AS has_recovered,
         r.trade_date AS crisis_low_date,
         CAST(m.recovery_date - r.trade_date AS INTEGER) AS recovery_days
  FROM crisis_window_prices r JOIN pair_metrics m USING (crisis_id, ticker)
  JOIN instruments i ON i.ticker = r.ticker
  LEFT JOIN countries c ON c.country_id = r.country_id
  LEFT JOIN energy_products ep ON ep.energy_product_id = i.primary_energy_product_id
  LEFT JOIN energy_overview o ON o.country_id = r.country_id AND o.year = year(r.start_date)
                             AND o.energy_product = ep.product_name
  WHERE r.close_price_usd = m.crisis_low {extra})"""


ANALYSIS_BASE = (*OVERVIEW_BASE, CRISIS_WINDOW_PRICES_CTE, PAIR_METRICS_CTE)
FIRST_LOW_CTE = analysis_cte("crisis_analysis_first_low", True)

CRISIS_ANALYSIS_SQL = with_ctes(*ANALYSIS_BASE, analysis_cte("crisis_analysis", False),
                                select="SELECT * FROM crisis_analysis")
CRISIS_ANALYSIS_FIRST_LOW_SQL = with_ctes(*ANALYSIS_BASE, FIRST_LOW_CTE,
                                          select="SELECT * FROM crisis_analysis_first_low")

CRISIS_RANKING_SQL = with_ctes(*ANALYSIS_BASE, FIRST_LOW_CTE, select="""SELECT crisis_id, ticker,
       crisis_return_pct,
       CAST(rank() OVER (PARTITION BY crisis_id ORDER BY crisis_return_pct DESC) AS INTEGER) AS best_rank,
       CAST(rank() OVER (PARTITION BY crisis_id ORDER BY crisis_return_pct ASC) AS INTEGER) AS worst_rank
FROM crisis_analysis_first_low WHERE crisis_return_pct IS NOT NULL""")

ROLE_VS_RETURN_SQL = with_ctes(*ANALYSIS_BASE, FIRST_LOW_CTE, select="""SELECT crisis_id, energy_role,
       count(*) AS instruments, avg(crisis_return_pct) AS mean_return_pct,
       avg(max_drawdown_pct) AS mean_drawdown_pct, avg(CAST(has_recovered AS DOUBLE)) AS recovered_share
FROM crisis_analysis_first_low GROUP BY crisis_id, energy_role""")

CRISIS_COUNTRY_SUMMARY_SQL = with_ctes(*ANALYSIS_BASE, FIRST_LOW_CTE, select="""SELECT crisis_id, country_id,
       max(country_name) AS country_name, count(*) AS instruments,
       avg(crisis_return_pct) AS mean_return_pct, min(max_drawdown_pct) AS worst_drawdown_pct,
       count(CASE WHEN has_recovered = 1 THEN 1 END) AS recovered
FROM crisis_analysis_first_low WHERE country_id IS NOT NULL GROUP BY crisis_id, country_id""")

MAX_DRAWDOWN_RUNNING_PEAK_SQL = with_ctes(*WINDOW_BASE, select=f"""SELECT crisis_id, ticker,
       max(max_dd) AS max_drawdown_pct,
       min(CASE WHEN trade_date <= trough_date AND close_price_usd = trough_peak THEN trade_date END) AS peak_date,
       max(trough_date) AS trough_date
FROM (
  SELECT *, max(CASE WHEN trade_date = trough_date THEN peak END) OVER p AS trough_peak
  FROM (
    SELECT *, min(CASE WHEN dd = max_dd THEN trade_date END) OVER p AS trough_date
    FROM (
      SELECT *, min(dd) OVER p AS max_dd
      FROM (
        SELECT crisis_id, ticker, trade_date, close_price_usd, peak,
               {_pct('close_price_usd', 'peak')} AS dd
        FROM (SELECT crisis_id, ticker, trade_date, close_price_usd,
                     max(close_price_usd) OVER (PARTITION BY crisis_id, ticker ORDER BY trade_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
              FROM crisis_window_prices WHERE close_price_usd IS NOT NULL))
      WINDOW p AS (PARTITION BY crisis_id, ticker))
    WINDOW p AS (PARTITION BY crisis_id, ticker))
  WINDOW p AS (PARTITION BY crisis_id, ticker))
GROUP BY crisis_id, ticker""")

BENCHMARK_CRISIS_RESPONSE_SQL = with_ctes(*WINDOW_BASE[:2], select=f"""SELECT crisis_id, benchmark_ticker, month,
       CAST(datediff('month', first_month, month) AS INTEGER) AS month_offset, avg_close, trading_days,
       avg_close / NULLIF(first_value(avg_close) OVER (PARTITION BY crisis_id, benchmark_ticker
                                                       ORDER BY month), 0) * 100 AS indexed_close
FROM (
  SELECT w.crisis_id, p.ticker AS benchmark_ticker,
         CAST(date_trunc('month', p.trade_date) AS DATE) AS month,
         CAST(date_trunc('month', w.analysis_window_start) AS DATE) AS first_month,
         CAST(sum(p.close_price) AS DOUBLE) / count(p.close_price) AS avg_close, count(*) AS trading_days
  FROM clean_stock_prices p
  JOIN (SELECT crisis_id, CAST(start_date - INTERVAL {PAD_DAYS} DAY AS DATE) AS analysis_window_start,
               CAST(coalesce(end_date, DATE '{DEFAULT_AS_OF}') + INTERVAL {PAD_DAYS} DAY AS DATE)
                   AS analysis_window_end
        FROM crisis_events) w
    ON p.trade_date BETWEEN w.analysis_window_start AND w.analysis_window_end
  WHERE p.close_price IS NOT NULL
    AND p.ticker IN (SELECT benchmark_ticker FROM energy_products WHERE benchmark_ticker IS NOT NULL)
  GROUP BY ALL)""")
