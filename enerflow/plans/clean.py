"""Clean tables: typed, de-duplicated versions of the raw feeds.

Raw feeds are append-only and every load re-sends history, so each clean table
first keeps the latest-fetched row per natural key. Strict casts make a
malformed value fail the build rather than silently disappear.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerflow.functions import (
    is_valid_flag,
    normalize_period,
    strict_date,
    strict_decimal,
)
from enerflow.functions.columns import ANNUAL_TYPE, ENERGY_TYPE, GDP_TYPE
from enerflow.operators.dedup import by_number, latest_per_key
from enerflow.operators.timeseries import with_lag_change

GDP_CODE = "NY.GDP.MKTP.CD"
POPULATION_CODE = "SP.POP.TOTL"
# Rates needed to restate instrument prices in US dollars.
USD_INR = "USD/INR"
EUR_INR = "EUR/INR"


def clean_fx_rates(fx_quotes: DataFrame) -> DataFrame:
    """Daily closing rate per currency pair from the latest load, with the
    percent change against the pair's previous trading day."""
    latest = latest_per_key(
        fx_quotes.select("currency_pair", "trade_date", "close_rate", "api_fetched_at"),
        ["currency_pair", "trade_date"], "api_fetched_at", by_number("close_rate"))
    typed = latest.select(
        "currency_pair",
        strict_date("trade_date").alias("trade_date"),
        strict_decimal("close_rate").alias("close_rate"))
    changed = with_lag_change(typed, ["currency_pair"], ["trade_date"],
                              "close_rate", "daily_change_pct")
    return changed.select(
        "currency_pair", "trade_date", "close_rate", "daily_change_pct",
        is_valid_flag("currency_pair", "trade_date", "close_rate").alias("is_valid"))


def fx_by_date(fx_rates: DataFrame) -> DataFrame:
    """One row per trade date with the USD/INR and EUR/INR closes side by side.

    A conditional aggregate (one shuffle) rather than ``pivot``; the result has
    one row per calendar day, so joins against it are broadcast by adaptive
    execution once its size is known.
    """
    return (fx_rates.filter(F.col("currency_pair").isin(USD_INR, EUR_INR))
            .groupBy("trade_date")
            .agg(F.max(F.when(F.col("currency_pair") == USD_INR, F.col("close_rate"))).alias("usd_inr"),
                 F.max(F.when(F.col("currency_pair") == EUR_INR, F.col("close_rate"))).alias("eur_inr")))


def usd_close(close: str, currency: str, usd_inr: str, eur_inr: str) -> F.Column:
    """Close restated in US dollars: USD as is, INR divided by USD/INR, EUR
    times EUR/INR over USD/INR, rounded half up to 6 places. NULL when a
    needed rate is missing or zero; 0 for any other or unknown currency."""
    c, u, e = F.col(close), F.col(usd_inr), F.col(eur_inr)
    cur = F.col(currency)
    inr = F.when(u != 0, F.round(c / u, 6))
    eur = F.when((u != 0) & (e != 0),
                 F.round((c * e).cast("decimal(30,12)") / u, 6))
    return (F.when(cur == "USD", c)
             .when(cur == "INR", inr)
             .when(cur == "EUR", eur)
             .otherwise(F.lit(0))).cast("decimal(18,6)")


def latest_known_quotes(price_quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Latest-fetched raw quote per (ticker, trade_date) of known instruments."""
    known = price_quotes.join(instruments.select("ticker"), "ticker", "left_semi")
    ties = by_number("close_price", "open_price", "high_price", "low_price", "volume")
    return latest_per_key(known, ["ticker", "trade_date"], "api_fetched_at", ties)


def type_quotes(latest: DataFrame) -> DataFrame:
    """Strictly typed OHLCV columns of raw quotes."""
    return latest.select(
        "ticker",
        strict_date("trade_date").alias("trade_date"),
        strict_decimal("open_price").alias("open_price"),
        strict_decimal("high_price").alias("high_price"),
        strict_decimal("low_price").alias("low_price"),
        strict_decimal("close_price").alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"))


def price_rows(typed: DataFrame, instruments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Typed quotes with the US-dollar close, instrument attributes and no return yet."""
    attrs = instruments.select("ticker", "currency", "asset_type")
    rates = fx_by_date(fx_rates)
    joined = typed.join(attrs, "ticker", "inner").join(rates, "trade_date", "left")
    return joined.select(
        "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price",
        usd_close("close_price", "currency", "usd_inr", "eur_inr").alias("close_price_usd"),
        "volume", "asset_type")


CLEAN_PRICE_COLUMNS = ["ticker", "trade_date", "open_price", "high_price", "low_price",
                       "close_price", "close_price_usd", "volume", "daily_return_pct",
                       "asset_type", "is_valid"]


def with_returns(rows: DataFrame) -> DataFrame:
    """Add the daily return on native closes and the validity flag."""
    changed = with_lag_change(rows, ["ticker"], ["trade_date"], "close_price", "daily_return_pct")
    return changed.withColumn(
        "is_valid", is_valid_flag("ticker", "trade_date", "close_price")).select(*CLEAN_PRICE_COLUMNS)


def clean_stock_prices(price_quotes: DataFrame, instruments: DataFrame,
                       fx_rates: DataFrame) -> DataFrame:
    """Typed daily bars of known instruments from the latest load, with the
    close in US dollars (same-day rates, no carry-forward) and the daily return.

    ``fx_rates`` is the clean FX table (``clean_fx_rates``).
    """
    typed = type_quotes(latest_known_quotes(price_quotes, instruments))
    return with_returns(price_rows(typed, instruments, fx_rates))


def kept_energy_rows(energy_series: DataFrame, countries: DataFrame,
                     energy_products: DataFrame) -> DataFrame:
    """Raw energy rows of known countries and products in the product's own
    unit with a non-blank value, tagged with ``country_id``, the product's
    columns and ``raw_value`` (NULL when the value is a marker, not a number).

    The product list is a fixed handful of rows and is broadcast; the country
    list is left to Spark's size-checked automatic broadcast.
    """
    prods = F.broadcast(energy_products.select(
        "energy_product_id", "eia_product_id", "eia_unit", "annual_conversion_factor",
        "annual_unit"))
    ctry = countries.select("country_id", F.col("eia_code").alias("country_region_id"))
    raw = energy_series.filter(F.col("value").isNotNull() & (F.trim(F.col("value")) != ""))
    joined = (raw.join(ctry, "country_region_id", "inner")
                 .join(prods, (F.col("product_id").try_cast("bigint") == prods.eia_product_id)
                       & (F.col("unit") == prods.eia_unit), "inner"))
    return joined.withColumn("raw_value", F.col("value").try_cast(ENERGY_TYPE))


def observations_from_kept(kept: DataFrame) -> DataFrame:
    """Project kept raw energy rows to the clean observation columns."""
    period = normalize_period("period")
    return (kept.withColumn("period_date", period)
            .select(
                "country_id",
                F.col("period_date").alias("period"),
                F.year("period_date").alias("year"),
                F.month("period_date").alias("month"),
                "energy_product_id",
                F.when(F.col("activity_name") == "Generation", F.lit("Production"))
                 .otherwise(F.col("activity_name")).alias("activity_type"),
                "raw_value",
                F.col("unit").alias("raw_unit"),
                (F.col("raw_value") * F.col("annual_conversion_factor")).cast(ANNUAL_TYPE)
                 .alias("annualized_value"),
                "annual_unit",
                F.col("data_flag_description").alias("data_flag"),
                F.lit(1).alias("is_valid")))


def clean_energy_observations(energy_series: DataFrame, countries: DataFrame,
                              energy_products: DataFrame) -> DataFrame:
    """Energy observations of known countries and products in each product's
    own unit, annualised, with a common period date and activity name.

    Repeated raw rows are kept. Values that are markers rather than numbers
    stay as rows with a NULL value. A map-only job: two broadcast joins and
    a projection, no shuffle of the observations.
    """
    return observations_from_kept(kept_energy_rows(energy_series, countries, energy_products))


def known_indicator_rows(indicator_values: DataFrame, countries: DataFrame) -> DataFrame:
    """Indicator rows of known countries, keyed by ``country_id``."""
    ctry = countries.select("country_id", F.col("eia_code").alias("country_code"))
    return indicator_values.join(ctry, "country_code", "inner")


def clean_macro_indicators(indicator_values: DataFrame, countries: DataFrame) -> DataFrame:
    """GDP, population and GDP source per known country and year.

    Value and source are each the largest of their own, over every source and
    load, so a larger estimate can carry another source's label; see
    ``macro_indicators_by_priority`` for a consistent pick.
    """
    rows = known_indicator_rows(indicator_values, countries)
    gdp = F.col("indicator_code") == GDP_CODE
    pop = F.col("indicator_code") == POPULATION_CODE
    return (rows.groupBy("country_id", F.col("year").cast("int").alias("year"))
            .agg(F.max(F.when(gdp, F.col("value"))).cast(GDP_TYPE).alias("gdp_usd"),
                 F.max(F.when(pop, F.col("value"))).cast("bigint").alias("population"),
                 F.max(F.when(gdp, F.col("data_source"))).alias("gdp_data_source"))
            .withColumn("is_valid", F.lit(1)))


def macro_indicators_by_priority(indicator_values: DataFrame, countries: DataFrame,
                                 priority: tuple[str, ...] = ("World Bank", "IMF")) -> DataFrame:
    """GDP per known country and year taken from one source by priority, so the
    value and its label agree, with population.

    Within the chosen source the latest-fetched row wins (ties: the largest
    value). Unlisted sources are used only when no listed one has a row, the
    alphabetically smallest first.
    """
    rows = known_indicator_rows(indicator_values, countries).withColumn("year", F.col("year").cast("int"))
    rank = F.lit(len(priority))
    for i, src in reversed(list(enumerate(priority))):
        rank = F.when(F.col("data_source") == src, F.lit(i)).otherwise(rank)
    gdp = F.col("indicator_code") == GDP_CODE
    pop = F.col("indicator_code") == POPULATION_CODE
    # min over (rank, source) picks the source; then the latest fetch, then the
    # largest value, within that source. Negating fetch time and value turns
    # "latest, largest" into a minimum so a single struct min does it all.
    gdp_key = F.struct(rank.alias("r"), F.col("data_source").alias("s"),
                       (-F.unix_micros("api_fetched_at")).alias("t"),
                       (-F.col("value")).alias("nv"), F.col("value").alias("v"))
    pop_key = F.struct(F.col("api_fetched_at").alias("t"), F.col("value").alias("v"))
    agg = (rows.groupBy("country_id", "year")
               .agg(F.min(F.when(gdp, gdp_key)).alias("g"),
                    F.max(F.when(pop, pop_key)).alias("p")))
    return agg.select(
        "country_id", "year",
        F.col("g.v").cast(GDP_TYPE).alias("gdp_usd"),
        F.col("p.v").cast("bigint").alias("population"),
        F.col("g.s").alias("gdp_data_source"))


def calendar(spark, start: str = "2000-01-01", end: str = "2025-12-31") -> DataFrame:
    """Date dimension, one row per day from ``start`` to ``end`` inclusive.

    Days of the week run Sunday = 1 to Saturday = 7; names are full English
    names. Generated from ``range`` so the days are spread over tasks.
    """
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    n_days = (last - first).days + 1
    dates = spark.range(n_days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key"))
    return dates.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("date_key").cast("string")).alias("quarter_name"),
        F.month("date_key").alias("month_number"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.dayofweek("date_key").alias("day_of_week"),
        F.date_format("date_key", "EEEE").alias("day_name"),
        F.dayofweek("date_key").isin(1, 7).cast("int").alias("is_weekend"),
        F.date_format("date_key", "yyyy-MM").alias("year_month"))


# ---- reference SQL (DuckDB) ------------------------------------------------
# Each constant states what the matching plan returns, over the raw tables
# registered as views under their own names.

def _pct(cur: str, prev: str) -> str:
    return f"CAST({cur} - {prev} AS DOUBLE) / NULLIF(CAST({prev} AS DOUBLE), 0) * 100"


CLEAN_FX_RATES_CTE = f"""clean_fx_rates AS (
  SELECT currency_pair, trade_date, close_rate,
         {_pct('close_rate', 'lag(close_rate) OVER w')} AS daily_change_pct,
         CAST(CASE WHEN currency_pair IS NOT NULL AND trade_date IS NOT NULL
                    AND close_rate IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_valid
  FROM (
    SELECT currency_pair, CAST(trade_date AS DATE) AS trade_date,
           CAST(close_rate AS DECIMAL(18,6)) AS close_rate
    FROM fx_quotes
    QUALIFY row_number() OVER (PARTITION BY currency_pair, trade_date
                               ORDER BY api_fetched_at DESC, close_rate DESC NULLS LAST) = 1)
  WINDOW w AS (PARTITION BY currency_pair ORDER BY trade_date))"""

CLEAN_FX_RATES_SQL = f"WITH {CLEAN_FX_RATES_CTE}\nSELECT * FROM clean_fx_rates"

CLEAN_STOCK_PRICES_CTE = f"""clean_stock_prices AS (
  WITH latest AS (
    SELECT * FROM price_quotes
    WHERE ticker IN (SELECT ticker FROM instruments)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY api_fetched_at DESC,
                               close_price DESC NULLS LAST, volume DESC NULLS LAST) = 1),
  typed AS (
    SELECT l.ticker, CAST(l.trade_date AS DATE) AS trade_date,
           CAST(open_price AS DECIMAL(18,6)) AS open_price,
           CAST(high_price AS DECIMAL(18,6)) AS high_price,
           CAST(low_price AS DECIMAL(18,6)) AS low_price,
           CAST(close_price AS DECIMAL(18,6)) AS close_price,
           CAST(volume AS BIGINT) AS volume, i.currency, i.asset_type
    FROM latest l JOIN instruments i ON l.ticker = i.ticker),
  fx AS (
    SELECT trade_date,
           max(CASE WHEN currency_pair = 'USD/INR' THEN close_rate END) AS u,
           max(CASE WHEN currency_pair = 'EUR/INR' THEN close_rate END) AS e
    FROM clean_fx_rates GROUP BY trade_date)
  SELECT t.ticker, t.trade_date, open_price, high_price, low_price, close_price,
         CAST(CASE WHEN currency = 'USD' THEN close_price
                   WHEN currency = 'INR' THEN CASE WHEN u <> 0 THEN round(close_price / u, 6) END
                   WHEN currency = 'EUR' THEN CASE WHEN u <> 0 AND e <> 0 THEN
                        round(CAST(close_price AS DECIMAL(38,6)) * CAST(e AS DECIMAL(38,6)) / u, 6) END
                   ELSE 0 END AS DECIMAL(18,6)) AS close_price_usd,
         volume,
         {_pct('close_price', 'lag(close_price) OVER w')} AS daily_return_pct,
         asset_type,
         CAST(CASE WHEN close_price IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_valid
  FROM typed t LEFT JOIN fx ON t.trade_date = fx.trade_date
  WINDOW w AS (PARTITION BY t.ticker ORDER BY t.trade_date))"""

CLEAN_STOCK_PRICES_SQL = (f"WITH {CLEAN_FX_RATES_CTE},\n{CLEAN_STOCK_PRICES_CTE}\n"
                          "SELECT * FROM clean_stock_prices")

KEPT_ENERGY_CTE = """kept_energy AS (
  SELECT s.*, c.country_id, p.energy_product_id, p.annual_conversion_factor, p.annual_unit,
         TRY_CAST(s.value AS DECIMAL(18,4)) AS raw_value
  FROM energy_series s
  JOIN countries c ON s.country_region_id = c.eia_code
  JOIN energy_products p ON TRY_CAST(s.product_id AS BIGINT) = p.eia_product_id
                        AND s.unit = p.eia_unit
  WHERE s.value IS NOT NULL AND trim(s.value) <> '')"""

CLEAN_ENERGY_OBSERVATIONS_CTE = """clean_energy_observations AS (
  SELECT country_id, period_date AS period, CAST(year(period_date) AS INTEGER) AS year,
         CAST(month(period_date) AS INTEGER) AS month, energy_product_id,
         CASE WHEN activity_name = 'Generation' THEN 'Production' ELSE activity_name END AS activity_type,
         raw_value, unit AS raw_unit,
         CAST(raw_value * annual_conversion_factor AS DECIMAL(38,4)) AS annualized_value,
         annual_unit, data_flag_description AS data_flag, 1 AS is_valid
  FROM (SELECT *, CASE WHEN length(rtrim(period)) = 7 THEN CAST(rtrim(period) || '-01' AS DATE)
                       WHEN length(rtrim(period)) = 4 THEN CAST(rtrim(period) || '-01-01' AS DATE)
                  END AS period_date
        FROM kept_energy))"""

CLEAN_ENERGY_OBSERVATIONS_SQL = (f"WITH {KEPT_ENERGY_CTE},\n{CLEAN_ENERGY_OBSERVATIONS_CTE}\n"
                                 "SELECT * FROM clean_energy_observations")

CLEAN_MACRO_INDICATORS_CTE = """clean_macro_indicators AS (
  SELECT c.country_id, CAST(i.year AS INTEGER) AS year,
         CAST(max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN value END) AS DECIMAL(20,4)) AS gdp_usd,
         CAST(trunc(max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END)) AS BIGINT) AS population,
         max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN data_source END) AS gdp_data_source,
         1 AS is_valid
  FROM indicator_values i JOIN countries c ON i.country_code = c.eia_code
  GROUP BY c.country_id, CAST(i.year AS INTEGER))"""

CLEAN_MACRO_INDICATORS_SQL = f"WITH {CLEAN_MACRO_INDICATORS_CTE}\nSELECT * FROM clean_macro_indicators"

MACRO_INDICATORS_BY_PRIORITY_SQL = """WITH rows AS (
  SELECT c.country_id, CAST(i.year AS INTEGER) AS year, i.*
  FROM indicator_values i JOIN countries c ON i.country_code = c.eia_code),
gdp AS (
  SELECT country_id, year, value, data_source FROM rows
  WHERE indicator_code = 'NY.GDP.MKTP.CD'
  QUALIFY row_number() OVER (
    PARTITION BY country_id, year
    ORDER BY CASE data_source WHEN 'World Bank' THEN 0 WHEN 'IMF' THEN 1 ELSE 2 END,
             data_source, api_fetched_at DESC, value DESC) = 1),
pop AS (
  SELECT country_id, year, value FROM rows WHERE indicator_code = 'SP.POP.TOTL'
  QUALIFY row_number() OVER (PARTITION BY country_id, year
                             ORDER BY api_fetched_at DESC, value DESC) = 1),
grp AS (SELECT DISTINCT country_id, year FROM rows)
SELECT g.country_id, g.year, CAST(gdp.value AS DECIMAL(20,4)) AS gdp_usd,
       CAST(trunc(pop.value) AS BIGINT) AS population, gdp.data_source AS gdp_data_source
FROM grp g LEFT JOIN gdp USING (country_id, year) LEFT JOIN pop USING (country_id, year)"""

BUILD_CALENDAR_SQL = """SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name,
       CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       strftime(d, '%Y-%m') AS year_month
FROM range(DATE '2000-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)"""
