"""Energy balance, self-sufficiency, trade and import-cost tables.

Inputs are the clean energy observations (``plans.clean``), the clean macro
indicators and clean prices, and the country and product lists.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import exact_mean, pct_change, round_half_up, safe_div
from enerflow.operators.pivot import conditional_pivot
from enerflow.plans.clean import (
    CLEAN_ENERGY_OBSERVATIONS_CTE,
    CLEAN_FX_RATES_CTE,
    CLEAN_MACRO_INDICATORS_CTE,
    CLEAN_STOCK_PRICES_CTE,
    KEPT_ENERGY_CTE,
)
from enerflow.plans.sqltext import with_ctes

ACTIVITY_COLUMNS = {
    "production_volume": "Production",
    "consumption_volume": "Consumption",
    "import_volume": "Imports",
    "export_volume": "Exports",
}
VOLUMES = list(ACTIVITY_COLUMNS)

# The energy feed's requested grid: product code and the activities fetched
# for it (the feed's own numeric product codes and activity names).
SERIES_GRID = (
    ("57", ("Production", "Imports", "Exports")),
    ("54", ("Consumption",)),
    ("26", ("Production", "Consumption", "Imports", "Exports")),
    ("7", ("Production", "Consumption", "Imports", "Exports")),
    ("2", ("Generation", "Consumption", "Imports", "Exports")),
)

# Products reported monthly (by energy_product_id); the rest are annual.
MONTHLY_PRODUCTS = (1, 2)


def yearly_balance(observations: DataFrame, countries: DataFrame, energy_products: DataFrame,
                   agg: str = "max", with_product_id: bool = False) -> DataFrame:
    """Production, consumption, imports and exports per country, year and product.

    ``agg='max'`` takes the largest annualised observation of each activity
    (a monthly series then reports its peak month); ``agg='mean'`` the mean of
    the annualised observations, as a double, so it reports a yearly level.
    Rows with no period form their own NULL-year group. ``with_product_id``
    also returns ``energy_product_id``, which tells products of one name apart.
    """
    func = F.max if agg == "max" else exact_mean
    wide = conditional_pivot(observations, ["country_id", "year", "energy_product_id"],
                             "activity_type", "annualized_value", ACTIVITY_COLUMNS, func)
    ctry = countries.select("country_id", "country_name", "region")
    prods = F.broadcast(energy_products.select(
        "energy_product_id", F.col("product_name").alias("energy_product"),
        F.col("annual_unit").alias("volume_unit")))
    return (wide.join(ctry, "country_id", "inner").join(prods, "energy_product_id", "inner")
            .select("country_id", "country_name", "region", "year", "energy_product",
                    *VOLUMES, "volume_unit", *["energy_product_id"] * with_product_id))


def import_dependency(imports: Column, consumption: Column) -> Column:
    """Imports in percent of consumption; NULL unless consumption is above zero."""
    return F.when(consumption > 0, imports / consumption * F.lit(100.0))


def energy_role(production: Column, consumption: Column) -> Column:
    """'Producer' when production exceeds consumption (ratio over 100),
    'Consumer' otherwise, zero consumption included; NULL if either is NULL."""
    ratio = safe_div(production, consumption) * F.lit(100.0)
    return (F.when(production.isNull() | consumption.isNull(), F.lit(None).cast("string"))
             .when(ratio > 100, F.lit("Producer"))
             .otherwise(F.lit("Consumer")))


def yearly_benchmark_prices(prices: DataFrame, energy_products: DataFrame) -> DataFrame:
    """Mean native close of each benchmark per calendar year (partial years count)."""
    benchmarks = (energy_products.filter(F.col("benchmark_ticker").isNotNull())
                  .select(F.col("benchmark_ticker").alias("ticker")).distinct())
    rows = (prices.join(F.broadcast(benchmarks), "ticker", "left_semi")
            .filter(F.col("close_price").isNotNull()))
    return (rows.groupBy(F.col("ticker").alias("benchmark_ticker"),
                         F.year("trade_date").alias("year"))
            .agg(exact_mean("close_price").alias("avg_close"),
                 F.count("close_price").alias("trading_days")))


def energy_overview(balance: DataFrame, macro: DataFrame, prices: DataFrame,
                    energy_products: DataFrame, with_product_id: bool = False) -> DataFrame:
    """Self-sufficiency, role, net trade, import cost, cost burden against GDP
    and consumption per head, per country, year and product.

    ``balance`` is ``yearly_balance(..., 'max')``; ``macro`` the clean macro
    indicators; ``prices`` the clean stock prices. ``with_product_id`` also returns
    ``energy_product_id``, which ``balance`` must then have.
    """
    product = "energy_product_id" if with_product_id else "energy_product"
    yearly = yearly_benchmark_prices(prices, energy_products)
    prods = F.broadcast(energy_products.select(
        F.col("energy_product_id" if with_product_id else "product_name").alias(product), "benchmark_ticker",
        "volume_to_price_conversion"))
    bench = yearly.select("benchmark_ticker", "year", F.col("avg_close").alias("benchmark_price_avg"))
    gdp = macro.select("country_id", "year", F.col("year").alias("gdp_year_used"),
                       F.col("gdp_usd").cast("double").alias("gdp_usd"), "population",
                       "gdp_data_source")
    base = balance.select("country_id", "country_name", "region", "year", "energy_product",
                          *[F.col(v).cast("double").alias(v) for v in VOLUMES], "volume_unit",
                          *["energy_product_id"] * with_product_id)
    joined = (base.join(prods, product, "left")
                  .join(bench, ["benchmark_ticker", "year"], "left")
                  .join(gdp, ["country_id", "year"], "left"))
    prod, cons = F.col("production_volume"), F.col("consumption_volume")
    imp, exp = F.col("import_volume"), F.col("export_volume")
    cost = imp * F.col("benchmark_price_avg") * F.col("volume_to_price_conversion").cast("double")
    return (joined
            .withColumn("estimated_import_cost_usd", cost)
            .select("country_id", "country_name", "region", "year", "energy_product",
                    *VOLUMES, "volume_unit",
                    (safe_div(prod, cons) * F.lit(100.0)).alias("self_sufficiency_ratio"),
                    energy_role(prod, cons).alias("energy_role"),
                    (exp - imp).alias("net_trade_position"),
                    "benchmark_price_avg",
                    "estimated_import_cost_usd",
                    "gdp_usd",
                    "gdp_year_used",
                    "gdp_data_source",
                    (safe_div(F.col("estimated_import_cost_usd"), F.col("gdp_usd")) * F.lit(100.0))
                    .alias("energy_cost_burden_pct"),
                    "population",
                    safe_div(cons, F.col("population")).alias("per_capita_consumption"),
                    *["energy_product_id"] * with_product_id))


def oil_security(overview: DataFrame, crude: int = 1, petroleum: int = 2) -> DataFrame:
    """Self-sufficiency, role and import burden of each country for oil as a whole.

    Crude oil is reported without consumption and petroleum without trade, so a country's oil balance takes
    production and trade from the one and consumption from the other. ``embargo_gap_volume`` is what the country
    would lack in a year without trade. ``overview`` has product ids.
    """
    of = lambda product, column: F.max(F.when(F.col("energy_product_id") == product, F.col(column))).alias(column)
    rows = overview.filter(F.col("year").isNotNull() & F.col("energy_product_id").isin(crude, petroleum))
    oil = rows.groupBy("country_id", "country_name", "year").agg(
        *(of(crude, c) for c in ("production_volume", "import_volume", "export_volume", "estimated_import_cost_usd", "energy_cost_burden_pct")),
        of(petroleum, "consumption_volume"))
    made, used = F.col("production_volume"), F.col("consumption_volume")
    return oil.select(
        "country_id", "country_name", "year", made, used, "import_volume", "export_volume",
        (safe_div(made, used) * F.lit(100.0)).alias("self_sufficiency_ratio"), energy_role(made, used).alias("energy_role"),
        import_dependency(F.col("import_volume"), used).alias("import_dependency_pct"),
        F.when(made.isNotNull() & used.isNotNull(), F.greatest(used - made, F.lit(0.0))).alias("embargo_gap_volume"),
        "estimated_import_cost_usd", "energy_cost_burden_pct")


def trade_analysis(balance: DataFrame) -> DataFrame:
    """Import dependency, trade balance, role and year-on-year growth of
    imports and exports per country, product and year.

    Growth compares with the same country and product's previous existing
    year (missing years are bridged), rounded half up to 4 places.
    """
    w = Window.partitionBy("country_id", "energy_product").orderBy(F.col("year").asc_nulls_first())
    prod = F.col("production_volume").cast("double")
    cons = F.col("consumption_volume").cast("double")
    imp = F.col("import_volume").cast("double")
    exp = F.col("export_volume").cast("double")
    return balance.select(
        "country_id", "country_name", "region", "year", "energy_product",
        prod.alias("production_volume"), cons.alias("consumption_volume"),
        imp.alias("import_volume"), exp.alias("export_volume"), "volume_unit",
        energy_role(prod, cons).alias("energy_role"),
        import_dependency(imp, cons).alias("import_dependency_pct"),
        (exp - imp).alias("net_trade_balance"),
        round_half_up(pct_change(imp, F.lag(imp).over(w)), 4).alias("yoy_import_change_pct"),
        round_half_up(pct_change(exp, F.lag(exp).over(w)), 4).alias("yoy_export_change_pct"))


def import_cost_by_region(overview: DataFrame) -> DataFrame:
    """Total import cost, net trade and producer share per region, year and product."""
    role = F.col("energy_role")
    return (overview.filter(F.col("year").isNotNull())
            .groupBy("region", "year", "energy_product")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.sum("estimated_import_cost_usd").alias("total_import_cost_usd"),
                 F.sum("net_trade_position").alias("total_net_trade"),
                 F.count(F.when(role == "Producer", 1)).alias("producers"),
                 F.count(F.when(role == "Consumer", 1)).alias("consumers"),
                 F.avg("energy_cost_burden_pct").alias("mean_cost_burden_pct")))


def energy_role_changes(trade: DataFrame) -> DataFrame:
    """Country-product pairs whose role flipped between consecutive reported years."""
    rows = trade.filter(F.col("year").isNotNull() & F.col("energy_role").isNotNull())
    w = Window.partitionBy("country_id", "energy_product").orderBy("year")
    return (rows.select("country_id", "energy_product", "year", "energy_role",
                        F.lag("year").over(w).alias("previous_year"),
                        F.lag("energy_role").over(w).alias("previous_role"))
            .filter(F.col("previous_role").isNotNull()
                    & (F.col("previous_role") != F.col("energy_role"))))


def energy_series_coverage(observations: DataFrame) -> DataFrame:
    """First and last period, observed and missing periods of each clean series."""
    rows = observations.filter(F.col("period").isNotNull() & F.col("raw_value").isNotNull())
    # distinct periods via a pre-aggregation on (series, period): map-side
    # reduced and free of a distinct-count expansion.
    keys = ["country_id", "energy_product_id", "activity_type"]
    per_period = rows.groupBy(*keys, "period").agg(F.count(F.lit(1)).alias("n"))
    agg = per_period.groupBy(*keys).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_periods"))
    months = (F.months_between(F.col("last_period"), F.col("first_period")).cast("bigint") + 1)
    years = (F.year("last_period") - F.year("first_period")).cast("bigint") + 1
    expected = F.when(F.col("energy_product_id").isin(*MONTHLY_PRODUCTS), months).otherwise(years)
    return (agg.withColumn("expected_periods", expected)
            .withColumn("missing_periods",
                        F.greatest(F.col("expected_periods") - F.col("distinct_periods"), F.lit(0)))
            .select(*keys, "first_period", "last_period", "rows", "distinct_periods",
                    "expected_periods", "missing_periods"))


def energy_value_markers(kept: DataFrame) -> DataFrame:
    """Count observations that pass the filters but carry a marker instead of a number.

    ``kept`` is ``kept_energy_rows``: raw rows that clean observations keep.
    """
    rows = kept.filter(F.col("raw_value").isNull()).withColumn("marker", F.trim(F.col("value")))
    keys = ["energy_product_id", "activity_name", "marker"]
    per_country = rows.groupBy(*keys, "country_id").agg(F.count(F.lit(1)).alias("n"))
    return per_country.groupBy(*keys).agg(F.sum("n").alias("observations"),
                                          F.count(F.lit(1)).alias("countries"))


def energy_unit_conflicts(energy_series: DataFrame) -> DataFrame:
    """Series reported in more than one unit for the same period."""
    keys = ["country_region_id", "product_id", "activity_name", "period"]
    per_unit = energy_series.groupBy(*keys, "unit").agg(F.count(F.lit(1)).alias("n"))
    agg = per_unit.groupBy(*keys).agg(
        F.array_sort(F.collect_list("unit")).alias("units"),
        F.sum("n").alias("row_count"))
    return agg.filter(F.size("units") > 1)


def select_energy_series(energy_series: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw energy rows inside the requested grid: known countries times the
    product-activity series, compared as exact strings. The grid is a literal
    predicate, so the scan skips files and row groups of other products."""
    wanted = reduce(or_, [(F.col("product_id") == product) & F.col("activity_name").isin(*activities)
                          for product, activities in SERIES_GRID])
    ctry = countries.select(F.col("eia_code").alias("country_region_id"))
    return (energy_series.filter(wanted).join(ctry, "country_region_id", "left_semi")
            .select(*energy_series.columns))


# ---- reference SQL (DuckDB) ------------------------------------------------


def _balance_cte(name: str, agg: str) -> str:
    def vol(activity: str) -> str:
        v = f"CASE WHEN activity_type = '{activity}' THEN annualized_value END"
        if agg == "max":
            return f"max({v})"
        return f"CAST(sum({v}) AS DOUBLE) / NULLIF(count({v}), 0)"
    return f"""{name} AS (
  SELECT o.country_id, c.country_name, c.region, o.year, p.product_name AS energy_product,
         {vol('Production')} AS production_volume, {vol('Consumption')} AS consumption_volume,
         {vol('Imports')} AS import_volume, {vol('Exports')} AS export_volume,
         p.annual_unit AS volume_unit
  FROM clean_energy_observations o
  JOIN countries c ON o.country_id = c.country_id
  JOIN energy_products p ON o.energy_product_id = p.energy_product_id
  GROUP BY o.country_id, c.country_name, c.region, o.year, o.energy_product_id,
           p.product_name, p.annual_unit)"""


ENERGY_YEARLY_BALANCE_CTE = _balance_cte("energy_yearly_balance", "max")
ENERGY_BASE = (KEPT_ENERGY_CTE, CLEAN_ENERGY_OBSERVATIONS_CTE, ENERGY_YEARLY_BALANCE_CTE)

ENERGY_YEARLY_BALANCE_SQL = with_ctes(*ENERGY_BASE, select="SELECT * FROM energy_yearly_balance")
ENERGY_YEARLY_BALANCE_MEAN_SQL = with_ctes(
    KEPT_ENERGY_CTE, CLEAN_ENERGY_OBSERVATIONS_CTE, _balance_cte("balance_mean", "mean"),
    select="SELECT * FROM balance_mean")

ROLE_SQL = """CASE WHEN {p} IS NULL OR {c} IS NULL THEN NULL
            WHEN {p} / NULLIF({c}, 0) * 100 > 100 THEN 'Producer' ELSE 'Consumer' END"""

YEARLY_BENCHMARK_PRICES_CTE = """yearly_benchmark_prices AS (
  SELECT ticker AS benchmark_ticker, CAST(year(trade_date) AS INTEGER) AS year,
         CAST(sum(close_price) AS DOUBLE) / count(close_price) AS avg_close,
         count(close_price) AS trading_days
  FROM clean_stock_prices
  WHERE close_price IS NOT NULL
    AND ticker IN (SELECT benchmark_ticker FROM energy_products WHERE benchmark_ticker IS NOT NULL)
  GROUP BY ticker, year(trade_date))"""

PRICE_BASE = (CLEAN_FX_RATES_CTE, CLEAN_STOCK_PRICES_CTE)

YEARLY_BENCHMARK_PRICES_SQL = with_ctes(*PRICE_BASE, YEARLY_BENCHMARK_PRICES_CTE,
                                        select="SELECT * FROM yearly_benchmark_prices")

ENERGY_OVERVIEW_CTE = f"""energy_overview AS (
  SELECT b.country_id, b.country_name, b.region, b.year, b.energy_product,
         prod AS production_volume, cons AS consumption_volume, imp AS import_volume,
         exp AS export_volume, b.volume_unit,
         prod / NULLIF(cons, 0) * 100 AS self_sufficiency_ratio,
         {ROLE_SQL.format(p='prod', c='cons')} AS energy_role,
         exp - imp AS net_trade_position,
         y.avg_close AS benchmark_price_avg,
         imp * y.avg_close * CAST(p.volume_to_price_conversion AS DOUBLE) AS estimated_import_cost_usd,
         CAST(m.gdp_usd AS DOUBLE) AS gdp_usd, m.year AS gdp_year_used, m.gdp_data_source,
         imp * y.avg_close * CAST(p.volume_to_price_conversion AS DOUBLE)
             / NULLIF(CAST(m.gdp_usd AS DOUBLE), 0) * 100 AS energy_cost_burden_pct,
         m.population,
         cons / NULLIF(CAST(m.population AS DOUBLE), 0) AS per_capita_consumption
  FROM (SELECT *, CAST(production_volume AS DOUBLE) AS prod, CAST(consumption_volume AS DOUBLE) AS cons,
               CAST(import_volume AS DOUBLE) AS imp, CAST(export_volume AS DOUBLE) AS exp
        FROM energy_yearly_balance) b
  LEFT JOIN energy_products p ON b.energy_product = p.product_name
  LEFT JOIN yearly_benchmark_prices y ON y.benchmark_ticker = p.benchmark_ticker AND y.year = b.year
  LEFT JOIN clean_macro_indicators m ON m.country_id = b.country_id AND m.year = b.year)"""

OVERVIEW_BASE = (*ENERGY_BASE, *PRICE_BASE, YEARLY_BENCHMARK_PRICES_CTE, CLEAN_MACRO_INDICATORS_CTE,
                 ENERGY_OVERVIEW_CTE)

ENERGY_OVERVIEW_SQL = with_ctes(*OVERVIEW_BASE, select="SELECT * FROM energy_overview")


def _round4(x: str) -> str:
    return f"round({x}, 4)"


TRADE_ANALYSIS_CTE = f"""trade_analysis AS (
  SELECT country_id, country_name, region, year, energy_product,
         prod AS production_volume, cons AS consumption_volume, imp AS import_volume,
         exp AS export_volume, volume_unit,
         {ROLE_SQL.format(p='prod', c='cons')} AS energy_role,
         CASE WHEN cons > 0 THEN imp / cons * 100 END AS import_dependency_pct,
         exp - imp AS net_trade_balance,
         {_round4("(imp - lag(imp) OVER w) / NULLIF(lag(imp) OVER w, 0) * 100")} AS yoy_import_change_pct,
         {_round4("(exp - lag(exp) OVER w) / NULLIF(lag(exp) OVER w, 0) * 100")} AS yoy_export_change_pct
  FROM (SELECT *, CAST(production_volume AS DOUBLE) AS prod, CAST(consumption_volume AS DOUBLE) AS cons,
               CAST(import_volume AS DOUBLE) AS imp, CAST(export_volume AS DOUBLE) AS exp
        FROM energy_yearly_balance)
  WINDOW w AS (PARTITION BY country_id, energy_product ORDER BY year ASC NULLS FIRST))"""

TRADE_ANALYSIS_SQL = with_ctes(*ENERGY_BASE, TRADE_ANALYSIS_CTE, select="SELECT * FROM trade_analysis")

IMPORT_COST_BY_REGION_SQL = with_ctes(*OVERVIEW_BASE, select="""SELECT region, year, energy_product,
       count(*) AS countries, sum(estimated_import_cost_usd) AS total_import_cost_usd,
       sum(net_trade_position) AS total_net_trade,
       count(CASE WHEN energy_role = 'Producer' THEN 1 END) AS producers,
       count(CASE WHEN energy_role = 'Consumer' THEN 1 END) AS consumers,
       avg(energy_cost_burden_pct) AS mean_cost_burden_pct
FROM energy_overview WHERE year IS NOT NULL
GROUP BY region, year, energy_product""")

ENERGY_ROLE_CHANGES_SQL = with_ctes(*ENERGY_BASE, TRADE_ANALYSIS_CTE, select="""SELECT * FROM (
  SELECT country_id, energy_product, year, energy_role,
         lag(year) OVER w AS previous_year, lag(energy_role) OVER w AS previous_role
  FROM trade_analysis WHERE year IS NOT NULL AND energy_role IS NOT NULL
  WINDOW w AS (PARTITION BY country_id, energy_product ORDER BY year))
WHERE previous_role IS NOT NULL AND previous_role <> energy_role""")

ENERGY_SERIES_COVERAGE_SQL = with_ctes(
    KEPT_ENERGY_CTE, CLEAN_ENERGY_OBSERVATIONS_CTE, select="""SELECT country_id, energy_product_id, activity_type,
       min(period) AS first_period, max(period) AS last_period, count(*) AS rows,
       count(DISTINCT period) AS distinct_periods,
       CASE WHEN energy_product_id IN (1, 2)
            THEN datediff('month', min(period), max(period)) + 1
            ELSE year(max(period)) - year(min(period)) + 1 END AS expected_periods,
       greatest(CASE WHEN energy_product_id IN (1, 2)
                     THEN datediff('month', min(period), max(period)) + 1
                     ELSE year(max(period)) - year(min(period)) + 1 END
                - count(DISTINCT period), 0) AS missing_periods
FROM clean_energy_observations
WHERE period IS NOT NULL AND raw_value IS NOT NULL
GROUP BY country_id, energy_product_id, activity_type""")

ENERGY_VALUE_MARKERS_SQL = with_ctes(KEPT_ENERGY_CTE, select="""SELECT energy_product_id, activity_name,
       trim(value) AS marker, count(*) AS observations, count(DISTINCT country_id) AS countries
FROM kept_energy WHERE raw_value IS NULL
GROUP BY energy_product_id, activity_name, trim(value)""")

ENERGY_UNIT_CONFLICTS_SQL = """SELECT country_region_id, product_id, activity_name, period,
       list_sort(list_distinct(list(unit))) AS units, count(*) AS row_count
FROM energy_series
GROUP BY country_region_id, product_id, activity_name, period
HAVING count(DISTINCT unit) > 1"""

SELECT_ENERGY_SERIES_SQL = """SELECT s.* FROM energy_series s
WHERE s.country_region_id IN (SELECT eia_code FROM countries)
  AND (s.product_id, s.activity_name) IN (
    VALUES ('57', 'Production'), ('57', 'Imports'), ('57', 'Exports'), ('54', 'Consumption'),
           ('26', 'Production'), ('26', 'Consumption'), ('26', 'Imports'), ('26', 'Exports'),
           ('7', 'Production'), ('7', 'Consumption'), ('7', 'Imports'), ('7', 'Exports'),
           ('2', 'Generation'), ('2', 'Consumption'), ('2', 'Imports'), ('2', 'Exports'))"""
