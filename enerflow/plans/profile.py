"""Country profile: one summary row per selected country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from enerflow.plans.crisis import ANALYSIS_BASE, FIRST_LOW_CTE
from enerflow.plans.energy import TRADE_ANALYSIS_CTE
from enerflow.plans.market import PERFORMANCE_BASE
from enerflow.plans.sqltext import with_ctes


def country_profile(countries: DataFrame, instruments: DataFrame, overview: DataFrame,
                    trade: DataFrame, performance: DataFrame, first_low: DataFrame,
                    country_ids: Sequence[int] | None = None) -> DataFrame:
    """Energy balance, trade, instrument scorecards and crisis outcomes per country.

    The balance figures are those of the country's latest reported year in the
    overview. Every per-source summary is an aggregate keyed by country, joined
    to the country list with left joins, so a country with no data keeps a row.
    """
    ctry = countries.select("country_id", "country_name", "region")
    if country_ids is not None:
        ctry = ctry.filter(F.col("country_id").isin(*country_ids))
    dated = overview.filter(F.col("year").isNotNull())
    latest = dated.groupBy("country_id").agg(F.max("year").alias("latest_year"))
    at_latest = dated.join(latest, "country_id").filter(F.col("year") == F.col("latest_year"))
    balance = at_latest.groupBy("country_id").agg(
        F.count(F.when(F.col("energy_role") == "Producer", 1)).alias("producer_products"),
        F.count(F.when(F.col("energy_role") == "Consumer", 1)).alias("consumer_products"),
        F.sum("estimated_import_cost_usd").alias("total_import_cost_usd"))
    dependency = (trade.join(latest, "country_id")
                  .filter(F.col("year") == F.col("latest_year"))
                  .groupBy("country_id")
                  .agg(F.avg("import_dependency_pct").alias("mean_import_dependency_pct")))
    n_instruments = (instruments.filter(F.col("country_id").isNotNull())
                     .groupBy("country_id").agg(F.count(F.lit(1)).alias("instruments")))
    scores = (performance.filter(F.col("country_id").isNotNull()).groupBy("country_id")
              .agg(F.avg("yoy_return_pct").alias("mean_yoy_return_pct"),
                   F.avg("volatility").alias("mean_volatility")))
    crises = (first_low.filter(F.col("country_id").isNotNull()).groupBy("country_id", "crisis_id")
              .agg(F.sum("crisis_return_pct").alias("s"), F.count("crisis_return_pct").alias("n"))
              .groupBy("country_id")
              .agg(F.count(F.lit(1)).alias("crises"),
                   F.try_divide(F.sum("s"), F.sum("n")).alias("mean_crisis_return_pct")))
    out = (ctry.join(latest, "country_id", "left").join(balance, "country_id", "left")
               .join(dependency, "country_id", "left").join(n_instruments, "country_id", "left")
               .join(scores, "country_id", "left").join(crises, "country_id", "left"))
    return out.select(
        "country_id", "country_name", "region", "latest_year",
        F.coalesce("producer_products", F.lit(0)).alias("producer_products"),
        F.coalesce("consumer_products", F.lit(0)).alias("consumer_products"),
        "total_import_cost_usd", "mean_import_dependency_pct",
        F.coalesce("instruments", F.lit(0)).cast("bigint").alias("instruments"),
        "mean_yoy_return_pct", "mean_volatility",
        F.coalesce("crises", F.lit(0)).cast("bigint").alias("crises"),
        "mean_crisis_return_pct")


def energy_import_exposure(performance: DataFrame, instruments: DataFrame,
                           energy_products: DataFrame, overview: DataFrame,
                           trade: DataFrame) -> DataFrame:
    """Each instrument's scorecard beside the energy exposure of its country
    and primary product in their latest reported year: role,
    self-sufficiency, import dependency and import-cost burden.

    Instruments without a country or primary product are left out; one whose
    country-product pair has no dated overview row keeps NULL exposure.
    """
    inst = (instruments.filter(F.col("country_id").isNotNull()
                               & F.col("primary_energy_product_id").isNotNull())
            .select("ticker", "country_id", "primary_energy_product_id"))
    prods = F.broadcast(energy_products.select(
        F.col("energy_product_id").alias("primary_energy_product_id"),
        F.col("product_name").alias("energy_product")))
    dated = overview.filter(F.col("year").isNotNull())
    latest = dated.groupBy("country_id", "energy_product").agg(F.max("year").alias("year"))
    exposure = (latest.join(dated, ["country_id", "energy_product", "year"])
                .join(trade.select("country_id", "energy_product", "year", "import_dependency_pct"),
                      ["country_id", "energy_product", "year"], "left")
                .select("country_id", "energy_product", F.col("year").alias("exposure_year"),
                        F.col("energy_role").alias("exposure_role"), "self_sufficiency_ratio",
                        "import_dependency_pct", "energy_cost_burden_pct"))
    scores = performance.select("ticker", "yoy_return_pct", "volatility", "sharpe_ratio")
    return (inst.join(prods, "primary_energy_product_id", "inner")
            .join(exposure, ["country_id", "energy_product"], "left")
            .join(scores, "ticker", "left")
            .select("ticker", "country_id", "energy_product", "exposure_year", "exposure_role",
                    "self_sufficiency_ratio", "import_dependency_pct", "energy_cost_burden_pct",
                    "yoy_return_pct", "volatility", "sharpe_ratio"))


# ---- reference SQL (DuckDB) ------------------------------------------------

COUNTRY_PROFILE_SQL = with_ctes(*ANALYSIS_BASE, FIRST_LOW_CTE, TRADE_ANALYSIS_CTE, *PERFORMANCE_BASE,
                                select="""SELECT c.country_id, c.country_name, c.region, l.latest_year,
       coalesce(b.producer_products, 0) AS producer_products,
       coalesce(b.consumer_products, 0) AS consumer_products,
       b.total_import_cost_usd, d.mean_import_dependency_pct,
       coalesce(n.instruments, 0) AS instruments, s.mean_yoy_return_pct, s.mean_volatility,
       coalesce(k.crises, 0) AS crises, k.mean_crisis_return_pct
FROM countries c
LEFT JOIN (SELECT country_id, max(year) AS latest_year FROM energy_overview
           WHERE year IS NOT NULL GROUP BY country_id) l ON l.country_id = c.country_id
LEFT JOIN (SELECT o.country_id,
                  count(CASE WHEN energy_role = 'Producer' THEN 1 END) AS producer_products,
                  count(CASE WHEN energy_role = 'Consumer' THEN 1 END) AS consumer_products,
                  sum(estimated_import_cost_usd) AS total_import_cost_usd
           FROM energy_overview o
           JOIN (SELECT country_id, max(year) AS y FROM energy_overview GROUP BY country_id) m
             ON m.country_id = o.country_id AND o.year = m.y
           GROUP BY o.country_id) b ON b.country_id = c.country_id
LEFT JOIN (SELECT t.country_id, avg(import_dependency_pct) AS mean_import_dependency_pct
           FROM trade_analysis t
           JOIN (SELECT country_id, max(year) AS y FROM energy_overview GROUP BY country_id) m
             ON m.country_id = t.country_id AND t.year = m.y
           GROUP BY t.country_id) d ON d.country_id = c.country_id
LEFT JOIN (SELECT country_id, count(*) AS instruments FROM instruments
           WHERE country_id IS NOT NULL GROUP BY country_id) n ON n.country_id = c.country_id
LEFT JOIN (SELECT country_id, avg(yoy_return_pct) AS mean_yoy_return_pct,
                  avg(volatility) AS mean_volatility
           FROM stock_performance WHERE country_id IS NOT NULL GROUP BY country_id) s
       ON s.country_id = c.country_id
LEFT JOIN (SELECT country_id, count(DISTINCT crisis_id) AS crises,
                  avg(crisis_return_pct) AS mean_crisis_return_pct
           FROM crisis_analysis_first_low WHERE country_id IS NOT NULL GROUP BY country_id) k
       ON k.country_id = c.country_id""")

ENERGY_IMPORT_EXPOSURE_SQL = with_ctes(*PERFORMANCE_BASE, TRADE_ANALYSIS_CTE, select="""SELECT i.ticker,
       i.country_id, ep.product_name AS energy_product, x.year AS exposure_year,
       x.energy_role AS exposure_role, x.self_sufficiency_ratio, t.import_dependency_pct,
       x.energy_cost_burden_pct, s.yoy_return_pct, s.volatility, s.sharpe_ratio
FROM instruments i
JOIN energy_products ep ON ep.energy_product_id = i.primary_energy_product_id
LEFT JOIN (SELECT * FROM energy_overview WHERE year IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY country_id, energy_product ORDER BY year DESC) = 1) x
       ON x.country_id = i.country_id AND x.energy_product = ep.product_name
LEFT JOIN trade_analysis t ON t.country_id = x.country_id AND t.energy_product = x.energy_product
                          AND t.year = x.year
LEFT JOIN stock_performance s ON s.ticker = i.ticker
WHERE i.country_id IS NOT NULL""")
