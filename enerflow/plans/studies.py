"""Studies across feeds: price pass-through, revisions, and what crises did to trade and prices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import exact_mean, pct_change
from enerflow.operators.intervals import interval_join
from enerflow.plans.clean import observations_from_kept
from enerflow.plans.crisis import DEFAULT_AS_OF
from enerflow.plans.energy import import_dependency

FIGURE = ["country_region_id", "product_id", "activity_name", "unit", "period"]


def _varies(*cols: Column) -> Column:
    """Whether each column has at least two different values in the group."""
    found = F.lit(True)
    for col in cols:
        found = found & (F.min(col) < F.max(col))
    return found


def _correlation(x: Column, y: Column) -> Column:
    """Pearson's correlation; NULL where either column has a single value."""
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(_varies(x, y), F.try_divide(F.covar_pop(x, y), spread))


def _monthly_change(keys: Sequence[str], value: str) -> Column:
    """Percent change from the calendar month before; NULL if that month has no row."""
    series = Window.partitionBy(*keys).orderBy("month")
    follows = F.lag("month").over(series) == F.add_months("month", -1)
    return F.when(follows, pct_change(F.col(value), F.lag(value).over(series)))


def monthly_consumption(kept: DataFrame) -> DataFrame:
    """``used``, the consumption of each country, product and month, for series reported monthly. Of repeated
    figures the largest counts. ``kept`` are raw rows as ``clean.kept_energy_rows`` returns them."""
    monthly = kept.filter((F.col("activity_name") == "Consumption") & F.rtrim("period").rlike("^[0-9]{4}-[0-9]{2}$"))
    return (observations_from_kept(monthly)
            .filter(F.col("period").isNotNull() & F.col("annualized_value").isNotNull())
            .groupBy("country_id", "energy_product_id", F.col("period").alias("month"))
            .agg(F.max("annualized_value").alias("used")))


def monthly_prices(closes: DataFrame) -> DataFrame:
    """Mean close of each benchmark ticker and month."""
    return (closes.filter(F.col("close_price").isNotNull())
            .groupBy(F.col("ticker").alias("benchmark_ticker"), F.trunc("trade_date", "month").alias("month"))
            .agg(exact_mean("close_price").alias("price")))


def energy_price_pass_through(kept: DataFrame, closes: DataFrame, countries: DataFrame,
                              energy_products: DataFrame) -> DataFrame:
    """Per country and product, the correlation of monthly changes of the benchmark
    price with monthly changes of consumption.

    ``kept`` are raw rows as ``clean.kept_energy_rows`` returns them and
    ``closes`` typed daily closes. Only figures reported for a month count, of
    repeated ones the largest. ``months`` counts months with both changes; the
    correlation is NULL below two months or when either change never varies.
    """
    used = monthly_consumption(kept)
    products = energy_products.filter(F.col("benchmark_ticker").isNotNull()).select(
        "energy_product_id", F.col("product_name").alias("energy_product"), "benchmark_ticker")
    used = used.withColumn("used_change", _monthly_change(["country_id", "energy_product_id"], "used"))
    prices = monthly_prices(closes)
    prices = prices.withColumn("price_change", _monthly_change(["benchmark_ticker"], "price"))
    both = F.col("used_change").isNotNull() & F.col("price_change").isNotNull()
    x, y = F.when(both, F.col("price_change")), F.when(both, F.col("used_change"))
    keys = ["country_id", "country_name", "energy_product_id", "energy_product", "benchmark_ticker"]
    return (used.join(products, "energy_product_id")
            .join(prices, ["benchmark_ticker", "month"], "left")
            .join(countries.select("country_id", "country_name"), "country_id")
            .groupBy(*keys)
            .agg(F.count(x).alias("months"), _correlation(x, y).alias("correlation")))


TERMS = ["price", "gdp", *(f"month_{m:02}" for m in range(2, 13))]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coefficients and standard errors from the sums of products of each energy product."""
    for batch in batches:
        rows = []
        for r in batch.itertuples():
            both = np.array(r.sums, float).reshape(len(TERMS) + 1, -1)
            scale = np.sqrt(np.diag(both)[1:])
            found = errors = [None] * len(TERMS)
            # Without a spread, or as a mixture of others, a term is not determined.
            if (scale > 1e-9).all() and np.linalg.eigvalsh(scaled := both[1:, 1:] / np.outer(scale, scale))[0] > 1e-9:
                inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
                found = inverse @ both[1:, 0]
                free = r.observations - r.countries - len(TERMS)
                if free > 0:
                    errors = np.sqrt(max(both[0, 0] - found @ both[1:, 0], 0) / free * np.diag(inverse))
            rows += [(r.energy_product_id, r.energy_product, *term, r.observations) for term in zip(TERMS, found, errors)]
        yield pd.DataFrame(rows, columns=["energy_product_id", "energy_product", "term", "coefficient", "standard_error", "observations"])


def fit_consumption(months: DataFrame) -> DataFrame:
    """Least squares of log consumption on log price, log GDP and the calendar month, with a constant per country.

    ``months`` has ``used``, ``price`` and ``gdp``, all above 0, by energy product, country and ``month``. Taking each
    country's means off all terms removes its constant. What is left enters as sums of products, which Spark adds
    up in parts; only one row of them per energy product is solved.
    """
    values = [F.log("used"), F.log("price"), F.log("gdp"), *((F.month("month") == m).cast("double") for m in range(2, 13))]
    own = Window.partitionBy("energy_product_id", "country_id")
    keys = ["energy_product_id", "energy_product"]
    rows = months.select(*keys, "country_id", *(v.alias(f"v{i}") for i, v in enumerate(values)))
    rows = rows.select(*keys, "country_id", *((F.col(f"v{i}") - F.avg(f"v{i}").over(own)).alias(f"v{i}") for i in range(len(values))))
    sums = F.array(*(F.sum(F.col(f"v{min(i, j)}") * F.col(f"v{max(i, j)}")) for i in range(len(values)) for j in range(len(values))))
    summed = rows.groupBy(*keys).agg(F.count("*").alias("observations"), sums.alias("sums"))
    countries = rows.select(*keys, "country_id").distinct().groupBy("energy_product_id").agg(F.count("*").alias("countries"))
    return summed.join(countries, "energy_product_id").mapInPandas(
        _solve, "energy_product_id bigint, energy_product string, term string, coefficient double, standard_error double, observations bigint")


def consumption_drivers(kept: DataFrame, closes: DataFrame, macro: DataFrame, energy_products: DataFrame) -> DataFrame:
    """How strongly consumption changes with the benchmark price, national income and the season, per product."""
    products = energy_products.select("energy_product_id", F.col("product_name").alias("energy_product"), "benchmark_ticker")
    income = macro.select("country_id", F.col("year").alias("income_year"), F.col("gdp_usd").alias("gdp"))
    used = monthly_consumption(kept).withColumn("income_year", F.year("month"))
    months = used.join(products, "energy_product_id").join(monthly_prices(closes), ["benchmark_ticker", "month"]).join(income, ["country_id", "income_year"])
    return fit_consumption(months.filter("used > 0 and price > 0 and gdp > 0"))


def energy_release_history(energy_series: DataFrame) -> DataFrame:
    """Every version of each energy figure, with the time during which it was current.

    A version is an unbroken run of loads with the same value (NULL equals
    NULL); rows of one figure and load are copies. ``valid_to`` is the start of
    the next version. A window holds one figure's loads, one row each.
    """
    loads = energy_series.groupBy(*FIGURE, "api_fetched_at").agg(F.max("value").alias("value"))
    order = Window.partitionBy(*FIGURE).orderBy("api_fetched_at")
    changed = (~F.col("value").eqNullSafe(F.lag("value").over(order))).cast("int")
    numbered = loads.withColumn("changed", changed).withColumn("version", F.sum("changed").over(order))
    versions = numbered.groupBy(*FIGURE, "version").agg(
        F.max("value").alias("value"), F.min("api_fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("releases"))
    following = F.lead("valid_from").over(Window.partitionBy(*FIGURE).orderBy("version"))
    return versions.select(*FIGURE, "value", "valid_from", following.alias("valid_to"), "releases")


def crisis_trade_shift(events: DataFrame, balance: DataFrame) -> DataFrame:
    """Imports, exports and import dependency of every country and product in the last
    year before and the first year after each crisis.

    ``balance`` is ``energy.yearly_balance`` with product ids. A pair with a row
    in only one of the two years has NULL for the other; an open crisis has no
    year after it.
    """
    before, after = F.year("start_date") - 1, F.year("end_date") + 1
    sides = events.select(
        "crisis_id", "crisis_name", before.alias("before_year"), after.alias("after_year"),
        F.explode(F.array(F.struct(F.lit("before").alias("side"), before.alias("year")),
                          F.struct(F.lit("after").alias("side"), after.alias("year")))).alias("at"))
    sides = sides.select("crisis_id", "crisis_name", "before_year", "after_year", "at.*")
    imports, exports = F.col("import_volume").cast("double"), F.col("export_volume").cast("double")
    figures = {"import": imports, "export": exports,
               "dependency": import_dependency(imports, F.col("consumption_volume").cast("double"))}
    keys = ["crisis_id", "crisis_name", "country_id", "country_name", "energy_product_id", "energy_product",
            "before_year", "after_year"]
    found = balance.join(sides, "year").groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == side, value)).alias(f"{name}_{side}")
          for name, value in figures.items() for side in ("before", "after")])
    change = lambda name: pct_change(F.col(f"{name}_after"), F.col(f"{name}_before")).alias(f"{name}_change_pct")
    return found.select(
        *keys, "import_before", "import_after", change("import"), "export_before", "export_after", change("export"),
        F.col("dependency_before").alias("dependency_before_pct"), F.col("dependency_after").alias("dependency_after_pct"),
        (F.col("dependency_after") - F.col("dependency_before")).alias("dependency_change_points"))


def crisis_buying_outcomes(events: DataFrame, prices: DataFrame, horizons: Sequence[int] = (30, 90, 365),
                           as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Return and worst loss of each instrument when bought at a crisis's outbreak.

    The purchase is the first positive US-dollar close within the crisis. For
    each horizon the last close of the holding period is the exit; if prices
    don't reach the end of the period, the outcome is NULL. ``prices`` is read
    twice; it has one row per instrument and day.
    """
    last = F.coalesce(F.col("end_date"), F.lit(str(as_of)).cast("date"))
    closes = prices.filter(F.col("close_price_usd").isNotNull()).select("ticker", "trade_date", "close_price_usd")
    price, date = F.col("close_price_usd"), F.col("trade_date")
    spans = events.select("crisis_id", F.col("start_date").alias("first_day"), last.alias("last_day"))
    bought = (interval_join(closes.filter(price > 0), spans, "trade_date", "first_day", "last_day", broadcast_windows=False)
              .groupBy("crisis_id", "ticker")
              .agg(F.min("trade_date").alias("entry_date"), F.min_by(price, date).alias("entry_price_usd")))
    held = closes.join(bought, "ticker").filter(date >= F.col("entry_date"))

    def outcome(days: int) -> Column:
        end = F.date_add("entry_date", days)
        within = date <= end
        return F.struct(F.lit(days).alias("horizon_days"), (F.max(date) >= F.max(end)).alias("over"),
                        F.max(F.when(within, date)).alias("exit_date"),
                        F.max_by(price, F.when(within, date)).alias("exit_price_usd"),
                        F.min(F.when(within, price)).alias("lowest"))

    found = (held.groupBy("crisis_id", "ticker", "entry_date", "entry_price_usd")
             .agg(F.array(*map(outcome, horizons)).alias("outcomes"))
             .select("crisis_id", "ticker", "entry_date", "entry_price_usd", F.inline("outcomes")))
    known = lambda col: F.when(F.col("over"), col)
    entry = F.col("entry_price_usd")
    return found.select(
        "crisis_id", "ticker", "horizon_days", "entry_date", "entry_price_usd",
        known(F.col("exit_date")).alias("exit_date"), known(F.col("exit_price_usd")).alias("exit_price_usd"),
        known(pct_change(F.col("exit_price_usd"), entry)).alias("return_pct"),
        known(pct_change(F.col("lowest"), entry)).alias("worst_loss_pct"))


def price_shock_exposure(prices: DataFrame, energy_products: DataFrame, events: DataFrame,
                         as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Correlation and beta of each instrument's daily return with each energy
    benchmark's, apart for calm days and for days within any crisis.

    Instruments meet the benchmarks (a handful) by day. A figure is NULL below
    two shared days or when the benchmark's return never varies on them; the
    correlation also when the instrument's doesn't. ``prices`` is read twice.
    """
    returns = prices.filter(F.col("daily_return_pct").isNotNull()).select("ticker", "trade_date", "daily_return_pct")
    tickers = energy_products.select(F.col("benchmark_ticker").alias("ticker")).distinct()
    benchmarks = returns.join(tickers, "ticker", "left_semi").select(
        "trade_date", F.col("ticker").alias("benchmark_ticker"), F.col("daily_return_pct").alias("benchmark_return"))
    last = F.coalesce(F.col("end_date"), F.lit(str(as_of)).cast("date"))
    crisis_days = (events.filter(F.col("start_date") <= last)
                   .select(F.explode(F.sequence(F.col("start_date"), last)).alias("trade_date")).distinct()
                   .withColumn("in_crisis", F.lit(True)))
    shared = (returns.join(benchmarks.join(crisis_days, "trade_date", "left"), "trade_date")
              .filter(F.col("ticker") != F.col("benchmark_ticker")))
    figures = []
    for kind, chosen in (("calm", F.col("in_crisis").isNull()), ("crisis", F.col("in_crisis"))):
        own, other = F.when(chosen, F.col("daily_return_pct")), F.when(chosen, F.col("benchmark_return"))
        figures += [F.count(own).alias(f"{kind}_days"),
                    _correlation(own, other).alias(f"{kind}_correlation"),
                    F.when(_varies(other), F.try_divide(F.covar_pop(own, other), F.var_pop(other))).alias(f"{kind}_beta")]
    return shared.groupBy("ticker", "benchmark_ticker").agg(*figures)
