"""Rates between any two currencies, through other pairs where none is quoted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_chains(rates: dict[tuple[str, str], float]) -> list[tuple[str, str, float, int, list[str]]]:
    """Every pair of connected currencies with its rate, number of conversions and path.

    ``rates`` has the price of one unit of the first currency in the second. It converts both ways, unless the
    other way is quoted too. Among the shortest paths the first in code point order counts: currencies are
    reached layer by layer, each layer in the order of its paths.
    """
    ways: dict[str, dict[str, float]] = {}
    for (one, other), rate in rates.items():
        ways.setdefault(one, {})[other] = rate
        ways.setdefault(other, {}).setdefault(one, 1 / rate)
        if (other, one) in rates:
            ways[other][one] = rates[other, one]
    found = []
    for start in ways:
        reached = {start: (1.0, [start])}
        layer = [start]
        while layer:
            following = []
            for at in layer:
                rate, path = reached[at]
                for to in sorted(ways[at]):
                    if to not in reached:
                        reached[to] = (rate * ways[at][to], [*path, to])
                        following.append(to)
            layer = following
        found += [(start, to, rate, len(path) - 1, path) for to, (rate, path) in reached.items() if to != start]
    return found


def cross_currency_rates(fx_rates: DataFrame) -> DataFrame:
    """Daily rate of every ordered pair of currencies that the day's quotes connect.

    ``fx_rates`` is the clean FX table. A task holds the quotes of a month, one for each pair and day.
    """
    names = ["from_currency", "to_currency", "rate", "steps", "path"]

    def chains(month: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for date, day in month.groupby("trade_date"):
            rates = {(a, b): rate for a, b, rate in zip(day["a"], day["b"], day["rate"])}
            rows += [(date, *found) for found in shortest_chains(rates)]
        return pd.DataFrame(rows, columns=["trade_date", *names])

    codes = F.split("currency_pair", "/")
    quotes = fx_rates.filter((F.col("close_rate") > 0) & F.col("trade_date").isNotNull() & (F.size(codes) == 2)).select(
        "trade_date", codes[0].alias("a"), codes[1].alias("b"), F.col("close_rate").cast("double").alias("rate"))
    quotes = quotes.filter("a <> '' and b <> '' and a <> b")
    return quotes.groupBy(F.trunc("trade_date", "month")).applyInPandas(
        chains, "trade_date date, from_currency string, to_currency string, rate double, steps int, path array<string>")


def import_bill_drivers(overview: DataFrame, countries: DataFrame, energy_products: DataFrame, cross_rates: DataFrame) -> DataFrame:
    """Change of each country's import bill from one year to the next, by volume, price and exchange rate.

    ``overview`` is ``energy.energy_overview`` with product ids. Bills are in the country's own currency. The
    effects are taken one after the other, volume first, so they add up to the change.
    """
    yearly = cross_rates.filter("from_currency = 'USD'").groupBy(
        F.col("to_currency").alias("currency_code"), F.year("trade_date").alias("year")).agg(F.avg("rate").alias("mean_rate"))
    factor = energy_products.select("energy_product_id", "volume_to_price_conversion")
    bills = (overview.filter("year is not null").join(countries.select("country_id", "currency_code"), "country_id")
             .join(factor, "energy_product_id").join(yearly, ["currency_code", "year"], "left"))
    keys = ["country_id", "energy_product_id", "energy_product", "year", "currency_code"]
    bills = bills.select(
        *keys, F.col("import_volume").cast("double").alias("volume"),
        (F.col("benchmark_price_avg").cast("double") * F.col("volume_to_price_conversion")).alias("price"),
        F.when(F.col("currency_code") == "USD", 1.0).otherwise(F.col("mean_rate")).alias("rate"))
    bills = bills.filter("volume is not null and price is not null and rate is not null")
    before = bills.select("country_id", "energy_product_id", (F.col("year") + 1).alias("year"),
                          *(F.col(c).alias(f"old_{c}") for c in ("volume", "price", "rate")))
    volume, price, rate, old_volume, old_price, old_rate = map(F.col, ("volume", "price", "rate", "old_volume", "old_price", "old_rate"))
    bill, previous = volume * price * rate, old_volume * old_price * old_rate
    return bills.join(before, ["country_id", "energy_product_id", "year"]).select(
        "country_id", "energy_product_id", "energy_product", "year", "currency_code", previous.alias("previous_bill"), bill.alias("bill"),
        (bill - previous).alias("bill_change"), ((volume - old_volume) * old_price * old_rate).alias("volume_effect"),
        (volume * (price - old_price) * old_rate).alias("price_effect"), (volume * price * (rate - old_rate)).alias("currency_effect"))
