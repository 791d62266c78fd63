"""Rates through other pairs, import bills and the oil balance, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import permutations

import pytest

from enerflow.plans import currencies, energy

DAY = dt.date(2024, 5, 31)


def _rates(spark, quotes):
    return spark.createDataFrame([(pair, day, rate and Decimal(rate)) for day, pair, rate in quotes],
                                 "currency_pair string, trade_date date, close_rate decimal(18,6)")


def _best_chain(ways, start, end, names):
    """The shortest chain, the first by its path, among all orders of the currencies between."""
    for steps in range(len(names)):
        chains = [(start, *middle, end) for middle in permutations(sorted(names - {start, end}), steps)]
        for path in sorted(c for c in chains if all(step in ways for step in zip(c, c[1:]))):
            rate = 1.0
            for step in zip(path, path[1:]):
                rate *= ways[step]
            return rate, len(path) - 1, list(path)
    return None


def test_rates_equal_those_of_all_chains(spark):
    quotes = {"B/A": "2", "A/B": "0.4", "B/C": "5", "D/C": "7", "A/E": "3", "E/D": "4", "X/Y": "9", "b/A": "8"}
    broken = [("A/A", "1"), ("AB", "1"), ("/C", "1"), ("A/C", "0"), ("A/D", None), ("A/B/D", "2")]
    rows = [(DAY, *q) for q in [*quotes.items(), *broken]] + [(DAY + dt.timedelta(1), "A/C", "6")]
    found = currencies.cross_currency_rates(_rates(spark, rows)).collect()
    ways = {tuple(p.split("/")): float(r) for p, r in quotes.items()}
    ways = {(b, a): 1 / r for (a, b), r in ways.items()} | ways
    names = {c for way in ways for c in way}
    expected = {(a, b): chain for a, b in permutations(names, 2) if (chain := _best_chain(ways, a, b, names))}
    today = {(r.from_currency, r.to_currency): r for r in found if r.trade_date == DAY}
    assert today.keys() == expected.keys() and len(found) == len(expected) + 2
    for pair, (rate, steps, path) in expected.items():
        assert (today[pair].steps, today[pair].path) == (steps, path) and today[pair].rate == pytest.approx(rate)


def test_effects_add_up_to_the_change_of_the_bill(spark):
    overview = spark.createDataFrame(
        [(1, 1, "Oil", 2020, 10.0, 2.0), (1, 1, "Oil", 2021, 12.0, 3.0), (1, 1, "Oil", 2023, 1.0, 1.0), (2, 1, "Oil", 2020, 5.0, 2.0),
         (2, 1, "Oil", 2021, 5.0, 2.0), (1, 1, "Oil", None, 5.0, 2.0)],
        "country_id long, energy_product_id long, energy_product string, year int, import_volume double, benchmark_price_avg double")
    countries = spark.createDataFrame([(1, "INR"), (2, "USD")], "country_id long, currency_code string")
    products = spark.createDataFrame([(1, 100)], "energy_product_id long, volume_to_price_conversion long")
    rates = currencies.cross_currency_rates(_rates(spark, [(dt.date(y, 2, d), "USD/INR", str(r)) for y, d, r in ((2020, 1, 50), (2020, 2, 70), (2021, 1, 80), (2023, 1, 9))]))
    found = {r.country_id: r for r in currencies.import_bill_drivers(overview, countries, products, rates).collect()}
    assert found.keys() == {1, 2} and found[2].bill_change == 0
    row = found[1]
    assert (row.year, row.previous_bill, row.bill) == (2021, pytest.approx(120_000), pytest.approx(288_000))
    assert (row.volume_effect, row.price_effect, row.currency_effect) == (pytest.approx(24_000), pytest.approx(72_000), pytest.approx(72_000))


def test_oil_takes_trade_from_crude_and_use_from_petroleum(spark):
    columns = ("country_id long, country_name string, year int, energy_product_id long, production_volume double, consumption_volume double, "
               "import_volume double, export_volume double, estimated_import_cost_usd double, energy_cost_burden_pct double")
    rows = [(1, "a", 2020, 1, 30.0, None, 50.0, 5.0, 7.0, 1.0), (1, "a", 2020, 2, None, 120.0, None, None, None, None), (1, "a", 2020, 3, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0),
            (1, "a", 2021, 1, 30.0, None, None, 5.0, None, None), (1, "a", None, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (2, "b", 2020, 1, 9.0, None, None, None, None, None),
            (2, "b", 2020, 2, None, 3.0, None, None, None, None)]
    found = energy.oil_security(spark.createDataFrame(rows, columns)).orderBy("country_id", "year").collect()
    assert [(r.country_id, r.year, r.self_sufficiency_ratio, r.energy_role, r.embargo_gap_volume) for r in found] == [
        (1, 2020, 25.0, "Consumer", 90.0), (1, 2021, None, None, None), (2, 2020, 300.0, "Producer", 0.0)]
    assert found[0].import_dependency_pct == pytest.approx(41.6666667)
