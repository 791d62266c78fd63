"""Small hand-worked cases with invented rows, checked value by value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from enerflow import schemas
from enerflow.plans import clean, crisis, energy, market
from enerflow.sources import payloads

D = dt.date
TS = dt.datetime(2024, 6, 1, 12, 0)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def instruments(spark, rows):
    # (ticker, currency, country_id, primary product); other columns invented.
    return frame(spark, schemas.INSTRUMENTS, [
        (t, f"{t} Corp", cid, "Oil", "Stock", "EXA", cur, pid) for t, cur, cid, pid in rows])


def quote(ticker, day, close, fetched=TS, volume="10"):
    return (ticker, day, close, close, close, close, volume, fetched)


def fx(pair, day, close, fetched=TS):
    return (pair, day, close, close, close, close, fetched)


def test_currency_and_returns(spark):
    rates = frame(spark, schemas.FX_QUOTES, [
        fx("USD/INR", "2024-01-02", "80"), fx("USD/INR", "2024-01-03", "82"),
        fx("EUR/INR", "2024-01-02", "88")])
    fx_clean = clean.clean_fx_rates(rates)
    got = {r.trade_date: r.daily_change_pct for r in fx_clean.filter("currency_pair = 'USD/INR'").collect()}
    assert got == {D(2024, 1, 2): None, D(2024, 1, 3): pytest.approx(2.5)}
    inst = instruments(spark, [("A", "USD", 1, None), ("B", "INR", 1, None),
                               ("C", "EUR", 1, None), ("D", "GBP", 1, None)])
    quotes = frame(spark, schemas.PRICE_QUOTES, [
        quote("A", "2024-01-02", "100"), quote("A", "2024-01-03", "110"),
        quote("B", "2024-01-02", "160"), quote("B", "2024-01-03", "164"), quote("B", "2024-01-04", "205"),
        quote("C", "2024-01-02", "50"), quote("C", "2024-01-03", "50"),
        quote("D", "2024-01-02", "10"), quote("E", "2024-01-02", "10")])
    rows = clean.clean_stock_prices(quotes, inst, fx_clean).collect()
    got = {(r.ticker, r.trade_date.day): (r.close_price_usd, r.daily_return_pct) for r in rows}
    assert got == {
        ("A", 2): (Decimal("100.000000"), None), ("A", 3): (Decimal("110.000000"), pytest.approx(10.0)),
        ("B", 2): (Decimal("2.000000"), None), ("B", 3): (Decimal("2.000000"), pytest.approx(2.5)),
        ("B", 4): (None, pytest.approx(25.0)),
        ("C", 2): (Decimal("55.000000"), None), ("C", 3): (None, pytest.approx(0.0)),
        ("D", 2): (Decimal("0.000000"), None)}


def test_latest_load_wins_and_reload_changes_nothing(spark):
    inst = instruments(spark, [("A", "USD", 1, None)])
    early, late = dt.datetime(2024, 1, 2, 20), dt.datetime(2024, 1, 5, 20)
    rows = [quote("A", "2024-01-02", "100", early), quote("A", "2024-01-02", "101", late),
            quote("A", "2024-01-03", "110", early)]
    rates = clean.clean_fx_rates(frame(spark, schemas.FX_QUOTES, [fx("USD/INR", "2024-01-02", "80")]))
    once = clean.clean_stock_prices(frame(spark, schemas.PRICE_QUOTES, rows), inst, rates)
    twice = clean.clean_stock_prices(frame(spark, schemas.PRICE_QUOTES, rows + rows), inst, rates)
    assert sorted(once.collect()) == sorted(twice.collect())
    closes = {r.trade_date.day: r.close_price for r in once.collect()}
    assert closes == {2: Decimal("101.000000"), 3: Decimal("110.000000")}


def energy_lists(spark):
    countries = frame(spark, schemas.COUNTRIES, [(1, "Testland", "TST", "Testland", "TST", "North", "USD", 1)])
    products = frame(spark, schemas.ENERGY_PRODUCTS, [
        (1, "Crude Oil", "crude", "TBPD", 57, 365000, "barrels/year", "CL", "$/barrel", 1),
        (3, "Natural Gas", "gas", "BCF", 26, 1, "BCF/year", "NG", "$/MMBtu", 1037000),
        (4, "Coal", "coal", "MT", 7, 1, "MT/year", None, None, None),
        (5, "Electricity", "power", "BKWH", 2, 1, "BKWH/year", None, None, None)])
    return countries, products


def test_energy_cleaning(spark):
    countries, products = energy_lists(spark)
    rows = [("2023-01", "TST", "57", "Production", "10", "TBPD", None, TS),
            ("2023-02", "TST", "57", "Production", "12", "TBPD", None, TS),
            ("2023-02", "TST", "57", "Production", "999", "QBTU", None, TS),
            ("2023 ", "TST", "2", "Generation", "5", "BKWH", None, TS),
            ("2023", "TST", "26", "Imports", "--", "BCF", None, TS),
            ("2023", "TST", "26", "Exports", "", "BCF", None, TS),
            ("2023", "TST", "26", "Exports", None, "BCF", None, TS),
            ("202301", "TST", "7", "Imports", "1", "MT", None, TS),
            ("2023", "XXX", "7", "Imports", "1", "MT", None, TS)]
    obs = clean.clean_energy_observations(frame(spark, schemas.ENERGY_SERIES, rows), countries, products)
    got = sorted((str(r.period), r.activity_type, r.annualized_value, r.is_valid) for r in obs.collect())
    assert got == sorted([
        ("2023-01-01", "Production", Decimal("3650000.0000"), 1),
        ("2023-02-01", "Production", Decimal("4380000.0000"), 1),
        ("2023-01-01", "Production", Decimal("5.0000"), 1),
        ("2023-01-01", "Imports", None, 1),
        ("None", "Imports", Decimal("1.0000"), 1)])
    balance = energy.yearly_balance(obs, countries, products, "max")
    crude = [r for r in balance.collect() if r.energy_product == "Crude Oil"][0]
    assert crude.production_volume == Decimal("4380000.0000")
    mean = energy.yearly_balance(obs, countries, products, "mean")
    crude = [r for r in mean.collect() if r.energy_product == "Crude Oil"][0]
    assert crude.production_volume == pytest.approx(4015000.0)


def test_overview_metrics_and_trade_growth(spark):
    countries, products = energy_lists(spark)
    bal_schema = ("country_id bigint, country_name string, region string, year int, energy_product string, "
                  "production_volume decimal(38,4), consumption_volume decimal(38,4), "
                  "import_volume decimal(38,4), export_volume decimal(38,4), volume_unit string")
    def b(year, p, c, i, e):
        dec = lambda v: None if v is None else Decimal(v)
        return (1, "Testland", "North", year, "Natural Gas", dec(p), dec(c), dec(i), dec(e), "BCF/year")
    balance = spark.createDataFrame([b(2019, 120, 100, 10, 30), b(2020, 100, 100, 0, 0),
                                     b(2021, 50, 0, 10, None), b(2022, 50, None, None, 5)], bal_schema)
    macro = spark.createDataFrame(
        [(1, y, Decimal("1000000000"), 50, "World Bank", 1) for y in (2019, 2020, 2021, 2022)],
        "country_id bigint, year int, gdp_usd decimal(20,4), population bigint, gdp_data_source string, is_valid int")
    prices = spark.createDataFrame(
        [("NG", D(y, 6, 1), Decimal("2.5")) for y in (2019, 2020, 2021, 2022)],
        "ticker string, trade_date date, close_price decimal(18,6)")
    rows = {r.year: r for r in energy.energy_overview(balance, macro, prices, products).collect()}
    assert rows[2019].self_sufficiency_ratio == pytest.approx(120)
    assert rows[2019].energy_role == "Producer"
    assert rows[2019].estimated_import_cost_usd == pytest.approx(25925000)
    assert rows[2019].energy_cost_burden_pct == pytest.approx(2.5925)
    assert rows[2019].per_capita_consumption == pytest.approx(2)
    assert rows[2020].energy_role == "Consumer" and rows[2020].net_trade_position == 0
    assert rows[2021].energy_role == "Consumer" and rows[2021].self_sufficiency_ratio is None
    assert rows[2021].net_trade_position is None
    assert rows[2022].energy_role is None and rows[2022].estimated_import_cost_usd is None
    growth = spark.createDataFrame([b(2019, 1, 1, 0, 1), b(2020, 1, 1, 10, 1), b(2022, 1, 1, 15, 1)], bal_schema)
    got = {r.year: r.yoy_import_change_pct for r in energy.trade_analysis(growth).collect()}
    assert got == {2019: None, 2020: None, 2022: pytest.approx(50.0)}


def test_shared_benchmark_lags(spark):
    _, products = energy_lists(spark)
    products = products.unionByName(spark.createDataFrame(
        [(2, "Petroleum", "oil", "TBPD", 54, 365000, "barrels/year", "CL", "$/barrel", 1)], products.schema))
    months = [D(2023 + (m // 12), m % 12 + 1, 15) for m in range(13)]
    prices = spark.createDataFrame(
        [("CL", d, Decimal(100 + 10 * i)) for i, d in enumerate(months)],
        "ticker string, trade_date date, close_price decimal(18,6)")
    last = D(2024, 1, 1)
    by_product = {r.energy_product: r for r in market.benchmark_price_trends(prices, products).collect()
                  if r.period == last}
    assert by_product["Crude Oil"].price_mom_change_pct == pytest.approx(4.761905, abs=1e-6)
    assert by_product["Petroleum"].price_mom_change_pct == pytest.approx(4.761905, abs=1e-6)
    assert by_product["Crude Oil"].price_yoy_change_pct == pytest.approx(120)
    by_ticker = {r.energy_product: r for r in
                 market.benchmark_price_trends(prices, products, lag_by="ticker").collect() if r.period == last}
    assert by_ticker["Crude Oil"].price_mom_change_pct == pytest.approx(4.761905, abs=1e-6)
    assert by_ticker["Petroleum"].price_mom_change_pct == pytest.approx(0)
    assert by_ticker["Crude Oil"].price_yoy_change_pct == pytest.approx(37.5)


def test_crisis_event_study(spark):
    events = frame(spark, schemas.CRISIS_EVENTS, [(1, "Test crisis", D(2020, 3, 1), D(2020, 3, 31), 0, "G", "S")])
    inst = instruments(spark, [(t, "USD", None, None) for t in "ABCDEF"])
    p = {"A": {"01-30": 999, "01-31": 100, "03-10": 60, "03-20": 100, "04-30": 90, "05-01": 999},
         "B": {"02-03": 100, "03-02": 50, "03-05": 110, "03-09": 50, "04-01": 120},
         "C": {"02-03": 100, "03-02": 80}, "D": {"02-03": 100},
         "E": {"02-01": None, "02-03": 100, "02-04": 105}}
    rows = [(t, D(2020, int(k[:2]), int(k[3:])), None if v is None else Decimal(v))
            for t, days in p.items() for k, v in days.items()]
    prices = spark.createDataFrame(rows, "ticker string, trade_date date, close_price_usd decimal(18,6)")
    window = crisis.crisis_window_prices(events, inst, prices, "2026-03-31")
    f_rows = window.filter("ticker = 'F'").collect()
    assert len(f_rows) == 1 and f_rows[0].trade_date is None
    overview = spark.createDataFrame([], "country_id bigint, year int, energy_product string, energy_role string")
    countries = frame(spark, schemas.COUNTRIES, [])
    _, products = energy_lists(spark)
    got = {}
    for r in crisis.crisis_analysis(window, inst, countries, products, overview).collect():
        got.setdefault(r.ticker, []).append(r)
    assert set(got) == set("ABCDE")
    a = got["A"][0]
    assert (a.crisis_return_pct, a.max_drawdown_pct, a.has_recovered, a.recovery_days) == \
        (pytest.approx(-10), pytest.approx(-40), 0, 10)
    assert sorted(r.recovery_days for r in got["B"]) == [-4, 3]
    assert got["B"][0].crisis_return_pct == pytest.approx(20)
    c = got["C"][0]
    assert (c.crisis_return_pct, c.max_drawdown_pct, c.has_recovered, c.recovery_days) == \
        (pytest.approx(-20), pytest.approx(-20), 0, None)
    d = got["D"][0]
    assert (d.crisis_return_pct, d.has_recovered, d.recovery_days) == (pytest.approx(0), 1, None)
    e = got["E"][0]
    assert (e.crisis_return_pct, e.max_drawdown_pct, e.recovery_days) == (pytest.approx(5), pytest.approx(0), 1)
    first = crisis.crisis_analysis(window, inst, countries, products, overview, "first")
    assert first.filter("ticker = 'B'").collect()[0].recovery_days == 3


def test_scorecard(spark):
    inst = instruments(spark, [("A", "USD", None, None)])
    prices = spark.createDataFrame(
        [("A", D(2023, 2, 28), Decimal(100), Decimal(100), 1, None),
         ("A", D(2023, 3, 1), Decimal(110), Decimal(110), 2, 10.0),
         ("A", D(2024, 2, 29), Decimal(99), Decimal(99), 2, -10.0)],
        "ticker string, trade_date date, close_price decimal(18,6), close_price_usd decimal(18,6), "
        "volume bigint, daily_return_pct double")
    rates = frame(spark, schemas.RISK_FREE_RATES, [(2024, 4.25, "Treasury, test")])
    countries = frame(spark, schemas.COUNTRIES, [])
    _, products = energy_lists(spark)
    overview = spark.createDataFrame([], "country_id bigint, year int, energy_product string, energy_role string")
    r = market.stock_performance(inst, prices, countries, products, rates, overview).collect()[0]
    assert r.current_price == Decimal("99.000000")
    assert r.yoy_return_pct == pytest.approx(-1)
    assert (r.week_52_high, r.week_52_low) == (Decimal("110.000000"), Decimal("99.000000"))
    assert r.volatility == pytest.approx(224.499443, abs=1e-6)
    assert r.sharpe_ratio == pytest.approx(-0.023385, abs=1e-6)
    assert r.avg_daily_volume == 1


def test_year_ago_row_beyond_trailing_window(spark):
    days = [D(2022, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    prices = spark.createDataFrame(
        [("A", d, Decimal(i + 1), Decimal(i + 1), 1, 0.0) for i, d in enumerate(days)],
        "ticker string, trade_date date, close_price decimal(18,6), close_price_usd decimal(18,6), "
        "volume bigint, daily_return_pct double")
    r = market.scorecard_metrics(prices).collect()[0]
    assert r.year_ago_price_usd == Decimal(400 - 365)
    ago = market.year_ago_prices(prices).collect()[0]
    assert ago.year_ago_date == days[-1].replace(year=days[-1].year - 1)


def test_competing_gdp_sources(spark):
    countries = frame(spark, schemas.COUNTRIES, [(1, "Testland", "TST", "Testland", "TST", "North", "USD", 1)])
    rows = [("TST", "Testland", "NY.GDP.MKTP.CD", "GDP", 2025, 4.0e12, "World Bank", TS),
            ("TST", "Testland", "NY.GDP.MKTP.CD", "GDP", 2025, 4.2e12, "IMF", TS)]
    ind = frame(spark, schemas.INDICATOR_VALUES, rows)
    r = clean.clean_macro_indicators(ind, countries).collect()[0]
    assert (r.gdp_usd, r.gdp_data_source, r.population) == (Decimal("4200000000000.0000"), "World Bank", None)
    p = clean.macro_indicators_by_priority(ind, countries).collect()[0]
    assert (p.gdp_usd, p.gdp_data_source) == (Decimal("4000000000000.0000"), "World Bank")
    body = '{"values":{"NGDPD":{"TST":{"2025":4200.0,"2024":0},"ZZZ":{"2025":1.0}}}}'
    pay = frame(spark, schemas.API_PAYLOADS, [("gdp_estimates", None, None, None, None, None, None, body, TS)])
    est = payloads.extract_gdp_estimates(pay, countries).collect()
    assert [(e.country_code, e.value) for e in est] == [("TST", pytest.approx(4.2e12))]
    assert payloads.extract_gdp_estimates(pay, countries, 2024).count() == 0


def test_payload_flattening_and_status(spark):
    # Response bodies below are made up for the test, including the broken ones.
    long_message = "x" * 80
    bodies = [
        ("prices", "A", '{"values":[{"datetime":"2024-01-02","open":"1","high":"2","low":"0.5","close":"1.5",'
                        '"volume":"10"},{"datetime":"2024-01-03","close":"1.6"}],"status":"ok"}'),
        ("prices", "B", '{"values":[]}'),
        ("prices", "C", '{"code":429,"message":"' + long_message + '","status":"error"}'),
        ("prices", "D", "{}"),
        ("prices", "E", '{"values":[{"datetime":"2024-01-02","clo'),
    ]
    pay = frame(spark, schemas.API_PAYLOADS,
                [(f, t, None, None, None, None, None, b, TS) for f, t, b in bodies] +
                [("indicators", None, None, "TST", "Testland", "SP.POP.TOTL", "Population",
                  '[{},[{"date":"2023","value":5},{"date":"2024","value":null}]]', TS),
                 ("indicators", None, None, "TST", "Testland", "NY.GDP.MKTP.CD", "GDP", "[{}]", TS),
                 ("indicators", None, None, "TST", "Testland", "NY.GDP.MKTP.CD", "GDP", "[{},null]", TS),
                 ("indicators", None, None, "TST", "Testland", "NY.GDP.MKTP.CD", "GDP", "[{},[]]", TS)])
    rows = payloads.flatten_prices(pay).collect()
    assert [(r.ticker, r.trade_date, r.close_price, r.volume) for r in rows] == [
        ("A", "2024-01-02", "1.5", "10"), ("A", "2024-01-03", "1.6", None)]
    ind = payloads.flatten_indicators(pay).collect()
    assert [(r.year, r.value, r.data_source) for r in ind] == [(2023, 5.0, "World Bank")]
    countries = frame(spark, schemas.COUNTRIES, [])
    status = {(r.feed, r.request_key): (r.status, r.rows, r.message)
              for r in payloads.ingest_status(pay, countries).collect()}
    assert status[("prices", "A")] == ("OK", 2, None)
    assert status[("prices", "B")] == ("OK", 0, None)
    assert status[("prices", "C")] == ("FAILED", 0, "x" * 50)
    assert status[("prices", "D")] == ("FAILED", 0, "Unknown error")
    assert status[("prices", "E")] == ("FAILED", 0, "Unknown error")
    assert status[("indicators", "TST|SP.POP.TOTL")] == ("OK", 1, None)
    assert status[("indicators", "TST|NY.GDP.MKTP.CD")] == ("FAILED", 0, "Unknown error")


def test_running_peak_drawdown(spark):
    # Invented closes: peak 120, dip to 90, new peak 130, deepest fall to 91.
    closes = [100, 120, 90, 130, 91, 95]
    rows = [(1, "A", D(2022, 3, 1 + i), Decimal(c)) for i, c in enumerate(closes)]
    rows += [(1, "B", D(2022, 3, 1 + i), Decimal(c)) for i, c in enumerate([50, 60, 70])]
    prices = spark.createDataFrame(rows, "crisis_id bigint, ticker string, trade_date date, "
                                         "close_price_usd decimal(18,6)")
    got = {r.ticker: r for r in crisis.max_drawdown_running_peak(prices).collect()}
    a = got["A"]
    assert a.max_drawdown_pct == pytest.approx((91 - 130) / 130 * 100)
    assert (a.peak_date, a.trough_date) == (D(2022, 3, 4), D(2022, 3, 5))
    b = got["B"]
    assert b.max_drawdown_pct == 0 and b.peak_date == b.trough_date == D(2022, 3, 1)
