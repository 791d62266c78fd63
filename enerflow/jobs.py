"""Entry points: one function per table or report, taking ``(spark, folder)``.

``folder`` holds the raw feed tables and reference lists as Parquet
(``<folder>/<table>.parquet``). Reports return their result lazily. Jobs marked
``replaces_table`` write their table in full, as a new version, and return what
they have committed. Loads, streams and the nightly build keep their tables and
progress under the shared checkpoint folder (see ``session.table_root``) and go
on from there when they run again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerflow.plans import clean, codes, crisis, currencies, energy, history, ingest, market, merge, patterns, profile, quality, ranges, refresh, studies
from enerflow.plans.crisis import DEFAULT_AS_OF, PAD_DAYS
from enerflow.session import scratch_path, table_root
from enerflow.sources import payloads
from enerflow.sources.sinks import replace_table
from enerflow.sources.tables import Tables, stream_pattern
from enerflow.streaming import jobs as streams
from enerflow.streaming import watch


Job = Callable[[SparkSession, str], DataFrame]


def replaces_table(build: Job) -> Job:
    """The job writes its result as the new version of its table and returns that version.

    ``inspect.unwrap`` gives the function that only builds the result."""
    @functools.wraps(build)
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _replaced(build(spark, folder), table_root(spark, folder, build.__name__))
    return job


def _replaced(df: DataFrame, root: str) -> DataFrame:
    """``df`` written as the new version of the table at ``root`` and read back."""
    version = replace_table(df, root)["version"]
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/version={version}")


# ---- clean tables -------------------------------------------------------

@replaces_table
def clean_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily closing rate per pair from the latest load, with its daily change."""
    return clean.clean_fx_rates(Tables(spark, folder).fx_quotes)


def _fx(t: Tables) -> DataFrame:
    return t.derived("fx", lambda: clean.clean_fx_rates(t.fx_quotes))


def _clean_prices(t: Tables) -> DataFrame:
    return t.derived("prices", lambda: clean.clean_stock_prices(t.price_quotes, t.instruments, _fx(t)))


@replaces_table
def clean_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily bars per known instrument, US-dollar close and daily return."""
    return _clean_prices(Tables(spark, folder))


def _observations(t: Tables) -> DataFrame:
    return t.derived("observations", lambda: clean.clean_energy_observations(
        t.energy_series, t.countries, t.energy_products))


@replaces_table
def clean_energy_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Energy observations in each product's own unit, annualised."""
    return _observations(Tables(spark, folder))


@replaces_table
def clean_macro_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """GDP, population and GDP source per known country and year."""
    t = Tables(spark, folder)
    return clean.clean_macro_indicators(t.indicator_values, t.countries)


def macro_indicators_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """GDP by source priority, value and label consistent, with population."""
    t = Tables(spark, folder)
    return clean.macro_indicators_by_priority(t.indicator_values, t.countries)


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension from 2000-01-01 to 2025-12-31, as the nightly build
    writes it. It depends on no table in ``folder``."""
    del folder
    return clean.calendar(spark)


# ---- energy ---------------------------------------------------------------

def _balance(t: Tables, agg: str = "max") -> DataFrame:
    return t.derived(f"balance_{agg}", lambda: energy.yearly_balance(
        _observations(t), t.countries, t.energy_products, agg))


def energy_yearly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly balance per country and product from the largest observation."""
    return _balance(Tables(spark, folder), "max")


def energy_yearly_balance_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly balance per country and product from the mean observation."""
    return _balance(Tables(spark, folder), "mean")


def _benchmark_closes(t: Tables) -> DataFrame:
    """Typed latest-load closes of the benchmark tickers only: all the overview
    needs, without restating every instrument in US dollars."""
    if t.has("prices"):
        return _clean_prices(t)
    benchmarks = t.energy_products.select(F.col("benchmark_ticker").alias("ticker")).distinct()
    quotes = t.price_quotes.join(F.broadcast(benchmarks), "ticker", "left_semi")
    return clean.type_quotes(clean.latest_known_quotes(quotes, t.instruments))


def _overview(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        macro = clean.clean_macro_indicators(t.indicator_values, t.countries)
        return energy.energy_overview(_balance(t), macro, _benchmark_closes(t), t.energy_products)
    return t.derived("overview", build)


@replaces_table
def energy_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Self-sufficiency, role, net trade, import cost, burden and use per head."""
    return _overview(Tables(spark, folder))


def _trade(t: Tables) -> DataFrame:
    return energy.trade_analysis(_balance(t))


@replaces_table
def trade_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Import dependency, trade balance, role and yearly growth."""
    return _trade(Tables(spark, folder))


def import_cost_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Import cost, net trade and producer counts per region, year and product."""
    return energy.import_cost_by_region(_overview(Tables(spark, folder)))


def energy_role_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Country-product pairs whose role flipped between reported years."""
    return energy.energy_role_changes(_trade(Tables(spark, folder)))


def energy_series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First, last, observed and missing periods of each clean energy series."""
    return energy.energy_series_coverage(_observations(Tables(spark, folder)))


def energy_value_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Kept observations carrying a marker instead of a number."""
    t = Tables(spark, folder)
    return energy.energy_value_markers(clean.kept_energy_rows(t.energy_series, t.countries, t.energy_products))


def energy_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Series reported in more than one unit for the same period."""
    return energy.energy_unit_conflicts(Tables(spark, folder).energy_series)


def select_energy_series(spark: SparkSession, folder: str) -> DataFrame:
    """Raw energy rows within the requested country and series grid."""
    t = Tables(spark, folder)
    return energy.select_energy_series(t.energy_series, t.countries)


def energy_price_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """How monthly benchmark price changes go together with consumption changes."""
    t = Tables(spark, folder)
    kept = clean.kept_energy_rows(t.energy_series, t.countries, t.energy_products)
    return studies.energy_price_pass_through(kept, _benchmark_closes(t), t.countries, t.energy_products)


def consumption_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly consumption changes with price, income and season, per energy product."""
    t = Tables(spark, folder)
    kept = clean.kept_energy_rows(t.energy_series, t.countries, t.energy_products)
    macro = clean.clean_macro_indicators(t.indicator_values, t.countries)
    return studies.consumption_drivers(kept, _benchmark_closes(t), macro, t.energy_products)


def energy_release_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every published version of each energy figure and when it was current."""
    return studies.energy_release_history(Tables(spark, folder).energy_series)


def _overview_by_id(t: Tables) -> DataFrame:
    balance = energy.yearly_balance(_observations(t), t.countries, t.energy_products, with_product_id=True)
    macro = clean.clean_macro_indicators(t.indicator_values, t.countries)
    return energy.energy_overview(balance, macro, _benchmark_closes(t), t.energy_products, with_product_id=True)


def oil_security(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each country could do without oil imports: one balance for crude oil and petroleum."""
    return energy.oil_security(_overview_by_id(Tables(spark, folder)))


def import_bill_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of import bills in the country's own currency, by volume, price and exchange rate."""
    t = Tables(spark, folder, stored=("bills",))
    overview = t.derived("bills", lambda: _overview_by_id(t))
    return currencies.import_bill_drivers(overview, t.countries, t.energy_products, currencies.cross_currency_rates(_fx(t)))


# ---- prices ---------------------------------------------------------------

def cross_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate between any two currencies that the day's quotes connect."""
    return currencies.cross_currency_rates(_fx(Tables(spark, folder)))


@replaces_table
def benchmark_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly benchmark statistics with changes lagged within each product."""
    t = Tables(spark, folder)
    return market.benchmark_price_trends(_clean_prices(t), t.energy_products)


def benchmark_price_trends_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly benchmark statistics with changes lagged across a ticker's rows."""
    t = Tables(spark, folder)
    return market.benchmark_price_trends(_clean_prices(t), t.energy_products, lag_by="ticker")


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly native and US-dollar bars per instrument."""
    return market.monthly_price_bars(_clean_prices(Tables(spark, folder)))


def yearly_benchmark_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean native close of each benchmark per calendar year."""
    t = Tables(spark, folder)
    return energy.yearly_benchmark_prices(_clean_prices(t), t.energy_products)


def fx_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean, high and low rate per pair with the monthly change."""
    return market.fx_monthly_rates(clean.clean_fx_rates(Tables(spark, folder).fx_quotes))


def fx_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly annualised volatility of daily FX changes per pair."""
    return market.fx_volatility(_fx(Tables(spark, folder)))


def latest_quote_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """The newest clean bar of every instrument with prices."""
    return market.latest_quote_per_ticker(_clean_prices(Tables(spark, folder)))


def year_ago_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The last price on or before one year before each instrument's latest date."""
    return market.year_ago_prices(_clean_prices(Tables(spark, folder)))


def trailing_252_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Range, volatility and mean volume over each instrument's newest 252 rows."""
    return market.trailing_stats(_clean_prices(Tables(spark, folder)))


def _performance(t: Tables) -> DataFrame:
    return market.stock_performance(t.instruments, _clean_prices(t), t.countries,
                                    t.energy_products, t.risk_free_rates, _overview(t))


@replaces_table
def stock_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-instrument scorecard: return, range, volatility, Sharpe ratio, volume."""
    return _performance(Tables(spark, folder))


def sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecards rolled up by asset type and category."""
    return market.sector_performance(_performance(Tables(spark, folder)))


def monthly_scorecard_history(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard recomputed as of every month end."""
    return market.monthly_scorecard_history(_clean_prices(Tables(spark, folder, stored=("prices",))))


def restate_usd_in_inr(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean US-dollar close in rupees at the same day's rate."""
    t = Tables(spark, folder)
    return market.restate_usd_in_inr(_clean_prices(t), clean.clean_fx_rates(t.fx_quotes))


def missing_fx_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which rupee or euro instruments lack a needed same-day rate."""
    t = Tables(spark, folder)
    return market.missing_fx_days(_clean_prices(t), t.instruments, clean.clean_fx_rates(t.fx_quotes))


def price_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than five calendar days in each instrument's series."""
    return market.price_series_gaps(_clean_prices(Tables(spark, folder)))


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate return percentiles per asset type and year."""
    return market.return_quantiles(_clean_prices(Tables(spark, folder)))


# ---- crises ---------------------------------------------------------------

def _window_prices(t: Tables, as_of: str = DEFAULT_AS_OF, pad_days: int = PAD_DAYS) -> DataFrame:
    return t.derived(f"window_{as_of}_{pad_days}", lambda: crisis.crisis_window_prices(
        t.crisis_events, t.instruments, _clean_prices(t), as_of, pad_days))


@replaces_table
def crisis_window_prices(spark: SparkSession, folder: str) -> DataFrame:
    """US-dollar closes inside each padded crisis window, per crisis and instrument."""
    return _window_prices(Tables(spark, folder, stored=("prices",)))


def _analysis(t: Tables, low_ties: str) -> DataFrame:
    return crisis.crisis_analysis(_window_prices(t), t.instruments, t.countries,
                                  t.energy_products, _overview(t), low_ties)


@replaces_table
def crisis_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return, drawdown, recovery flag and recovery days; one row per low date."""
    return _analysis(Tables(spark, folder), "all")


def crisis_analysis_first_low(spark: SparkSession, folder: str) -> DataFrame:
    """Crisis analysis with one row per crisis and instrument (earliest low)."""
    return _analysis(Tables(spark, folder), "first")


def crisis_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last priced dates and prices, low, high and priced days."""
    return crisis.crisis_event_summary(_window_prices(Tables(spark, folder)))


def crisis_low_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every date at the crisis-window low."""
    return crisis.crisis_low_dates(_window_prices(Tables(spark, folder)))


def crisis_first_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The first rebound to the starting price after the earliest low."""
    return crisis.crisis_first_recovery(_window_prices(Tables(spark, folder)))


def crisis_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments ranked by crisis return within each crisis."""
    t = Tables(spark, folder, stored=("first_low",))
    return crisis.crisis_ranking(t.derived("first_low", lambda: _analysis(t, "first")))


def role_vs_return(spark: SparkSession, folder: str) -> DataFrame:
    """Crisis outcomes per crisis and energy role."""
    return crisis.role_vs_return(_analysis(Tables(spark, folder), "first"))


def crisis_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Crisis outcomes per crisis and country."""
    return crisis.crisis_country_summary(_analysis(Tables(spark, folder), "first"))


def benchmark_crisis_response(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark's monthly price path through every padded crisis window."""
    t = Tables(spark, folder)
    return crisis.benchmark_crisis_response(t.crisis_events, _clean_prices(t), t.energy_products)


def crisis_buying_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Gain and worst loss 30, 90 and 365 days after buying at a crisis's outbreak."""
    t = Tables(spark, folder, stored=("prices",))
    return studies.crisis_buying_outcomes(t.crisis_events, _clean_prices(t))


def crisis_trade_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Imports, exports and import dependency in the years before and after each crisis."""
    t = Tables(spark, folder)
    balance = energy.yearly_balance(_observations(t), t.countries, t.energy_products, with_product_id=True)
    return studies.crisis_trade_shift(t.crisis_events, balance)


def price_shock_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How instruments move with the energy benchmarks on calm and on crisis days."""
    t = Tables(spark, folder, stored=("prices",))
    return studies.price_shock_exposure(_clean_prices(t), t.energy_products, t.crisis_events)


def max_drawdown_running_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest fall from a running peak in each padded crisis window."""
    return crisis.max_drawdown_running_peak(_window_prices(Tables(spark, folder)))


def crisis_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each instrument's crisis result and the days on which it stood."""
    t = Tables(spark, folder)
    return history.crisis_report_history(t.crisis_events, t.instruments, t.price_quotes, t.fx_quotes)


# ---- patterns in price series -------------------------------------------

def price_shock_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of a steady price level per instrument, and the listed crises in each."""
    t = Tables(spark, folder)
    return patterns.price_shock_periods(_clean_prices(t), t.crisis_events)


def similar_price_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Past price courses most like each instrument's latest 60 days, and what came next."""
    return patterns.similar_price_paths(_clean_prices(Tables(spark, folder)))


def suspect_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean closes that stand out from the days around them."""
    return patterns.suspect_quotes(_clean_prices(Tables(spark, folder)))


# ---- quality and audits -------------------------------------------------

def unlisted_feed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Feed codes on no reference list, the rows lost with them and the listed code they probably stand for."""
    t = Tables(spark, folder)
    return codes.unlisted_feed_codes(t.price_quotes, t.energy_series, t.indicator_values, t.instruments, t.countries)


@replaces_table
def validate_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price rows breaking a rule, with the rule named: the quarantine table."""
    t = Tables(spark, folder)
    return quality.validate_price_quotes(t.price_quotes, t.instruments)


def validate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Broken keys and out-of-domain values in the reference lists."""
    t = Tables(spark, folder)
    return quality.validate_dimensions(t.countries, t.instruments, t.energy_products,
                                       t.crisis_events, t.risk_free_rates)


def quote_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price keys reloaded with differing closes."""
    return quality.quote_revisions(Tables(spark, folder).price_quotes)


def late_arriving_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price rows fetched more than three days after their trade date."""
    return quality.late_arriving_quotes(Tables(spark, folder).price_quotes)


def load_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys appended per load date and raw table."""
    t = Tables(spark, folder)
    return quality.load_run_counts({"price_quotes": t.price_quotes, "fx_quotes": t.fx_quotes,
                                    "energy_series": t.energy_series,
                                    "indicator_values": t.indicator_values})


def daily_active_tickers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct tickers per raw trade date, with exact row counts."""
    return quality.daily_active_tickers(Tables(spark, folder).price_quotes)


def gdp_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Country-years with both World Bank and IMF GDP, and their gap."""
    t = Tables(spark, folder)
    return quality.gdp_source_conflicts(t.indicator_values, t.countries)


def date_range_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments traded and the spread of daily returns for every range of months.

    Any later range can be answered from the table of monthly summaries that this job writes."""
    summaries = ranges.monthly_summaries(_clean_prices(Tables(spark, folder)))
    return ranges.range_statistics(_replaced(summaries, table_root(spark, folder, "monthly_price_summaries")))


# ---- payload ingestion -------------------------------------------------------
# Each ingest job appends the flattened rows of one feed to its raw table (GDP
# estimates beside the indicators) and the per-request status to a status
# table, logs the number of rows, and returns the rows it appended.

def _ingest(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    t = Tables(spark, folder)
    root = table_root(spark, folder, "landed")
    return ingest.loaded_rows(spark, ingest.load_feed(spark, t.api_payloads, t.countries, feed, root, f"{root}/status"))


def ingest_price_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price rows flattened from landed price responses and appended."""
    return _ingest(spark, folder, "prices")


def ingest_fx_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw FX rows flattened from landed rate responses and appended."""
    return _ingest(spark, folder, "fx")


def ingest_indicator_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly indicator rows flattened from landed indicator responses and appended."""
    return _ingest(spark, folder, "indicators")


def ingest_gdp_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-year GDP estimates of known countries, tagged IMF, appended."""
    return _ingest(spark, folder, "gdp_estimates")


def nightly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All landed responses appended to the raw tables in one run; one row per feed."""
    return ingest.nightly_ingest(spark, folder, table_root(spark, folder, "nightly_ingest"))


def ingest_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed request: status, rows yielded or failure message."""
    t = Tables(spark, folder)
    return payloads.ingest_status(t.api_payloads, t.countries)


# ---- incremental merges, nightly build, profile -------------------------

def merge_price_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clean prices built from rows before 2026-01-01, then the later rows merged in place."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "merge_price_batch")
    return merge.merge_price_batch(spark, t.price_quotes, t.instruments, t.fx_quotes, root)


def merge_fx_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clean FX built from rows before 2026-01-01, then the later rows merged in place."""
    root = scratch_path(spark, "merge_fx_batch")
    return merge.merge_fx_batch(spark, Tables(spark, folder).fx_quotes, root)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eleven nightly tables; one row per table with its row count."""
    out = table_root(spark, folder, "nightly_refresh")
    return refresh.nightly_refresh(spark, folder, out)


def nightly_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Land all responses and build the nightly tables from old and landed rows; one row per table and column."""
    return refresh.nightly_cycle(spark, folder, table_root(spark, folder, "nightly_cycle"))


def verify_nightly_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly build, then check the five tables that dashboards read."""
    nightly_refresh(spark, folder)
    out = table_root(spark, folder, "nightly_refresh")
    return quality.verify_nightly_tables({name: refresh.read_built_table(spark, out, name) for name in quality.NIGHTLY_RULES})


def country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per country across balance, trade, scorecards and crises."""
    t = Tables(spark, folder, stored=("prices", "balance_max", "overview"))
    prices = _clean_prices(t)
    overview = _overview(t)
    first_low = crisis.crisis_analysis(_window_prices(t), t.instruments, t.countries,
                                       t.energy_products, overview, "first")
    performance = market.stock_performance(t.instruments, prices, t.countries,
                                           t.energy_products, t.risk_free_rates, overview)
    return profile.country_profile(t.countries, t.instruments, overview, _trade(t),
                                   performance, first_low)


def energy_import_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument scorecards beside their country-product energy exposure."""
    t = Tables(spark, folder, stored=("prices", "balance_max", "overview"))
    return profile.energy_import_exposure(_performance(t), t.instruments, t.energy_products,
                                          _overview(t), _trade(t))


# ---- streaming loads ------------------------------------------------------

def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Price and FX payloads flattened from the payload stream, exactly once."""
    base = table_root(spark, folder, "stream_payload_ingest")
    return streams.stream_payload_ingest(spark, stream_pattern(folder, "api_payloads"),
                                         f"{base}/raw", f"{base}/checkpoint")


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest raw quote per ticker and day maintained from the raw price stream."""
    base = table_root(spark, folder, "stream_latest_quotes")
    return streams.stream_latest_quotes(spark, stream_pattern(folder, "price_quotes"),
                                        f"{base}/table", f"{base}/checkpoint")


def stream_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean FX rates kept current from the raw rate stream."""
    base = table_root(spark, folder, "stream_fx_rates")
    return streams.stream_fx_rates(spark, stream_pattern(folder, "fx_quotes"),
                                   f"{base}/table", f"{base}/checkpoint")


def stream_monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly native bars of known instruments maintained from the price stream."""
    base = table_root(spark, folder, "stream_monthly_price_bars")
    return streams.stream_monthly_price_bars(spark, stream_pattern(folder, "price_quotes"),
                                             Tables(spark, folder).instruments,
                                             f"{base}/table", f"{base}/checkpoint")


def stream_energy_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean energy observations appended from the raw energy stream."""
    t = Tables(spark, folder)
    base = table_root(spark, folder, "stream_energy_observations")
    return streams.stream_energy_observations(spark, stream_pattern(folder, "energy_series"),
                                              t.countries, t.energy_products,
                                              f"{base}/out", f"{base}/checkpoint")


def stream_fall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert each time an instrument has fallen 20 percent below its highest close so far."""
    base = table_root(spark, folder, "stream_fall_alerts")
    return watch.stream_fall_alerts(spark, stream_pattern(folder, "price_quotes"), Tables(spark, folder).instruments,
                                    f"{base}/table", f"{base}/checkpoint")


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Times of more than 96 hours in which an instrument or currency pair got no row."""
    base = table_root(spark, folder, "stream_feed_silences")
    return watch.stream_feed_silences(spark, stream_pattern(folder, "price_quotes"), stream_pattern(folder, "fx_quotes"),
                                      f"{base}/table", f"{base}/checkpoint")
