"""The nightly build: raw tables to every clean and analytic table.

Tables are built in dependency order. Each is written as a new committed
version (``sources.sinks.replace_table``) and later steps read the written
upstream tables, which also cuts the lineage between steps. A run has an id
and a run log; a step whose table the log already lists for that id is
skipped, so a stopped run resumes where it stopped and a repeated run changes
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow import schemas
from enerflow.functions import exact_mean
from enerflow.plans import clean, crisis, energy, ingest, market
from enerflow.sources.sinks import RunLog, newest_version
from enerflow.sources.tables import Tables, table_path

BUILD_ORDER = (
    "clean_fx_rates", "clean_stock_prices", "clean_energy_observations",
    "clean_macro_indicators", "build_calendar", "energy_overview", "benchmark_price_trends",
    "trade_analysis", "crisis_window_prices", "crisis_analysis", "stock_performance",
)
from enerflow.plans.clean import BUILD_CALENDAR_SQL
from enerflow.plans.crisis import ANALYSIS_BASE, analysis_cte
from enerflow.plans.energy import TRADE_ANALYSIS_CTE
from enerflow.plans.market import PERFORMANCE_BASE, benchmark_sql
from enerflow.plans.sqltext import with_ctes


def _steps(spark: SparkSession, t: Tables, read, as_of: str, pad_days: int):
    """name -> function building that table from raw tables and built ones."""
    def balance():
        return energy.yearly_balance(read("clean_energy_observations"), t.countries,
                                     t.energy_products, "max")
    return {
        "clean_fx_rates": lambda: clean.clean_fx_rates(t.fx_quotes),
        "clean_stock_prices": lambda: clean.clean_stock_prices(
            t.price_quotes, t.instruments, read("clean_fx_rates")),
        "clean_energy_observations": lambda: clean.clean_energy_observations(
            t.energy_series, t.countries, t.energy_products),
        "clean_macro_indicators": lambda: clean.clean_macro_indicators(t.indicator_values, t.countries),
        "build_calendar": lambda: clean.calendar(spark),
        "energy_overview": lambda: energy.energy_overview(
            balance(), read("clean_macro_indicators"), read("clean_stock_prices"), t.energy_products),
        "benchmark_price_trends": lambda: market.benchmark_price_trends(
            read("clean_stock_prices"), t.energy_products),
        "trade_analysis": lambda: energy.trade_analysis(balance()),
        "crisis_window_prices": lambda: crisis.crisis_window_prices(
            t.crisis_events, t.instruments, read("clean_stock_prices"), as_of, pad_days),
        "crisis_analysis": lambda: crisis.crisis_analysis(
            read("crisis_window_prices"), t.instruments, t.countries, t.energy_products,
            read("energy_overview")),
        "stock_performance": lambda: market.stock_performance(
            t.instruments, read("clean_stock_prices"), t.countries, t.energy_products,
            t.risk_free_rates, read("energy_overview")),
    }


def read_built_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name`` built by ``nightly_refresh``."""
    return spark.read.parquet(newest_version(spark, out_root, name))


def nightly_refresh(spark: SparkSession, folder: str, out_root: str, run_id: str | None = None,
                    as_of: str = crisis.DEFAULT_AS_OF, pad_days: int = crisis.PAD_DAYS,
                    stop_after: str | None = None) -> DataFrame:
    """Build every table of the nightly run into ``out_root/<table>``.

    Each table is written as a new version and committed by recording it in
    the run log ``out_root/_runs`` (read with ``read_built_table``); a table
    the run log already lists for ``run_id`` is not rebuilt. Returns one row per built table with
    the rows written. Without ``run_id`` the newest run is resumed if it has
    stopped early, else a new one begins. ``stop_after`` ends the run after the named table
    (used to exercise resuming).
    """
    run = RunLog(spark, out_root, len(BUILD_ORDER), run_id)
    steps = _steps(spark, Tables(spark, folder), run.read, as_of, pad_days)
    counts = []
    for name in BUILD_ORDER:
        counts.append((name, run.write(name, steps[name])))
        if stop_after == name:
            break
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


CYCLE_TABLES = tuple(name for name in BUILD_ORDER if name != "build_calendar")


def column_report(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: rows, filled rows and, for numbers, their mean."""
    def figures(column: T.StructField) -> list[Column]:
        mean = exact_mean(column.name) if isinstance(column.dataType, T.NumericType) else F.lit(None)
        return [F.count(column.name).alias("filled_rows"), mean.cast("double").alias("mean_value")]

    rows = F.count(F.lit(1)).alias("row_count")
    return table.agg(F.array(*(F.struct(F.lit(c.name).alias("column_name"), rows, *figures(c)) for c in table.schema)).alias("columns")).select(
        F.lit(name).alias("table_name"), F.inline("columns"))


def nightly_cycle(spark: SparkSession, folder: str, root: str, as_of: str = crisis.DEFAULT_AS_OF,
                  pad_days: int = crisis.PAD_DAYS, stop_after: str | None = None) -> DataFrame:
    """Land all responses, then build every table from the old and the landed rows; one row per built column.

    Both halves are steps of one run under ``root``. A run that has stopped goes on with the first step it has not
    committed, so each response is landed once. The tables of ``folder`` stay as they are. ``stop_after`` ends the run
    after the named table.
    """
    run = RunLog(spark, root, len(ingest.FEED_TABLES) + 1 + len(CYCLE_TABLES))
    source = Tables(spark, folder)
    ingest.land_feeds(run, source.api_payloads, source.countries)
    landed = {}
    for name in set(ingest.FEED_TABLES.values()):
        loads = [run.path(feed) for feed, table in ingest.FEED_TABLES.items() if table == name]
        landed[name] = spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name), *loads)
    steps = _steps(spark, Tables(spark, folder, replaced=landed), run.read, as_of, pad_days)
    built = []
    for name in CYCLE_TABLES:
        run.write(name, steps[name])
        built.append(column_report(name, run.read(name)))
        if stop_after == name:
            break
    return reduce(DataFrame.unionByName, built)


# ---- reference SQL (DuckDB) ------------------------------------------------

_TREND = benchmark_sql("energy_product", "period")
_TREND_SELECT = _TREND[_TREND.index("SELECT energy_product, period"):]

NIGHTLY_REFRESH_SQL = with_ctes(
    *ANALYSIS_BASE, analysis_cte("crisis_analysis", False), TRADE_ANALYSIS_CTE, *PERFORMANCE_BASE,
    f"build_calendar AS ({BUILD_CALENDAR_SQL})",
    f"benchmark_price_trends AS ({_TREND_SELECT})",
    select="\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in BUILD_ORDER))
