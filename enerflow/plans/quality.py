"""Data-quality checks and load audits over the raw feeds and reference lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerflow.plans.clean import GDP_CODE, known_indicator_rows

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
SUPPORTED_CURRENCIES = ("USD", "INR", "EUR")
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _num(col: str) -> Column:
    return F.col(col).try_cast("decimal(38,10)")


def validate_price_quotes(price_quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw price rows that break a rule, one row per (raw row, broken rule).

    Rules: unknown_ticker, bad_date, bad_number, null_close,
    nonpositive_price, ohlc_bounds. A map-only job: the instrument list is
    joined by a size-checked broadcast, each text field is parsed once in a
    projection, and the rules are checked on the parsed columns.
    """
    known = instruments.select(F.col("ticker").alias("_known")).distinct()
    raw_cols = price_quotes.columns
    rows = price_quotes.join(known, price_quotes.ticker == known._known, "left")
    parsed = rows.select(
        *[price_quotes[c] for c in raw_cols], "_known",
        *[_num(x).alias(f"_n_{x}") for x in PRICE_FIELDS],
        F.col("volume").try_cast("bigint").alias("_n_volume"),
        F.coalesce(F.col("trade_date").rlike(ISO_DATE)
                   & F.try_to_date(F.col("trade_date"), "yyyy-MM-dd").isNotNull(),
                   F.lit(False)).alias("_date_ok"))
    nums = [F.col(f"_n_{x}") for x in PRICE_FIELDS]
    o, h, lo, c = nums
    bad_number = reduce(lambda a, b: a | b,
                        [F.col(x).isNotNull() & F.col(f"_n_{x}").isNull() for x in PRICE_FIELDS]) | (
        F.col("volume").isNotNull() & F.col("_n_volume").isNull())
    nonpositive = reduce(lambda a, b: a | b, [F.coalesce(n <= 0, F.lit(False)) for n in nums])
    all_parse = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    bounds = all_parse & ((lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h))
    rules = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_ticker")),
        F.when(~F.col("_date_ok"), F.lit("bad_date")),
        F.when(bad_number, F.lit("bad_number")),
        F.when(F.col("close_price").isNull(), F.lit("null_close")),
        F.when(nonpositive, F.lit("nonpositive_price")),
        F.when(bounds, F.lit("ohlc_bounds"))))
    return parsed.select(*raw_cols, F.explode(rules).alias("rule"))


def _violation(df: DataFrame, table: str, column: str, rule: str, value: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(rule).alias("rule"), value.cast("string").alias("bad_value"))


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    dup = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return _violation(dup, table, column, "duplicate_key", F.col(column))


def validate_dimensions(countries: DataFrame, instruments: DataFrame, energy_products: DataFrame,
                        crisis_events: DataFrame, risk_free_rates: DataFrame) -> DataFrame:
    """Broken keys and out-of-domain values in the reference lists."""
    checks = [
        _duplicates(countries, "countries", "country_id"),
        _duplicates(countries, "countries", "eia_code"),
        _duplicates(instruments, "instruments", "ticker"),
        _duplicates(energy_products, "energy_products", "energy_product_id"),
        _duplicates(energy_products, "energy_products", "eia_product_id"),
        _duplicates(crisis_events, "crisis_events", "crisis_id"),
        _duplicates(risk_free_rates, "risk_free_rates", "year"),
    ]
    orphan_country = (instruments.filter(F.col("country_id").isNotNull())
                      .join(countries.select("country_id"), "country_id", "left_anti"))
    checks.append(_violation(orphan_country, "instruments", "country_id", "orphan_reference",
                             F.col("country_id")))
    prod_ids = energy_products.select(F.col("energy_product_id").alias("primary_energy_product_id"))
    orphan_product = (instruments.filter(F.col("primary_energy_product_id").isNotNull())
                      .join(prod_ids, "primary_energy_product_id", "left_anti"))
    checks.append(_violation(orphan_product, "instruments", "primary_energy_product_id",
                             "orphan_reference", F.col("primary_energy_product_id")))
    unsupported = instruments.filter(~F.coalesce(F.col("currency").isin(*SUPPORTED_CURRENCIES),
                                                 F.lit(False)))
    checks.append(_violation(unsupported, "instruments", "currency", "unsupported_currency",
                             F.col("currency")))
    end, start, ongoing = F.col("end_date"), F.col("start_date"), F.col("is_ongoing")
    bad = crisis_events.filter(F.coalesce(end < start, F.lit(False))
                               | (end.isNull() & (ongoing == 0))
                               | (end.isNotNull() & (ongoing == 1)))
    checks.append(_violation(bad, "crisis_events", "end_date", "bad_interval", end))
    tickers = instruments.select(F.col("ticker").alias("benchmark_ticker"))
    missing = (energy_products.filter(F.col("benchmark_ticker").isNotNull())
               .join(tickers, "benchmark_ticker", "left_anti"))
    checks.append(_violation(missing, "energy_products", "benchmark_ticker", "missing_benchmark",
                             F.col("benchmark_ticker")))
    return reduce(DataFrame.unionByName, checks)


def quote_revisions(price_quotes: DataFrame) -> DataFrame:
    """Raw price keys loaded more than once with differing closes.

    Two partial aggregates: per (key, close) and then per key, so a key
    polled thousands of times is reduced map-side before either shuffle.
    """
    keys = ["ticker", "trade_date"]
    close = F.col("close_price").cast("double")
    fetched = F.col("api_fetched_at")
    per_close = (price_quotes.withColumn("_close", close)
                 .groupBy(*keys, "_close")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.min(fetched).alias("first_at"), F.max(fetched).alias("last_at")))
    agg = per_close.groupBy(*keys).agg(
        F.sum("n").alias("loads"),
        F.count("_close").alias("distinct_closes"),
        F.min_by("_close", F.when(F.col("_close").isNotNull(), F.col("first_at"))).alias("first_close"),
        F.max_by("_close", F.when(F.col("_close").isNotNull(), F.col("last_at"))).alias("last_close"))
    return (agg.filter(F.col("distinct_closes") >= 2)
            .withColumn("revision_pct",
                        F.try_divide(F.col("last_close") - F.col("first_close"), F.col("first_close"))
                        * F.lit(100.0)))


def late_arriving_quotes(price_quotes: DataFrame, lag_days: int = 3) -> DataFrame:
    """Per ticker: raw rows fetched more than ``lag_days`` after their trade date."""
    lag = F.datediff(F.to_date("api_fetched_at"), F.col("trade_date").cast("date"))
    rows = price_quotes.select("ticker", F.col("trade_date").cast("date").alias("d"), lag.alias("lag"))
    late = rows.filter(F.col("lag") > lag_days)
    return (late.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days"),
                 F.min("d").alias("earliest_late_date")))


LOAD_KEYS = {
    "price_quotes": ("ticker", "trade_date"),
    "fx_quotes": ("currency_pair", "trade_date"),
    "energy_series": ("country_region_id", "product_id", "activity_name", "unit", "period"),
    "indicator_values": ("country_code", "indicator_code", "year", "data_source"),
}


def load_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct natural keys appended per load date (UTC) of one raw table.

    Counted as a per-(date, key) aggregate followed by a per-date one, both
    partial, which is how an exact distinct count stays balanced when one
    load date holds most rows.
    """
    keys = LOAD_KEYS[table_name]
    per_key = (df.groupBy(F.to_date("api_fetched_at").alias("load_date"), *keys)
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_key.groupBy("load_date")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
            .select(F.lit(table_name).alias("table_name"), "load_date", "rows", "distinct_keys"))


def load_run_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Load audit over the raw feed tables given as ``{name: DataFrame}``."""
    return reduce(DataFrame.unionByName, [load_counts(df, name) for name, df in tables.items()])


def daily_active_tickers(price_quotes: DataFrame) -> DataFrame:
    """Distinct tickers per raw trade date, with the row count.

    Counted per (date, ticker) and then per date in one scan, both partial, so
    that a ticker polled all day is reduced before any shuffle.
    """
    return (price_quotes.groupBy("trade_date", "ticker").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("trade_date").agg(F.sum("n").alias("rows"), F.count("ticker").alias("approx_tickers")))


def gdp_source_conflicts(indicator_values: DataFrame, countries: DataFrame) -> DataFrame:
    """Country-years with both World Bank and IMF GDP: their gap and whether the
    published label misattributes the larger value."""
    rows = known_indicator_rows(indicator_values, countries).filter(F.col("indicator_code") == GDP_CODE)
    src, v = F.col("data_source"), F.col("value")

    def latest(source: str) -> Column:
        return F.max(F.when(src == source, F.struct(F.col("api_fetched_at").alias("t"), v.alias("v"))))

    agg = (rows.groupBy("country_id", F.col("year").cast("int").alias("year"))
           .agg(latest("World Bank").alias("wb"), latest("IMF").alias("imf"),
                F.max(v).alias("top"),
                F.max(F.when(src != "IMF", v)).alias("top_other"),
                F.max(F.when(src == "IMF", v)).alias("top_imf")))
    both = agg.filter(F.col("wb").isNotNull() & F.col("imf").isNotNull())
    mislabelled = ((F.col("top_imf") == F.col("top"))
                   & (F.col("top_other").isNull() | (F.col("top_other") < F.col("top"))))
    return both.select(
        "country_id", "year", F.col("wb.v").alias("wb_gdp"), F.col("imf.v").alias("imf_gdp"),
        (F.try_divide(F.col("imf.v") - F.col("wb.v"), F.col("wb.v")) * F.lit(100.0)).alias("diff_pct"),
        F.coalesce(mislabelled, F.lit(False)).cast("int").alias("mislabelled"))


# Per table of the nightly build: its key and what makes a row implausible.
NIGHTLY_RULES = {
    "energy_overview": (("country_id", "year", "energy_product"), "energy_cost_burden_pct > 100"),
    "trade_analysis": (("country_id", "year", "energy_product"), "export_volume > production_volume + import_volume"),
    "benchmark_price_trends": (("energy_product", "period"), "avg_monthly_price <= 0"),
    "crisis_analysis": (("crisis_id", "ticker", "crisis_low_date"), "pre_crisis_date > start_date"),
    "stock_performance": (("ticker",), "current_price_usd <= 0"),
}


def verify_table(table: DataFrame, name: str, key: tuple[str, ...], implausible: str) -> DataFrame:
    """Rows of ``table`` that fail each check: unique and complete keys, known energy roles
    (if it has them) and plausible figures. One row per check, also for an empty table."""
    fails = {"not_null": reduce(Column.__or__, (F.col(k).isNull() for k in key)), "plausible": F.expr(implausible)}
    if "energy_role" in table.columns:
        fails["accepted_values"] = ~F.col("energy_role").isin("Producer", "Consumer")
    keys = table.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(f).alias(c) for c, f in fails.items()))
    total = keys.agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("rows") > 1, F.col("rows"))).alias("unique"),
                     *(F.sum(c).alias(c) for c in fails))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    checks = F.array(*(F.struct(F.lit(c).alias("check_name"), count("rows").alias("rows_checked"), count(c).alias("failed_rows"))
                       for c in ("unique", *fails)))
    return total.select(F.inline(checks)).select(
        F.lit(name).alias("table_name"), "*", (F.col("failed_rows") == 0).cast("int").alias("passed"))


def verify_nightly_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The checks of ``NIGHTLY_RULES`` over the tables of a nightly build."""
    return reduce(DataFrame.unionByName, (verify_table(tables[name], name, *rules) for name, rules in NIGHTLY_RULES.items()))


# ---- reference SQL (DuckDB) ------------------------------------------------

def _num_sql(col: str) -> str:
    return f"TRY_CAST({col} AS DECIMAL(38,10))"


VALIDATE_PRICE_QUOTES_SQL = f"""SELECT ticker, trade_date, open_price, high_price, low_price, close_price,
       volume, api_fetched_at, rule
FROM (
  SELECT q.*, unnest(list_filter([
    CASE WHEN q.ticker NOT IN (SELECT ticker FROM instruments WHERE ticker IS NOT NULL)
         THEN 'unknown_ticker' END,
    CASE WHEN NOT coalesce(regexp_full_match(q.trade_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           AND TRY_CAST(q.trade_date AS DATE) IS NOT NULL, FALSE)
         THEN 'bad_date' END,
    CASE WHEN (open_price IS NOT NULL AND {_num_sql('open_price')} IS NULL)
           OR (high_price IS NOT NULL AND {_num_sql('high_price')} IS NULL)
           OR (low_price IS NOT NULL AND {_num_sql('low_price')} IS NULL)
           OR (close_price IS NOT NULL AND {_num_sql('close_price')} IS NULL)
           OR (volume IS NOT NULL AND TRY_CAST(volume AS BIGINT) IS NULL)
         THEN 'bad_number' END,
    CASE WHEN close_price IS NULL THEN 'null_close' END,
    CASE WHEN coalesce({_num_sql('open_price')} <= 0, FALSE) OR coalesce({_num_sql('high_price')} <= 0, FALSE)
           OR coalesce({_num_sql('low_price')} <= 0, FALSE) OR coalesce({_num_sql('close_price')} <= 0, FALSE)
         THEN 'nonpositive_price' END,
    CASE WHEN {_num_sql('open_price')} IS NOT NULL AND {_num_sql('high_price')} IS NOT NULL
          AND {_num_sql('low_price')} IS NOT NULL AND {_num_sql('close_price')} IS NOT NULL
          AND ({_num_sql('low_price')} > {_num_sql('high_price')}
               OR {_num_sql('open_price')} < {_num_sql('low_price')}
               OR {_num_sql('open_price')} > {_num_sql('high_price')}
               OR {_num_sql('close_price')} < {_num_sql('low_price')}
               OR {_num_sql('close_price')} > {_num_sql('high_price')})
         THEN 'ohlc_bounds' END], lambda x: x IS NOT NULL)) AS rule
  FROM price_quotes q)"""


def _dup_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'duplicate_key' AS rule, "
            f"CAST({column} AS VARCHAR) AS bad_value FROM {table} "
            f"GROUP BY {column} HAVING count(*) > 1")


VALIDATE_DIMENSIONS_SQL = "\nUNION ALL\n".join([
    _dup_sql("countries", "country_id"), _dup_sql("countries", "eia_code"),
    _dup_sql("instruments", "ticker"), _dup_sql("energy_products", "energy_product_id"),
    _dup_sql("energy_products", "eia_product_id"), _dup_sql("crisis_events", "crisis_id"),
    _dup_sql("risk_free_rates", "year"),
    """SELECT 'instruments', 'country_id', 'orphan_reference', CAST(country_id AS VARCHAR)
FROM instruments WHERE country_id IS NOT NULL
  AND country_id NOT IN (SELECT country_id FROM countries WHERE country_id IS NOT NULL)""",
    """SELECT 'instruments', 'primary_energy_product_id', 'orphan_reference',
       CAST(primary_energy_product_id AS VARCHAR)
FROM instruments WHERE primary_energy_product_id IS NOT NULL
  AND primary_energy_product_id NOT IN (SELECT energy_product_id FROM energy_products
                                        WHERE energy_product_id IS NOT NULL)""",
    """SELECT 'instruments', 'currency', 'unsupported_currency', currency
FROM instruments WHERE NOT coalesce(currency IN ('USD', 'INR', 'EUR'), FALSE)""",
    """SELECT 'crisis_events', 'end_date', 'bad_interval', CAST(end_date AS VARCHAR)
FROM crisis_events WHERE coalesce(end_date < start_date, FALSE)
   OR (end_date IS NULL AND is_ongoing = 0) OR (end_date IS NOT NULL AND is_ongoing = 1)""",
    """SELECT 'energy_products', 'benchmark_ticker', 'missing_benchmark', benchmark_ticker
FROM energy_products WHERE benchmark_ticker IS NOT NULL
  AND benchmark_ticker NOT IN (SELECT ticker FROM instruments WHERE ticker IS NOT NULL)"""])

QUOTE_REVISIONS_SQL = """SELECT ticker, trade_date, count(*) AS loads,
       count(DISTINCT CAST(close_price AS DOUBLE)) AS distinct_closes,
       arg_min(CAST(close_price AS DOUBLE), api_fetched_at) FILTER (WHERE close_price IS NOT NULL) AS first_close,
       arg_max(CAST(close_price AS DOUBLE), api_fetched_at) FILTER (WHERE close_price IS NOT NULL) AS last_close,
       (arg_max(CAST(close_price AS DOUBLE), api_fetched_at) FILTER (WHERE close_price IS NOT NULL)
        - arg_min(CAST(close_price AS DOUBLE), api_fetched_at) FILTER (WHERE close_price IS NOT NULL))
       / NULLIF(arg_min(CAST(close_price AS DOUBLE), api_fetched_at) FILTER (WHERE close_price IS NOT NULL), 0)
       * 100 AS revision_pct
FROM price_quotes GROUP BY ticker, trade_date
HAVING count(DISTINCT CAST(close_price AS DOUBLE)) >= 2"""

LATE_ARRIVING_QUOTES_SQL = """SELECT ticker, count(*) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days,
       min(d) AS earliest_late_date
FROM (SELECT ticker, CAST(trade_date AS DATE) AS d,
             CAST(timezone('UTC', api_fetched_at) AS DATE) - CAST(trade_date AS DATE) AS lag
      FROM price_quotes)
WHERE lag > 3 GROUP BY ticker"""


def _load_sql(table: str) -> str:
    keys = ", ".join(LOAD_KEYS[table])
    return f"""SELECT '{table}' AS table_name, load_date, sum(n) AS rows, count(*) AS distinct_keys
FROM (SELECT CAST(timezone('UTC', api_fetched_at) AS DATE) AS load_date, {keys}, count(*) AS n
      FROM {table} GROUP BY ALL) GROUP BY load_date"""


LOAD_RUN_COUNTS_SQL = "SELECT table_name, load_date, CAST(rows AS BIGINT) AS rows, distinct_keys FROM (" + \
    "\nUNION ALL\n".join(_load_sql(t) for t in LOAD_KEYS) + ")"

GDP_SOURCE_CONFLICTS_SQL = """SELECT country_id, year, wb_gdp, imf_gdp,
       (imf_gdp - wb_gdp) / NULLIF(wb_gdp, 0) * 100 AS diff_pct,
       CAST(CASE WHEN top_imf = top AND (top_other IS NULL OR top_other < top) THEN 1 ELSE 0 END AS INTEGER)
           AS mislabelled
FROM (
  SELECT c.country_id, CAST(i.year AS INTEGER) AS year,
         arg_max(value, (api_fetched_at, value)) FILTER (WHERE data_source = 'World Bank') AS wb_gdp,
         arg_max(value, (api_fetched_at, value)) FILTER (WHERE data_source = 'IMF') AS imf_gdp,
         max(value) AS top, max(value) FILTER (WHERE data_source <> 'IMF') AS top_other,
         max(value) FILTER (WHERE data_source = 'IMF') AS top_imf
  FROM indicator_values i JOIN countries c ON i.country_code = c.eia_code
  WHERE indicator_code = 'NY.GDP.MKTP.CD'
  GROUP BY c.country_id, CAST(i.year AS INTEGER))
WHERE wb_gdp IS NOT NULL AND imf_gdp IS NOT NULL"""
