"""Incremental upserts of newly landed raw batches into the clean tables.

Instead of rebuilding a clean table from the whole raw history, a batch of raw
rows is merged into it: a key present in both takes the later-fetched row, new
keys are inserted and the percent changes of the touched series are recomputed.
Only the partitions a batch touches are rewritten (trade months for prices,
hash buckets of the pair for FX; see ``operators.upsert``), and the result
equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow.functions.columns import is_valid_flag, strict_date
from enerflow.operators.dedup import latest_per_key
from enerflow.operators.timeseries import asof_lookup, with_lag_change
from enerflow.operators.upsert import (
    PART,
    Partitioning,
    by_bucket,
    by_month,
    merge_batch,
    month_of,
    overwrite_partitions,
    read_partitioned,
    with_part_schema,
    write_partitioned,
)
from enerflow.plans import clean
from enerflow.plans.clean import CLEAN_FX_RATES_SQL, CLEAN_STOCK_PRICES_SQL

DEFAULT_CUTOFF = "2026-01-01 00:00:00"

CLEAN_PRICE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("ticker", T.StringType()), ("trade_date", T.DateType()),
    ("open_price", T.DecimalType(18, 6)), ("high_price", T.DecimalType(18, 6)),
    ("low_price", T.DecimalType(18, 6)), ("close_price", T.DecimalType(18, 6)),
    ("close_price_usd", T.DecimalType(18, 6)), ("volume", T.LongType()),
    ("daily_return_pct", T.DoubleType()), ("asset_type", T.StringType()),
    ("is_valid", T.IntegerType()))])
CLEAN_FX_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("currency_pair", T.StringType()), ("trade_date", T.DateType()),
    ("close_rate", T.DecimalType(18, 6)), ("daily_change_pct", T.DoubleType()),
    ("is_valid", T.IntegerType()))])
FX_BUCKETS = 8


def split_at(raw: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows fetched before ``cutoff`` and rows fetched at or after it."""
    at = F.lit(cutoff).cast("timestamp")
    return raw.filter(F.col("api_fetched_at") < at), raw.filter(F.col("api_fetched_at") >= at)


def _month() -> Partitioning:
    return by_month("trade_date")


def _index_month() -> Partitioning:
    return by_month("month")


INDEX_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("ticker", T.StringType()), ("month", T.StringType()), ("first_date", T.DateType()),
    ("last_date", T.DateType()), ("last_close", T.DecimalType(18, 6)))])


def month_index(rows: DataFrame) -> DataFrame:
    """One row per (ticker, month): first and last trade date and the last close.

    A small side table (about one row per 21 price rows) that lets a merge
    find, without scanning the history, the month before and after a touched
    month in which an instrument has rows."""
    return (rows.groupBy("ticker", month_of("trade_date").alias("month"))
            .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                 F.max_by("close_price", F.struct("trade_date")).alias("last_close")))


def write_price_table(rows: DataFrame, root: str) -> None:
    """(Re)create the month-partitioned clean price table and its month index
    (computed from the written table, so the rows are not computed twice)."""
    write_partitioned(rows, f"{root}/table", _month())
    written = read_partitioned(rows.sparkSession, f"{root}/table", CLEAN_PRICE_SCHEMA, _month())
    write_partitioned(month_index(written), f"{root}/index", _index_month())


def read_price_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean price table at ``root``."""
    return read_partitioned(spark, f"{root}/table", CLEAN_PRICE_SCHEMA, _month()).select(
        *clean.CLEAN_PRICE_COLUMNS)


def _same_day(rows: DataFrame, series: str) -> tuple[DataFrame, F.Column]:
    """The days of ``rows`` and the condition that joins them; two missing dates are the same."""
    days = rows.select(F.col(series).alias("_series"), F.col("trade_date").alias("_day"))
    return days, (F.col(series) == F.col("_series")) & F.col("trade_date").eqNullSafe(F.col("_day"))


def merge_price_rows(spark: SparkSession, root: str, batch_quotes: DataFrame,
                     instruments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Merge raw quotes into the month-partitioned clean price table at ``root``.

    Every row of the batch was fetched after every row already merged, so a
    batch row replaces the stored row of its key. Only these months are
    rewritten: those holding batch rows, and for each instrument in the batch
    its next month with rows (whose first return depends on the batch). The
    returns of batch instruments are recomputed over those months; the price
    before each rewritten stretch comes from the month index, not from a scan
    of the history. Other instruments' rows in rewritten months are kept as
    they are. Returns the merged table.
    """
    table, index = f"{root}/table", f"{root}/index"
    typed = clean.type_quotes(clean.latest_known_quotes(batch_quotes, instruments))
    fresh = clean.price_rows(typed, instruments, fx_rates).withColumn("month", month_of("trade_date")).persist()
    indexed = spark.read.schema(with_part_schema(INDEX_SCHEMA, _index_month())).parquet(index)
    idx = indexed.drop(PART)

    touched = fresh.select("ticker", "month").distinct()
    following = asof_lookup(touched, idx, ["ticker"], "month", "month", [], "next_",
                            direction="forward", strict=True)
    rewrite = (touched.select("month")
               .unionByName(following.filter(F.col("next_at").isNotNull())
                            .select(F.col("next_at").alias("month")))
               .distinct())
    # Trade months, bounded by the calendar: as literals they let the scan skip all others.
    months_to_rewrite = [row["month"] for row in rewrite.collect()]

    def rewritten_months() -> DataFrame:
        stored = spark.read.schema(with_part_schema(CLEAN_PRICE_SCHEMA, _month())).parquet(table)
        return stored.filter(F.col(PART).isin(months_to_rewrite))

    current = rewritten_months().withColumnRenamed(PART, "month")
    tickers = fresh.select("ticker").distinct()
    unchanged = current.join(tickers, "ticker", "left_anti")
    kept = (current.join(tickers, "ticker", "left_semi")
            .join(*_same_day(fresh, "ticker"), "left_anti"))
    rows = (kept.drop("daily_return_pct", "is_valid").unionByName(fresh)
            .withColumn("_context", F.lit(False)))
    # The row before each rewritten month of a batch instrument, when that row
    # lies in a month that is not rewritten: context for the first return. The
    # index and the batch know the instrument's months, without its price rows.
    months = (indexed.filter(F.col(PART).isin(months_to_rewrite)).join(tickers, "ticker", "left_semi")
              .select("ticker", "month").unionByName(touched).distinct())
    before = asof_lookup(months, idx.select("ticker", "month", "last_date", "last_close"),
                         ["ticker"], "month", "month", ["last_date", "last_close"], "prev_",
                         strict=True)
    context = (before.filter(F.col("prev_at").isNotNull() & ~F.col("prev_at").isin(months_to_rewrite))
               .select("ticker", F.col("prev_last_date").alias("trade_date"),
                       F.col("prev_last_close").alias("close_price"))
               .distinct())
    context_rows = context.select(
        *[F.col(c) if c in context.columns else F.lit(None).cast(rows.schema[c].dataType).alias(c)
          for c in rows.columns if c != "_context"], F.lit(True).alias("_context"))
    both = rows.unionByName(context_rows)
    changed = with_lag_change(both, ["ticker"], ["trade_date"], "close_price", "daily_return_pct")
    recomputed = (changed.filter(~F.col("_context"))
                  .withColumn("is_valid", is_valid_flag("ticker", "trade_date", "close_price")))
    new_rows = (recomputed.select(*clean.CLEAN_PRICE_COLUMNS)
                .unionByName(unchanged.select(*clean.CLEAN_PRICE_COLUMNS))
                .withColumn(PART, _month().expr))
    overwrite_partitions(new_rows, table)
    overwrite_partitions(month_index(rewritten_months().drop(PART)).withColumn(PART, _index_month().expr), index)
    fresh.unpersist()
    return read_price_table(spark, root)


def merge_price_batch(spark: SparkSession, price_quotes: DataFrame, instruments: DataFrame,
                      fx_quotes: DataFrame, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the clean price table from rows fetched before ``cutoff``, then
    merge the rows fetched at or after it into that table in place."""
    before, batch = split_at(price_quotes, cutoff)
    fx = clean.clean_fx_rates(fx_quotes)
    write_price_table(clean.clean_stock_prices(before, instruments, fx), root)
    return merge_price_rows(spark, root, batch, instruments, fx)


FX_COLUMNS = ["currency_pair", "trade_date", "close_rate", "daily_change_pct", "is_valid"]


def merge_fx_rows(spark: SparkSession, root: str, batch_quotes: DataFrame,
                  buckets: int = FX_BUCKETS) -> DataFrame:
    """Merge raw rates into the clean FX table at ``root`` (bucketed by pair)."""
    latest = latest_per_key(
        batch_quotes.select("currency_pair", "trade_date", "close_rate", "api_fetched_at"),
        ["currency_pair", "trade_date"], "api_fetched_at")
    fresh = latest.select("currency_pair", strict_date("trade_date").alias("trade_date"),
                          F.col("close_rate").cast("decimal(18,6)").alias("close_rate"))

    def rebuild(current: DataFrame, batch: DataFrame) -> DataFrame:
        keep = current.join(*_same_day(batch, "currency_pair"), "left_anti")
        rows = keep.select("currency_pair", "trade_date", "close_rate").unionByName(batch)
        changed = with_lag_change(rows, ["currency_pair"], ["trade_date"], "close_rate",
                                  "daily_change_pct")
        valid = (F.col("currency_pair").isNotNull() & F.col("trade_date").isNotNull()
                 & F.col("close_rate").isNotNull()).cast("int")
        return changed.withColumn("is_valid", valid).select(*FX_COLUMNS)

    part = by_bucket(["currency_pair"], buckets)
    merge_batch(spark, root, CLEAN_FX_SCHEMA, fresh, part, rebuild)
    return read_partitioned(spark, root, CLEAN_FX_SCHEMA, part).select(*FX_COLUMNS)


def merge_fx_batch(spark: SparkSession, fx_quotes: DataFrame, root: str,
                   cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the clean FX table from rows before ``cutoff`` and merge the rest in."""
    before, batch = split_at(fx_quotes, cutoff)
    write_partitioned(clean.clean_fx_rates(before), root, by_bucket(["currency_pair"], FX_BUCKETS))
    return merge_fx_rows(spark, root, batch)


# ---- reference SQL (DuckDB) ------------------------------------------------
# A merged table must equal the full rebuild over every raw row.

MERGE_PRICE_BATCH_SQL = CLEAN_STOCK_PRICES_SQL
MERGE_FX_BATCH_SQL = CLEAN_FX_RATES_SQL
