"""Streaming versions of the payload, quote, FX, bar and energy loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow import schemas
from enerflow.operators.dedup import latest_per_key
from enerflow.operators.upsert import (
    PART,
    Partitioning,
    by_bucket,
    by_month,
    ensure_table,
    merge_batch,
    overwrite_partitions,
    read_partitioned,
)
from enerflow.plans import clean, market
from enerflow.plans.merge import CLEAN_FX_SCHEMA, FX_COLUMNS
from enerflow.plans.clean import (
    CLEAN_ENERGY_OBSERVATIONS_SQL,
    CLEAN_FX_RATES_CTE,
    CLEAN_FX_RATES_SQL,
    CLEAN_STOCK_PRICES_CTE,
)
from enerflow.plans.sqltext import with_ctes
from enerflow.sources import payloads as pl
from enerflow.sources.payloads import INGEST_FX_PAYLOADS_SQL, INGEST_PRICE_PAYLOADS_SQL

STREAM_ROW_COLUMNS = ["feed", "symbol", "trade_date", "open", "high", "low", "close", "volume",
                      "api_fetched_at"]


def read_stream(spark: SparkSession, pattern: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of raw table ``table`` at ``pattern`` with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


LOAD_BATCH = "load_batch"


def _tagged(prices: DataFrame, fx: DataFrame) -> DataFrame:
    """Raw price and FX rows in one feed-tagged shape (FX rows have no volume)."""
    p = prices.select(
        F.lit("prices").alias("feed"), F.col("ticker").alias("symbol"), "trade_date",
        F.col("open_price").alias("open"), F.col("high_price").alias("high"),
        F.col("low_price").alias("low"), F.col("close_price").alias("close"), "volume",
        "api_fetched_at")
    f = fx.select(
        F.lit("fx").alias("feed"), F.col("currency_pair").alias("symbol"), "trade_date",
        F.col("open_rate").alias("open"), F.col("high_rate").alias("high"),
        F.col("low_rate").alias("low"), F.col("close_rate").alias("close"),
        F.lit(None).cast("string").alias("volume"), "api_fetched_at")
    return p.unionByName(f)


def payload_rows(payloads: DataFrame) -> DataFrame:
    """Price and FX payloads flattened into one feed-tagged shape."""
    return _tagged(pl.flatten_prices(payloads), pl.flatten_fx(payloads))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(LOAD_BATCH, T.LongType())])


def _append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows as partition ``load_batch=<id>``; a replayed
    batch overwrites its own partition, so its rows never repeat."""
    (rows.withColumn(LOAD_BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_BATCH).parquet(path))


def stream_payload_ingest(spark: SparkSession, pattern: str, raw_folder: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten price and FX payloads as they land and append the raw rows to
    ``<raw_folder>/price_quotes.parquet`` and ``<raw_folder>/fx_quotes.parquet``.

    The checkpoint records which payload files each micro-batch consumed, and
    each batch's rows land in their own ``load_batch`` partition, rewritten
    whole if the batch is replayed after a stop; so every payload contributes
    exactly once across stops and restarts. Returns all rows appended so far,
    tagged with their feed.
    """
    price_path = f"{raw_folder.rstrip('/')}/price_quotes.parquet"
    fx_path = f"{raw_folder.rstrip('/')}/fx_quotes.parquet"
    for path, schema in ((price_path, schemas.PRICE_QUOTES), (fx_path, schemas.FX_QUOTES)):
        spark.createDataFrame([], _with_batch(schema)).write.mode("append").partitionBy(LOAD_BATCH).parquet(path)
    stream = read_stream(spark, pattern, "api_payloads", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _append_batch(pl.flatten_prices(batch), price_path, batch_id)
        _append_batch(pl.flatten_fx(batch), fx_path, batch_id)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    prices = spark.read.schema(_with_batch(schemas.PRICE_QUOTES)).parquet(price_path).drop(LOAD_BATCH)
    fx = spark.read.schema(_with_batch(schemas.FX_QUOTES)).parquet(fx_path).drop(LOAD_BATCH)
    return _tagged(prices, fx).select(*STREAM_ROW_COLUMNS)


def stream_energy_observations(spark: SparkSession, pattern: str, countries: DataFrame,
                               energy_products: DataFrame, out: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean energy observations appended as raw rows land (stream-static joins)."""
    stream = read_stream(spark, pattern, "energy_series", max_files_per_trigger)
    cleaned = clean.clean_energy_observations(stream, countries, energy_products)
    spark.createDataFrame([], cleaned.schema).write.mode("ignore").parquet(out)
    _run(cleaned.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(cleaned.schema).parquet(out)


def _latest_rebuild(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def rebuild(current: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(current.unionByName(batch), keys, "api_fetched_at")
    return rebuild


def _upsert_latest(spark: SparkSession, root: str, schema, batch: DataFrame, keys: list[str],
                   part: Partitioning) -> None:
    """Reduce a micro-batch to its latest row per key and upsert it."""
    merge_batch(spark, root, schema, latest_per_key(batch, keys, "api_fetched_at"), part,
                _latest_rebuild(keys))


QUOTE_KEYS = ["ticker", "trade_date"]
FX_KEYS = ["currency_pair", "trade_date"]


def stream_latest_quotes(spark: SparkSession, pattern: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest raw quote per (ticker, trade_date) from the raw price stream.

    Each micro-batch is reduced to its latest row per key and upserted into a
    keyed table partitioned by trade month, so a batch rewrites only the
    months it touches. An earlier fetch never replaces a later one, however
    late it arrives, and nothing is dropped for lateness.
    """
    part = by_month("trade_date")
    ensure_table(spark, root, schemas.PRICE_QUOTES, part)
    stream = read_stream(spark, pattern, "price_quotes", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        _upsert_latest(spark, root, schemas.PRICE_QUOTES, batch, QUOTE_KEYS, part)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_partitioned(spark, root, schemas.PRICE_QUOTES, part)


def stream_fx_rates(spark: SparkSession, pattern: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the clean FX table current from the raw rate stream.

    Each micro-batch is upserted into a month-partitioned table of the latest
    raw rate per (pair, date); then the clean rates and daily changes of all pairs
    in the partitions the batch touched are rebuilt from it and overwrite those
    partitions of the clean table, so a late or revised rate changes its own
    day and the following day's change, and pairs that share a partition stay.
    """
    raw_part = by_month("trade_date")
    clean_part = by_bucket(["currency_pair"], 8)
    raw_root = f"{root.rstrip('/')}/latest_raw"
    clean_root = f"{root.rstrip('/')}/clean"
    ensure_table(spark, raw_root, schemas.FX_QUOTES, raw_part)
    ensure_table(spark, clean_root, CLEAN_FX_SCHEMA, clean_part)
    stream = read_stream(spark, pattern, "fx_quotes", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        _upsert_latest(spark, raw_root, schemas.FX_QUOTES, batch, FX_KEYS, raw_part)
        touched = [row[0] for row in batch.select(clean_part.expr).distinct().collect()]
        latest = read_partitioned(spark, raw_root, schemas.FX_QUOTES, raw_part)
        rebuilt = clean.clean_fx_rates(latest.filter(clean_part.expr.isin(touched)))
        overwrite_partitions(rebuilt.select(*FX_COLUMNS).withColumn(PART, clean_part.expr), clean_root)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_partitioned(spark, clean_root, CLEAN_FX_SCHEMA, clean_part).select(*FX_COLUMNS)


BARS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("period", T.DateType()),
    T.StructField("avg_close", T.DoubleType()), T.StructField("high_close", T.DecimalType(18, 6)),
    T.StructField("low_close", T.DecimalType(18, 6)), T.StructField("trading_days", T.LongType())])


def stream_monthly_price_bars(spark: SparkSession, pattern: str, instruments: DataFrame,
                              root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly native-currency bars of known instruments from the raw price stream.

    The latest raw quote per (ticker, day) of known instruments is kept in a
    month-partitioned keyed table; after each micro-batch the bars of the
    touched months are recomputed from it and overwrite those months of the
    bar table. Late and revised quotes are applied; nothing is discarded.
    """
    raw_part = by_month("trade_date")
    bar_part = by_month("period")
    raw_root = f"{root.rstrip('/')}/latest_raw"
    bars_root = f"{root.rstrip('/')}/bars"
    ensure_table(spark, raw_root, schemas.PRICE_QUOTES, raw_part)
    ensure_table(spark, bars_root, BARS_SCHEMA, bar_part)
    stream = read_stream(spark, pattern, "price_quotes", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        known = batch.join(instruments.select("ticker"), "ticker", "left_semi")
        _upsert_latest(spark, raw_root, schemas.PRICE_QUOTES, known, QUOTE_KEYS, raw_part)
        months = [row[0] for row in known.select(raw_part.expr).distinct().collect()]
        stored = spark.read.schema(T.StructType([*schemas.PRICE_QUOTES.fields,
                                                 T.StructField(PART, T.StringType())])).parquet(raw_root)
        touched = stored.filter(F.col(PART).isin(months)).drop(PART)
        bars = market.monthly_price_bars(clean.type_quotes(touched), with_usd=False)
        overwrite_partitions(bars.select(*BARS_SCHEMA.fieldNames()).withColumn(PART, bar_part.expr), bars_root)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_partitioned(spark, bars_root, BARS_SCHEMA, bar_part)


# ---- reference SQL (DuckDB) ------------------------------------------------
# After the whole raw table has streamed in, each result equals a batch query.
STREAM_PAYLOAD_INGEST_SQL = f"""SELECT 'prices' AS feed, ticker AS symbol, trade_date, open_price AS open,
       high_price AS high, low_price AS low, close_price AS close, volume, api_fetched_at
FROM ({INGEST_PRICE_PAYLOADS_SQL})
UNION ALL
SELECT 'fx', currency_pair, trade_date, open_rate, high_rate, low_rate, close_rate,
       CAST(NULL AS VARCHAR), api_fetched_at
FROM ({INGEST_FX_PAYLOADS_SQL})"""

STREAM_LATEST_QUOTES_SQL = """SELECT * FROM price_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
                           ORDER BY api_fetched_at DESC, close_price DESC NULLS LAST) = 1"""

STREAM_FX_RATES_SQL = CLEAN_FX_RATES_SQL

STREAM_MONTHLY_PRICE_BARS_SQL = with_ctes(CLEAN_FX_RATES_CTE, CLEAN_STOCK_PRICES_CTE, select="""SELECT ticker,
       CAST(date_trunc('month', trade_date) AS DATE) AS period,
       CAST(sum(close_price) AS DOUBLE) / NULLIF(count(close_price), 0) AS avg_close,
       max(close_price) AS high_close, min(close_price) AS low_close, count(close_price) AS trading_days
FROM clean_stock_prices GROUP BY ALL""")

STREAM_ENERGY_OBSERVATIONS_SQL = CLEAN_ENERGY_OBSERVATIONS_SQL
