"""Streams that watch the feeds: falls below a peak, and times without any row.

Neither drops late rows, as a watermark would: both keep small tables from which a
late or revised row can still change what was reported.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow import schemas
from enerflow.operators.upsert import (
    PART,
    UNDATED,
    by_bucket,
    by_month,
    ensure_table,
    merge_batch,
    overwrite_partitions,
    read_partitioned,
    with_part_schema,
)
from enerflow.plans import clean
from enerflow.sources.sinks import committed_version, replace_table
from enerflow.streaming.jobs import _run, read_stream

FALL_PCT = Decimal(20)
SILENCE_HOURS = 96
SILENT_AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
MICROS_PER_HOUR = 3_600_000_000

PRICE = T.DecimalType(18, 6)
PEAKS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("peak_close", PRICE), T.StructField("peak_date", T.DateType()),
    T.StructField("alert", T.StructType([T.StructField("date", T.DateType()), T.StructField("close", PRICE)]))])
ALERTS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("peak_date", T.DateType()), T.StructField("peak_close", PRICE),
    T.StructField("alert_date", T.DateType()), T.StructField("alert_close", PRICE), T.StructField("change_pct", T.DoubleType())])


# ---- falls below a peak -----------------------------------------------------

def monthly_peaks(closes: DataFrame, earlier: DataFrame, fall_pct: Decimal = FALL_PCT) -> DataFrame:
    """Per ticker, month (``part``) and highest close so far: when the month reached it and first fell below it.

    ``closes`` (ticker, trade_date, close_price, part) holds whole months; ``earlier``
    (ticker, before) has the highest close of all months before them. ``peak_date`` is NULL
    where the peak comes from an earlier month, ``alert`` where the month has no such fall.
    """
    so_far = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.greatest(F.max("close_price").over(so_far), F.col("before"))
    fallen = (F.col("peak_close") > 0) & (F.col("close_price") * 100 <= F.col("peak_close") * F.lit(100 - fall_pct))
    return (closes.join(earlier, "ticker", "left").withColumn("peak_close", peak)
            .groupBy("ticker", PART, "peak_close")
            .agg(F.min(F.when(F.col("close_price") == F.col("peak_close"), F.col("trade_date"))).alias("peak_date"),
                 F.min(F.when(fallen, F.struct(F.col("trade_date").alias("date"), F.col("close_price").alias("close")))).alias("alert"))
            .select(*PEAKS_SCHEMA.fieldNames(), PART))


def alerts_of(peaks: DataFrame) -> DataFrame:
    """One alert per ticker and peak: the first fall in any month while the peak stood."""
    alerts = peaks.groupBy("ticker", "peak_close").agg(F.min("peak_date").alias("peak_date"), F.min("alert").alias("alert"))
    change = (F.col("alert.close") - F.col("peak_close")).cast("double") / F.col("peak_close").cast("double") * 100
    return alerts.filter("alert IS NOT NULL").select(
        "ticker", "peak_date", "peak_close", F.col("alert.date").alias("alert_date"), F.col("alert.close").alias("alert_close"),
        change.alias("change_pct"))


def stream_fall_alerts(spark: SparkSession, pattern: str, instruments: DataFrame, root: str, checkpoint: str,
                       fall_pct: Decimal = FALL_PCT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for closes that lie ``fall_pct`` percent or more below an instrument's highest close so far.

    The latest quote per known ticker and day is kept by trade month, and beside it the peaks
    of every month. A micro-batch rewrites the peaks from its earliest trade month on, starting
    from the highest close of the months before, and then commits a new version of the alert
    table. Both are functions of the quotes stored so far, so late and revised quotes add, move or
    withdraw alerts, and a batch replayed after a stop repeats none. Quotes without a date or a
    close take no part.
    """
    root = root.rstrip("/")
    quote_part, quotes_root, peaks_root, alerts_root = by_month("trade_date"), f"{root}/latest_raw", f"{root}/peaks", f"{root}/alerts"
    ensure_table(spark, quotes_root, schemas.PRICE_QUOTES, quote_part)
    ensure_table(spark, peaks_root, PEAKS_SCHEMA, quote_part)

    def commit() -> None:
        replace_table(alerts_of(read_partitioned(spark, peaks_root, PEAKS_SCHEMA, quote_part)), alerts_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        months = merge_batch(spark, quotes_root, schemas.PRICE_QUOTES, clean.latest_known_quotes(batch, instruments), quote_part,
                             lambda current, new: clean.latest_known_quotes(current.unionByName(new), instruments))
        since = min((month for month in months if month != UNDATED), default=None)
        if since is None:
            return
        quotes = spark.read.schema(with_part_schema(schemas.PRICE_QUOTES, quote_part)).parquet(quotes_root).filter(F.col(PART) >= since)
        closes = clean.type_quotes(quotes).select("ticker", "trade_date", "close_price").withColumn(PART, quote_part.expr)
        peaks = spark.read.schema(with_part_schema(PEAKS_SCHEMA, quote_part)).parquet(peaks_root)
        earlier = peaks.filter(F.col(PART) < since).groupBy("ticker").agg(F.max("peak_close").alias("before"))
        # The peaks of months after ``since`` are replaced by rows that depend on those before it only.
        overwrite_partitions(monthly_peaks(closes, earlier, fall_pct), peaks_root)
        commit()

    _run(read_stream(spark, pattern, "price_quotes", max_files_per_trigger).writeStream.foreachBatch(apply), checkpoint)
    if committed_version(spark, alerts_root) is None:
        commit()
    version = committed_version(spark, alerts_root)["version"]
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{alerts_root}/version={version}")


# ---- silent feeds -----------------------------------------------------------

ACTIVE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("series", T.StringType()),
    T.StructField("active_from", T.TimestampType()), T.StructField("active_to", T.TimestampType())])
SERIES = ["feed", "series"]


def _hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def active_times(fetched: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Rows (feed, series, api_fetched_at) as one active time per series and span of ``hours``.

    Rows of one span can't enclose a silence, so its first and last row stand for all. The
    rows of a busily polled series are reduced where they are read, not in one task.
    """
    span = F.floor(F.unix_micros("api_fetched_at") / F.lit(hours * MICROS_PER_HOUR))
    return (fetched.filter("api_fetched_at IS NOT NULL").groupBy(*SERIES, span.alias("span"))
            .agg(F.min("api_fetched_at").alias("active_from"), F.max("api_fetched_at").alias("active_to")).drop("span"))


def joined_times(active: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Active times of a series that overlap or lie at most ``hours`` apart, joined into one."""
    ordered = Window.partitionBy(*SERIES).orderBy("active_from", "active_to")
    before = F.max("active_to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(_hours_between(before, F.col("active_from")) > hours, F.lit(True))
    return (active.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(ordered))
            .groupBy(*SERIES, "_run").agg(F.min("active_from").alias("active_from"), F.max("active_to").alias("active_to"))
            .select(*ACTIVE_SCHEMA.fieldNames()))


def silences(active: DataFrame, hours: int = SILENCE_HOURS, as_of: dt.datetime = SILENT_AS_OF) -> DataFrame:
    """The times between a series' joined active times, and after the last one if it is silent at ``as_of``."""
    following = F.lead("active_from").over(Window.partitionBy(*SERIES).orderBy("active_from"))
    gaps = active.select(*SERIES, F.col("active_to").alias("silent_from"), following.alias("silent_to"))
    length = _hours_between(F.col("silent_from"), F.coalesce("silent_to", F.lit(as_of)))
    return gaps.withColumn("silent_hours", length).filter(F.col("silent_hours") > hours)


def stream_feed_silences(spark: SparkSession, price_pattern: str, fx_pattern: str, root: str, checkpoint: str,
                         hours: int = SILENCE_HOURS, as_of: dt.datetime = SILENT_AS_OF,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Times of more than ``hours`` in which a ticker or currency pair got no row, from both raw streams.

    What is kept are the active times of every series, which only grow and join. A row read late
    that was fetched during a silence thus shortens, splits or ends it, in whatever order rows
    arrive, and a batch replayed after a stop changes nothing.
    """
    part = by_bucket(SERIES, 8)
    ensure_table(spark, root, ACTIVE_SCHEMA, part)
    sources = (("prices", "ticker", price_pattern, "price_quotes"), ("fx", "currency_pair", fx_pattern, "fx_quotes"))
    prices, rates = (read_stream(spark, pattern, table, max_files_per_trigger).select(
        F.lit(feed).alias("feed"), F.col(key).alias("series"), "api_fetched_at") for feed, key, pattern, table in sources)

    def apply(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        merge_batch(spark, root, ACTIVE_SCHEMA, active_times(batch, hours), part,
                    lambda current, new: joined_times(current.unionByName(new), hours))

    _run(prices.unionByName(rates).writeStream.foreachBatch(apply), checkpoint)
    return silences(read_partitioned(spark, root, ACTIVE_SCHEMA, part), hours, as_of)
