"""Load landed API responses into the raw feed tables.

One call handles one feed of one landed batch: the responses are flattened on
the executors, the rows appended to the feed's raw table, the per-request
status appended to a status table, and the number of rows appended is
returned (counted while writing).
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow import schemas
from enerflow.sources import payloads as pl
from enerflow.sources.sinks import RunLog, append_table, newest_version
from enerflow.sources.tables import read_table, table_path

log = logging.getLogger(__name__)
LOAD_ID = "load_id"

FEED_TABLES = {"prices": "price_quotes", "fx": "fx_quotes", "indicators": "indicator_values",
               "gdp_estimates": "indicator_values"}


@dataclass
class LoadResult:
    """Where a feed batch was appended and how many rows it added."""

    table: str
    path: str
    rows_appended: int
    load_id: str


def feed_rows(payloads: DataFrame, countries: DataFrame, feed: str, year: int = 2025) -> DataFrame:
    """The raw-table rows one feed's payloads yield, in the raw table's column order."""
    if feed == "prices":
        rows = pl.flatten_prices(payloads)
    elif feed == "fx":
        rows = pl.flatten_fx(payloads)
    elif feed == "indicators":
        rows = pl.flatten_indicators(payloads)
    elif feed == "gdp_estimates":
        rows = pl.extract_gdp_estimates(payloads, countries, year)
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return rows.to(schemas.TABLES[FEED_TABLES[feed]])


def combine_indicator_sources(primary: DataFrame, estimates: DataFrame) -> DataFrame:
    """Indicator rows of the primary source with the estimate rows appended
    beside them. Nothing is replaced or de-duplicated: each row keeps its
    ``data_source`` tag and the clean tables decide between sources."""
    return primary.to(schemas.INDICATOR_VALUES).unionByName(estimates.to(schemas.INDICATOR_VALUES))


def feed_status(payloads: DataFrame, countries: DataFrame, feed: str, year: int = 2025) -> DataFrame:
    """Per-request status rows of one feed."""
    return pl.ingest_status(payloads, countries, year).filter(F.col("feed") == feed)


def load_feed(spark: SparkSession, payloads: DataFrame, countries: DataFrame, feed: str,
              raw_folder: str, status_path: str, year: int = 2025) -> LoadResult:
    """Append one feed's rows to ``<raw_folder>/<table>.parquet`` and its
    request status to ``status_path``. Each load is a partition of its own
    (``load_id``), so its rows can be told from those of earlier loads."""
    del spark
    table = FEED_TABLES[feed]
    path = f"{raw_folder.rstrip('/')}/{table}.parquet"
    load_id = f"load-{uuid.uuid4().hex}"
    rows = feed_rows(payloads, countries, feed, year).withColumn(LOAD_ID, F.lit(load_id))
    appended = append_table(rows, path, partition_by=(LOAD_ID,))
    log.info("%s: %d rows appended to %s", feed, appended, path)
    append_table(feed_status(payloads, countries, feed, year), status_path)
    return LoadResult(table, path, appended, load_id)


def loaded_rows(spark: SparkSession, load: LoadResult) -> DataFrame:
    """The rows that one load has appended."""
    schema = schemas.TABLES[load.table]
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType())]))
    return stored.parquet(load.path).filter(F.col(LOAD_ID) == load.load_id).select(*schema.fieldNames())


def landed_table(spark: SparkSession, folder: str, root: str, name: str) -> DataFrame:
    """Raw table ``name`` of ``folder`` with the rows that ``nightly_ingest`` has appended under ``root``."""
    loads = [newest_version(spark, root, feed) for feed, table in FEED_TABLES.items() if table == name]
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name), *loads)


def land_feeds(run: RunLog, payloads: DataFrame, countries: DataFrame, year: int = 2025) -> dict[str, int]:
    """Write the rows of every feed and the status of every request as steps of ``run``; rows by feed."""
    appended = {feed: run.write(feed, partial(feed_rows, payloads, countries, feed, year)) for feed in FEED_TABLES}
    run.write("status", partial(pl.ingest_status, payloads, countries, year))
    return appended


def nightly_ingest(spark: SparkSession, folder: str, root: str, year: int = 2025) -> DataFrame:
    """Append all landed responses to the raw tables and report what each feed has added.

    The tables of ``folder`` stay as they are; each feed's rows are written once beside them, under
    ``root``, and ``landed_table`` reads both. ``api_payloads`` keeps every response, so the rows of
    a new run take the place of those of the run before. A stopped run goes on with the first feed
    that it has not committed.
    """
    payloads, countries = read_table(spark, folder, "api_payloads"), read_table(spark, folder, "countries")
    run = RunLog(spark, root, len(FEED_TABLES) + 1)
    appended = land_feeds(run, payloads, countries, year)
    stored = {table: landed_table(spark, folder, root, table).count() for table in set(FEED_TABLES.values())}
    feeds = spark.createDataFrame([(feed, table, appended[feed], stored[table]) for feed, table in FEED_TABLES.items()],
                                  "feed string, table_name string, rows_appended bigint, table_rows bigint")
    requests = run.read("status").groupBy("feed").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != "OK").alias("failed_requests"))
    counted = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "failed_requests")]
    return feeds.join(requests, "feed", "left").select("feed", "table_name", *counted, "rows_appended", "table_rows")
