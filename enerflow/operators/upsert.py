"""Upsert into a partitioned Parquet table, rewriting only touched partitions.

A keyed table is stored partitioned by a column ``part`` computed from each
row: a hash bucket of the series key (``by_bucket``) when a change can affect
a whole series, or the trade month (``by_month``) when rows only depend on
others of the same month. Merging a batch reads only the partitions the batch
touches (partition pruning), rebuilds them with a caller-supplied function
and overwrites just those partitions (dynamic partition overwrite). Spark
replaces their files only once all new ones are written, so the table can be
read by the job that overwrites it, and a failed job leaves it as it was.
Re-running or resuming a merge yields the same table, because the rebuild is
a pure function of (current rows, batch rows) that is idempotent for a
repeated batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
# Stands for the month of rows without a date, so that filters and joins on months find them.
UNDATED = "0000-00"


@dataclass(frozen=True)
class Partitioning:
    """How a row maps to its partition: an expression and its type."""

    expr: Column
    dtype: T.DataType


def by_bucket(keys: Sequence[str], buckets: int) -> Partitioning:
    """Stable hash bucket of the series key."""
    expr = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    return Partitioning(expr, T.IntegerType())


def month_of(date_col: str) -> Column:
    """The ``yyyy-MM`` month of a date (or ``yyyy-MM-dd`` text) column; ``UNDATED`` if it is NULL."""
    return F.coalesce(F.substring(F.col(date_col).cast("string"), 1, 7), F.lit(UNDATED))


def by_month(date_col: str) -> Partitioning:
    """The month of a date column. Rows without a date share a partition that sorts first."""
    return Partitioning(month_of(date_col), T.StringType())


def with_part_schema(schema: T.StructType, part: Partitioning) -> T.StructType:
    """``schema`` plus the partition column."""
    return _with_part(schema, part)


def _with_part(schema: T.StructType, part: Partitioning) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(PART, part.dtype)])


def write_partitioned(df: DataFrame, root: str, part: Partitioning) -> None:
    """(Re)create the table at ``root`` from ``df``."""
    tagged = df.withColumn(PART, part.expr)
    tagged.hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(root)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType,
                     part: Partitioning) -> DataFrame:
    """The table at ``root`` (rows of ``schema``) without its partition column.
    The schema is declared, so an empty table reads as empty."""
    return spark.read.schema(_with_part(schema, part)).parquet(root).drop(PART)


def overwrite_partitions(df: DataFrame, root: str) -> None:
    """Replace exactly the partitions present in ``df`` (which carries ``part`` and may read the table itself).
    Rows are dealt by partition, and adaptive execution splits large ones over several tasks."""
    (df.hint("rebalance", F.col(PART)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(root))


def ensure_table(spark: SparkSession, root: str, schema: T.StructType, part: Partitioning) -> None:
    """Create the table at ``root`` empty unless it exists (an append of no
    rows, so existing partitions -- e.g. after a restart -- stay)."""
    empty = spark.createDataFrame([], _with_part(schema, part))
    empty.write.mode("append").partitionBy(PART).parquet(root)


def merge_batch(spark: SparkSession, root: str, schema: T.StructType, batch: DataFrame,
                part: Partitioning,
                rebuild: Callable[[DataFrame, DataFrame], DataFrame]) -> list:
    """Merge ``batch`` into the table at ``root`` holding rows of ``schema``; returns the touched partitions.

    ``rebuild(current, batch)`` receives the current rows of the touched
    partitions and the batch rows (both without the partition column) and
    returns the new rows for those partitions.
    """
    # The batch is read twice (its partitions, then the rebuild); it is kept
    # in executor storage rather than recomputed, and a lost block is simply
    # recomputed from the replayable batch source.
    tagged = batch.withColumn(PART, part.expr).persist()
    # Months or key buckets: a list the calendar or the bucket count bounds. As literals they
    # let the scan skip all other partitions.
    touched = [row[0] for row in tagged.select(PART).distinct().collect()]
    stored = spark.read.schema(_with_part(schema, part)).parquet(root)
    current = stored.filter(F.col(PART).isin(touched))
    rebuilt = rebuild(current.drop(PART), tagged.drop(PART))
    overwrite_partitions(rebuilt.withColumn(PART, part.expr), root)
    tagged.unpersist()
    return touched
