"""Keep one row per key from an append-only feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_number(*columns: str) -> list[Column]:
    """Text columns in the order of the numbers they hold."""
    return [F.col(c).try_cast("decimal(38,12)") for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str, ties: Sequence[Column] = ()) -> DataFrame:
    """The row with the greatest ``order_by`` per key; the greatest ``ties``, then other columns, break ties.

    Spark keeps only the first row of a key in each input task before the
    shuffle, so a key loaded thousands of times -- an intraday-polled benchmark
    -- does not land whole in one task.
    """
    others = [F.col(c) for c in df.columns if c not in keys and c != order_by]
    newest = Window.partitionBy(*keys).orderBy(*[c.desc() for c in [F.col(order_by), *ties, *others]])
    return df.withColumn("_place", F.row_number().over(newest)).filter("_place = 1").drop("_place")
