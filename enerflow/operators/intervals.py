"""Interval (range) joins of dated rows to date windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(rows: DataFrame, windows: DataFrame, date: str, start: str, end: str,
                  bucket: str = "month", broadcast_windows: bool = False) -> DataFrame:
    """Inner join of ``rows`` to every window with ``start <= date <= end``.

    Each window is exploded into the calendar buckets (months by default) it
    touches and joined on the bucket, then the exact bounds are checked. The
    join is an equi-join, so it is hashed or broadcast rather than run as a
    nested loop, and each row meets only the windows overlapping its bucket.
    The exploded windows are windows times buckets per window; pass
    ``broadcast_windows=True`` only when the window list has a known small
    bound (otherwise Spark's size-checked join selection decides). A window
    that ends before it starts holds no rows.
    """
    unit = {"month": "1 month", "year": "1 year"}[bucket]
    spans = windows.withColumn(
        "_bucket",
        F.explode(F.when(F.col(start) <= F.col(end),
                         F.sequence(F.trunc(F.col(start), bucket), F.trunc(F.col(end), bucket),
                                    F.expr(f"interval {unit}")))))
    if broadcast_windows:
        spans = F.broadcast(spans)
    keyed = rows.withColumn("_bucket", F.trunc(F.col(date), bucket))
    joined = keyed.join(spans, "_bucket", "inner")
    return joined.filter(F.col(date).between(F.col(start), F.col(end))).drop("_bucket")
