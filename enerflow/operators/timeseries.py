"""Time-series operators over keyed daily or periodic series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import pct_change


def series_window(keys: Sequence[str], order: Sequence[str | Column]):
    """Window over one series (``keys``) in ``order``.

    Every series these jobs window over is a de-duplicated calendar series
    (one row per instrument and day, or per country, product and year), so a
    window partition is bounded by the calendar, not by the feed volume.
    """
    return Window.partitionBy(*keys).orderBy(*order)


def with_lag_change(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    value: str, out: str, offset: int = 1) -> DataFrame:
    """Add ``out``: percent change of ``value`` against the row ``offset`` rows
    earlier in the same series (gaps are bridged; NULL on a missing or zero base)."""
    w = series_window(keys, order)
    return df.withColumn(out, pct_change(F.col(value), F.lag(value, offset).over(w)))


def asof_lookup(probes: DataFrame, series: DataFrame, keys: Sequence[str],
                probe_at: str, series_at: str, values: Sequence[str], prefix: str = "asof_",
                direction: str = "backward", strict: bool = False) -> DataFrame:
    """As-of lookup without tolerance: for each probe row, the nearest series
    row of the same key at or before ``probe_at`` (``direction='backward'``) or
    at or after it (``'forward'``); ``strict`` excludes equal positions.

    Both inputs are unioned and sorted once per key; a running
    ``last(..., ignorenulls)`` (or ``first`` over the following rows) carries
    the nearest series row onto the probes. This is linear in the rows of a
    key and never pairs probes with series rows, unlike a range join; the
    probes keep all their columns. Adds ``{prefix}at`` and ``{prefix}{value}``.
    """
    probe_cols = probes.columns
    payload = F.struct(F.col(series_at).alias("at"), *[F.col(v).alias(v) for v in values])
    # Ties on position: the series row sorts before the probe when equal
    # positions count (backward, not strict; or forward, strict), after it otherwise.
    series_first = (direction == "backward") != strict
    s_kind, p_kind = (0, 1) if series_first else (1, 0)
    s = series.select(*[F.col(k) for k in keys], F.col(series_at).alias("_at"),
                      F.lit(s_kind).alias("_kind"), payload.alias("_row"))
    p = probes.select(*[F.col(k) for k in keys], F.col(probe_at).alias("_at"),
                      F.lit(p_kind).alias("_kind"),
                      F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"))
    s = s.withColumn("_probe", F.lit(None).cast(p.schema["_probe"].dataType))
    p = p.withColumn("_row", F.lit(None).cast(s.schema["_row"].dataType))
    both = s.unionByName(p)
    ordered = Window.partitionBy(*keys).orderBy("_at", "_kind")
    if direction == "backward":
        frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        carried = both.withColumn("_hit", F.last("_row", ignorenulls=True).over(frame))
    else:
        frame = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        carried = both.withColumn("_hit", F.first("_row", ignorenulls=True).over(frame))
    out = carried.filter(F.col("_probe").isNotNull())
    return out.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
                      F.col("_hit.at").alias(f"{prefix}at"),
                      *[F.col(f"_hit.{v}").alias(f"{prefix}{v}") for v in values])


def asof_backward(probes: DataFrame, series: DataFrame, keys: Sequence[str],
                  probe_date: str, series_date: str, values: Sequence[str],
                  prefix: str = "asof_") -> DataFrame:
    """Backward as-of lookup: the last series row of the same key dated on or
    before ``probe_date``. Adds ``{prefix}date`` and ``{prefix}{value}``."""
    found = asof_lookup(probes, series, keys, probe_date, series_date, values, prefix)
    return found.withColumnRenamed(f"{prefix}at", f"{prefix}date")


def frame_stats_at(rows: DataFrame, anchors: DataFrame, keys: Sequence[str], index: str,
                   anchor_index: str, n: int, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate the ``n``-row frame ending at each anchor row: rows of the same
    key whose ``index`` lies in ``[anchor_index - n + 1, anchor_index]``.

    ``index`` numbers a series' rows 1, 2, ... in order. Rows are grouped in
    blocks of ``n`` consecutive indexes; an anchor's frame spans at most two
    blocks, so each anchor is joined on (key, block) to at most ``2n`` rows,
    filtered to its frame and aggregated. This touches each row once per
    anchor frame containing it, which is far cheaper than a sliding window
    frame evaluated at every row when only some rows are anchors, and the
    aggregate runs partially before its shuffle. Returns keys,
    ``anchor_index`` and the aggregate columns.
    """
    blk = "_block"
    r = rows.withColumn(blk, F.floor((F.col(index) - 1) / n))
    first_block = F.floor(F.greatest(F.col(anchor_index) - n, F.lit(0)) / n)
    last_block = F.floor((F.col(anchor_index) - 1) / n)
    a = anchors.select(*keys, anchor_index).withColumn(
        blk, F.explode(F.sequence(first_block, last_block)))
    joined = a.join(r, [*keys, blk], "inner").filter(
        (F.col(index) > F.col(anchor_index) - n) & (F.col(index) <= F.col(anchor_index)))
    return joined.groupBy(*keys, anchor_index).agg(*aggs)
