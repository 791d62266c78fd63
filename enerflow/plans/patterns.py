"""Patterns in single price series: lasting shocks, courses like the latest one, and suspect closes.

A series is one instrument's clean daily rows, so its length is bounded by the calendar and each fits a task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import pct_change
from enerflow.plans.crisis import DEFAULT_AS_OF
from enerflow.plans.history import MILLION

PENALTY = 1.0
PATH_LENGTH = 60
SEGMENTS = 6
NEIGHBOURS, FACTOR = 5, 5


def best_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the periods begin whose squared deviations from their means, plus a penalty each, add up to least.

    The best cut of the first ``n`` values follows from those of fewer. A start that is worse than another
    one by more than a penalty can never win again and is dropped, so few starts are left to compare.
    """
    values = values - values.mean()
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    # Total and number of periods of the best cut up to each place, and where its last period begins.
    total, periods, begins = np.zeros(len(sums)), np.zeros(len(sums), int), np.zeros(len(sums), int)
    total[0] = -penalty
    starts = np.array([0])
    for end in range(1, len(sums)):
        apart = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = total[starts] + np.maximum(apart, 0) + penalty
        least = np.flatnonzero(costs <= costs.min() + 1e-12)
        chosen = least[periods[starts[least]].argmin()]
        total[end], periods[end], begins[end] = costs[chosen], periods[starts[chosen]] + 1, starts[chosen]
        starts = np.append(starts[costs - penalty <= total[end] + 1e-9], end)
    cuts, end = [], len(values)
    while end:
        end = int(begins[end])
        cuts.append(end)
    return cuts[::-1]


def price_shock_periods(prices: DataFrame, events: DataFrame, penalty: float = PENALTY, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Periods of a steady price level per instrument, with the change between them.

    A change is worth a period of its own if it lowers the squared deviations of log prices by more than
    ``penalty``. ``known_crises`` counts the listed crises that share a day with the period.
    """
    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("trade_date")
        values = np.log(series["close"].to_numpy())
        bounds = [*best_cuts(values, penalty), len(values)]
        rows = [(series["ticker"].iloc[0], n, series["trade_date"].iloc[a], series["trade_date"].iloc[b - 1], b - a, float(np.exp(values[a:b].mean())))
                for n, (a, b) in enumerate(zip(bounds, bounds[1:]), 1)]
        return pd.DataFrame(rows, columns=["ticker", "period_number", "start_date", "end_date", "priced_days", "level"])

    closes = prices.filter("close_price > 0").select("ticker", "trade_date", F.col("close_price").cast("double").alias("close"))
    found = closes.groupBy("ticker").applyInPandas(
        periods, "ticker string, period_number int, start_date date, end_date date, priced_days bigint, level double")
    last = F.coalesce(F.col("end_date"), F.lit(str(as_of)).cast("date"))
    # The crisis list is short and fixed, so each period counts its crises itself.
    crises = events.select(F.collect_list(F.struct(F.col("start_date").alias("first"), last.alias("last")))).scalar()
    found = found.withColumn("crises", crises)
    shared = F.filter("crises", lambda c: (c["first"] <= c["last"]) & (c["first"] <= F.col("end_date")) & (c["last"] >= F.col("start_date")))
    before = F.lag("level").over(Window.partitionBy("ticker").orderBy("period_number"))
    return found.select("ticker", "period_number", "start_date", "end_date", "priced_days", "level",
                        pct_change(F.col("level"), before).alias("change_pct"), F.size(shared).cast("bigint").alias("known_crises"))


def shapes(paths: np.ndarray) -> np.ndarray:
    """Each row less its mean, divided by its standard deviation; zeros if all its values are equal."""
    spread = np.where(np.ptp(paths, axis=1) > 0, paths.std(axis=1), np.inf)
    return (paths - paths.mean(axis=1, keepdims=True)) / spread[:, None]


def closest_paths(closes: np.ndarray, years: np.ndarray, length: int) -> list[tuple[int, float, int]]:
    """Last row and distance of each year's path most like the latest, and how many were compared in full.

    The means of a few segments of a shape bound its distance from below, so paths are compared in the
    order of their bounds until these exceed the least distance found.
    """
    paths = np.lib.stride_tricks.sliding_window_view(closes, length)
    known = shapes(paths)
    latest, known = known[-1], known[:max(len(closes) - 2 * length + 1, 0)]
    ends = np.arange(len(known)) + length - 1
    edges = np.linspace(0, length, min(SEGMENTS, length) + 1).astype(int)
    sizes = np.diff(edges)
    means = lambda rows: np.add.reduceat(rows, edges[:-1], axis=-1) / sizes
    bounds = np.sqrt((sizes * (means(known) - means(latest)) ** 2).sum(axis=1)) if len(known) else np.empty(0)
    found = []
    for year in np.unique(years[ends]):
        own = np.flatnonzero(years[ends] == year)
        own = own[np.argsort(bounds[own], kind="stable")]
        best, compared = (np.inf, -1), 0
        for at in own:
            if bounds[at] > best[0] + 1e-9:
                break
            best = min(best, (float(np.sqrt(((known[at] - latest) ** 2).sum())), int(ends[at])))
            compared += 1
        found.append((best[1], best[0], compared))
    return found


def similar_price_paths(prices: DataFrame, length: int = PATH_LENGTH) -> DataFrame:
    """For each instrument and year, the course of ``length`` rows most like the latest one, and what came next.

    Courses are compared by their shape, whatever the price level and the size of the moves. Instruments with
    fewer than ``2 * length`` positive closes have no past course.
    """
    def search(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("trade_date")
        closes, dates = series["close"].to_numpy(), series["trade_date"].to_numpy()
        years = np.array([d.year for d in dates])
        found = closest_paths(closes, years, length) if len(closes) >= 2 * length else []
        rows = [(series["ticker"].iloc[0], int(years[end]), dates[end - length + 1], dates[end], distance,
                 (closes[end + length] - closes[end]) / closes[end] * 100) for end, distance, _ in found]
        return pd.DataFrame(rows, columns=["ticker", "year", "path_start", "path_end", "distance", "next_return_pct"])

    closes = prices.filter("close_price > 0").select("ticker", "trade_date", F.col("close_price").cast("double").alias("close"))
    return closes.groupBy("ticker").applyInPandas(
        search, "ticker string, year int, path_start date, path_end date, distance double, next_return_pct double")


def _twice_medians(frames: np.ndarray) -> np.ndarray:
    """Twice the median of each row, which is a whole number."""
    ordered, n = np.sort(frames, axis=1), frames.shape[1]
    return ordered[:, (n - 1) // 2] + ordered[:, n // 2]


def surroundings(values: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``values``, twice the median of the values up to ``neighbours`` places away, and four times
    the median of their distances from it."""
    middle, apart = np.empty_like(values), np.empty_like(values)
    width, n = 2 * neighbours + 1, len(values)
    inner = slice(neighbours, n - neighbours) if n >= width else slice(0, 0)
    frames = [(inner, np.lib.stride_tricks.sliding_window_view(values, width))] if n >= width else []
    frames += [(slice(at, at + 1), values[None, max(at - neighbours, 0):at + neighbours + 1])
               for at in range(n) if not inner.start <= at < inner.stop]
    for place, near in frames:
        middle[place] = _twice_medians(near)
        apart[place] = _twice_medians(np.abs(2 * near - middle[place, None]))
    return middle, apart


def suspect_quotes(prices: DataFrame, neighbours: int = NEIGHBOURS, factor: int = FACTOR) -> DataFrame:
    """Closes further from the median of the days around them than ``factor`` times the usual distance.

    Prices are compared as whole numbers of millionths, so the comparison is exact.
    """
    def search(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("trade_date")
        own = series["own"].to_numpy()
        middle, apart = surroundings(own, neighbours)
        off = np.abs(4 * own - 2 * middle)
        # The same as off > factor * apart, without the product.
        return series.assign(middle=middle, apart=apart)[(off > 0) & ((off - 1) // factor >= apart)]

    closes = prices.filter("close_price is not null").select("ticker", "trade_date", (F.col("close_price") * MILLION).cast("bigint").alias("own"))
    found = closes.groupBy("ticker").applyInPandas(search, "ticker string, trade_date date, own bigint, middle bigint, apart bigint")
    return found.select(
        "ticker", "trade_date", (F.col("own").cast("decimal(20,0)") / MILLION).cast("decimal(18,6)").alias("close_price"),
        (F.col("middle") / (2 * MILLION)).alias("expected_close"), (F.col("apart") / (4 * MILLION)).alias("spread"),
        (F.try_divide((2 * F.col("own") - F.col("middle")).cast("double"), F.col("middle").cast("double")) * 100).alias("deviation_pct"))
