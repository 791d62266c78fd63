"""Crisis results as they were known on any past day.

A price has two times: the day it holds for and the days on which it was known. Loads revise
earlier ones, so every close is a row of versions, each known from the day of its load until the
next load of that close; exchange rates likewise. A US-dollar close is known while a version of the
price and one of the rate both are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerflow.functions import pct_change, strict_date, strict_decimal
from enerflow.operators.dedup import latest_per_key
from enerflow.operators.intervals import interval_join
from enerflow.plans.clean import EUR_INR, USD_INR, usd_close
from enerflow.plans.crisis import DEFAULT_AS_OF, PAD_DAYS, crisis_windows

# Prices travel as whole numbers of millionths.
MILLION = 1_000_000
FIGURES = ["pre_crisis_date", "post_crisis_date", "pre_crisis_price", "post_crisis_price", "crisis_low", "crisis_high"]


def known_versions(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``value`` and the days ``known_from`` up to but without ``known_to`` (NULL: still known).

    Of the loads of one day the last counts, as in a report made at its end. A load that repeats the
    value begins no version.
    """
    loads = rows.select(*keys, value, "api_fetched_at", F.to_date("api_fetched_at").alias("known_from"))
    last = latest_per_key(loads, [*keys, "known_from"], "api_fetched_at")
    series = Window.partitionBy(*keys).orderBy("known_from")
    before = F.lag(F.struct(value)).over(series)
    changes = last.withColumn("_same", before.isNotNull() & before.getField(value).eqNullSafe(F.col(value))).filter("not _same")
    return changes.select(*keys, value, "known_from", F.lead("known_from").over(series).alias("known_to"))


def _rate_versions(fx_quotes: DataFrame) -> DataFrame:
    """Both rates that dollar prices need, by day, for the times during which neither changed."""
    pairs = {"usd_inr": USD_INR, "eur_inr": EUR_INR}
    rates = fx_quotes.filter(F.col("currency_pair").isin(*pairs.values())).select(
        "currency_pair", strict_date("trade_date").alias("trade_date"), strict_decimal("close_rate").alias("close_rate"), "api_fetched_at")
    series = Window.partitionBy("trade_date").orderBy("known_from")
    changes = known_versions(rates, ["currency_pair", "trade_date"], "close_rate").groupBy("trade_date", "known_from").agg(
        *(F.max(F.when(F.col("currency_pair") == pair, F.struct("close_rate"))).alias(name) for name, pair in pairs.items()))
    return changes.select(
        "trade_date", *(F.last(name, ignorenulls=True).over(series).getField("close_rate").alias(name) for name in pairs),
        F.col("known_from").alias("rate_from"), F.lead("known_from").over(series).alias("rate_to"))


def quotes_within(price_quotes: DataFrame, windows: DataFrame) -> DataFrame:
    """The quotes of days inside any window.

    A price that is not a number stays whatever its day, so that it fails the job and does not go unseen.
    """
    start, end = F.col("analysis_window_start"), F.col("analysis_window_end")
    days = windows.select(F.explode(F.when(start <= end, F.sequence(start, end))).alias("_day")).distinct()
    malformed = F.col("close_price").isNotNull() & F.col("close_price").try_cast("decimal(18,6)").isNull()
    return (price_quotes.join(F.broadcast(days), strict_date("trade_date") == F.col("_day"), "left")
            .filter(F.col("_day").isNotNull() | malformed).drop("_day"))


def usd_versions(price_quotes: DataFrame, instruments: DataFrame, fx_quotes: DataFrame, windows: DataFrame) -> DataFrame:
    """Every US-dollar close of known instruments inside any window and the days on which it was known."""
    known = price_quotes.join(instruments.select("ticker"), "ticker", "left_semi")
    quotes = quotes_within(known, windows).select(
        "ticker", strict_date("trade_date").alias("trade_date"), strict_decimal("close_price").alias("close_price"), "api_fetched_at")
    prices = known_versions(quotes, ["ticker", "trade_date"], "close_price").join(instruments.select("ticker", "currency"), "ticker")
    needs_rate = F.coalesce(F.col("currency").isin("INR", "EUR"), F.lit(False))
    rates = _rate_versions(fx_quotes).withColumnRenamed("trade_date", "_day")
    start, end = F.greatest("known_from", "rate_from"), F.least("known_to", "rate_to")
    # Prices that need no rate match none and keep their own days: greatest and least pass over NULL.
    found = (prices.join(rates, needs_rate & (F.col("trade_date") == F.col("_day")), "left")
             .filter(~needs_rate | (F.col("_day").isNotNull() & (end.isNull() | (start < end))))
             .withColumns({"known_from": start, "known_to": end}))
    price = usd_close("close_price", "currency", "usd_inr", "eur_inr").alias("close_price_usd")
    return found.select("ticker", "trade_date", price, "known_from", "known_to").filter("close_price_usd is not null")


def _reports(closes: pd.DataFrame) -> Iterator[tuple[int, int | None, tuple[int, ...]]]:
    """Start, end and figures of each version of one report, from closes with the days they were known.

    Closes enter and leave in the order of days. Heaps hold the first and last date and the lowest and
    highest price; what has left is dropped once it comes to the top.
    """
    days = [*zip(closes["from"], [1] * len(closes), closes["date"], closes["price"])]
    days += [(int(end), 0, date, price) for end, date, price in zip(closes["to"], closes["date"], closes["price"]) if end >= 0]
    known: dict[int, int] = {}
    heaps: list[list[tuple[int, int, int]]] = [[], [], [], []]
    days.sort()
    begun, shown = None, None
    for at, (day, enters, date, price) in enumerate(days):
        if enters:
            known[date] = price
            for heap, order in zip(heaps, (date, -date, price, -price)):
                heappush(heap, (order, date, price))
        else:
            del known[date]
        if at + 1 < len(days) and days[at + 1][0] == day:
            continue
        for heap in heaps:
            while heap and known.get(heap[0][1]) != heap[0][2]:
                heappop(heap)
        first, last, low, high = (heap[0] if heap else (0, 0, 0) for heap in heaps)
        now = (first[1], last[1], first[2], last[2], low[2], high[2]) if known else None
        if now != shown:
            if shown:
                yield begun, day, shown
            begun, shown = day, now
    if shown:
        yield begun, None, shown


def crisis_report_history(events: DataFrame, instruments: DataFrame, price_quotes: DataFrame, fx_quotes: DataFrame,
                          as_of: str | dt.date = DEFAULT_AS_OF, pad_days: int = PAD_DAYS) -> DataFrame:
    """Every version of each crisis result and the days on which it stood.

    The versions with ``known_from <= D`` and ``known_to`` after ``D`` or NULL are the report that
    ``crisis.crisis_event_summary`` gives for the rows loaded until the end of day ``D``. All past reports
    come from one scan. A task holds the closes of one instrument in one crisis, with their revisions.
    """
    windows = crisis_windows(events, as_of, pad_days).select("crisis_id", "analysis_window_start", "analysis_window_end")
    closes = interval_join(usd_versions(price_quotes, instruments, fx_quotes, windows), windows, "trade_date",
                           "analysis_window_start", "analysis_window_end", broadcast_windows=True)
    closes = closes.select(
        "crisis_id", "ticker", F.unix_date("trade_date").alias("date"), (F.col("close_price_usd") * MILLION).cast("bigint").alias("price"),
        F.unix_date("known_from").alias("from"), F.coalesce(F.unix_date("known_to"), F.lit(-1)).alias("to"))

    def versions(group: pd.DataFrame) -> pd.DataFrame:
        pair = (group["crisis_id"].iloc[0], group["ticker"].iloc[0])
        found = [(*pair, start, end, *figures) for start, end, figures in _reports(group)]
        return pd.DataFrame(found, columns=["crisis_id", "ticker", "known_from", "known_to", *FIGURES]).astype({"known_to": "Int64"})

    schema = "crisis_id bigint, ticker string, known_from int, known_to int, " + ", ".join(
        f"{name} {'int' if name.endswith('date') else 'bigint'}" for name in FIGURES)
    found = closes.groupBy("crisis_id", "ticker").applyInPandas(versions, schema)
    typed = [(F.date_from_unix_date(name) if name.endswith("date") else (F.col(name).cast("decimal(20,0)") / MILLION).cast("decimal(18,6)")).alias(name)
             for name in FIGURES]
    found = found.select("crisis_id", "ticker", F.date_from_unix_date("known_from").alias("known_from"),
                         F.date_from_unix_date("known_to").alias("known_to"), *typed)
    before = F.col("pre_crisis_price")
    return found.withColumns({"crisis_return_pct": pct_change(F.col("post_crisis_price"), before),
                              "max_drawdown_pct": pct_change(F.col("crisis_low"), before)})
