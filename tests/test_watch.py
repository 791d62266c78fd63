"""Fall alerts and feed silences equal a plain walk over all rows, in whatever batches these arrive; ranges equal exact figures."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from enerflow import schemas
from enerflow.plans import clean, ranges
from enerflow.sources.tables import Tables
from enerflow.streaming import watch
from tests.helpers import data_dir


def _walk(closes):
    """(peak date, peak, alert date, close) of one ticker's (date, close) pairs."""
    found, peak, since, told = [], None, None, False
    for day, close in sorted(closes):
        if peak is None or close > peak:
            peak, since, told = close, day, False
        elif not told and peak > 0 and close * 100 <= peak * 80:
            found.append((since, peak, day, close))
            told = True
    return found


def _expected_alerts(clean_prices):
    closes = defaultdict(list)
    for r in clean_prices.filter("close_price IS NOT NULL AND trade_date IS NOT NULL").collect():
        closes[r.ticker].append((r.trade_date, r.close_price))
    return sorted((ticker, *alert) for ticker, pairs in closes.items() for alert in _walk(pairs))


def _alerts(df):
    return sorted((r.ticker, r.peak_date, r.peak_close, r.alert_date, r.alert_close) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fall_alerts_in_mixed_batches(spark, scratch, folder):
    t = Tables(spark, data_dir(folder))
    # Every second fetch day lands in a later batch, so that most months get late rows.
    for n in (0, 1):
        t.price_quotes.filter(f"dayofyear(api_fetched_at) % 2 = {n}").coalesce(1).write.parquet(f"{scratch}/landing/{n}")
        got = watch.stream_fall_alerts(spark, f"{scratch}/landing/*", t.instruments, f"{scratch}/out", f"{scratch}/progress")
    expected = _expected_alerts(clean.clean_stock_prices(t.price_quotes, t.instruments, clean.clean_fx_rates(t.fx_quotes)))
    assert expected and _alerts(got) == expected
    again = watch.stream_fall_alerts(spark, f"{scratch}/landing/*", t.instruments, f"{scratch}/out", f"{scratch}/progress")
    assert _alerts(again) == expected


def test_revised_quotes_move_and_withdraw_alerts(spark, scratch):
    # Made-up quotes: the fall is exactly 20 percent, then the peak is revised away.
    instruments = spark.createDataFrame([("A",), ("B",)], "ticker string")
    quote = lambda ticker, day, close, fetched: (ticker, day, close, close, close, close, "1", dt.datetime(2024, 5, fetched))
    batches = [
        [quote("A", "2024-01-02", "10", 1), quote("A", "2024-03-04", "8", 1), quote("A", None, "99", 1), quote("B", "2024-01-02", "-5", 1), quote("B", "2024-02-01", "-9", 1)],
        [quote("A", "2024-02-01", "7", 2), quote("A", "2024-04-01", None, 2)],
        [quote("A", "2024-01-02", "7.5", 3)]]
    day = dt.date
    expected = [[("A", day(2024, 1, 2), Decimal(10), day(2024, 3, 4), Decimal(8))], [("A", day(2024, 1, 2), Decimal(10), day(2024, 2, 1), Decimal(7))], []]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.PRICE_QUOTES).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
        got = watch.stream_fall_alerts(spark, f"{scratch}/landing/*", instruments, f"{scratch}/out", f"{scratch}/progress")
        assert _alerts(got) == expected[n]


def test_silences_in_mixed_batches(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    for n in (0, 1):
        for name in ("price_quotes", "fx_quotes"):
            getattr(t, name).filter(f"dayofyear(api_fetched_at) % 2 = {n}").coalesce(1).write.parquet(f"{scratch}/{name}/{n}")
        got = watch.stream_feed_silences(spark, f"{scratch}/price_quotes/*", f"{scratch}/fx_quotes/*", f"{scratch}/out", f"{scratch}/progress")
    times = defaultdict(set)
    for feed, key, rows in (("prices", "ticker", t.price_quotes), ("fx", "currency_pair", t.fx_quotes)):
        for r in rows.select(key, "api_fetched_at").distinct().collect():
            times[feed, r[0]].add(r.api_fetched_at)
    limit, now = dt.timedelta(hours=96), watch.SILENT_AS_OF.astimezone().replace(tzinfo=None)
    expected = []
    for series, found in times.items():
        at = sorted(found)
        expected += [(*series, a, b, (b - a) / dt.timedelta(hours=1)) for a, b in zip(at, at[1:]) if b - a > limit]
        expected += [(*series, at[-1], None, (now - at[-1]) / dt.timedelta(hours=1))] if now - at[-1] > limit else []
    shown = lambda rows: sorted((*r[:3], str(r[3]), round(r[4], 6)) for r in rows)
    assert expected and shown(got.collect()) == shown(expected)


def test_ranges_equal_exact_figures(spark):
    t = Tables(spark, data_dir("sf0.001"))
    prices = clean.clean_stock_prices(t.price_quotes, t.instruments, clean.clean_fx_rates(t.fx_quotes))
    months = defaultdict(list)
    for r in prices.filter("trade_date IS NOT NULL").collect():
        months[r.trade_date.replace(day=1)].append(r)
    got = ranges.range_statistics(ranges.monthly_summaries(prices)).collect()
    assert len(got) == len({(r.first_month, r.last_month) for r in got}) == len(months) * (len(months) + 1) // 2
    for r in got[::7]:
        rows = [row for month, found in months.items() if r.first_month <= month <= r.last_month for row in found]
        returns = sorted(row.daily_return_pct for row in rows if row.daily_return_pct is not None)
        assert (r.price_rows, r.return_rows, r.approx_tickers) == (len(rows), len(returns), len({row.ticker for row in rows}))
        for name, q in ranges.QUANTILES.items():
            near, rank = max(1, len(returns) // 100), math.ceil(q * len(returns))
            assert returns[max(rank - near, 1) - 1] <= r[name] <= returns[min(rank + near, len(returns)) - 1]


def test_months_without_returns_and_no_prices(spark):
    schema = "ticker string, trade_date date, daily_return_pct double"
    rows = [("A", dt.date(2024, 1, 5), None), ("A", dt.date(2024, 3, 5), 2.0), ("B", None, 1.0)]
    found = ranges.range_statistics(ranges.monthly_summaries(spark.createDataFrame(rows, schema))).orderBy("first_month", "last_month").collect()
    assert [(r.price_rows, r.return_rows, r.approx_tickers, r.p05, r.p95) for r in found] == [(1, 0, 1, None, None), (2, 1, 1, 2.0, 2.0), (1, 1, 1, 2.0, 2.0)]
    assert ranges.range_statistics(ranges.monthly_summaries(spark.createDataFrame([], schema))).count() == 0
