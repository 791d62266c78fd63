"""Price patterns and code matches against brute force, on series made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from enerflow.plans import codes, patterns

PRICES = "ticker string, trade_date date, close_price decimal(18,6)"


def _prices(spark, series):
    day = dt.date(2023, 11, 1)
    return spark.createDataFrame([(ticker, day + dt.timedelta(2 * n), None if value is None else Decimal(f"{value:.6f}"))
                                  for ticker, values in series.items() for n, value in enumerate(values)], PRICES).repartition(3)


def _cost(values, cuts, penalty):
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(values, cuts))


def test_cuts_are_the_best_of_all():
    draw = np.random.default_rng(1)
    for n in (1, 2, 7, 11):
        for penalty in (0.05, 0.5, 2.0):
            values = np.repeat(draw.normal(size=4), 3)[:n] + 0.1 * draw.normal(size=n)
            every = [list(c) for k in range(n) for c in combinations(range(1, n), k)]
            least = min(_cost(values, c, penalty) for c in every)
            found = patterns.best_cuts(values, penalty)
            assert found[0] == 0 and _cost(values, found[1:], penalty) == pytest.approx(least)
    assert patterns.best_cuts(np.zeros(50), 0.0) == [0]


def test_shock_periods_and_their_crises(spark):
    events = spark.createDataFrame([(dt.date(2023, 11, 5), dt.date(2023, 11, 6)), (dt.date(2024, 1, 1), None), (dt.date(2027, 1, 1), None)],
                                   "start_date date, end_date date")
    found = patterns.price_shock_periods(_prices(spark, {"A": [10.0] * 20 + [40.0] * 20, "B": [5.0, None, 0.0]}), events).orderBy("ticker", "period_number")
    assert [(r.ticker, r.priced_days, round(r.level, 6), r.change_pct and round(r.change_pct, 6), r.known_crises) for r in found.collect()] == [
        ("A", 20, 10.0, None, 1), ("A", 20, 40.0, 300.0, 1), ("B", 1, 5.0, None, 0)]


def test_most_similar_path_of_each_year(spark):
    draw = np.random.default_rng(2)
    series = {"A": (50 + np.cumsum(draw.normal(size=90))).round(3).tolist(), "B": [7.0] * 30, "C": [1.0] * 15}
    length, day = 8, dt.date(2023, 11, 1)
    expected = {}
    for ticker, closes in series.items():
        closes = np.array(closes)
        shape = lambda end: (lambda x: (x - x.mean()) / x.std() if np.ptp(x) else x * 0)(closes[end - length + 1:end + 1])
        for end in range(length - 1, len(closes) - length):
            key = (ticker, (day + dt.timedelta(2 * end)).year)
            here = (float(np.sqrt(((shape(end) - shape(len(closes) - 1)) ** 2).sum())), end)
            expected[key] = min(expected.get(key, here), here)
    found = {(r.ticker, r.year): r for r in patterns.similar_price_paths(_prices(spark, series), length).collect()}
    assert found.keys() == expected.keys() and {"A"} < {k[0] for k in found}
    for key, (distance, end) in expected.items():
        assert found[key].path_end == day + dt.timedelta(2 * end) and found[key].distance == pytest.approx(distance)
        closes = series[key[0]]
        assert found[key].next_return_pct == pytest.approx((closes[end + length] / closes[end] - 1) * 100)


def test_bounds_leave_out_most_paths():
    closes = 50 + np.cumsum(np.random.default_rng(3).normal(size=1500))
    found = patterns.closest_paths(closes, np.arange(1500) // 250, 60)
    assert sum(compared for *_, compared in found) < 500


def test_suspects_equal_plain_medians(spark):
    draw = np.random.default_rng(4)
    series = {"A": [float(x) for x in draw.integers(1, 9, 60)], "B": [5.0] * 9 + [5.000001] + [5.0] * 9, "C": [3.0, None, 100.0], "D": [0.0, 0.0, 1.0]}
    series["A"][30] = 90.0
    expected = set()
    for ticker, values in series.items():
        closes = [(n, Decimal(str(v))) for n, v in enumerate(values) if v is not None]
        for at, (n, close) in enumerate(closes):
            near = [v for _, v in closes[max(at - 5, 0):at + 6]]
            middle = median(near)
            if abs(close - middle) > 5 * median(abs(v - middle) for v in near):
                expected.add((ticker, dt.date(2023, 11, 1) + dt.timedelta(2 * n), float(middle)))
    found = patterns.suspect_quotes(_prices(spark, series)).collect()
    assert {(r.ticker, r.trade_date, r.expected_close) for r in found} == expected and len(found) == len(expected) > 2
    assert [r.deviation_pct for r in found if r.ticker == "D"] == [None]


def _apart(a, b):
    """Least number of edits up to 1, else None."""
    if a == b:
        return 0
    letters = {*a, *b}
    near = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[j:] for i in range(len(a) + 1) for c in letters for j in (i, i + 1)}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return 1 if b in near else None


def test_likely_codes_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    word = lambda: "".join(draw.choice(list("abBé "), draw.integers(0, 5)))
    lost, listed = sorted({word() for _ in range(60)}), sorted({word() for _ in range(50)})
    plain = lambda code: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in code.strip(" "))
    expected = set()
    for code in lost:
        near = [(_apart(plain(code), plain(x)), x) for x in listed]
        least = min((e for e, _ in near if e is not None), default=None)
        hits = [x for e, x in near if e is not None and e == least]
        expected.add((code, min(hits, default=None), least, len(hits)))
    found = codes.unlisted_codes(spark.createDataFrame([("l", c) for c in lost], "list string, code string"),
                                 spark.createDataFrame([("l", c) for c in listed] * 2, "list string, listed string"))
    assert {(r.code, r.likely_code, r.edits, r.candidates) for r in found.collect()} == expected
