"""Operators checked against brute-force Python on generated rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from enerflow.functions import normalize_period
from enerflow.operators.dedup import latest_per_key
from enerflow.operators.intervals import interval_join
from enerflow.operators.timeseries import asof_lookup, frame_stats_at
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY0 = dt.date(2020, 1, 1)

rows_strategy = st.lists(st.tuples(st.sampled_from("ABC"), st.integers(0, 5), st.integers(0, 9),
                                   st.one_of(st.none(), st.integers(-50, 50))),
                         min_size=1, max_size=40)


@SETTINGS
@given(rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, t int, v int")
    got = {(r.k, r.d): (r.t, r.v) for r in latest_per_key(df, ["k", "d"], "t").collect()}
    best: dict = {}
    for k, d, t, v in rows:
        cur = best.get((k, d))
        # later fetch wins; equal fetch times are broken by the larger value (NULL lowest)
        if cur is None or (t, v is not None, v if v is not None else 0) > (cur[0], cur[1] is not None,
                                                                           cur[1] if cur[1] is not None else 0):
            best[(k, d)] = (t, v)
    assert got == best


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 30)), min_size=0, max_size=20, unique=True),
       st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 30)), min_size=1, max_size=10),
       st.sampled_from(["backward", "forward"]), st.booleans())
def test_asof_lookup_matches_brute_force(spark, series, probes, direction, strict):
    s = spark.createDataFrame([(k, p, p * 10) for k, p in series], "k string, at int, v int")
    p = spark.createDataFrame([(i, k, at) for i, (k, at) in enumerate(probes)], "id int, k string, at int")
    got = {r.id: (r.x_at, r.x_v) for r in asof_lookup(p, s, ["k"], "at", "at", ["v"], "x_",
                                                       direction, strict).collect()}
    for i, (k, at) in enumerate(probes):
        if direction == "backward":
            cands = [q for kk, q in series if kk == k and (q < at if strict else q <= at)]
            hit = max(cands) if cands else None
        else:
            cands = [q for kk, q in series if kk == k and (q > at if strict else q >= at)]
            hit = min(cands) if cands else None
        assert got[i] == (hit, None if hit is None else hit * 10)


@SETTINGS
@given(st.lists(st.integers(0, 400), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(0, 400), st.integers(0, 90)), min_size=1, max_size=5))
def test_interval_join_matches_brute_force(spark, days, windows):
    rows = spark.createDataFrame([(i, DAY0 + dt.timedelta(d)) for i, d in enumerate(days)], "id int, d date")
    wins = spark.createDataFrame([(j, DAY0 + dt.timedelta(s), DAY0 + dt.timedelta(s + n))
                                  for j, (s, n) in enumerate(windows)], "w int, lo date, hi date")
    got = sorted((r.id, r.w) for r in interval_join(rows, wins, "d", "lo", "hi").collect())
    want = sorted((i, j) for i, d in enumerate(days) for j, (s, n) in enumerate(windows) if s <= d <= s + n)
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=40),
       st.integers(2, 7), st.data())
def test_frame_stats_at_matches_brute_force(spark, values, n, data):
    anchors = data.draw(st.lists(st.integers(1, len(values)), min_size=1, max_size=5, unique=True))
    rows = spark.createDataFrame([("A", i + 1, v) for i, v in enumerate(values)], "k string, i int, v double")
    anc = spark.createDataFrame([("A", a) for a in anchors], "k string, a int")
    got = {r.a: (r.hi, r.sd) for r in frame_stats_at(
        rows, anc, ["k"], "i", "a", n, [F.max("v").alias("hi"), F.stddev_samp("v").alias("sd")]).collect()}
    for a in anchors:
        frame = [v for v in values[max(0, a - n):a] if v is not None]
        hi = max(frame) if frame else None
        sd = statistics.stdev(frame) if len(frame) >= 2 else None
        g_hi, g_sd = got[a]
        assert g_hi == hi
        assert (g_sd is None and sd is None) or math.isclose(g_sd, sd, rel_tol=1e-9, abs_tol=1e-12)


def test_normalize_period(spark):
    cases = [("2023-01", dt.date(2023, 1, 1)), ("2023", dt.date(2023, 1, 1)), ("2023-07 ", dt.date(2023, 7, 1)),
             ("202301", None), ("", None), (None, None)]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string")
    got = [r.d for r in df.select(normalize_period("p").alias("d")).collect()]
    assert got == [d for _, d in cases]
