"""Daily metrics, tick changes and the skew-split sequence helpers."""

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import metrics as M
from quotelake.operators import ticks as TK
from quotelake.operators.quotes import parse_quotes
from quotelake.operators.sequence import previous_values, prior_maximum
from quotelake.operators.smoothing import ewma_prices

D1, D2 = dt.date(2025, 12, 22), dt.date(2025, 12, 23)
T = dt.datetime(2025, 12, 23, 6, 0)

# seq, symbol, date, open, high, low, close, volume
BARS = [
    (1, "AAA", D1, 99.0, 99.5, 98.0, 99.25, 1000),
    (2, "AAA", D1, 99.25, 101.5, 99.0, 100.0, 2000),
    (3, "AAA", D1, 100.0, 102.0, 100.0, 101.0, 500),
    (4, "AAA", D2, 100.0, 100.0, 95.0, 95.0, 700),
    (5, "BBB", D1, 0.0, 2.0, 0.0, 1.0, 10),
    (6, "CCC", D1, None, 11.0, 9.0, 10.0, None),
    (7, "CCC", D1, 10.0, 12.0, 9.5, 11.0, 40),
]
SCHEMA = "seq long, symbol string, date date, open double, high double, low double, close double, volume bigint"

# symbol, date -> open, high, low, volume, (close, change) first, (close, change) last
EXPECTED = {
    ("AAA", D1): (99.0, 102.0, 98.0, 3500, (99.25, 0.252525), (101.0, 2.020202)),
    ("AAA", D2): (100.0, 100.0, 95.0, 700, (95.0, -5.0), (95.0, -5.0)),
    ("BBB", D1): (0.0, 2.0, 0.0, 10, (1.0, None), (1.0, None)),
    ("CCC", D1): (None, 12.0, 9.0, 40, (10.0, None), (11.0, None)),
}


def _check(row, mode):
    o, h, lo, v, first, last = EXPECTED[(row.symbol, row.date)]
    close, change = first if mode == "first" else last
    assert (row.daily_open, row.daily_high, row.daily_low, row.daily_volume, row.daily_close) == (o, h, lo, v, close)
    if change is None:
        assert row.daily_change is None
    else:
        assert row.daily_change == pytest.approx(change, abs=1e-6)


@pytest.mark.parametrize("mode", ["first", "last"])
def test_daily_metrics_keeps_rows(spark, mode):
    bars = spark.createDataFrame(BARS, SCHEMA)
    out = M.daily_metrics(bars, order_by=["seq"], close=mode).collect()
    assert len(out) == len(BARS)
    for row in out:
        _check(row, mode)


@pytest.mark.parametrize("mode", ["first", "last"])
def test_daily_summary_matches_distinct_metrics(spark, mode):
    bars = spark.createDataFrame(BARS, SCHEMA)
    summary = M.daily_summary(bars, order_by=["seq"], close=mode)
    distinct = M.daily_metrics(bars, order_by=["seq"], close=mode).select(*M.SUMMARY_COLUMNS).distinct()
    assert sorted(summary.collect()) == sorted(distinct.collect())
    for row in summary.collect():
        _check(row, mode)


def test_metrics_ignore_input_partitioning(spark):
    bars = spark.createDataFrame(BARS, SCHEMA)
    a = M.daily_metrics(bars.repartition(1), order_by=["seq"]).collect()
    b = M.daily_metrics(bars.repartition(7, "seq"), order_by=["seq"]).collect()
    assert sorted(a) == sorted(b)


def test_preview_and_record_count(spark):
    bars = spark.createDataFrame(BARS, SCHEMA)
    rows = M.preview(M.daily_summary(bars, order_by=["seq"]), 3).collect()
    assert [(r.symbol, r.date) for r in rows] == [("AAA", D1), ("AAA", D2), ("BBB", D1)]
    assert M.record_count(bars).first().rows == 7
    assert M.record_count(bars.limit(0)).first().rows == 0


def _ticks(spark, rows):
    schema = "partition int, offset long, symbol string, price double, timestamp timestamp_ntz, volume bigint, broker_time timestamp"
    return spark.createDataFrame(rows, schema)


def test_tick_changes_seed_rounding_and_zero_base(spark):
    t = dt.datetime(2025, 12, 22, 15, 0)
    rows = [
        (0, 1, "AAA", 100.50, t, 1, t),
        (0, 2, "AAA", 100.25, t + dt.timedelta(seconds=1), 1, t),
        (0, 3, "AAA", 100.25, t + dt.timedelta(seconds=2), 1, t),
        (0, 4, "BBB", 0.00, t, 1, t),
        (0, 5, "BBB", 1.00, t + dt.timedelta(seconds=1), 1, t),
        (0, 6, "CCC", 8.01, t, 1, t),
    ]
    watch = spark.createDataFrame([("AAA", 100.0), ("CCC", 8.0), ("DDD", None)], "symbol string, seed_price double")
    got = {r.offset: (r.prev_price, r.change, r.percent_change) for r in TK.tick_changes(_ticks(spark, rows), watch).collect()}
    assert got == {
        1: (100.0, 0.5, 0.5),
        2: (100.5, -0.25, -0.25),
        3: (100.25, 0.0, 0.0),
        4: (None, None, None),
        5: (0.0, 1.0, None),
        6: (8.0, 0.01, 0.13),
    }


def _random_ticks(spark, n=600, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 11, 3, 14, 30)
    rows = []
    for i in range(n):
        sym = "HOT" if rnd.random() < 0.4 else rnd.choice(["A", "B", "C"])
        ts = base + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        arrival = ts + dt.timedelta(seconds=rnd.choice([0, 1, 2, 700, 3600]))
        rows.append((rnd.randint(0, 2), i, sym, round(rnd.uniform(-1, 50), 2), ts, rnd.choice([None, 10, 20]), arrival))
    return _ticks(spark, rows)


def test_previous_values_match_plain_window(spark):
    df = _random_ticks(spark)
    w = Window.partitionBy("symbol").orderBy(*TK.TICK_ORDER)
    plain = df.withColumn("prev_price", F.lag("price").over(w)).select("offset", "prev_price")
    split = previous_values(df, ["symbol"], TK.TICK_ORDER, ["price"]).select("offset", "prev_price")
    assert sorted(plain.collect()) == sorted(split.collect())


def test_prior_maximum_matches_plain_window(spark):
    df = _random_ticks(spark)
    w = Window.partitionBy("symbol").orderBy(*TK.ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max("timestamp").over(w)).select("offset", "m")
    split = prior_maximum(df, ["symbol"], TK.ARRIVAL_ORDER, "timestamp", "m").select("offset", "m")
    assert sorted(plain.collect()) == sorted(split.collect())


def test_ewma_matches_sequential_definition(spark):
    df = _random_ticks(spark)
    got = {r.offset: r.ewma for r in ewma_prices(df, 0.1).collect()}
    pdf = df.toPandas().sort_values(["symbol", "timestamp", "partition", "offset"])
    for _, grp in pdf.groupby("symbol"):
        level = None
        for _, r in grp.iterrows():
            level = r.price if level is None else 0.1 * r.price + 0.9 * level
            assert got[r.offset] == pytest.approx(level, rel=1e-9, abs=1e-9)


def test_rollups_against_pandas(spark):
    df = _random_ticks(spark)
    pdf = df.toPandas().sort_values(["timestamp", "partition", "offset"])
    pdf["date"] = pdf["timestamp"].dt.date
    exp = pdf.groupby(["symbol", "date"]).agg(
        open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"), ticks=("price", "size")
    )
    for r in TK.ticks_daily_bars(df).collect():
        e = exp.loc[(r.symbol, r.date)]
        assert (r.open, r.high, r.low, r.close, r.ticks) == (e.open, e.high, e.low, e.close, e.ticks)
    extremes = {(r.symbol, r.date): r for r in TK.intraday_extreme_times(df).collect()}
    for (sym, day), grp in pdf.groupby(["symbol", "date"]):
        r = extremes[(sym, day)]
        assert r.high_time == grp.loc[grp.price == grp.price.max(), "timestamp"].iloc[0]
        assert r.low_time == grp.loc[grp.price == grp.price.min(), "timestamp"].iloc[0]


def test_minute_price_fill_carries_forward(spark):
    t = dt.datetime(2025, 11, 3, 14, 29, 30)
    rows = [
        (0, 0, "A", 10.0, t, 1, t),
        (0, 1, "A", 11.0, t + dt.timedelta(minutes=3), 1, t),
        (0, 2, "B", 5.0, t + dt.timedelta(minutes=2), 1, t),
        (0, 3, "A", 12.0, dt.datetime(2025, 11, 4, 14, 31), 1, t),
    ]
    out = TK.minute_price_fill(_ticks(spark, rows)).toPandas()
    a = out[out.symbol == "A"].set_index("minute")
    day1 = pd.Timestamp("2025-11-03")
    assert a.loc[day1 + pd.Timedelta("14h30m")].last_price == 10.0
    assert bool(a.loc[day1 + pd.Timedelta("14h31m")].filled)
    assert a.loc[day1 + pd.Timedelta("14h32m")].last_price == 11.0
    assert a.loc[day1 + pd.Timedelta("20h59m")].last_price == 11.0
    assert a.loc[pd.Timestamp("2025-11-04 14:31")].last_price == 12.0
    assert len(a) == 390 + 2
    b = out[out.symbol == "B"]
    assert len(b) == 1 and b.iloc[0].ticks == 1


def test_local_levels_match_sequential_recurrence():
    import numpy as np

    from quotelake.operators.smoothing import local_levels

    rng = np.random.default_rng(1)
    alpha = 0.1

    def brute(seg, p, carry):
        out, pos = [], []
        key, level, n = carry
        for s, x in zip(seg, p):
            if s != key:
                key, level, n = s, 0.0, 0
            n += 1
            level = alpha * x + (1 - alpha) * level
            out.append(level)
            pos.append(n)
        return np.array(out), np.array(pos), (key, level, n)

    for _ in range(200):
        n = int(rng.integers(2, 400))
        seg = np.sort(rng.integers(0, int(rng.integers(1, 8)), n)).astype(object)
        prices = rng.normal(100, 5, n)
        cut = int(rng.integers(1, n))
        e1, q1, carry = brute(seg[:cut], prices[:cut], (None, 0.0, 0))
        e2, q2, _ = brute(seg[cut:], prices[cut:], carry)
        g1, r1, got_carry = local_levels(seg[:cut], prices[:cut], alpha, (None, 0.0, 0))
        g2, r2, _ = local_levels(seg[cut:], prices[cut:], alpha, got_carry)
        assert np.allclose(g1, e1, rtol=1e-12) and np.allclose(g2, e2, rtol=1e-12)
        assert (r1 == q1).all() and (r2 == q2).all()


def test_hour_and_minute_buckets_ignore_the_session_zone(spark):
    t = dt.datetime(2025, 11, 3, 14, 45, 30, 123456)
    rows = [(0, 0, "A", 10.0, t, 1, t), (0, 1, "A", 11.0, t + dt.timedelta(minutes=20), 2, t)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = TK.hourly_tick_counts(_ticks(spark, rows))
        minutes = TK.minute_bars(_ticks(spark, rows))
        assert dict(hours.dtypes)["hour"] == "timestamp_ntz" and dict(minutes.dtypes)["minute"] == "timestamp_ntz"
        assert sorted((r.hour, r.ticks) for r in hours.collect()) == [
            (dt.datetime(2025, 11, 3, 14), 1),
            (dt.datetime(2025, 11, 3, 15), 1),
        ]
        assert sorted(r.minute for r in minutes.collect()) == [dt.datetime(2025, 11, 3, 14, 45), dt.datetime(2025, 11, 3, 15, 5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_extreme_prices_have_changes(spark):
    prices = [(1e13, 1e13 - 2.5), (1e-9, 2e-9), (10.05, 10.0), (5.0, None)]
    df = spark.createDataFrame(prices, "price double, prev double")
    got = df.select(*TK.cents_change(F.col("price"), F.col("prev"))).collect()
    assert [tuple(r) for r in got] == [(2.5, 0.0), (0.0, -50.0), (0.05, 0.5), (None, None)]


def test_text_after_a_quote_drops_it(spark):
    # A made-up vendor response.
    names = ("01. symbol", "05. price", "06. volume", "09. change", "10. change percent")
    good = json.dumps({"Global Quote": dict(zip(names, ("AB", "1.5", "10", "0.1", "7%")))})
    rows = [(body, dt.datetime(2025, 12, 1)) for body in (good, good + " junk", good + good)]
    assert parse_quotes(spark.createDataFrame(rows, "body string, fetched_at timestamp_ntz")).count() == 1
