"""Approximate aggregates within their stated bounds; symbol groups against union-find."""

import math
import os

import numpy as np
import pandas as pd

from helpers import data_dir
from quotelake.jobs import returns as JR
from quotelake.jobs import ticks as JT
from quotelake.operators import ticks as TK
from quotelake.operators.components import connected_components


def _root(name="sf0.01"):
    return os.path.join(data_dir(), name)


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
    return got in values and (abs(lo - target) <= 0.01 * n or abs(hi - target) <= 0.01 * n or lo <= target <= hi)


def test_distinct_symbols_within_five_percent(spark):
    got = {r.date: r.approx_symbols for r in JT.distinct_symbols_approx(spark, _root()).collect()}
    exact = TK.valid_ticks(JT._feed(spark, _root())).toPandas()
    exact = exact.groupby(exact["timestamp"].dt.date)["symbol"].nunique()
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_tick_change_quantiles_within_rank_error(spark):
    changes = JT.tick_changes(spark, _root()).toPandas().dropna(subset=["percent_change"])
    got = JT.tick_change_quantiles(spark, _root()).toPandas().set_index("symbol")
    assert set(got.index) == set(changes.symbol)
    for sym, grp in changes.groupby("symbol"):
        vals = grp.percent_change.to_numpy()
        assert got.loc[sym, "n"] == len(vals)
        for col, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert _rank_ok(vals, got.loc[sym, col], q), (sym, col)


def test_ingest_latency_quantiles_within_rank_error(spark):
    ticks = TK.valid_ticks(JT._feed(spark, _root())).toPandas()
    broker = pd.to_datetime(ticks.broker_time)
    ticks["latency"] = (broker - ticks["timestamp"]).dt.total_seconds() * 1000
    ticks["hour"] = broker.dt.floor("h")
    got = JT.ingest_latency_quantiles(spark, _root()).toPandas()
    got["hour"] = pd.to_datetime(got["hour"])
    got = got.set_index("hour")
    assert len(got) == ticks.hour.nunique()
    for hour, grp in ticks.groupby("hour"):
        vals = np.round(grp.latency.to_numpy(), 3)
        row = got.loc[hour]
        assert row.n == len(vals)
        for col, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert _rank_ok(vals, round(row[col], 3), q), (hour, col)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_groups_against_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("x", "y"), ("y", "z"), ("z", "x")]
    edges += [(f"s{i:03}", f"s{i + 1:03}") for i in range(300)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.root for r in connected_components(df).collect()}
    expected = {k: v for k, v in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


def test_correlated_symbol_groups_at_scale(spark):
    root = _root("sf0.1")
    corr = JR.return_correlations(spark, root).toPandas()
    strong = corr[corr["corr"] >= 0.5]
    expected = _union_find(list(zip(strong.symbol_a, strong.symbol_b)))
    got = JR.correlated_symbol_groups(spark, root).toPandas()
    assert dict(zip(got.symbol, got.group_id)) == expected
    sizes = pd.Series(expected).value_counts()
    assert all(sizes[g] == s for g, s in zip(got.group_id, got["size"]))


def test_return_clusters_cover_symbols(spark):
    root = _root("sf0.1")
    clusters = JR.return_clusters(spark, root).toPandas()
    returns = JR.daily_returns(spark, root).toPandas().dropna(subset=["ret"])
    eligible = returns.groupby("symbol").size()
    assert set(clusters.symbol) == set(eligible.index)
    clusters = clusters.dropna(subset=["cluster"])
    assert set(clusters.symbol) == set(eligible[eligible >= 10].index)
    assert clusters.cluster.between(0, 7).all() and (clusters.distance >= 0).all()
