"""Trusted bars, bar versions, the repaired zone, quote checks and indicators."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_result
from quotelake import schemas as S
from quotelake.functions.text import normalize_symbol
from quotelake.jobs import checks as JC
from quotelake.operators.bar_history import repair_raw_bars
from quotelake.operators.bars import normalize_bars
from quotelake.operators.indicators import technical_indicators
from quotelake.operators.messages import TICK, decode_bars
from quotelake.operators.quote_checks import quote_staleness
from quotelake.sinks.lake import read_repaired_zone, write_repaired_zone
from quotelake.sources.raw_zone import read_raw_bars
from quotelake.sources.tables import read_table
from quotelake.sources.topics import Topic, publish
from quotelake.streaming.replay import replay_topic

CASES = {
    "bar_versions": (JC.bar_version_history, JC.BAR_VERSIONS_SQL),
    "master_bars": (JC.master_daily_bars, JC.MASTER_BARS_SQL),
    "repaired_bars": (JC.raw_zone_repair, JC.REPAIRED_BARS_SQL),
    "missed_bars": (JC.missed_bar_backfill, JC.MISSED_BARS_SQL),
    "split_audit": (JC.split_audit, JC.SPLIT_AUDIT_SQL),
    "quote_tick_check": (JC.quote_tick_check, JC.QUOTE_TICK_CHECK_SQL),
    "drawdowns": (JC.drawdown_report, JC.DRAWDOWNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).toPandas(), duckdb_result(root, sql), rel=1e-6)


def test_staleness_goes_on_after_the_last_response(spark):
    quote = (
        '{"Global Quote": {"01. symbol": "AAAA", "05. price": "10.5", "06. volume": "7", "09. change": "0.1",'
        ' "10. change percent": "1%"}}'
    )
    rows = [  # responses made up for this test
        ("AAAA", "{}", dt.datetime(2025, 12, 1, 10)),
        (" aaaa", quote, dt.datetime(2025, 12, 1, 15, 30)),
        ("BBBB", None, dt.datetime(2025, 12, 2, 15, 59, 59, 500000)),
        (None, quote, dt.datetime(2025, 12, 2, 15)),
    ]
    found = quote_staleness(spark.createDataFrame(rows, "symbol string, body string, fetched_at timestamp_ntz"))
    by_hour = {(r.symbol, r.hour.day, r.hour.hour): r for r in found.collect()}
    assert len(by_hour) == 14 + 6
    early, served = by_hour["AAAA", 1, 14], by_hour["AAAA", 1, 15]
    assert (early.responses, early.response_age_s, early.quote_age_s) == (0, 5 * 3600, None)
    assert (served.responses, served.quotes, served.quote_age_s) == (1, 1, 1800)
    assert by_hour["AAAA", 2, 20].quote_age_s == 29.5 * 3600
    assert (by_hour["BBBB", 2, 15].response_age_s, by_hour["BBBB", 2, 15].quotes) == (0.5, 0)


def test_indicators_follow_their_day_by_day_definition(spark):
    closes = [100 + (i * 37 % 11) - 0.3 * i for i in range(60)]
    first = dt.date(2025, 1, 1)
    rows = [("AAAA", first + dt.timedelta(i), c) for i, c in enumerate(closes)] + [("FLAT", first + dt.timedelta(i), 5.0) for i in range(20)]
    found = technical_indicators(spark.createDataFrame(rows, "symbol string, date date, close double")).orderBy("symbol", "date").collect()
    fast = slow = closes[0]
    signal = 0.0
    gains = losses = 0.0
    for i, row in enumerate(found[:60]):
        step = closes[i] - closes[i - 1] if i else 0.0
        up, down = max(step, 0.0), max(-step, 0.0)
        if i <= 14:
            gains, losses = gains + up / 14, losses + down / 14
        else:
            gains, losses = (13 * gains + up) / 14, (13 * losses + down) / 14
        fast += 2 / 13 * (closes[i] - fast)
        slow += 2 / 27 * (closes[i] - slow)
        signal += 2 / 10 * (fast - slow - signal)
        assert (row.macd, row.macd_signal) == pytest.approx((fast - slow, signal))
        assert row.rsi14 == (None if i < 14 else pytest.approx(100 * gains / (gains + losses)))
        assert row.sma20 == (None if i < 19 else pytest.approx(sum(closes[i - 19 : i + 1]) / 20))
        assert row.sma50 == (None if i < 49 else pytest.approx(sum(closes[i - 49 : i + 1]) / 50))
    assert {r.rsi14 for r in found[60:]} == {None} and found[-1].sma20 == 5.0


def test_symbols_fold_as_nfkc_does(spark):
    rows = [(" ａｂｃ．ａ ",), ("①Ａ",), ("\U0001D400\U0001D401x",), ("ﬁx",), ("ibm",), ("é",), ("",), (None,)]
    found = spark.createDataFrame(rows, "s string").select(normalize_symbol(F.col("s"))).collect()
    assert [r[0] for r in found] == ["ABC.A", "1A", "ABX", "FIX", "IBM", "É", "", None]


def test_replay_starts_where_asked_and_goes_on_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="replay-")
    topic = Topic("ticks", f"{base}/topic")
    noon = dt.datetime(2025, 12, 1, 12, tzinfo=dt.timezone.utc)

    def append(*records):  # (partition, offset, minutes after noon), with a broken message made up for this test
        rows = [(None, b"{bad", "ticks", p, o, noon + dt.timedelta(minutes=m), 0) for p, o, m in records]
        publish(spark.createDataFrame(rows, S.MESSAGE), topic)

    def replayed(start, folder):
        return sorted((r.partition, r.offset) for r in replay_topic(spark, topic, TICK, start, f"{base}/{folder}").collect())

    append((0, 0, 0), (0, 1, 10), (0, 2, 5), (1, 0, 1))
    since = dt.datetime(2025, 12, 1, 12, 10)
    assert replayed("earliest", "all") == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert replayed("latest", "none") == []
    assert replayed(since, "some") == [(0, 1), (0, 2)]
    append((0, 3, 20), (1, 1, 20), (2, 0, 20))
    assert replayed("latest", "none") == [(0, 3), (1, 1), (2, 0)]
    assert replayed(since, "some") == [(0, 1), (0, 2), (0, 3), (1, 1), (2, 0)]


def test_a_second_repair_replaces_the_zone(spark):
    raw = read_raw_bars(read_table(spark, os.path.join(data_dir(), "odd"), "landed_bars"))
    repaired, zone = repair_raw_bars(raw), os.path.join(tempfile.mkdtemp(prefix="repair-"), "zone")
    write_repaired_zone(repaired.where("symbol is null"), zone)
    write_repaired_zone(repaired, zone)
    first = sorted(map(str, read_repaired_zone(spark, zone).collect()))
    write_repaired_zone(repaired, zone)
    assert sorted(map(str, read_repaired_zone(spark, zone).collect())) == first == sorted(map(str, repaired.collect()))
