"""Classifying, decoding and encoding of topic messages."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.operators import messages as M
from quotelake.operators.quotes import encode_quote_ticks, parse_quotes
from quotelake.operators.ticks import valid_ticks

T0 = dt.datetime(2025, 12, 22, 14, 30)


def feed(spark, values, keys=None, topic="t"):
    keys = keys or [b"AAA"] * len(values)
    rows = [
        (k, v if v is None or isinstance(v, bytes) else v.encode(), topic, 0, i, T0 + dt.timedelta(seconds=i), 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, S.MESSAGE)


# Made-up tick messages covering every verdict.
TICK_CASES = [
    ('{"symbol": "AAA", "price": 100.5, "change": 0.5, "percent_change": 0.5, "volume": 1200, "timestamp": "2025-12-22T09:30:00.123456"}', None),
    ('{"symbol": "AAA", "price": 100.25, "change": -0.25, "percent_change": -0.2488, "volumes": 1200, "timestamp": "2025-12-22T09:31:00"}', None),
    ('{"symbol": "AAA", "price": NaN, "volume": 1200.0, "timestamp": "2025-12-22T09:31:00"}', None),
    ('{"symbol": "AAA", "price": 1.0, "timestamp": "2025-12-22T09:31:00", "comment": "extra"}', None),
    ("{bad", M.MALFORMED),
    ("[1]", M.MALFORMED),
    ("null", M.MALFORMED),
    ('"tick"', M.MALFORMED),
    ('{"symbol": "AAA", "price": "x"}', M.MALFORMED),
    ('{"symbol": "AAA", "price": 1.0, "volume": 1200.5}', M.MALFORMED),
    ('{"symbol": "AAA", "price": 1.0, "timestamp": "yesterday"}', M.MALFORMED),
    ('{"symbol": "SSKK", "price": 516.70, "change": 21.91, "percent_change": 4.43, "volu', M.MALFORMED),
    ("", M.EMPTY),
    (None, M.EMPTY),
    ("{}", M.MISSING_FIELD),
    ('{"symbol": "", "price": 1.0}', M.MISSING_FIELD),
    ('{"price": 1.0, "timestamp": "2025-12-22T09:31:00"}', M.MISSING_FIELD),
]


def test_tick_verdicts(spark):
    df = feed(spark, [v for v, _ in TICK_CASES])
    got = {r.offset: r.reason for r in M.classify(df, M.TICK).select("offset", "reason").collect()}
    assert [got[i] for i in range(len(TICK_CASES))] == [r for _, r in TICK_CASES]


def test_accepted_plus_rejected_is_everything(spark):
    df = feed(spark, [v for v, _ in TICK_CASES])
    verdicts = M.classify(df, M.TICK)
    assert verdicts.where(F.col("status") == M.ACCEPTED).count() + verdicts.where(
        F.col("status") == M.REJECTED
    ).count() == df.count()


def test_decode_superset_and_align(spark):
    df = feed(spark, [v for v, _ in TICK_CASES[:4]], keys=[b"AAA", b"", None, b"aaa"])
    rows = {r.offset: r for r in M.decode_ticks(df).collect()}
    assert rows[0].timestamp == dt.datetime(2025, 12, 22, 9, 30, 0, 123456)
    assert rows[0].volume == 1200 and rows[0].volumes is None
    assert rows[1].volumes == 1200 and rows[1].volume is None
    assert rows[1].key is None and rows[2].key is None and rows[3].key == "aaa"
    assert rows[2].price is None and rows[2].volume == 1200
    aligned = {r.offset: r for r in M.align_ticks(df).collect()}
    assert aligned[1].volume == 1200
    assert set(aligned) == {0, 1, 2, 3}


def test_malformed_value_decodes_to_nulls(spark):
    df = feed(spark, ['{"symbol": "SSKK", "price": 516.70, "volu'])
    row = M.decode_ticks(df).first()
    assert row.symbol is None and row.price is None


BAR_CASES = [
    ('{"date": "2025-12-22", "symbol": "AAA", "open": 99.0, "high": 99.5, "low": 98.0, "close": 99.25, "volume": 1000, "ingestion_time2": "2025-12-23T06:00:00.123456", "batch_id": "20251223060000", "batch_date": "2025-12-23"}', None),
    ('{"date": "2025-12-22", "symbol": "AAA", "volume": 123.0, "batch_date": "2025-12-23"}', None),
    ('{"date": "2025-12-22", "batch_date": "2025-12-23"}', M.MISSING_FIELD),
    ('{"date": "2025-12-22", "symbol": "AAA"}', M.MISSING_FIELD),
    ('{"date": "2025-12-22", "symbol": "AAA", "batch_date": null}', M.MISSING_FIELD),
    ('{"date": "22/12/2025", "symbol": "AAA", "batch_date": "2025-12-23"}', M.MALFORMED),
    ('{"symbol": "AAA", "batch_date": "2025-12-23", "volume": 12.5}', M.MALFORMED),
]


def test_bar_verdicts_and_decode(spark):
    df = feed(spark, [v for v, _ in BAR_CASES])
    got = {r.offset: r.reason for r in M.classify(df, M.BAR).select("offset", "reason").collect()}
    assert [got[i] for i in range(len(BAR_CASES))] == [r for _, r in BAR_CASES]
    bars = {r.offset: r for r in M.decode_bars(df).collect()}
    assert set(bars) == {0, 1}
    assert bars[0].ingestion_time2 == dt.datetime(2025, 12, 23, 6, 0, 0, 123456)
    assert bars[1].volume == 123 and bars[1].open is None


# Made-up vendor responses: one good quote and each kind of failure.
QUOTE_OK = '{"Global Quote": {"01. symbol": "AAA", "05. price": "100.2500", "06. volume": "1200", "09. change": "-0.2500", "10. change percent": "-0.2488%"}}'


@pytest.mark.parametrize(
    "body,kept",
    [
        (QUOTE_OK, True),
        (QUOTE_OK.replace('"100.2500"', '" 100.2500 "'), True),
        (QUOTE_OK.replace('-0.2488%', '-0.2488'), True),
        ('{"Note": "try later"}', False),
        ('{"Global Quote": {}}', False),
        (QUOTE_OK.replace('"100.2500"', '"n/a"'), False),
        (QUOTE_OK.replace('"100.2500"', '"-"'), False),
        (QUOTE_OK.replace('"100.2500"', '""'), False),
        (QUOTE_OK.replace('"1200"', '"1200.5"'), False),
        ("<html>rate limited</html>", False),
        ("null", False),
        ("", False),
        (None, False),
    ],
)
def test_parse_quotes(spark, body, kept):
    df = spark.createDataFrame([("aaa", body, dt.datetime(2025, 12, 22, 15, 0, 0, 1))], S.QUOTE_RESPONSES)
    rows = parse_quotes(df).collect()
    assert len(rows) == (1 if kept else 0)
    if kept:
        r = rows[0]
        assert (r.symbol, r.price, r.change, r.percent_change, r.volume) == ("AAA", 100.25, -0.25, -0.2488, 1200)
        assert r.timestamp == dt.datetime(2025, 12, 22, 15, 0, 0, 1)


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame(
        [("AAA", QUOTE_OK, dt.datetime(2025, 12, 22, 15, 0, 0, 123456)), ("AAA", QUOTE_OK, dt.datetime(2025, 12, 22, 15, 0, 0))],
        S.QUOTE_RESPONSES,
    )
    ticks = parse_quotes(df)
    encoded = encode_quote_ticks(ticks).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = M.decode_ticks(encoded).select(
        "key", "symbol", "price", "change", "percent_change", F.col("volumes").alias("volume"), "timestamp"
    )
    expected = ticks.select(F.col("symbol").alias("key"), *S.TICK_COLUMNS)
    assert sorted(decoded.collect()) == sorted(expected.collect())
    assert decoded.where(F.col("timestamp") == dt.datetime(2025, 12, 22, 15, 0, 0, 123456)).count() == 1


def test_lenient_json_is_rejected_and_wrong_types_are_null(spark):
    # Made-up records: only the last two are one JSON object with the right types.
    good = '{"symbol":"AB","price":1.5,"volume":9007199254740993,"timestamp":"2025-12-01T15:00:00"}'
    values = [
        good.replace('"AB"', "123"),
        good.replace('"AB"', '{"a":1}'),
        good.replace("1.5", '"NaN"'),
        good + "garbage",
        good + good,
        good + "," + good,
        good.replace('"', "'"),
        good.replace("1.5", "NaN"),
        good,
    ]
    rows = [(b"AB", v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    feed = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = {r["offset"]: r for r in M.decode_ticks(feed).collect()}
    assert [got[i]["reason"] for i in range(9)] == ["malformed"] * 7 + [None, None]
    assert got[0]["symbol"] is None and got[1]["symbol"] is None and got[7]["price"] is None
    assert got[8]["volume"] == 9007199254740993


@pytest.mark.parametrize("step", [valid_ticks, lambda f: M.quarantine(f, M.TICK)], ids=["valid", "rejected"])
def test_reading_ticks_is_compiled_by_the_jvm(spark, capsys, step):
    # A generated method above 8,000 bytes is interpreted, at half the speed.
    step(feed(spark, [case[0] for case in TICK_CASES])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
