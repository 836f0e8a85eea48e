"""Stored zones, topics and keyed tables: unusual values, restarts and repeated merges.

All rows here are made up for the tests.
"""

import datetime as dt
import glob
import json
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.jobs.bars import latest_bar_upsert
from quotelake.operators import ticks as TK
from quotelake.operators.smoothing import _carry_pass
from quotelake.plans.daily_run import daily_metrics_for_day, read_run_metrics
from quotelake.plans.live_chain import published_ticks
from quotelake.session import ship_library
from quotelake.sinks.lake import read_landed_bars, read_landed_ticks
from quotelake.sources.topics import Topic, as_messages, kafka_stream_options, publish, read_topic_stream
from quotelake.streaming.landing import Landing, land_bars, land_ticks
from quotelake.streaming.minute_bars import MinuteBarStream
from quotelake.streaming.state import TickChangeStep, step_changes


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="storage-")


def tick(symbol, price, time):
    return json.dumps({"symbol": symbol, "price": price, "volume": 5, "timestamp": time})


def feed(spark, values, first_offset=0):
    """Messages one second apart, in the order given."""
    start = dt.datetime(2025, 12, 1, 15)
    rows = [
        (b"k", v.encode(), "t", 0, i, start + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values, start=first_offset)
    ]
    return spark.createDataFrame(rows, S.MESSAGE)


def test_landed_text_keeps_its_line_breaks(spark, folder):
    symbols = ["A\nB", "C\r\nD", 'E"F', "G,H", " I "]
    publish(feed(spark, [tick(s, 1.5, "2025-12-01T14:59:00") for s in symbols]), Topic("t", f"{folder}/ticks"))
    land_ticks(spark, Topic("t", f"{folder}/ticks"), Landing(f"{folder}/tz", f"{folder}/tq", f"{folder}/tc"))
    landed = read_landed_ticks(spark, f"{folder}/tz").collect()
    assert sorted((r.symbol, r.price) for r in landed) == sorted((s, 1.5) for s in symbols)

    bars = [json.dumps({"symbol": s, "batch_date": "2025-12-01", "close": 2.5}) for s in symbols]
    publish(feed(spark, bars), Topic("b", f"{folder}/bars"))
    land_bars(spark, Topic("b", f"{folder}/bars"), Landing(f"{folder}/bz", f"{folder}/bq", f"{folder}/bc"))
    landed = read_landed_bars(spark, f"{folder}/bz").collect()
    assert sorted((r.symbol, r.close) for r in landed) == sorted((s, 2.5) for s in symbols)


def test_landed_ticks_take_one_file_for_100_rows(spark, folder):
    ticks = [tick(f"S{i}", 1.0 + i, "2025-12-01T14:59:00") for i in range(250)]
    publish(feed(spark, ticks).coalesce(1), Topic("t", f"{folder}/ticks"))
    land_ticks(spark, Topic("t", f"{folder}/ticks"), Landing(f"{folder}/tz", f"{folder}/tq", f"{folder}/tc"))
    files = glob.glob(f"{folder}/tz/year=*/**/*", recursive=True, include_hidden=True)
    assert len([f for f in files if "part-" in f]) == 3  # no checksum files beside them
    assert sorted(r.price for r in read_landed_ticks(spark, f"{folder}/tz").collect()) == [1.0 + i for i in range(250)]
    assert spark.conf.get("fs.file.impl", None) is None


def test_metrics_come_back_with_symbols_as_written(spark, folder):
    def raw(symbol, date):
        return (date, symbol, "1", "3", "1", "2", "10", "2025-12-02T06:00:00", "b", "2025-12-02", "2025", "12", "02", "f")

    rows = [raw("0005", "2025-12-01"), raw("", "2025-12-01"), raw("AB/C", "2025-12-01"), raw("1.50", "2025-12-01")]
    assert daily_metrics_for_day(spark.createDataFrame(rows, S.LANDED_BARS), folder, "2025-12-02")
    got = read_run_metrics(spark, folder, "2025-12-02").collect()
    assert sorted(r.symbol for r in got) == ["", "0005", "1.50", "AB/C"]
    assert {(r.daily_volume, r.run_date) for r in got} == {(10, dt.date(2025, 12, 2))}

    no_dates = spark.createDataFrame([raw("X", "soon")], S.LANDED_BARS)
    assert daily_metrics_for_day(no_dates, f"{folder}/none", "2025-12-02")
    assert read_run_metrics(spark, f"{folder}/none", "2025-12-02").collect() == []


def test_published_messages_are_all_found_and_numbered(spark, folder):
    topic = Topic("t", f"{folder}/topic")
    names = ["", *[f"S{i % 7}" for i in range(500)]]
    rows = spark.createDataFrame(
        [(s.encode(), tick(s, float(i), "2025-12-01T14:59:00").encode()) for i, s in enumerate(names)],
        "key binary, value binary",
    )
    publish(as_messages(rows.repartition(6), "t"), topic)
    assert sorted(r.symbol for r in published_ticks(spark, topic).collect()) == sorted(names)
    assert spark.read.parquet(topic.path).select("partition", "offset").distinct().count() == len(names)


def test_ticks_of_any_year_get_a_row(spark, folder):
    ship_library(spark)
    values = [tick("A", 10.0, "2025-12-01T14:30:00"), tick("A", 12.0, "9999-12-31T23:59:59.999999"), tick("A", 11.0, "1500-01-01T00:00:00")]
    far = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
    got = {r.offset: r for r in TK.ewma_prices(TK.valid_ticks(feed(spark, values)), 0.5).collect()}
    assert [got[i].ewma for i in (2, 0, 1)] == [11.0, 10.5, 11.25]
    assert got[1].timestamp == far

    publish(feed(spark, values), Topic("t", f"{folder}/t"))
    watchlist = spark.createDataFrame([("A", 8.0)], S.WATCHLIST)
    step = TickChangeStep(spark, f"{folder}/o", watchlist)
    stream = TK.valid_ticks(read_topic_stream(spark, Topic("t", f"{folder}/t")))
    query = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{folder}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = {r.offset: r for r in step.result().collect()}
    assert [(rows[i].prev_price, rows[i].late) for i in range(3)] == [(8.0, False), (10.0, False), (None, True)]
    assert rows[1].timestamp == far


def test_tick_changes_store_a_batch_and_hold_none_of_it_in_memory(spark, folder, monkeypatch):
    levels = []

    def watched(ticks, carried):
        levels.append(ticks.storageLevel)
        return step_changes(ticks, carried)

    monkeypatch.setattr("quotelake.streaming.state.step_changes", watched)
    step = TickChangeStep(spark, folder, spark.createDataFrame([("A", 8.0)], S.WATCHLIST))
    times = ["14:30:00", "14:30:00", "14:31:00", "14:30:30", "14:31:00", "14:32:00"]
    ticks = [tick("A", 10.0 + i, f"2025-12-01T{time}") for i, time in enumerate(times)]
    step(TK.valid_ticks(feed(spark, ticks[:5])), 0)
    step(TK.valid_ticks(feed(spark, ticks[5:], first_offset=5)), 1)
    assert not any(level.useMemory for level in levels)
    got = [(r.prev_price, r.late) for r in step.result().orderBy("offset").collect()]
    assert got == [(8.0, False), (None, True), (10.0, False), (None, True), (None, True), (12.0, False)]


def test_minutes_appear_once_when_a_flushed_stream_goes_on(spark, folder):
    step = MinuteBarStream(spark, folder)
    first = TK.valid_ticks(feed(spark, [tick("A", 1.0, "2025-12-01T14:30:00"), tick("A", 2.0, "2025-12-01T14:31:00")]))
    more = TK.valid_ticks(feed(spark, [tick("A", 3.0, "2025-12-01T14:31:30")], first_offset=2))
    step(first, 0)
    step.close_minutes()
    assert sorted((r.minute.minute, r.close) for r in step.result().collect()) == [(30, 1.0), (31, 2.0)]
    step(more, 1)
    step.close_minutes()
    assert sorted((r.minute.minute, r.close, r.ticks) for r in step.result().collect()) == [(30, 1.0, 1), (31, 3.0, 2)]


def test_kafka_reader_gets_its_options():
    topic = Topic("ticks", kind="kafka", options={"kafka.bootstrap.servers": "broker:9092"})
    plain = kafka_stream_options(topic, tasks=12)
    assert plain == {
        "subscribe": "ticks", "startingOffsets": "earliest", "failOnDataLoss": "true", "minPartitions": "12",
        "kafka.bootstrap.servers": "broker:9092",
    }
    busy = kafka_stream_options(topic, 12, 5000, starting="latest", skip_lost_records=True, flush_records=100, flush_after="30s")
    assert busy == plain | {
        "startingOffsets": "latest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "5000",
        "minOffsetsPerTrigger": "100", "maxTriggerDelay": "30s",
    }


def test_each_bar_run_is_stored_in_one_file(spark, folder):
    bars = [
        json.dumps({"symbol": f"S{i}", "date": "2025-12-22", "close": 1.0, "volume": i, "batch_id": f"b{i % 3}", "batch_date": "2025-12-23"})
        for i in range(60)
    ]
    publish(feed(spark, bars), Topic("bars", f"{folder}/bar_feed.parquet"))
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(f"{root}/latest_bars-*"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as when there is much to store
    try:
        assert latest_bar_upsert(spark, folder).count() == 60
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    (base,) = set(glob.glob(f"{root}/latest_bars-*")) - before
    assert [len(glob.glob(f"{base}/runs/run=b{i}/*.parquet")) for i in range(3)] == [1, 1, 1]


def test_averages_are_carried_from_one_batch_of_minutes_to_the_next():
    minutes = pd.DataFrame({"symbol": ["A", "A", "A", "B"], "_b": [0, 1, 2, 0], "_m": [1, 2, 1, 1], "_lm": [5.0, 9.0, 6.0, 1.0], "_p0": [10.0, 12.0, 12.0, 2.0]})
    found = pd.concat(_carry_pass(0.5)(iter([minutes[:2], minutes[2:]])))
    assert found["_e"].tolist() == [10.0, 10.0, 11.5, 2.0]


def test_carried_averages_are_not_broadcast(spark):
    ship_library(spark)
    found = TK.ewma_prices(TK.valid_ticks(feed(spark, [tick("A", 10.0, "2025-12-01T14:30:00"), tick("A", 12.0, "2025-12-01T14:31:00")])), 0.5)
    assert sorted(r.ewma for r in found.collect()) == [10.0, 11.0]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
