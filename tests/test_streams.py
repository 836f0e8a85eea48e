"""Streams: micro-batching and restarts must not change results."""

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.operators import messages as MSG
from quotelake.operators import ticks as TK
from quotelake.operators.bars import select_run_bars
from quotelake.plans.daily_run import bar_messages, daily_metrics_for_day, read_run_metrics
from quotelake.session import ship_library
from quotelake.sinks import lake
from quotelake.sources.tables import read_table
from quotelake.sources.topics import Topic, as_messages, publish, read_topic_stream
from quotelake.streaming.landing import Landing, land_bars, land_ticks
from quotelake.streaming.minute_bars import MinuteBarStream
from quotelake.streaming.state import TickChangeStep


def _split_topic(spark, feed, folder, parts=4):
    """Write a stored topic as ``parts`` single files in arrival order."""
    pdf = feed.toPandas().sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)
    files = []
    for i, idx in enumerate(np.array_split(np.arange(len(pdf)), parts)):
        out = os.path.join(folder, f"chunk-{i:03d}")
        spark.createDataFrame(pdf.iloc[idx], S.MESSAGE).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".parquet")][0]
        files.append(os.path.join(out, part))
    return files


def _rows(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _staged_topic(spark, feed, parts=4):
    """Chunks of a topic, released into the topic folder a few at a time."""
    base = tempfile.mkdtemp(prefix="topic-")
    files = _split_topic(spark, feed, os.path.join(base, "all"), parts)
    topic = os.path.join(base, "topic")
    os.makedirs(topic)
    return base, topic, files, None


def _release(base, files, upto):
    for i, src in enumerate(files[:upto]):
        dst = os.path.join(base, "topic", f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            shutil.copyfile(src, dst)
            os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def brute_tick_changes(valid: pd.DataFrame, seeds: dict) -> dict:
    out = {}
    for sym, grp in valid.sort_values(["broker_time", "partition", "offset"]).groupby("symbol", sort=False):
        newest, last = None, seeds.get(sym)
        for r in grp.itertuples():
            late = newest is not None and r.timestamp <= newest
            if late:
                out[(r.partition, r.offset)] = (None, True)
            else:
                out[(r.partition, r.offset)] = (last, False)
                last, newest = r.price, r.timestamp
    return out


def test_stream_tick_changes_survive_batching_and_restart(spark, sf0001):
    ship_library(spark)
    feed = read_table(spark, sf0001, "tick_feed")
    watch = read_table(spark, sf0001, "watchlist")
    base, topic_dir, names, _ = _staged_topic(spark, feed)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")

    def run_once():
        stream = TK.valid_ticks(read_topic_stream(spark, Topic("t", topic_dir), max_files_per_trigger=1))
        step = TickChangeStep(spark, out, watch)
        _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", ck).trigger(availableNow=True).start())
        return step.result()

    _release(base, names, 2)
    run_once()
    _release(base, names, len(names))
    run_once()
    got = run_once().toPandas()
    valid = TK.valid_ticks(feed).toPandas()
    assert len(got) == len(valid)
    seeds = {r.symbol: r.seed_price for r in watch.collect() if r.seed_price is not None}
    expected = brute_tick_changes(valid, seeds)
    for r in got.itertuples():
        prev, late = expected[(r.partition, r.offset)]
        assert bool(r.late) == late
        assert (pd.isna(r.prev_price) and prev is None) or r.prev_price == pytest.approx(prev)
    # Without late ticks the stream equals the batch operator.
    batch = TK.tick_changes(TK.valid_ticks(feed), watch).toPandas().set_index(["partition", "offset"])
    in_order = got[~got.late].set_index(["partition", "offset"])
    first_late = got[got.late].groupby("symbol").size()
    clean_symbols = set(got.symbol) - set(first_late.index)
    for key, r in in_order[in_order.symbol.isin(clean_symbols)].iterrows():
        b = batch.loc[key]
        assert (pd.isna(r.change) and pd.isna(b.change)) or r.change == b.change


def test_ticks_of_one_symbol_are_stepped_in_many_tasks(spark):
    ticks = spark.range(6000).select(
        F.lit("HOT").alias("symbol"),
        F.expr("timestamp_ntz'2025-12-01 14:30:00' + make_dt_interval(0, 0, 0, id)").alias("timestamp"),
        F.col("id").cast("double").alias("price"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") + 1_764_599_400).alias("broker_time"),
    )
    step = TickChangeStep(spark, tempfile.mkdtemp(prefix="hot-"), spark.createDataFrame([("HOT", -1.0)], S.WATCHLIST))
    # So few rows would be put together in one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for upto, batch_id in ((5000, 0), (5000, 0), (6000, 1)):  # 0 is replayed
            step(ticks.where(f"id between {5000 * batch_id} and {upto - 1}"), batch_id)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = step.result()
    assert got.count() == 6000 and got.where("prev_price = price - 1 and not late").count() == 6000
    # Each task writes a file of its own.
    per_file = [r["count"] for r in got.groupBy(F.input_file_name()).count().collect()]
    assert max(per_file) < 3000


def test_bar_landing_lands_each_record_once(spark, sf0001):
    feed = read_table(spark, sf0001, "bar_feed")
    base, topic_dir, names, _ = _staged_topic(spark, feed, parts=3)
    landing = Landing(os.path.join(base, "zone"), os.path.join(base, "q"), os.path.join(base, "ck"))
    _release(base, names, 1)
    land_bars(spark, Topic("b", topic_dir), landing, max_files_per_trigger=1)
    _release(base, names, len(names))
    land_bars(spark, Topic("b", topic_dir), landing, max_files_per_trigger=1)
    land_bars(spark, Topic("b", topic_dir), landing, max_files_per_trigger=1)
    landed = lake.read_landed_bars(spark, landing.zone)
    accepted = MSG.decode_bars(feed)
    assert landed.count() == accepted.count()
    expected = MSG.decode_bars(feed).select(
        *S.STAMPED_BAR_COLUMNS, F.date_format("batch_date", "dd").alias("day")
    )
    assert _rows(landed.select(*S.STAMPED_BAR_COLUMNS, "day").collect()) == _rows(expected.collect())
    rejects = spark.read.parquet(landing.quarantine)
    assert rejects.count() + accepted.count() == feed.count()
    assert rejects.where(F.col("reason").isNull()).count() == 0
    # Microseconds survive the CSV round trip.
    assert landed.agg(F.max(F.unix_micros(F.col("ingestion_time2").cast("timestamp")) % 1000000)).first()[0] > 0


def test_tick_landing_caps_files_and_restarts(spark, sf0001):
    feed = read_table(spark, sf0001, "tick_feed")
    base, topic_dir, names, _ = _staged_topic(spark, feed, parts=2)
    landing = Landing(os.path.join(base, "zone"), os.path.join(base, "q"), os.path.join(base, "ck"))
    _release(base, names, len(names))
    land_ticks(spark, Topic("t", topic_dir), landing, max_rows_per_file=100)
    land_ticks(spark, Topic("t", topic_dir), landing, max_rows_per_file=100)
    landed = lake.read_landed_ticks(spark, landing.zone)
    assert landed.count() == MSG.align_ticks(feed).count()
    per_file = landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 100
    hours = landed.select("hour").distinct().collect()
    assert all(len(r.hour) == 2 for r in hours)


def test_daily_metrics_rerun_replaces_only_its_day(spark, sf0001):
    processed = tempfile.mkdtemp(prefix="processed-")
    landed = read_table(spark, sf0001, "landed_bars")
    days = [r.d for r in landed.select(F.concat_ws("-", "year", "month", "day").alias("d")).distinct().limit(2).collect()]
    for d in days:
        assert daily_metrics_for_day(landed, processed, d)
    before = read_run_metrics(spark, processed, days[1]).count()
    first_day = landed.where(F.concat_ws("-", "year", "month", "day") == days[0])
    dropped = first_day.select("symbol").where(F.col("symbol").isNotNull()).first().symbol
    assert daily_metrics_for_day(landed.where(F.coalesce(F.col("symbol") != dropped, F.lit(True))), processed, days[0])
    assert read_run_metrics(spark, processed, days[0]).where(F.col("symbol") == dropped).count() == 0
    assert read_run_metrics(spark, processed, days[1]).count() == before
    everything = lake.read_daily_metrics(spark, processed)
    assert set(everything.columns) >= {"date", "run_date", "symbol"}
    assert dict(everything.dtypes)["date"] == "date"
    assert not daily_metrics_for_day(landed, processed, "1999-01-01")


def test_published_bars_decode_back(spark, sf0001):
    history = read_table(spark, sf0001, "vendor_history")
    watch = read_table(spark, sf0001, "watchlist")
    selected = select_run_bars(history, watch, "2025-11-03", "2026-01-01", "2026-01-02 06:00:00")
    folder = tempfile.mkdtemp(prefix="bars-topic-")
    topic = Topic("bars", os.path.join(folder, "t"))
    publish(as_messages(bar_messages(selected), "bars", dt.datetime(2026, 1, 2, 6)), topic)
    back = MSG.decode_bars(spark.read.parquet(topic.path)).select(*S.STAMPED_BAR_COLUMNS)
    assert _rows(back.collect()) == _rows(selected.collect())


def brute_minute_bars(valid: pd.DataFrame, allowance=pd.Timedelta(minutes=10)) -> pd.DataFrame:
    arrival = valid.sort_values(["broker_time", "partition", "offset"])
    newest, keep = None, []
    for r in arrival.itertuples():
        keep.append(newest is None or r.timestamp >= newest - allowance)
        newest = r.timestamp if newest is None else max(newest, r.timestamp)
    counted = arrival[np.array(keep)].sort_values(["timestamp", "partition", "offset"]).copy()
    counted["minute"] = counted["timestamp"].dt.floor("min")
    return counted.groupby(["symbol", "minute"]).agg(
        open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"), ticks=("price", "size")
    )


def test_stream_minute_bars_match_brute_force(spark, sf0001):
    feed = read_table(spark, sf0001, "tick_feed")
    base, topic_dir, names, _ = _staged_topic(spark, feed, parts=4)
    step = MinuteBarStream(spark, os.path.join(base, "bars"))

    def run_once():
        stream = TK.valid_ticks(read_topic_stream(spark, Topic("t", topic_dir), max_files_per_trigger=1))
        _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(base, "ck")).trigger(availableNow=True).start())

    _release(base, names, 2)
    run_once()
    _release(base, names, len(names))
    run_once()
    step.close_minutes()
    got = step.result().toPandas().set_index(["symbol", "minute"]).sort_index()
    expected = brute_minute_bars(TK.valid_ticks(feed).toPandas()).sort_index()
    assert len(got) == len(expected)
    assert (got.index == expected.index).all()
    for col in ("open", "high", "low", "close", "ticks"):
        assert (got[col].to_numpy() == expected[col].to_numpy()).all(), col
