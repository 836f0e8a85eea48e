"""Batches that close at a row count or an age, against a plain loop over the records."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest

from helpers import data_dir
from quotelake import schemas as S
from quotelake.operators.messages import align_ticks, quarantine
from quotelake.sources.tables import read_table
from quotelake.streaming.flush import FlushStep

START = dt.datetime(2025, 12, 1, 15, tzinfo=dt.timezone.utc)


def plain_loop(records, max_rows, max_age):
    """Batches of (topic, partition, offset, time) records, as one consumer would cut them."""
    out, buffers = [], {}
    for topic, part, offset, time in sorted(records):
        b = buffers.setdefault((topic, part), {"rows": [], "since": time, "number": 1})
        b["rows"].append((offset, time))
        cause = "rows" if len(b["rows"]) > max_rows else "age" if (time - b["since"]).total_seconds() > max_age else None
        if cause:
            out.append((topic, part, b["number"], cause, len(b["rows"]), b["rows"][0][0], offset, time))
            buffers[topic, part] = {"rows": [], "since": time, "number": b["number"] + 1}
    for (topic, part), b in buffers.items():
        if b["rows"]:
            out.append((topic, part, b["number"], "end", len(b["rows"]), b["rows"][0][0], *b["rows"][-1]))
    return sorted(out)


def records(frame):
    rows = frame.select("topic", "partition", "offset", "broker_time").collect()
    return [tuple(r) for r in rows]


def flushed(step):
    return sorted(tuple(r) for r in step.batches().collect())


def test_stored_topic_is_cut_as_a_plain_loop_cuts_it(spark):
    for folder in ("sf0.001", "odd"):
        feed = read_table(spark, os.path.join(data_dir(), folder), "tick_feed")
        step = FlushStep(spark, tempfile.mkdtemp(prefix="flush-"))
        step(feed, 0)
        expected = plain_loop(records(align_ticks(feed)), 100, 60)
        assert flushed(step) == expected and "age" in {b[3] for b in expected}
        landed = step.ticks().groupBy("topic", "partition", "number").count().collect()
        assert sorted((r.topic, r.partition, r.number, r["count"]) for r in landed) == [(*b[:3], b[4]) for b in expected]
        assert step.rejects().count() == quarantine(feed, "tick").count()


@pytest.fixture(scope="module")
def messages():
    """Made up: bursts and silences on three partitions, some times going back, some rejects."""
    rng = np.random.default_rng(3)
    rows = []
    for part in range(3):
        time = START
        for offset in range(400):
            time += dt.timedelta(seconds=float(rng.choice([0, 0.5, 2, 30, 61, -20], p=[0.4, 0.3, 0.2, 0.05, 0.03, 0.02])))
            value = b"{bad" if rng.random() < 0.1 else json.dumps({"symbol": "A", "price": 1.0}).encode()
            rows.append((b"A", value, "t", part, offset * 3, time, 0))
    return rows


@pytest.mark.parametrize("steps", [1, 6])
def test_micro_batches_and_replays_change_nothing(spark, messages, steps):
    folder = tempfile.mkdtemp(prefix="flush-")
    for number in range(steps):
        part = [m for m in messages if m[4] * steps // 1200 == number]
        batch = spark.createDataFrame(part, S.MESSAGE)
        FlushStep(spark, folder, max_rows=20, max_age_seconds=45)(batch, number)
        if number % 5 == 1:  # the micro-batch runs again after a failure, in a new process
            FlushStep(spark, folder, max_rows=20, max_age_seconds=45)(batch, number)
    step = FlushStep(spark, folder)
    expected = plain_loop(records(align_ticks(spark.createDataFrame(messages, S.MESSAGE))), 20, 45)
    assert {b[3] for b in expected} == {"rows", "age", "end"}
    assert flushed(step) == expected
    landed = step.ticks().groupBy("topic", "partition", "number").count().collect()
    assert sorted((r.topic, r.partition, r.number, r["count"]) for r in landed) == [(*b[:3], b[4]) for b in expected]
