"""The tick archive: the same whichever way its landing days are run."""

import datetime as dt
import glob
import json

import pytest

from quotelake import schemas as S
from quotelake.sinks.tick_archive import archive_rows, archive_ticks, create_tick_archive, read_tick_archive

DAY = dt.datetime(2025, 12, 1, 15, tzinfo=dt.timezone.utc)


def _message(offset, landed_after, tick_after, key="AAAA", price=10.5):
    """A made-up tick message; both times are given in hours."""
    time = (DAY + dt.timedelta(hours=tick_after)).replace(tzinfo=None).isoformat()
    value = json.dumps({"symbol": " aaaa", "price": price, "change": 0.1, "percent_change": 1.0, "volumes": 7, "timestamp": time})
    return (key and key.encode(), value.encode(), "ticks", 0, offset, DAY + dt.timedelta(hours=landed_after), 0)


MESSAGES = [
    _message(0, 0, 0),
    _message(1, 1, 0),  # a copy on the same day
    _message(2, 2, 1, price=0.0),
    _message(3, 24, 0),  # a copy that lands a day later
    _message(4, 25, 2),  # a late tick of the first day
    _message(5, 26, 24),
    _message(6, 49, 2),  # a copy of the late tick
    _message(7, 50, 0, key=None),  # another message, as its key differs
    (b"AAAA", b"{broken", "ticks", 0, 8, DAY, 0),
    (None, None, "ticks", 0, 9, DAY, 0),
]


@pytest.fixture()
def days(spark):
    rows = archive_rows(spark.createDataFrame(MESSAGES, S.MESSAGE)).cache()
    dates = {}
    for r in rows.select("landed_on", "date").distinct().collect():
        dates.setdefault(r["landed_on"], []).append(r["date"])
    yield [(rows.where(rows["landed_on"] == day), dates[day]) for day in sorted(dates)], (rows, sorted(set(sum(dates.values(), []))))
    rows.unpersist()


def test_days_in_turn_at_once_or_twice_give_the_same_archive(spark, days, tmp_path):
    by_day, whole = days
    assert len(by_day) == 3
    runs = {"in_turn": by_day, "at_once": [whole], "twice": [by_day[0], by_day[0], by_day[1], by_day[2], by_day[1]], "all_again": [*by_day, whole]}
    for name, steps in runs.items():
        archive = f"{tmp_path}/{name}"
        create_tick_archive(spark, archive)
        assert read_tick_archive(spark, archive).count() == 0
        for rows, dates in steps:
            archive_ticks(rows, archive, dates)
        found = read_tick_archive(spark, archive).orderBy("offset").collect()
        assert [(r["offset"], r["date"].day, r["symbol"], r["volume"]) for r in found] == [(i, d, "AAAA", 7) for i, d in ((0, 1), (2, 1), (4, 1), (5, 2), (7, 1))]


def test_a_run_leaves_other_days_alone_and_writes_few_files(spark, days, tmp_path):
    by_day, _ = days
    archive = f"{tmp_path}/archive"
    create_tick_archive(spark, archive)
    archive_ticks(by_day[0][0], archive, by_day[0][1])
    archive_ticks(by_day[1][0], archive, by_day[1][1])
    files = set(glob.glob(f"{archive}/date=*/*/*.parquet"))
    assert len(files) == 3  # the first day, its late tick, the second day
    archive_ticks(by_day[2][0], archive, by_day[2][1])
    assert files < set(glob.glob(f"{archive}/date=*/*/*.parquet"))
