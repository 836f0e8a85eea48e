"""Physical plans: shuffles, pushdown and where Python runs."""

import os
import re

import pytest

from helpers import data_dir
from quotelake.jobs import bars as JB
from quotelake.jobs import runs as JRN
from quotelake.jobs import ticks as JT

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapGroupsInPandasWithState")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def _root():
    return os.path.join(data_dir(), "sf0.01")


def test_daily_metrics_shuffle_once_on_symbol_day(spark):
    plan = _plan(JB.daily_metrics(spark, _root()))
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(hashed) == 1 and "symbol" in hashed[0] and "date" in hashed[0]
    assert plan.count("Window [") == 1


def test_date_range_reaches_the_scan(spark):
    plan = _plan(JB.filter_date_range(spark, _root()))
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan).group(1)
    assert "GreaterThanOrEqual(Date" in pushed and "LessThan(Date" in pushed


def test_ingest_day_reaches_the_scan(spark):
    plan = _plan(JB.read_raw_bars(spark, _root(), "2025-12-23"))
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan).group(1)
    for part in ("EqualTo(year,2025)", "EqualTo(month,12)", "EqualTo(day,23)"):
        assert part in pushed


def test_tick_scan_reads_only_needed_columns(spark):
    plan = _plan(JT.ticks_daily_bars(spark, _root()))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "key" not in schema and "timestampType" not in schema and "value" in schema


@pytest.mark.parametrize(
    "job",
    [JT.split_rejects, JT.tick_changes, JT.ticks_daily_bars, JT.minute_bars, JT.out_of_order_ticks,
     JT.ingest_latency_quantiles, JT.dedupe_tick_messages, JT.minute_price_fill, JB.daily_summary, JB.latest_bar_upsert],
)
def test_no_python_in_builtin_jobs(spark, job):
    plan = _plan(job(spark, _root()))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_movers_cut_before_the_shuffle(spark):
    from quotelake.jobs import returns as JR

    plan = _plan(JR.top_movers(spark, os.path.join(data_dir(), "sf0.1")))
    assert "WindowGroupLimit" in plan


def test_live_chain_lands_every_parsed_quote(spark):
    landed = JRN.live_tick_chain(spark, os.path.join(data_dir(), "sf0.001"))
    parsed = JT.parse_quotes(spark, os.path.join(data_dir(), "sf0.001"))
    cols = ["symbol", "price", "change", "percent_change", "volume", "timestamp"]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(landed.select(*cols).collect(), key=key) == sorted(parsed.select(*cols).collect(), key=key)
    assert all(len(r.hour) == 2 and len(r.month) == 2 for r in landed.select("month", "hour").distinct().collect())


def test_command_line_runs_a_job(tmp_path):
    import subprocess
    import sys

    out = tmp_path / "summary"
    proc = subprocess.run(
        [sys.executable, "-m", "quotelake", "daily_summary", os.path.join(data_dir(), "sf0.001"), "--master", "local[2]",
         "--out", str(out)],
        capture_output=True, text=True, timeout=600, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())


@pytest.mark.parametrize(
    "job", [JT.align_tick_schema, JT.tick_partition_keys, JT.ingest_report, JB.decode_bar_messages, JB.bar_partition_keys]
)
def test_each_message_is_parsed_once(spark, job):
    plan = _plan(job(spark, _root()))
    # The typed fields and the values as written, for each scan of a topic.
    assert 0 < plan.count("from_json(") <= 2 * plan.count("_feed.parquet")
