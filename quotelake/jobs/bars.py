"""Jobs over vendor history, the bar topic and the raw bar zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.operators import bars as B
from quotelake.operators import metrics as M
from quotelake.operators import quality as Q
from quotelake.operators import upsert as U
from quotelake.jobs.verdict_sql import verdict_ctes
from quotelake.operators.messages import decode_bars
from quotelake.session import run_folder, written
from quotelake.sinks.keyed_table import create_bar_table, merge_bar_runs
from quotelake.sources import raw_zone
from quotelake.sources.tables import read_table, spread
from quotelake.sources.tables import scan_history as _scan

# Typed raw bar rows as DuckDB states them; shared by the reference queries below.
# NaN is tested through its text form: DuckDB can fold isnan() away using Parquet
# statistics that leave NaN out.
_TYPED_LANDED_BARS_SQL = r"""
typed AS (
  SELECT
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE) END AS date,
    symbol,
    CASE WHEN regexp_full_match(open, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(open) AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(high) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(low) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(close, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(close) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(volume, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
          AND try_cast(trim(volume) AS DECIMAL(38,10)) = floor(try_cast(trim(volume) AS DECIMAL(38,10)))
         THEN CAST(try_cast(trim(volume) AS DECIMAL(38,10)) AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(ingestion_time2, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(ingestion_time2 AS TIMESTAMP) END AS ingestion_time2,
    batch_id,
    CASE WHEN regexp_full_match(batch_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(batch_date AS DATE) END AS batch_date,
    try_cast(year AS INTEGER) AS year, try_cast(month AS INTEGER) AS month, try_cast(day AS INTEGER) AS day,
    source_file
  FROM landed_bars
)"""

SCAN_HISTORY_SQL = "SELECT symbol, Date, Open, High, Low, Close, Volume FROM vendor_history"

NEW_YORK_DAY_SQL = "CAST(timezone('America/New_York', Date) AS DATE)"

FILTER_DATE_RANGE_SQL = f"""
SELECT symbol, Date, Open, High, Low, Close, Volume FROM vendor_history
WHERE Date IS NOT NULL AND {NEW_YORK_DAY_SQL} >= DATE '2025-12-22' AND {NEW_YORK_DAY_SQL} < DATE '2025-12-23'
"""

FILTER_WATCHLIST_SQL = """
SELECT symbol, Date, Open, High, Low, Close, Volume FROM vendor_history v
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.symbol = upper(trim(v.symbol)))
"""

NORMALIZED_BARS_SQL = f"""
SELECT {NEW_YORK_DAY_SQL} AS date, upper(trim(symbol)) AS symbol,
  CASE WHEN CAST(Open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Open END AS open,
  CASE WHEN CAST(High AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE High END AS high,
  CASE WHEN CAST(Low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Low END AS low,
  CASE WHEN CAST(Close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Close END AS close,
  Volume AS volume
FROM vendor_history
"""

STAMPED_BARS_SQL = f"""
SELECT *, TIMESTAMP '2025-12-23 06:00:00' AS ingestion_time2, '20251223060000' AS batch_id,
  DATE '2025-12-23' AS batch_date
FROM ({NORMALIZED_BARS_SQL})
"""

RAW_BARS_SQL = f"WITH {_TYPED_LANDED_BARS_SQL} SELECT * FROM typed"

RAW_BAR_COUNT_SQL = "SELECT count(*) AS rows FROM landed_bars"

_ORDERED_GROUP = """PARTITION BY symbol, date ORDER BY ingestion_time2 ASC NULLS LAST, open ASC NULLS LAST,
  high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"""

DAILY_METRICS_SQL = f"""
WITH {_TYPED_LANDED_BARS_SQL},
m AS (
  SELECT date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date,
    first(open) OVER w AS daily_open, max(high) OVER w AS daily_high, min(low) OVER w AS daily_low,
    CAST(sum(volume) OVER w AS BIGINT) AS daily_volume, first(close) OVER w AS daily_close
  FROM typed WHERE symbol IS NOT NULL AND date IS NOT NULL
  WINDOW w AS ({_ORDERED_GROUP})
)
SELECT *, (daily_close - daily_open) / nullif(daily_open, 0) * 100 AS daily_change FROM m
"""

DAILY_SUMMARY_SQL = f"""
SELECT DISTINCT symbol, date, daily_open, daily_high, daily_low, daily_volume, daily_close, daily_change
FROM ({DAILY_METRICS_SQL})
"""

SUMMARY_PREVIEW_SQL = f"SELECT * FROM ({DAILY_SUMMARY_SQL}) ORDER BY symbol, date LIMIT 5"

BAR_QUARANTINE_SQL = f"""
WITH {_TYPED_LANDED_BARS_SQL},
r AS (
  SELECT source_file, symbol, date, list_filter([
    CASE WHEN symbol IS NULL OR length(symbol) = 0 THEN 'no_symbol' END,
    CASE WHEN date IS NULL THEN 'no_date' END,
    CASE WHEN open IS NULL OR open <= 0 OR high IS NULL OR high <= 0 OR low IS NULL OR low <= 0
           OR close IS NULL OR close <= 0 THEN 'bad_price' END,
    CASE WHEN coalesce(high < low, false) OR coalesce(high < open, false) OR coalesce(high < close, false)
           OR coalesce(low > open, false) OR coalesce(low > close, false) THEN 'bad_range' END,
    CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END
  ], lambda x: x IS NOT NULL) AS rules
  FROM typed
)
SELECT * FROM r WHERE len(rules) > 0
"""


def _landed(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Raw zone rows of one ingest day (all when None); the day filter reaches the scan."""
    return spread(read_table(spark, root, "landed_bars").where(raw_zone.ingest_day_filter(day)))


def _typed_bars(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    return raw_zone.type_raw_bars(_landed(spark, root, day))


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored vendor history for all symbols with its fixed schema."""
    return _scan(spark, root)


def filter_date_range(spark: SparkSession, root: str, start="2025-12-22", end=None) -> DataFrame:
    """Vendor rows whose New York trading day is in [start, end)."""
    return B.filter_date_range(read_table(spark, root, "vendor_history").select(*S.VENDOR_COLUMNS), start, end)


def filter_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Vendor rows of watchlist symbols (symbol compared trimmed and upper-cased)."""
    return B.filter_watchlist(_scan(spark, root), read_table(spark, root, "watchlist"))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor rows as seven-column daily bars."""
    return B.normalize_bars(spread(read_table(spark, root, "vendor_history")))


def stamp_batch(spark: SparkSession, root: str, run_time="2025-12-23 06:00:00") -> DataFrame:
    """Normalised bars stamped with one run's time, batch id and batch date."""
    return B.stamp_batch(B.normalize_bars(spread(read_table(spark, root, "vendor_history"))), run_time)


def read_raw_bars(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Raw bar zone rows of one ingest day (all days by default), typed."""
    cols = [*S.STAMPED_BAR_COLUMNS, "year", "month", "day", "source_file"]
    return _typed_bars(spark, root, day).select(*cols)


def record_count(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Raw bar rows of one ingest day (all days by default): the metrics guard."""
    return M.record_count(read_table(spark, root, "landed_bars").where(raw_zone.ingest_day_filter(day)))


def _metric_input(spark: SparkSession, root: str) -> DataFrame:
    bars = _typed_bars(spark, root).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    return bars.select(*S.STAMPED_BAR_COLUMNS)


def daily_metrics(spark: SparkSession, root: str, close: str = "first") -> DataFrame:
    """Every raw bar row with its symbol-day open, high, low, volume, close, change."""
    return M.daily_metrics(_metric_input(spark, root), close=close)


def daily_summary(spark: SparkSession, root: str, close: str = "first") -> DataFrame:
    """One metrics row per symbol and trading day of the raw bar zone."""
    return M.daily_summary(_metric_input(spark, root), close=close)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First five summary rows by symbol and date."""
    return M.preview(daily_summary(spark, root))


def decode_bar_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bar-topic records as typed stamped bars with their position."""
    return decode_bars(spread(read_table(spark, root, "bar_feed")))


def bar_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ingest-day landing folders of each accepted bar record."""
    bars = decode_bars(spread(read_table(spark, root, "bar_feed")))
    return B.bar_partition_keys(bars).select("topic", "partition", "offset", "batch_date", "year", "month", "day")


def bar_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw bar rows that break bar rules, with every rule each breaks.

    One pass writes the clean rows to ``kept=true`` and the others to ``kept=false``; the
    latter are returned.
    """
    table = f"{run_folder(spark, 'bar_quality')}/bars"
    judged = Q.bar_rule_violations(_typed_bars(spark, root)).withColumn("kept", F.size("rules") == 0)
    judged.write.partitionBy("kept").parquet(table)
    bad = spark.read.schema(judged.schema).parquet(table).where(~F.col("kept"))
    return bad.select("source_file", "symbol", "date", "rules")


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days published with differing values across runs."""
    return Q.bar_revisions(decode_bars(spread(read_table(spark, root, "bar_feed"))))


def latest_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keyed bar table: latest record per symbol and trading day over all runs.

    Each run (batch_id) is reduced to its candidates and merged into a stored table by a
    merge of its own. Only the runs' names and dates reach the driver.
    """
    bars = decode_bars(spread(read_table(spark, root, "bar_feed")))
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    runs = keyed.groupBy(F.col("batch_id").alias("run"), *U.BAR_KEY).agg(
        F.max_by(F.struct(*U.BAR_VALUES), U.bar_rank()).alias("_win"),
        F.max(U.bar_rank()).alias("_rank"),
        F.count(F.lit(1)).alias("versions"),
    )
    base = run_folder(spark, "latest_bars")
    # A merge reads its own run only, from one file unless the run is large.
    runs.hint("rebalance", "run").write.partitionBy("run").parquet(f"{base}/runs")
    runs = spark.read.schema(runs.schema).parquet(f"{base}/runs")
    candidates = runs.drop("run")
    create_bar_table(spark, f"{base}/bars", candidates.schema)
    named = runs.groupBy("run").agg(F.collect_set("date").alias("dates")).orderBy("run").collect()
    merges = [(runs.where(F.col("run").eqNullSafe(F.lit(r.run))).drop("run"), r.dates) for r in named]
    merge_bar_runs(f"{base}/bars", merges)
    return U.finish_bar_table(spark.read.schema(candidates.schema).parquet(f"{base}/bars"))


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The same bars in one aggregation, for jobs that only read them."""
    return U.latest_bar_table(decode_bars(spread(read_table(spark, root, "bar_feed"))))


def watchlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per bar run: watchlist symbols with and without data, and unlisted symbols."""
    return Q.watchlist_coverage(decode_bars(spread(read_table(spark, root, "bar_feed"))), read_table(spark, root, "watchlist"))


def vendor_feed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Vendor closes against the bar feed's latest closes per symbol and day."""
    vendor = B.normalize_bars(spread(read_table(spark, root, "vendor_history")))
    return Q.vendor_feed_reconcile(vendor, latest_bars(spark, root))


# ---- Reference SQL over the bar topic (DuckDB) -----------------------------------------


def _bar_num(field: str) -> str:
    return f"CAST(json_extract_string(txt, '$.{field}') AS DOUBLE)"


BAR_CTES = verdict_ctes("bar_feed", "bar") + f""",
bar_decoded AS (
  SELECT topic, "partition", "offset", "broker_time", nullif(try(decode(key)), '') AS key,
    CAST(json_extract_string(txt, '$.date') AS DATE) AS date, json_extract_string(txt, '$.symbol') AS symbol,
    {_bar_num('open')} AS open, {_bar_num('high')} AS high, {_bar_num('low')} AS low, {_bar_num('close')} AS close,
    CAST({_bar_num('volume')} AS BIGINT) AS volume,
    CAST(json_extract_string(txt, '$.ingestion_time2') AS TIMESTAMP) AS ingestion_time2,
    json_extract_string(txt, '$.batch_id') AS batch_id, CAST(json_extract_string(txt, '$.batch_date') AS DATE) AS batch_date
  FROM bar_verdicts WHERE reason IS NULL
),
latest_bars AS (
  SELECT symbol, date,
    first(open ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS open,
    first(high ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS high,
    first(low ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS low,
    first(close ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS close,
    first(volume ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS volume,
    first(batch_id ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS batch_id,
    first(ingestion_time2 ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS ingestion_time2,
    count(*) AS versions
  FROM bar_decoded WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
)"""

DECODED_BARS_SQL = f"""
WITH {BAR_CTES}
SELECT topic, "partition", "offset", key, date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date
FROM bar_decoded
"""

BAR_FOLDERS_SQL = f"""
WITH {BAR_CTES}
SELECT topic, "partition", "offset", batch_date, strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month,
  strftime(batch_date, '%d') AS day
FROM bar_decoded
"""

LATEST_BARS_SQL = f"WITH {BAR_CTES} SELECT * FROM latest_bars"

BAR_REVISIONS_SQL = f"""
WITH {BAR_CTES}
SELECT symbol, date, count(*) AS records, count(DISTINCT {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) AS versions,
  first(close ORDER BY ingestion_time2 ASC NULLS FIRST, "partition", "offset") AS first_close,
  first(batch_id ORDER BY ingestion_time2 ASC NULLS FIRST, "partition", "offset") AS first_batch_id,
  first(close ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS last_close,
  first(batch_id ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) AS last_batch_id
FROM bar_decoded WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date HAVING count(DISTINCT {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) > 1
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH {BAR_CTES},
w AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
SELECT b.batch_id, min(b.batch_date) AS batch_date, count(*) AS records, count(DISTINCT w.symbol) AS symbols_with_data,
  (SELECT count(*) FROM w) - count(DISTINCT w.symbol) AS symbols_without_data,
  count(DISTINCT CASE WHEN w.symbol IS NULL THEN b.symbol END) AS unlisted_symbols
FROM bar_decoded b LEFT JOIN w ON b.symbol = w.symbol
WHERE b.batch_id IS NOT NULL GROUP BY b.batch_id
"""

VENDOR_FEED_RECONCILE_SQL = f"""
WITH {BAR_CTES}, vendor AS ({NORMALIZED_BARS_SQL})
SELECT v.symbol, v.date, v.close AS vendor_close, f.close AS feed_close, v.close - f.close AS diff,
  coalesce(abs(v.close - f.close) <= 0.005, false) AS matched
FROM vendor v JOIN latest_bars f ON v.symbol = f.symbol AND v.date = f.date
WHERE v.date IS NOT NULL
"""

LANDED_BAR_STREAM_SQL = f"""
WITH {BAR_CTES}
SELECT date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date,
  strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month, strftime(batch_date, '%d') AS day
FROM bar_decoded
"""

# Metrics of one ingest day of the stored raw zone, as the daily job writes them.
INGEST_DAY_METRICS_SQL = f"""
WITH {_TYPED_LANDED_BARS_SQL},
m AS (
  SELECT date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date,
    first(open) OVER w AS daily_open, max(high) OVER w AS daily_high, min(low) OVER w AS daily_low,
    CAST(sum(volume) OVER w AS BIGINT) AS daily_volume, first(close) OVER w AS daily_close
  FROM typed WHERE symbol IS NOT NULL AND date IS NOT NULL AND year = 2025 AND month = 12 AND day = 23
  WINDOW w AS ({_ORDERED_GROUP})
)
SELECT *, (daily_close - daily_open) / nullif(daily_open, 0) * 100 AS daily_change, DATE '2025-12-23' AS run_date FROM m
"""


def published_run_metrics_sql(start: str, end: str, run_time: str) -> str:
    """Metrics of a run that publishes vendor days [start, end) at ``run_time``."""
    stamp = run_time.replace(" ", "T")
    return f"""
WITH vendor AS ({NORMALIZED_BARS_SQL.replace("FROM vendor_history", "FROM vendor_history WHERE Date IS NOT NULL")}),
picked AS (
  SELECT v.* FROM vendor v
  WHERE v.date >= DATE '{start}' AND v.date < DATE '{end}' AND v.symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
),
m AS (
  SELECT date, symbol, open, high, low, close, volume, TIMESTAMP '{stamp}' AS ingestion_time2,
    strftime(TIMESTAMP '{stamp}', '%Y%m%d%H%M%S') AS batch_id, CAST(TIMESTAMP '{stamp}' AS DATE) AS batch_date,
    first(open) OVER w AS daily_open, max(high) OVER w AS daily_high, min(low) OVER w AS daily_low,
    CAST(sum(volume) OVER w AS BIGINT) AS daily_volume, first(close) OVER w AS daily_close
  FROM picked WHERE symbol IS NOT NULL AND date IS NOT NULL
  WINDOW w AS (PARTITION BY symbol, date ORDER BY open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST,
    close ASC NULLS LAST, volume ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT *, (daily_close - daily_open) / nullif(daily_open, 0) * 100 AS daily_change, CAST(TIMESTAMP '{stamp}' AS DATE) AS run_date
FROM m
"""


HISTORICAL_INGEST_RUN_SQL = published_run_metrics_sql("2025-12-22", "2025-12-23", "2025-12-23 06:00:00")
HISTORY_BACKFILL_SQL = published_run_metrics_sql("2025-11-03", "2026-01-01", "2026-01-02 06:00:00")


def run_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per daily bar run: records, ingestion stamps and publish delay to the broker."""
    bars = decode_bars(spread(read_table(spark, root, "bar_feed")), keep_broker_time=True)
    return Q.run_latency_report(bars)


def daily_bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing from each symbol's keyed bars inside its covered span."""
    return Q.daily_bar_gaps(latest_bars(spark, root))


RUN_LATENCY_SQL = f"""
WITH {BAR_CTES}
SELECT batch_id, min(batch_date) AS batch_date, count(*) AS records, min(ingestion_time2) AS first_ingestion,
  max(ingestion_time2) AS last_ingestion,
  avg((epoch_us(broker_time) - epoch_us(ingestion_time2)) / 1000.0) AS avg_delay_ms,
  max((epoch_us(broker_time) - epoch_us(ingestion_time2)) / 1000.0) AS max_delay_ms
FROM bar_decoded WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

DAILY_BAR_GAPS_SQL = f"""
WITH {BAR_CTES},
cal AS (SELECT DISTINCT date FROM latest_bars),
spans AS (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM latest_bars GROUP BY symbol)
SELECT s.symbol, c.date FROM spans s JOIN cal c ON c.date BETWEEN s.first_day AND s.last_day
WHERE NOT EXISTS (SELECT 1 FROM latest_bars b WHERE b.symbol = s.symbol AND b.date = c.date)
"""
