"""Jobs that turn the feeds into data to trust: one bar per day, every version of a bar, a
raw zone without repeats, checks of the quote vendor, and indicators on clean closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs import bars as bar_jobs
from quotelake.jobs import returns as return_jobs
from quotelake.jobs import ticks as tick_jobs
from quotelake.operators import bar_history as H
from quotelake.operators import indicators as I
from quotelake.operators.bars import normalize_bars
from quotelake.operators.messages import decode_bars
from quotelake.operators.quote_checks import check_quotes
from quotelake.operators.quote_checks import quote_staleness as _quote_staleness
from quotelake.operators.quotes import parse_quotes
from quotelake.operators.returns import split_audit as _split_audit
from quotelake.operators.ticks import ticks_daily_bars, valid_ticks
from quotelake.operators.upsert import bar_candidates
from quotelake.plans.daily_run import BAR_TOPIC, heal_bar_table
from quotelake.session import run_folder, written
from quotelake.sinks.lake import read_repaired_zone, write_repaired_zone
from quotelake.sources.raw_zone import read_raw_bars
from quotelake.sources.tables import read_table, spread
from quotelake.sources.topics import Topic


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spread(read_table(spark, root, name))


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value each daily bar has had and when it was the known one, so that a backtest
    sees only what was known on its day."""
    return H.bar_versions(decode_bars(_feed(spark, root, "bar_feed")))


def master_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One trusted bar per symbol and trading day from bar feed, vendor history and ticks."""
    copies = _feed(spark, root, "tick_feed").groupBy("key", "value")
    first = copies.agg(F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first"))
    ticks = valid_ticks(first.select("key", "value", "first.*")).where(F.col("price") > 0)
    vendor = normalize_bars(_feed(spark, root, "vendor_history"))
    return H.master_bars(decode_bars(_feed(spark, root, "bar_feed")), vendor, ticks_daily_bars(ticks))


def raw_zone_repair(spark: SparkSession, root: str) -> DataFrame:
    """The raw bar zone with every bar once, written by ingest day and read back."""
    raw = read_raw_bars(_feed(spark, root, "landed_bars"))
    zone = f"{run_folder(spark, 'repaired_bars')}/zone"
    write_repaired_zone(H.repair_raw_bars(raw), zone)
    return read_repaired_zone(spark, zone)


def missed_bar_backfill(
    spark: SparkSession, root: str, run_time: dt.datetime = dt.datetime(2026, 1, 2, 6)
) -> DataFrame:
    """Daily bars that never reached the feed, published from the vendor history and merged
    into the keyed bar table. Returns the published bars."""
    base = run_folder(spark, "missed_bars")
    candidates = bar_candidates(decode_bars(_feed(spark, root, "bar_feed")))
    candidates.write.partitionBy("date").parquet(f"{base}/bars")
    healed = heal_bar_table(
        f"{base}/bars",
        spark.read.schema(candidates.schema).parquet(f"{base}/bars"),
        normalize_bars(_feed(spark, root, "vendor_history")),
        read_table(spark, root, "watchlist"),
        Topic(BAR_TOPIC, f"{base}/topic"),
        run_time,
    )
    return healed.select("symbol", "date", *healed.columns[2:])


def split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recorded splits without the price jump they should cause, and jumps without a split."""
    return _split_audit(_feed(spark, root, "vendor_history"))


def quote_staleness(spark: SparkSession, root: str) -> DataFrame:
    """How old each symbol's newest quote response is at the end of every session hour."""
    return _quote_staleness(_feed(spark, root, "quote_responses"))


def quote_tick_check(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor quote beside the tick price that prevailed when it was fetched."""
    ticks = written(valid_ticks(_feed(spark, root, "tick_feed")).select("symbol", "timestamp", "partition", "offset", "price"), "ticks")
    return check_quotes(parse_quotes(_feed(spark, root, "quote_responses")), ticks)


def drawdown_report(spark: SparkSession, root: str) -> DataFrame:
    """Growth of a holding in each symbol with dividends reinvested, and its deepest fall."""
    return I.drawdowns(I.adjusted_closes(_feed(spark, root, "vendor_history")))


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, relative strength index and MACD per symbol and trading day."""
    return I.technical_indicators(I.adjusted_closes(_feed(spark, root, "vendor_history")))


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

BAR_VERSIONS_SQL = f"""
WITH {bar_jobs.BAR_CTES},
records AS (
  SELECT * FROM bar_decoded WHERE symbol IS NOT NULL AND date IS NOT NULL AND ingestion_time2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date, ingestion_time2 ORDER BY "partition" DESC, "offset" DESC) = 1
), steps AS (
  SELECT *, {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}} AS bar,
    row_number() OVER (PARTITION BY symbol, date ORDER BY ingestion_time2) AS n
  FROM records
), numbered AS (
  SELECT s.*, sum(CASE WHEN p.n IS NOT NULL AND s.bar IS NOT DISTINCT FROM p.bar THEN 0 ELSE 1 END)
    OVER (PARTITION BY s.symbol, s.date ORDER BY s.n) AS version
  FROM steps s LEFT JOIN steps p ON p.symbol = s.symbol AND p.date = s.date AND p.n = s.n - 1
), versions AS (
  SELECT symbol, date, min(ingestion_time2) AS valid_from, first(bar) AS bar, first(batch_id ORDER BY n) AS batch_id, count(*) AS records
  FROM numbered GROUP BY symbol, date, version
)
SELECT symbol, date, valid_from, lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY valid_from) AS valid_to,
  bar.o AS open, bar.h AS high, bar.l AS low, bar.c AS close, bar.v AS volume, batch_id, records
FROM versions
"""

MASTER_BARS_SQL = f"""
WITH {tick_jobs.TICK_CTES}, {bar_jobs.BAR_CTES.strip()},
feed AS (
  SELECT {tick_jobs.clean_symbol_sql('symbol')} AS name, date, open, high, low, close, volume FROM bar_decoded
  QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY ingestion_time2 DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
), ticks AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS date, first(price ORDER BY "timestamp", "partition", "offset") AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY "timestamp", "partition", "offset") AS close,
    CAST(sum(volume) AS BIGINT) AS volume
  FROM valid_ticks JOIN ({tick_jobs.FIRST_COPIES_SQL}) USING (topic, "partition", "offset")
  WHERE price > 0 GROUP BY ALL
), every AS (
  SELECT 1 AS rank, 'feed' AS source, name AS symbol, date, open, high, low, close, volume FROM feed
  UNION ALL
  SELECT 2, 'vendor', {tick_jobs.clean_symbol_sql('symbol')}, date, open, high, low, close, volume FROM ({bar_jobs.NORMALIZED_BARS_SQL})
  UNION ALL
  SELECT 3, 'ticks', symbol, date, open, high, low, close, volume FROM ticks
), judged AS (
  SELECT symbol, date, rank, source,
    CASE WHEN low > 0 AND open >= low AND close >= low AND high >= greatest(open, close)
      THEN {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}} END AS bar
  FROM every WHERE symbol <> '' AND date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
  UNION ALL
  SELECT symbol, date, rank, source, NULL FROM every
  WHERE symbol <> '' AND date IS NOT NULL AND (open IS NULL OR close IS NULL)
), agreed AS (
  SELECT symbol, date, rank, source, CASE WHEN count(DISTINCT bar) = 1 THEN any_value(bar) END AS bar FROM judged GROUP BY ALL
)
SELECT symbol, date, first(source ORDER BY rank) FILTER (WHERE bar IS NOT NULL) AS source,
  first(bar.o ORDER BY rank) FILTER (WHERE bar IS NOT NULL) AS open, first(bar.h ORDER BY rank) FILTER (WHERE bar IS NOT NULL) AS high,
  first(bar.l ORDER BY rank) FILTER (WHERE bar IS NOT NULL) AS low, first(bar.c ORDER BY rank) FILTER (WHERE bar IS NOT NULL) AS close,
  first(bar.v ORDER BY rank) FILTER (WHERE bar IS NOT NULL) AS volume, CAST(count(bar) AS INTEGER) AS usable_sources
FROM agreed GROUP BY symbol, date
"""

REPAIRED_BARS_SQL = f"""
SELECT coalesce(batch_date, min(try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE))) AS ingest_date,
  date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date,
  count(*) AS copies, count(DISTINCT source_file) AS files
FROM ({bar_jobs.RAW_BARS_SQL})
GROUP BY date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date
"""

QUOTE_TICK_CHECK_SQL = f"""
WITH {tick_jobs.TICK_CTES},
t AS (
  SELECT symbol, "timestamp" AS at, last(price ORDER BY "partition", "offset") AS price FROM valid_ticks WHERE price > 0 GROUP BY ALL
), q AS (
  SELECT {tick_jobs.clean_symbol_sql('symbol')} AS symbol, "timestamp" AS at, price FROM ({tick_jobs.PARSED_QUOTES_SQL})
)
SELECT q.symbol, q.at AS fetched_at, q.price AS quote_price, t.price AS tick_price,
  (epoch_us(q.at) - epoch_us(t.at)) / 1e6 AS tick_age_s, (q.price - t.price) / t.price * 100 AS diff_pct
FROM q ASOF LEFT JOIN t ON q.symbol = t.symbol AND q.at >= t.at
"""

DRAWDOWNS_SQL = """
WITH days AS (
  SELECT upper(trim(symbol)) AS name, CAST(timezone('America/New_York', Date) AS DATE) AS day,
    CASE WHEN min(Close) FILTER (WHERE NOT isnan(Close)) = max(Close) FILTER (WHERE NOT isnan(Close))
      THEN max(Close) FILTER (WHERE NOT isnan(Close)) END AS close,
    max(Stock_Splits) FILTER (WHERE Stock_Splits <> 0) AS split,
    coalesce(max(Dividends) FILTER (WHERE NOT isnan(Dividends)), 0) AS dividend
  FROM vendor_history WHERE Date IS NOT NULL GROUP BY ALL
), factors AS (
  SELECT *, coalesce(product(split) OVER (PARTITION BY name ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM days
), paid AS (
  SELECT *, close / factor AS a, sum(dividend / factor) OVER (PARTITION BY name ORDER BY day) AS so_far FROM factors
), steps AS (
  SELECT name, day, coalesce((a + so_far - lag(so_far) OVER w) / lag(a) OVER w, 1.0) AS step
  FROM paid WHERE close > 0 WINDOW w AS (PARTITION BY name ORDER BY day)
), grown AS (
  SELECT name, day, exp(sum(ln(step)) OVER (PARTITION BY name ORDER BY day)) AS value FROM steps
), topped AS (
  SELECT *, max(value) OVER (PARTITION BY name ORDER BY day) AS top FROM grown
), falls AS (
  SELECT name, count(*) AS days, last(value ORDER BY day) AS growth, min(value / top - 1) AS fall FROM topped GROUP BY name
), troughs AS (
  SELECT f.name, min(t.day) AS trough, first(t.top ORDER BY t.day) AS height
  FROM falls f JOIN topped t ON t.name IS NOT DISTINCT FROM f.name AND t.value / t.top - 1 <= f.fall + 1e-9
  WHERE f.fall < -1e-9 GROUP BY f.name
)
SELECT f.name AS symbol, any_value(f.days) AS days, any_value(f.growth) AS growth,
  CASE WHEN any_value(f.fall) < -1e-9 THEN any_value(f.fall) ELSE 0.0 END AS max_drawdown,
  min(t.day) FILTER (WHERE t.day < r.trough AND t.value >= r.height * (1 - 1e-9)) AS peak_date,
  any_value(r.trough) AS trough_date,
  min(t.day) FILTER (WHERE t.day > r.trough AND t.value >= r.height * (1 - 1e-9)) AS recovered_date
FROM falls f JOIN topped t ON t.name IS NOT DISTINCT FROM f.name LEFT JOIN troughs r ON r.name IS NOT DISTINCT FROM f.name
GROUP BY f.name
"""


_SOUND = "low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high"

MISSED_BARS_SQL = f"""
WITH feed AS ({bar_jobs.LATEST_BARS_SQL}), vendor AS (
  SELECT symbol, date, {{'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}} AS bar
  FROM ({bar_jobs.NORMALIZED_BARS_SQL}) WHERE {_SOUND} AND symbol IN (SELECT symbol FROM watchlist)
), days AS (
  SELECT symbol, date, any_value(bar) AS bar FROM vendor
  WHERE date BETWEEN (SELECT min(date) FROM feed) AND (SELECT max(date) FROM feed)
  GROUP BY symbol, date HAVING count(DISTINCT bar) = 1
)
SELECT symbol, date, bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close, bar.volume AS volume,
  TIMESTAMP '2026-01-02 06:00:00' AS ingestion_time2, '20260102060000' AS batch_id, DATE '2026-01-02' AS batch_date
FROM days WHERE (symbol, date) NOT IN (SELECT (upper(trim(symbol)), date) FROM feed WHERE {_SOUND})
"""

SPLIT_AUDIT_SQL = f"""
WITH closes AS (SELECT symbol, date, close FROM ({return_jobs.DAILY_RETURNS_SQL})), splits AS (
  SELECT upper(trim(symbol)) AS symbol, CAST(timezone('America/New_York', Date) AS DATE) AS date, max(Stock_Splits) AS split
  FROM vendor_history WHERE Date IS NOT NULL AND Stock_Splits > 0 AND NOT isnan(Stock_Splits) GROUP BY ALL
), pairs AS (
  SELECT symbol, lag(date) OVER w AS prev_date, date, lag(close) OVER w AS prev_close, close
  FROM closes WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
), checked AS (
  SELECT p.*, prev_close / close AS price_ratio, coalesce((
    SELECT product(split) FROM splits s WHERE s.symbol = p.symbol AND s.date > p.prev_date AND s.date <= p.date), 1.0) AS recorded
  FROM pairs p WHERE prev_date IS NOT NULL
), far AS (
  SELECT *, greatest(price_ratio, recorded) / least(price_ratio, recorded) AS off, greatest(price_ratio, 1) / least(price_ratio, 1) AS moved
  FROM checked
)
SELECT symbol, prev_date, date, prev_close, close, price_ratio, recorded,
  CASE WHEN recorded = 1 THEN 'unrecorded' WHEN off > 1.25 AND moved > 1.25 THEN 'mismatch'
    WHEN off <= moved THEN 'confirmed' ELSE 'no_jump' END AS finding
FROM far WHERE recorded <> 1 OR moved >= 1.75
"""
