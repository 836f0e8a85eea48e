"""Jobs over the tick topic and stored quote responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import utc_wall_clock
from quotelake.jobs import bars as bar_jobs
from quotelake.operators import messages as MSG
from quotelake.operators import quality as Q
from quotelake.operators import quotes as QT
from quotelake.operators import ticks as TK
from quotelake.operators import upsert as U
from quotelake.jobs.verdict_sql import verdict_ctes
from quotelake.session import run_folder, written
from quotelake.sinks.tick_archive import STORED_TICK, archive_rows, archive_ticks, create_tick_archive, read_tick_archive
from quotelake.sources.tables import read_table, spread


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "tick_feed"))


def _bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "bar_feed"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return TK.valid_ticks(_feed(spark, root))


def _stored_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks as a narrow written table, for jobs whose plans read them more than
    once: the messages are parsed once."""
    ticks = _valid(spark, root).select("partition", "offset", "symbol", "price", "timestamp", "broker_time")
    return written(ticks, "ticks")


def parse_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Stored quote responses flattened into ticks; unreadable responses dropped."""
    return QT.parse_quotes(spread(read_table(spark, root, "quote_responses")))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed quote ticks as tick-topic messages (key = symbol, value = JSON)."""
    return QT.encode_quote_ticks(parse_quotes(spark, root)).select("symbol", "timestamp", "key", "value")


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every tick-topic record decoded into the superset of both tick shapes."""
    return MSG.decode_ticks(_feed(spark, root)).drop("status", "reason")


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or rejected, with the reason, for every tick and bar record."""
    return MSG.split_rejects(_feed(spark, root), _bar_feed(spark, root))


def align_tick_schema(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ticks of both shapes in one column set, volumes folded into volume."""
    return MSG.align_ticks(_feed(spark, root)).drop("broker_time")


def tick_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ingest-hour landing folders (broker time, UTC) of each accepted tick."""
    ticks = MSG.align_ticks(_feed(spark, root))
    wall = utc_wall_clock(F.col("broker_time"))
    return ticks.select(
        "topic",
        "partition",
        "offset",
        F.date_format(wall, "yyyy").alias("year"),
        F.date_format(wall, "MM").alias("month"),
        F.date_format(wall, "dd").alias("day"),
        F.date_format(wall, "HH").alias("hour"),
    )


def tick_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tick-to-tick change and percent change per symbol, first tick against its seed."""
    return TK.tick_changes(_stored_ticks(spark, root), read_table(spark, root, "watchlist"))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable and failed tick messages per key symbol, with watchlist symbols lacking data."""
    return Q.ingest_report(_feed(spark, root), read_table(spark, root, "watchlist"))


def ticks_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars per symbol rolled up from the ticks."""
    return TK.ticks_daily_bars(_valid(spark, root))


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from the ticks."""
    return TK.minute_bars(_valid(spark, root))


def hourly_tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks and volume per symbol and hour of tick time."""
    return TK.hourly_tick_counts(_valid(spark, root))


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average tick price per symbol and day."""
    return TK.daily_vwap(_valid(spark, root))


def intraday_extreme_times(spark: SparkSession, root: str) -> DataFrame:
    """When each symbol first reached its daily high and low."""
    return TK.intraday_extreme_times(_valid(spark, root))


def out_of_order_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that arrived after a newer tick of the same symbol, with their lateness."""
    return TK.out_of_order_ticks(_stored_ticks(spark, root))


def tick_feed_gaps(spark: SparkSession, root: str, threshold_seconds: float = 300) -> DataFrame:
    """Silent stretches of more than ``threshold_seconds`` in each symbol-day."""
    return TK.tick_feed_gaps(_stored_ticks(spark, root), threshold_seconds)


def tick_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Ticks with a non-positive price or a jump above ten percent."""
    return TK.tick_outliers(_stored_ticks(spark, root))


def minute_price_fill(spark: SparkSession, root: str) -> DataFrame:
    """Last-known price per symbol for every session minute of its span."""
    return TK.minute_price_fill(_stored_ticks(spark, root))


def dedupe_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """First copy of every identical tick message, with the number of copies."""
    return U.dedupe_messages(_feed(spark, root))


def tick_archive(spark: SparkSession, root: str) -> DataFrame:
    """Clean ticks by trading day, added by one run for each day on which ticks landed."""
    base = run_folder(spark, "tick_archive")
    archive_rows(_feed(spark, root)).write.partitionBy("landed_on").parquet(f"{base}/landed")
    create_tick_archive(spark, f"{base}/archive")
    landed = spark.read.schema(STORED_TICK).parquet(f"{base}/landed")
    runs = landed.groupBy("landed_on").agg(F.collect_set("date").alias("dates")).orderBy("landed_on").collect()
    for run in runs:
        archive_ticks(landed.where(F.col("landed_on") == run["landed_on"]), f"{base}/archive", run["dates"])
    return read_tick_archive(spark, f"{base}/archive")


def distinct_symbols_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct ticking symbols per day."""
    return TK.distinct_symbols_approx(_valid(spark, root))


def tick_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of each symbol's percent changes."""
    return TK.tick_change_quantiles(tick_changes(spark, root))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail of broker-minus-tick delay per arrival hour."""
    return TK.ingest_latency_quantiles(_valid(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per topic and reason with their share of the topic."""
    return Q.reject_reason_counts(split_rejects(spark, root))


def bar_tick_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Published daily bar closes against the last tick price of the same day."""
    return Q.bar_tick_reconcile(bar_jobs.latest_bars(spark, root), ticks_daily_bars(spark, root))


def ewma_prices(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each symbol's tick price."""
    return TK.ewma_prices(_valid(spark, root), alpha)


# ---- Reference SQL (DuckDB) ------------------------------------------------------------
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
# As SQL text: the ASCII side holds a single quote, doubled inside the literal.
_ASCII = ("".join(chr(c) for c in range(0x21, 0x7F)) + " ").replace("'", "''")


def clean_symbol_sql(symbol: str) -> str:
    """SQL for a ticker with full-width forms folded, trimmed and upper-cased."""
    return f"upper(regexp_replace(translate({symbol}, '{_FULLWIDTH}', '{_ASCII}'), '^\\s+|\\s+$', '', 'g'))"


def _nnum(field: str) -> str:
    return f"CAST(json_extract_string(txt, '$.{field}') AS DOUBLE)"


TICK_CTES = verdict_ctes("tick_feed", "tick") + f""",
tick_decoded AS (
  SELECT topic, "partition", "offset", broker_time, nullif(try(decode(key)), '') AS key, reason,
    json_extract_string(txt, '$.symbol') AS symbol,
    {_nnum('price')} AS price, {_nnum('change')} AS change, {_nnum('percent_change')} AS percent_change,
    CAST({_nnum('volume')} AS BIGINT) AS volume, CAST({_nnum('volumes')} AS BIGINT) AS volumes,
    CAST(json_extract_string(txt, '$.timestamp') AS TIMESTAMP) AS "timestamp",
    CAST(json_extract_string(txt, '$.price') AS DECIMAL(20, 8)) AS price_dec
  FROM tick_verdicts WHERE reason IS NULL
),
valid_ticks AS (
  SELECT topic, "partition", "offset", broker_time,
    {clean_symbol_sql('symbol')} AS symbol,
    price, price_dec, coalesce(volume, volumes) AS volume, "timestamp"
  FROM tick_decoded WHERE price IS NOT NULL AND "timestamp" IS NOT NULL
)"""

TICK_VERDICTS_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')}
SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM tick_verdicts
"""

ALIGNED_TICKS_SQL = f"""
WITH {TICK_CTES}
SELECT topic, "partition", "offset", symbol, price, change, percent_change, coalesce(volume, volumes) AS volume, "timestamp"
FROM tick_decoded
"""

TICK_FOLDERS_SQL = f"""
WITH {TICK_CTES}
SELECT topic, "partition", "offset",
  strftime(broker_time AT TIME ZONE 'UTC', '%Y') AS year, strftime(broker_time AT TIME ZONE 'UTC', '%m') AS month,
  strftime(broker_time AT TIME ZONE 'UTC', '%d') AS day, strftime(broker_time AT TIME ZONE 'UTC', '%H') AS hour
FROM tick_decoded
"""

_TICK_ORDER_SQL = '"timestamp", "partition", "offset"'

TICK_CHANGES_SQL = f"""
WITH {TICK_CTES},
stepped AS (
  SELECT v.*, lag(price) OVER w AS prev, lag(price_dec) OVER w AS prev_dec
  FROM valid_ticks v WINDOW w AS (PARTITION BY symbol ORDER BY {_TICK_ORDER_SQL})
),
seeded AS (
  SELECT s.*, coalesce(s.prev, w.seed_price) AS prev_price,
    coalesce(s.prev_dec, CAST(CAST(w.seed_price AS VARCHAR) AS DECIMAL(20, 8))) AS q
  FROM stepped s LEFT JOIN watchlist w ON w.symbol = s.symbol
),
changed AS (
  SELECT *, round(price_dec - q, 2) AS d FROM seeded
)
SELECT "partition", "offset", symbol, price, "timestamp", prev_price, CAST(d AS DOUBLE) AS change,
  CASE WHEN q IS NULL OR q = 0 THEN NULL ELSE
    CAST(sign(CAST(d * 100 AS HUGEINT)) * sign(CAST(q * 100000000 AS HUGEINT))
      * ((2 * abs(CAST(d * 100 AS HUGEINT)) * 10000000000 + abs(CAST(q * 100000000 AS HUGEINT)))
         // (2 * abs(CAST(q * 100000000 AS HUGEINT)))) AS DOUBLE) / 100 END AS percent_change
FROM changed
"""


def _ohlcv_sql(group: str) -> str:
    return f"""
WITH {TICK_CTES}
SELECT symbol, {group},
  first(price ORDER BY {_TICK_ORDER_SQL}) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY {_TICK_ORDER_SQL}) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
FROM valid_ticks GROUP BY ALL
"""


TICK_DAILY_BARS_SQL = _ohlcv_sql('CAST("timestamp" AS DATE) AS date')
TICK_MINUTE_BARS_SQL = _ohlcv_sql("date_trunc('minute', \"timestamp\") AS minute")

HOURLY_TICK_COUNTS_SQL = f"""
WITH {TICK_CTES}
SELECT symbol, date_trunc('hour', "timestamp") AS hour, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume
FROM valid_ticks GROUP BY ALL
"""

DAILY_VWAP_SQL = f"""
WITH {TICK_CTES}
SELECT symbol, CAST("timestamp" AS DATE) AS date, CAST(sum(volume) FILTER (WHERE volume > 0) AS BIGINT) AS volume,
  sum(price * volume) FILTER (WHERE volume > 0) / sum(volume) FILTER (WHERE volume > 0) AS vwap
FROM valid_ticks GROUP BY ALL
"""

INTRADAY_EXTREME_TIMES_SQL = f"""
WITH {TICK_CTES}
SELECT symbol, CAST("timestamp" AS DATE) AS date,
  max(price) AS high, first("timestamp" ORDER BY price DESC, {_TICK_ORDER_SQL}) AS high_time,
  min(price) AS low, first("timestamp" ORDER BY price ASC, {_TICK_ORDER_SQL}) AS low_time
FROM valid_ticks GROUP BY ALL
"""

FIRST_COPIES_SQL = """
SELECT first(topic ORDER BY "timestamp", "partition", "offset") AS topic,
  first("partition" ORDER BY "timestamp", "partition", "offset") AS "partition",
  first("offset" ORDER BY "timestamp", "partition", "offset") AS "offset", count(*) AS copies
FROM tick_feed GROUP BY key, value
"""

TICK_ARCHIVE_SQL = f"""
WITH first_ticks AS (
  SELECT * FROM tick_feed
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1
), {TICK_CTES.replace("tick_feed", "first_ticks")}
SELECT CAST("timestamp" AS DATE) AS date, {clean_symbol_sql('symbol')} AS symbol, "timestamp", price, change, percent_change,
  coalesce(volume, volumes) AS volume, broker_time AS landed_at, topic, "partition", "offset"
FROM tick_decoded WHERE price IS NOT NULL AND "timestamp" IS NOT NULL
"""

OUT_OF_ORDER_TICKS_SQL = f"""
WITH {TICK_CTES},
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY symbol ORDER BY broker_time, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior
  FROM valid_ticks
)
SELECT "partition", "offset", symbol, "timestamp", max_prior, CAST(epoch_us(max_prior) - epoch_us("timestamp") AS BIGINT) AS lateness_us
FROM p WHERE "timestamp" < max_prior
"""

TICK_FEED_GAPS_SQL = f"""
WITH {TICK_CTES},
t AS (SELECT DISTINCT symbol, CAST("timestamp" AS DATE) AS d, "timestamp" FROM valid_ticks),
g AS (SELECT symbol, lag("timestamp") OVER (PARTITION BY symbol, d ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end FROM t)
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 300
"""

TICK_OUTLIERS_SQL = f"""
WITH {TICK_CTES},
s AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY {_TICK_ORDER_SQL}) AS prev_price FROM valid_ticks)
SELECT "partition", "offset", symbol, "timestamp", price, prev_price,
  CASE WHEN prev_price > 0 THEN (price - prev_price) / prev_price END AS jump
FROM s WHERE price <= 0 OR prev_price <= 0 OR abs(price - prev_price) > 0.10 * prev_price
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')}, {verdict_ctes('bar_feed', 'bar')},
v AS (SELECT topic, reason FROM tick_verdicts UNION ALL SELECT topic, reason FROM bar_verdicts),
c AS (SELECT topic, reason, count(*) AS records FROM v GROUP BY ALL)
SELECT topic, reason, records, records / sum(records) OVER (PARTITION BY topic) AS share
FROM c QUALIFY reason IS NOT NULL
"""

INGEST_REPORT_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')},
k AS (SELECT upper(regexp_replace(nullif(try(decode(key)), ''), '^\\s+|\\s+$', '', 'g')) AS symbol, reason FROM tick_verdicts),
c AS (SELECT symbol, count(*) FILTER (WHERE reason IS NULL) AS good, count(*) FILTER (WHERE reason IS NOT NULL) AS failed FROM k GROUP BY symbol),
w AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
SELECT coalesce(c.symbol, w.symbol) AS symbol, w.symbol IS NOT NULL AS on_watchlist,
  coalesce(good, 0) AS good, coalesce(failed, 0) AS failed, coalesce(good, 0) > 0 AS has_data
FROM c FULL OUTER JOIN w ON c.symbol = w.symbol
"""

PARSED_QUOTES_SQL = r"""
WITH q AS (
  SELECT CASE WHEN json_valid(body) AND json_type(body, '$."Global Quote"') = 'OBJECT' THEN json_extract(body, '$."Global Quote"') END AS g,
    fetched_at
  FROM quote_responses
), f AS (
  SELECT json_extract_string(g, '$."01. symbol"') AS symbol, json_extract_string(g, '$."05. price"') AS p,
    json_extract_string(g, '$."09. change"') AS c, trim(json_extract_string(g, '$."10. change percent"'), '%') AS pc,
    json_extract_string(g, '$."06. volume"') AS v, fetched_at
  FROM q WHERE g IS NOT NULL
), t AS (
  SELECT symbol,
    CASE WHEN regexp_full_match(p, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(p) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(c, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(c) AS DOUBLE) END AS change,
    CASE WHEN regexp_full_match(pc, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(pc) AS DOUBLE) END AS percent_change,
    CASE WHEN regexp_full_match(v, '\s*[+-]?\d+\s*') THEN CAST(trim(v) AS BIGINT) END AS volume,
    fetched_at AS "timestamp"
  FROM f
)
SELECT * FROM t
WHERE symbol IS NOT NULL AND price IS NOT NULL AND change IS NOT NULL AND percent_change IS NOT NULL AND volume IS NOT NULL
  AND "timestamp" IS NOT NULL
"""

SPLIT_REJECTS_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')}, {verdict_ctes('bar_feed', 'bar')}
SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM tick_verdicts
UNION ALL
SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM bar_verdicts
"""

BAR_TICK_RECONCILE_SQL = f"""
WITH {TICK_CTES}, {bar_jobs.BAR_CTES.strip()},
day_ticks AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS date, last(price ORDER BY {_TICK_ORDER_SQL}) AS tick_close
  FROM valid_ticks GROUP BY ALL
)
SELECT b.symbol, b.date, b.close AS bar_close, t.tick_close, b.close - t.tick_close AS diff,
  CASE WHEN b.close <> 0 THEN abs(b.close - t.tick_close) / b.close * 100 END AS abs_pct
FROM latest_bars b JOIN day_ticks t ON b.symbol = t.symbol AND b.date = t.date
"""

LANDED_TICK_STREAM_SQL = f"""
WITH {TICK_CTES}
SELECT symbol, price, change, percent_change, coalesce(volume, volumes) AS volume, "timestamp",
  strftime(broker_time AT TIME ZONE 'UTC', '%Y') AS year, strftime(broker_time AT TIME ZONE 'UTC', '%m') AS month,
  strftime(broker_time AT TIME ZONE 'UTC', '%d') AS day, strftime(broker_time AT TIME ZONE 'UTC', '%H') AS hour
FROM tick_decoded
"""

LATEST_QUOTES_SQL = f"""
WITH {TICK_CTES}
SELECT symbol, last(price ORDER BY {_TICK_ORDER_SQL}) AS price, last(volume ORDER BY {_TICK_ORDER_SQL}) AS volume,
  max("timestamp") AS "timestamp", last("partition" ORDER BY {_TICK_ORDER_SQL}) AS "partition",
  last("offset" ORDER BY {_TICK_ORDER_SQL}) AS "offset"
FROM valid_ticks GROUP BY symbol
"""

STREAM_TICK_DEDUPE_SQL = """
SELECT first(topic ORDER BY "timestamp", "partition", "offset") AS topic,
  first("partition" ORDER BY "timestamp", "partition", "offset") AS "partition",
  first("offset" ORDER BY "timestamp", "partition", "offset") AS "offset", key, value
FROM tick_feed GROUP BY key, value
"""

STREAM_REJECT_COUNTS_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')}, {verdict_ctes('bar_feed', 'bar')},
v AS (SELECT topic, broker_time, reason FROM tick_verdicts UNION ALL SELECT topic, broker_time, reason FROM bar_verdicts)
SELECT topic, date_trunc('hour', broker_time AT TIME ZONE 'UTC') AS hour,
  CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, count(*) AS records
FROM v GROUP BY ALL
"""

HEAVY_SYMBOLS_SQL = f"""
WITH {TICK_CTES},
c AS (
  SELECT upper(regexp_replace(translate(symbol, '{_FULLWIDTH}', '{_ASCII}'), '^\\s+|\\s+$', '', 'g')) AS symbol, count(*) AS est_records
  FROM tick_decoded WHERE symbol IS NOT NULL GROUP BY 1
)
SELECT symbol, est_records, est_records / sum(est_records) OVER () AS share FROM c QUALIFY share >= 0.01
"""

STREAM_TICK_CHANGES_SQL = f"""
WITH {TICK_CTES},
arrived AS (
  SELECT *, max("timestamp") OVER (PARTITION BY symbol ORDER BY broker_time, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM valid_ticks
),
flagged AS (SELECT *, coalesce("timestamp" <= newest_before, false) AS late FROM arrived),
in_order AS (
  SELECT "partition", "offset", lag(price) OVER w AS prev, lag(price_dec) OVER w AS prev_dec
  FROM flagged WHERE NOT late WINDOW w AS (PARTITION BY symbol ORDER BY broker_time, "partition", "offset")
),
seeded AS (
  SELECT f.*, CASE WHEN NOT f.late THEN coalesce(o.prev, w.seed_price) END AS prev_price,
    CASE WHEN NOT f.late THEN coalesce(o.prev_dec, CAST(CAST(w.seed_price AS VARCHAR) AS DECIMAL(20, 8))) END AS q
  FROM flagged f LEFT JOIN in_order o ON f."partition" = o."partition" AND f."offset" = o."offset"
  LEFT JOIN watchlist w ON w.symbol = f.symbol
),
changed AS (SELECT *, round(price_dec - q, 2) AS d FROM seeded)
SELECT "partition", "offset", symbol, price, "timestamp", prev_price, CAST(d AS DOUBLE) AS change,
  CASE WHEN q IS NULL OR q = 0 THEN NULL ELSE
    CAST(sign(CAST(d * 100 AS HUGEINT)) * sign(CAST(q * 100000000 AS HUGEINT))
      * ((2 * abs(CAST(d * 100 AS HUGEINT)) * 10000000000 + abs(CAST(q * 100000000 AS HUGEINT)))
         // (2 * abs(CAST(q * 100000000 AS HUGEINT)))) AS DOUBLE) / 100 END AS percent_change,
  late
FROM changed
"""

STREAM_MINUTE_BARS_SQL = f"""
WITH {TICK_CTES},
arrived AS (
  SELECT *, max("timestamp") OVER (ORDER BY broker_time, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM valid_ticks
),
counted AS (SELECT * FROM arrived WHERE newest_before IS NULL OR "timestamp" >= newest_before - INTERVAL 10 MINUTE)
SELECT symbol, date_trunc('minute', "timestamp") AS minute,
  first(price ORDER BY {_TICK_ORDER_SQL}) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY {_TICK_ORDER_SQL}) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
FROM counted GROUP BY ALL
"""


def _typed_field(field: str, kind: str, src: str = "obj") -> str:
    """A JSON field as its column type; null when absent or of another JSON type."""
    jt = f"json_type({src}, '$.{field}')"
    text = f"json_extract_string({src}, '$.{field}')"
    if kind == "string":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN {text} END"
    if kind == "double":
        return f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST({text} AS DOUBLE) END"
    if kind == "long":
        return (
            f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND CAST({text} AS DOUBLE) = floor(CAST({text} AS DOUBLE)) "
            f"THEN CAST(CAST({text} AS DOUBLE) AS BIGINT) END"
        )
    return (
        f"CASE WHEN {jt} = 'VARCHAR' AND regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"THEN try_cast({text} AS TIMESTAMP) END"
    )


DECODED_TICKS_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')},
objects AS (SELECT *, CASE WHEN json_type(txt) = 'OBJECT' THEN txt END AS obj FROM tick_raw)
SELECT topic, "partition", "offset", nullif(try(decode(key)), '') AS key,
  {_typed_field('symbol', 'string')} AS symbol,
  {_typed_field('price', 'double')} AS price,
  {_typed_field('change', 'double')} AS change,
  {_typed_field('percent_change', 'double')} AS percent_change,
  {_typed_field('volume', 'long')} AS volume,
  {_typed_field('volumes', 'long')} AS volumes,
  {_typed_field('timestamp', 'time')} AS "timestamp",
  broker_time
FROM objects
"""

MINUTE_PRICE_FILL_SQL = f"""
WITH {TICK_CTES},
per_minute AS (
  SELECT symbol, date_trunc('minute', "timestamp") AS minute, last(price ORDER BY {_TICK_ORDER_SQL}) AS last_in_minute,
    count(*) AS ticks
  FROM valid_ticks GROUP BY ALL
),
spans AS (SELECT symbol, min(minute) AS first_minute, max(minute) AS last_minute FROM per_minute GROUP BY symbol),
days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS d FROM valid_ticks),
session_minutes AS (
  SELECT CAST(d AS TIMESTAMP) + INTERVAL 870 MINUTE + to_minutes(CAST(m AS BIGINT)) AS minute
  FROM days, range(0, 390) r(m)
),
grid AS (
  SELECT s.symbol, g.minute FROM spans s JOIN session_minutes g ON g.minute BETWEEN s.first_minute AND s.last_minute
),
events AS (
  SELECT coalesce(g.symbol, p.symbol) AS symbol, coalesce(g.minute, p.minute) AS minute, g.symbol IS NOT NULL AS in_grid,
    p.last_in_minute, coalesce(p.ticks, 0) AS ticks
  FROM grid g FULL OUTER JOIN per_minute p ON g.symbol = p.symbol AND g.minute = p.minute
)
SELECT symbol, minute, last(last_in_minute IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_price, ticks, ticks = 0 AS filled
FROM events QUALIFY in_grid
"""


def tick_bar_vwap_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Daily bar close and volume against the day's tick VWAP and tick volume."""
    return Q.vwap_reconcile(bar_jobs.latest_bars(spark, root), daily_vwap(spark, root))


TICK_BAR_VWAP_RECONCILE_SQL = f"""
WITH {TICK_CTES}, {bar_jobs.BAR_CTES.strip()},
v AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS date, CAST(sum(volume) FILTER (WHERE volume > 0) AS BIGINT) AS tick_volume,
    sum(price * volume) FILTER (WHERE volume > 0) / sum(volume) FILTER (WHERE volume > 0) AS vwap
  FROM valid_ticks GROUP BY ALL
)
SELECT b.symbol, b.date, b.close AS bar_close, v.vwap,
  CASE WHEN v.vwap <> 0 THEN (b.close - v.vwap) / v.vwap * 100 END AS gap_pct,
  b.volume AS bar_volume, v.tick_volume,
  coalesce(abs(CASE WHEN v.vwap <> 0 THEN (b.close - v.vwap) / v.vwap * 100 END) <= 1.0, false) AS within
FROM latest_bars b JOIN v ON b.symbol = v.symbol AND b.date = v.date
"""

PRICE_ALERTS_SQL = f"""
WITH {TICK_CTES}
SELECT {clean_symbol_sql('symbol')} AS symbol, CAST("timestamp" AS DATE) AS date,
  CASE WHEN percent_change > 0 THEN 'up' ELSE 'down' END AS direction, "partition", "offset", "timestamp", price, percent_change
FROM tick_decoded WHERE price > 0 AND "timestamp" IS NOT NULL AND abs(percent_change) >= 3
QUALIFY row_number() OVER (PARTITION BY {clean_symbol_sql('symbol')}, CAST("timestamp" AS DATE), percent_change > 0
  ORDER BY broker_time, "partition", "offset") = 1
"""

TOPIC_REPLAY_SQL = f"""
WITH {verdict_ctes('tick_feed', 'tick')}, {verdict_ctes('bar_feed', 'bar')},
v AS (
  SELECT topic, "partition", "offset", broker_time, reason FROM tick_verdicts
  UNION ALL SELECT topic, "partition", "offset", broker_time, reason FROM bar_verdicts
), starts AS (
  SELECT topic, "partition", min("offset") AS first FROM v WHERE broker_time >= TIMESTAMPTZ '2025-12-22 00:00:00+00' GROUP BY ALL
)
SELECT topic, "partition", date_trunc('hour', broker_time AT TIME ZONE 'UTC') AS hour, min("offset") AS first_offset,
  max("offset") AS last_offset, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM v JOIN starts USING (topic, "partition") WHERE "offset" >= first GROUP BY ALL
"""
