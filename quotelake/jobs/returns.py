"""Jobs over daily returns of the vendor history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import returns as R
from quotelake.sources.tables import read_table, spread

# Daily returns as DuckDB states them.
DAILY_RETURNS_SQL = """
WITH bars AS (
  SELECT CAST(timezone('America/New_York', Date) AS DATE) AS date, upper(trim(symbol)) AS symbol,
    CASE WHEN CAST(Close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Close END AS close, Stock_Splits
  FROM vendor_history WHERE Date IS NOT NULL
), days AS (
  SELECT symbol, date, CASE WHEN min(close) = max(close) THEN max(close) END AS close,
    CASE WHEN coalesce(max(Stock_Splits), 0) = 0 THEN 1.0 ELSE max(Stock_Splits) END AS split_ratio
  FROM bars GROUP BY symbol, date
), lagged AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close, split_ratio
  FROM days
)
SELECT symbol, date, close, prev_close, split_ratio,
  CASE WHEN close IS NOT NULL AND prev_close > 0 THEN close * split_ratio / prev_close - 1 END AS ret
FROM lagged
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL})
SELECT symbol, date, CAST(count(ret) OVER w AS INTEGER) AS n,
  CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol20
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TOP_MOVERS_SQL = f"""
WITH r AS (SELECT date, symbol, ret FROM ({DAILY_RETURNS_SQL}) WHERE ret IS NOT NULL),
ranked AS (
  SELECT date, 'up' AS direction, CAST(row_number() OVER (PARTITION BY date ORDER BY ret DESC, symbol) AS INTEGER) AS rank, symbol, ret FROM r
  UNION ALL
  SELECT date, 'down', CAST(row_number() OVER (PARTITION BY date ORDER BY ret ASC, symbol) AS INTEGER), symbol, ret FROM r
)
SELECT * FROM ranked WHERE rank <= 5
"""

MARKET_BETA_SQL = f"""
WITH r AS (SELECT symbol, date, ret FROM ({DAILY_RETURNS_SQL}) WHERE ret IS NOT NULL),
m AS (SELECT date, avg(ret) AS mkt FROM r GROUP BY date),
s AS (
  SELECT symbol, count(*) AS n, avg(ret) AS my, avg(mkt) AS mx, covar_pop(ret, mkt) AS cov,
    var_pop(mkt) AS vx, var_pop(ret) AS vy
  FROM r JOIN m USING (date) GROUP BY symbol
)
SELECT symbol, n, CASE WHEN vx > 0 THEN my - cov / vx * mx END AS alpha,
  CASE WHEN vx > 0 THEN cov / vx END AS beta,
  CASE WHEN vx > 0 AND vy > 0 THEN cov * cov / (vx * vy) END AS r2
FROM s WHERE n >= 20
"""

RETURN_CORRELATIONS_SQL = f"""
WITH r AS (SELECT symbol, date, ret FROM ({DAILY_RETURNS_SQL}) WHERE ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
  CASE WHEN var_pop(a.ret) > 1e-24 AND var_pop(b.ret) > 1e-24 THEN corr(a.ret, b.ret) END AS corr
FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def _history(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "vendor_history"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Split-aware close-to-close daily return per symbol."""
    return R.daily_returns(_history(spark, root))


def split_adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars restated in today's share terms."""
    return R.split_adjusted_history(_history(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-day rolling volatility of daily returns per symbol."""
    return R.rolling_volatility(daily_returns(spark, root))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Five biggest gainers and losers per trading day."""
    return R.top_movers(daily_returns(spark, root))


def market_beta(spark: SparkSession, root: str) -> DataFrame:
    """Beta, alpha and r2 of each symbol against the equal-weighted market."""
    return R.market_beta(daily_returns(spark, root))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily returns for all symbol pairs with 20+ common dates."""
    return R.return_correlations(daily_returns(spark, root))


def correlated_symbol_groups(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Connected groups of symbols linked by correlations of at least ``threshold``."""
    return R.correlated_symbol_groups(return_correlations(spark, root), threshold)


def return_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """K-means clusters of symbols by standardised daily return series."""
    return R.return_clusters(daily_returns(spark, root), k=k)

SPLIT_ADJUSTED_HISTORY_SQL = """
WITH bars AS (
  SELECT CAST(timezone('America/New_York', Date) AS DATE) AS date, upper(trim(symbol)) AS symbol,
    CASE WHEN CAST(Open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Open END AS open,
    CASE WHEN CAST(High AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE High END AS high,
    CASE WHEN CAST(Low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Low END AS low,
    CASE WHEN CAST(Close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Close END AS close,
    Volume AS volume, Stock_Splits
  FROM vendor_history WHERE Date IS NOT NULL
), splits AS (
  SELECT symbol, date, max(Stock_Splits) FILTER (WHERE Stock_Splits <> 0) AS split FROM bars GROUP BY ALL
), factors AS (
  SELECT symbol, date, coalesce(product(split) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM splits
)
SELECT b.symbol, b.date, f.factor, b.open / f.factor AS open, b.high / f.factor AS high, b.low / f.factor AS low,
  b.close / f.factor AS close, CAST(round(b.volume * f.factor) AS BIGINT) AS volume
FROM bars b JOIN factors f USING (symbol, date)
"""
