"""Fixed record schemas. Nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# Message-broker record, as Spark's Kafka source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored vendor daily history, before normalisation.
VENDOR_HISTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("Date", T.TimestampType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock_Splits", T.DoubleType()),
    ]
)
VENDOR_COLUMNS = ["symbol", "Date", "Open", "High", "Low", "Close", "Volume"]

WATCHLIST = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("seed_price", T.DoubleType())]
)

BAR_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
STAMP_COLUMNS = ["ingestion_time2", "batch_id", "batch_date"]
STAMPED_BAR_COLUMNS = BAR_COLUMNS + STAMP_COLUMNS

BAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
STAMPED_BAR = T.StructType(
    BAR.fields
    + [
        T.StructField("ingestion_time2", T.TimestampNTZType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("batch_date", T.DateType()),
    ]
)

# Raw bar zone: every CSV column is text until typed by read_raw_bars.
RAW_BAR_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in STAMPED_BAR_COLUMNS])
LANDED_BARS = T.StructType(
    RAW_BAR_TEXT.fields
    + [T.StructField(c, T.StringType()) for c in ("year", "month", "day", "source_file")]
)

TICK_COLUMNS = ["symbol", "price", "change", "percent_change", "volume", "timestamp"]
TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("percent_change", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

QUOTE_RESPONSES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# JSON parse schemas. Integers are read as doubles so that 123.0 is accepted and
# 1200.5 can be told apart (exact for magnitudes below 2**53, far above any share
# count); timestamps and dates are read as text and parsed strictly.
_INTEGRAL = T.DoubleType()
CORRUPT = "_corrupt"

TICK_JSON = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("percent_change", T.DoubleType()),
        T.StructField("volume", _INTEGRAL),
        T.StructField("volumes", _INTEGRAL),
        T.StructField("timestamp", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

BAR_JSON = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", _INTEGRAL),
        T.StructField("ingestion_time2", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("batch_date", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# Exact decimal view of tick prices, for cent arithmetic.
PRICE_DECIMAL = T.DecimalType(20, 8)
