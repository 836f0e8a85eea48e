"""The lake's zones: raw CSV by ingest day or hour, metrics Parquet by run day and symbol."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas as S

# CSV options for writing and reading the raw zones: times keep their microseconds, and
# text keeps its line breaks and its surrounding white space (Spark trims it by default).
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

BAR_FOLDERS = ["year", "month", "day"]
TICK_FOLDERS = ["year", "month", "day", "hour"]

LANDED_BAR_SCHEMA = T.StructType(S.STAMPED_BAR.fields + [T.StructField(c, T.StringType()) for c in BAR_FOLDERS])
LANDED_TICK_SCHEMA = T.StructType(S.TICK.fields + [T.StructField(c, T.StringType()) for c in TICK_FOLDERS])


REPAIRED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        *S.STAMPED_BAR.fields,
        T.StructField("copies", T.LongType()),
        T.StructField("files", T.LongType()),
    ]
)


def read_landed_bars(spark: SparkSession, zone: str) -> DataFrame:
    """A landed bar zone with its fixed typed schema; folder values stay padded text.

    Reading the zone root lets a stream sink's commit log hide uncommitted files.
    """
    return spark.read.schema(LANDED_BAR_SCHEMA).options(**CSV_OPTIONS).csv(zone)


def read_landed_ticks(spark: SparkSession, zone: str) -> DataFrame:
    """A landed tick zone with its fixed typed schema."""
    return spark.read.schema(LANDED_TICK_SCHEMA).options(**CSV_OPTIONS).csv(zone)


# The processed zone. Folder names hold text only, so the symbol's type must be stated:
# a symbol such as 0005 would come back as a number otherwise.
DAILY_METRICS_SCHEMA = T.StructType(
    S.STAMPED_BAR.fields
    + [
        T.StructField(c, T.LongType() if c == "daily_volume" else T.DoubleType())
        for c in ("daily_open", "daily_high", "daily_low", "daily_volume", "daily_close", "daily_change")
    ]
)


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def run_date_dir(processed: str, run_date: dt.date | str) -> str:
    return f"{processed.rstrip('/')}/run_date={_as_date(run_date).isoformat()}"


def write_daily_metrics(metrics: DataFrame, processed: str, run_date: dt.date | str) -> None:
    """Replace one run day's metrics: Parquet under run_date=D/symbol=S/.

    Only the ``run_date=D`` folder is overwritten (statically), so a symbol missing
    from a rerun disappears there and every other run day stays untouched. Rows are
    clustered by symbol before the write so each symbol folder gets few files.
    """
    target = run_date_dir(processed, run_date)
    (
        metrics.drop("run_date")
        .repartition("symbol")
        .write.mode("overwrite")
        .partitionBy("symbol")
        .parquet(target)
    )


def read_run_metrics(spark: SparkSession, processed: str, run_date: dt.date | str) -> DataFrame:
    """One run day's metrics. A folder name cannot hold an empty symbol; Spark reads it
    back as null, and it is made empty again here."""
    day = spark.read.schema(DAILY_METRICS_SCHEMA).parquet(run_date_dir(processed, run_date))
    symbol = F.coalesce("symbol", F.lit("")).alias("symbol")
    return day.select(
        *[symbol if c == "symbol" else c for c in DAILY_METRICS_SCHEMA.fieldNames()],
        F.lit(_as_date(run_date)).alias("run_date"),
    )


def read_daily_metrics(spark: SparkSession, processed: str) -> DataFrame:
    """All run days of the processed zone; ``date`` stays the trading day beside
    ``run_date``."""
    schema = T.StructType([*DAILY_METRICS_SCHEMA.fields, T.StructField("run_date", T.DateType())])
    days = spark.read.schema(schema).option("basePath", processed).parquet(processed)
    return days.withColumn("symbol", F.coalesce("symbol", F.lit("")))


def _zone_versions(spark: SparkSession, zone: str, name: str = "") -> list[int]:
    """Numbers of the zone's versions that hold a file ``name``, or of all of them."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{zone}/version=*/{name}".rstrip("/"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [f.getPath().getParent() if name else f.getPath() for f in found]
    return [int(path.getName().removeprefix("version=")) for path in paths]


def write_repaired_zone(repaired: DataFrame, zone: str) -> None:
    """Replace the repaired bar zone at ``zone`` by these bars, by ingest day.

    Each repair is a version of its own, and readers take the newest complete one: they
    never see half a zone, and a repair can be taken back. A busy ingest day is written by
    several tasks.
    """
    version = max(_zone_versions(repaired.sparkSession, zone), default=0) + 1
    part = F.pmod(F.xxhash64("symbol", "date"), F.lit(8))
    repaired.repartition("ingest_date", part).write.partitionBy("ingest_date").parquet(f"{zone}/version={version:06d}")


def read_repaired_zone(spark: SparkSession, zone: str) -> DataFrame:
    """The bars of the newest repair."""
    newest = max(_zone_versions(spark, zone, "_SUCCESS"))
    return spark.read.schema(REPAIRED_BAR_SCHEMA).parquet(f"{zone}/version={newest:06d}").select(REPAIRED_BAR_SCHEMA.names)
