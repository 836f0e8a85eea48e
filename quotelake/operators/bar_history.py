"""What is known about a daily bar: its versions over time, one trusted bar from several
sources, and a raw zone with every bar stored once.

All groups here are those of one bar (symbol and trading day), so they stay small however
large the feeds grow. Repeats are counted before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.functions.text import normalize_symbol
from quotelake.operators.upsert import latest_bar_table

PRICES = ["open", "high", "low", "close"]
BAR = [*PRICES, "volume"]
SOURCES = ["feed", "vendor", "ticks"]  # most trusted first


def bar_versions(bars: DataFrame) -> DataFrame:
    """Every value that a bar has had, with the time span in which it was the known one.

    ``bars`` are decoded bar messages; those without a symbol, date or ingestion time are
    left out. Of records with the same ingestion time the last on the topic counts. A
    version is a run of records with equal prices and volume; ``valid_to`` is null for the
    current one.
    """
    stamped = bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("ingestion_time2").isNotNull())
    records = stamped.groupBy("symbol", "date", "ingestion_time2").agg(
        F.max_by(F.struct(F.struct(*BAR).alias("bar"), "batch_id"), F.struct("partition", "offset")).alias("last")
    )
    in_time = Window.partitionBy("symbol", "date").orderBy("ingestion_time2")
    changed = ~F.col("last.bar").eqNullSafe(F.lag("last.bar").over(in_time))
    numbered = records.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_time))
    versions = numbered.groupBy("symbol", "date", "version").agg(
        F.min("ingestion_time2").alias("valid_from"),
        F.min_by("last", "ingestion_time2").alias("first"),
        F.count("*").alias("records"),
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("symbol", "date").orderBy("valid_from"))
    return versions.withColumn("valid_to", next_from).select(
        "symbol", "date", "valid_from", "valid_to", *[f"first.bar.{c}" for c in BAR], "first.batch_id", "records"
    )


def _usable() -> Column:
    inside = [(F.col(c) >= F.col("low")) & (F.col(c) <= F.col("high")) for c in PRICES]
    sound = F.col("low") > 0
    for rule in inside:
        sound = sound & rule
    return F.coalesce(sound, F.lit(False))


def master_bars(feed: DataFrame, vendor: DataFrame, ticks: DataFrame) -> DataFrame:
    """One trusted bar per symbol and trading day, taken whole from its best source.

    ``feed`` are decoded bar messages, ``vendor`` normalised vendor bars, ``ticks`` daily
    bars of ticks. A bar is usable if its prices are present, positive and within low and
    high. Usable vendor bars that contradict each other don't count. Days without a usable
    bar keep a row with nulls.
    """

    def keyed(bars: DataFrame) -> DataFrame:
        named = bars.withColumn("symbol", normalize_symbol(F.col("symbol")))
        return named.where((F.col("symbol") != "") & F.col("date").isNotNull())

    usable = F.when(_usable(), F.struct(*[F.col(c) for c in BAR]))
    agreed = F.when(F.min("bar").eqNullSafe(F.max("bar")), F.max("bar"))
    found = {
        "feed": latest_bar_table(keyed(feed)).select("symbol", "date", usable.alias("bar")),
        "vendor": keyed(vendor).select("symbol", "date", usable.alias("bar")).groupBy("symbol", "date").agg(agreed.alias("bar")),
        "ticks": keyed(ticks).select("symbol", "date", usable.alias("bar")),
    }
    ranked = None
    for rank, source in enumerate(SOURCES):
        rows = found[source].select(
            "symbol",
            "date",
            F.when(F.col("bar").isNotNull(), F.struct(F.lit(rank).alias("rank"), F.lit(source).alias("source"), "bar")).alias("one"),
        )
        ranked = rows if ranked is None else ranked.unionByName(rows)
    best = ranked.groupBy("symbol", "date").agg(F.min_by("one", "one.rank").alias("best"), F.count("one").cast("int").alias("usable_sources"))
    return best.select("symbol", "date", "best.source", *[f"best.bar.{c}" for c in BAR], "usable_sources")


def missed_bars(latest: DataFrame, vendor: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Usable vendor bars of watchlist symbols for days on which the feed has no usable bar.

    ``latest`` is the keyed bar table of the feed, ``vendor`` are normalised vendor bars. Only
    days within the feed's span count, and none on which usable vendor bars differ.
    """
    first, last = latest.agg(F.min("date"), F.max("date")).first()
    here = latest.where(_usable()).select(F.upper(F.trim("symbol")).alias("symbol"), "date").distinct()
    listed = vendor.where(F.col("date").between(F.lit(first), F.lit(last)) & _usable()).join(watchlist.select("symbol"), "symbol", "left_semi")
    bar = F.struct(*BAR)
    days = listed.groupBy("symbol", "date").agg(F.min(bar).alias("bar"), F.max(bar).alias("other"))
    agreed = days.where(F.col("bar").eqNullSafe(F.col("other")))
    return agreed.join(here, ["symbol", "date"], "left_anti").select("date", "symbol", "bar.*")


def repair_raw_bars(raw: DataFrame) -> DataFrame:
    """Every bar of the raw zone once, with the number of its landed rows and files.

    ``raw`` are typed raw bars. Rows are copies if all bar fields agree, nulls included,
    whatever file they lie in. ``ingest_date`` is the batch date or else the earliest day
    that the copies' folders name.
    """
    folder = F.format_string("%04d-%02d-%02d", "year", "month", "day").try_cast("date")
    by_file = raw.groupBy(*S.STAMPED_BAR_COLUMNS, "source_file").agg(F.count("*").alias("rows"), F.min(folder).alias("folder"))
    once = by_file.groupBy(*S.STAMPED_BAR_COLUMNS).agg(
        F.sum("rows").alias("copies"), F.count("source_file").alias("files"), F.min("folder").alias("folder")
    )
    return once.select(F.coalesce("batch_date", "folder").alias("ingest_date"), *S.STAMPED_BAR_COLUMNS, "copies", "files")
