"""One-minute bars from the live tick stream with a ten-minute lateness allowance.

A valid tick counts unless its time is more than ``allowance`` before the newest tick time
of any symbol that arrived before it. Spark's watermark moves only between micro-batches,
so with it alone the dropped ticks would depend on batch sizes. Therefore two streams run:

* the first applies the rule to every tick in arrival order and writes the ticks that count.
  It carries one value, the newest time so far;
* the second reads those ticks into Spark's own windowed aggregation. No tick that counts is
  behind its watermark, so it drops none and emits each minute once, when it has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ntz_to_instant, utc_micros, utc_wall_clock
from quotelake.operators.sequence import prior_maximum
from quotelake.operators.ticks import ARRIVAL_ORDER, minute_bars, ohlcv_aggregates
from quotelake.session import exists
from quotelake.sinks.keyed_table import read_keyed_table, upsert_writer

_TICKS = "symbol string, timestamp timestamp_ntz, partition int, offset bigint, price double, volume bigint"
_BARS = (
    "symbol string, minute timestamp_ntz, open double, high double, low double, close double, volume bigint, ticks bigint"
)


class MinuteBarStream:
    """Minute bars under ``folder``, which belongs to the checkpoint of the tick stream.

    An instance is the ``foreachBatch`` function of a stream of valid ticks. ``close_minutes``
    then brings the bars up to date.
    """

    def __init__(self, spark: SparkSession, folder: str, allowance_minutes: int = 10):
        self.spark, self.folder, self.allowance = spark, folder.rstrip("/"), allowance_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Write the ticks that count, once for each micro-batch."""
        if exists(self.spark, f"{self.folder}/ticks/batch={batch_id:012d}/_SUCCESS"):
            return
        newest = None
        if batch_id:
            newest = read_keyed_table(self.spark, f"{self.folder}/newest", ["market"], before=batch_id).first()["us"]
        ticks = batch.withColumns({"_us": utc_micros(F.col("timestamp")), "market": F.lit(0)}).persist()
        try:
            # The whole market is one sequence; it is cut by second of arrival, so that one
            # task sees a row for each second at most.
            prior = F.greatest("_prior", F.lit(newest).cast("bigint"))
            on_time = prior_maximum(ticks, ["market"], ARRIVAL_ORDER, "_us", "_prior", bucket_unit="second").where(
                prior.isNull() | (F.col("_us") >= prior - self.allowance * 60_000_000)
            )
            latest = ticks.agg(F.greatest(F.max("_us"), F.lit(newest).cast("bigint")).alias("us"))
            upsert_writer(f"{self.folder}/newest")(latest.withColumn("market", F.lit(0)), batch_id)
            upsert_writer(f"{self.folder}/ticks")(on_time.select("symbol", "timestamp", *ARRIVAL_ORDER[1:], "price", "volume"), batch_id)
        finally:
            ticks.unpersist()

    def close_minutes(self) -> None:
        """Emit every minute that has closed since the last call, and stop when caught up."""
        ticks = self.spark.readStream.schema(_TICKS).parquet(f"{self.folder}/ticks")
        timed = ticks.withColumn("at", ntz_to_instant(F.col("timestamp"))).withWatermark("at", f"{self.allowance} minutes")
        bars = timed.groupBy("symbol", F.window("at", "1 minute")).agg(*ohlcv_aggregates())
        query = (
            bars.withColumn("minute", utc_wall_clock(F.col("window.start")))
            .drop("window")
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/closed")
            .option("checkpointLocation", f"{self.folder}/closing")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception():
            raise query.exception()

    def result(self) -> DataFrame:
        """The bars of all closed minutes and, as the input ends here, of those still open."""
        closed = self.spark.read.schema(_BARS).parquet(f"{self.folder}/closed")
        last = closed.agg(F.max(utc_micros(F.col("minute")))).first()[0]
        ticks = self.spark.read.schema(_TICKS).parquet(f"{self.folder}/ticks")
        # Minutes close in order, for all symbols at once.
        still_open = ticks if last is None else ticks.where(utc_micros(F.col("timestamp")) >= last + 60_000_000)
        return closed.unionByName(minute_bars(still_open))
