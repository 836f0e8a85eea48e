"""Tick-to-tick changes on a live stream, in arrival order.

Between micro-batches only a small table is carried: each symbol's last in-order price
and newest tick time. Inside a micro-batch these rows stand before all others of their
symbol, and the steps over a symbol's ticks are cut into arrival minutes
(``operators.sequence``), so no task holds all ticks of a busy symbol. The result does not
depend on how the stream is cut into micro-batches.

A micro-batch writes its changes first and the carried table last, both to folders of
their own. It counts once the carried table is complete; a replayed micro-batch that was
complete is not written again, and what a broken attempt left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import utc_instant_literal
from quotelake.operators.sequence import prior_maximum
from quotelake.operators.ticks import ARRIVAL_ORDER, cents_change

_CARRIED = "symbol string, timestamp timestamp_ntz, price double"
_CHANGES = (
    "partition int, offset bigint, symbol string, price double, timestamp timestamp_ntz, "
    "prev_price double, change double, percent_change double, late boolean"
)


def _newest(carried: DataFrame) -> DataFrame:
    """Per symbol the row with the newest time; a seed, which has none, gives way to any tick."""
    last = F.max(F.struct("timestamp", "price")).alias("_last")
    return carried.groupBy("symbol").agg(last).select("symbol", "_last.timestamp", "_last.price")


def step_changes(ticks: DataFrame, carried: DataFrame) -> DataFrame:
    """Changes of one micro-batch's ticks, given one carried row per symbol.

    A tick is late when an earlier-arrived tick of its symbol had a later or equal tick
    time; it gets no previous price and never becomes one. Every other tick is measured
    against the last in-order price.
    """
    # Ticks without an arrival time come last.
    arrived = F.coalesce("broker_time", utc_instant_literal("9999-12-30 00:00:00"))
    rows = ticks.select("symbol", "timestamp", "price", "partition", "offset", arrived.alias("broker_time")).unionByName(
        carried.withColumn("broker_time", utc_instant_literal("0001-01-03 00:00:00")), allowMissingColumns=True
    )
    # The last in-order tick is the one with the newest time so far, and of several with that
    # time the first to arrive; a seed has no time and gives way to any tick.
    earliest = [-F.unix_micros("broker_time"), -F.col("partition"), -F.col("offset")]
    seen = prior_maximum(rows, ["symbol"], ARRIVAL_ORDER, F.struct("timestamp", *earliest, "price"), "_last")
    marked = seen.withColumn("late", F.coalesce(F.col("timestamp") <= F.col("_last.timestamp"), F.lit(False)))
    prev = F.when(~F.col("late"), F.col("_last.price"))
    change, pct = cents_change(F.col("price"), prev)
    return marked.where(F.col("offset").isNotNull()).select(
        "partition",
        "offset",
        "symbol",
        "price",
        "timestamp",
        prev.alias("prev_price"),
        change.alias("change"),
        pct.alias("percent_change"),
        "late",
    )


class TickChangeStep:
    """The ``foreachBatch`` function of a stream of valid ticks (with broker_time).

    ``watchlist`` has the seed price that a symbol's first tick is measured against.
    ``folder`` belongs to the stream's checkpoint: use a new one with a new checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.seeds = watchlist.select(
            "symbol", F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.col("seed_price").alias("price")
        )

    def _complete(self) -> dict[int, str]:
        """The folder name of every complete micro-batch."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/carried/*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getParent().getName() for f in fs.globStatus(pattern) or []]
        return {int(name.split("-")[0]): name for name in names}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        complete = self._complete()
        if batch_id in complete:
            return
        carried = self.spark.createDataFrame([], _CARRIED)
        if complete:
            carried = self.spark.read.schema(_CARRIED).parquet(f"{self.folder}/carried/{complete[max(complete)]}")
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        # The steps read the ticks several times. Stages that run side by side would each decode
        # them again for a cache that is not filled yet, so they are stored first.
        decoded = batch.select("symbol", "timestamp", "price", *ARRIVAL_ORDER)
        decoded.write.parquet(f"{self.folder}/decoded/{name}")
        ticks = self.spark.read.schema(decoded.schema).parquet(f"{self.folder}/decoded/{name}")
        step_changes(ticks, _newest(carried.unionByName(self.seeds))).write.parquet(f"{self.folder}/changes/{name}")
        changes = self.spark.read.schema(_CHANGES).parquet(f"{self.folder}/changes/{name}")
        # In-order ticks only ever get newer, so the newest is also the last.
        in_order = changes.where(~F.col("late")).select("symbol", "timestamp", "price")
        _newest(carried.unionByName(in_order)).write.parquet(f"{self.folder}/carried/{name}")

    def result(self) -> DataFrame:
        """The changes of all complete micro-batches."""
        folders = [f"{self.folder}/changes/{name}" for name in self._complete().values()]
        if not folders:
            return self.spark.createDataFrame([], _CHANGES)
        return self.spark.read.schema(_CHANGES).parquet(*folders)
