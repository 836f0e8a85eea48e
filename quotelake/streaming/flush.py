"""Land live ticks in batches that close at a row count or an age, whichever comes first.

Where a batch ends depends on where the one before it ended, so the cuts are found by one
pass over each topic partition in offset order. Only positions and times take part in that
pass, sorted by Spark and read as a stream of Arrow batches: it needs no more memory for a
partition with many records. The ticks themselves then get their batch number by offset
range, spread over all tasks.

Between micro-batches one row per topic partition is carried: its newest batch. A batch
that is still open counts as ended by the end of the input until more records arrive. All
tables are logs by micro-batch id, and a replayed micro-batch writes its own part again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.operators.messages import ACCEPTED, judged_ticks
from quotelake.session import ship_library
from quotelake.sinks.keyed_table import read_keyed_table, upsert_writer

MAX_ROWS = 100
MAX_AGE_SECONDS = 60

PARTITION = ["topic", "partition"]
BATCH_KEY = [*PARTITION, "number"]
# ``since`` is the flush before the batch; ``from_offset`` its first record in this micro-batch.
_CUTS = (
    "topic string, partition int, number bigint, cause string, rows bigint, first_offset bigint, "
    "last_offset bigint, flushed_us bigint, since_us bigint, from_offset bigint"
)
_COLUMNS = [field.split()[0] for field in _CUTS.split(", ")]
# Offsets are matched with batches by ranges of this many offsets.
_RANGE = 256


class _Buffer:
    """The open batch of one topic partition."""

    def __init__(self, key: tuple, max_rows: int, max_age_us: int):
        self.key, self.max_rows, self.max_age_us = key, max_rows, max_age_us
        self.number, self.rows, self.since, self.first, self.last, self.time = 1, 0, None, None, None, None
        self.start = None  # the first offset that this micro-batch adds

    def restore(self, row) -> None:
        """Go on from the partition's newest batch."""
        if row.cause == "end":
            self.number, self.rows, self.since = int(row.number), int(row.rows), int(row.since_us)
            self.first, self.last, self.time = int(row.first_offset), int(row.last_offset), int(row.flushed_us)
        else:
            self.number, self.since = int(row.number) + 1, int(row.flushed_us)

    def row(self, cause: str) -> tuple:
        return (*self.key, self.number, cause, self.rows, self.first, self.last, self.time, self.since, self.start)

    def left_open(self) -> list[tuple]:
        """The batch that would end here, if this micro-batch added to it."""
        return [] if self.start is None else [self.row("end")]

    def add(self, offsets: np.ndarray, times: np.ndarray) -> Iterator[tuple]:
        """Take records in order; gives each batch that they close."""
        at = 0
        while at < len(offsets):
            if self.since is None:
                self.since = int(times[at])
            room = self.max_rows + 1 - self.rows
            old = np.flatnonzero(times[at : at + room] > self.since + self.max_age_us)
            taken = int(old[0]) + 1 if len(old) else min(room, len(offsets) - at)
            if self.rows == 0:
                self.first = int(offsets[at])
            if self.start is None:
                self.start = int(offsets[at])
            at += taken
            self.rows += taken
            self.last, self.time = int(offsets[at - 1]), int(times[at - 1])
            if taken == room or len(old):
                yield self.row("rows" if taken == room else "age")
                self.number, self.rows, self.since, self.start = self.number + 1, 0, self.time, None


def cut_batches(
    records: DataFrame, carried: DataFrame | None, max_rows: int = MAX_ROWS, max_age_seconds: float = MAX_AGE_SECONDS
) -> DataFrame:
    """Every batch that the records (topic, partition, offset, broker_time) close or leave
    open, given each topic partition's newest batch so far."""
    ship_library(records.sparkSession)
    max_age_us = int(max_age_seconds * 1_000_000)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for frame in frames:
            out = []
            for key, part in frame.groupby(PARTITION, sort=False):
                if buffer is None or buffer.key != key:
                    out += buffer.left_open() if buffer else []
                    buffer = _Buffer(key, max_rows, max_age_us)
                for newest in part[part["offset"] < 0].itertuples():
                    buffer.restore(newest)
                new = part[part["offset"] >= 0]
                out += buffer.add(new["offset"].to_numpy(), new["time_us"].to_numpy())
            yield pd.DataFrame(out, columns=_COLUMNS)
        if buffer:
            yield pd.DataFrame(buffer.left_open(), columns=_COLUMNS)

    rows = records.select(*PARTITION, "offset", F.unix_micros("broker_time").alias("time_us"))
    if carried is None:
        carried = records.sparkSession.createDataFrame([], _CUTS)
    # A carried row stands before its partition's records.
    first = carried.select(_COLUMNS).withColumns({"offset": F.lit(-1).cast("long"), "time_us": F.lit(0).cast("long")})
    both = rows.unionByName(first, allowMissingColumns=True)
    return both.repartition(*PARTITION).sortWithinPartitions(*PARTITION, "offset").mapInPandas(cut, _CUTS)


def with_batch_number(ticks: DataFrame, cuts: DataFrame) -> DataFrame:
    """The ticks with the number of the batch whose offsets they fall into."""
    block = lambda offset: F.floor(F.col(offset) / _RANGE)
    spans = cuts.select(
        *PARTITION,
        "number",
        "from_offset",
        F.col("last_offset").alias("to_offset"),
        F.explode(F.sequence(block("from_offset"), block("last_offset"))).alias("_block"),
    )
    within = F.col("offset").between(F.col("from_offset"), F.col("to_offset"))
    numbered = ticks.withColumn("_block", block("offset")).join(spans, [*PARTITION, "_block"])
    return numbered.where(within).drop("_block", "from_offset", "to_offset")


class FlushStep:
    """The ``foreachBatch`` function of a stream of tick messages as the topic holds them.

    ``folder`` belongs to the stream's checkpoint: use a new one with a new checkpoint. It
    gets the landed ``ticks``, each with its batch number, the ``rejects`` with their
    reason, and the ``batches``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_rows: int = MAX_ROWS, max_age_seconds: float = MAX_AGE_SECONDS
    ):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.max_rows, self.max_age_seconds = max_rows, max_age_seconds

    def _write(self, name: str, rows: DataFrame, batch_id: int, keys: list[str] | None = None) -> None:
        upsert_writer(f"{self.folder}/{name}", keys)(rows, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        messages = judged_ticks(batch).persist()  # parsed once for all that follows
        accepted = messages.where(F.col("status") == ACCEPTED)
        carried = None
        if batch_id:
            carried = read_keyed_table(self.spark, f"{self.folder}/newest", PARTITION, before=batch_id)
        try:
            cuts = cut_batches(accepted, carried, self.max_rows, self.max_age_seconds).persist()
            try:
                self._write("batches", cuts, batch_id, BATCH_KEY)
                newest = cuts.groupBy(*PARTITION).agg(F.max_by(F.struct(_COLUMNS[2:]), "number").alias("_newest"))
                self._write("newest", newest.select(*PARTITION, "_newest.*"), batch_id, PARTITION)
                ticks = accepted.select(*PARTITION, "offset", *S.TICK_COLUMNS, "broker_time")
                self._write("ticks", with_batch_number(ticks, cuts), batch_id)
            finally:
                cuts.unpersist()
            rejects = messages.where(F.col("status") != ACCEPTED)
            self._write("rejects", rejects.select(*PARTITION, "offset", "reason", "key", "value", "broker_time"), batch_id)
        finally:
            messages.unpersist()

    def ticks(self) -> DataFrame:
        """The landed ticks with their batch ``number``."""
        return self.spark.read.parquet(f"{self.folder}/ticks").drop("batch")

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rejects").drop("batch")

    def batches(self) -> DataFrame:
        """What each batch holds and why it was closed."""
        table = read_keyed_table(self.spark, f"{self.folder}/batches", BATCH_KEY)
        return table.select(
            *PARTITION,
            F.col("number").alias("batch"),
            "cause",
            "rows",
            "first_offset",
            "last_offset",
            F.timestamp_micros("flushed_us").alias("flushed_at"),
        )
