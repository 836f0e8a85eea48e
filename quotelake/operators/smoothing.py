"""Exponentially weighted moving average of tick prices, split for skew.

``ewma_t = alpha * p_t + (1 - alpha) * ewma_{t-1}``, starting from the first price, is a
linear recurrence, so it splits exactly: inside each (symbol, minute) bucket a local
pass computes ``L_i`` (the recurrence started from 0) and the bucket's length ``m``;
across buckets, a symbol's entry value follows
``E_next = (1 - alpha)^m * E + L_m`` over one row per bucket; finally
``ewma_i = (1 - alpha)^i * E + L_i``. The heavy pass works on hash partitions of
(symbol, bucket), so a hot symbol is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.times import truncate_wall_clock, utc_micros, wall_from_micros
from quotelake.session import ship_library

# Times reach pandas as microseconds: its own timestamps end in the year 2262.
ORDER = ["_ts", "partition", "offset"]

_LOCAL = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("_ts", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("_b", T.LongType()),
        T.StructField("_i", T.LongType()),
        T.StructField("_l", T.DoubleType()),
    ]
)
_CARRY = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("_b", T.LongType()), T.StructField("_e", T.DoubleType())]
)


_BLOCK = 64


def local_levels(segments: np.ndarray, prices: np.ndarray, alpha: float, carry: tuple) -> tuple:
    """The recurrence ``L_i = alpha * p_i + (1 - alpha) * L_{i-1}`` restarted at 0 on
    every new segment, over rows sorted by segment, with positions inside the segment.

    Works in blocks of 64 rows: inside a block the levels are one matrix product with
    decay powers masked to the same segment, plus the level carried into the block.
    ``carry`` is (segment id, level, position) of the row before the first one.
    """
    n = len(prices)
    decay = 1.0 - alpha
    new_seg = np.empty(n, dtype=bool)
    new_seg[0] = segments[0] != carry[0]
    new_seg[1:] = segments[1:] != segments[:-1]
    seg_no = np.cumsum(new_seg)
    # Position inside the segment, continuing the carried position when not restarted.
    first_idx = np.maximum.accumulate(np.where(new_seg, np.arange(n), -1))
    pos = np.where(first_idx >= 0, np.arange(n) - first_idx + 1, np.arange(n) + 1 + carry[2])
    levels = np.empty(n)
    level_in = carry[1] if not new_seg[0] else 0.0
    powers = decay ** np.arange(_BLOCK)
    for b0 in range(0, n, _BLOCK):
        b1 = min(b0 + _BLOCK, n)
        m = b1 - b0
        ids = seg_no[b0:b1]
        lag = np.subtract.outer(np.arange(m), np.arange(m))
        same = (ids[:, None] == ids[None, :]) & (lag >= 0)
        weights = np.where(same, powers[np.clip(lag, 0, _BLOCK - 1)], 0.0)
        block = alpha * (weights @ prices[b0:b1])
        # The carried level reaches only rows continuing the segment open before the block.
        tail = (ids == ids[0]) & (not new_seg[b0])
        block += np.where(tail, level_in * decay ** (np.arange(m) + 1), 0.0)
        levels[b0:b1] = block
        level_in = block[-1]
    return levels, pos.astype(np.int64), (segments[-1], float(levels[-1]), int(pos[-1]))


def _local_pass(alpha: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = (None, 0.0, 0)
        for pdf in batches:
            if pdf.empty:
                continue
            segments = (pdf["symbol"].astype(str) + "\x00" + pdf["_b"].astype(str)).to_numpy(dtype=object)
            levels, pos, carry = local_levels(segments, pdf["price"].to_numpy(dtype=np.float64), alpha, carry)
            yield pdf.assign(_i=pos, _l=levels)[[f.name for f in _LOCAL.fields]]

    return run


def _carry_pass(alpha: float):
    """Entry values of buckets that come sorted by symbol and time, batch by batch: of a
    symbol, only the value at the end of its last bucket is kept in between."""
    decay = 1.0 - alpha

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, entry = None, 0.0
        for pdf in batches:
            out = np.empty(len(pdf))
            for j, (name, m, lm, p0) in enumerate(zip(pdf["symbol"], pdf["_m"], pdf["_lm"], pdf["_p0"])):
                if name != symbol:
                    symbol, entry = name, float(p0)
                out[j] = entry
                entry = decay ** int(m) * entry + float(lm)
            yield pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "_b": pdf["_b"].to_numpy(), "_e": out})

    return run


def ewma_prices(ticks: DataFrame, alpha: float = 0.1, bucket_unit: str = "minute") -> DataFrame:
    """Per tick: ewma of its symbol's prices in tick order (timestamp, partition, offset)."""
    ship_library(ticks.sparkSession)
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    data = ticks.select(
        "partition",
        "offset",
        "symbol",
        utc_micros(F.col("timestamp")).alias("_ts"),
        "price",
        utc_micros(truncate_wall_clock(F.col("timestamp"), bucket_unit)).alias("_b"),
    )
    parts = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = (
        data.repartition(parts, "symbol", "_b")
        .sortWithinPartitions("symbol", "_b", *ORDER)
        .mapInPandas(_local_pass(alpha), _LOCAL)
    )
    summary = local.groupBy("symbol", "_b").agg(
        F.max("_i").alias("_m"), F.max_by("_l", "_i").alias("_lm"), F.min_by("price", "_i").alias("_p0")
    )
    # The buckets come in order, so a symbol's first bucket holds its first price: no
    # separate aggregation is needed.
    carried = summary.repartition("symbol").sortWithinPartitions("symbol", "_b").mapInPandas(_carry_pass(alpha), _CARRY)
    ewma = F.pow(F.lit(1.0 - alpha), F.col("_i")) * F.col("_e") + F.col("_l")
    # There is a row for every symbol and minute: too many to broadcast to every task.
    return local.join(carried.hint("merge"), ["symbol", "_b"]).select(
        "partition", "offset", "symbol", wall_from_micros(F.col("_ts")).alias("timestamp"), "price", ewma.alias("ewma")
    )
