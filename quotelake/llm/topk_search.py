"""Exact search for the largest inner products of integer vectors.

Long vectors can reach high products, so they come first. The longest ones give every
query a first bar: its k-th best score among them. Then blocks of queries meet blocks of
candidates, ordered by length. By the Cauchy-Schwarz inequality a product is at most the
product of the lengths, which rules out whole blocks. Vectors are also rotated so that
most of their length lies in the first dimensions (by singular value decomposition of
the longest vectors). The partial product over those dimensions, plus the product of the
remaining lengths, bounds the rest. Only candidates whose bound reaches the bar are
multiplied in full, in exact arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import ship_library

HEAD_ROWS = 2048
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256
PART_ROWS = 50_000


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Column numbers of each row's k best scores; of equal scores the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    return by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :k]]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where it holds all of them, else integers."""
    longest = np.sqrt((a**2).sum(1).max(initial=0) * (b**2).sum(1).max(initial=0))
    if longest < 2**52:
        return a @ b.T
    return (a.astype(np.int64) @ b.astype(np.int64).T).astype(np.float64)


def _blocked(rows: DataFrame, width: int, extra) -> DataFrame:
    """Rows gathered in blocks of at most ``BLOCK_ROWS``: part, block, ids, data, bar."""

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block = TaskContext.get().partitionId(), 0
        for frame in frames:
            for i in range(0, len(frame), BLOCK_ROWS):
                rows = frame.iloc[i : i + BLOCK_ROWS]
                ids, data = rows["id"].to_numpy(np.int64), _matrix(rows["v"], width)
                yield pd.DataFrame(
                    {"part": [part], "block": [(part << 32) + block], "ids": [ids.tobytes()], "data": [data.tobytes()], "bar": [extra(ids, data).tobytes()]}
                )
                block += 1

    return rows.mapInPandas(gather, "part int, block bigint, ids binary, data binary, bar binary")


def top_products(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of each query with the other rows.

    ``vectors`` holds arrays of whole numbers; ``is_query`` is a condition that picks the
    queries. Returns query_id, rank (from 1), vec_id and score. Of equal scores the
    smaller id comes first; with fewer than ``k`` other rows all are returned. Null
    vectors and vectors with a null take no part. Of two vectors the shorter counts as
    followed by zeros. Rows with the query's id are its own row and no candidates. A
    query that repeats has a list for each of its rows.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = (
        vectors.where(is_query.isNotNull())
        .select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
        .where("id is not null and v is not null and not exists(v, x -> x is null)")
        .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    )
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    head = rows.orderBy(F.desc("length"), "id").limit(HEAD_ROWS).select("id", "v").toPandas()
    width = max(1, width or 1)
    head_ids, longest = head["id"].to_numpy(np.int64), _matrix(head["v"], width)
    rotation = np.linalg.svd(longest, full_matrices=False)[2].T if len(head) >= width else np.eye(width)
    front = rotation[:, : max(1, width // 2)]

    def first_bar(ids: np.ndarray, data: np.ndarray) -> np.ndarray:
        if len(head_ids) <= k:
            return np.full(len(ids), -np.inf)
        scores = _products(data, longest)
        scores[ids[:, None] == head_ids] = -np.inf
        return np.partition(scores, -k, axis=1)[:, -k]

    def bounded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates in the first rotated dimensions and the length of the rest."""
        part = data @ front
        rest = np.sqrt(np.maximum((data**2).sum(1) - (part**2).sum(1), 0))
        return part, rest + 1e-6 * (1 + np.abs(part).max(initial=0))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = np.frombuffer(row.ids, np.int64)
                data = np.frombuffer(row.data).reshape(-1, width)
                part, rest = bounded(data)
                reach = np.sqrt((data**2).sum(1).max())
                q_ids, q_all = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.q_data).reshape(-1, width)
                bars = np.frombuffer(row.q_bar)
                able = np.flatnonzero(np.sqrt((q_all**2).sum(1)) * reach * (1 + 1e-9) >= bars)
                for i in range(0, len(able), QUERIES_AT_ONCE):
                    q = able[i : i + QUERIES_AT_ONCE]
                    q_part, q_rest = bounded(q_all[q])
                    slack = 1e-9 * reach * np.sqrt((q_all[q] ** 2).sum(1).max()) + 1e-6
                    left = np.flatnonzero((q_part @ part.T + np.outer(q_rest, rest) + slack >= bars[q, None]).any(0))
                    scores = _products(q_all[q], data[left])
                    scores[q_ids[q, None] == ids[left]] = -np.inf
                    best = _best(scores, ids[left], k)
                    found = np.take_along_axis(scores, best, 1)
                    keep = (found >= bars[q, None]) & np.isfinite(found)
                    at = np.broadcast_to(q[:, None], keep.shape)[keep]
                    yield pd.DataFrame(
                        {"query": row.q_block * BLOCK_ROWS + at, "query_id": q_ids[at], "vec_id": ids[left][best[keep]], "score": found[keep].astype(np.int64)}
                    )

    parts = max(spark.sparkContext.defaultParallelism, n // PART_ROWS + 1)
    ordered = rows.select("id", "v", "length").repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    candidates = _blocked(ordered, width, lambda ids, data: np.empty(0)).drop("bar", "block")
    asked = rows.where("asks").select("id", "v").repartition(n // (PART_ROWS * 10) + 1)
    queries = _blocked(asked, width, first_bar).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.col("block").alias("q_block"),
        *[F.col(c).alias(f"q_{c}") for c in ("ids", "data", "bar")],
    )
    found = candidates.join(queries, "part").mapInPandas(compare, "query bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
