"""Pack documents into as few sequences of fixed length as possible, by parallel best fit.

A document longer than a sequence is cut; everything else stays whole. Small pieces that
follow each other are first joined to bundles, so that a sequence takes few items. Then
each round places at most one item in every sequence with room:

1. Items and gaps are range-sorted together by size.
2. A sweep over each range gives every gap the largest item that fits and is still free.
3. Items left over in one range meet the gaps left over in later ones. Both carry the
   number of items that wait at that point, and a gap takes the last item of its number.
4. The gaps shrink, and the next round begins.

When few gaps find an item, the items that still wait are packed into new sequences by
best fit within each task. Rounds see sizes and numbers only; the ids are joined at the end.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.word_tokens import word_encoder
from quotelake.session import ship_library, written

# Pieces up to half this share of a sequence are bundled up to this share.
BUNDLE_SHARE = 1 / 32
# Rounds end when fewer gaps than this share find an item.
LEAST_FILLED = 0.1
# A task that opens sequences at the end has items for about so many.
SEQUENCES_PER_TASK = 5_000
TEXTS_AT_ONCE = 500

# Numbers of sequences: a full item is a sequence of its own number, which is below these.
_OPENED, _LATE = 1 << 61, 1 << 62

_PIECES = "doc {kind}, piece int, start bigint, length bigint, ids binary, item bigint, size bigint, shift bigint"
_SWEPT = "task int, gap boolean, id bigint, size bigint, item bigint, item_size bigint, nth bigint"


def _cut_pieces(rows: DataFrame, path: str, size: int, end_id: int, kind: str) -> DataFrame:
    """Every document's pieces with their ids, and the item that each belongs to.

    ``size`` is the item's size and ``shift`` the piece's place in it.
    """
    end, most = np.array([end_id], np.uint32).tobytes(), int(size * BUNDLE_SHARE)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, item = word_encoder(path), TaskContext.get().partitionId() << 33
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at : at + TEXTS_AT_ONCE]
                out, small = [], []
                for doc, ids in zip(part["doc"], encode(part["text"].tolist())):
                    ids += end
                    for n, start in enumerate(range(0, len(ids) // 4, size)):
                        piece = ids[4 * start : 4 * (start + size)]
                        (small if len(piece) <= 2 * most else out).append((doc, n, start, len(piece) // 4, piece))
                lengths = [row[3] for row in out]
                numbers = list(range(item, item + len(out)))
                sizes, shifts = lengths.copy(), [0] * len(out)
                item += len(out)
                for bundle in _bundles(small, most):
                    total = 0
                    for row in bundle:
                        shifts.append(total)
                        total += row[3]
                    sizes += [total] * len(bundle)
                    numbers += [item] * len(bundle)
                    item += 1
                    out += bundle
                table = pd.DataFrame(out, columns=["doc", "piece", "start", "length", "ids"])
                yield table.assign(item=numbers, size=sizes, shift=shifts)

    return rows.mapInPandas(cut, _PIECES.format(kind=kind))


def _bundles(small: list[tuple], most: int) -> Iterator[list[tuple]]:
    """Small pieces in groups of at most ``most`` ids."""
    bundle, total = [], 0
    for row in small:
        if total + row[3] > most:
            yield bundle
            bundle, total = [], 0
        bundle.append(row)
        total += row[3]
    if bundle:
        yield bundle


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One range, by rising size: each gap takes the item that came last and is still free.

    Gives the pairs, and what is left over, numbered within the range.
    """
    task, waiting, lone = TaskContext.get().partitionId(), [], 0
    for frame in frames:
        out = []
        for size, gap, number in zip(frame["size"].tolist(), frame["gap"].tolist(), frame["id"].tolist()):
            if not gap:
                waiting.append((number, size))
            elif waiting:
                out.append((task, True, number, size, *waiting.pop(), None))
            else:
                out.append((task, True, number, size, None, None, lone))
                lone += 1
        yield _swept(out)
    yield _swept([(task, False, number, size, None, None, n) for n, (number, size) in enumerate(waiting)])


def _swept(rows: list[tuple]) -> pd.DataFrame:
    columns = ["task", "gap", "id", "size", "item", "item_size", "nth"]
    return pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in ("item", "item_size", "nth")})


def _match(items: DataFrame, gaps: DataFrame) -> DataFrame:
    """Best fit of items (id, size) and gaps (id, size), each used once at most.

    One row for each pair, with the gap as ``id`` and ``size``; what found no partner has
    null for the other side.
    """
    both = items.select("size", F.lit(False).alias("gap"), "id").unionByName(gaps.select("size", F.lit(True).alias("gap"), "id"))
    ranges = both.repartitionByRange("size", "gap", "id").sortWithinPartitions("size", "gap", "id")
    swept = written(ranges.mapInPandas(_sweep, _SWEPT), "swept")
    lone = swept.where(F.col("item").isNull())
    # One row for each task: how many gaps and then items it left over.
    counts = lone.groupBy("task").agg(F.count_if("gap").alias("gaps"), F.count_if(~F.col("gap")).alias("items")).orderBy("task").collect()
    if not counts:
        return swept.select("id", "size", "item", "item_size")
    waiting, levels = 0, []
    for task, taken, added in counts:
        levels.append((task, waiting, waiting - taken))
        waiting += added - taken
    levels = F.broadcast(items.sparkSession.createDataFrame(levels, "task int, before bigint, after bigint"))
    level = F.when(F.col("gap"), F.col("before") - F.col("nth")).otherwise(F.col("after") + F.col("nth") + 1)
    # With one number, items and gaps take turns, so each of these groups is as small as the
    # number of tasks.
    turn = Window.partitionBy("level").orderBy("task", F.desc("gap"))
    crossed = lone.join(levels, "task").withColumn("level", level).withColumns(
        {"_before": F.lag(F.struct("gap", "id", "size")).over(turn), "_next": F.lead("gap").over(turn)}
    )
    found = F.col("gap") & ~F.coalesce("_before.gap", F.lit(True))
    taken = ~F.col("gap") & F.coalesce("_next", F.lit(False))
    rest = crossed.where(~taken).select(
        F.when(F.col("gap"), F.col("id")).alias("id"),
        F.when(F.col("gap"), F.col("size")).alias("size"),
        F.when(found, F.col("_before.id")).when(~F.col("gap"), F.col("id")).alias("item"),
        F.when(found, F.col("_before.size")).when(~F.col("gap"), F.col("size")).alias("item_size"),
    )
    return swept.where(F.col("item").isNotNull()).select("id", "size", "item", "item_size").unionByName(rest)


def _open_sequences(items: DataFrame, size: int, tasks: int) -> DataFrame:
    """Items in new sequences, by best fit from the largest on, in each task by itself."""

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "size": []}, dtype="int64"), *frames]).sort_values(["size", "id"], ascending=False)
        room, out, opened = [], [], _LATE + (TaskContext.get().partitionId() << 33)
        for item, length in zip(rows["id"].tolist(), rows["size"].tolist()):
            at = bisect_left(room, (length, 0))
            free, sequence = room.pop(at) if at < len(room) else (size, opened)
            opened += sequence == opened
            out.append((item, sequence, size - free))
            if free > length:
                insort(room, (free - length, sequence))
        yield pd.DataFrame(out, columns=["item", "sequence_id", "place"]).astype("int64")

    return items.select("id", "size").repartition(tasks, "id").mapInPandas(fill, "item bigint, sequence_id bigint, place bigint")


def _place(items: DataFrame, size: int) -> DataFrame:
    """The sequence of every item (id, size), and its place there."""
    placed = [items.where(F.col("size") == size).select(F.col("id").alias("item"), F.col("id").alias("sequence_id"), F.lit(0).cast("bigint").alias("place"))]
    waiting = items.where(F.col("size") < size)
    total = waiting.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    least = -(-total // size)
    gaps = items.sparkSession.range(_OPENED, _OPENED + least).withColumn("size", F.lit(size).cast("bigint"))
    while total:
        matched = written(_match(waiting, gaps), "matched")
        pairs = matched.where(F.col("id").isNotNull() & F.col("item").isNotNull())
        placed.append(pairs.select("item", F.col("id").alias("sequence_id"), (size - F.col("size")).alias("place")))
        waiting = matched.where(F.col("id").isNull()).select(F.col("item").alias("id"), F.col("item_size").alias("size"))
        left = F.col("size") - F.coalesce("item_size", F.lit(0))
        gaps = matched.where(F.col("id").isNotNull() & (left > 0)).select("id", left.alias("size"))
        total, filled, offered = matched.agg(
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("item_size"))), F.lit(0)),
            F.count_if(F.col("id").isNotNull() & F.col("item").isNotNull()),
            F.count("id"),
        ).first()
        if total and filled < LEAST_FILLED * offered:
            placed.append(_open_sequences(waiting, size, 1 + total // (size * SEQUENCES_PER_TASK)))
            break
    first, *others = placed
    for other in others:
        first = first.unionByName(other)
    return first


def pack_best_fit(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 4096,
    end_id: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Documents in as few sequences of at most ``size`` ids as best fit finds.

    A document's ids are those of its text and then ``end_id``. Only a document of more than
    ``size`` ids is cut, into pieces of ``size``; the last one may be shorter. Columns: the
    document's id, piece (from 0), start (ids of the document before the piece), length, ids
    (32-bit little-endian), sequence_id (any number) and offset in the sequence. Other columns
    of ``docs`` take no part, whatever their names. ``tokenizer`` is the vocabulary's JSON
    file; by default word_bpe_49k.json in the folder TOKENIZER_DIR.

    A null or empty text is its end id alone. Rows that repeat are packed each. Items of equal
    size are taken by their number. An empty table gives no pieces.
    """
    ship_library(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    pieces = written(_cut_pieces(rows, path, size, end_id, kind), "pieces")
    items = pieces.where(F.col("shift") == 0).select(F.col("item").alias("id"), "size")
    return pieces.join(_place(items, size), "item").select(
        F.col("doc").alias(doc_id), "piece", "start", "length", "ids", "sequence_id", (F.col("place") + F.col("shift")).alias("offset")
    )
