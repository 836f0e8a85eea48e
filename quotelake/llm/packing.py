"""Pack documents into training sequences of fixed length, in their given order.

The documents' ids form one stream, which is cut into windows of at most ``size`` ids. A
cut costs little between documents, more between sentences and most within a sentence;
padding costs one per id. Dynamic programming finds the cheapest cuts:

    cost(j) = penalty(j) + min over i in [j - size, j) of cost(i) + size - (j - i)

The minimum over a moving window comes from a monotone queue, so the time is
proportional to the number of possible cuts. Each input partition is packed by itself
from its batches; the last window of a batch stays open for the next batch. Texts are
not shuffled.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import encoder
from quotelake.session import ship_library

SENTENCE_PENALTY = 2
WORD_PENALTY = 12
# Within a sentence a cut may fall after every so many ids.
WORD_STEP = 16
BATCH_IDS = 1 << 22


def cheapest_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The chosen cuts among ``places`` (rising, the last one is the end of the stream).

    Neighbouring places are at most ``size`` apart, counted from 0.
    """
    ahead: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # cost + place, place, index
    before = []
    for j, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist())):
        while ahead[0][1] < place - size:
            ahead.popleft()
        value, _, best = ahead[0]
        before.append(best)
        value += size + penalty
        while ahead and ahead[-1][0] >= value:
            ahead.pop()
        ahead.append((value, place, j))
    cuts, j = [], len(before) - 1
    while j >= 0:
        cuts.append(int(places[j]))
        j = before[j]
    return cuts[::-1]


def _cut_places(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts after each document, each sentence and some words, with penalties."""
    penalty = np.full(len(ids) + 1, WORD_PENALTY, np.int8)
    penalty[1:][sentence[ids]] = SENTENCE_PENALTY
    penalty[ends] = 0
    at = np.arange(len(ids) + 1)
    last = np.maximum.accumulate(np.where(penalty < WORD_PENALTY, at, 0))
    places = np.flatnonzero((at - last) % WORD_STEP == 0)
    return places[places > 0], penalty[places[places > 0]]


class _Packer:
    def __init__(self, path: str, size: int, end_id: int, sequence: int):
        self.encoder, self.size, self.end_id, self.sequence = encoder(path), size, end_id, sequence
        # The stream of ids not yet packed, and its documents: id, ids before, ids in all.
        self.ids, self.docs = [np.empty(0, np.uint32)], []

    def add(self, names: list, texts: list[str | None]) -> None:
        for name, ids in zip(names, self.encoder(texts)):
            self.ids += [ids, np.array([self.end_id], np.uint32)]
            self.docs.append((name, 0, len(ids) + 1))

    def pieces(self, final: bool) -> pd.DataFrame:
        ids = np.concatenate(self.ids)
        lengths = np.array([total - start for _, start, total in self.docs], np.int64)
        ends = np.cumsum(lengths)
        cuts = cheapest_cuts(*_cut_places(ids, ends, self.encoder.ends_sentence), self.size) if self.docs else []
        if not final and cuts:
            cuts.pop()
        upto = cuts[-1] if cuts else 0
        starts = np.unique(np.concatenate([[0], cuts, ends - lengths])).astype(np.int64)
        starts = starts[starts < upto]
        stops = np.append(starts[1:], upto)[: len(starts)]
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        opened = np.concatenate([[0], cuts]).astype(np.int64)[window]
        data = ids.tobytes()
        out = pd.DataFrame(
            {
                "doc": [self.docs[d][0] for d in doc],
                "start": starts - (ends - lengths)[doc] + np.array([self.docs[d][1] for d in doc], np.int64),
                "length": stops - starts,
                "ids": [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())],
                "doc_tokens": np.array([self.docs[d][2] for d in doc], np.int64),
                "sequence_id": self.sequence + window,
                "offset": starts - opened,
            }
        )
        self.sequence += len(cuts)
        rest = int(np.searchsorted(ends, upto, side="right"))
        left = self.docs[rest:]
        if left:
            name, start, total = left[0]
            left[0] = (name, total - int(ends[rest] - upto), total)
        self.ids, self.docs = [ids[upto:].copy()], left
        return out


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 1024,
    end_id: int = 0,
    ranks: str | None = None,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` ids.

    A document's ids are those of its text and then ``end_id``; every id lies in one piece.
    Columns: doc_id, start (ids of the document before the piece), length, ids (32-bit
    little-endian), doc_tokens, sequence_id and offset in the sequence. ``ranks`` is the
    vocabulary file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.

    A null or empty text is its end id alone. Rows that repeat are packed each. An empty
    table gives no pieces.
    """
    ship_library(docs.sparkSession)
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(path, size, end_id, TaskContext.get().partitionId() << 33)
        for frame in frames:
            for i in range(0, len(frame), 500):
                part = frame.iloc[i : i + 500]
                packer.add(part["doc"].tolist(), part["text"].tolist())
                if sum(map(len, packer.ids)) >= BATCH_IDS:
                    yield packer.pieces(final=False)
        yield packer.pieces(final=True)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInPandas(
        pack,
        f"doc {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    ).withColumnRenamed("doc", doc_id)
