"""Remove every byte that lies in a long string which also occurs earlier in the corpus.

The usual tool is a suffix array over all bytes. It would move several times the corpus
between machines, so the suffixes are bucketed and refined only where text repeats:

1. Each string of ``length`` bytes elects one of its q-grams, the one with the smallest
   hash. Equal strings elect the same q-gram, so the elected places (one in 30 or so) are
   the only suffixes to look at. They are put in buckets by q-gram.
2. Buckets are refined by the content around the q-gram, as far as strings reach that
   elected it. A place whose surroundings occurred before is repeated as a whole; a
   bucket with one place is unique and drops out.
3. Where a bucket holds several surroundings, it is refined once more, down to single
   strings of full length.

Strings that repeat within a batch are settled there, so a passage found in a third of
all documents sends few rows to its bucket. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.shingles import _BASE, _INVERSE, _mix, chunks, powers
from quotelake.session import saved, ship_library

GRAM = 36
# The low bits of a q-gram's rank hold its place in the chunk, so the first of equals wins.
PLACE_BITS = np.uint64(32)
# Up to so many ids that several texts share are sent to every executor at once.
BROADCAST_IDS = 1_000_000


class _Chunk:
    """Texts side by side, with the hash of any part of them at hand."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _mix((self.sums[last] - self.sums[first]) * self.inverse[first])

    def whole(self, length: int) -> np.ndarray:
        """Where a string of this length begins and ends in the same text."""
        room = np.maximum(self.sizes - length + 1, 0)
        before = np.cumsum(room) - room
        return np.repeat(self.starts - before, room) + np.arange(room.sum())

    def elected(self, length: int) -> tuple[np.ndarray, ...]:
        """Elected q-grams: text, gram, surroundings, first and last string that elect it."""
        windows = self.whole(length)
        if not len(windows):
            return tuple(np.empty(0, np.int64) for _ in range(5))
        at = np.arange(len(self.sums) - GRAM)
        rank = (self.hashes(at, at + GRAM) >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
        span, least = 1, rank
        while span * 2 <= length - GRAM + 1:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        rest = length - GRAM + 1 - span
        least = np.minimum(least[: len(least) - rest], least[rest:])
        place = (least[windows] & np.uint64((1 << 32) - 1)).astype(np.int64)
        text = np.searchsorted(self.starts + self.sizes, windows, side="right")
        begins = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
        first, last = windows[begins], windows[np.append(begins[1:], len(windows)) - 1]
        text, place = text[begins], place[begins]
        low = self.starts[text]
        around = self.hashes(first, last + length) ^ (last - first).astype(np.uint64)
        return text, self.hashes(place, place + GRAM), around, first - low, last - low


def _settle(key: np.ndarray, doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of a batch as (row number, doc, code), in text order.

    ``doc`` has a row of one or two numbers that name the document. Rows that name the same
    place come from equal documents and count once. A row whose key came before in the batch is repeated. Repeated rows that adjoin are
    joined to one. The code packs the first string's place, the number of strings after
    it and whether they are repeated.
    """
    order = np.lexsort((first, *doc.T[::-1]))
    same = (doc[order[1:]] == doc[order[:-1]]).all(1)
    order = order[np.append(True, ~(same & (first[order[1:]] == first[order[:-1]])))[: len(order)]]
    key, doc, first, last = key[order], doc[order], first[order], last[order]
    repeated = np.ones(len(key), bool)
    repeated[np.unique(key, return_index=True)[1]] = False
    joins = repeated[1:] & repeated[:-1] & (doc[1:] == doc[:-1]).all(1) & (first[1:] == last[:-1] + 1)
    begins = np.flatnonzero(np.append(True, ~joins)) if len(key) else np.empty(0, np.int64)
    last = last[np.append(begins[1:], len(key)) - 1] if len(key) else last
    return order[begins], doc[begins], (first[begins] << 32) | ((last - first[begins]) << 1) | repeated[begins]


def _apart(bucket: np.ndarray, doc: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The buckets as numbers; repeated rows get one of their own, so they never gather."""
    own = code.astype(np.uint64)
    for part in doc.T:
        own = _mix(part.astype(np.uint64) * _BASE ^ own)
    return np.where(code & 1, own, bucket).view(np.int64)


def _places(length: int, names: list[str]):
    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for start, texts in chunks(frame["text"].tolist()):
                text, gram, around, first, last = _Chunk(texts).elected(length)
                doc = frame[names].to_numpy()[start + text]
                parts.append((gram, around, doc, first, last))
            if parts:
                gram, around, doc, first, last = map(np.concatenate, zip(*parts))
                rows, doc, code = _settle(around, doc, first, last)
                buckets = {"gram": _apart(gram[rows], doc, code), "around": around[rows].view(np.int64)}
                yield pd.DataFrame({**buckets, **dict(zip(names, doc.T)), "code": code})

    return places


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    n = last - first + 1
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _unpack(codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.asarray(codes, np.int64)
    return codes >> 32, (codes >> 32) + (codes >> 1 & 0x7FFFFFFF), (codes & 1).astype(bool)


def _strings(length: int, names: list[str]):
    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for *doc, text, codes in frame[[*names, "text", "places"]].itertuples(index=False, name=None):
                first, last, repeated = _unpack(codes)
                at = _ranges(first[~repeated], last[~repeated])
                if len(at):
                    hashes = _Chunk([text.encode("utf-8", "replace")]).hashes(at, at + length)
                    parts.append((hashes, np.full((len(at), len(doc)), doc, np.int64), at))
            if parts:
                string, doc, at = map(np.concatenate, zip(*parts))
                rows, doc, code = _settle(string, doc, at, at)
                yield pd.DataFrame({"string": _apart(string[rows], doc, code), **dict(zip(names, doc.T)), "code": code})

    return strings


def _remove(length: int):
    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, places, strings in frame[["doc", "text", "places", "strings"]].itertuples(index=False, name=None):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                first, last, repeated = _unpack(places if strings is None else np.concatenate([places, strings]))
                steps = np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, first[repeated], 1)
                np.add.at(steps, last[repeated] + length, -1)
                gone = np.cumsum(steps)[:-1] > 0
                spans = int((np.diff(gone, prepend=False) & gone).sum())
                out.append((doc, int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc", "n_removed", "n_spans", "kept"])

    return remove


def _told_apart(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """The documents and the columns that name one: doc, and part if texts share an id."""
    own = F.xxhash64("text")
    several = F.min(own) != F.max(own)
    shared = saved(docs.groupBy("doc").agg(several.alias("shared")).where("shared"))
    n = shared.count()
    if not n:
        return docs, ["doc"]
    marked = docs.join(F.broadcast(shared) if n <= BROADCAST_IDS else shared, "doc", "left")
    part = F.when(F.col("shared"), own).otherwise(0)
    return marked.select("doc", part.alias("part"), "text"), ["doc", "part"]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_removed, n_spans and kept, the remaining bytes.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a
    document with a smaller id, or before it in the same one. Strings are judged on the
    input, not on what is left, may overlap and never cross documents. ``n_spans`` counts
    the gaps left behind. A null text is empty. Ids must be whole numbers. A null id comes
    before all others. Rows with the same id and text are judged as one document, so all
    keep the same bytes. Different texts with the same id are documents of their own, in an
    order that a hash of the text decides.
    """
    ship_library(docs.sparkSession)
    # Without null ids the joins below need no filter, and all read one shuffle of the texts.
    no_id = F.lit(-(1 << 63)).cast("bigint")
    named, names = _told_apart(
        docs.select(F.coalesce(F.col(doc_id).cast("bigint"), no_id).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    )
    name_types = ", ".join(f"{name} bigint" for name in names)

    def again(*bucket: str) -> Column:
        """The code with its last bit set if the same bucket has an earlier place. Equal
        documents have the same places, and those share a rank."""
        earlier = F.rank().over(Window.partitionBy(*bucket).orderBy(*names, "code")) > 1
        return F.col("code").bitwiseOR(earlier.cast("bigint"))

    gram = Window.partitionBy("gram")
    places = saved(
        named.mapInPandas(_places(length, names), f"gram bigint, around bigint, {name_types}, code bigint")
        .withColumn("code", again("gram", "around"))
        .withColumn("several", F.min("around").over(gram) != F.max("around").over(gram))
        .where("code % 2 = 1 or several")
        .groupBy(*names)
        .agg(F.collect_set("code").alias("places"))
    )
    suspects = named.join(places, names)
    strings = (
        suspects.mapInPandas(_strings(length, names), f"string bigint, {name_types}, code bigint")
        .withColumn("code", again("string"))
        .where("code % 2 = 1")
        .groupBy(*names)
        .agg(F.collect_set("code").alias("strings"))
    )
    cut = suspects.join(strings, names, "left").mapInPandas(
        _remove(length), "doc bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    none = F.lit(0).cast("bigint")
    untouched = named.join(places, names, "left_anti").select(
        "doc", none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept")
    )
    return cut.unionByName(untouched).select(F.nullif("doc", no_id).alias(doc_id), "n_removed", "n_spans", "kept")
