"""Find stretches of text that repeat the same words over and over, and collapse them.

Every run of 1, 2, 4, ... words gets a number, so that equal runs have equal numbers: a run
of twice the length is a pair of numbers. Where a run of ``length`` words occurs again after
more than ``length / 2`` and at most ``length`` words, that distance is a period. Inside a
periodic stretch this holds at one place after the other, so neighbouring places with one
distance are an arithmetic progression, and its ends are those of the stretch. Each period
belongs to one length, so no stretch is found twice.

Only places whose run occurs twice in the text are kept for the next length: in ordinary
text these soon run out, and the work is close to that of splitting the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import ship_library

# Texts are joined up to about so many characters before they are searched.
TEXT_SIZE = 1 << 21
_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, strongest int, collapsed string"


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers of pairs: equal pairs have equal numbers."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


def periodic_stretches(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every stretch of numbers that holds its period
    at least three times and cannot be longer, in rows.

    ``texts`` tells (rising) which text each number belongs to. Between two texts there is a
    number that occurs nowhere else.
    """
    places, numbers, length, found = np.arange(len(words)), words.astype(np.int64), 1, []
    while len(places) > 1:
        order = np.argsort(numbers, kind="stable")  # equal runs together, by place
        again = np.full(len(places), np.iinfo(np.int64).max)
        owner = texts[places[order]]
        same = (numbers[order[1:]] == numbers[order[:-1]]) & (owner[1:] == owner[:-1])
        again[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
        near = (again > length // 2) & (again <= length)
        at, period = places[near], again[near]
        if len(at):
            opens = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0)))
            last = at[np.append(opens[1:], len(at)) - 1]
            found.append(np.stack([at[opens], last - at[opens] + period[opens] + length, period[opens]], axis=1))
        # A run of twice the length can only occur twice if both its halves do.
        kept = np.zeros(len(places), bool)
        kept[order[1:][same]] = kept[order[:-1][same]] = True
        places, numbers = places[kept], numbers[kept]
        half = np.searchsorted(places, places + length)
        whole = half < len(places)
        whole[whole] = places[half[whole]] == places[whole] + length
        if not whole.any():
            break
        places, numbers = places[whole], _ranks(numbers[whole], numbers[half[whole]])
        length *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[runs[:, 1] >= 3 * runs[:, 2]]


def _search(texts: list[list[bytes]], least_length: int, least_repeats: int) -> list[np.ndarray]:
    """The stretches of each text's words that are long enough, by start and period."""
    # A mark that occurs nowhere else keeps texts apart.
    codes = pd.factorize(np.array([w for words in texts for w in (*words, None)], object))[0].astype(np.int64)
    marks = np.flatnonzero(codes < 0)
    codes[marks] = codes.max(initial=0) + 1 + np.arange(len(marks))
    runs = periodic_stretches(codes, np.repeat(np.arange(len(texts)), [len(words) + 1 for words in texts]))
    runs = runs[runs[:, 1] >= np.maximum(least_length, least_repeats * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(marks, runs[:, 0])
    runs[:, 0] -= np.append(0, marks + 1)[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no stretch repeats, joined by a blank."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join([w for w, keep in zip(words, kept.tolist()) if keep])


def find_periodic_runs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = 24, least_repeats: int = 3
) -> DataFrame:
    """Periodic stretches of every text, and the text without their repeats.

    Words are separated by blanks (space, tab and line breaks of ASCII) and compared as
    written. A stretch has at least ``least_length`` words and is at least ``least_repeats``
    times (three or more) as long as its smallest period; it cannot be longer.

    Columns: the document's id; ``runs`` with start (word from 0), length and period, by start
    and then period; ``strongest``, the place in ``runs`` (from 0) of the greatest length for
    its period, the first such run at ties, null without runs; ``collapsed``, the words that no run
    contains after its first period, joined by one space. Other columns of ``docs`` take no
    part, whatever their names. A null text is empty. Rows that repeat are judged each.
    """
    ship_library(docs.sparkSession)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [(t or "").encode("utf-8", "replace").split() for t in frame["text"]]
            size = np.cumsum([len(t or "") for t in frame["text"]]) // TEXT_SIZE
            for group in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(size)) + 1):
                chosen = [texts[i] for i in group]
                runs = _search(chosen, least_length, least_repeats)
                # Quotients of whole numbers below 2**26 differ as floats if they differ at all.
                best = [int(np.argmax(r[:, 1] / r[:, 2])) if len(r) else None for r in runs]
                yield pd.DataFrame(
                    {
                        "doc": frame["doc"].iloc[group].to_numpy(),
                        "runs": [[dict(zip(("start", "length", "period"), run)) for run in r.tolist()] for r in runs],
                        "strongest": pd.array(best, "Int32"),
                        "collapsed": [
                            (_collapse(words, r) if len(r) else b" ".join(words)).decode("utf-8") for words, r in zip(chosen, runs)
                        ],
                    }
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInPandas(search, f"doc {kind}, {_FOUND}").withColumnRenamed("doc", doc_id)
