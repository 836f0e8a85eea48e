"""Hashed word n-grams of many texts at once, with array operations on their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BYTES = np.arange(256)
_IS_WORD = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789", np.uint8))
_IS_WORD |= ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z")) & (_BYTES < 128)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
# An odd base of powers, its inverse modulo 2^64, and an odd number to spread bits with.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
TEXT_BYTES = 1 << 20


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _SPREAD
    return (h ^ (h >> np.uint64(32))) * _SPREAD


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in groups of about a megabyte, with the number of texts before."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > TEXT_BYTES:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def word_ngrams(texts: list[bytes], n: int) -> list[np.ndarray]:
    """For each text the hashes of its runs of ``n`` words, in order, with repeats.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
    lower-cased. A text of fewer words, but not none, has one run of all its words.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    word = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * powers(_BASE, len(data)), out=sums[1:])
    words = _mix((sums[stops] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    weights = powers(_BASE, n)
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        runs += words[i : i + len(runs)] * weights[i]
    runs, out, first = _mix(runs), [], 0
    for end in ends.tolist():
        if end - first >= n:
            out.append(runs[first : end - n + 1])
        else:
            few = words[first:end]
            out.append(_mix((few * weights[: len(few)]).sum(keepdims=True)) if len(few) else few)
        first = end
    return out
