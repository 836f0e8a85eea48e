"""Fast byte-level BPE over many texts with a public vocabulary of ranks."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Strings of the vocabulary that have an id as a whole, wherever a text holds them.
WHOLE = {"<|endoftext|>": 50256}
KNOWN_WORDS = 300_000
_WIDE_GAP = re.compile(r" \s")


class BatchEncoder:
    """Encodes batches of texts; a word that returns is looked up, not merged again.

    Cutting a text before each space never cuts a token, unless the space stands within a
    wider gap. Texts with such gaps, or with a string of ``WHOLE``, are encoded in one go.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        vocabulary = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=WHOLE)
        self.encode = vocabulary.encode_ordinary
        self.encode_whole = lambda text: vocabulary.encode(text, allowed_special="all")
        self.opens_word = np.zeros(max(*ranks.values(), *WHOLE.values()) + 1, bool)
        self.ends_sentence = self.opens_word.copy()
        for token, rank in ranks.items():
            self.opens_word[rank] = token.startswith(b" ")
            self.ends_sentence[rank] = token.endswith((b".", b"!", b"?", b"\n"))
        self.words: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that each follow a space, encoded in one go."""
        new = list(words)
        ids = np.array(self.encode("".join([" " + w for w in new])), np.uint32)
        starts = np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * 4
        data = ids.tobytes()
        return {w: data[a:b] for w, a, b in zip(new, starts.tolist(), starts[1:].tolist())}

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text is empty."""
        in_one_go = lambda t: _WIDE_GAP.search(t) or any(map(t.__contains__, WHOLE))
        split = [None if in_one_go(t or "") else (t or "").split(" ") for t in texts]
        used = set().union(*(s[1:] for s in split if s))
        used.discard("")  # a space at the very end
        known = self.words
        if new := used.difference(known):
            learned = self._learn(new)
            if len(known) < KNOWN_WORDS:
                known.update(learned)
                learned = known
            else:
                learned.update((w, known[w]) for w in used.intersection(known))
            known = learned
        if "" not in known:
            known[""] = np.array(self.encode(" "), np.uint32).tobytes()
        get = known.__getitem__
        out = []
        for text, words in zip(texts, split):
            first = self.encode_whole(text) if words is None else self.encode(words[0])
            rest = b"" if words is None else b"".join(map(get, words[1:]))
            out.append(np.frombuffer(np.array(first, np.uint32).tobytes() + rest, np.uint32))
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> BatchEncoder:
    """One encoder for each Python worker, with its words kept between tasks."""
    return BatchEncoder(path)
