"""Fast word-wise BPE over many texts with a public vocabulary that marks word ends.

The vocabulary's own tokenizer cuts a text at white space, and letters from other signs,
before it merges anything. So a text's ids are those of its words in a row, and a word that
returns is looked up. New words of plain Latin letters are merged by ``tiktoken``, which is
ten times faster; the tokenizer itself encodes everything else.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

KNOWN_WORDS = 500_000
_END = "\x00"  # stands for the end of a word
# Blanks that Python's split knows and the tokenizer does not, and the start of strings that
# have an id as a whole. Texts that hold them are left to the tokenizer.
_WHOLE = (_END, "\x1c", "\x1d", "\x1e", "\x1f", "<|")
# Letters here are in their composed form, and each has one lower-case letter.
_PLAIN = re.compile("^([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?*$%#()\"'-]*)$", re.MULTILINE)


def _byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes stand
    for themselves, and the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes batches of texts; ``path`` is the tokenizer's JSON file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte, ranks = _byte_of(), {}
        for token, rank in vocabulary.items():
            word = token.removesuffix("</w>")
            ranks[bytes(byte[c] for c in word) + (b"" if word == token else _END.encode())] = rank
        # Byte 0 alone would clash with the mark of word ends; texts that hold it go elsewhere.
        free = max(vocabulary.values()) + 1
        ranks[_END.encode()] = free
        self.merge = tiktoken.Encoding(
            "words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.ends_word = np.zeros(free + 1, bool)
        self.ends_word[[rank for token, rank in ranks.items() if token.endswith(_END.encode())]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _slow(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words; those of plain letters, perhaps with signs at the end, take the fast way."""
        plain = _PLAIN.findall("\n".join(words))
        merged = np.array(self.merge("".join([stem + _END for stem, _ in plain]).lower()), np.uint32)
        stops = ((np.flatnonzero(self.ends_word[merged]) + 1) * 4).tolist()
        data, signs = merged.tobytes(), list({signs for _, signs in plain})
        after = dict(zip(signs, self._slow(signs)))
        ids = {stem + end: data[a:b] + after[end] for (stem, end), a, b in zip(plain, [0, *stops], stops)}
        other = list(words.difference(ids))
        return ids | dict(zip(other, self._slow(other)))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as 32-bit little-endian numbers; a null text has none."""
        split = [None if any(map((t or "").__contains__, _WHOLE)) else (t or "").split() for t in texts]
        known = self.known
        if new := set().union(*filter(None, split)).difference(known):
            learned = self._learn(new)
            if len(known) < KNOWN_WORDS:
                known.update(learned)
            else:
                known = _Both(known, learned)
        get = known.__getitem__
        whole = iter(self._slow([t for t, words in zip(texts, split) if words is None]))
        return [next(whole) if words is None else b"".join(map(get, words)) for words in split]


class _Both(dict):
    """New words of one batch, with the kept words behind them."""

    def __init__(self, kept: dict[str, bytes], new: dict[str, bytes]):
        super().__init__(new)
        self.kept = kept

    def __missing__(self, word: str) -> bytes:
        return self.kept[word]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, with its words kept between tasks."""
    return WordEncoder(path)
