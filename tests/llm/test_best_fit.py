"""Best-fit packing on whole tables and on rows made up for the tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm.best_fit import pack_best_fit

DOCS = "doc_id bigint, text string, item string, size int"


def _ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [e.ids + [1] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _check(pieces, docs, size):
    """Every document's ids lie in its pieces once; sequences are gapless. Gives their number."""
    found, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
        assert len(p["ids"]) == 4 * p["length"] > 0 and p["start"] == p["piece"] * size
        found.setdefault(p["doc_id"], []).append((p["piece"], bytes(p["ids"])))
    assert max(filled.values(), default=0) <= size
    for (name, text), ids in zip(docs, _ids([t or "" for _, t in docs])):
        cut = [np.array(ids[i : i + size], np.uint32).tobytes() for i in range(0, len(ids), size)]
        copies = sum(d == (name, text) for d in docs)
        assert sorted(found[name]) == sorted(list(enumerate(cut)) * copies)
    return len(filled)


def _by_best_fit(lengths, size):
    """The number of sequences that best fit from the largest on needs."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else size) - length)
    return len(room)


@pytest.mark.parametrize("size", [64, 512])
def test_pieces_join_to_each_document_in_few_sequences(table, size):
    rng = np.random.default_rng(2)
    words = ["naïve", "Don't", "ÉTÉ", "Σίγμας", "İstanbul", "x²", "é", "12,5", "***", "co-op.", "\x1cb", "<|endoftext|>", "\x00", "日本"]
    docs = [(i, " ".join(rng.choice(words, int(rng.integers(1, 300))))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "a b" * 20_000), (1004, "twice"), (1004, "twice")]
    docs += [(2000 + i, "same") for i in range(200)]
    pieces = pack_best_fit(table([(*d, "x", 1) for d in docs], DOCS).repartition(3), size=size).collect()
    used = _check(pieces, docs, size)
    lengths = [len(ids) for ids in _ids([t or "" for _, t in docs])]
    least = sum(n // size for n in lengths) + _by_best_fit([n % size for n in lengths if n % size], size)
    assert used <= 1.03 * least + 1


def test_an_empty_table_gives_no_pieces(table):
    assert pack_best_fit(table([], DOCS)).count() == 0
