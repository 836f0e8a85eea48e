"""The jobs on whole tables, against plain Python written from what each job promises."""

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from helpers import data_dir
from quotelake.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def _rows(spark, root, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").select(*columns).collect()]


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_benchmark_contamination(spark, root):
    windows = defaultdict(set)
    for item, text in _rows(spark, root, "benchmark", "item_id", "text"):
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    expected = Counter()
    for doc, text in _rows(spark, root, "documents", "doc_id", "text"):
        words, hit, items = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected[doc, len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)] += 1
    got = queries.benchmark_contamination(spark, root).drop("near_items").collect()
    assert Counter(map(tuple, got)) == expected
    assert any(key[5] for key in expected)


def test_url_verdicts(spark, root):
    expected = Counter()
    for page, url in _rows(spark, root, "pages", "page_id", "url"):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [r for r in queries.URL_RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        expected[page, host, path, rule and rule[0] + rule[1], rule and rule[2]] += 1
    got = queries.url_verdicts(spark, root).select("page_id", "host", "path", "rule", "verdict").collect()
    # Without a rule the verdict is the operator's own.
    assert Counter((*r[:4], r[4] if r[3] else None) for r in got) == expected


def test_document_shards(spark, root):
    got = queries.document_shards(spark, root).collect()
    texts = Counter((doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in _rows(spark, root, "documents", "doc_id", "text"))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == texts
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and {r["law"] for r in got} == {"rows"}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def _luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), i, m.end(), kind) for i, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m))


def test_personal_data(spark, root):
    expected = Counter()
    for doc, text in _rows(spark, root, "documents", "doc_id", "text"):
        spans = _personal(text or "")
        n = Counter(s[3] for s in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        expected[doc, n["email"], n["ip"], n["card"], n["phone"], _sha(listed)] += 1
    got = queries.personal_data(spark, root).collect()
    assert Counter(tuple(r)[:6] for r in got) == expected
    assert any(key[1] for key in expected)


def test_packed_sequences(spark, root):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _rows(spark, root, "documents", "doc_id", "text")
    pieces, sequences = defaultdict(set), defaultdict(list)
    got = queries.packed_sequences(spark, root).collect()
    for r in got:
        pieces[r["doc_id"]].add((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for (doc, _), ids in zip(docs, encoder.encode_batch([t or "" for _, t in docs], add_special_tokens=False)):
        ids = np.array(ids.ids + [0], "<u4")
        total += len(ids)
        own = [p for p in pieces[doc] if p[3] == len(ids) and p[2] == zlib.crc32(ids[p[0] : p[0] + p[1]].tobytes())]
        assert {i for start, length, *_ in own for i in range(start, start + length)} == set(range(len(ids)))
    assert sum(r["length"] for r in got) == total
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 1024


def test_repeated_strings_removed(spark):
    root, size = os.path.join(data_dir(), "sf0.001"), 100
    seen, expected = set(), set()
    for doc, text in sorted(_rows(spark, root, "documents", "doc_id", "text")):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                gone[i : i + size] = True
            seen.add(data[i : i + size])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        expected.add((doc, len(data), int(gone.sum()), spans, _sha(kept)))
    assert set(map(tuple, queries.repeated_strings_removed(spark, root).collect())) == expected
    assert any(r[3] for r in expected)


def test_nearest_vectors(spark, root):
    vectors = _rows(spark, root, "embeddings", "vec_id", "embedding")
    whole = [(i, np.floor(256 * np.array(v, float))) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()]
    expected = Counter()
    for query, q in whole:
        if query is not None and query % 50 == 0:
            scores = sorted((-int(q @ v), i) for i, v in whole if i is not None and i != query and len(v) == len(q))[:5]
            expected.update((query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1))
    assert Counter(map(tuple, queries.nearest_vectors(spark, root).collect())) == expected


def test_similar_documents(spark, root):
    """Links of all pairs, except those so near the limit that banding may miss them."""
    docs = [(doc, _words(text)) for doc, text in _rows(spark, root, "documents", "doc_id", "text")]
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in docs]
    holders = defaultdict(list)
    for i, own in enumerate(grams):
        for gram in own or {()}:
            holders[gram].append(i)
    links = Counter()
    for i, own in enumerate(grams):
        common = Counter(j for gram in own or {()} for j in holders[gram] if j != i)
        links[docs[i][0], sum(n >= 0.8 * (len(own or {()}) + len(grams[j] or {()}) - n) for j, n in common.items())] += 1
    got = Counter((r["doc_id"], r["n_links"]) for r in queries.similar_documents(spark, root).collect())
    assert got == links


def test_held_out_documents_are_judged_well(spark):
    root = os.path.join(data_dir(), "sf0.01")
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 4 == 2
    labels = dict(_rows(spark, root, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, root).collect()
    assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in scored)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in scored)
    right = [r["predicted"] == labels[r["doc_id"]] for r in scored if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert np.mean(right) > 0.9

    langs = dict(_rows(spark, root, "documents", "doc_id", "lang"))
    named = queries.document_languages(spark, root).collect()
    assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in named)
    right = [r["lang_pred"] == langs[r["doc_id"]] for r in named if r["held_out"] and langs[r["doc_id"]] and r["lang_pred"] != "und"]
    assert np.mean(right) > 0.9
