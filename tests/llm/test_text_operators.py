"""Text operators on small tables made up for the tests, against plain Python."""

import os
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    pii,
    quality,
    repeated_bytes,
    shard_ring,
    topk_search,
    url_rules,
)
from quotelake.llm.tokens import encoder

DOCS = "doc_id bigint, text string, words string"
FOX = "the quick brown fox jumps over the lazy dog while nine small birds sing in a tall green tree"
ODD = [(1, None, "x"), (2, "", None), (3, " \n\t  !!", "x"), (4, "é" * 300 + "\x01", "x"), (5, FOX, "x"), (5, FOX, "x")]


def _words(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))


def test_contamination_marks_the_words_of_shared_passages(table):
    docs = table(ODD + [(6, "Well, " + FOX.upper() + " é", "x"), (7, "birds nine", None)], DOCS)
    items = table([(10, "jumps over the lazy dog, while nine small birds sing in"), (11, "birds nine"), (12, None)], "item_id int, text string")
    got = {r["doc_id"]: r for r in decontamination.mark_contaminated(docs, items).collect()}
    assert (got[6]["n_words"], got[6]["n_hit"], got[6]["items"]) == (len(_words(FOX)) + 2, 11, ["10"])
    assert (got[7]["n_hit"], got[7]["items"]) == (2, ["11"])
    assert (got[5]["n_hit"], got[5]["near_items"]) == (11, 2)  # "nine small birds" is near "birds nine"
    assert [got[i]["n_hit"] for i in (1, 2, 3, 4)] == [0, 0, 0, 0]
    assert decontamination.mark_contaminated(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in decontamination.mark_contaminated(docs, items.limit(0)).collect()} == {0}


def test_near_matches_take_words_in_another_order(table):
    docs = table([(1, "five four three two one", "")], DOCS)
    items = table([(1, "one two three four five")], "item_id int, text string")
    match = decontamination.phrase_matches(docs, items).collect()
    assert [(m["exact"], m["items"]) for m in match] == [(False, [1])]
    twice = table([(1, "one one two")], "item_id int, text string")
    assert decontamination.phrase_matches(table([(1, "two one", "")], DOCS), twice).count() == 0
    assert decontamination.phrase_matches(table([(1, "one two one", "")], DOCS), twice).count() == 1


def test_longest_url_rule_wins_on_subdomains_too(table):
    rules = table(
        [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://b.A.org/x/y1?q": "a.org/x/y",
        "https://a.org/x/": "a.org/x/",
        "https://ba.org/x/": "org/",
        "https://a.org": None,
        "a.org/x/": None,
        None: None,
    }
    pages = table([(i, u, "keep") for i, u in enumerate(urls)] + [(0, "http://b.A.org/x/y1?q", "keep")], "id int, url string, host string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 7 and {r["url"]: r["rule"] for r in got} == urls
    assert {r["verdict"] for r in got if r["rule"] == "a.org/x/"} == {"block"}


def test_largest_products_are_exact_with_ties_and_odd_vectors(table):
    rng = np.random.default_rng(1)
    vectors = [(i, [int(x) for x in rng.integers(-4, 5, 6)], 0) for i in range(300)]
    vectors += [(i, vectors[7][1], 0) for i in range(300, 340)] + [(400, None, 0), (401, [1, None], 0), (402, [], 0)]
    got = topk_search.top_products(table(vectors, "vec_id bigint, vector array<bigint>, score int"), F.col("vec_id") % 50 == 0, k=4)
    own = {i: np.array(v) for i, v, _ in vectors if v and None not in v} | {402: np.zeros(6, int)}
    expected = set()
    for q in own:
        if q % 50 == 0:
            best = sorted((-int(own[q] @ v), i) for i, v in own.items() if i != q)[:4]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_quality_and_language_need_labels_and_score_any_text(table):
    junk = [(i, "BUY!! NOW!! " * (i % 7 + 3), 0) for i in range(60)]
    good = [(i, " ".join(np.random.default_rng(i).permutation(FOX.split())), 1) for i in range(60, 120)]
    labelled = table(junk + good, "doc_id int, text string, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(labelled, labelled).collect()}
    assert max(scores[i] for i in range(60)) < 0.3 and min(scores[i] for i in range(60, 120)) > 0.7
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(table(ODD, DOCS), labelled).collect())
    with pytest.raises(ValueError):
        quality.fit_quality(labelled.where("quality = 1"))


def test_training_rows_are_labelled_texts_and_bounded(table):
    docs = table([(i, f"text {i}", 9) for i in range(2000)], "doc_id int, text string, quality int")
    labels = table([(i, i % 2) for i in range(1000)] + [(1500, None), (5000, 1), (None, 0)], "doc_id int, quality int")
    every = quality.training_rows(docs, labels).collect()
    assert sorted(tuple(r) for r in every) == [(i, f"text {i}", i % 2) for i in range(1000)]
    some = quality.training_rows(docs, labels, per_class=100).collect()
    assert all(50 < sum(r["quality"] == side for r in some) < 150 for side in (0, 1))


def test_language_is_und_without_letters(table):
    texts = {"en": "the and with this", "de": "der und mit nicht", "fr": "le et avec dans", "es": "el y con los"}
    known = table([(f"{t} {i}", k) for k, t in texts.items() for i in range(20)], "text string, lang string")
    asked = table([(t, k, 1.0) for k, t in texts.items()] + [(None, "und", 1.0), ("12 !", "und", 1.0)], "text string, lang string, score double")
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in language_id.identify_language(asked, known).collect())


def test_packed_pieces_join_to_each_document(table):
    docs = ODD + [(100 + i, f"{FOX}.  {FOX}! " * (i % 9), "x") for i in range(80)]
    pieces = packing.pack_documents(table(docs, DOCS), size=256).collect()
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    whole = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["sequence_id"], p["offset"])):
        whole.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], np.uint32).tolist())
    for name, text, _ in docs:
        assert whole[name] == (encode(text or "") + [0]) * (2 if name == 5 else 1)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 256


def test_cuts_prefer_cheap_places():
    places, penalties = np.array([4, 8, 10, 15, 20]), np.array([9, 0, 9, 9, 0])
    assert packing.cheapest_cuts(places, penalties, 12) == [8, 20]


def test_similar_documents_are_linked_and_clean_ones_are_not(table):
    words = [f"w{i}" for i in range(100)]
    near = " ".join(words[:-1] + ["other"])
    docs = ODD + [(20, " ".join(words), ""), (21, near, ""), (22, " ".join(words).upper(), ""), (23, " ".join(words[::-1]), "")]
    got = {r["doc_id"]: (r["class_id"], r["n_links"], r["n_copies"]) for r in jaccard_join.similar_documents(table(docs, DOCS)).collect()}
    assert got[20] == got[22] == (20, 2, 2) and got[21] == (20, 2, 1) and got[23] == (23, 0, 1)
    assert got[5] == (5, 1, 2) and got[1] == got[2] == got[3] == (1, 2, 3)
    assert jaccard_join.similar_documents(table([], DOCS)).count() == 0


def test_strings_that_occur_earlier_are_removed(table):
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list("abcdé "), 260)) for _ in range(4)]
    docs = [(1, None), (2, made[0]), (3, made[1] + made[0][50:200]), (4, made[0]), (5, made[2] * 2), (6, "ab" * 200), (7, made[0][:99])]
    seen, expected = set(), {}
    for name, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        expected[name] = (int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = repeated_bytes.remove_repeats(table(docs, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in got} == expected


def test_repeated_and_null_ids_keep_their_own_texts(table):
    rng = np.random.default_rng(5)
    a, b, c, d = ("".join(rng.choice(list("abcdé "), 300)) for _ in range(4))
    docs = [(1, a), (1, a), (1, a), (2, a[:150] + b), (None, c), (None, d + c[100:250]), (None, "short"), (3, b), (3, "x" + b[:120])]
    spread = table(docs, "doc_id bigint, text string")
    for parts in (1, 9):  # equal rows in one batch, and each in its own
        got = repeated_bytes.remove_repeats(spread.repartition(parts)).collect()
        kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode("utf-8", "replace")) for r in got)
        assert [k for k in kept if k[0] == 1] == [(1, a)] * 3
        assert [k for k in kept if k[0] == 2] == [(2, b)]
        assert [k for k in kept if k[0] == 3] == [(3, ""), (3, "x")]
        nulls = [k[1] for k in kept if k[0] == 0]
        # The passage that both have stays in one of them.
        assert sorted(nulls) in (sorted([c, d, "short"]), sorted([c[:100] + c[250:], d + c[100:250], "short"]))


def test_shards_are_even_and_growing_moves_few_rows(table):
    rows = table([(i if i % 50 else None, "x") for i in range(2000)], "id bigint, note string")
    placed = {}
    for shards in (8, 9):
        got = shard_ring.assign_shards(rows, "id", shards).collect()
        slots = {}
        for r in got:
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert len(got) == 2000 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        placed[shards] = {r["id"]: r["shard"] for r in got if r["id"]}
    moved = sum(placed[9][i] != s for i, s in placed[8].items())
    assert moved < 0.35 * len(placed[8])
    assert shard_ring.assign_shards(rows.limit(0), "id").count() == 0


def test_personal_data_is_found_checked_and_redacted(table):
    # All of these are made up; the card and account numbers are public examples.
    text = "é Mail a.b@x.example.com or call 555-010-1234; card 4111 1111 1111 1111, 4111 1111 1111 1112, IBAN GB82 WEST 1234 5698 7654 32, +1 (555) 010-9999, 10.0.0.256 10.0.0.1"
    docs = table(ODD + [(9, text, "x"), (10, "1" * 20000 + "@" + "a" * 20000, "x")], DOCS)
    got = {r["doc_id"]: r["spans"] for r in pii.find_pii(docs).collect()}
    values = [(s["kind"], text[s["start"] : s["end"]]) for s in got[9]]
    assert values == [
        ("email", "a.b@x.example.com"),
        ("local_phone", "555-010-1234"),
        ("card", "4111 1111 1111 1111"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("phone", "+1 (555) 010-9999"),
        ("ip", "10.0.0.1"),
    ]
    assert not any(got[i] for i in got if i != 9)
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert "[EMAIL] or call [LOCAL_PHONE]; card [CARD]," in clean[9] and clean[1] is None and clean[4] == ODD[3][1]


def test_documents_with_null_or_repeated_ids_are_judged_one_by_one(spark, table, tmp_path):
    clean = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcde"]
    table([(1, FOX)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(7, clean[0]), (7, clean[1]), (None, clean[2]), (None, clean[3]), (9, clean[4]), (8, clean[4]), (None, clean[4])], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(7, clean[0]), (7, clean[1]), (None, clean[2]), (None, clean[3]), (8, clean[4])} and len(kept) == 5
    docs = table([(7, clean[0]), (7, FOX), (None, clean[1]), (None, FOX)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] for r in kept) == clean[:2]


def test_without_labels_or_documents_there_is_still_a_result(spark, table, tmp_path):
    docs = table([(1, FOX, 1), (2, None, 1)], "doc_id int, text string, quality int")
    assert [r["score"] for r in quality.score_quality(docs, docs).collect()] == [quality.NEUTRAL_SCORE] * 2
    found = language_id.identify_language(docs, table([], "text string, lang string")).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * 2
    for name, columns in {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int",
        "benchmark": "item_id bigint, text string",
    }.items():
        table([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_ids_are_those_of_the_published_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    published = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [FOX, "<|endoftext|>", "a <|endoftext|>b  c<|endoftext|>", "<|end", " é\n\n x ", "", "don't  stop"]
    got = encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))(texts)
    assert [g.tolist() for g in got] == [e.ids for e in published.encode_batch(texts, add_special_tokens=False)]


def test_near_duplicates_without_ids_are_linked(table):
    words = [f"w{i}" for i in range(100)]
    near = " ".join(words[:-1] + ["other"])
    docs = table([(None, " ".join(words), "x"), (None, near, "x"), (None, "something else", "x"), (4, near, "x")], "doc_id bigint, text string, row string")
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["n_copies"]) for r in got) == [(0, 0, 1), (0, 2, 1), (0, 2, 2), (4, 2, 2)]


def test_columns_with_names_of_the_outputs_do_not_clash(spark, table, tmp_path):
    rows = table([(i, "x", 7, 8, 9) for i in range(50)], "id bigint, first string, shard int, slot int, cell int")
    got = shard_ring.assign_shards(rows, "id", 5)
    assert got.columns == ["id", "first", "cell", "shard", "slot"] and {r["cell"] for r in got.collect()} == {9}
    by_shard = table([(i % 3,) for i in range(50)], "shard int")
    assert shard_ring.assign_shards(by_shard, "shard", 5).groupBy("shard").count().count() == 5

    names = ("found", "pieces", "spans", "score", "_row", "_text", "class_id", "row", "n_hit")
    docs = table([(1, f"write to a@b.example.com {FOX}", *names)], "doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    assert [len(r["spans"]) for r in pii.find_pii(docs).collect()] == [1]
    table([(2, "nothing")], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table([(1, 1)], "doc_id int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = docs.withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        kept = docs.collect()
        assert [tuple(r[n] for n in names) for r in kept] == [names]
    assert kept[0]["text"].startswith("write to [EMAIL] the")
