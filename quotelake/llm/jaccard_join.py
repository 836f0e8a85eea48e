"""Near-duplicate texts: a similarity join on word n-grams with MinHash banding.

1. Texts with the same n-grams in the same order are copies; one stands for all.
2. A text's MinHash values are cut into bands. Texts that agree in a band are candidates.
   The numbers of bands and of rows in a band follow from the wanted recall.
3. Candidates are gathered in groups, and the pairs of a group are verified on their full
   n-gram sets. A large group is cut into blocks, and each pair of blocks is a unit of
   work of its own. Pairs are counted where they are found and never listed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.llm.shingles import chunks, word_ngrams
from quotelake.session import saved, ship_library

MAX_HASHES = 128
BLOCK_ROWS = 256
COLUMNS_AT_ONCE = 8192


def banding(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows with which a pair of this similarity agrees in a band with the
    probability ``recall``. More rows mean fewer false candidates, so the most rows that
    ``max_hashes`` values allow are taken."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _digest(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Columns doc, row, digest (equal for copies) and bands (a hash for each band)."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, texts in chunks(frame["text"].tolist()):
                grams = word_ngrams(texts, n)
                full = [i for i, g in enumerate(grams) if len(g)]
                signature = np.zeros((len(texts), bands * rows), np.uint64)
                if full:
                    flat = np.concatenate([grams[i] for i in full])
                    starts = np.cumsum([0] + [len(grams[i]) for i in full[:-1]])
                    for j, factor in enumerate(factors):
                        mixed = flat * factor
                        signature[full, j] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
                banded = signature.reshape(len(texts), bands, rows)
                mixed = (banded * factors[:rows]).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * factors[-1]
                mixed ^= mixed >> np.uint64(31)
                yield pd.DataFrame(
                    {
                        "doc": frame["doc"].iloc[first : first + len(texts)].to_numpy(),
                        "row": frame["row"].iloc[first : first + len(texts)].to_numpy(),
                        "digest": [_digest(g) for g in grams],
                        "bands": [row if len(g) else row[:0] for row, g in zip(mixed.view(np.int64), grams)],
                    }
                )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInPandas(sketch, f"doc {kind}, row bigint, digest bigint, bands array<bigint>")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the Jaccard similarity; the diagonal is false."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (low, low + COLUMNS_AT_ONCE))
        has = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(shared.sum()) - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    out = common >= similarity * (sizes[:, None] + sizes - common) * (1 - 1e-6)
    np.fill_diagonal(out, False)
    return out


def _verify(n: int, similarity: float):
    def unit(rows: list[tuple]) -> Iterator[tuple]:
        """Links among the texts of one or two blocks: digest, links, a linked digest."""
        found = {}
        for first, texts in chunks([r[5] for r in rows]):
            for row, grams in zip(rows[first:], word_ngrams(texts, n)):
                if _digest(grams) == row[3]:
                    found[row[3]] = (row[2], row[4], np.unique(grams))
        names = list(found)
        if len(names) < 2:
            return
        block = np.array([found[d][0] for d in names])
        alike = _similar([found[d][2] for d in names], similarity)
        if rows[0][1] != "same":
            alike &= block[:, None] != block
        copies = np.array([found[d][1] for d in names])
        links = alike @ copies
        root = np.arange(len(names))
        while True:
            low = np.minimum(root, np.where(alike, root, len(names)).min(1))
            if (low == root).all():
                break
            root = low
        yield from ((names[i], int(links[i]), names[root[i]]) for i in np.flatnonzero(links))

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        out = []
        for _, members in groupby(rows, key=lambda r: r[0]):
            out += unit(list(members))
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["digest", "links", "other"])
                out = []
        yield pd.DataFrame(out, columns=["digest", "links", "other"])

    return verify


def similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and n_copies.

    Two documents are linked if the Jaccard similarity of their sets of ``n`` words
    reaches ``similarity``. ``n_links`` counts a document's links, copies included;
    ``class_id`` is the smallest id among all that links connect. ``n_copies`` counts the
    documents with the same words, itself included. Texts without words, null ones
    included, are copies of each other. Every row of a repeated id is a document of its
    own, and so is every row without an id. Other columns of ``docs`` take no part, whatever
    their names. A pair at the very threshold is missed with the probability ``1 - recall``.
    ``docs`` is read twice and must give its rows in the same order, as a stored table does.
    """
    ship_library(docs.sparkSession)
    bands, rows = banding(similarity, recall)
    # Ids can be null or repeated, so a text is found again by its row's number.
    named = docs.select(F.col(doc_id).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    sketches = saved(_sketch(named, n, bands, rows))
    copies = sketches.groupBy("digest").agg(F.min("doc").alias("first"), F.min("row").alias("row"), F.count("*").alias("copies"))
    banded = sketches.select("digest", "bands").dropDuplicates(["digest"]).select("digest", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("digest").alias("a"), F.max("digest").alias("last")).where("a != last")
    groups = connected_components(banded.join(least, "band").select("a", F.col("digest").alias("b")))
    groups = saved(groups)

    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "root")
        .join(copies, F.col("node") == F.col("digest"))
        .select("row", "digest", "copies", "root", "blocks", F.pmod(F.hash("digest"), "blocks").alias("block"))
    )
    pairs = (
        members.join(named, "row")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.concat_ws(":", "root", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
            F.when(F.col("block") == F.col("other"), "same").otherwise("two").alias("kind"),
            "block",
            "digest",
            "copies",
            "text",
        )
    )
    verified = saved(
        pairs.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInPandas(_verify(n, similarity), "digest bigint, links bigint, other bigint")
    )
    links = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("digest").alias("a"), F.col("other").alias("b")))
    named_classes = classes.join(copies, F.col("node") == F.col("digest")).select("node", "root", "first")
    smallest = named_classes.groupBy("root").agg(F.min("first").alias("class_id"))
    known = (
        copies.join(named_classes.select(F.col("node").alias("digest"), "root"), "digest", "left")
        .join(smallest, "root", "left")
        .join(links, "digest", "left")
        .select(
            "digest",
            F.coalesce("class_id", "first").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("copies").alias("n_copies"),
        )
    )
    return sketches.select("doc", "digest").join(known, "digest").select(F.col("doc").alias(doc_id), "class_id", "n_links", "n_copies")
