"""Find passages of a benchmark inside a corpus with a positional inverted index.

The index is a stored table of postings: for each corpus word that a benchmark item has
too, the term, the document's row and the place there. A phrase is a run of ``length``
consecutive words of a benchmark item. The postings of its rarest term give the places
where it may stand. There the lists of its other terms are intersected: shifted by their
offsets for exact matches, or within a distance for near ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.words import fold_case, word_count, word_list
from quotelake.session import saved, written

# Rows of a lookup table that are sent to every executor at once (some 100 bytes each).
BLOCK_ROWS = 200_000


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """The table in parts of about ``BLOCK_ROWS`` rows, each small enough to broadcast."""
    n = -(-table.count() // BLOCK_ROWS)
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def benchmark_phrases(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """Distinct phrases (array of words) with the items that hold them.

    An item of fewer words than ``length`` is one phrase; an item without words has none.
    """
    words = items.select(F.col(item_id).alias("item"), word_list(fold_case(F.col(text))).alias("w")).where("size(w) > 0")
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1))))
    return (
        words.select("item", "w", at.alias("at"))
        .groupBy(F.slice("w", F.col("at"), F.lit(length)).alias("phrase"))
        .agg(F.collect_set("item").alias("items"))
    )


def _index(docs: DataFrame, doc_id: str, text: str, terms: DataFrame) -> DataFrame:
    """The stored postings: doc, row, at and term, for the words among ``terms``."""
    lists = docs.select(
        F.col(doc_id).alias("doc"), F.monotonically_increasing_id().alias("row"), word_list(F.col(text)).alias("words")
    )
    # The outer form keeps the planner from computing the word list a second time to
    # filter out documents without words; those meet no term below.
    words = lists.select("doc", "row", F.posexplode_outer("words").alias("at", "written"))
    # Lower-casing all letters is fast but can join more words than lower-casing A-Z, so
    # words that meet a term that way are compared again.
    words = words.withColumn("key", F.lower("written"))
    keyed = terms.withColumn("key", F.lower("word"))
    met = _union([words.join(part, "key").where(fold_case(F.col("written")) == F.col("word")) for part in _blocks(keyed, "key")])
    return written(met.select("doc", "row", "at", "term"), "postings")


def phrase_matches(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 10,
    slack: int = 5,
) -> DataFrame:
    """Occurrences of benchmark phrases: doc, first and last (places of words, from 0),
    items (the ids of the items that hold the phrase) and exact.

    ``exact`` is false where the words stand near each other, in any order, at most
    ``length + slack`` words from the phrase's rarest term, each as often as the phrase has
    it. Null texts and texts without
    words match nothing; a repeated item counts once. Documents that share an id are
    matched one by one and their matches carry the same id.
    """
    phrases = saved(benchmark_phrases(items, item_id, item_text, length).withColumn("id", F.monotonically_increasing_id()))
    words = phrases.select("id", F.posexplode("phrase").alias("offset", "word"))
    terms = saved(words.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    if terms.isEmpty():
        return _no_matches(docs, items, doc_id, item_id)
    index = _index(docs, doc_id, doc_text, terms)
    offsets = words.join(terms, "word").join(index.groupBy("term").count(), "term", "left")
    rarest = saved(
        offsets.groupBy("id")
        .agg(
            F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rare"),
            F.array_sort(F.collect_set(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term")))["term"].alias("by_count"),
            F.array_sort(F.collect_list(F.struct("offset", "term"))).alias("terms"),
        )
        .where("rare.count > 0")
        .select("id", "rare.term", "rare.offset", F.coalesce(F.get("by_count", F.lit(1)), "rare.term").alias("second"), F.col("terms.term").alias("terms"))
    )
    parts = _blocks(rarest, "id")
    if not parts:
        return _no_matches(docs, items, doc_id, item_id)

    # Postings meet the places of rare terms by stretches of a document, so neither a long
    # document nor a common term is a key of its own.
    reach = length + slack
    stretch = lambda at: F.floor(at / (2 * reach + 1)).cast("int")
    beside = F.abs(F.col("there") - F.col("at")) <= reach

    def stretches(places: DataFrame) -> DataFrame:
        ends = F.array(stretch(F.col("at") - reach), stretch(F.col("at") + reach))
        return places.withColumn("stretch", F.explode(F.array_distinct(ends)))

    # The second rarest term rules out most places, and its list is short too.
    others = index.select("row", stretch(F.col("at")).alias("stretch"), F.col("at").alias("there"), F.col("term").alias("other"))
    seconds = saved(rarest.select(F.col("second").alias("other")).distinct())
    short = _union([others.join(part, "other") for part in _blocks(seconds, "other")]).select("row", "stretch", "there", F.col("other").alias("second"))
    places = _union([index.join(part, "term").select("id", "doc", "row", "at", "second") for part in parts])
    left = stretches(places).join(short, ["row", "stretch", "second"]).where(beside).select("id", "doc", "row", "at").distinct()
    # As a stored table its size is known: few places are broadcast, many are shuffled.
    near = stretches(written(left.join(rarest.select("id", "offset", "terms"), "id"), "places"))
    first = F.col("at") - F.col("offset")
    found = (
        near.join(others, ["row", "stretch"])
        .where((F.abs(F.col("there") - F.col("at")) <= reach) & F.array_contains("terms", F.col("other")))
        .groupBy("id", "row", "at")
        .agg(
            F.first("doc").alias("doc"),
            F.first(first).alias("first"),
            F.first("terms").alias("terms"),
            F.count_if(F.get("terms", F.col("there") - first) == F.col("other")).alias("in_place"),
            F.collect_list("other").alias("seen"),
        )
        .withColumn("exact", F.col("in_place") == F.size("terms"))
        .where(F.col("exact") | _holds_all(F.col("seen"), F.col("terms")))
    )
    last = F.col("first") + F.size("terms") - 1
    return found.join(phrases.select("id", "items"), "id").select("doc", "first", last.alias("last"), "items", "exact")


def _holds_all(seen: Column, terms: Column) -> Column:
    """Whether each term was seen as often as the phrase has it."""
    times = lambda where, term: F.size(F.filter(where, lambda x: x == term))
    return (F.size(seen) >= F.size(terms)) & F.forall(terms, lambda t: times(seen, t) >= times(terms, t))


def _no_matches(docs: DataFrame, items: DataFrame, doc_id: str, item_id: str) -> DataFrame:
    kind = items.schema[item_id].dataType.simpleString()
    return docs.select(
        F.col(doc_id).alias("doc"),
        F.lit(0).alias("first"),
        F.lit(0).alias("last"),
        F.expr(f"cast(array() as array<{kind}>)").alias("items"),
        F.lit(True).alias("exact"),
    ).where(F.lit(False))


def contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Per document with exact matches: doc, n_hit (words inside a match), items (sorted
    as strings) and near_items, the number of items with a match of either sort."""
    # Sum the words of overlapping matches once, walking them from left to right.
    covered = """
    aggregate(array_sort(runs), named_struct('n', 0L, 'upto', -1),
      (s, r) -> named_struct('n', s.n + greatest(r.last - greatest(r.first - 1, s.upto), 0),
                             'upto', greatest(s.upto, r.last)),
      s -> s.n)
    """
    matches = phrase_matches(docs, items, **options)
    exact = F.col("exact")
    return (
        matches.groupBy("doc")
        .agg(
            F.collect_set(F.when(exact, F.struct("first", "last"))).alias("runs"),
            F.collect_set(F.when(exact, F.col("items"))).alias("items"),
            F.size(F.array_distinct(F.flatten(F.collect_set("items")))).alias("near_items"),
        )
        .select(
            "doc",
            F.expr(covered).alias("n_hit"),
            F.array_sort(F.transform(F.array_distinct(F.flatten("items")), lambda i: i.cast("string"))).alias("items"),
            "near_items",
        )
    )


def mark_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items and near_items (see above)."""
    hits = contamination(docs, items, doc_id=doc_id, doc_text=text, **options).withColumnRenamed("doc", "_doc")
    sizes = docs.select(F.col(doc_id), word_count(F.col(text)).alias("n_words"))
    return sizes.join(hits, F.col(doc_id).eqNullSafe(F.col("_doc")), "left").select(
        doc_id,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.lit(0)).alias("near_items"),
    )
