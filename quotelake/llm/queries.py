"""Jobs of the text operators: each takes a SparkSession and the root folder of the
stored tables, runs one operator over its whole table and returns the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import best_fit, decontamination, jaccard_join, language_id, packing, pii, quality, repeated_bytes, shard_ring, topk_search, url_rules
from quotelake.sources.tables import table_path

# Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name)).select(*columns)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside passages of ten words that a benchmark item also
    has, and the items concerned; near_items also counts passages in another order."""
    marked = decontamination.mark_contaminated(
        _table(spark, root, "documents", "doc_id", "text"), _table(spark, root, "benchmark", "item_id", "text")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, longest fitting URL rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, root, "pages", "page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its slot there; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_ring.assign_shards(rows, "doc_id", shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the spans that patterns
    and checks alone decide, and all spans, those found by context included."""
    found = pii.find_pii(_table(spark, root, "documents", "doc_id", "text"))
    plain = ("email", "ip", "card", "phone")
    kinds = F.col("spans.kind")
    base = F.filter("spans", lambda m: m["kind"].isin(*plain))
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in plain],
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list(F.col("spans")).alias("spans"),
    )


def _held_out() -> Column:
    """A quarter of the documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labels of three quarters of the
    labelled documents; predicted is 1 from a score of 0.7."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    labels = _table(spark, root, "labels", "doc_id", "quality").where(~_held_out())
    scored = quality.score_quality(docs, quality.training_rows(docs, labels))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by its text, learned from three quarters of the documents."""
    docs = _table(spark, root, "documents", "doc_id", "text", "lang")
    found = language_id.identify_language(docs.drop("lang"), docs.where(~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of at most 1024 ids, with a checksum of each
    piece's ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents", "doc_id", "text"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def best_fit_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of at most 4096 ids as best fit finds, with a checksum
    of each piece's ids."""
    pieces = best_fit.pack_best_fit(_table(spark, root, "documents", "doc_id", "text"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, after
    rounding components to steps of 1/256. Vectors with a null, NaN or infinite
    component take no part."""
    whole = _table(spark, root, "embeddings", "vec_id", "embedding").select(
        "vec_id",
        F.transform(
            "embedding",
            lambda x: F.when(F.abs(x) < float("inf"), F.floor(F.lit(256) * x.cast("double"))),
        ).alias("vector"),
    )
    return topk_search.top_products(whole, F.col("vec_id") % 50 == 0, k=5)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links: pairs that share
    at least 0.8 of their runs of five words."""
    return jaccard_join.similar_documents(_table(spark, root, "documents", "doc_id", "text"))


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that also start
    earlier in the corpus."""
    left = repeated_bytes.remove_repeats(_table(spark, root, "documents", "doc_id", "text"))
    return left.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
