"""Prepare a table of documents for training: clean, deduplicate, redact and pack it.

Each stage reads what the one before it kept. All but the last return the columns of the
documents table (doc_id, text, lang, source, n_chars); the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontamination, jaccard_join, packing, pii, quality
from quotelake.session import run_folder, written
from quotelake.sources.tables import table_path

# A document goes only if the classifier takes it for junk with this certainty or more.
REJECT_BELOW = 0.5


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the caller has it."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, since ids can be null or repeated, and its name.
    They are written, so that a row has the same number whenever it is read."""
    row = _free_name(docs, "_row")
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. It learns from the labels;
    labelled documents are judged by their text like all others."""
    labelled = quality.training_rows(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    score = _free_name(docs, "_score")
    return quality.score_quality(docs, labelled, out=score).where(F.col(score) >= REJECT_BELOW).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates. One
    without an id stays only if no document of its group has any."""
    rows, row = _numbered(docs)
    ids = rows.select("doc_id", F.col(row).alias("_row"))
    groups = jaccard_join.similar_documents(rows, doc_id=row).select(F.col(row).alias("_row"), "class_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    first = groups.join(ids, "_row").groupBy("class_id").agg(smallest).select(F.col("first._row").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words that a benchmark item also has. Equal texts
    are judged alike, so a digest of the text names a document, whatever its id."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    name = _free_name(docs, "_digest")
    named = docs.withColumn(name, F.md5("text"))
    hit = decontamination.contamination(named, items, doc_id=name).where("n_hit > 0").select(F.col("doc").alias(name))
    return named.join(hit, name, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 1024 ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's table stays in the run's folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
