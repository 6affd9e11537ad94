"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact, pack.

``run`` applies the stages in turn to the ``documents`` table of a folder.  Each stage's
result is written as Parquet to the shared checkpoint folder and read again, so a
lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_star.llm.decontamination import find_contamination
from sales_star.llm.packing import pack_documents
from sales_star.llm.quality_model import score_quality
from sales_star.llm.secret_scan import scan_secrets
from sales_star.llm.simhash import near_duplicates
from sales_star.session import fresh_dir


#: Words of a benchmark item from which a text that holds it goes.  Shorter ones, such as
#: the answers "yes" or "42", stand in ordinary texts too.
LEAST_ITEM_WORDS = 5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model trained on ``labels`` gives a quality below 0.3."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).where(F.col("quality") >= 0.3).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of smallest id, or one without an id if none has any."""
    row = F.xxhash64("doc_id", "text")  # tells rows apart whose ids are null or repeated
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle=3, limit=2).select(F.col("doc_id").alias("_row"), "component_id")
    members = docs.select("doc_id", row.alias("_row")).distinct().join(groups.distinct(), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
    kept = docs.withColumn("_row", row).join(first.select("first._row"), "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).select(docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of ``LEAST_ITEM_WORDS`` words or more."""
    row = F.xxhash64("doc_id", "text")  # tells rows apart whose ids are null or repeated
    found = find_contamination(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(F.col("n_item") >= LEAST_ITEM_WORDS).select(F.col("doc_id").alias("_row")).distinct(), row == F.col("_row"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    clean = scan_secrets(docs).withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents that pass every stage, with their places in sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
