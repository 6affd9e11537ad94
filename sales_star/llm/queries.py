"""Named queries over a folder of corpus tables, one function of (spark, folder) each.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text), one Parquet file or folder each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_star.llm.decontamination import find_contamination
from sales_star.llm.edited_counts import count_after_edits
from sales_star.llm.fill_middle import fill_in_middle, restored
from sales_star.llm.language_model import score_texts
from sales_star.llm.near_vectors import nearest_vectors
from sales_star.llm.ngram_join import similar_documents
from sales_star.llm.packing import pack_documents
from sales_star.llm.quality_model import score_quality
from sales_star.llm.repeated_passages import remove_repeated_passages
from sales_star.llm.secret_scan import scan_secrets
from sales_star.llm.simhash import near_duplicates
from sales_star.llm.url_filter import Rule, judge_urls
from sales_star.llm.whitening import fit_whitening, identity_error, usable, whiten

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of an id, from 0: CRC-32 of the id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), capacity=2048)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what each document keeps when repeated 20-word passages go."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by pattern, all spans, and a digest of the patterns' spans."""
    found = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a model that saw no label of the held-out fifth."""
    labels = _table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, limit=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model that did not see the held-out tenth."""
    docs = _table(spark, folder, "documents")
    scored = score_texts(docs, fold("doc_id", 10) != 0)
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after personal data are masked."""
    return count_after_edits(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's address."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of documents that share at least 85 % of their four-word shingles, for each document."""
    return similar_documents(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts, form and digests of each document rearranged for fill-in-the-middle training, and of the text restored from it."""
    turned = fill_in_middle(_table(spark, folder, "documents"))
    return turned.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of each vector, one row each, with the vector's exact squared deviation.

    Entries are first rounded down to 64ths and moved to whole numbers around a million,
    so sums over all vectors are exact.  A deviation beyond the range of long is null.
    """
    whole = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000)))
    vectors = _table(spark, folder, "embeddings").where(usable("embedding")).select("vec_id", whole.alias("x")).where(usable("x"))
    model = fit_whitening(vectors, "x", components=32)
    white = whiten(vectors, "x", model)
    sums = F.lit([int(s) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.lit([float(e) for e in model.explained]).cast("array<double>")
    return white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(white)).alias("identity_error"),
    )
