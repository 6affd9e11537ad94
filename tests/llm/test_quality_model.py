import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sales_star.llm.quality_model import FactorisationMachine, features, score_quality


def test_pair_sum_equals_a_loop_over_pairs():
    model, x = FactorisationMachine(6, 3), features(pa.array(["One two, two three!", "", None]), 6)
    model.weights[:] = np.random.default_rng(1).normal(size=len(model.weights))
    scores = []
    for text in range(3):
        at, value = x.column[x.row == text], x.value[x.row == text]
        pairs = sum(model.factors[:, at[i]] @ model.factors[:, at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
        scores.append(model.bias + model.weights[at] @ value + pairs)
    np.testing.assert_allclose(model._score(x)[0], scores)


def test_held_out_documents_are_told_apart(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs, labels.where(~held)).join(labels.where(held), "doc_id").toPandas()
    good, bad = (scored[scored["label"] == n]["quality"].to_numpy() for n in (1, 0))
    assert len(good) > 20 and len(bad) > 3
    assert (good[:, None] > bad).mean() > 0.95 and (good >= 0.3).mean() > 0.95 and (bad < 0.3).mean() > 0.7


def test_odd_rows_get_a_score(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (6, 0), (None, 1), (2, None), (99, 0), (6, 0)], "doc_id long, label int")
    found = score_quality(odd_docs, labels)
    assert set(found.columns) == set(odd_docs.columns) and found.where("quality between 0 and 1").count() == odd_docs.count()
    assert score_quality(odd_docs, labels.where("false")).where("quality = 0.5").count() == odd_docs.count()
    assert score_quality(no_docs, labels).count() == 0
