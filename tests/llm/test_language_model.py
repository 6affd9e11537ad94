import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sales_star.llm.language_model import LogBilinearModel, score_texts


def test_probabilities_sum_to_one_and_match_plain_sums():
    model = LogBilinearModel(np.array([9, 5, 3, 3, 2, 1, 1]), context=2, rank=4)
    model.table *= 5
    before = [0, 6, 1]
    found = [np.exp(model.log_probabilities(np.array([*before, c]), np.zeros(4, int))[-1]) for c in range(7)]
    assert sum(found) == pytest.approx(1, abs=1e-5)
    wanted = sum(model.context[before[-j]] * model.position[j - 1] for j in (1, 2))
    odds = lambda vectors: np.exp(vectors[:, :-1] @ wanted + vectors[:, -1])
    groups = odds(model.group) / odds(model.group).sum()
    for c in range(7):
        g = c // model.size
        inside = odds(model.target[g * model.size : (g + 1) * model.size])
        assert found[c] == pytest.approx(groups[g] * inside[c % model.size] / inside.sum(), rel=1e-4)


def test_all_words_and_one_unseen_share_each_probability(spark):
    """Texts of one word each, made up so that every seen word and an unseen one of its class can be added up."""
    words = [f"w{i}" for i in range(12) for _ in range(i + 1)]
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(words)] + [(1000, "never"), (1001, None)], "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") < 1000, share=8, rare=1).toPandas().set_index("doc_id")["score"]
    # Every text is a word and an end; the end's chance after a word is the same for all words of one class.
    first = {w: found[i] for i, w in enumerate(words)}
    same_class = [w for w in first if words.count(w) * 8 < 2 * len(words)]
    counts = np.array([words.count(w) + 0.1 for w in same_class] + [0.1])
    scores = np.array([first[w] for w in same_class] + [found[1000]])
    assert len(same_class) == 12 and np.allclose(scores - np.log10(counts), scores[0] - np.log10(counts[0]))


def test_the_order_of_less_frequent_words_matters(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    split = docs.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("w")).where("w != ''").groupBy("w").count()
    a, b, c = (r.w for r in split.orderBy(F.desc("count"), "w").offset(1500).limit(3).collect())
    texts = spark.createDataFrame([(-1, f"{a} {b} {c}"), (-2, f"{b} {a} {c}")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs.union(texts), F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert abs(scores[-1] - scores[-2]) > 1e-3


def test_held_out_texts_score_above_word_frequencies(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    found = score_texts(docs, learn).join(docs.select("doc_id", "text", learn.alias("learn")), "doc_id").toPandas()
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for text in found[found["learn"]]["text"] for t in tokens(text))
    total = sum(counts.values())
    for row in found.head(200).itertuples():
        own = tokens(row.text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(base)
    held = found[~found["learn"]]
    assert held["score"].sum() > held["base_score"].sum() and (held["score"] > held["base_score"]).mean() > 0.8


def test_odd_rows(odd_docs, no_docs):
    found = score_texts(odd_docs, F.col("doc_id") <= 2).toPandas()
    assert len(found) == odd_docs.count() and np.isfinite(found[["base_score", "score"]]).all(axis=None)
    assert set(found[found["doc_id"].isin([3, 4, 5])]["n_tokens"]) == {1}
    unseen = score_texts(odd_docs, F.lit(False)).toPandas()
    assert (unseen["n_known"] == 0).all() and np.isfinite(unseen["score"]).all()
    assert score_texts(no_docs, F.lit(True)).count() == 0
