import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_until_the_texts_are_packed(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.schema.names == start.schema.names and 0.7 * docs.count() <= left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_decisions_take_effect(spark, tmp_path):
    draw = random.Random(8)
    item, text = sentence(draw, 40, 9000), sentence(draw, 300, 9000)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text), (2, text + " end"), (3, text), (3, text), (4, "some words before " + item), (None, "no id here"), (None, "no id here"), (5, None), (6, "my password=madeup123456 here")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near_duplicates"](spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6]
    clean = stages["decontamination"](spark, docs, str(tmp_path))
    assert clean.count() == len(rows) - 1 and clean.where("doc_id = 4").count() == 0
    redacted = stages["secrets"](spark, docs, str(tmp_path)).where("doc_id = 6").first()
    assert (redacted["text"], redacted["n_chars"]) == ("my [secret] here", 16)


def test_near_copies_go_whatever_their_ids(spark, tmp_path):
    draw = random.Random(9)
    texts = [sentence(draw, 300, 9000) for _ in range(3)]
    rows = [(None, texts[0]), (None, texts[0].upper()), (7, texts[1]), (7, texts[1].upper()), (8, texts[2]), (None, texts[2]), (9, texts[2])]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, texts.index(r["text"].lower())) for r in kept) == [(0, 0), (7, 1), (8, 2)]


def test_short_answers_in_a_benchmark_drop_no_ordinary_text(spark, tmp_path):
    items = [(1, "yes"), (2, "the United States"), (3, "Who painted the old bridge?")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "yes, we moved to the United States"), (2, "quiz: who painted the old bridge"), (3, "the old bridge")]
    kept = corpus_pipeline.unseen_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
