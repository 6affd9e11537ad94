import hashlib
import random
import re

from pyspark.sql import functions as F

from sales_star.llm.fill_middle import fill_in_middle, rearrange, restored
from tests.llm.conftest import sentence


def by_hand(text: str, doc_id: int) -> tuple:
    """Units found one by one, cuts and forms by the stated rule."""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    a, b, c = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, len(units))))
    if h[3] % 100 < 80:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_every_text_is_cut_by_the_rule_and_restored(spark):
    draw = random.Random(3)
    odd = ["", " ", "\t\n", "a", " a ", "a b  c", "< P> <S", "say <P> here", "a<M>", "😀 中文\x1cx\x85y  z\n", "<", "S> < <S"]
    rows = [(i, odd[i % len(odd)] if i % 2 else sentence(draw, i % 40).replace("w1", "\n<S")) for i in range(600)]
    rows.append((600, sentence(draw, 200_000)))
    out = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = out.select("*", restored("output", "form").alias("back")).collect()
    texts = dict(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:6] == by_hand(texts[r["doc_id"]], r["doc_id"])
        assert r["back"] == texts[r["doc_id"]]


def test_odd_rows(odd_docs, no_docs):
    out = fill_in_middle(odd_docs)
    found = out.select("*", restored("output", "form").alias("back"))
    assert sorted((r["doc_id"] or 0, r["back"]) for r in found.collect()) == sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_docs.collect())
    assert {(r["n"], r["form"]) for r in out.where(F.col("doc_id").isin(3, 4)).collect()} == {(0, "plain")}
    assert fill_in_middle(no_docs).count() == 0


def test_shares_are_parameters():
    assert {rearrange("a b c", i, plain=0)[1] for i in range(50)} == {"plain"}
    assert {rearrange("a b c", i, plain=100, suffix_first=0)[1] for i in range(50)} == {"psm"}
