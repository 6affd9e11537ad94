import random
import re

from sales_star.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import sentence


def by_hand(rows: list[tuple], size: int) -> dict:
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                covered.update(range(i, i + size))
            seen.add(window)
        kept[doc_id] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    return kept


def test_same_as_a_set_of_all_windows(spark):
    draw = random.Random(5)
    shared = [sentence(draw, n) for n in (19, 20, 21, 60)]
    rows = [(i, " ".join(draw.choice([sentence(draw, draw.randrange(1, 30)), draw.choice(shared)]) for _ in range(draw.randrange(6)))) for i in range(300)]
    rows += [(300, None), (301, "a " * 50), (302, "A b\x1c " * 30), (303, shared[3]), (304, shared[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for bits in (20, 14):  # a roomy sketch, and one that takes nearly all windows for repeated
        found = remove_repeated_passages(docs, window=20, sketch_bits=bits).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == by_hand(rows, 20)


def test_odd_rows_are_kept(odd_docs, no_docs):
    found = remove_repeated_passages(odd_docs, sketch_bits=14).collect()
    assert len(found) == odd_docs.count() and all(r["n_words"] == len(r["kept_text"].split()) + r["n_removed"] for r in found if r["doc_id"] != 7)
    # The text of document 1 goes from both later copies and from the row without an id.
    assert sorted(r["n_removed"] for r in found if r["n_removed"]) == [60, 60, 60]
    assert remove_repeated_passages(no_docs, sketch_bits=14).count() == 0


def test_rows_that_share_an_id_or_have_none_lose_their_repeats(spark):
    draw = random.Random(6)
    unnamed, shared, equal = (sentence(draw, 60) for _ in range(3))
    rows = [(i, f"{passage} {sentence(draw, 30)}") for i, passage in ((None, unnamed), (None, unnamed), (8, shared), (8, shared))]
    rows += [(9, equal), (9, equal), (None, "x " + equal)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), sketch_bits=14).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (0, 60), (0, 60), (8, 0), (8, 60), (9, 0), (9, 60)]
