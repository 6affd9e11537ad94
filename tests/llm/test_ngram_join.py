import random
from fractions import Fraction

import numpy as np
import pytest

from sales_star.llm.ngram_join import Parts, shared_counts, similar_documents
from tests.llm.conftest import sentence


def shingles(text: str | None, n: int = 4) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) or frozenset([tuple(words)] if words else [])


def components(rows: list) -> dict:
    """Smallest id that each row reaches, by comparing all pairs."""
    sets, lowest = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(lowest[i], lowest[j])
            changed |= lowest[i] != lowest[j]
            lowest[i] = lowest[j] = low
    return lowest


@pytest.mark.parametrize("least", [Fraction(85, 100), Fraction(1, 2)])
def test_linked_sets_always_have_equal_parts(least):
    draw, parts = np.random.default_rng(5), Parts(least)
    for _ in range(4000):
        size = int(draw.integers(1, 12) if draw.random() < 0.5 else draw.integers(1, 400))
        one = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        keep = draw.integers(0, size + 1)
        two = np.r_[one[keep:], draw.integers(0, 1 << 63, int(draw.integers(0, keep + 1)), dtype=np.uint64)]
        shared = size - keep
        if len(two) and shared >= least * (size + len(two) - shared):
            for deal in (0, 3):
                assert np.intersect1d(parts.digests(np.unique(one), deal), parts.digests(np.unique(two), deal)).size


def test_counts_equal_intersections():
    draw = np.random.default_rng(6)
    sets = [np.unique(draw.integers(0, 9000, int(draw.integers(0, 3000)), dtype=np.uint64)) for _ in range(30)]
    counts = shared_counts(sets[:12], sets[12:])
    assert (counts == [[len(np.intersect1d(a, b)) for b in sets[12:]] for a in sets[:12]]).all()


@pytest.mark.parametrize("piece, crowd", [(2000, 50), (10, 2)])
def test_components_equal_those_of_all_pairs(spark, piece, crowd):
    draw, rows = random.Random(8), []
    for size in [3, 4, 5, 8, 20, 40, 60, 90, 150, 400] * 3:
        words = sentence(draw, size, 3000).split()
        for _ in range(draw.randrange(1, 9)):
            rows.append((len(rows), " ".join(words)))
            words[draw.randrange(size)] = f"changed{draw.randrange(99)}"
    # Copies of one text with a single change each: all are linked to the text, few to one another.
    centre = sentence(draw, 56, 3000).split()
    for i in range(45):
        changed = list(centre)
        changed[i + 5] = "x"
        rows.append((len(rows) + 1000, " ".join(changed)))
    rows += [(5000, " ".join(centre)), (5001, " ".join(centre).upper()), (5002, ""), (5003, None), (5004, " \n"), (5005, "One two"), (5006, "one TWO"), (5007, "two one")]
    draw.shuffle(rows)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), piece=piece, crowd=crowd).toPandas()
    assert dict(zip(found["doc_id"], found["n_shingles"])) == {i: len(shingles(t)) for i, t in rows}
    assert dict(zip(found["doc_id"], found["component_id"])) == components(rows)


def test_odd_rows(odd_docs, no_docs):
    found = similar_documents(odd_docs).toPandas()
    assert len(found) == odd_docs.count()
    assert set(found[found["doc_id"].isin([3, 4, 5])]["n_shingles"]) == {0}
    assert (found[found["doc_id"] != 2].dropna()["component_id"] == found[found["doc_id"] != 2].dropna()["doc_id"]).sum() == 6
    assert similar_documents(no_docs).count() == 0
