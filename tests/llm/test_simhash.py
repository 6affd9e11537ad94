import random

import numpy as np
import xxhash

from sales_star.llm.simhash import Trie, fingerprint, linked, near_duplicates
from tests.llm.conftest import sentence


def by_hand(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict, limit: int) -> dict:
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= limit and lowest[j] < lowest[i]:
                    lowest[i], changed = lowest[j], True
    return lowest


def test_trie_join_finds_every_close_pair():
    draw = np.random.default_rng(4)
    seeds = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [np.uint64(1) << draw.integers(0, 64, 60, dtype=np.uint64) for _ in range(3)]
    prints = np.unique(np.concatenate([seeds, seeds ^ flips[0], seeds ^ flips[1] ^ flips[2], np.array([0, 1, 2**64 - 1], dtype=np.uint64)]))
    trie = Trie(prints)
    found = {(int(i), int(j)) for a, c in linked(trie, trie, 0, 0, 2) for i, j in zip(a, c) if i != j}
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert found == {(i, j) for i, j in zip(*np.nonzero(close)) if i < j}


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(6)
    rows = []
    for i in range(40):
        words = sentence(draw, 300, 3000).split()
        for _ in range(draw.randrange(1, 6)):
            rows.append((len(rows), " ".join(words)))
            words[draw.randrange(300)] = "changed"
    rows += [(i, rows[0][1]) for i in range(500, 700)] + [(700, ""), (701, None), (702, " \n"), (703, "One TWO"), (704, "one two")]
    draw.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), subtree_rows=20).toPandas()
    prints = {i: by_hand(text or "") for i, text in rows}
    assert {i: p % 2**64 for i, p in zip(found["doc_id"], found["print"])} == prints
    assert dict(zip(found["doc_id"], found["component_id"])) == components(prints, 2)


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).toPandas()
    assert len(found) == odd_docs.count() and found["component_id"].notna().all()
    assert set(found[found["doc_id"].isin([3, 4, 5])]["component_id"]) == {3}
    assert near_duplicates(no_docs).count() == 0
    assert fingerprint(b"") == 0
