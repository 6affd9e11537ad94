import random
from itertools import combinations

import pytest

from sales_star.llm.decontamination import MASKS, SHORTEST, find_contamination
from tests.llm.conftest import sentence


@pytest.mark.parametrize("size", range(SHORTEST, 14))
def test_masks_find_every_run_with_a_fifth_of_its_words_changed(size):
    places = [{at + i for i in mask} for mask in MASKS for at in range(size - max(map(max, MASKS)))]
    assert all(any(not place & set(changed) for place in places) for changed in combinations(range(size), size // 5))


def test_finds_changed_passages_and_leaves_clean_texts(spark, odd_docs, no_docs):
    draw = random.Random(1)
    items = [sentence(draw, 30, 5000) for _ in range(20)]

    def changed(words: list[str], n: int) -> list[str]:
        places = draw.sample(range(len(words)), n)
        return ["other" if i in places else word for i, word in enumerate(words)]

    texts, expected = [], set()
    for i, item in enumerate(items):
        words = item.split()
        around = sentence(draw, 50, 5000), sentence(draw, 50, 5000)
        part = changed(words[:13], 2) if i % 3 == 0 else [w.upper() + "," for w in words] if i % 3 == 1 else words[:8]
        texts.append((i, f"{around[0]} {' '.join(part)} {around[1]}"))
        if i % 3 < 2:
            expected.add((i, i))
    texts += [(100, " ".join(items[0].split()[5:])), (101, items[0] + " " + items[1]), (None, items[2]), (102, items[3]), (102, "short")]
    expected |= {(100, 0), (101, 0), (101, 1), (None, 2), (102, 3)}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (50, None), (51, ""), (52, "too short to tell")], "item_id long, text string")
    for block_seeds in (1_000_000, 300):  # one pass and several
        found = find_contamination(docs, benchmark, block_seeds=block_seeds).collect()
        assert len(found) == len(expected) and {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert find_contamination(odd_docs, benchmark).count() == 0
    assert find_contamination(no_docs, benchmark).count() == find_contamination(docs, benchmark.where("false")).count() == 0


def test_finds_short_items_and_scripts_without_blanks(spark):
    chinese, thai = "小明有十二个苹果他给了小红五个后来又买了三个请问他现在有几个苹果", "เมืองหลวงของประเทศไทยมีชื่อว่าอะไร"
    items = ["Who wrote Faust?", "seven", "one two three four five six seven eight", chinese, thai, "天空为什么", "a b c d e f g h i", ""]
    texts = ["He asked: who wrote Faust", "who wrote the Faust", "zero one two three four five six seven eight nine", "前天老师说" + chinese.replace("红", "刚") + "谢谢", f"ถาม {thai}", "请问天空为什么是蓝色的", "b c d e f g h i", None]
    docs, benchmark = (spark.createDataFrame([*enumerate(rows)], f"{name} long, text string") for name, rows in (("doc_id", texts), ("item_id", items)))
    found = find_contamination(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (2, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6)]
