"""Small made-up corpora with the odd rows that real ones hold."""

import random

import pytest

CLASHING = "quality string, spans int, clean_text string, word int, print int, seed int, key int, at int, words int, lang string"


def sentence(draw: random.Random, size: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(size))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, null and repeated ids, copies, a long text, and columns named like the operators' own."""
    draw = random.Random(7)
    long, text = sentence(draw, 30_000), sentence(draw, 60)
    rows = [(1, text), (2, text), (2, text), (2, sentence(draw, 40)), (None, text), (None, None), (3, None), (4, ""), (5, " \t\n "), (6, long), (7, "Ärger über 中文 😀 'll <|endoftext|>\x1cz")]
    return spark.createDataFrame([(*row, "x", 1, "y", 2, 3, 4, 5, 6, 7, None) for row in rows], f"doc_id long, text string, {CLASHING}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
