"""Find benchmark passages in training texts, also with some words changed.

A spaced seed hashes a few words of a short window and ignores the words between
them, so a changed word in a gap does not matter.  The masks below find every run
of 10 to 13 words that a benchmark item and a text share with at most two words
changed, and every run of nine with one.  Benchmark seeds are joined with the seeds
of all texts; around each hit the item is laid over the text, and the pair counts if
the words agree well enough.

Everything is DataFrame functions, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions in a window that count; the others are ignored.
MASKS = ((0, 1, 2, 3, 6), (0, 1, 3, 5, 6), (0, 3, 4, 6, 7))
_SPAN = 1 + max(mask[-1] for mask in MASKS)
#: Words that an item needs for the masks, which miss some changes in fewer; shorter items are found unchanged.
SHORTEST = 9
#: Runs of ASCII and Latin-1 signs, general punctuation, and CJK and full-width signs.
_BETWEEN = r"[\x00-/:-`{-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff0f]+"
#: Letters of scripts without blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\x{20000}-\x{3ffff}]"


def _words(text: str) -> Column:
    """Hash of each word of a text, in lower case and without punctuation; where no blanks part words, of each letter."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $0 ")
    return F.transform(F.array_remove(F.split(spaced, _BETWEEN), ""), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, sizes: list[int], items: bool = False) -> DataFrame:
    """A row per window and mask: ``seed`` and the window's first word ``at``, beside the text's columns.

    Besides the masks, all words of each window of one of ``sizes`` make a seed.  Of
    ``items``, those of such a size have that seed only, and the others the masks'.
    """
    count, at = F.size("words"), F.col("at")
    least = min([_SPAN, *sizes])
    windows = texts.select("*", F.explode(F.when(count >= least, F.sequence(F.lit(0), count - least))).alias("at"))
    hashed = lambda kind, offsets: F.xxhash64(F.lit(kind), *[F.get("words", at + offset) for offset in offsets])
    seeds = [F.when((at + _SPAN <= count) & (count >= (SHORTEST if items else _SPAN)), hashed(i, mask)) for i, mask in enumerate(MASKS)]
    seeds += [F.when(count == size if items else at + size <= count, hashed(-size, range(size))) for size in sizes]
    return windows.select("*", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read."""
    return F.get(F.transform(F.array(value), use), 0)


def find_contamination(docs: DataFrame, benchmark: DataFrame, run: int = 13, similarity: float = 0.8, block_seeds: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item it holds a passage of.

    A pair counts if, with the item laid over the text, some ``run`` consecutive words
    (or the whole item, if shorter) agree in at least ``similarity`` of their places.
    An item of fewer than nine words counts only where all of them agree, as one changed
    word makes another phrase of it.  Case and punctuation are ignored, and each letter
    of a script without blanks, such as Chinese or Thai, is a word.  Items and texts
    without words match nothing.  Returns doc_id, item_id, n_equal (agreeing words
    over the item's length), n_item (its words) and first_word, where in the text the
    item would begin; once for each pair of ids, whatever rows repeat, with null ids
    kept as an id of their own.  Other columns are ignored.

    Benchmark seeds are broadcast in blocks of at most about ``block_seeds``, so a larger
    benchmark takes more passes, not more memory.
    """
    items = benchmark.select("item_id", _words("text").alias("item")).distinct().withColumn("key", F.xxhash64("item"))
    short = items.select(F.size("item").alias("size")).where(F.col("size").between(1, SHORTEST - 1)).distinct()
    sizes = sorted(row["size"] for row in short.collect())
    known = _seeds(items.select("key", F.col("item").alias("words")).distinct(), sizes, items=True).select("key", F.size("words").alias("n_item"), F.col("at").alias("item_at"), "seed")
    blocks = max(1, -(-known.count() // block_seeds))
    texts = _seeds(docs.select("doc_id", _words("text").alias("words")), sizes)

    first = F.col("at") - F.col("item_at")
    # The part of the text that the item lies over; it is shorter where the text ends or begins within.
    covered = F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("n_item") + F.least(first, F.lit(0)))
    found = None
    for block in range(blocks):
        part = known.where(F.pmod(F.col("seed"), F.lit(blocks)) == block) if blocks > 1 else known
        hits = texts.join(F.broadcast(part), "seed").select("doc_id", "key", first.alias("first_word"), covered.alias("covered"))
        found = hits if found is None else found.unionByName(hits)
    # Many seeds of a passage hit at the same place, which is verified once.
    places = found.groupBy("doc_id", "key", "first_word", F.xxhash64("covered")).agg(F.max("covered").alias("covered")).join(items, "key")

    here = F.least("first_word", F.lit(0))
    equal = F.transform("item", lambda word, i: F.coalesce(word == F.get("covered", i + here), F.lit(False)))
    length = F.least(F.lit(run), F.size("item"))
    agreeing = lambda flags: F.size(F.filter(flags, lambda x: x))
    close = lambda flags: F.exists(F.sequence(F.lit(1), F.size("item") - length + 1), lambda i: agreeing(F.slice(flags, i, length)) >= F.ceil(length * similarity))
    judged = places.select("doc_id", "item_id", "first_word", F.size("item").alias("n_item"), _with(equal, lambda flags: F.when(close(flags), agreeing(flags))).alias("n_equal"))
    best = F.max(F.struct("n_equal", "n_item", "first_word")).alias("best")
    return judged.groupBy("doc_id", "item_id").agg(best).where("best.n_equal is not null").select("doc_id", "item_id", "best.*")
