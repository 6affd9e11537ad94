"""Documents whose sets of word n-grams overlap almost wholly, by blocked products of the incidence matrix.

The matrix has a row for each document and a column for each n-gram.  Its product
with itself counts the n-grams that two documents share, and a pair is discarded
when that count is below what the two set sizes demand.

Only few documents can reach the demanded count, so the product is taken in blocks
of documents that may:

* A linked set shares all but a few of its n-grams with one other set.  So a document
  goes first if more than those few occur in no other set.  A third of all n-grams,
  chosen by hash, is counted over the whole corpus, which rules most documents out.
* Two linked sets of at most m n-grams differ in at most d = 2m(1 - t) / (1 + t) of
  them.  N-grams are dealt into more than d parts, so that some part is the same in
  both sets; a digest of each part finds such documents.  No link is missed.
* Documents connected by equal parts form a block.  Where many share a passage, small
  parts are equal by chance; so the n-grams of crowded blocks are dealt anew, in
  other ways, until the blocks no longer fall apart.
* A task multiplies the rows of a block and returns links that connect the same
  documents, not all pairs.
* A large block is cut.  All its documents meet a first piece; only those that this
  leaves apart from the largest component meet the other pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_star.llm.components import connected_components
from sales_star.llm.simhash import lowest_reached
from sales_star.llm.text import blocks, hash_words, mix, split_words
from sales_star.session import fresh_dir

_ODD = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Columns of the incidence matrix that one dense product holds.
_COLUMNS = 4096
#: N-grams whose hashes lie below this, a third of all, are counted over the corpus.
_COUNTED = np.uint64((1 << 64) // 3)
#: Stands for several sets among their names.
_SHARED = np.iinfo(np.int64).min


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Hashes of the distinct n-grams of each text, ascending; A-Z count as a-z.

    A text of fewer than n words has its whole sequence as its only n-gram, a text
    without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words, lower=True)
    with np.errstate(over="ignore"):
        grams = sum((hashes[i : len(hashes) - n + 1 + i] * _ODD[i] for i in range(n)), np.zeros(max(len(hashes) - n + 1, 0), np.uint64))
        grams = mix(grams)
        for lo, hi in zip(words.first[:-1], words.first[1:]):
            if hi - lo >= n:
                yield np.unique(grams[lo : hi - n + 1])
            else:
                yield mix(np.array([(hashes[lo:hi] * _ODD[: hi - lo]).sum() + np.uint64(hi - lo)])) if hi > lo else grams[:0]


class Parts:
    """Digests of which two sets have at least one in common if their Jaccard similarity reaches ``least``."""

    def __init__(self, least: Fraction):
        self.least = least
        #: Sizes at which classes of sets begin, each half as large again as the last.
        self.begins = [1]
        while self.begins[-1] < 1 << 40:
            self.begins.append(max(self.begins[-1] + 1, self.begins[-1] * 3 // 2, int(self.begins[-1] / least) + 1))

    def digests(self, grams: np.ndarray, deal: int = 0) -> np.ndarray:
        """Digests of one set, given as ascending hashes; each ``deal`` splits sets in another way."""
        if not len(grams):
            return grams
        if deal:
            grams = np.sort(mix(grams ^ _ODD[deal]))
        own = int(np.searchsorted(self.begins, len(grams), side="right")) - 1
        # A set is dealt as its class demands, and as the next one does if a linked set can lie there.
        reaches = int(len(grams) / self.least) >= self.begins[own + 1]
        return np.concatenate([self._of_class(grams, c) for c in ([own, own + 1] if reaches else [own])])

    def _of_class(self, grams: np.ndarray, size_class: int) -> np.ndarray:
        largest = self.begins[size_class + 1] - 1
        differ = int(2 * largest * (1 - self.least) / (1 + self.least))
        # Linked sets agree on more than ``spare`` parts.  So on one of two n-grams or more, unless
        # both have too many smaller parts; only then do parts of one n-gram count, which many
        # documents have in common by chance.
        spare = 1 + differ // 5 if differ else 0
        count = differ + 1 + spare
        part = (grams >> np.uint64(20)) % np.uint64(count)
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        heavy = np.diff(np.r_[starts, len(part)]) > 1
        with np.errstate(over="ignore"):
            tag = np.uint64(size_class + 1) * _ODD[0]
            found = mix(np.add.reduceat(grams[order], starts) + part[starts] * _ODD[1] + tag)
            if count - heavy.sum() <= spare:
                return found[heavy]
            if count - len(starts) > spare:
                # All equal parts may be empty.  Then the sets share one of their few smallest n-grams.
                few = len(grams) - int(np.ceil(len(grams) * self.least)) + 1
                found = np.r_[found, mix(grams[:few] * _ODD[2] + tag)]
        return found


def shared_counts(rows: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of n-grams that each row shares with each of the others."""
    counts = np.zeros((len(rows), len(others)), dtype=np.float32)
    left, right = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (rows, others))
    names, column = np.unique(np.concatenate([*rows, *others]), return_inverse=True)
    a, b = column[: len(left)], column[len(left) :]
    both = (np.bincount(a, minlength=len(names)) > 0) & (np.bincount(b, minlength=len(names)) > 0)
    place = np.cumsum(both) - 1
    a, left, b, right = place[a][both[a]], left[both[a]], place[b][both[b]], right[both[b]]
    order, other = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    a, left, b, right = a[order], left[order], b[other], right[other]
    for lo in range(0, int(both.sum()), _COLUMNS):
        (i, j), (k, m) = (np.searchsorted(x, [lo, lo + _COLUMNS]) for x in (a, b))
        width = min(_COLUMNS, int(both.sum()) - lo)
        x, y = np.zeros((len(rows), width), np.float32), np.zeros((len(others), width), np.float32)
        x[left[i:j], a[i:j] - lo] = 1
        y[right[k:m], b[k:m] - lo] = 1
        counts += x @ y.T
    return counts


def _block_links(least: Fraction, frame: pd.DataFrame) -> pd.DataFrame:
    """Links within each block of a frame, between rows of the left and of the right side, as few as connect the same."""
    top, bottom = least.numerator, least.denominator
    found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
    for _, block in frame.groupby("block", sort=False):
        left, right = block[block["side"] <= 0], block[block["side"] >= 0]
        if not len(left) or not len(right):
            continue
        rows, others = ([np.frombuffer(s, np.uint64) for s in x["grams"]] for x in (left, right))
        counts = shared_counts(rows, others)
        sizes = np.array([len(s) for s in rows])[:, None] + np.array([len(s) for s in others])
        i, j = np.nonzero(counts * float(top + bottom) >= sizes * float(top))
        nodes, place = np.unique(np.r_[left["node"].to_numpy(), right["node"].to_numpy()], return_inverse=True)
        lowest = lowest_reached(len(nodes), place[i], place[len(left) + j])
        tied = np.flatnonzero(lowest != np.arange(len(nodes)))
        found.append(pd.DataFrame({"a": nodes[tied], "b": nodes[lowest[tied]]}))
    return pd.concat(found)


def similar_documents(docs: DataFrame, n: int = 4, least: Fraction = Fraction(85, 100), piece: int = 2000, crowd: int = 50) -> DataFrame:
    """Each document's number of distinct n-grams and its component of similar documents.

    Documents (doc_id, text) are linked if the Jaccard similarity of their n-gram sets
    is at least ``least``.  Returns doc_id, ``n_shingles`` and component_id, the
    smallest doc_id that links reach, the document's own included; one row per row.
    ``piece`` is the number of documents whose rows one product multiplies; blocks of
    more than ``crowd`` documents are dealt anew.  Neither changes the result.

    Null and empty texts are linked with nothing.  A row without doc_id links others,
    but its component is null if no member has an id.  Rows that share a doc_id are
    told apart by their texts.  Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    parts = Parts(least)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, f"ngrams-{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def node(grams: np.ndarray) -> int | None:
        """Name of a set in the graph of links; none for an empty set."""
        with np.errstate(over="ignore"):
            return int(mix(np.array([(grams * _ODD[3]).sum() + np.uint64(len(grams))])).view(np.int64)[0]) if len(grams) else None

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = [(len(s), node(s)) for s in ngram_sets(batch.column("text"), n)]
            sizes, nodes = (pa.array(x, pa.int64()) for x in (zip(*sets) if sets else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), sizes, nodes], names=["doc_id", "row", "n_shingles", "node"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chosen n-grams and the set each lies in; _SHARED for those of several sets here, however many."""
        for batch in blocks(batches):
            sets = {node(s): s[: np.searchsorted(s, _COUNTED)] for s in ngram_sets(batch.column("text"), n)}
            grams = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            nodes = np.repeat(np.array([name or 0 for name in sets], np.int64), [len(s) for s in sets.values()])
            order = np.argsort(grams, kind="stable")
            grams, nodes = grams[order], nodes[order]
            first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
            nodes = np.where(np.diff(np.r_[first, len(grams)]) > 1, _SHARED, nodes[first])
            yield pa.RecordBatch.from_arrays([pa.array(grams[first].view(np.int64)), pa.array(nodes)], names=["gram", "node"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = pa.array([s.tobytes() for s in ngram_sets(batch.column("text"), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets], names=["node", "grams"])

    def dealt(deal: int):
        def digests_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digests = [parts.digests(np.frombuffer(s.as_buffer(), np.uint64), deal) for s in batch.column("grams")]
                row = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").take(pa.array(row)), pa.array(np.concatenate([np.zeros(0, np.uint64), *digests]).view(np.int64)), batch.column("node").take(pa.array(row))],
                    names=["block", "digest", "node"],
                )

        return digests_of

    def blocks_of(equal: DataFrame) -> DataFrame:
        """Documents connected by equal digests: node and block."""
        keys = [c for c in equal.columns if c != "node"]
        lowest = F.first("node").over(Window.partitionBy(*keys).orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
        near = equal.select(F.col("node").alias("a"), lowest.alias("b")).where("a != b")
        # A document and its partners all link to the lowest of them: about one link each, however many digests agree.
        star = near.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        ends = star.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        return connected_components(ends.where("a != b").distinct()).withColumnRenamed("component", "block")

    rows = stored(docs.mapInArrow(named, "doc_id long, row long, n_shingles long, node long"), "rows")

    # N-grams of one set only, by set.  One row stands for the copies of a set.
    held = docs.select("text").mapInArrow(counted, "gram long, node long").groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = held.where((F.col("node") == F.col("last")) & (F.col("node") != _SHARED)).groupBy("node").agg(F.count("*").alias("alone"))
    spare = F.expr(f"n_shingles * {least.denominator - least.numerator} div {least.denominator}")
    distinct = rows.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"))
    chosen = stored(distinct.join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select("node", "row"), "chosen")
    sets = stored(docs.join(chosen, "row").select("node", "text").dropDuplicates(["node"]).mapInArrow(listed, "node long, grams binary"), "sets")

    digests = sets.select("node", F.lit(0).cast("long").alias("block"), "grams").mapInArrow(dealt(0), "block long, digest long, node long")
    blocked = stored(blocks_of(digests.drop("block")), "blocks")

    before = float("inf")
    for deal in range(1, 20):
        crowded = blocked.groupBy("block").count().where(F.col("count") > crowd).select("block")
        within = stored(blocked.join(crowded, "block"), "crowded")
        now = within.count()
        if now == 0 or now > 0.9 * before:
            break
        before = now
        again = blocks_of(sets.join(within, "node").select("node", "block", "grams").mapInArrow(dealt(deal), "block long, digest long, node long"))
        blocked = stored(blocked.join(crowded, "block", "left_anti").select("node", "block").unionByName(again), "blocks")

    weight = F.greatest(F.count("*") / piece, F.sum(F.octet_length("grams")) / (piece * 8000))
    placed = sets.join(blocked, "node")
    cut = placed.groupBy("block").agg(F.ceil(weight).cast("int").alias("pieces"))
    blocked = stored(blocked.join(cut, "block"), "blocks")
    sets = sets.join(blocked, "node")

    def place(pieces: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(pieces)).cast("int")

    def multiplied(frame: DataFrame) -> DataFrame:
        return frame.groupBy("task").applyInPandas(lambda f: _block_links(least, f), "a long, b long")

    # Small blocks share tasks; of a large one, each piece meets the first.
    tasks = max(1, blocked.count() // piece)
    small = sets.where("pieces = 1").select("node", "block", "grams", F.lit(0).alias("side"), F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"))
    large = sets.where("pieces > 1").withColumn("piece", place("pieces"))
    meets = F.when(F.col("piece") == 0, F.sequence(F.lit(0), F.col("pieces") - 1)).otherwise(F.array("piece"))
    against_first = large.select("*", F.explode(meets).alias("other")).select(
        "node", "block", "grams", F.when(F.col("other") == 0, 0).when(F.col("piece") == 0, -1).otherwise(1).alias("side"), F.xxhash64("block", "other").alias("task")
    )
    links = stored(multiplied(small.unionByName(against_first)), "links")

    if not blocked.where("pieces > 1").isEmpty():
        reached = connected_components(links.join(large.select(F.col("node").alias("a")), "a", "left_semi"))
        labelled = large.select("node", "block", "pieces").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
        largest = labelled.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
        rest = labelled.join(largest, ["block", "component"], "left_anti")
        shares = rest.groupBy("block").agg(F.ceil(F.count("*") / piece).cast("int").alias("shares"))
        rest = stored(rest.join(shares, "block").select("node", place("shares").alias("share")), "rest")
        left = large.join(rest, "node").select("node", "block", "grams", F.lit(-1).alias("side"), "share", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
        right = large.join(shares, "block").select("node", "block", "grams", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "piece")
        crossed = left.unionByName(right).withColumn("task", F.xxhash64("block", "share", "piece")).drop("share", "piece")
        links = links.unionByName(stored(multiplied(crossed), "cross-links"))

    reached = connected_components(links)
    labelled = rows.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
