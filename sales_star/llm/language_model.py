"""Log-probabilities of texts under a log-bilinear language model.

Each word that makes up a certain share of the corpus is a class of its own; all rarer
words are dealt into a fixed number of further classes by their hash.  The words before
a token give a predicted vector, each through its own position's weights.  Classes of
like frequency form groups, and a token is scored in two steps: the group, then the
class in it, both by products of vectors with that prediction.  So each token takes two
short sums instead of one over all classes.  Word counts over the whole training corpus
share out the classes of rare words, so that every word has a probability and all of
them sum to one.

Training is by noise-contrastive estimation: the model learns to tell each real
group and class from ones drawn at random, which needs no such sum.  Every partition
goes over its own documents from the same start, and the results are averaged, those
of a word by how often it occurred.  Scoring does sum, in batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_star.llm.text import blocks, hash_words, split_words
from sales_star.session import fresh_dir

#: Stands for the end of a text among word hashes.
END = np.int64(0)
#: Counts below this share of all tokens are looked up by a join; at most so many words lie above it.
_FREQUENT = 1 << 21
_HELD_WORDS = 1_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by END, and the text of each token."""
    words = split_words(texts)
    hashes, ends = hash_words(words, lower=True).view(np.int64), words.first[1:]
    return np.insert(hashes, ends, END), np.insert(words.text, ends, np.arange(len(texts)))


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word (by hash, A-Z folded) and of the end of text in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.Series] = []
        merged = lambda: pd.concat(held).groupby(level=0, sort=False).sum()
        as_batch = lambda s: pa.RecordBatch.from_arrays([pa.array(s.index.to_numpy()), pa.array(s.to_numpy())], names=["word", "n"])
        for batch in blocks(batches):
            held.append(pd.Series(*np.unique(_tokens(batch.column("text"))[0], return_counts=True)[::-1]))
            if sum(map(len, held)) > 2 * _HELD_WORDS:
                held = [merged()]
                if len(held[0]) > _HELD_WORDS:
                    yield as_batch(held.pop())
        if held:
            yield as_batch(merged())

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LogBilinearModel:
    """Vectors of classes as context and as prediction, of groups as prediction, and position weights.

    ``counts`` holds the training tokens of each class, the most frequent first, so that
    each run of ``size`` classes is a group.  All parameters lie in the rows of one table.
    The last number of a predicting vector is a bias.
    """

    def __init__(self, counts: np.ndarray, context: int = 6, rank: int = 16):
        classes, draw = len(counts), np.random.default_rng(0)
        self.size = max(1, round(classes**0.5))
        self.groups = -(-classes // self.size)
        self.share = (counts + 1) / (counts + 1).sum()
        edges = np.arange(0, self.groups * self.size, self.size)
        self.group_share = np.add.reduceat(self.share, edges)
        self.table = draw.normal(0, 0.1, (classes + 1 + context + self.groups, 2 * rank + 1)).astype(np.float32)
        self.context, self.target, self.position, self.group = self._parts(self.table)
        self.position[:] = 1 / np.sqrt(context)
        self.target[:, -1] = np.log(self.share / self.group_share[np.arange(classes) // self.size])
        self.group[:, -1] = np.log(self.group_share)

    def _parts(self, table: np.ndarray) -> tuple[np.ndarray, ...]:
        """Views of a table: vectors as context (the last stands before a text), as prediction, position weights, groups."""
        classes, rest = len(self.share), len(table) - self.groups
        rank = table.shape[1] // 2
        return table[: classes + 1, :rank], table[:classes, rank:], table[classes + 1 : rest, :rank], table[rest:, rank:]

    def before(self, classes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Classes at the positions before each token, nearest first."""
        start, seen = len(self.target), np.full((len(self.position), len(classes)), len(self.target))
        for j, row in enumerate(seen, 1):
            row[j:] = np.where(text[j:] == text[:-j], classes[:-j], start) if j < len(classes) else start
        return seen

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """The vector that the classes before each token predict, and a one for the bias."""
        total = np.ones((before.shape[1], self.target.shape[1]), dtype=np.float32)
        total[:, :-1] = self.context[before[0]] * self.position[0]
        for row, weight in zip(before[1:], self.position[1:]):
            total[:, :-1] += self.context[row] * weight
        return total

    def log_probabilities(self, classes: np.ndarray, text: np.ndarray, step: int = 1024) -> np.ndarray:
        """Natural log-probability of each token's class, normalised over groups and over classes in the group."""
        before, group = self.before(classes, text), classes // self.size
        prediction = np.concatenate([self.predicted(before[:, lo : lo + step]) for lo in range(0, len(classes), step)] or [self.predicted(before)])
        out = np.zeros(len(classes))

        def add(rows: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> None:
            vectors = np.ascontiguousarray(vectors.T)
            for lo in range(0, len(rows), step):
                part = rows[lo : lo + step]
                scores = prediction[part] @ vectors
                scores -= scores.max(axis=1, keepdims=True)
                picked = scores[np.arange(len(part)), own[part]]
                np.exp(scores, out=scores)
                out[part] += picked - np.log(scores.sum(axis=1))

        add(np.arange(len(classes)), self.group, group)
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
            first = group[rows[0]] * self.size
            add(rows, self.target[first : first + self.size], classes - first)
        return out

    def start_learning(self) -> None:
        self._past = np.full_like(self.table, 0.1)
        self._ends = np.r_[0, np.cumsum(self.share)]
        group = np.arange(len(self.share)) // self.size
        self._offset = np.log(self.share / self.group_share[group]).astype(np.float32)

    def learn(self, classes: np.ndarray, text: np.ndarray, draw: np.random.Generator, noise: int = 32, step: int = 4096, rate: float = 0.1) -> None:
        """One pass of noise-contrastive updates.

        Each token's class competes with one drawn from its group, and its group with
        ``noise`` groups drawn for the whole step.
        """
        all_before, rank = self.before(classes, text), self.context.shape[1]
        inner, outer = np.arange(rank), np.arange(rank + 1)
        chance = lambda odds: 1 / (1 + np.exp(-odds))
        scatter = lambda rows, values, shift, size: np.bincount((rows[:, None] * len(shift) + shift).ravel(), values.ravel(), size * len(shift)).reshape(size, -1)
        group_offset = np.log(noise * self.group_share).astype(np.float32)
        slopes, room = np.empty_like(self.table), np.empty_like(self.table)
        context, target, position, groups = self._parts(slopes)
        for lo in range(0, len(classes), step):
            own, before = classes[lo : lo + step], all_before[:, lo : lo + step]
            prediction, group = self.predicted(before), own // self.size
            slopes[:] = 0

            first = group * self.size
            other = np.searchsorted(self._ends, self._ends[first] + draw.random(len(own)) * self.group_share[group], side="right") - 1
            other = np.clip(other, first, np.minimum(first + self.size, len(self.share)) - 1)
            vectors, rivals = self.target[own], self.target[other]
            real = 1 - chance((prediction * vectors).sum(axis=1) - self._offset[own])[:, None]
            false = -chance((prediction * rivals).sum(axis=1) - self._offset[other])[:, None]
            pull = real * vectors + false * rivals
            target += scatter(np.concatenate([own, other]), np.concatenate([real * prediction, false * prediction]), outer, len(target))

            drawn = np.searchsorted(self._ends, draw.random(noise), side="right").clip(1, len(self.share)) - 1
            drawn //= self.size
            vectors, rivals = self.group[group], self.group[drawn]
            real = 1 - chance((prediction * vectors).sum(axis=1) - group_offset[group])[:, None]
            false = -chance(prediction @ rivals.T - group_offset[drawn])
            pull += real * vectors + false @ rivals
            groups += scatter(group, real * prediction, outer, len(groups))
            np.add.at(groups, drawn, false.T @ prediction)

            pull = pull[:, :-1]
            context += scatter(before.ravel(), pull * self.position[:, None], inner, len(context))
            for j, row in enumerate(before):
                position[j] = (pull * self.context[row]).sum(axis=0)
            self._past += np.square(slopes, out=room)
            np.sqrt(self._past, out=room)
            slopes *= rate
            slopes /= room
            self.table += slopes


class Classes:
    """Finds the class of each token: its own for a frequent word, one of ``rare`` by hash for others.

    ``words`` are the frequent words in order of their hashes, ``counts`` the training tokens
    of each, then those of each class of rare words.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words, self.rare = words, len(counts) - len(words)
        order = np.argsort(-counts, kind="stable")
        self.counts, self.place = counts[order], np.argsort(order)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and which class of rare words it is in (-1: none)."""
        rare = tokens % self.rare
        if not len(self.words):
            return self.place[rare], rare
        at = np.searchsorted(self.words, tokens).clip(max=len(self.words) - 1)
        own = self.words[at] == tokens
        return self.place[np.where(own, at, len(self.words) + rare)], np.where(own, -1, rare)


def _train(docs: DataFrame, classes: Classes) -> LogBilinearModel:
    """Average of what each partition learns in one pass; a class counts by its tokens there."""
    model = LogBilinearModel(classes.counts)
    columns = [f"v{i}" for i in range(model.table.shape[1])]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, draw = LogBilinearModel(classes.counts), np.random.default_rng(TaskContext.get().partitionId())
        seen = np.zeros(len(model.table), dtype=np.int64)
        model.start_learning()
        for batch in blocks(batches):
            tokens, text = _tokens(batch.column("text"))
            found = classes.find(tokens)[0]
            model.learn(found, text, draw)
            seen += np.bincount(found, minlength=len(seen))
            seen[len(classes.counts) :] += len(tokens)
        rows = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *map(pa.array, model.table[rows].T.copy())], names=["i", "seen", *columns])

    parts = docs.select("text").mapInArrow(learn, "i long, seen long, " + ", ".join(f"{c} float" for c in columns))
    learned = parts.groupBy("i").agg(*[(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in columns]).toPandas()
    model.table[learned["i"].to_numpy(np.int64)] = learned[columns].to_numpy(np.float32)
    return model


def score_texts(docs: DataFrame, learn_from: Column, share: int = 1 << 17, rare: int = 1 << 12) -> DataFrame:
    """Log10-probability of every text under a model of the rows that ``learn_from`` selects.

    A text's tokens are its words, with A-Z folded to lower case, and one end.  A
    null or empty text is only an end.  Returns doc_id, n_tokens, n_known (tokens
    whose word was seen in training), train_tokens, base_score (smoothed word
    frequencies alone) and score (the language model).  Each row is scored by
    itself, so repeated rows and null ids come back as they are.  Without
    training rows every word is unseen.

    A word that makes up at least one in ``share`` training tokens has vectors of its
    own, so there are never more than ``share`` such words.  All others have one of
    ``rare`` further vectors each, and within those they are told apart by their
    counts, which cover the whole training corpus.
    """
    if share > _FREQUENT:
        raise ValueError(f"share may be at most {_FREQUENT}")
    spark = docs.sparkSession
    training = docs.where(learn_from)
    path = fresh_dir(spark, "word-counts")
    word_counts(training).write.parquet(path)
    counts = spark.read.parquet(path)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # No more than _FREQUENT words can each hold that share of all tokens.
    frequent = counts.where(F.col("n") * _FREQUENT >= total).toPandas().sort_values("word")
    known, times = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    top = times * share >= total
    # Rare words share out their class by smoothed counts, with one unseen word in each.
    dealt = counts.where(F.col("n") * share < total).groupBy(F.pmod("word", F.lit(rare)).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    rest, kinds = np.zeros((2, rare), dtype=np.int64)
    rest[dealt["class"].to_numpy(np.int64)], kinds[dealt["class"].to_numpy(np.int64)] = dealt["n"], dealt["words"]
    classes = Classes(known[top], np.r_[times[top], rest])
    model = _train(training, classes)
    outside = np.log10(rest + 0.1 * (kinds + 1))
    whole = np.log10(total + 0.1 * (distinct + 1))
    shared = spark.sparkContext.broadcast((model, classes, outside, known, np.log10(times + 0.1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, groups, outside, table, logs = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            tokens, text = _tokens(batch.column("text"))
            size = len(batch)
            each = lambda values: np.bincount(text, values, size)
            own, other = groups.find(tokens)
            place = np.searchsorted(table, tokens).clip(max=max(len(table) - 1, 0))
            found = table[place] == tokens if len(table) else np.zeros(len(tokens), dtype=bool)
            log_count = np.where(found, logs[place], 0.0) if len(table) else np.zeros(len(tokens))
            likely = fitted.log_probabilities(own, text) / np.log(10)
            unknown = tokens[~found]
            edges = np.r_[0, np.cumsum(np.bincount(text[~found], minlength=size))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(size)),
                    batch.column("doc_id"),
                    pa.array(np.bincount(text, minlength=size)),
                    pa.array(each(found).astype(np.int64)),
                    pa.array(each(log_count - whole)),
                    pa.array(each(likely + np.where(other < 0, 0, log_count - outside[other]))),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(unknown)),
                ],
                names=["row", "doc_id", "n_tokens", "n_found", "base", "model", "rare"],
            )
            row += size

    path = fresh_dir(spark, "text-scores")
    schema = "row long, doc_id long, n_tokens long, n_found long, base double, model double, rare array<long>"
    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, schema).write.parquet(path)
    scored = spark.read.parquet(path)
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("n") * _FREQUENT < total), "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_found") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
