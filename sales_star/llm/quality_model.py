"""Text quality by a factorisation machine.

The inputs of a text are its words, hashed into a fixed number of features, and
statistics of its structure and length.  The score is a bias, a weight for each
feature, and for each pair of features the product of two short vectors.  The
pair sum needs no loop over pairs: for each dimension it is half of the squared
sum less the sum of squares.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sales_star.llm.text import Words, blocks, hash_words, split_words

#: Shares of: capitals, digits, other ASCII signs; words equal to the one before;
#: distinct words; words of one sign; words ending in three signs; then mean word length and length.
STATISTICS = 9
_CAPITAL, _DIGIT, _SIGN = (np.zeros(256, dtype=bool) for _ in range(3))
_CAPITAL[65:91] = _DIGIT[48:58] = True
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


@dataclass
class Features:
    """Sparse rows: the features of text i are those where ``row`` is i."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    size: int

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, self.size)


def _statistics(words: Words, hashes: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The statistics of each text, each about 0 to 1."""
    size = len(words.first) - 1
    count = np.maximum(np.diff(words.first), 1)
    per_text = lambda flags: np.bincount(words.text, flags, size)
    length = words.stop - words.start
    within = lambda table: (total := np.r_[0, np.cumsum(table[words.data])])[words.stop] - total[words.start]
    letters = np.maximum(per_text(length), 1)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    last, sign = words.stop - 1, _SIGN[words.data] if len(words.data) else np.zeros(1, bool)
    tail = (length > 3) & sign[last] & sign[np.maximum(last - 1, 0)] & sign[np.maximum(last - 2, 0)]
    return np.stack(
        [
            *(per_text(within(table)) / letters for table in (_CAPITAL, _DIGIT, _SIGN)),
            per_text(again) / count,
            distinct / count,
            per_text((length == 1) & sign[words.start]) / count,
            per_text(tail) / count,
            letters / count / 10,
            np.log1p(letters) / 12,
        ],
        axis=1,
    )


def features(texts: pa.Array, bits: int) -> Features:
    """Hashed words (counts scaled to unit length) and statistics of each text."""
    words = split_words(texts)
    size = len(texts)
    hashes = hash_words(words, lower=True)
    keys, counts = np.unique((words.text.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)), return_counts=True)
    row, column = (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
    norm = np.sqrt(np.bincount(row, counts.astype(float) ** 2, size))
    statistics = _statistics(words, hashes, np.bincount(row, minlength=size))
    return Features(
        np.r_[row, np.repeat(np.arange(size), STATISTICS)],
        np.r_[column, np.tile(np.arange(STATISTICS) + (1 << bits), size)],
        np.r_[counts / norm[row], statistics.ravel()],
        size,
    )


class FactorisationMachine:
    """Bias, feature weights and one short vector for each feature."""

    def __init__(self, bits: int, rank: int):
        self.bits, self.bias = bits, 0.0
        self.weights = np.zeros((1 << bits) + STATISTICS)
        self.factors = np.random.default_rng(0).normal(0, 0.05, (rank, len(self.weights)))

    def _score(self, x: Features) -> tuple[np.ndarray, list[np.ndarray]]:
        total, sums = self.bias + x.sums(self.weights[x.column] * x.value), []
        for factor in self.factors:
            part = factor[x.column] * x.value
            sums.append(x.sums(part))
            total += (sums[-1] ** 2 - x.sums(part**2)) / 2
        return total, sums

    def probabilities(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._score(x)[0], -30, 30)))

    def fit(self, batches: list[tuple[Features, np.ndarray]], epochs: int, rate: float = 0.1, decay: float = 1e-5) -> None:
        """Adaptive gradient steps on the log loss."""
        share = np.clip(np.concatenate([y for _, y in batches]).mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen = np.full(len(self.weights), 1e-3), np.full(self.factors.shape, 1e-3)
        for _ in range(epochs):
            for x, y in batches:
                score, sums = self._score(x)
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
                self.bias -= rate * error.sum()
                pull = error[x.row] * x.value

                def step(parameter: np.ndarray, past: np.ndarray, slope: np.ndarray) -> None:
                    slope = np.bincount(x.column, slope, len(parameter)) + decay * parameter
                    past += slope**2
                    parameter -= rate * slope / np.sqrt(past)

                for factor, past, total in zip(self.factors, seen[1], sums):
                    step(factor, past, pull * (total[x.row] - factor[x.column] * x.value))
                step(self.weights, seen[0], pull)


def fit_quality(labelled: DataFrame, bits: int = 16, rank: int = 4, steps: int = 2_000) -> FactorisationMachine | None:
    """Train on ``labelled`` (text, label 0 or 1) in one task; None without rows.

    The caller bounds the number of rows.  ``steps`` is how many small batches the
    training takes, so that few rows are gone over more often.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [(features(b.column("text"), bits), b.column("label").to_numpy()) for b in blocks(batches, size=100_000)]
        if ready:
            model = FactorisationMachine(bits, rank)
            model.fit(ready, epochs=-(-steps // len(ready)))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    rows = labelled.select("text", F.col("label").cast("double")).coalesce(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(rows[0]["model"]) if rows else None


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is good, by a model trained on ``labels``.

    ``labels`` has doc_id and label (0 or 1).  Null labels and ids are left out, and
    rows that share an id count as one with their mean label, rounded up.  At most
    ``sample_rows`` labelled documents, chosen by a hash of their ids, are trained on;
    every document is scored.  Null and empty texts are scored by their (empty)
    statistics.  Without any label, every score is 0.5.

    Other columns come back unchanged, but for one already named ``quality``.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    docs = docs.drop("quality")
    names = [*docs.columns, "quality"]
    texts = docs.select("doc_id", "text")
    # The hinted side has at most sample_rows rows of two numbers.
    model = spark.sparkContext.broadcast(fit_quality(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in blocks(batches):
            found = fitted.probabilities(features(batch.column("text"), fitted.bits)) if fitted else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=names)

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("quality", DoubleType())]))
