"""Nearest neighbours by multi-index hashing.

A rotation learned on a bounded sample turns each vector into a binary code
whose Hamming distance follows the Euclidean distance.  Codes are cut into
eight-bit substrings and each substring is indexed.  Two codes within
``radius`` bits agree to within ``radius // substrings`` bits on at least one
substring (pigeonhole), so probing the index with every value that close finds
all of them.  The vectors behind the codes found are ranked by exact distance.

Vectors are spread over shards.  Queries stream past every shard, which returns
its own nearest rows, and the shards' answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class CodeModel:
    """Centre and rotation that give the codes, and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit_codes(sample: np.ndarray, k: int, rounds: int = 30, keep: float = 0.97) -> CodeModel:
    """Learn the rotation and the radius that holds a share ``keep`` of the sample's true neighbours.

    Alternates between the codes nearest to the rotated vectors and the rotation
    nearest to the codes.  True neighbours lie closer in the full table than in
    the sample, so the radius errs on the wide side.
    """
    centre = sample.mean(axis=0)
    centred = sample - centre
    _, axes = np.linalg.eigh(centred.T @ centred)
    turned = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(turned.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
        rotation = (left @ right).T
    model = CodeModel(centre, axes @ rotation, 0)
    codes, distances = model.codes(sample), []
    for i in range(min(len(sample), 300)):
        near = np.argsort(((sample - sample[i]) ** 2).sum(axis=1))[1 : k + 1]
        distances.append(_BITS[codes[near] ^ codes[i]].sum(axis=1))
    model.radius = int(np.quantile(np.concatenate(distances), keep)) if len(sample) > 1 else 0
    return model


class ShardIndex:
    """One shard's vectors with an index on every substring of their codes."""

    def __init__(self, model: CodeModel, ids: np.ndarray, vectors: np.ndarray):
        self.model, self.ids, self.vectors = model, ids, vectors
        self.codes = model.codes(vectors)
        self.order = [np.argsort(column, kind="stable") for column in self.codes.T]
        self.start = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(self.codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        flips = np.flatnonzero(_BITS <= radius // len(code))
        found = np.zeros(len(self.ids), dtype=bool)
        for part, order, start in zip(code, self.order, self.start):
            for value in flips ^ part:
                found[order[start[value] : start[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1) <= radius]

    def nearest(self, own: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows found; the radius widens until there are ``k``, or all."""
        code, radius, bits = self.model.codes(vector[None])[0], self.model.radius, 8 * self.codes.shape[1]
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != own]
            if len(rows) >= k or radius >= bits:
                break
            radius = min(bits, radius + len(code))
        distance = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[rows], distance))[:k]
        return self.ids[rows][best], distance[best]


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows that can take part, as ``id`` and ``v`` (doubles).

    Null ids, and vectors that are null, empty, all zero or hold a null or
    non-finite component, are left out.  Of rows that share an id, the smallest
    vector counts.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("v").alias("v"))
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 10_000,
    shard_rows: int = 100_000,
) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` (over the column ``id``) selects.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of
    the original vectors in double precision; ties go to the smaller id.  Rows
    that ``usable_vectors`` leaves out, and vectors of another length than most
    of the sample, take no part.  An empty table gives no rows.

    ``sample_rows`` bounds the rows that the rotation is learned on; every row is
    indexed.  ``shard_rows`` bounds the rows that one index holds.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col)
    picked = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()]
    result = "query_id long, vec_id long, score double"
    if not picked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = np.array([len(v) for v in picked])
    dimension = int(np.bincount(lengths).argmax())
    model = fit_codes(np.array([v for v in picked if len(v) == dimension]), k)
    shards = max(2 * spark.sparkContext.defaultParallelism, -(-rows.count() // shard_rows))

    rows = rows.where(F.size("v") == dimension)
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "v")
    asked = rows.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "id", "v")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, ids, held, index = None, [], [], None
        for frame in frames:
            for (number, asks), part in frame.groupby(["shard", "asks"], sort=True):
                if number != shard:
                    shard, ids, held, index = number, [], [], None
                block = np.stack(part["v"].to_numpy())
                if not asks:
                    ids.append(part["id"].to_numpy())
                    held.append(block)
                elif ids:
                    index = index or ShardIndex(model, np.concatenate(ids), np.concatenate(held))
                    found = [(own, *index.nearest(own, vector, k)) for own, vector in zip(part["id"], block)]
                    yield pd.DataFrame(
                        {
                            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                            "vec_id": np.concatenate([f[1] for f in found]),
                            "score": np.concatenate([f[2] for f in found]),
                        }
                    )

    near = stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
