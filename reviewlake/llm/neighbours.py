"""Nearest neighbours by inner product, found with one-bit codes and checked exactly.

Each vector is taken relative to the mean, rotated at random and kept as the
signs of its coordinates, with two numbers that correct for what signs lose.
From a code the inner product with a query can be estimated, with a bound on the
error that holds nearly always because the rotation is random.  Whatever may by
its bound be among the best found so far is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.frames import stored

QUERY_BLOCK = 4096  # queries that are broadcast and compared with all codes at once
_ROWS = 1024
_PAIRS = 1 << 16
# Width of the error bound, in standard deviations of the estimate.
SURENESS = 3.0
_INDEX = "vec_id long, vector array<double>, code binary, spread double, fit double"


@dataclass
class Coder:
    """The mean and the random rotation that codes refer to."""

    mean: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, the distance from the mean, and how well the signs fit the direction."""
        apart = (vectors - self.mean) @ self.rotation
        spread = np.linalg.norm(apart, axis=1)
        fit = np.abs(apart).sum(axis=1) / np.maximum(spread, 1e-300) / np.sqrt(apart.shape[1])
        return np.packbits(apart > 0, axis=1), spread, np.where(spread > 0, fit, 1.0)

    def estimate(self, queries: np.ndarray, codes: np.ndarray, spread: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each query with each coded vector, and their error bounds."""
        size = len(self.mean)
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        products = (queries @ self.rotation).astype(np.float32) @ signs.T * (spread / fit / np.sqrt(size))
        error = SURENESS * spread * np.sqrt(np.maximum(1 / fit**2 - 1, 0) / max(size - 1, 1))
        return products + (queries @ self.mean)[:, None], np.linalg.norm(queries, axis=1)[:, None] * (error + 1e-5 * spread)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def index(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Coder | None]:
    """Codes of all usable vectors, stored, and what is needed to read them.

    Vectors that are null, zero, or hold nulls or non-finite numbers are left out, and
    so are null ids and vectors of another length than most.  Of several
    vectors with one id the least counts.
    """
    found = vectors.select(F.col(vector_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    found = found.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = stored(found, "vectors")
    size = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return found, None
    found = found.where(F.size("vector") == size[0])
    mean = found.agg(*[F.avg(F.col("vector")[i]) for i in range(size[0])]).first()
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(size[0], size[0])))[0]
    coder = Coder(np.array(mean, float), rotation)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, spread, fit = coder.encode(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(spread), pa.array(fit)], ["vec_id", "vector", "code", "spread", "fit"])

    return stored(found.mapInArrow(encode, _INDEX), "codes"), coder


class _Best:
    """The best ``k`` candidates of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.query, self.vector, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare pairs of queries and rows exactly and keep the best."""
        for k in range(0, len(query), _PAIRS):
            q, r = query[k : k + _PAIRS], row[k : k + _PAIRS]
            scores = (self.queries[q] * vectors[r]).sum(axis=1)
            good = scores >= self.least[q]
            q, v, s = (np.concatenate(x) for x in ((self.query, q[good]), (self.vector, ids[r[good]]), (self.score, scores[good])))
            order = np.lexsort((v, -s, q))
            q, v, s = q[order], v[order], s[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            keep = rank < self.k
            self.query, self.vector, self.score = q[keep], v[keep], s[keep]
            full = rank == self.k - 1
            self.least[q[full]] = s[full]


def _search(codes: DataFrame, coder: Coder, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's best ``k`` rows for every query."""
    shared = codes.sparkSession.sparkContext.broadcast((coder, ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, ids, queries = shared.value
        best = _Best(ids, queries, k)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                own, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                bits = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(own), -1)
                guess, error = coder.estimate(queries, bits, part.column("spread").to_numpy(), part.column("fit").to_numpy())
                other = ids[:, None] != own
                if not np.isfinite(best.least).all():
                    # The likeliest rows first give each query a bar to pass.
                    likely = np.argpartition(np.where(other, -guess, np.inf), min(k, len(own) - 1), axis=1)[:, :k]
                    first = np.zeros_like(other)
                    np.put_along_axis(first, likely, True, axis=1)
                    best.add(*np.nonzero(first & other), own, vectors)
                    other &= ~first
                best.add(*np.nonzero(other & (guess + error >= best.least[:, None])), own, vectors)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.vector), pa.array(best.score)], ["query_id", "vec_id", "score"])

    return codes.select("vec_id", "vector", "code", "spread", "fit").mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: str, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding", block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each that meets the condition ``is_query`` on ``vec_id``.

    Columns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    are ranked by id.  A query is no neighbour of its own; with fewer than ``k``
    others all are returned.  See ``index`` for vectors that take no part.
    Queries are compared with all codes in blocks of ``block``.
    """
    codes, coder = index(vectors, vector_id, vector)
    spark, parts = vectors.sparkSession, []
    rows = codes.where(is_query).select("vec_id", "vector").toLocalIterator() if coder else iter(())
    while taken := [r for _, r in zip(range(block), rows)]:
        found = _search(codes, coder, np.array([r[0] for r in taken], np.int64), np.array([r[1] for r in taken]), k)
        parts.append(stored(found, "neighbours"))
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for part in parts:
        found = found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
