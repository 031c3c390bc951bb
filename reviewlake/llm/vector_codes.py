"""Compress vectors to a byte for each of a few parts, in whole numbers only.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest of 256 entries of its codebook.  Codebooks start as the parts of the vectors
with the least ids and move to the middle of what is assigned to them, round by
round.  All sums are whole numbers, so results don't depend on how rows are dealt out.

*Finding the nearest entry.*  For each coordinate the entries are kept in order,
together with bit masks of the first 0, 1, 2, ... of them.  A radius around a
vector's coordinate cuts a slice out of that order; the masks at both ends
give the entries in it, and the slices of all coordinates intersect to the candidates.
If the nearest of them lies within the radius, no other entry is nearer; else the
search is repeated with a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import stored

ENTRIES = 256
# Larger components are taken to be this large, so that squares and sums fit into 64 bits.
LARGEST = 1 << 27
_ROWS = 2048


@dataclass
class Slices:
    """One part's codebook: its entries' coordinates in order, and masks of the first of them."""

    entries: np.ndarray
    ordered: np.ndarray
    masks: np.ndarray
    radius: float

    @classmethod
    def of(cls, entries: np.ndarray) -> Slices:
        """Searches start with a radius of half the entries' median distance to the next one."""
        count, size = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        bit = np.zeros((count, -(-count // 64)), np.uint64)
        bit[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count, dtype=np.uint64) % np.uint64(64))
        masks = np.zeros((size, count + 1, bit.shape[1]), np.uint64)
        for d in range(size):
            masks[d, 1:] = np.bitwise_or.accumulate(bit[order[:, d]], axis=0)
        apart = ((entries[:, None] - entries) ** 2).sum(axis=2).astype(float)
        np.fill_diagonal(apart, np.inf)
        nearest = apart.min(axis=1)
        radius = np.sqrt(np.median(nearest)) if count > 1 else 0.0
        return cls(entries, np.take_along_axis(entries, order, axis=0).T, masks, max(radius, 1.0))

    def candidates(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and an entry that differ by ``radius`` at most in every coordinate, sorted."""
        within = np.full((len(vectors), self.masks.shape[2]), ~np.uint64(0))
        for d, (ordered, masks) in enumerate(zip(self.ordered, self.masks)):
            first = np.searchsorted(ordered, vectors[:, d] - radius)
            last = np.searchsorted(ordered, vectors[:, d] + radius, "right")
            within &= masks[last] ^ masks[first]
        bits = np.unpackbits(within.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, the first of equally near ones, and its squared distance."""
        code, error = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        left, radius = np.arange(len(vectors)), self.radius
        while len(left):
            row, entry = self.candidates(vectors[left], radius)
            if len(row):
                distance = np.zeros(len(row), np.int64)
                for d in range(vectors.shape[1]):
                    distance += (vectors[left[row], d] - self.entries[entry, d]) ** 2
                found, start = np.unique(row, return_index=True)
                least = np.minimum.reduceat(distance, start)
                best = np.flatnonzero(distance == np.repeat(least, np.diff([*start, len(row)])))
                best = best[np.unique(row[best], return_index=True)[1]]
                sure = least <= radius**2
                code[left[found[sure]]], error[left[found[sure]]] = entry[best[sure]], least[sure]
                left = np.delete(left, found[sure])
            radius *= 1.5
        return code, error


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Whole-number vectors as an array of part, row and place within the part."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1).swapaxes(0, 1)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after each entry has gone to the middle of the parts nearest to it."""
    parts, _, size = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast([Slices.of(c) for c in codebooks])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                for p, rows in enumerate(_parts(batch.column("whole").slice(at, _ROWS), parts)):
                    code = shared.value[p].nearest(rows)[0]
                    np.add.at(sums[p], code, rows)
                    counts[p] += np.bincount(code, minlength=len(counts[p]))
        p, entry = np.nonzero(counts)
        columns = [pa.array(p), pa.array(entry), pa.array(counts[p, entry]), *map(pa.array, sums[p, entry].T)]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", *[f"s{d}" for d in range(size)]])

    sums = ", ".join(f"s{d} long" for d in range(size))
    totals = vectors.select("whole").mapInArrow(add, f"part long, entry long, n long, {sums}").groupBy("part", "entry")
    moved = codebooks.copy()
    # One row for each entry in use, however many vectors there are.
    for part, entry, n, *total in totals.agg(F.sum("n"), *[F.sum(f"s{d}") for d in range(size)]).collect():
        moved[part, entry] = [x // n for x in total]
    return moved


def compress(
    vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024, vector_id: str = "vec_id", vector: str = "embedding", keep: list[str] = ()
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns ``keep``, ``code`` (a byte a part) and ``error`` for each vector, and the codebooks.

    Components count as the whole numbers ``floor(scale * x)``, of 2**27 at most either way.
    ``error`` is the squared distance to what the code stands for, in these numbers.  The
    codebooks are an array of part, entry and place; with fewer than 256 vectors they have
    fewer entries.

    Vectors that are null or hold nulls or non-finite numbers are left out, and so are those
    of another length than most.  Vectors whose length is no multiple of ``parts`` are filled up
    with zeros.  Vectors of equal id are taken in order of their components.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & (F.size("vector") > 0)
    rows = vectors.select(F.struct(F.col(vector_id).alias("vec_id"), *keep).alias("kept"), F.col(vector).cast("array<double>").alias("vector")).where(finite)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes[0] if sizes else parts
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("long"))
    whole = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), -size % parts))
    rows = stored(rows.where(F.size("vector") == size).select("kept", whole.alias("whole")), "whole-vectors")
    first = rows.orderBy(F.col("kept.vec_id").asc_nulls_last(), "whole").limit(ENTRIES).select("whole").collect()
    codebooks = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -(-size // parts)).swapaxes(0, 1)
    if not first:
        return rows.select("kept.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), codebooks
    for _ in range(rounds):
        codebooks = _moved(rows, codebooks)
    shared = rows.sparkSession.sparkContext.broadcast([Slices.of(c) for c in codebooks])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                piece = batch.slice(at, _ROWS)
                found = [s.nearest(rows) for s, rows in zip(shared.value, _parts(piece.column("whole"), parts))]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                error = sum(error for _, error in found)
                yield pa.RecordBatch.from_arrays([piece.column("kept"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["kept", "code", "error"])

    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(encode, f"kept {kept}, code binary, error long").select("kept.*", "code", "error"), codebooks


def decompress(codes: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """``codes`` with the ``vector`` that each code stands for: the middle of its entries' whole-number cells."""
    if not codebooks.size:
        return codes.withColumn("vector", F.array().cast("array<double>"))
    parts = []
    for p, entries in enumerate((codebooks + 0.5) / scale):
        number = F.conv(F.hex(F.substring("code", p + 1, 1)), 16, 10).cast("int")
        parts.append(F.lit(entries.tolist())[number])
    return codes.withColumn("vector", F.concat(*parts))
