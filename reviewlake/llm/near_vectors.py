"""Find groups of near-duplicate vectors by hashing them to lattice cells.

Each of several tables projects a vector at random to sixteen dimensions and
takes the nearest points of the E8 lattice in both halves; the two points name
the vector's cell.  A vector is filed there and also looks into two cells
beside it: those whose point in one half is the next nearest.  Vectors that
meet are compared by cosine, exactly.

*Groups of any size.*  Equal vectors count as one with a weight.  A crowded cell is
dealt into parts, and each pair of parts is a piece of work of its own, which
returns a count and one link for each vector, never all pairs.  Two vectors may
meet in several cells; only the first of these, in an order that both know, counts.

*What is found.*  Vectors at the threshold meet with a chance of over 0.998, closer
ones more surely; those further apart are never linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.components import connected
from reviewlake.llm.frames import stored
from reviewlake.llm.text import mix

TABLES = 8
# How far apart vectors at the threshold are in each half, on average, in units of the
# lattice, whose points are 1.4 apart.  Larger values make smaller cells.
SPACING = 0.28
# Rows of a crowded cell that are compared with as many others at once.
PART = 4096
_TILE = 128
_ROWS = 1024


def _shortest() -> np.ndarray:
    """The 240 steps from a lattice point to those nearest to it."""
    steps = [a * np.eye(8)[i] + b * np.eye(8)[j] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(x) / 2 for x in product((1, -1), repeat=8) if np.prod(x) == 1]
    return np.array(steps + halves)


STEPS = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest lattice points: whole coordinates of an even sum, or such a point moved by a half each way."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@dataclass
class Lattice:
    """The projections of all tables, and where each puts the origin."""

    projections: np.ndarray
    origin: np.ndarray
    factors: np.ndarray

    @classmethod
    def random(cls, size: int, similarity: float, tables: int) -> Lattice:
        rng = np.random.default_rng(0)
        apart = np.sqrt(max(2 - 2 * similarity, 1e-6) * 8 / max(size, 16))
        drawn = [np.linalg.qr(rng.normal(size=(max(size, 16), 16)))[0][:size] for _ in range(tables)]
        factors = rng.integers(1 << 62, size=(3, 8)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        return cls(np.hstack(drawn) * SPACING / apart, rng.random(16 * tables), factors)

    def cells(self, units: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector in each table, and the two cells beside it; vectors of another ``kind`` have others."""
        home, beside = [], []
        for at in range(0, len(units), _ROWS):
            x = (units[at : at + _ROWS] @ self.projections + self.origin).reshape(-1, 8)
            point = nearest_point(x)
            step = ((x - point) @ STEPS.T).argmax(axis=1)
            here, there = (
                mix((2 * p).astype(np.int64).view(np.uint64) @ self.factors[0]).reshape(-1, self.projections.shape[1] // 16, 2)
                for p in (point, point + STEPS[step])
            )
            table = np.arange(here.shape[1], dtype=np.uint64) * self.factors[1, 0] + kind[at : at + _ROWS, None].view(np.uint64)

            def name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return mix(a * self.factors[2, 0] + b * self.factors[2, 1] + table).view(np.int64)

            home.append(name(here[..., 0], here[..., 1]))
            beside.append(np.stack([name(there[..., 0], here[..., 1]), name(here[..., 0], there[..., 1])], axis=2))
        return np.concatenate(home), np.concatenate(beside)


def _units(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key``, cut anew so that those with equal keys stay together."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        keys = rows.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    if rest is not None:
        yield rest


def _first_meeting(home: np.ndarray, beside: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first cell in which rows ``i`` and ``j`` meet, whichever way round they are given."""
    found = np.zeros(len(i), np.int64)
    for t in reversed(range(home.shape[1])):
        a, b = home[i, t], home[j, t]
        low, high = np.minimum(a, b), np.maximum(a, b)
        visits_a, visits_b = ((beside[x, t] == y[:, None]).any(axis=1) for x, y in ((j, a), (i, b)))
        visits_low = np.where(a < b, visits_a, visits_b)
        visits_high = np.where(a < b, visits_b, visits_a)
        found = np.where((a == b) | visits_low, low, np.where(visits_high, high, found))
    return found


def _compare(rows: pa.RecordBatch, lattice: Lattice, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have links, a row that each is connected with, and how many vectors it links with.

    Rows meet if they are equal in ``place``, and belong to different parts where there are two.
    """
    place, cell, part, copies, kind = (rows.column(c).to_numpy() for c in ("place", "cell", "part", "copies", "kind"))
    units = _units(rows.column("vector"))
    home, beside = lattice.cells(units, kind)
    start, end = np.searchsorted(place, place), np.searchsorted(place, place, "right")
    links, root = np.zeros(len(place), np.int64), np.arange(len(place))
    for lo in range(0, len(place), _TILE):
        hi = min(lo + _TILE, len(place))
        i, j = np.nonzero(units[lo:hi] @ units[lo : end[hi - 1]].T >= similarity)
        i, j = i + lo, j + lo
        fit = (i < j) & (place[i] == place[j]) & ((part[i] < 0) | (part[i] != part[j]))
        i, j = i[fit], j[fit]
        first = _first_meeting(home, beside, i, j) == cell[i]
        i, j = i[first], j[first]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        linked, at = np.unique(i, return_index=True)
        for row, others in zip(linked, np.split(j, at[1:])):
            joined = np.unique(np.append(root[others], root[row]))
            if len(joined) > 1:
                same = root[start[row] : end[row]]
                same[np.isin(same, joined)] = joined[0]
    found = np.flatnonzero(links)
    return found, root[found], links[found]


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.98, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label", tables: int = TABLES
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows link if their labels are equal and the cosine of their vectors is at least
    ``similarity``.  ``n_links`` counts the other rows that one links with,
    ``component_id`` is the least id that links lead to, its own included, and ``kept``
    marks the rows that have that id.

    Rows without a label link with nothing, and neither do vectors that are null, empty,
    zero, of another length than most, or hold nulls or non-finite numbers.  Each
    repeated row counts as a row; null ids are never the least.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(vector_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("usable", F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    size = rows.where("usable").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    node = F.when(F.col("usable") & (F.size("vector") == size[0]), F.xxhash64("label", "vector"))
    rows = rows.select("vec_id", node.alias("node"), F.xxhash64("label").alias("kind"), "vector")
    alike = [F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("kind").alias("kind"), F.first("vector").alias("vector")]
    nodes = stored(rows.where("node is not null").groupBy("node").agg(*alike), "vectors")
    shared = nodes.sparkSession.sparkContext.broadcast(Lattice.random(size[0], similarity, tables))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, beside = shared.value.cells(_units(batch.column("vector")), batch.column("kind").to_numpy())
                cells = np.concatenate([home[..., None], beside], axis=2)
                node = np.repeat(batch.column("node").to_numpy(), cells[0].size)
                lives = np.broadcast_to(np.arange(3) == 0, cells.shape)
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), pa.array(node), pa.array(lives.ravel())], ["cell", "node", "lives"])

    cells = nodes.select("node", "kind", "vector").mapInArrow(file, "cell long, node long, lives boolean")
    cells = stored(cells, "cells")
    crowds = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("lives").alias("lives")).where("n > 1 and lives")
    parts = F.ceil(F.col("n") / PART)
    met = cells.drop("lives").join(crowds.select("cell", parts.alias("parts")), "cell")
    met = met.withColumn("own", F.pmod(F.xxhash64("node"), "parts")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    place = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    part = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).cast("long")
    met = met.select("node", "cell", place.alias("place"), part.alias("part")).join(nodes.select("node", "copies", "kind", "vector"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, "place"):
            row, root, links = _compare(group, shared.value, similarity)
            node = group.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[row]), pa.array(node[root]), pa.array(links)], ["node", "root", "links"])

    found = met.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "node long, root long, links long")
    found = stored(found, "links")
    roots = connected(found.where("node <> root").select("node", "root"))
    nodes = nodes.select("node", "copies", "least").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    nodes = nodes.join(nodes.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    found = rows.select("vec_id", "node").join(nodes.select("node", links, "component_id"), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
