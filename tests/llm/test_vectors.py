"""Jobs over vectors against brute-force versions, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlake.llm import near_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, node string, place string"


def near_rows():
    """Groups of near copies, exact copies, loners and odd rows."""
    rng, rows = np.random.default_rng(3), []
    for group in range(12):
        centre = rng.normal(size=24)
        for _ in range(1 if group % 3 == 0 else 30):
            vector = centre / np.linalg.norm(centre) + rng.normal(size=24) * 0.025
            rows.append([len(rows), [float(x) for x in vector.astype(np.float32)], group % 2, "n", "p"])
    rows += [[500 + k, rows[k][1], rows[k][2], None, "copy"] for k in (1, 2, 2, 40)]
    rows += [[600, rows[1][1], 1 - rows[1][2], "n", "other label"], [601, rows[1][1], None, "n", "no label"], [None, rows[2][1], rows[2][2], "n", "no id"]]
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [[700 + k, v, 0, "n", "odd"] for k, v in enumerate(odd)]
    rows += [[3, [3 * x for x in rows[3][1]], rows[3][2], "n", "repeated id"]] * 2
    return rows


def brute_force_links(rows, similarity):
    usable = [v is not None and len(v) == 24 and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v, *_ in rows]
    units = np.array([np.array(r[1]) / np.linalg.norm(r[1]) if ok else np.zeros(24) for r, ok in zip(rows, usable)])
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    alike = (units @ units.T >= similarity) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(alike, False)
    group = list(range(len(rows)))
    for a, b in zip(*np.nonzero(alike)):
        group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, x in zip(rows, group) if x == g and r[0] is not None), default=None) for g in group}
    return [(r[0], int(n), least[g], r[0] == least[g]) for r, n, g in zip(rows, alike.sum(axis=1), group)]


@pytest.mark.parametrize("part", [near_vectors.PART, 7])  # whole cells, and cells dealt into parts
def test_near_duplicate_vectors(spark, monkeypatch, part):
    monkeypatch.setattr(near_vectors, "PART", part)
    rows = near_rows()
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.98, tables=16)
    order = lambda r: (r[0] is None, r)
    want = sorted(brute_force_links(rows, 0.98), key=order)
    assert sorted((tuple(r) for r in got.collect()), key=order) == want
    assert sum(r[1] for r in want) > 500 and max(r[1] for r in want) < 60


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicate_vectors(empty).collect() == []
    odd = spark.createDataFrame([(1, None, 1, "", ""), (2, [1.0], None, "", "")], SCHEMA)
    assert {tuple(r) for r in near_vectors.near_duplicate_vectors(odd).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}


def test_nearest_lattice_points():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 2
    found = near_vectors.nearest_point(points)
    others = found[:, None] + near_vectors.STEPS  # a nearer point would be one step away
    assert (((points - found) ** 2).sum(axis=1)[:, None] <= ((points[:, None] - others) ** 2).sum(axis=2) + 1e-9).all()
    assert len(np.unique(near_vectors.STEPS, axis=0)) == 240 and np.allclose((near_vectors.STEPS**2).sum(axis=1), 2)


def brute_force_codes(rows, parts, entries):
    """Codes, errors and codebooks by comparing each part with every entry."""
    usable = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 24 and None not in v and np.isfinite(v).all()]
    usable.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    whole = np.floor(np.array([v for _, v in usable]) * 1024).astype(np.int64).reshape(len(usable), parts, -1)
    books, codes, errors = [], [], 0
    for p in range(parts):
        x, book = whole[:, p], whole[:entries, p].copy()
        for k in range(5):
            apart = ((x[:, None] - book) ** 2).sum(axis=2)
            code = apart.argmin(axis=1)
            for e in set(code) if k < 4 else ():
                book[e] = x[code == e].sum(axis=0) // (code == e).sum()
        books.append(book)
        codes.append(code)
        errors = errors + apart.min(axis=1)
    return sorted((i is None, i, bytes(int(c[k]) for c in codes), int(errors[k])) for k, (i, _) in enumerate(usable)), np.array(books)


@pytest.mark.parametrize("entries", [256, 20])
def test_vector_codes(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "ENTRIES", entries)
    rows = near_rows()
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=["node"])
    want, want_books = brute_force_codes(rows, 4, entries)
    assert found.columns == ["vec_id", "node", "code", "error"] and (books == want_books).all()
    assert sorted((r.vec_id is None, r.vec_id, bytes(r.code), r.error) for r in found.collect()) == want
    back = {r.vec_id: r.vector for r in vector_codes.decompress(found, books).collect()}
    for vec_id, vector, *_ in rows[:50]:
        error = next(w[3] for w in want if w[1] == vec_id)
        if vec_id != 3:
            assert abs(np.linalg.norm(np.array(back[vec_id]) - vector) * 1024 - error**0.5) < 5


def test_codes_of_few_vectors(spark):
    rows = [(1, None, 0, "", ""), (2, [float("nan")], 0, "", "")]
    assert vector_codes.compress(spark.createDataFrame(rows, SCHEMA))[0].collect() == []
    found, books = vector_codes.compress(spark.createDataFrame([(1, [1e30, -1.0, 0.0, 0.5, 0.25], 0, "", "")], SCHEMA))
    assert [tuple(r) for r in found.collect()] == [(1, b"\0\0\0\0", 0)]
    assert books.reshape(-1).tolist() == [1 << 27, -1024, 0, 512, 256, 0, 0, 0]
