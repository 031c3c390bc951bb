"""Cut tokenized documents into pieces and pack them into few training sequences.

Lengths are whole numbers up to the capacity, so however many pieces there are,
their count by length says all about the packing problem: a table of at most
``capacity`` rows.  The driver solves that table; Spark numbers the pieces
in order of length, and each finds its place by its number.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import map_texts, stored
from reviewlake.operators.positions import with_global_index

# How the vocabulary's byte-pair encoding splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# Runs of white space too long for the splitter to look ahead in.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

# Lengths in one sequence with how often each occurs there, and the number of such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]
_encoders: dict[int, object] = {}


def _encoder(ranks: bytes):
    import tiktoken

    if (key := hash(ranks)) not in _encoders:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)
    return _encoders[key]


def _encoded(encoder, text: str) -> list[np.ndarray]:
    """The token ids of a text, in parts.

    All of a run of white space is one piece for the encoder, but for its last character if more text follows.
    """
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.append(encoder.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        ids.append(np.array(encoder._encode_single_piece(text[run.start() : end])))
        done = end
    return [*ids, encoder.encode_to_numpy(text[done:], allowed_special="all")]


def cut_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    keep: list[str] | None = None,
    text: str = "text",
    vocabulary: str | None = None,
) -> DataFrame:
    """The token ids of each document in pieces of at most ``capacity``.

    A document is its ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  One longer than ``capacity`` is cut so that all pieces but the first
    are full.  New columns: ``piece`` from 0, ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers); they
    replace input columns of the same names.  ``vocabulary`` is a file of
    byte-pair ranks, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = "piece int, start long, length int, ids binary"
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("piece", "start", "length", "ids")]

    def cut(batch: pa.RecordBatch) -> tuple[list, list]:
        encoder, end = _encoder(ranks.value), np.array([end_id], "<u4")
        owner, piece, start, length, ids = [], [], [], [], []
        for i, value in enumerate(batch.column(text).to_pylist()):
            tokens = np.concatenate([*_encoded(encoder, value or ""), end]).astype("<u4")
            edges = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                owner.append(i)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                ids.append(tokens[a:b].tobytes())
        return owner, [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(ids, pa.binary())]

    return map_texts(docs, columns, cut, kept, text)


def reduce_by_dominance(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Sequences that some best packing has, taken out of ``counts`` (Martello and Toth's reduction).

    For a piece, the partner that fills the sequence best dominates every other
    choice if nothing else could fill it more: if it fills it wholly, if no second
    partner fits, or if no two smaller ones together take more.  A piece that
    nothing fits beside stays alone.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for size in sorted(counts, reverse=True):
            while counts[size] > 0:
                counts[size] -= 1
                rest, lengths = capacity - size, sorted(x for x in counts if counts[x] > 0)
                counts[size] += 1
                if not lengths or lengths[0] > rest:
                    fixed.append((((size, 1),), counts.pop(size)))
                    changed = True
                    break
                best = max(x for x in lengths if x <= rest)
                if best < rest and _most_of_others(counts, lengths, size, rest) > best:
                    break
                times = counts[size] // 2 if best == size else min(counts[size], counts[best])
                fixed.append((((size, 2),) if best == size else ((size, 1), (best, 1)), times))
                counts[size] -= times
                counts[best] -= times
                changed = True
    return [(pattern, times) for pattern, times in fixed if times]


def _most_of_others(counts: Counter[int], lengths: list[int], size: int, rest: int) -> int:
    """The most that two or more pieces beside one of ``size`` can take of ``rest``; ``rest`` if three might fit."""
    least, smallest = [], lengths[:3]
    for x in smallest:
        least += [x] * min(3, counts[x] - (x == size))
    least = sorted(least)[:3]
    if len(least) < 2 or sum(least[:2]) > rest:
        return 0
    if len(least) == 3 and sum(least) <= rest:
        return rest
    most, i, j = 0, 0, len(lengths) - 1
    while i <= j:
        both = lengths[i] + lengths[j]
        if both > rest or i == j and counts[lengths[i]] - (lengths[i] == size) < 2:
            j -= 1
        else:
            most, i = max(most, both), i + 1
    return most


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room; equal ones are placed together."""
    open_: dict[int, list[list]] = {}  # by room: [pattern, number of such sequences]
    for size in sorted((x for x in counts if counts[x] > 0), reverse=True):
        left = counts[size]
        for room in sorted(r for r in open_ if r >= size):
            while left and open_.get(room):
                pattern, number = open_[room].pop()
                each = min(room // size, left)
                filled = min(number, left // each)
                if number > filled:
                    open_[room].append([pattern, number - filled])
                open_.setdefault(room - each * size, []).append([(*pattern, (size, each)), filled])
                left -= each * filled
        if left:
            each = capacity // size
            for k, number in ((each, left // each), (left % each, 1)):
                if k and number:
                    open_.setdefault(capacity - k * size, []).append([((size, k),), number])
    return [(pattern, number) for group in open_.values() for pattern, number in group]


def solve(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns of sequences that hold ``counts[length]`` pieces of each length."""
    rest = Counter({k: v for k, v in counts.items() if v})
    if any(not 0 < size <= capacity for size in rest):
        raise ValueError(f"pieces are 1 to {capacity} long")
    return reduce_by_dominance(rest, capacity) + best_fit(rest, capacity)


def pack(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Pieces of a sequence follow each other without gaps from 0.  ``length`` is at
    least 1 and at most ``capacity``; all other columns are carried along, so
    leave out large ones that a later join can bring back.  Repeated rows are
    packed as separate pieces, and no rows give no sequences.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(kept), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    first, start = {}, 0
    for length in sorted(counts):
        first[length], start = start, start + counts[length]
    places, sequence = [], 0
    for pattern, times in solve(counts, capacity):
        offset = 0
        for length, each in pattern:
            places.append((length, first[length], first[length] + each * times, each, sequence, offset))
            first[length] += each * times
            offset += each * length
        sequence += times
    places = pieces.sparkSession.createDataFrame(places, "length int, first long, end long, each int, sequence long, at long")
    # The caller's columns travel in one struct, so that none can clash with those made here.
    keys = {f"key{i}": F.col(c) for i, c in enumerate(order)}
    rows = pieces.select(F.struct(*kept).alias("piece"), "length", *[c.alias(k) for k, c in keys.items()])
    numbered = with_global_index(rows, [F.col("length"), *[F.col(k) for k in keys]], "number")
    # A few places for each length: their number is bounded by the capacity, not by the data.
    placed = numbered.join(F.broadcast(places), "length").where("number >= first and number < end")
    return placed.select(
        "piece.*",
        F.expr("sequence + (number - first) div each").alias("sequence_id"),
        F.expr("at + (number - first) % each * length").alias("offset"),
    )
