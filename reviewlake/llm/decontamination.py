"""Find and remove passages of benchmark items in training texts.

The word n-grams of the items are small, so each task gets all of them (in
blocks of a fixed size, one scan of the documents for each) and slides the same
window over its texts: a table of hash bits rejects nearly every window, and
what passes is compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import add_columns, stored, text_apart, text_back
from reviewlake.llm.text import ALPHANUMERIC, Words

# Text of the items whose n-grams are broadcast at once; they take about 60 times as much memory.
BLOCK_BYTES = 2 << 20
_FILTER_BITS = 22
_NAMES = ("n_words", "n_hit", "items", "spans")
_COLUMNS = "n_words long, n_hit long, items array<string>, spans array<struct<first: int, last: int>>"
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class Grams:
    """The n-grams of some items: by length, their words and the items that have them."""

    def __init__(self, items: list[tuple[str, str | None]], n: int):
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        self.filters: dict[int, np.ndarray] = {}
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        owner = words.owner()
        for length in sorted({min(n, int(c)) for c in words.counts if c}):
            at, hashes = words.windows(length)
            own = np.minimum(words.counts[owner[at]], n) == length
            self.filters[length] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[length][hashes[own] >> np.uint64(64 - _FILTER_BITS)] = True
            for i in at[own]:
                self.items[length][words.joined(i, i + length)].add(items[owner[i]][0])
        self.items = {length: dict(found) for length, found in self.items.items()}

    def scan(self, piece: pa.RecordBatch, text: str, again: bool) -> list:
        """The values of the new columns; ``again``: add to what an earlier block found."""
        words = Words(piece.column(text), ALPHANUMERIC, lower=True)
        owner, change = words.owner(), np.zeros(len(words) + 1, np.int64)
        found: list[set[str]] = [set() for _ in words.counts]
        if again:
            for i, (items, spans) in enumerate(zip(piece.column("items").to_pylist(), piece.column("spans").to_pylist())):
                found[i] |= set(items)
                for span in spans:
                    change[words.first[i] + span["first"]] += 1
                    change[words.first[i] + span["last"] + 1] -= 1
        for length, known in self.items.items():
            at, hashes = words.windows(length)
            for i in at[self.filters[length][hashes >> np.uint64(64 - _FILTER_BITS)]]:
                if items := known.get(words.joined(i, i + length)):
                    change[i] += 1
                    change[i + length] -= 1
                    found[owner[i]] |= items
        hit = np.cumsum(change[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(hit)])
        spans = [_runs(hit[a:b]) if before[a] < before[b] else [] for a, b in zip(words.first, words.first[1:])]
        n_hit = before[words.first[1:]] - before[words.first[:-1]]
        return [pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()), pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.array(spans, _SPANS)]


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    steps = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))]


def _cut(piece: pa.RecordBatch) -> list:
    """Each text without its spans and what stands between their words."""
    texts, clean = piece.column("_text"), []
    words = Words(texts, ALPHANUMERIC)
    for text, spans, first, begin in zip(texts.to_pylist(), piece.column("spans").to_pylist(), words.first, words.text_starts):
        if spans:
            raw, parts, done = text.encode(), [], 0
            for span in spans:
                parts.append(raw[done : words.starts[first + span["first"]] - begin])
                done = words.ends[first + span["last"]] - begin
            text = b"".join([*parts, raw[done:]]).decode()
        clean.append(text)
    return [pa.array(clean, pa.string())]


def _blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    block, size = [], 0
    for row in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), text).toLocalIterator():
        if block and size + len(row[1] or "") > limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    n: int = 10,
    keep: list[str] | None = None,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    Words are runs of letters and digits (every non-ASCII character counts as
    one), A-Z lower-cased.  A document word is hit if it lies in an occurrence
    of ``n`` consecutive words of an item, or of a whole item that is shorter.
    ``items`` lists the ids, as sorted strings, of the items found; ``spans`` the
    runs of hit words, by the numbers of their first and last words from 0.

    A null or empty text has no words and no hits, nor has a null item; an item
    with a null id is called ``null``.  Repeated documents each get their own
    row.  New columns replace input columns of the same names; ``keep`` names
    the input columns to return (all by default).
    """
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in _NAMES]
    out, again = docs.select(*dict.fromkeys([*kept, text])), False
    blocks = _blocks(items, item_id, item_text, block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        grams = spark.sparkContext.broadcast(Grams(block, n))

        def scan(piece: pa.RecordBatch, grams=grams, again=again) -> list:
            return grams.value.scan(piece, text, again)

        out = add_columns(out, _COLUMNS, scan, kept if following is None else dict.fromkeys([*kept, text]), text)
        if following is not None:
            out = stored(out, "overlaps")
        block, again = following, True
    return out


def decontaminate(docs: DataFrame, items: DataFrame, n: int = 10, remove: str = "documents", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages, or without those passages.

    ``remove`` is ``documents`` or ``spans``.  Columns stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is documents or spans, not {remove!r}")
    found = find_overlaps(text_apart(docs, text), items, n, text="_text", **options)
    if remove == "documents":
        return text_back(found.where("n_hit = 0"), docs, text)
    clean = add_columns(found, "_clean string", _cut, ["_row"], "_text")
    return clean.select(*[F.col("_clean").alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c) for c in docs.columns])
