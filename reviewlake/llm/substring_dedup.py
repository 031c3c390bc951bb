"""Remove long passages that an earlier document already has.

Seed and extend.  Every window of ``n`` words has one anchor: the least of the
hashed ``k``-grams inside it (winnowing), so equal windows have equal anchors
wherever they stand.  Neighbouring windows mostly share theirs, and such a run
of windows is one *seed*.

1. Seeds whose anchor occurs in one document only can't repeat: most of a clean
   corpus ends here, at about one small row for 16 words.
2. A seed whose whole stretch of words (all its windows) occurs in an earlier
   document repeats as a whole.
3. What is left, one seed for each differing stretch around a shared anchor, is
   extended word by word to both sides: its single windows are compared.

The repeated windows of a document, joined where they overlap, are its maximal
repeats of at least ``n`` words.  All groupings are counts and minimums, which
Spark combines before it shuffles, so a passage in a third of all documents is
no hot group; no pairs of documents are ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import add_columns, map_texts, stored, text_apart
from reviewlake.llm.text import NON_SPACE, Words

_SEEDS = "anchor long, stretch long, first int, n int"


def _seeds(words: Words, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each seed."""
    at, _ = words.windows(n)
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    grams, hashes = words.windows(k)
    ranked = np.full(len(words), np.iinfo(np.uint64).max)
    ranked[grams] = hashes
    anchors = _least(ranked, n - k + 1)[at]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (anchors[1:] != anchors[:-1])]))
    return anchors[starts], at[starts], np.diff(np.append(starts, len(at)))


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each ``span`` neighbours, by doubling."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values, done = np.minimum(values[: len(values) - step], values[step:]), done + step
    return values


def _row() -> Column:
    """Tells documents apart, also such as share an id; equal rows share it and all decisions."""
    return F.xxhash64("_id", "_text")


def mark_repeats(docs: DataFrame, n: int = 50, k: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The repeated windows of each document: ``_id``, ``_row`` and ``repeats``, runs of (first window, windows).

    Documents without any are left out.
    """
    if not 0 < k <= n:
        raise ValueError("k is from 1 to n")
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).withColumn("_row", _row())

    def seed(piece: pa.RecordBatch) -> tuple[np.ndarray, list]:
        words = Words(piece.column("_text"), NON_SPACE)
        anchors, first, count = _seeds(words, n, k)
        owner = words.owner()[first]
        return owner, [anchors.view(np.int64), words.span_hashes(first, first + count + n - 1).view(np.int64), (first - words.first[owner]).astype(np.int32), count.astype(np.int32)]

    seeds = stored(map_texts(texts, _SEEDS, seed, ["_id", "_row"], "_text"), "seeds")
    met = seeds.groupBy("anchor").agg(F.min("_id").alias("a"), F.max("_id").alias("b")).where("a < b")
    shared = stored(seeds.join(met, "anchor", "left_semi"), "shared-seeds")
    stretches = shared.groupBy("anchor", "stretch").agg(F.min("_id").alias("earliest"))
    differing = stretches.groupBy("anchor").count().where("count > 1")
    placed = shared.join(stretches, ["anchor", "stretch"])
    whole = placed.where("_id > earliest").select("_id", "_row", "first", "n")

    # The first document of each stretch stands for the others when single windows are compared.
    ends = placed.where("_id = earliest").join(differing, "anchor", "left_semi")
    ends = ends.groupBy("_id", "_row").agg(F.collect_list(F.struct("first", "n", "anchor")).alias("seeds"))

    def extend(piece: pa.RecordBatch) -> tuple[np.ndarray, list]:
        words, seeds = Words(piece.column("_text"), NON_SPACE), piece.column("seeds")
        flat, owner = seeds.flatten(), np.repeat(np.arange(len(seeds)), np.diff(seeds.offsets.to_numpy()))
        first, count, anchor = (flat.field(i).to_numpy() for i in range(3))
        owner, anchor = np.repeat(owner, count), np.repeat(anchor, count)
        at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        begin = at + words.first[owner]
        return owner, [anchor, words.span_hashes(begin, begin + n).view(np.int64), at.astype(np.int32)]

    windows = map_texts(texts.join(ends, ["_id", "_row"]), "anchor long, window long, first int", extend, ["_id", "_row"], "_text")
    windows = stored(windows, "windows")
    earlier = windows.groupBy("anchor", "window").agg(F.min("_id").alias("earliest"), F.max("_id").alias("latest")).where("earliest < latest")
    single = windows.join(earlier, ["anchor", "window"]).where("_id > earliest").select("_id", "_row", "first", F.lit(1).alias("n"))
    return whole.unionByName(single).groupBy("_id", "_row").agg(F.collect_set(F.struct("first", "n")).alias("repeats"))


def drop_repeats(
    docs: DataFrame, n: int = 50, k: int = 20, keep: list[str] | None = None, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, ``kept_words`` (joined by one space) and ``clean_text``.

    Words are runs of anything but ASCII white space.  Removed is each word in a
    window of ``n`` words whose words also start, in the same order, somewhere in
    a document with a smaller id; the input decides, not what is left of it.
    ``clean_text`` keeps the white space between the words that stay.

    A null text has no words and stays null in ``clean_text``.  Repeats within
    one document, and among documents of one id, stay.  A document with a null
    id keeps all its words and takes none from others.  New columns replace
    input columns of the same names; ``keep`` names the input columns to return.
    """
    names = [f.split()[0] for f in _RESULT.split(", ")]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    whole = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.struct(*kept).alias("_doc")).withColumn("_row", _row())
    marks = mark_repeats(docs, n, k, text, doc_id)
    marked = whole.join(marks, ["_id", "_row"], "left").select("_doc", "_text", "repeats")
    out = add_columns(marked, _RESULT, lambda piece: _remove(piece, n), ["_doc"], "_text")
    return out.select("_doc.*", *names)


_RESULT = "n_words long, n_removed long, kept_words string, clean_text string"


def _remove(piece: pa.RecordBatch, n: int) -> list:
    texts = piece.column("_text")
    words, raw = Words(texts, NON_SPACE), texts.cast(pa.binary()).to_pylist()
    change = np.zeros(len(words) + 1, np.int64)
    for first, repeats in zip(words.first, piece.column("repeats").to_pylist()):
        for run in repeats or ():
            change[first + run["first"]] += 1
            change[first + run["first"] + run["n"] + n - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    removed, kept, clean = [], [], []
    for text, begin, a, b in zip(raw, words.text_starts, words.first, words.first[1:]):
        mask = gone[a:b]
        removed.append(int(mask.sum()))
        if removed[-1]:
            # From the start of each run of words that stay to the start of the next word that goes.
            steps = np.diff(np.concatenate([[0], (~mask).astype(np.int8), [0]]))
            runs = [(words.starts[a + i] - begin, words.starts[a + j] - begin if a + j < b else len(text)) for i, j in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))]
            text = b"".join(text[i:j] for i, j in runs)
        kept.append(b" ".join((text or b"").split()))
        clean.append(text)
    return [pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(clean, pa.binary()).cast(pa.string())]


def remove_repeats(docs: DataFrame, n: int = 50, k: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without passages that an earlier document has, and without documents of which nothing is left.

    Documents that had no words stay.  Columns stay as they are, but for the text.
    """
    rows = text_apart(docs, text).select("_row", F.col("_row")[doc_id].alias("_own_id"), F.col("_text").alias("_own_text"))
    left = drop_repeats(rows, n, k, ["_row"], "_own_text", "_own_id").where("n_removed < n_words or n_words = 0")
    return left.select(*[F.col("clean_text").alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c) for c in docs.columns])
