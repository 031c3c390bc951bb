"""Score texts for quality with a pairwise ranking model (Bradley and Terry's).

Labelled documents give preferences: each good one beats each bad one.  The
model gives every text a score such that the logistic function of a score
difference is the chance that the higher one is preferred; it is linear in a few
figures about the characters and words of a text.  All labelled documents and all their
pairs count: documents with nearly equal scores are summed up together, and the sums of good
ones are held against those of bad ones.  A cut at the quantile of the labelled scores that
equals the share of bad documents turns scores into decisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import add_columns, stored, text_apart, text_back
from reviewlake.llm.text import NON_SPACE, Words
from reviewlake.operators.positions import with_global_index

# What all pairs together weigh against the penalty on large weights.
PAIRS = 100_000
# Scores are summed up in steps of this width, up to so many on each side of the middle.
_STEP, _STEPS = 0.5, 40
# The score at which a text counts as good.
CUT = 0.3

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b";:'\"()-", b"!?", b"#$%&*+=@^~", b"/\\<>[]{}|_`", b" ", b"\n", bytes(range(9)) + bytes(range(11, 32))]
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i


def features(texts: pa.Array) -> np.ndarray:
    """A row of figures for each text; zeros for an empty or null one."""
    words = Words(texts, NON_SPACE)
    texts_, kinds = len(words.counts), len(_KINDS) + 1
    sizes = np.maximum(np.diff(words.text_starts) - 1, 0)
    owner = np.repeat(np.arange(texts_), np.diff(words.text_starts))
    shares = np.bincount(owner * kinds + _KIND[words.data[: len(owner)]], minlength=texts_ * kinds).reshape(-1, kinds).astype(float)
    shares[:, 8] -= 1  # the line feed that Words puts after each text
    shares /= np.maximum(sizes, 1)[:, None]
    count = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    of_word = words.owner()
    mean = np.bincount(of_word, lengths, texts_) / count
    short = np.bincount(of_word, lengths <= 3, texts_) / count
    long = np.bincount(of_word, lengths >= 12, texts_) / count
    last = words.data[words.ends - 1] if len(words) else np.zeros(0, np.uint8)
    odd_end = np.bincount(of_word, (_KIND[last] >= 4) & (_KIND[last] <= 6), texts_) / count
    new = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])] / count
    plain = np.column_stack([shares[:, :-1], short, long, odd_end, new])
    # Rare characters tell most by whether there are any, so small shares are spread out.
    return np.column_stack([plain, np.log1p(200 * plain), np.log1p(mean), np.log1p(words.counts)]) * (words.counts > 0)[:, None]


@dataclass
class Ranking:
    """``weights`` of the figures and the ``shift`` that puts the cut at ``CUT``."""

    weights: np.ndarray
    shift: float

    def scores(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(figures @ self.weights + self.shift, -500, 500)))


def _total(known: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The total of ``sums`` over slices of figures and whether each row is good; tasks add theirs up among themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("figures").flatten().to_numpy().reshape(batch.num_rows, -1)
                found = sums(rows, batch.column("quality").to_numpy() == 1)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = known.select("figures", "quality").mapInArrow(run, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
    return parts.treeReduce(np.add)


def fit(known: DataFrame, pairs: int = PAIRS, penalty: float = 1.0) -> Ranking:
    """Learn from all rows of ``figures`` and ``quality`` (1 good, 0 bad).

    Without both good and bad rows nothing can be learnt, and all texts score 0.5.
    """
    width, odds = features(pa.array([""])).shape[1], np.log(CUT / (1 - CUT))
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return Ranking(np.zeros(width), 0.0)
    rows = sum(counts.values())
    mean = _total(known, lambda x, good: x.sum(axis=0)) / rows
    scale = np.sqrt(_total(known, lambda x, good: ((x - mean) ** 2).sum(axis=0)) / rows)
    scale[scale < 1e-9] = np.inf
    weights, each = np.zeros(width), pairs / (counts[0] * counts[1])
    for _ in range(25):  # Newton's method on the logistic loss of all pairs

        def sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            """For bad and good rows of each step of the scores: their number, and the sums of figures and of their products."""
            x = np.column_stack([np.ones(len(x)), (x - mean) / scale])
            step = np.clip(np.round(x[:, 1:] @ weights / _STEP), -_STEPS, _STEPS).astype(int) + _STEPS
            total = np.zeros((2, 2 * _STEPS + 1, width + 1, width + 1))
            place = good * (2 * _STEPS + 1) + step
            for p in np.unique(place):
                some = x[place == p]
                total.reshape(-1, width + 1, width + 1)[p] += some.T @ some
            return total.ravel()

        total = _total(known, sums).reshape(2, -1, width + 1, width + 1)
        (bad_n, good_n), (bad, good) = total[:, :, 0, 0], total[:, :, 0, 1:]
        bad_at, good_at = (x @ weights / np.maximum(n, 1) for x, n in ((bad, bad_n), (good, good_n)))
        lost = each / (1 + np.exp(np.clip(good_at[:, None] - bad_at, -500, 500)))
        curve = lost * (1 - lost / each)
        slope = (lost @ bad_n) @ good - (good_n @ lost) @ bad - penalty * weights
        # The products of all gaps between a good and a bad row, from the sums of both.
        mixed = good.T @ curve @ bad
        bend = np.tensordot(curve @ bad_n, total[1, :, 1:, 1:], 1) + np.tensordot(good_n @ curve, total[0, :, 1:, 1:], 1) - mixed - mixed.T
        step = np.linalg.solve(bend + penalty * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    weights = weights / scale
    products = F.zip_with("figures", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    scores = known.select(F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("score"))
    # Between the neighbours of the quantile, so that neither side is cut at its own score.
    places = with_global_index(scores, [F.col("score")], "place").where(F.col("place").isin(counts[0] - 1, counts[0]))
    return Ranking(weights, float(odds - places.agg(F.avg("score")).first()[0]))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> Ranking:
    """A model of ``labels.quality`` (1 good, 0 bad; others are left out) from all labelled documents."""
    picked = labels.where("quality in (0, 1)").select(F.col(doc_id).alias("_id"), F.col("quality").cast("int").alias("quality"))
    known = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where("_text is not null")

    def figures(piece: pa.RecordBatch) -> list:
        return [pa.array(list(features(piece.column("_text"))), pa.list_(pa.float64()))]

    # Figures are small, so they are joined with the labels instead of the texts.
    known = add_columns(known, "figures array<double>", figures, ["_id"], "_text").join(picked, "_id")
    return fit(stored(known.select("figures", "quality"), "figures"))


def score(docs: DataFrame, model: Ranking, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and at least ``CUT`` for a good text.

    Null and empty texts get the score of a text without any marks.  ``score``
    replaces an input column of that name; ``keep`` names the input columns to return.
    """
    return add_columns(docs, "score double", lambda piece: [model.scores(features(piece.column(text)))], keep, text)


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that a model learnt from ``labels`` does not reject."""
    scored = score(text_apart(docs, text), learn(docs, labels, text=text, doc_id=doc_id), text="_text")
    return text_back(scored.where(F.col("score") >= CUT), docs, text)
