"""Tell the language of a text by word pieces, whatever way the words are cut.

Each language has a probability for every piece of a fixed public vocabulary.  A
word has many segmentations into pieces; its probability in a language is the
sum over all of them, which the forward algorithm adds up from left to right.
A text is the product of its words, and Bayes' rule compares the languages.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.frames import add_columns
from reviewlake.llm.text import NON_SPACE, Words, bounded, mix

UNKNOWN = "und"
_MARK = "▁".encode()  # stands for the space before a word
_STRETCH = 32  # bytes of all words that are gone through together
_WORDS_AT_ONCE = 2048
_BYTE_SCALE = 16.0  # keeps products of probabilities near 1
_TABLE_BITS = 20
_KNOWN_WORDS = 300_000


def _vocabulary(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _pieces(model: bytes) -> list[bytes]:
    """The bytes of each piece; a byte piece is that byte, a control piece is empty."""
    v = _vocabulary(model)
    return [
        bytes([int(v.id_to_piece(i)[3:5], 16)]) if v.is_byte(i) else b"" if v.is_control(i) or v.is_unknown(i) else v.id_to_piece(i).encode()
        for i in range(v.get_piece_size())
    ]


@dataclass
class PieceModel:
    """``languages``, for each piece its hash, which no other has, and its probability in each of them, and how long pieces are."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    lengths: tuple[int, ...] = tuple(range(1, 17))
    _known: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def __post_init__(self):
        # A piece is looked up by the low bits of its hash; the few that meet others there follow in a second table.
        self._tables, left = [], np.arange(len(self.hashes))
        while len(left):
            table = np.full(1 << _TABLE_BITS, -1, np.int32)
            slots = (self.hashes[left] & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)
            table[slots] = left
            self._tables.append(table)
            left = left[table[slots] != left]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        slots, found = (hashes & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64), np.full(len(hashes), -1, np.int32)
        for table in self._tables:
            at = table[slots]
            found = np.where((at >= 0) & (self.hashes[at] == hashes), at, found)
        return found

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of each word's probability in each language, over all segmentations.

        Words are gone through side by side, a stretch at a time.  Only as many sums are kept as a piece
        is long, and they are brought back near 1 after each stretch, so words may be of any length.
        """
        sizes, longest = np.array([len(w) for w in words]), max(self.lengths)
        order = np.argsort(-sizes, kind="stable")
        letters = np.frombuffer(b"".join(words[i] for i in order) + bytes(_STRETCH + longest), np.uint8)
        sizes = sizes[order]
        starts, total = np.cumsum(sizes) - sizes, np.zeros((len(words), len(self.languages)))
        forward = np.zeros((_STRETCH + longest, len(words), len(self.languages)))
        forward[0] = 1
        for begin in range(0, int(sizes.max(initial=0)), _STRETCH):
            n = np.searchsorted(-sizes, -begin, "left")  # words that go on come first
            forward = forward[:, :n]
            place, word, end, piece = self._pieces_in(letters, starts[:n] + begin, sizes[:n] - begin)
            cuts = np.searchsorted(place, np.arange(_STRETCH + 1))
            for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                forward[end[lo:hi], word[lo:hi]] += forward[k, word[lo:hi]] * self.chances[piece[lo:hi]]
            on = np.searchsorted(-sizes, -begin - _STRETCH, "left")  # words that don't end here
            done = np.arange(on, n)
            total[done] += np.log(forward[sizes[done] - begin, done])
            forward = np.concatenate([forward[_STRETCH:], np.zeros_like(forward[:_STRETCH])])
            peak = forward.max(axis=0)
            peak[peak == 0] = 1
            forward /= peak
            total[:on] += np.log(peak[:on])
        total[order] = total - (sizes * np.log(_BYTE_SCALE))[:, None]
        return total

    def _pieces_in(self, letters: np.ndarray, starts: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that begin in the next stretch of each word: their places, sorted, words, ends and numbers."""
        at = starts[:, None] + np.arange(_STRETCH)
        room = left[:, None] - np.arange(_STRETCH)
        word, place = np.nonzero(room > 0)
        at, room, hashes, found = at[word, place], room[word, place], np.zeros(len(word), np.uint64), []
        for length in range(1, max(self.lengths) + 1):
            fits = room >= length
            if not fits.all():
                at, room, hashes, word, place = (x[fits] for x in (at, room, hashes, word, place))
            hashes = hashes * np.uint64(257) + letters[at + length - 1] + np.uint64(1)
            if length in self.lengths:
                piece = self._find(mix(hashes))
                hit = np.flatnonzero(piece >= 0)
                found.append((place[hit], word[hit], place[hit] + length, piece[hit]))
        place, word, end, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(place, kind="stable")
        return place[order], word[order], end[order], piece[order]

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """The sum of its words' scores for each text."""
        words = Words(texts, NON_SPACE)
        hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        known, scores = self._known or (np.zeros(0, np.uint64), np.zeros((0, len(self.languages))))
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        new = known[at] != hashes if len(known) else np.ones(len(hashes), bool)
        mine = np.empty((len(hashes), len(self.languages)))
        mine[~new] = scores[at[~new]]
        mine[new] = self._new_words(words, first[new])
        if len(known) + new.sum() <= _KNOWN_WORDS:
            merged = np.concatenate([known, hashes[new]])
            order = np.argsort(merged)
            self._known = merged[order], np.concatenate([scores, mine[new]])[order]
        total, full = np.zeros((len(texts), len(self.languages))), words.counts > 0
        if full.any():
            total[full] = np.add.reduceat(mine[place], words.first[:-1][full], axis=0)
        return total

    def _new_words(self, words: Words, numbers: np.ndarray) -> np.ndarray:
        # Words of like length are scored together.
        numbers, back = numbers[order := np.argsort(words.ends[numbers] - words.starts[numbers])], np.argsort(order)
        found = [_MARK + words.data[a:b].tobytes() for a, b in zip(words.starts[numbers], words.ends[numbers])]
        scores = [self.word_scores(found[k : k + _WORDS_AT_ONCE]) for k in range(0, len(found), _WORDS_AT_ONCE)]
        return np.concatenate([np.zeros((0, len(self.languages))), *scores])[back]


def learn(docs: DataFrame, rows: int | None = None, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", vocabulary: str | None = None) -> PieceModel:
    """Piece probabilities of each language from all documents whose language is known.

    With ``rows``, each language is learnt from so many of its documents at most, picked by a hash of their ids.
    ``vocabulary`` is a SentencePiece model, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(lang).alias("lang"), F.col(text).alias("_text"))
    if rows is not None:  # only ids are sorted and broadcast; texts are read where they are
        first = Window.partitionBy("lang").orderBy(F.xxhash64("_id"), "_id")
        picked = known.select("lang", "_id").where("_id is not null").distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= rows)
        known = known.join(F.broadcast(picked), ["lang", "_id"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, counts = _vocabulary(proto), defaultdict(Counter)
        for batch in batches:
            for piece in bounded(batch, "_text"):
                for language, value in zip(piece.column("lang").to_pylist(), piece.column("_text").to_pylist()):
                    counts[language].update(v.encode(value))
        for language, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["lang", "piece", "n"])

    found = known.mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages, pieces = sorted(found["lang"].unique()), _pieces(proto)
    # A letter can be both a piece and a byte piece; pieces with equal bytes count as one.
    chosen = list(dict.fromkeys(p for p in pieces if p))
    places = {p: i for i, p in enumerate(chosen)}
    chances = np.full((len(chosen), len(languages)), 0.1)
    for language, i, n in zip(found["lang"], found["piece"], found["n"]):
        if pieces[i] in places:
            chances[places[pieces[i]], languages.index(language)] += n
    chances /= chances.sum(axis=0)
    hashes = np.array([_hash(p) for p in chosen], np.uint64)
    sizes = np.array([len(p) for p in chosen])
    return PieceModel(languages, mix(hashes), chances * _BYTE_SCALE ** sizes[:, None], tuple(sorted(set(sizes.tolist()))))


def _hash(piece: bytes) -> int:
    value = 0
    for letter in piece:
        value = (value * 257 + letter + 1) % (1 << 64)
    return value


def predict(docs: DataFrame, model: PieceModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language, and ``score``, its probability.

    A null text, or one without any letter, is ``und`` with a score of 0; so is
    every text if the model knows no language.  The new columns replace input
    columns of the same names; ``keep`` names the input columns to return.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tell(piece: pa.RecordBatch) -> list:
        texts, model = piece.column(text), shared.value
        lettered = np.array([bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        if not lettered.any():
            return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))]
        scores = model.text_scores(texts)
        best = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [pa.array([model.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]), np.where(lettered, sure, 0.0)]

    return add_columns(docs, "lang_pred string, score double", tell, keep, text)
