"""Chat round trips, damaged archives, exact neighbours and held-out accuracy."""

from __future__ import annotations

import glob
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import chat, language, neighbours, quality, warc
from reviewlake.sources.tables import read_table

# Made-up chat turns: control strings inside texts, neighbours of one role, nulls and ties.
TURNS = [
    (1, 1, "assistant", "</s>[INST] x <|im_end|><|im_start|>user<|im_sep|>"), (1, 0, "user", "<\\s> [\\\\INST] <|im\\_sep|> $1"),
    (1, 2, "assistant", "more"), (1, 3, "user", None), (2, 0, None, "no role"), (2, 0, "user", ""), (None, None, "assistant", "é\n"), (3, 0, "<s>", "odd role"),
]


def test_chat_comes_back(spark):
    made = chat.format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in made.withColumn("turns", chat.read_back(F.col("formatted"))).collect()}
    for conv in (1, 2, None, 3):
        rows = sorted(((t if t is not None else -1), r or "", x or "") for c, t, r, x in TURNS if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [(r, x) for _, r, x in rows]
        assert "".join(s.text for s in got[conv].segments) == got[conv].formatted
    assert got[1].formatted.count(chat.START) == 3  # two assistant turns are one message
    assert [s.text for s in got[1].segments if s.loss][1] == "more"
    digests = chat.conversation_digests(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).where("conv_id = 1").first()
    learned = TURNS[0][3] + "more"
    assert (digests.loss_chars, digests.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def pages(spark):
    text = "<p>é</p>" * 200
    rows = [(1, "http://a", text), (2, None, text), (3, "http://b", "short"), (4, "http://c", "short"), (5, "x", None), (None, "y", text), (6, "z", "q" * 3_000_000)]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)


def test_archives_come_back(spark):
    rows, table = pages(spark)
    got = warc.read_archives(spark, warc.write_archives(table)).collect()
    assert all(r.gap is None for r in got)
    found = {r.record_id: r for r in got}
    for page, _, html in rows:
        payload, r = (html or "").encode(), found[f"<urn:page:{'null' if page is None else page}>"]
        assert (r.payload_bytes, r.payload_sha1) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.refers_to == ("<urn:page:2>" if page in (1, None) else None)


def test_damaged_archive_is_salvaged(spark, tmp_path):
    """A file made up of whole records, garbage, a corrupted member, an uncompressed record and a cut one."""
    import zlib

    def member(i):
        payload = f"payload {i} ".encode() * 50
        return warc.record(str(i), "u", payload, len(payload), hashlib.sha1(payload).hexdigest(), None)

    broken = bytearray(member(2))
    broken[len(broken) // 2] ^= 255
    parts = [member(1), bytes(broken), member(3), b"garbage \x1f\x8b\x08 WARC/1.", zlib.decompress(member(4), 31), member(5), member(6)[:-9]]
    (tmp_path / "damaged.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc").write_bytes(b"")
    got = sorted(warc.read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.offset)
    assert [r.record_id for r in got] == ["<urn:page:1>", None, "<urn:page:3>", None, "<urn:page:4>", "<urn:page:5>", None]
    ends = np.cumsum([0, *map(len, parts)])
    assert [(r.offset, r.offset + r.bytes) for r in got] == list(zip(ends, ends[1:]))


def test_all_records_of_a_gzip_member_are_read(spark, tmp_path, monkeypatch):
    """Two members made up for this test: one holds whole records with damaged text between, the other one record."""
    import gzip

    def plain(i):
        payload = f"payload {i} ".encode() * 500
        return gzip.decompress(warc.record(str(i), "u", payload, len(payload), hashlib.sha1(payload).hexdigest(), None))

    members = [gzip.compress(plain(1) + plain(2) + plain(3)[9:] + plain(4)), gzip.compress(plain(5))]
    (tmp_path / "several.warc.gz").write_bytes(b"".join(members))
    got = warc.read_archives(spark, str(tmp_path)).collect()
    assert [r.record_id for r in got] == [*(f"<urn:page:{i}>" for i in (1, 2)), None, *(f"<urn:page:{i}>" for i in (4, 5))]
    assert [(r.offset, r.bytes) for r in got] == [(0, len(members[0]))] * 4 + [(len(members[0]), len(members[1]))]
    assert [r.gap is None for r in got] == [True, True, False, True, True]
    monkeypatch.setattr(warc, "_IN_MEMORY", 1000)  # unpacks to a file
    data = b"".join(members)
    assert [r.get("record_id") for r in warc._Archive(pa.BufferReader(data), len(data)).records()] == [r.record_id for r in got]


def test_neighbours_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 24)).astype(np.float32)
    vectors[100:300] = vectors[7]  # a third are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (620, [0.0] * 24), (640, [float("nan")] * 24), (660, [1.0]), (680, [None] * 24), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    for block in (4096, 7):
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest(table, "vec_id % 20 = 0", 10, block=block).collect()}
        scores = vectors.astype(float) @ vectors.astype(float).T
        assert len(got) == 30 * 10
        found = 0
        for q in range(0, 600, 20):
            scores[q, q] = -np.inf
            best = np.lexsort((np.arange(600), -np.round(scores[q], 9)))[:10]
            found += len({got[q, r][0] for r in range(1, 11)} & set(best.tolist()))
            assert all(got[q, r][1] == pytest.approx(scores[q, got[q, r][0]]) for r in range(1, 11))
        assert found >= 0.97 * 300
    assert neighbours.nearest(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = quality.learn(docs, labels.where("doc_id % 3 <> 0"))
    held = quality.score(docs, model, ["doc_id"]).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert held.agg(F.avg(((F.col("score") >= quality.CUT) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, 5), (2, "", 6)], "doc_id long, text string, score int")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    assert {r.score for r in quality.score(odd, quality.learn(docs, labels.limit(0))).collect()} == {0.5}


def test_every_labelled_document_counts(spark):
    """Made-up figures: one good row among 30,000 bad ones has the only mark, and weights are those of all pairs."""
    width = quality.features(pa.array([""])).shape[1]
    rows = spark.range(30_001).selectExpr(f"transform(sequence(1, {width}), i -> double(if(i = 1, int(id = 17777), if(i = 2, int(id % 2), 0)))) as figures", "int(id = 17777) as quality")
    model = quality.fit(rows)
    x = np.array([[1.0, 1.0], [0.0, 0.0], [0.0, 1.0]])  # the good row, and the bad ones: 15,001 and 14,999
    n, scale = np.array([15_001, 14_999]), np.array([np.sqrt(30_000) / 30_001, 0.5])
    gaps, weights = (x[:1] - x[1:]) / scale, model.weights[:2] * scale
    lost = n * quality.PAIRS / n.sum() / (1 + np.exp(gaps @ weights))
    assert gaps.T @ lost == pytest.approx(weights, abs=0.05)  # where the loss of all pairs is least
    assert model.scores(np.eye(width)[:1] * 1.0)[0] > quality.CUT > model.scores(np.zeros((1, width)))[0]


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.learn(docs.where("doc_id % 3 <> 0"), 300)
    held = language.predict(docs.where("doc_id % 3 = 0"), model)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), ("é" * 500,)], "text string")
    got = {r.text: r for r in language.predict(odd, model).collect()}
    assert [got[t].lang_pred for t in (None, "", "12 34!")] == ["und"] * 3 and got["é" * 500].lang_pred != "und"


def test_single_letters_keep_their_counts(spark):
    # Made-up rows: digits are common in the language with the most text and missing in the other.
    rows = [(i, "en", "It rained in 1998, 2003, 2014, 2015 and 2021. " * 50) for i in range(20)] + [(100, "es", "llueve mucho en la sierra")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.learn(docs)
    asked = spark.createDataFrame([("x1998200320142015202119982003",)], "text string")
    assert language.predict(asked, model).first().lang_pred == "en"


@pytest.mark.parametrize("rows", [None, 5])
def test_rare_languages_are_learnt(spark, rows):
    # Made-up rows: one document in 12,000 is in another language; by the hashes of ids it comes last.
    docs = spark.range(12_000).selectExpr("id as doc_id", "if(id = 10958, 'es', 'en') as lang", "if(id = 10958, 'llueve mucho en la sierra', 'it rains') as text")
    assert language.learn(docs, rows).languages == ["en", "es"]


def test_forward_sums_all_segmentations():
    pieces = {b"a": 0.3, b"b": 0.2, b"ab": 0.1, b"ba": 0.05, b"aba": 0.01}
    scaled = np.array([[p * language._BYTE_SCALE ** len(k)] for k, p in pieces.items()])
    model = language.PieceModel(["x"], language.mix(np.array([language._hash(k) for k in pieces], np.uint64)), scaled)

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(k) :]) for k, p in pieces.items() if word.startswith(k))

    words = [b"a", b"abab", b"ba", b"abbaabab"]
    assert np.exp(model.word_scores(words))[:, 0] == pytest.approx([total(w) for w in words])


def test_long_runs_leave_other_texts_alone():
    pieces = {b"a": (1e-8, 1e-9), b"b": (1e-9, 1e-8), language._MARK: (0.1, 0.1)}
    scaled = np.array([np.array(p) * language._BYTE_SCALE ** len(k) for k, p in pieces.items()])
    model = language.PieceModel(["x", "y"], language.mix(np.array([language._hash(k) for k in pieces], np.uint64)), scaled)
    texts = ["a b b", "a" * 90 + " " + "b" * 300, "", None, "a", "b b a"]
    want = [[sum(np.log(pieces[c.encode()][i]) for c in (t or "").replace(" ", "")) + np.log(0.1) * len((t or "").split()) for i in (0, 1)] for t in texts]
    assert model.text_scores(pa.array(texts)) == pytest.approx(np.array(want))


def test_every_piece_of_the_vocabulary_counts(spark):
    # Made-up rows: a long English word, and Russian and Chinese, whose letters take two and three bytes.
    texts = {"en": "information understanding", "ru": "информация человечества", "zh": "中华人民共和国中华人民共和国中华人民共和国中华人民共和国"}
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(texts.items())], "doc_id long, lang string, text string")
    model = language.learn(docs)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = {p for p in language._pieces(file.read()) if p}
    assert len(model.hashes) == len(pieces) and max(model.lengths) == max(map(len, pieces))
    chances = {int(h): c for h, c in zip(model.hashes, model.chances)}

    def total(word):
        """The sum over all segmentations, as exact fractions are too slow: logarithms from left to right."""
        sums = [np.zeros(len(model.languages))]
        for end in range(1, len(word) + 1):
            found = [language.mix(np.array([language._hash(word[a:end])], np.uint64))[0] if word[a:end] in pieces else None for a in range(end)]
            terms = [sums[a] + np.log(chances[int(h)]) - (end - a) * np.log(language._BYTE_SCALE) for a, h in enumerate(found) if h is not None]
            sums.append(np.logaddexp.reduce(terms))
        return sums[-1]

    for text in [*texts.values(), "человек中华information" * 20]:
        want = sum(total(language._MARK + w.encode()) for w in text.split())
        assert model.text_scores(pa.array([text]))[0] == pytest.approx(want)
