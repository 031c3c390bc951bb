"""Jobs over documents against brute-force versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, frames, near_duplicates, packing, quality, sharding, substring_dedup
from tests.llm.rows import SCHEMA, documents

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_passages(spark, docs):
    texts = [r[1] for r in documents()]
    items = [(1, " ".join(texts[0].split()[3:20]).upper()), (2, "ONE"), (2, "one"), (3, None), (4, ""), (5, "never seen here")]
    table = spark.createDataFrame(items, "item_id long, text string")
    known = [(str(i), re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))) for i, t in items]
    want = Counter()
    for doc_id, text, _ in documents():
        words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), set(), set()
        for item, item_words in known:
            n = min(10, len(item_words))
            grams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in grams:
                    hit |= set(range(i, i + n))
                    found.add(item)
        want[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    for block in (decontamination.BLOCK_BYTES, 20):  # all items at once, and in several scans
        got = decontamination.find_overlaps(docs, table, keep=["doc_id"], block_bytes=block).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert any(k[2] for k in want)


def test_remove_benchmark_spans_or_documents(spark):
    rows = spark.createDataFrame([(1, "Keep this, ONE two three! And that."), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    spans = decontamination.decontaminate(rows, items, remove="spans")
    assert spans.columns == rows.columns
    assert {tuple(r) for r in spans.collect()} == {(1, "Keep this, ! And that."), (2, "clean"), (3, None)}
    assert {r.doc_id for r in decontamination.decontaminate(rows, items).collect()} == {2, 3}


@pytest.mark.parametrize("n,k", [(50, 20), (8, 3), (4, 4)])
def test_repeated_passages(docs, n, k):
    first, want = {}, Counter()
    split = [(d, SPACED.findall(t or "")) for d, t, _ in documents()]
    for d, words in split:
        for i in range(len(words) - n + 1):
            if d is not None:
                first[tuple(words[i : i + n])] = min(d, first.get(tuple(words[i : i + n]), d))
    for d, words in split:
        gone = set()
        for i in range(len(words) - n + 1):
            if d is not None and first[tuple(words[i : i + n])] < d:
                gone |= set(range(i, i + n))
        want[d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = substring_dedup.drop_repeats(docs, n, k, keep=["doc_id"]).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_words) for r in got) == want


def linked(rows, percent=80):
    """The number of shingles and the group of each row."""
    sets = []
    for _, text, _ in rows:
        words = SPACED.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    return [(len(x), root(i)) for i, x in enumerate(sets)]


def least_ids(rows, groups):
    ids = defaultdict(list)
    for row, (_, group) in zip(rows, groups):
        ids[group].append(row[0])
    return {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}


def components(rows):
    groups = linked(rows)
    least = least_ids(rows, groups)
    return Counter((row[0], n, least[group]) for row, (n, group) in zip(rows, groups))


@pytest.mark.parametrize("few, broadcast", [(near_duplicates.FEW_PAIRS, near_duplicates.BROADCAST_ROWS), (0, 0)])
def test_near_duplicate_groups(docs, monkeypatch, few, broadcast):
    monkeypatch.setattr(near_duplicates, "FEW_PAIRS", few)  # 0: with pivots
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", broadcast)  # 0: all joins by a shuffle
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter(map(tuple, got)) == components(documents())


def test_sets_near_the_threshold_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_PAIRS", 10**9)  # no pivots: blocks alone find all links
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rand, rows = random.Random(5), []
    for i in range(120):  # invented words: most texts that change four words of a common one link only with that which changes two
        words = [f"w{i % 3}x{k}" for k in range(300)]
        for k in rand.sample(range(300), 2 if i < 3 else rand.choice([4, 5])):
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words), None))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    want = components(rows)
    assert 3 < len({g for _, _, g in want}) < 120
    assert Counter(map(tuple, got.collect())) == want


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = linked(documents())
    least = least_ids(documents(), groups)
    want = sorted(least[g] for g in {g for n, g in groups if n})
    assert sorted(r.doc_id for r in kept.where("length(trim(text)) > 1").collect() if r.text.strip()) == want


def test_unrelated_documents_with_one_id_stay(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve", "a b c d e f", "A b c d e f"]
    rows = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "doc_id long, text string")
    kept = sorted(r.text.lower() for r in near_duplicates.drop_near_duplicates(rows).collect())
    assert kept == sorted({t.lower() for t in texts})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_overlaps(empty, items).count() == 0
    assert substring_dedup.drop_repeats(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert packing.pack(packing.cut_documents(empty, keep=["doc_id"]).drop("ids")).count() == 0
    assert sharding.deal_linked(empty, 3, "text", ["doc_id"]).count() == 0


def test_tokens_come_back_from_sequences(docs):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(packing.cut_documents(docs.where("n_words = 'x' or doc_id > 100"), 64, keep=["doc_id"]), 64)
    rows = [r.asDict() for r in packed.collect()]
    spans, pieces = defaultdict(list), defaultdict(dict)
    for r in rows:
        spans[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["piece"]] = r
    for places in spans.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text, kind in documents():
        if doc_id is not None and (kind == "x" or doc_id > 100):
            parts = [pieces[doc_id][i] for i in range(len(pieces[doc_id]))]
            ids = b"".join(bytes(p["ids"]) for p in parts)
            want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            assert ids == b"".join(i.to_bytes(4, "little") for i in want)
            assert all(p["length"] == 64 for p in parts[1:])


def test_packing_leaves_other_columns_alone(spark):
    others = ["_part", "_row", "_mid", "_n", "_offset", "_number", "number", "first", "end", "each", "sequence", "at", "key0"]
    rows = [(i, 0, 300 + i, *[f"{c} {i}" for c in others]) for i in range(9)]
    pieces = spark.createDataFrame(rows, ["doc_id", "piece", "length", *others]).withColumn("length", F.col("length").cast("int"))
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in packed.collect()) == rows
    assert len({r["sequence_id"] for r in packed.collect()}) == 3


def test_packing_is_optimal_on_small_cases():
    def least(sizes, room):  # tries every sequence that a piece could go to
        best = [len(sizes)]

        def place(i, open_):
            if len(open_) >= best[0]:
                return
            if i == len(sizes):
                best[0] = len(open_)
                return
            for k in range(len(open_)):
                if open_[k] >= sizes[i]:
                    place(i + 1, open_[:k] + [open_[k] - sizes[i]] + open_[k + 1 :])
            place(i + 1, [*open_, room - sizes[i]])

        place(0, [])
        return best[0]

    import random

    rng = random.Random(1)
    extra = 0
    for _ in range(200):
        sizes = sorted((rng.randint(1, 20) for _ in range(8)), reverse=True)
        counts = Counter(sizes)
        fixed = packing.reduce_by_dominance(rest := Counter(counts), 20)
        left = [s for s, n in rest.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + least(sorted(left, reverse=True), 20) == least(sizes, 20)  # the reduction loses nothing
        solved = packing.solve(counts, 20)
        used = Counter()
        for pattern, times in solved:
            assert sum(size * each for size, each in pattern) <= 20
            for size, each in pattern:
                used[size] += each * times
        assert used == counts
        extra += sum(n for _, n in solved) - least(sizes, 20)
    assert extra <= 4


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"alone {i}" if i % 3 else f"group {i % 60}") for i in range(1000)] + [(1000 + i, "a third of all") for i in range(500)]
    dealt = sharding.deal_linked(spark.createDataFrame(rows, "doc_id long, text string"), 6, "text", ["doc_id"]).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for r in dealt:
        slots[r.shard].append(r.slot)
        places[r.text].add(r.shard)
    assert len(dealt) == 1500 and all(sorted(s) == list(range(250)) for s in slots.values()) and len(slots) == 6
    assert len(places.pop("a third of all")) == 2
    assert sum(len(p) > 1 for p in places.values()) <= 2


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    sizes = [101, 101, 90, 60, 55, 40, 35, 30, 3, 3]
    rows = [(i, f"group {g}") for i, g in enumerate(g for g, n in enumerate(sizes) for _ in range(n))]
    rows += [(len(rows) + i, f"alone {i}") for i in range(602 - len(rows))]
    dealt = sharding.deal_linked(spark.createDataFrame(rows, "doc_id long, text string"), 6, "text", ["doc_id"]).collect()
    assert sorted(Counter(r.shard for r in dealt).values()) == [100] * 4 + [101] * 2
    places = defaultdict(set)
    for r in dealt:
        places[r.text].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_repeated_passages_leave_text_between(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (2, "x\n a  b c d\ty"), (3, "b c d"), (4, "")], "doc_id long, text string")
    left = substring_dedup.remove_repeats(rows, 3, 2).orderBy("doc_id")
    assert [tuple(r) for r in left.select("doc_id", F.col("text")).collect()] == [(1, "a b c d"), (2, "x\n y"), (4, "")]


def test_whole_rows_take_their_text_to_python_once(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "first marked text", "x"), (2, "second marked text", None)], "doc_id long, Text string, more string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, "not in there")], "item_id long, text string")
    sent = []
    for module in (decontamination, quality, substring_dedup):
        monkeypatch.setattr(module, "add_columns", lambda df, *a, **b: sent.append(df) or frames.add_columns(df, *a, **b))
    for left in (quality.keep_good(rows, labels), substring_dedup.remove_repeats(rows, 3, 2), decontamination.decontaminate(rows, items)):
        assert left.columns == rows.columns
        assert sorted(left.collect()) == sorted(rows.collect())
    assert len(sent) == 4
    for df in sent:
        assert all(r[0].count("marked") == 1 for r in df.select(F.to_json(F.struct("*"))).collect())


@pytest.mark.parametrize("text", ["\n" * 2_000_000, "a" + " " * 2_000_000 + "b", "x" + "\u3000\x85" * 700 + "\x1c y", " " * 1500 + "\n"])
def test_long_white_space_is_encoded(spark, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.cut_documents(spark.createDataFrame([(text,)], "text string"), keep=[]).orderBy("piece").collect()
    assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist() == [*want, 2]
