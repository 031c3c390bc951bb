"""Find groups of near-duplicate documents: an exact similarity join on word shingles.

Two documents link if the Jaccard similarity of their shingle sets reaches a
threshold; groups are what links connect.

*Prefixes.*  With the shingles of all documents in one order, rare ones first,
two sets of enough similarity share a shingle among their first few, and at
least ``m`` if each looks ``m - 1`` further.  Each document picks its own ``m``: where
the shingles of its prefix are frequent, a longer prefix that demands more
common shingles costs less than verifying all who share one.

*No pairs within groups.*  Only connections matter, so where many documents share
a shingle, each is first verified against one pivot that it has most in common
with, and then against the closest of a block of them; a group of thousands of copies
takes as many comparisons, not their square.  Then all pairs that still lie in different groups are looked at, and
verified if the number and places of their common prefix shingles allow enough
similarity, so that no link between groups is lost.

Equal shingle sets count as one node, named by a 64-bit hash; among six billion
different texts one pair is expected to share a name by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.components import connected
from reviewlake.llm.frames import map_texts, stored
from reviewlake.llm.text import NON_SPACE, Words, bounded, mix

_BUCKET_BITS = 18
# A document demands up to so many common prefix shingles.
MOST_DEMANDED = 8
# Tables of up to four whole numbers a row are broadcast up to this count (64 MB), and joined by a shuffle beyond it.
BROADCAST_ROWS = 2_000_000
# Pivots are worth their comparisons while common prefix shingles make more pairs for each node than this.
FEW_PAIRS = 10
PIVOT_ROUNDS = 8
# Shingles in buckets so many times as full as most are taken to be shared without counting them.
OFTEN = 10
# Sets that share a shingle are compared in blocks of about so many.
BLOCK = 32
# Pairs looked at together in memory.
PAIRS_AT_ONCE = 1 << 20
# Texts to compare are not spread thinner than this many pairs a task, unless cores would idle.
PAIRS_A_TASK = 500
# What comparing two nodes takes, and how it is called there.
_TRAITS = {"node": "node", "_key": "key", "size": "size", "parities": "parities"}


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles in order of the texts, and where those of each text end.

    A text of fewer words is one shingle.
    """
    words = Words(texts, NON_SPACE, lower=True)
    hashes = words.windows(width)[1]
    ends = np.cumsum(np.maximum(words.counts - width + 1, 0))
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        first = words.first[short]
        hashes = np.insert(hashes, ends[short], words.span_hashes(first, first + words.counts[short]))
        ends = ends + np.searchsorted(short, np.arange(len(ends)), "right")
    return hashes, ends


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's different shingles, sorted."""
    hashes, ends = _shingles(texts, width)
    return [np.unique(x) for x in np.split(hashes, ends[:-1])]


def _name(shingles: np.ndarray) -> int:
    """A hash of a set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For two to four buckets a shingle, a bit each that tells whether an odd number of a set's shingles falls in.

    Two sets differ in at least as many shingles as in parities.
    """
    count = 64 << max(0, (2 * len(shingles) - 1).bit_length() - 6)
    buckets = (mix(shingles) & np.uint64(count - 1)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=count).astype(np.uint8) & 1, bitorder="little").view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parities of 512 buckets, whatever the size of the set, as eight numbers."""
    odd = np.bincount((mix(shingles) >> np.uint64(55)).astype(np.int64), minlength=512).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _odd_ones(a: str, b: str) -> str:
    """SQL for the number of buckets in which two sets' parities differ; 0 where one has over twice as many as the other."""

    def halved(x: str) -> str:  # the two halves of more buckets make up fewer
        return f"zip_with(slice({x}, 1, size({x}) div 2), slice({x}, size({x}) div 2 + 1, size({x}) div 2), (p, q) -> p ^ q)"

    def odd(x: str, y: str) -> str:
        return f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (n, more) -> n + more)"

    longer = f"when size({a}) = 2 * size({b}) then {odd(halved(a), b)} when size({b}) = 2 * size({a}) then {odd(a, halved(b))}"
    return f"case when size({a}) = size({b}) then {odd(a, b)} {longer} else 0 end"


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall into each of 2**18 hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for piece in bounded(batch, "_text"):
                hashes = _shingles(piece.column("_text"), width)[0]
                counts += np.bincount(hashes >> np.uint64(64 - _BUCKET_BITS), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select("_text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(1 << _BUCKET_BITS, np.int64)
    found[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return found


def _demand(excess: np.ndarray, prefix: int) -> int:
    """The number of common prefix shingles to demand of partners, so that joining a set costs least.

    ``excess`` is how frequent each of its shingles is, in order, beyond what a
    bucket holds by chance.  ``m`` common ones can't be shared with more documents
    than the frequencies of the prefix add up to, divided by ``m``; a partner to
    verify costs about as much as one more shingle in the prefix.
    """
    m = np.arange(1, min(MOST_DEMANDED, len(excess) - prefix + 1) + 1)
    return int(np.argmin(m + np.cumsum(excess)[prefix + m - 2] / m)) + 1


def _prefixes(texts: DataFrame, width: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """A row for each prefix shingle of each document: ``node``, ``size``, ``demand``, ``shingle``, its ``place`` from 1, and ``often``.

    ``often`` marks shingles in buckets far fuller than most.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def run(piece: pa.RecordBatch) -> tuple[np.ndarray, list]:
        counts, found = shared.value, []
        chance = 2 * counts.mean()
        for shingles in _sets(piece.column("_text"), width):
            if size := len(shingles):
                often = counts[shingles >> np.uint64(64 - _BUCKET_BITS)]
                order = np.argsort(often, kind="stable")
                prefix = size + (-percent * size) // 100 + 1
                demand = _demand(np.maximum(often[order] - chance, 0), prefix)
                found.append((_name(shingles), size, demand, shingles[order[: prefix + demand - 1]]))
        taken = np.array([len(x[3]) for x in found], np.int64)
        node, size, demand = (np.repeat(np.array([x[i] for x in found], kind), taken) for i, kind in enumerate((np.int64, np.int32, np.int32)))
        place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken) + 1
        shingle = np.concatenate([x[3] for x in found]) if found else np.zeros(0, np.uint64)
        often = counts[shingle >> np.uint64(64 - _BUCKET_BITS)] > OFTEN * chance
        return np.zeros(len(node), np.int64), [node, size, demand, shingle.view(np.int64), place.astype(np.int32), often]

    return map_texts(texts.select("_text"), "node long, size int, demand int, shingle long, place int, often boolean", run, [], "_text")


def _linked(groups: DataFrame, pairs: DataFrame, texts: DataFrame, traits: DataFrame, width: int, percent: int) -> tuple[DataFrame, bool]:
    """``groups`` (node, group) joined by those ``pairs`` whose similarity reaches the threshold, and whether they are a fifth at least.

    ``pairs`` holds nodes a and b and their groups x and y.  ``traits`` has the ``size``, the
    ``parities`` and a ``_key`` in ``texts`` of each node.  Sizes and parities
    rule out most pairs that are not similar; only texts that the others need are moved.
    """

    pairs = stored(pairs, "pairs")
    asked = pairs.count()
    a, b = (traits.select(*[F.col(c).alias(f"{name}_{end}") for c, name in _TRAITS.items()]) for end in "ab")
    sides = a.join(_few(pairs, asked), F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
    sides = sides.where(f"{100 + percent} * {_odd_ones('parities_a', 'parities_b')} <= {100 - percent} * (size_a + size_b)")
    pairs = stored(sides.select("key_a", "key_b", "x", "y"), "possible-pairs")
    count = pairs.count()
    keys = pairs.select(F.explode(F.array("key_a", "key_b")).alias("_key"))
    keys = _few(keys, 2 * count) if 2 * count <= BROADCAST_ROWS else keys.distinct()
    texts = stored(texts.select("_key", "_text").join(keys, "_key", "left_semi").groupBy("_key").agg(F.first("_text").alias("text")), "candidates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bounded(batch, "text_a"):
                sides = zip(*[_sets(piece.column(c), width) for c in ("text_a", "text_b")])
                counts = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sides]
                alike = [100 * common >= percent * (both - common) for common, both in counts]
                yield piece.select(["x", "y"]).filter(pa.array(alike, pa.bool_()))

    both = texts.toDF("key_a", "text_a").join(_few(pairs, count), "key_a").join(texts.toDF("key_b", "text_b"), "key_b")
    both = both.select("x", "y", "text_a", "text_b").coalesce(max(both.sparkSession.sparkContext.defaultParallelism, count // PAIRS_A_TASK))
    links = stored(both.mapInArrow(run, "x long, y long"), "links")
    if not (linked := links.count()):
        return groups, False
    roots = _few(connected(links).select(F.col("node").alias("group"), "root"), 2 * linked)
    groups = groups.join(roots, "group", "left").select("node", F.coalesce("root", "group").alias("group"))
    return stored(groups, "groups"), 5 * linked >= asked


def _few(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` of a few whole numbers, to be broadcast if there are at most ``count`` and that is not many."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def _candidates(rows: DataFrame, groups: DataFrame, traits: DataFrame, percent: int, draw: int | None = None) -> DataFrame:
    """All pairs of nodes a and b in different groups x and y that neither their prefixes nor their sketches rule out.

    The sets at a shingle are dealt into blocks, and blocks are paired; only possible pairs leave a pair
    of blocks.  A group that fills blocks of its own is never compared with itself.

    With ``draw``, blocks are only compared with the first one of each large group and of all others, which
    every draw fills anew, and each node comes with the partner closest to it: one pair for a node at most.
    """
    placed = rows.join(groups, "node")
    met = placed.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.min("size").alias("size"), F.max("reach").alias("reach"))
    pool = F.sum(F.when(F.col("n") < BLOCK, F.col("n")))
    shared = met.groupBy("shingle").agg(F.count("*").alias("groups"), pool.alias("pool"), F.min("size").alias("least"), F.max("reach").alias("most"))
    met = met.select("shingle", "group", "n").join(shared.where("groups > 1"), "shingle")
    members = placed.join(met, ["shingle", "group"]).where("size <= most and least <= reach").join(traits.select("node", "sketch"), "node")
    own = F.when(F.col("n") >= BLOCK, F.col("group"))
    parts = F.ceil(F.when(own.isNull(), F.col("pool")).otherwise(F.col("n")) / BLOCK)
    number = F.pmod(F.xxhash64(F.when(own.isNull(), F.col("group")).otherwise(F.col("node")), F.lit(draw or 0)), parts)
    blocks = members.groupBy("shingle", own.alias("own"), number.alias("number")).agg(
        F.collect_list(F.struct("node", "group", "size", "demand", "place", "reach", "sketch")).alias("sets")
    )
    blocks = stored(blocks.select("shingle", "own", F.struct(F.coalesce("own", F.lit(0)), F.col("own").isNull(), "number").alias("block"), "sets"), "blocks")
    both = blocks.toDF("shingle", "own_x", "block_x", "x").join(blocks.toDF("shingle", "own_y", "block_y", "y"), "shingle")
    order = "block_x <= block_y" if draw is None else "block_y.number = 0"
    both = both.where(f"{order} and not coalesce(own_x = own_y, false)").select((F.col("block_x") == F.col("block_y")).alias("same"), "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = batch.column("same").to_numpy(zero_copy_only=False)
            sides = [_members(batch.column(c)) for c in ("x", "y")]
            (first_x, count_x, x), (first_y, count_y, y) = sides
            ends = np.cumsum(count_x * count_y)
            cuts = [0, *(np.flatnonzero(np.diff(ends // PAIRS_AT_ONCE)) + 1), len(ends)]
            for lo, hi in zip(cuts, cuts[1:]):
                pairs = count_x[lo:hi] * count_y[lo:hi]
                row = np.repeat(np.arange(lo, hi), pairs)
                at = np.arange(len(row)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
                i, j = first_x[row] + at // count_y[row], first_y[row] + at % count_y[row]
                fit = x["group"][i] != y["group"][j]
                if draw is None:
                    fit &= ~same[row] | (x["node"][i] < y["node"][j])
                fit &= (x["size"][i] <= y["reach"][j]) & (y["size"][j] <= x["reach"][i])
                i, j = i[fit], j[fit]
                # Those in one set only, at least: by the places of this shingle, and by the parities.
                total, ahead = x["size"][i].astype(np.int64) + y["size"][j], x["place"][i] - y["place"][j]
                apart = np.abs(ahead) + np.abs(x["size"][i] - y["size"][j] - ahead)
                odd = np.bitwise_count(x["sketch"][i] ^ y["sketch"][j]).sum(axis=1, dtype=np.int64)
                fit = (100 + percent) * np.maximum(apart, odd) <= (100 - percent) * total
                i, j, odd = i[fit], j[fit], odd[fit]
                if draw is not None:
                    closest = np.lexsort((odd, i))
                    closest = closest[np.unique(i[closest], return_index=True)[1]]
                    i, j = i[closest], j[closest]
                    columns = [x["node"][i], x["group"][i], y["node"][j], y["group"][j], odd[closest]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "x", "b", "y", "odd"])
                    continue
                swap = x["node"][i] > y["node"][j]
                names = ("node", "group", "size", "place")
                a = [np.where(swap, y[c][j], x[c][i]) for c in names]
                b = [np.where(swap, x[c][i], y[c][j]) for c in names]
                columns = [*a, *b, np.minimum(x["demand"][i], y["demand"][j])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "x", "size_a", "i", "b", "y", "size_b", "j", "demand"])

    if draw is not None:
        pairs = both.mapInArrow(run, "a long, x long, b long, y long, odd long")
        return pairs.groupBy("a", "x").agg(F.min_by(F.struct("b", "y"), F.struct("odd", "b")).alias("to")).select("a", "x", "to.*")
    pairs = both.mapInArrow(run, "a long, x long, size_a int, i int, b long, y long, size_b int, j int, demand int")
    pairs = pairs.groupBy("a", "b", "x", "y", "size_a", "size_b", "demand").agg(F.count("*").alias("n"), F.max("i").alias("i"), F.max("j").alias("j"))
    # Up to the last common shingle, i - n are in a only and j - n in b only; so many at most may be in all.
    only = f"{100 + percent} * ({{0}} - n) <= 100 * {{1}} - {percent} * {{2}}"
    return pairs.where("n >= demand").where(only.format("i", "size_a", "size_b")).where(only.format("j", "size_b", "size_a")).select("a", "b", "x", "y")


def _members(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Where the sets of each list start, how many they are, and the traits of all."""
    count = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    traits = dict(zip((f.name for f in flat.type), flat.flatten()))
    sketches = traits.pop("sketch").flatten().to_numpy().view(np.uint64).reshape(-1, 8)
    return np.cumsum(count) - count, count, {k: v.to_numpy() for k, v in traits.items()} | {"sketch": sketches}


def _groups(texts: DataFrame, traits: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``group`` for all nodes that share prefix shingles with others."""
    prefixes = _prefixes(texts, width, percent, _frequencies(texts, width))
    # One shuffle finds the shingles of several documents.  Frequent ones stay out of
    # it: they are shared anyway, so no shingle brings many rows to one task.
    same = Window.partitionBy("shingle")
    rare = prefixes.where("not often").withColumns({"x": F.min("node").over(same), "y": F.max("node").over(same)}).where("x < y")
    rows = rare.drop("x", "y", "often").distinct().unionByName(prefixes.where("often").drop("often").distinct())
    # ``reach`` is the size of the largest set that can be similar, given what a set has
    # spent up to a shingle: those in no other document, and those beyond the first
    # common ones that it demands.  Similar sets reach each other at enough shingles, and
    # the smaller one then reaches its own size too (``early``).
    others = F.row_number().over(Window.partitionBy("node").orderBy("place"))
    spent = F.greatest(F.col("place") - others, F.col("place") - F.col("demand"))
    rows = rows.withColumn("reach", F.floor((100 * F.col("size") - (100 + percent) * spent) / percent).cast("int"))
    rows = stored(rows.where(f"100 * reach >= {percent} * size"), "reaches")
    groups = stored(rows.select("node", F.col("node").alias("group")).distinct(), "groups")
    meeting = [F.min("size").alias("size"), F.max("reach").alias("reach"), F.max(F.expr("size <= reach")).alias("early")]

    for k in range(PIVOT_ROUNDS):
        placed = rows.join(groups, "node")
        met = placed.groupBy("shingle", "group").agg(*meeting).groupBy("shingle").agg(F.expr("count(*) * count_if(early)").alias("n"))
        if (met.agg(F.sum("n")).first()[0] or 0) <= FEW_PAIRS * groups.count():
            break
        pivots = placed.where("size <= reach").groupBy("shingle").agg(F.min_by(F.struct("node", "group", "size", "reach"), F.xxhash64("node", F.lit(k))).alias("pivot"))
        pairs = placed.join(pivots, "shingle").where("group <> pivot.group and size <= pivot.reach and pivot.size <= reach")
        pairs = pairs.groupBy(F.col("node").alias("a"), F.col("group").alias("x"), F.struct(F.col("pivot.node").alias("b"), F.col("pivot.group").alias("y")).alias("to"))
        pairs = pairs.agg(F.count("*").alias("n")).groupBy("a", "x").agg(F.max_by("to", F.struct("n", "to")).alias("to")).select("a", "x", "to.*")
        groups, many = _linked(groups, pairs, texts, traits, width, percent)
        if not many:
            break

    # Close copies may still lie apart, where a single pivot was not close enough to them.
    for k in range(PIVOT_ROUNDS):
        groups, many = _linked(groups, _candidates(rows, groups, traits, percent, k), texts, traits, width, percent)
        if not many:
            break

    # All that is left: pairs in different groups.
    return _linked(groups, _candidates(rows, groups, traits, percent), texts, traits, width, percent)[0]


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, keep: list[str] | None = None, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a set
    holds the different runs of ``width`` words, or all words if there are fewer.
    Two documents link when their sets have at least ``percent`` percent of all
    their shingles in common; ``component_id`` is the least id that a document
    reaches by links.

    A document without words has an empty set and links with nothing.  Repeated
    documents link with each other; null ids count only if a group has no other.
    New columns replace input columns of the same names; ``keep`` names the
    (small) input columns to return, by default the id.
    """
    kept = [c for c in ([doc_id] if keep is None else keep) if c.lower() not in ("n_shingles", "component_id")]
    placed = _placed(docs, width, percent, kept, text, doc_id)
    least = placed.where("group is not null").groupBy("group").agg(F.min("_id").alias("_least"))
    return placed.join(least, "group", "left").select("_doc.*", "n_shingles", F.coalesce("_least", "_id").alias("component_id"))


def _placed(docs: DataFrame, width: int, percent: int, kept: list[str], text: str, doc_id: str) -> DataFrame:
    """``_doc`` with the ``kept`` columns, ``_id``, ``n_shingles`` and ``group`` of each document; an empty one has no group."""
    texts = docs.select(F.struct(*kept).alias("_doc"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    texts = texts.withColumn("_key", F.xxhash64("_text"))

    def size(piece: pa.RecordBatch) -> tuple[np.ndarray, list]:
        sets = _sets(piece.column("_text"), width)
        names = [_name(x) if len(x) else None for x in sets]
        parities = [_parities(x) if len(x) else None for x in sets]
        sketches = [_sketch(x) if len(x) else None for x in sets]
        sizes = pa.array([len(x) for x in sets], pa.int64())
        return np.arange(len(sets)), [sizes, pa.array(names, pa.int64()), pa.array(parities, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]

    columns = "n_shingles long, node long, parities array<long>, sketch array<long>"
    members = stored(map_texts(texts, columns, size, ["_doc", "_id", "_key"], "_text"), "members")
    one = F.first(F.struct("_key", F.col("n_shingles").alias("size"), "parities", "sketch")).alias("one")
    traits = stored(members.where("node is not null").groupBy("node").agg(one).select("node", "one.*"), "traits")
    return members.drop("parities", "sketch").join(_groups(texts, traits, width, percent), "node", "left").withColumn("group", F.coalesce("group", "node"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, that with the least id, and all without near duplicates."""
    rows = docs.select(F.col(doc_id), F.col(text), F.struct("*").alias("_all")).withColumn("_row", F.xxhash64(doc_id, text))
    found = _placed(rows, width, percent, ["_row"], text, doc_id).select("group", "_id", "_doc._row")
    # An empty document is a group of its own; a repeated row is one document.
    alone = F.when(F.col("group").isNull(), F.col("_row"))
    first = found.groupBy("group", alone).agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row").dropDuplicates(["_row"]).select("_all.*")
