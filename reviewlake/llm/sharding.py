"""Deal documents into shards of equal counts that keep linked documents together.

Large groups of linked documents come first, each in as few shards as have room.
The others follow by balanced label propagation: they start anywhere and then move,
round by round, to the shard where most of their neighbours are, as far as quotas
allow.  Documents without links go wherever room is left.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import stored
from reviewlake.operators.positions import with_global_index


def accepted(sizes: list[int], moves: dict[tuple[int, int], int], quota: int) -> list[float]:
    """For each shard, the share of those who want to move in that it can take.

    ``moves`` counts them by (from, to).  No shard grows beyond ``quota`` or
    beyond what it has now; who leaves makes room.
    """
    share = [1.0] * len(sizes)
    for _ in range(100):
        steady = True
        for shard, size in enumerate(sizes):
            coming = sum(n for (_, to), n in moves.items() if to == shard)
            leaving = sum(n * share[to] for (at, to), n in moves.items() if at == shard)
            room = max(0.0, max(quota, size) - size + leaving)
            if coming * share[shard] > room + 0.5:
                share[shard], steady = room / coming, False
        if steady:
            break
    return share


def settled(groups: list[int], room: list[int]) -> list[tuple[int, int]]:
    """Which shards take how many members, as (shard, members), for each group in turn.

    The largest groups choose first.  One that fits into a shard goes to the fullest
    of those; any other fills the emptiest.  ``room`` shrinks by what they take.
    """
    parts = [[] for _ in groups]
    for i in sorted(range(len(groups)), key=lambda i: -groups[i]):
        left = groups[i]
        while left:
            fits = [s for s, free in enumerate(room) if free >= left]
            shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
            taken = min(left, room[shard])
            parts[i].append((shard, taken))
            room[shard] -= taken
            left -= taken
    return [part for each in parts for part in each]


def _counts(df: DataFrame, *columns: str) -> dict:
    """Row counts by shard numbers: at most the square of the number of shards."""
    return {tuple(r)[:-1]: r["count"] for r in df.groupBy(*columns).count().collect()}


def deal_linked(docs: DataFrame, shards: int, link: str, order: list[str], rounds: int = 8) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, gapless from 0 in each shard.

    The numbers of documents in any two shards differ by one at most.  Documents
    with equal values of ``link`` are neighbours; those with a null have none.
    A group of neighbours is split only where no shard has room for all of it.  ``order`` names columns that
    tell rows apart; repeated rows are dealt out like others.  The new columns
    replace input columns of the same names.  Carry small columns only.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = stored(docs.select(kept), "unsharded")
    total = rows.count()
    quota, extra = divmod(total, shards)
    groups = rows.where(F.col(link).isNotNull()).groupBy(link).agg(F.count("*").alias("_n")).where("_n > 1")
    # Groups larger than a quarter of a shard are too large to move later; there are about four for each shard at most.
    is_large = F.col("_n") > quota // 4
    large = groups.where(is_large).orderBy(link).collect()
    room = [quota + (s < extra) for s in range(shards)]
    parts = settled([r["_n"] for r in large], room)
    start = F.pmod(F.xxhash64(F.lit("start"), *order), F.lit(max(1, sum(room))))
    state = rows.join(groups, link, "left").select(
        *kept,
        F.when(F.col("_n").isNotNull(), F.xxhash64(link)).alias("_team"),
        F.when(~is_large, _passed(list(accumulate(room)), start)).alias("_at"),
    )
    state = stored(state, "labels-0")
    alone, linked = state.where("_team is null"), state.where("_at is not null")
    fixed = [0] * shards
    for shard, n in parts:
        fixed[shard] += n
    if parts:
        numbered = with_global_index(state.where("_team is not null and _at is null"), [F.col(link), *[F.col(c) for c in order]], "_number")
        at = _pick([shard for shard, _ in parts], _passed(list(accumulate(n for _, n in parts)), F.col("_number")))
        # Without a team they come first in their shard, so none has to leave it.
        alone = alone.unionByName(numbered.select(*kept, F.lit(None).cast("long").alias("_team"), at.alias("_at")))
    for k in range(1, rounds + 1):
        votes = linked.groupBy("_team", "_at").agg(F.count("*").alias("_n"))
        # Equal votes are decided by a hash, or low shards would draw more teams than others.
        goal = votes.groupBy("_team").agg(F.max_by("_at", F.struct("_n", F.xxhash64("_team", "_at"))).alias("_to"))
        moving = linked.join(goal, "_team")
        sizes, moves = _counts(linked, "_at"), _counts(moving.where("_at <> _to"), "_at", "_to")
        share = accepted([fixed[s] + sizes.get((s,), 0) for s in range(shards)], moves, quota)
        if not any(share[to] * n >= 1 for (_, to), n in moves.items()):
            break
        luck = F.pmod(F.xxhash64("_team", F.lit(k)), F.lit(1 << 20)) / (1 << 20)
        goes = luck < _pick(share, F.col("_to"))
        linked = stored(moving.withColumn("_at", F.when(goes, F.col("_to")).otherwise(F.col("_at"))).drop("_to"), f"labels-{k}")
    return _level(linked.unionByName(alone), fixed, quota, extra, kept, order)


def _pick(values: list, number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), number.cast("int") + 1)


def _passed(ends: list[int], number: Column) -> Column:
    """How many of the ``ends`` a number has reached."""
    return F.size(F.filter(F.array(*[F.lit(x) for x in ends]), lambda end: end <= number))


def _level(state: DataFrame, fixed: list[int], quota: int, extra: int, kept: list[str], order: list[str]) -> DataFrame:
    """Fill every shard to its exact size with unlinked documents and with what is too much elsewhere.

    The ``fixed`` documents of each shard stay.
    """
    shards = len(fixed)
    counts = _counts(state.where("_at is not null"), "_at")
    have = [counts.get((s,), 0) for s in range(shards)]
    fullest = sorted(range(shards), key=lambda s: (fixed[s] <= quota, -have[s]))
    size = [quota + (fullest.index(s) < extra) for s in range(shards)]
    stay = [min(a, b) for a, b in zip(have, size)]
    begin, spare, room = [0], [0], [0]
    for s in range(shards):
        begin.append(begin[-1] + have[s])
        spare.append(spare[-1] + have[s] - stay[s])
        room.append(room[-1] + size[s] - stay[s])
    numbered = with_global_index(state, [F.col("_at").asc_nulls_last(), F.col("_team"), *[F.col(c) for c in order]], "_number")
    at = F.coalesce("_at", F.lit(shards))
    place = F.col("_number") - _pick(begin, at)
    # The spare documents in order take the free slots in order.
    placed = numbered.withColumn("_place", place).withColumn("_spare", F.col("_place") - _pick([*stay, 0], at) + _pick(spare, at))
    free = _passed(room[1:], F.col("_spare"))
    stays = F.col("_place") < _pick([*stay, 0], at)
    placed = placed.withColumn("shard", F.when(stays, F.col("_at")).otherwise(free).cast("int"))
    slot = F.when(stays, F.col("_place")).otherwise(F.col("_spare") - _pick(room, F.col("shard")) + _pick(stay, F.col("shard")))
    return placed.select(*kept, "shard", slot.cast("long").alias("slot"))
