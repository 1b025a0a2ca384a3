"""Shards of equal row counts that keep linked rows together, by balanced label propagation."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.llm.numbering import number_rows
from gramweave.session import materialize

ROUNDS = 4
#: Groups with more than this share of a shard's rows are placed first, each as a whole.
LARGE_SHARE = 0.125


def balanced_shards(rows: DataFrame, group: str, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard).

    Rows with an equal ``group`` are linked; null links to nothing. Row counts of
    shards differ by one at most. Large groups get their shards first, the largest
    before the others, and are only cut where no shard has room for all of their
    rows: one with a third of all rows fills a third of the shards. The rows of
    small groups start dealt over the room that is left; in each round every group
    picks the shard where most of it already lies, and rows move there as far as the
    shard's quota allows, or in exchange for rows going the other way. Rows without
    links then fill what room is left.

    Columns named ``shard``, ``slot`` or beginning with ``_`` are replaced.
    Driver and broadcasts only see tables of shards by shards, and the large groups,
    of which each shard has room for eight at most.
    """
    rows = rows.drop("shard", "slot", *(c for c in rows.columns if c.startswith("_")))
    others = sorted(set(rows.columns) - {group})
    rows = materialize(
        rows.withColumn("_key", F.xxhash64(*others, F.col(group))).withColumn(
            "_block", F.when(F.col(group).isNotNull(), F.xxhash64(group))
        )
    )
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    large_rows = max(2, int(total / shards * LARGE_SHARE))

    sizes = rows.where("_block is not null").groupBy(F.col("_block").alias("_of")).agg(F.count("*").alias("_size"))
    tagged = materialize(rows.join(sizes.where("_size > 1"), F.col("_block") == F.col("_of"), "left").drop("_of"))
    large = tagged.where(F.col("_size") > large_rows)
    pieces = place_groups({r["_block"]: r["_size"] for r in large.select("_block", "_size").distinct().collect()}, quota)
    places = F.broadcast(rows.sparkSession.createDataFrame(pieces, "_of long, _from long, _to long, _shard int"))
    within = (F.col("_block") == F.col("_of")) & (F.col("_n") >= F.col("_from")) & (F.col("_n") < F.col("_to"))
    large = number_rows(large, ["_block"], ["_key"], "_n").join(places, within).drop("_of", "_from", "_to", "_n")

    room = list(quota)
    for _, start, end, shard in pieces:
        room[shard] -= end - start
    small = tagged.where(F.col("_size") <= large_rows)
    n_small, n_room = small.count(), max(1, sum(room))
    ends = [-(-sum(room[: s + 1]) * n_small // n_room) for s in range(shards)]
    linked = number_rows(small, [], ["_key"], "_n")
    linked = materialize(linked.withColumn("_shard", _first_above(F.col("_n"), ends)).drop("_n"))
    for _ in range(rounds):
        moved = _move(linked, room)
        if moved is None:
            break
        linked = moved

    held = _counts(linked, "_shard")
    single = number_rows(tagged.where("_size is null"), [], ["_key"], "_n")
    free = [room[s] - held.get((s,), 0) for s in range(shards)]
    ends = [sum(free[: s + 1]) for s in range(shards)]
    single = single.withColumn("_shard", _first_above(F.col("_n"), ends)).drop("_n")
    placed = large.unionByName(linked).unionByName(single).withColumnRenamed("_shard", "shard").drop("_block", "_size")
    return number_rows(materialize(placed), ["shard"], ["_key"], "slot").drop("_key")


def place_groups(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """(group, first row, end, shard) for the pieces of all groups, given their sizes and each shard's room.

    The largest group, or rest of one, comes next. It goes to the shard that it leaves
    the least room in; where it fits into none, it fills up the one with the most room.
    """
    room, pieces = list(room), []
    waiting = [(-size, group) for group, size in sizes.items()]
    heapq.heapify(waiting)
    while waiting:
        size, group = heapq.heappop(waiting)
        size, start = -size, sizes[group] + size
        fitting = [(free, s) for s, free in enumerate(room) if free >= size]
        free, shard = min(fitting) if fitting else max((free, -s) for s, free in enumerate(room))
        shard, taken = abs(shard), min(size, free)
        room[shard] -= taken
        pieces.append((group, start, start + taken, shard))
        if taken < size:
            heapq.heappush(waiting, (taken - size, group))
    return pieces


def _counts(df: DataFrame, *keys: str) -> dict[tuple, int]:
    """Rows for each combination of shard numbers; at most shards times shards of them."""
    return {tuple(r[k] for k in keys): r["count"] for r in df.groupBy(*keys).count().collect()}


def _first_above(number: Column, ends: list[int]) -> Column:
    """Position of the first of the ascending ``ends`` that is greater than ``number``."""
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= number)).cast("int")


def _move(linked: DataFrame, quota: list[int]) -> DataFrame | None:
    """One round of moves, up to ``quota`` linked rows in each shard; None when no row wants to move or may."""
    votes = linked.groupBy(F.col("_block").alias("_of"), "_shard").count()
    most = votes.groupBy("_of").agg(
        F.max_by("_shard", F.struct("count", F.xxhash64("_of", "_shard"))).alias("_wanted")
    )
    wishes = materialize(linked.join(most, F.col("_block") == F.col("_of")).drop("_of"))
    flows = {k: n for k, n in _counts(wishes, "_shard", "_wanted").items() if k[0] != k[1]}
    held = _counts(wishes, "_shard")
    room = [q - held.get((s,), 0) for s, q in enumerate(quota)]
    allowed = []
    for (source, target), n in sorted(flows.items()):
        exchanged = min(n, flows.get((target, source), 0))
        extra = min(n - exchanged, room[target])
        room[target] -= extra
        if exchanged + extra:
            allowed.append((source, target, exchanged + extra))
    if not allowed:
        return None
    spark = linked.sparkSession
    limits = F.broadcast(spark.createDataFrame(allowed, "_source int, _target int, _allowed long"))
    numbered = number_rows(wishes.where("_shard != _wanted"), ["_shard", "_wanted"], ["_block", "_key"], "_n")
    moved = numbered.join(
        limits, (F.col("_shard") == F.col("_source")) & (F.col("_wanted") == F.col("_target")), "left"
    ).withColumn("_shard", F.when(F.col("_n") < F.col("_allowed"), F.col("_wanted")).otherwise(F.col("_shard")))
    kept = wishes.where("_shard = _wanted")
    return materialize(kept.unionByName(moved.select(kept.columns)).drop("_wanted"))
