"""Shards of nearly equal size that keep equal texts together.

All documents with one text are a group that is never split.  Groups stand in a
fixed order: large ones first, the others by the hash of their text, so that
every shard mixes documents of all kinds.  A binary search finds the smallest
capacity with which that row of groups can be cut into the wanted number of
shards; a greedy pass checks each capacity tried.

The search runs on a summary of bounded size: one entry for each large group
and for each range of hashes.  Ranges in which a cut may fall are split further
until the capacity is exact.  The resulting plan is a few numbers, and the shard
of a document is an expression of its text, so no data moves to assign it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import store

#: Hash bits that tell the first ranges apart, and those added by each split.
FIRST_BITS, MORE_BITS = 12, 8
#: A group is large when it holds over one in so many bytes of a fair shard.
LARGE = 16


def text_key(text: Column) -> Column:
    """What decides a document's shard: equal texts have equal keys; null counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none), plus one, so that every document weighs."""
    return (F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + 1).cast("long")


@dataclass(frozen=True)
class Range:
    """Neighbouring groups: the first and last key, their size, and the key bits that they share."""

    first: int
    last: int
    size: int
    bits: int = 64

    @property
    def whole(self) -> bool:
        return self.first == self.last


@dataclass(frozen=True)
class ShardPlan:
    """The shard of each large group, and where in the order of keys later shards begin."""

    shards: int
    capacity: int
    large: dict[int, int]
    first_shard: int
    begins: tuple[int, ...]

    def shard(self, key: Column) -> Column:
        after = F.filter(F.array(*map(F.lit, self.begins)).cast("array<bigint>"), lambda b: b <= key)
        shard = F.lit(self.first_shard) + F.size(after)
        if self.large:
            shard = F.coalesce(F.create_map(*[F.lit(x) for pair in self.large.items() for x in pair])[key], shard)
        return shard.cast("int")


def _reach(ranges: list[Range], ends: list[int], shards: int, capacity: int, split: bool = False) -> list[int]:
    """Where each shard ends when all are filled in turn.

    ``ends`` are the running sizes.  With ``split`` a shard may end inside a
    range of several groups.
    """
    at, cuts = 0, []
    for _ in range(shards):
        k = bisect_right(ends, at + capacity)
        at = ends[-1] if k == len(ends) else at + capacity if split and not ranges[k].whole else max(at, ends[k - 1] if k else 0)
        cuts.append(at)
    return cuts


def _least_capacity(ranges: list[Range], ends: list[int], shards: int, split: bool = False) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _reach(ranges, ends, shards, middle, split)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(ends: list[int], shards: int, capacity: int) -> list[int]:
    """Index of the first range of every later shard: cuts as even as the capacity allows."""
    total, rest = ends[-1], [ends[-1]]
    for _ in range(shards - 1):  # where the last shards may begin at the earliest
        rest.append(ends[bisect_left(ends, rest[-1] - capacity)] if rest[-1] > capacity else 0)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        if at < total:
            low = bisect_left(ends, max(rest[left], at + 1))
            high = bisect_right(ends, at + capacity) - 1
            fair = at + (total - at) / (left + 1)
            at = min(ends[low: high + 1], key=lambda end: abs(end - fair))
        cuts.append(bisect_left(ends, at) + 1)
    return cuts


def _summary(sizes: DataFrame, bits: int) -> list[Range]:
    rows = sizes.groupBy(F.shiftright("key", 64 - bits)).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return [Range(first, last, size, bits) for _, first, last, size in rows]


def plan_shards(sizes: DataFrame, shards: int) -> ShardPlan:
    """The plan for (key, size) rows; rows with one key go to one shard."""
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return ShardPlan(shards, 0, {}, 0, ())
    groups = sizes.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") * (LARGE * shards) > total)
    large = sorted((Range(key, key, size) for key, size in groups.collect()), key=lambda r: (-r.size, r.first))
    others = sizes.where(~F.col("key").isin([r.first for r in large]))
    ranges = _summary(others, FIRST_BITS)
    while True:
        ranges.sort(key=lambda r: r.first)
        row = large + ranges
        ends = list(accumulate(r.size for r in row))
        low, capacity = _least_capacity(row, ends, shards, split=True), _least_capacity(row, ends, shards)
        if low == capacity:
            break
        spans = list(zip(_reach(row, ends, shards, low), _reach(row, ends, shards, capacity, split=True)))
        cut = {r for r, end in zip(row, ends) if not r.whole and any(end > a and end - r.size < b for a, b in spans)}
        ranges = [r for r in ranges if r not in cut]
        for bits in {r.bits for r in cut}:
            inside = F.shiftright("key", 64 - bits).isin([r.first >> (64 - bits) for r in cut if r.bits == bits])
            ranges += _summary(others.where(inside), min(64, bits + MORE_BITS))
    cuts = _even_cuts(ends, shards, capacity)
    of = [bisect_right(cuts, i) for i in range(len(row))]
    first = of[len(large)] if ranges else 0
    begins = tuple(row[c].first for c in cuts if len(large) < c < len(row))
    return ShardPlan(shards, capacity, {r.first: s for r, s in zip(large, of)}, first, begins)


def with_shards(documents: DataFrame, plan: ShardPlan, text_col: str = "text", to: str = "shard") -> DataFrame:
    """The documents with the number of their shard, from 0, in column ``to``."""
    return documents.withColumn(to, plan.shard(text_key(F.col(text_col))))


def write_shards(documents: DataFrame, path: str, shards: int = 8, text_col: str = "text") -> ShardPlan:
    """Write the documents, one folder ``shard=N`` for each shard."""
    plan = plan_shards(documents.select(text_key(F.col(text_col)).alias("key"), text_size(F.col(text_col)).alias("size")), shards)
    with_shards(documents, plan, text_col).write.partitionBy("shard").parquet(path)
    return plan


def shard_report(documents: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    ``slot`` numbers the documents of a shard from 0 without gaps.  ``law`` says
    what the shards have in common: ``bytes``, nearly equal sizes.  With one more
    shard documents would move between all of them, so ``grown_shard`` is null.
    A null text is empty.  Repeated rows count each time.  A text that outweighs
    a fair shard fills one alone, and shards are empty when there are fewer texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = store(documents.select(F.col(id_col).cast("long").alias("doc_id"), text_key(text).alias("key"), text_size(text).alias("size"),
                                  F.crc32(text.cast("binary")).alias("text_crc32"), F.spark_partition_id().alias("part")), "sizes")
    placed = rows.withColumn("shard", plan_shards(rows, shards).shard(F.col("key")))
    # Slots are counted within the parts in which the documents were read, which
    # bounds what one task sorts; each part then begins where the last one ended.
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).select("shard", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "key"))
    return placed.withColumn("within", within).join(parts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("within") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
