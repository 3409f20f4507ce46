"""Cutting an ordered table into shards of nearly equal size without splitting a group.

Rows are put in order of their group's key, and the shards are contiguous runs
of whole groups.  No other cuts have a smaller largest shard: the search
narrows the least capacity for which a greedy fill (give each shard as
many further groups as fit) needs no more than the given number of shards.
Within that capacity the cuts are then placed so that the other shards are near
equal too: a group larger than a fair share gets a shard of its own, and what lies
before, between and after such groups is cut evenly.
The groups stay a distributed table of running totals; one aggregate finds the
next cut for many candidate capacities at once, so only sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volpanel.llm.tables import (PARTITION_SHIFT, keep_table, partition_offsets, read_documents,
                                 text_of)

#: Capacities tried in one pass over the groups.
CAPACITIES_PER_PASS = 32


def _running_totals(rows: DataFrame) -> DataFrame:
    """One row per group in key order: its size, its first row's position, the bytes up to its end."""
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.min("position").alias("first"))
    part = F.shiftright("first", PARTITION_SHIFT)
    inside = Window.partitionBy("part").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    offsets = partition_offsets(groups, "first", F.col("bytes"))
    return (groups.withColumn("part", part).withColumn("inside", F.sum("bytes").over(inside))
            .join(F.broadcast(offsets), "part")
            .select("bytes", "first", (F.col("inside") + F.col("offset")).alias("end")))


def _greedy_cuts(groups: DataFrame, capacities: list[int], shards: int, total: int) -> dict[int, list[int]]:
    """For each capacity, where each shard ends when every shard takes all groups that still fit."""
    cuts: dict[int, list[int]] = {c: [0] for c in capacities}
    for _ in range(shards):
        active = [c for c in capacities if cuts[c][-1] < total]
        if not active:
            break
        near = F.col("end").between(min(cuts[c][-1] for c in active) + 1,
                                    max(cuts[c][-1] + c for c in active))
        reached = groups.where(near).agg(*[
            F.max(F.when(F.col("end") <= cuts[c][-1] + c, F.col("end"))) for c in active]).first()
        for c, end in zip(active, reached):
            cuts[c].append(max(end or 0, cuts[c][-1]))
    return cuts


def smallest_capacity(groups: DataFrame, shards: int, total: int, largest: int) -> int:
    """The least capacity for which ``shards`` shards hold all groups."""
    # A greedy shard is left with less room than one group, so this much always suffices.
    low, high = max(-(-total // shards), largest) - 1, -(-total // shards) + largest
    known = False
    while high - low > 1 or not known:
        step = max(1, (high - low) // (CAPACITIES_PER_PASS - 1))
        tried = sorted({low + 1, *range(low + 1, high, step), high} if not known
                       else set(range(low + step, high, step)))
        cuts = _greedy_cuts(groups, tried, shards, total)
        fits = [c for c in tried if cuts[c][-1] == total]
        if fits:
            high, known = fits[0], True
        low = max([low, *(c for c in tried if c < high)])
    return high


def _even_step(start: int, total: int, shards: int, large: list[tuple[int, int]]) -> float:
    """Where the next of ``shards`` shards from ``start`` on should end; ``large`` lists (start, end) of large groups."""
    ahead = sorted((x for x in large if x[0] >= start), key=lambda x: x[0] - x[1])
    rest, free = total - start, shards
    alone = []
    for group in ahead:
        if free > 1 and (group[1] - group[0]) * free > rest:
            alone.append(group)
            rest, free = rest - (group[1] - group[0]), free - 1
    first = min(alone, default=(total, total))
    stretch = first[0] - start
    if not stretch:
        return first[1]
    later = int(rest > stretch)
    return start + stretch / max(1, min(free - later, round(stretch * free / rest)))


def even_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Ends (in bytes) of near equal shards, none of them above the least capacity that suffices."""
    total, largest = groups.agg(F.max("end"), F.max("bytes")).first()
    if not total:
        return []
    capacity = smallest_capacity(groups, shards, total, largest)
    # Groups above a fair share: fewer than shards.
    large = [(r["end"] - r["bytes"], r["end"]) for r in groups.where(F.col("bytes") * shards > total).collect()]
    # The least end of each shard that lets the others hold the rest.
    least = [total]
    for _ in range(shards - 1):
        enough = least[-1] - capacity
        least.append(0 if enough <= 0 else groups.where(F.col("end") >= enough).agg(F.min("end")).first()[0])
    cuts = [0]
    for k, low in enumerate(reversed(least[1:])):
        target = _even_step(cuts[-1], total, shards - k, large)
        end, allowed = F.col("end"), F.col("end").between(max(low, cuts[-1] + 1), cuts[-1] + capacity)
        near = groups.where(allowed).agg(F.max(F.when(end <= target, end)), F.min(F.when(end > target, end))).first()
        cuts.append(min((e for e in near if e is not None), key=lambda e: abs(e - target), default=cuts[-1]))
    return [*cuts[1:], total]



def assign_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows of one ``group`` (a bigint) share a shard; the largest shard's sum of
    ``size`` is the least possible for contiguous runs in group order.  Inside
    a shard rows follow group order.  A group with many rows is spread over
    partitions like any others.  Columns of ``rows`` named ``shard`` or
    ``slot`` are replaced; an empty table gives an empty result; a null size
    counts as 0 and rows without a group form one group.
    """
    others = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in others])
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                        F.coalesce(F.col(group), F.lit(0)).cast("long").alias("group"),
                        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"), tie.alias("tie"))
    ordered = keep_table(keyed.repartitionByRange("group", "tie").sortWithinPartitions("group", "tie")
                         .select("row", "group", "size", F.monotonically_increasing_id().alias("position")),
                         "shard-rows")
    groups = keep_table(_running_totals(ordered).repartitionByRange("end").sortWithinPartitions("end"),
                        "shard-groups")
    cuts = even_cuts(groups, shards)
    starts = groups.agg(*[F.min(F.when(F.col("end") > cut, F.col("first"))) for cut in [0, *cuts[:-1]]]).first()
    starts = [s for s in starts if s is not None]
    offsets = partition_offsets(ordered, "position", F.lit(1)).cache()
    before = {r["part"]: r["offset"] for r in offsets.collect()}
    inside = (1 << PARTITION_SHIFT) - 1
    shard, first = F.lit(0), F.lit(0)
    for k, s in enumerate(starts):
        shard = F.when(F.col("position") >= s, k).otherwise(shard)
        first = F.when(F.col("position") >= s, before[s >> PARTITION_SHIFT] + (s & inside)).otherwise(first)
    place = F.col("offset") + F.col("position").bitwiseAND(F.lit(inside))
    return (ordered.withColumn("part", F.shiftright("position", PARTITION_SHIFT))
            .join(F.broadcast(offsets), "part")
            .select("row.*", shard.cast("int").alias("shard"), (place - first).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, shards near equal in bytes, equal texts together."""
    text = text_of()
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    return assign_shards(rows, "text_key", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
