"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots that never change.  The bytes of each slot
are summed, and a slot map assigns slots to shards so that shards hold nearly equal
bytes.  Maps are stored in versions: when the data or the number of shards changes, the
latest map is edited by moving as few slots as needed, so most records stay where they
are.  Records are handled by Spark's own functions; only slot totals, a few thousand
numbers, reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import path_exists

SLOTS = 8192


def slot_of(key: Column | str, spare: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: from its key, or from ``spare`` where the key is null."""
    key, spare = (F.col(c) if isinstance(c, str) else c for c in (key, spare))
    return F.pmod(F.when(key.isNull(), F.xxhash64(spare)).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Total ``size`` per slot of ``records`` (``virtual_slot``, ``size``); slots without records have 0."""
    totals = [0] * slots
    for slot, total in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        totals[slot] = total
    return totals


def assign_slots(totals: list[int], shards: int) -> list[int]:
    """A new map: the heaviest slot first, each to the shard with the fewest bytes so far."""
    load, owner = [(0, s) for s in range(shards)], [0] * len(totals)
    for slot in sorted(range(len(totals)), key=lambda s: (-totals[s], s)):
        filled, shard = heapq.heappop(load)
        owner[slot] = shard
        heapq.heappush(load, (filled + totals[slot], shard))
    return owner


def rebalance(owner: list[int], totals: list[int], shards: int, tolerance: float = 0.01) -> list[int]:
    """``owner`` edited for new totals or another number of shards, moving few slots.

    Slots of shards that no longer exist move first.  Then the fullest shard gives the
    emptiest one the largest slot that narrows their gap, until all shards are within
    ``tolerance`` of the mean or no move helps.
    """
    owner, load = list(owner), [0] * shards
    for slot, shard in enumerate(owner):
        if shard < shards:
            load[shard] += totals[slot]
    for slot in sorted((s for s, shard in enumerate(owner) if shard >= shards), key=lambda s: (-totals[s], s)):
        owner[slot] = min(range(shards), key=lambda s: (load[s], s))
        load[owner[slot]] += totals[slot]
    mean = sum(load) / shards
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [s for s, shard in enumerate(owner) if shard == full and 0 < totals[s] < gap]
        if not movable or gap <= 2 * tolerance * mean:
            return owner
        slot = min(movable, key=lambda s: (abs(2 * totals[s] - gap), s))
        owner[slot] = empty
        load[full] -= totals[slot]
        load[empty] += totals[slot]


def save_map(spark: SparkSession, path: str, owner: list[int], version: int) -> None:
    """Store a map as version ``version`` under ``path``; an existing version is never overwritten."""
    shard = F.expr(f"cast(split('{','.join(map(str, owner))}', ',') as array<int>)")
    slots = spark.range(0, len(owner), 1, 1).select(F.col("id").cast("int").alias("virtual_slot"))
    slots.withColumn("shard", F.get(shard, F.col("virtual_slot"))).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(``virtual_slot``, ``shard``) of one version, the latest by default."""
    if version is None:
        version = 0
        while path_exists(spark, f"{path}/version={version + 1}"):
            version += 1
    return spark.read.parquet(f"{path}/version={version}")


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` (with ``virtual_slot``) with their ``shard`` and ``slot``, their place in it from 0 without gaps.

    Within a shard, records are ordered by virtual slot and then by ``doc_id`` and
    ``text_crc32``.  Each virtual slot is numbered apart; its first place is the number of
    records in the shard's slots before it.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return records.withColumn("inside", inside).join(F.broadcast(firsts), "virtual_slot").withColumn("slot", F.col("first") + F.col("inside") - 1)
