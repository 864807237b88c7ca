"""Sharding of records over fixed virtual slots.

Records are hashed into a fixed number of slots.  Only the slots' total sizes
come to the driver, where a map from slots to shards is made or edited, so that
the shards' sizes are near equal.  A record moves only when its slot does.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.shared import write_once
from stockpulse.plans import storage

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of each slot, and the number of edits that led to it."""

    shards: int
    shard: list[int]
    version: int = 1

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the map's table at ``path``."""
        slots = spark.range(len(self.shard)).select(
            F.col("id").alias("slot"), pick(self.shard, F.col("id")).alias("shard"), F.lit(self.shards).alias("shards"),
            F.lit(self.version).alias("version"))
        storage.write_version(slots.coalesce(1), path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SlotMap | None":
        """The latest complete version at ``path``, or None."""
        latest = storage.latest_version(spark, path)
        if latest is None:
            return None
        rows = spark.read.parquet(latest).orderBy("slot").collect()
        return SlotMap(rows[0].shards, [row.shard for row in rows], rows[0].version)


def pick(values: list[int], at: Column) -> Column:
    """``values[at]``, with the list as a literal in the plan."""
    return F.get(F.lit(values), at.cast("int"))


def balanced(sizes: list[int], shards: int) -> SlotMap:
    """A new map: each slot, the largest first, goes to the shard that holds least."""
    loads = [(0, shard) for shard in range(shards)]
    shard = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        load, least = loads[0]
        shard[slot] = least
        heapq.heapreplace(loads, (load + sizes[slot], least))
    return SlotMap(shards, shard)


def rebalanced(old: SlotMap, sizes: list[int], shards: int | None = None, within: float = 0.02) -> SlotMap:
    """An edited map for new sizes or more shards that moves few slots.

    Slots leave shards that hold over ``within`` more than the mean, and go to the
    emptiest shard, as long as that evens out the two.
    """
    shards, shard = max(shards or old.shards, old.shards), list(old.shard)
    loads, own = [0] * shards, [[] for _ in range(shards)]
    for slot, at in enumerate(shard):
        loads[at] += sizes[slot]
        own[at].append((sizes[slot], slot))
    most = sum(sizes) / shards * (1 + within)
    for at in sorted(range(old.shards), key=lambda s: -loads[s]):
        for size, slot in sorted(own[at], reverse=True):
            least = min(range(shards), key=loads.__getitem__)
            if loads[at] > most and loads[least] + size < loads[at]:
                shard[slot] = least
                loads[at] -= size
                loads[least] += size
    return SlotMap(shards, shard, old.version + 1)


@dataclass
class Sharding:
    """Rows with their slots, and the slots' sizes and row counts."""

    rows: DataFrame
    sizes: list[int] = field(default_factory=lambda: [0] * SLOTS)
    counts: list[int] = field(default_factory=lambda: [0] * SLOTS)


def slotted(docs: DataFrame) -> Sharding:
    """Hash all rows into slots and sum up each slot.

    A row's size is its text's UTF-8 bytes plus 16; a null text has none.  Equal
    rows share a slot; a null ``doc_id`` is hashed by the text alone.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                        crc.alias("text_crc32"))
    out = Sharding(write_once(sized.withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int")), "slots"))
    for row in out.rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        out.sizes[row.virtual_slot], out.counts[row.virtual_slot] = row.size, row.n
    return out


def placed(sharding: Sharding, slots: SlotMap) -> DataFrame:
    """Each row's shard and its gapless place there.

    Returns ``doc_id, size, text_crc32, shard, slot, virtual_slot``.  Rows are
    numbered within their virtual slot, after all slots before it in the shard.
    """
    before, filled = [], [0] * slots.shards
    for n, shard in zip(sharding.counts, slots.shard):
        before.append(filled[shard])
        filled[shard] += n
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    at = F.col("virtual_slot")
    return sharding.rows.select(
        "doc_id", "size", "text_crc32", pick(slots.shard, at).alias("shard"),
        (pick(before, at) + own - 1).cast("long").alias("slot"), "virtual_slot")


def sharded(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """All rows of ``docs`` in ``shards`` shards of near equal size; see ``placed``.

    The map from slots to shards is kept as a table at ``map_path``.  The next call with that
    path edits it, so that a grown table moves few rows; a smaller number of shards
    starts a new map.  No rows give no rows.
    """
    spark, sharding = docs.sparkSession, slotted(docs)
    old = SlotMap.load(spark, map_path)
    if old is None:
        slots = balanced(sharding.sizes, shards)
    elif old.shards > shards:
        slots = replace(balanced(sharding.sizes, shards), version=old.version + 1)
    else:
        slots = rebalanced(old, sharding.sizes, shards)
    if old is None or (slots.shards, slots.shard) != (old.shards, old.shard):
        slots.save(spark, map_path)
    return placed(sharding, slots)
