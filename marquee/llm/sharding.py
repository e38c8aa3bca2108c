"""Even shards through fixed virtual slots.

A record's slot depends on its key alone and never changes. Which shard
holds a slot is written in a small versioned map: rebalancing edits the map
and moves whole slots, and every other record stays where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import shared_folder, table

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, records long, first_position long"


def with_slots(df: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """``df`` with ``virtual_slot``, the hash of ``key`` modulo ``slots``."""
    return df.withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))


def slot_sizes(df: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and records per slot; at most ``slots`` entries reach the caller, however large the table."""
    sums = df.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"))
    return {r.virtual_slot: (r.b, r.n) for r in sums.collect()}


def assign(sizes: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """First map: largest slots first, each to the shard with the fewest bytes."""
    load = [(0, shard) for shard in range(shards)]
    chosen = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s][0], s)):
        size, shard = heapq.heappop(load)
        chosen[slot] = shard
        heapq.heappush(load, (size + sizes[slot][0], shard))
    return chosen


def rebalance(current: dict[int, int], sizes: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """Edit of ``current`` for new sizes or another number of shards; moves a slot only if that evens out.

    Slots of dropped shards and slots not yet mapped go to the emptiest
    shard. Then the fullest shard gives slots to the emptiest as long as the
    gap between them shrinks.
    """
    kept = {s: shard for s, shard in current.items() if shard < shards}
    load = [0] * shards
    for slot, shard in kept.items():
        load[shard] += sizes.get(slot, (0, 0))[0]
    for slot in sorted(sizes.keys() - kept.keys(), key=lambda s: (-sizes[s][0], s)):
        kept[slot] = min(range(shards), key=load.__getitem__)
        load[kept[slot]] += sizes[slot][0]
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [s for s, shard in kept.items() if shard == full and 0 < sizes.get(s, (0, 0))[0] < gap]
        if not movable:
            return kept
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s][0]), s))
        kept[slot] = empty
        load[full] -= sizes[slot][0]
        load[empty] += sizes[slot][0]


def map_rows(chosen: dict[int, int], sizes: dict[int, tuple[int, int]], version: int) -> list[tuple]:
    """Rows of one map version; ``first_position`` is where the slot's records start in their shard."""
    used, rows = {}, []
    for slot in sorted(chosen):
        size, records = sizes.get(slot, (0, 0))
        rows.append((version, slot, chosen[slot], size, records, used.get(chosen[slot], 0)))
        used[chosen[slot]] = used.get(chosen[slot], 0) + records
    return rows


def store_map(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    """Add one version to the map table at ``path``; earlier versions stay readable."""
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the map stored at ``path``: one row per slot."""
    maps = spark.read.schema(MAP_SCHEMA).parquet(path)
    newest = maps.agg(F.max("version")).first()[0]
    return maps.filter(F.col("version") == F.lit(newest))


def place(df: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the record's gapless position in its shard.

    Positions count within a slot and start where the map says, so no task
    orders a whole shard.
    """
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key))
    placed = df.join(F.broadcast(slot_map), "virtual_slot")
    return placed.withColumn("slot", F.col("first_position") + within - 1)


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and its position there, with near-equal bytes per shard.

    A document weighs its UTF-8 bytes plus one, a null text one. Repeated
    ids share a slot and get positions of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = with_slots(
        table(spark, folder, "documents").select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
        ),
        "doc_id",
    )
    sizes = slot_sizes(docs)
    path = shared_folder(spark, "slot-map")
    store_map(spark, path, map_rows(assign(sizes, shards), sizes, version=1))
    return place(docs, latest_map(spark, path), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"),
    )
