"""Sharding through fixed virtual slots.

Every record hashes into one of a few thousand slots. Slots, not records, are
dealt to shards: a small versioned table says which shard holds each slot, and
rebalancing edits that table instead of re-hashing the records.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsight.llm.store import read, stage
from callsight.session import new_output_dir

N_SLOTS = 4096
RECORD_OVERHEAD = 16

MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, first_row long"


def virtual_slot(n_slots: int, *key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def deal_slots(sizes: dict[int, int], n_shards: int, current: dict[int, int] | None = None,
               slack: float = 0.001) -> dict[int, int]:
    """Slot to shard, with shard sizes as equal as the slots allow.

    Without ``current`` the largest slots are placed first, each on the
    lightest shard. With ``current`` only the slots that have to move do: shards
    above the mean give up slots, smallest first, and those are dealt anew.
    """
    owner: dict[int, int] = {}
    load = [0] * n_shards
    mean = sum(sizes.values()) / n_shards
    if current:
        for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
            shard = current.get(slot, n_shards)
            if shard < n_shards and load[shard] + sizes[slot] <= mean * (1 + slack):
                owner[slot] = shard
                load[shard] += sizes[slot]
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted((s for s in sizes if s not in owner), key=lambda s: (-sizes[s], s)):
        size, shard = heapq.heappop(heap)
        owner[slot] = shard
        heapq.heappush(heap, (size + sizes[slot], shard))
    return owner


def store_map(spark: SparkSession, path: str, slots: list, n_shards: int) -> int:
    """Append the next version of the slot map under ``path``; returns its version.

    ``slots`` has (virtual_slot, bytes, rows) for every slot in use. At most
    N_SLOTS rows reach the driver, whatever the size of the data.
    """
    try:
        old = spark.read.schema(MAP_SCHEMA).parquet(path)
        version = old.agg(F.max("version")).first()[0] or 0
        current = {r.virtual_slot: r.shard for r in old.where(F.col("version") == version).collect()}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        version, current = 0, None
    owner = deal_slots({s: b for s, b, _ in slots}, n_shards, current)
    rows, filled = [], [0] * n_shards
    for slot, size, count in sorted(slots):
        shard = owner[slot]
        rows.append((version + 1, slot, shard, size, filled[shard]))
        filled[shard] += count
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version + 1


def assign_shards(docs: DataFrame, map_path: str, n_shards: int, n_slots: int = N_SLOTS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard and its place in the shard.

    A null text counts as empty; a null or repeated doc_id is an ordinary value;
    an empty table gives an empty result; other columns are ignored. Text is
    read once: the steps after it work on one short row per document.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(n_slots, F.col("doc_id"), text).alias("virtual_slot")), "shard-rows")
    slots = rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    version = store_map(spark, map_path, [tuple(r) for r in slots], n_shards)
    slot_map = (spark.read.schema(MAP_SCHEMA).parquet(map_path).where(F.col("version") == version)
                .select("virtual_slot", "shard", "first_row"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place)
            .join(F.broadcast(slot_map), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_row") + F.col("place") - 1).alias("slot"), "virtual_slot"))


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    placed = assign_shards(read(spark, folder, "documents"), new_output_dir(spark, "slot-map"), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
