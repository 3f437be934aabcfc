"""Shards of near-equal size through fixed virtual slots.

Each record is hashed into one of a fixed number of slots, and a small stored
table, the map, says which shard holds each slot.  To even out shards or to add
one, the map is edited: a shard that holds too much gives up its lightest
slots, and only their records move.  Every edit is kept as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstream.llm.expressions import let
from adstream.session import checkpoint_root
from adstream.sources.versions import latest_version, read_version, write_version

# Slots that records are hashed into; many for each shard, and never changed once records are placed.
SLOTS = 8192
# Bytes that a stored record takes besides its text.
RECORD_BYTES = 16
# A shard gives up slots when it holds this much more than its share.
TOLERANCE = 0.001


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row.

    The slot depends on doc_id alone; rows without one are spread by their
    text.  A null text has no bytes and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col("doc_id").cast("long")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(placed: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that has any: at most as many rows as there are slots."""
    return placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def _deal(slots: Column, loads: Column) -> Column:
    """Give each slot, heaviest first, to the shard that holds least by then."""
    def give(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return let(lightest, lambda shard: F.struct(
            F.transform(state["loads"], lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))))
            .alias("dealt")))
    none = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    return F.aggregate(F.sort_array(slots, asc=False), F.struct(loads.alias("loads"), none.alias("dealt")), give, lambda s: s["dealt"])


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """(virtual_slot, shard, bytes, rows) of every slot, the ``shards`` near equal in bytes.

    Starting from the ``current`` map, each shard keeps its heaviest slots up
    to its share; the others, and all slots of shards that no longer exist, go
    to the shards that hold least.  Without a current map all slots are dealt.
    All work is on one row a slot.
    """
    spark = sizes.sparkSession
    every = (spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot")).join(sizes, "virtual_slot", "left")
             .fillna(0, ["bytes", "rows"]))
    owner = (every.withColumn("shard", F.lit(None).cast("int")) if current is None
             else every.join(current.select("virtual_slot", "shard"), "virtual_slot", "left"))
    owner = owner.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
                               .rowsBetween(Window.unboundedPreceding, 0))
    share = F.sum("bytes").over(Window.partitionBy()) / shards * (1 + TOLERANCE)
    owner = owner.select("*", F.coalesce((held <= share) & F.col("shard").isNotNull(), F.lit(False)).alias("keeps"))
    columns = ["virtual_slot", "shard", "bytes", "rows"]
    by_shard = owner.groupBy("shard").agg(
        F.sum(F.when(F.col("keeps"), F.col("bytes")).otherwise(0)).alias("load"),
        F.collect_list(F.when(~F.col("keeps"), F.struct("bytes", "virtual_slot"))).alias("moving"))
    together = by_shard.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("shard", "load")))).alias("held"),
        F.flatten(F.collect_list("moving")).alias("moving"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda n: F.coalesce(F.try_element_at("held", n), F.lit(0).cast("long")))
    dealt = together.select(F.inline(_deal(F.col("moving"), loads))).join(every, "virtual_slot")
    return owner.where("keeps").select(*columns).unionByName(dealt.select(*columns))


def rebalance(placed: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Store the next version of the map in ``map_folder``, edited for the sizes of ``placed``, and return it."""
    spark = placed.sparkSession
    current = read_version(spark, map_folder) if latest_version(spark, map_folder) is not None else None
    return read_version(spark, map_folder, write_version(edit_map(slot_sizes(placed), shards, current).coalesce(1),
                                                         map_folder))


def shard(docs: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Every record's shard and its gapless position there, by a new version of the map.

    Returns doc_id, size, text_crc32, virtual_slot, shard and position, one
    row for each row of ``docs``; repeated rows take a place each, and an empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    placed = records(docs).checkpoint()
    slot_map = rebalance(placed, shards, map_folder)
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(earlier, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    # one row a slot, whose number is fixed
    return placed.withColumn("within", within).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("within")).alias("position"))
