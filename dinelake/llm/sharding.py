"""Sharding by jump consistent hashing: a stable shard for each key, with no ring table.

A key jumps from shard to shard; the next stop after ``b`` is ``floor((b + 1) / r)``, where
``r`` is a number between 0 and 1 that only the key and ``b`` decide.  The last stop below
the number of shards is the key's shard.  With one more shard the jumps stay the same, so a
key either stays or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinelake.llm.common import read_table

#: Jumps that nearly every key gets by with; the rest follow only for keys that need them.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; a null key has a shard like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        stop = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, stop), 11) + 1) / F.lit(float(1 << 53))
        after = F.least((stop + 1) / draw, F.lit(float(shards))).cast("long")
        return F.when(stop < shards, F.struct(stop.alias("shard"), after.alias("next"))).otherwise(state)

    def jumps(state: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)

    state = jumps(F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")), min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        state = F.when(state["next"] < shards, jumps(state, shards - USUAL_JUMPS)).otherwise(state)
    return state["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int, blocks: int = 1024) -> DataFrame:
    """Give each document a shard by its ``doc_id`` and a gapless position (``slot``) in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot and
    grown_shard (the shard if there were one more).  A null text counts as empty; rows
    without a doc_id share one shard; repeated rows get a slot each.

    Positions are counted in ``blocks`` blocks of each shard, so no task numbers a whole
    shard.  The blocks' sizes, ``shards`` x ``blocks`` rows at most, are broadcast.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("block")), F.lit(blocks)).cast("int"))

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(starts), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("start") + F.row_number().over(within) - 1).alias("slot"), "grown_shard",
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 8 shards that are stable when shards are appended."""
    return shard_documents(read_table(spark, source_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
