"""Structured Streaming jobs: event ingest into the fact, running merchant counters and chat routing.

Each job reads a folder (or glob) of arriving Parquet files, applies the same
operator as its batch counterpart and keeps its progress in a checkpoint folder,
so a stopped job restarted on the same checkpoint neither loses nor repeats rows.

* ingest is stateless: every valid event is appended to the partition of its own
  event date however late it arrives (no watermark drops anything);
* counters are a stateful aggregation per merchant (state size is the number of
  merchants), written whole after every micro-batch, which is idempotent when a
  batch is replayed after a restart;
* conversation contexts keep every message in a history table; a batch works out anew the
  contexts of its threads only, so late messages correct earlier contexts;
* chat routing drops repeated ``(thread_id, turn)`` arrivals with streaming
  de-duplication state, so a message is routed once however often it is delivered.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.operators import detail as D
from dinelake.operators import messages as M
from dinelake.operators import summary as W
from dinelake.schemas import FACT_BEHAVIOR, RAW_BEHAVIOR

CHAT_TURNS_SCHEMA = "thread_id string, turn bigint, role string, content string"
COUNTERS_SCHEMA = ("merchant_id string, total_orders bigint, total_amount double, total_views bigint, "
                   "total_collections bigint, total_reviews bigint, events bigint")


def _reader(spark: SparkSession, schema, files: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _run(writer, trigger_once: bool = True):
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query


def ingest_behavior(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger_once: bool = True,
                    files: str | None = None):
    """Validate arriving raw events and append them to the fact, partitioned by event date.

    ``source`` is the folder events arrive in; ``files`` optionally filters file names.
    """
    fact = D.fact_behavior(_reader(spark, RAW_BEHAVIOR, files, max_files_per_trigger).parquet(source))
    writer = (fact.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .partitionBy("dt").outputMode("append").option("path", fact_path))
    return _run(writer, trigger_once)


def merchant_counters(events: DataFrame) -> DataFrame:
    """Per merchant: orders, order amount (decimal), views, favourites, reviews and all validated events."""
    return W.event_totals(events, "merchant_id", with_events=True)


def count_merchants(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger_once: bool = True,
                    files: str | None = None):
    """Keep per-merchant counters of validated events up to date in ``result_path``.

    Each batch writes its totals to a folder of its own, so readers always find a whole result.
    """
    events = D.fact_behavior(_reader(spark, RAW_BEHAVIOR, files, max_files_per_trigger).parquet(source))
    counters = merchant_counters(events)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "merchant_id", F.col("orders").cast("long").alias("total_orders"),
            F.round(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,10)")), 2).cast("double")
            .alias("total_amount"),
            F.col("views").cast("long").alias("total_views"),
            F.col("collections").cast("long").alias("total_collections"),
            F.col("reviews").cast("long").alias("total_reviews"), F.col("events").cast("long")
        ).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    writer = (counters.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                      .foreachBatch(publish))
    return _run(writer, trigger_once)


def route_chat(spark: SparkSession, source: str, routed_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None, trigger_once: bool = True,
               files: str | None = None):
    """Route arriving user messages once per ``(thread_id, turn)`` and append them to ``routed_path``."""
    turns = _reader(spark, CHAT_TURNS_SCHEMA, files, max_files_per_trigger).parquet(source)
    users = (turns.where(F.col("role") == "user").dropDuplicates(["thread_id", "turn"])
                  .select("thread_id", "turn", F.coalesce(F.col("content"), F.lit("")).alias("text")))
    routed = M.classify_intent(users)
    writer = (routed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                    .outputMode("append").option("path", routed_path))
    return _run(writer, trigger_once)


def keep_contexts(spark: SparkSession, source: str, path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, trigger_once: bool = True, files: str | None = None):
    """Keep the context of every user message in ``path`` up to date while messages arrive in any order.

    Each batch stores its messages and the contexts of their threads in folders of its own.  It
    looks back at the batches before it alone, so a batch that is run again gives the same rows.
    """
    turns = _reader(spark, CHAT_TURNS_SCHEMA, files, max_files_per_trigger).parquet(source)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = session.read.schema(CHAT_TURNS_SCHEMA)
        batch.write.mode("overwrite").parquet(f"{path}/messages/batch={batch_id}")
        arrived = new.parquet(f"{path}/messages/batch={batch_id}")
        history = session.read.schema(f"{CHAT_TURNS_SCHEMA}, batch bigint").parquet(f"{path}/messages").where(F.col("batch") <= batch_id)
        threads = history.drop("batch").join(arrived.select("thread_id").distinct(), "thread_id", "left_semi")
        M.conversation_context(threads).write.mode("overwrite").parquet(f"{path}/contexts/batch={batch_id}")

    writer = turns.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _run(writer, trigger_once)


def read_contexts(spark: SparkSession, path: str) -> DataFrame:
    """The newest context of every user message."""
    stored = spark.read.schema("thread_id string, turn bigint, context string, batch bigint").parquet(f"{path}/contexts")
    return stored.groupBy("thread_id", "turn").agg(F.max_by("context", "batch").alias("context"))


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    stored = spark.read.schema(FACT_BEHAVIOR).parquet(fact_path)
    return stored.withColumn("dt", F.coalesce("dt", "behavior_date"))  # an empty date has no folder name


def read_counters(spark: SparkSession, result_path: str) -> DataFrame:
    """The totals of the newest batch, found by its folder's name."""
    files = spark.read.schema(COUNTERS_SCHEMA).parquet(result_path).inputFiles()
    newest = max(int(re.search(r"/batch=(\d+)/", file)[1]) for file in files)
    return spark.read.schema(COUNTERS_SCHEMA).parquet(f"{result_path}/batch={newest}")


def read_routed(spark: SparkSession, routed_path: str) -> DataFrame:
    return spark.read.schema("thread_id string, turn bigint, intent string, route array<string>").parquet(routed_path)
