"""Streaming jobs: a restart on the same checkpoint ends equal to the batch result, without repeats."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinelake.operators import detail as D
from dinelake.operators import messages as M
from dinelake.plans import streams
from dinelake.streaming import jobs as S


def split_table(src: str, name: str, parts: int = 2) -> tuple[str, list[str]]:
    """Copy one table into ``parts`` files of consecutive rows, returned in arrival order."""
    table = pq.read_table(f"{src}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    staged = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"_staged_{i}.parquet.tmp")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return folder, staged


def arrive(path: str, i: int) -> None:
    os.rename(path, os.path.join(os.path.dirname(path), f"part-{i}.parquet"))


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-out-", dir="/tmp")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_survives_restart(spark, data_dir, out):
    src = f"{data_dir}/sf0.01"
    folder, staged = split_table(src, "behavior_raw")
    for i, path in enumerate(staged):
        arrive(path, i)
        S.ingest_behavior(spark, folder, f"{out}/fact", f"{out}/ckpt", files="part-*.parquet")
    S.ingest_behavior(spark, folder, f"{out}/fact", f"{out}/ckpt", files="part-*.parquet")
    batch = D.fact_behavior(spark.read.parquet(f"{src}/behavior_raw.parquet"))
    _same(S.read_fact(spark, f"{out}/fact"), batch)


def test_counters_survive_restart(spark, data_dir, out):
    src = f"{data_dir}/odd"
    folder, staged = split_table(src, "behavior_raw")
    for i, path in enumerate(staged):
        arrive(path, i)
        S.count_merchants(spark, folder, f"{out}/counters", f"{out}/ckpt", files="part-*.parquet")
    fact = D.fact_behavior(spark.read.parquet(f"{src}/behavior_raw.parquet"))
    expected = fact.groupBy("merchant_id").agg(
        F.count_if(F.col("behavior_type") == "下单").cast("long").alias("total_orders"),
        F.round(F.coalesce(F.sum(F.when(F.col("behavior_type") == "下单",
                                        F.coalesce(F.col("amount").cast("decimal(38,10)"), F.lit(0)))), F.lit(0)), 2)
        .cast("double").alias("total_amount"),
        F.count_if(F.col("behavior_type") == "浏览").cast("long").alias("total_views"),
        F.count_if(F.col("behavior_type") == "收藏").cast("long").alias("total_collections"),
        F.count_if(F.col("behavior_type") == "评价").cast("long").alias("total_reviews"),
        F.count(F.lit(1)).cast("long").alias("events"))
    _same(S.read_counters(spark, f"{out}/counters"), expected)


def test_chat_routing_routes_each_message_once(spark, data_dir, out):
    src = f"{data_dir}/odd"
    folder, staged = split_table(src, "chat_turns", parts=3)
    for i, path in enumerate(staged):
        arrive(path, i)
        S.route_chat(spark, folder, f"{out}/routed", f"{out}/ckpt", files="part-*.parquet")
    batch = M.classify_intent(M.user_turns(spark.read.parquet(f"{src}/chat_turns.parquet")))
    routed = S.read_routed(spark, f"{out}/routed")
    assert routed.groupBy("thread_id", "turn").count().where("count > 1").count() == 0
    _same(routed, batch)


@pytest.mark.parametrize("folders", [False, True])
def test_jobs_read_tables_stored_as_a_file_or_as_a_folder(spark, data_dir, out, folders):
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    for name in ("behavior_raw", "chat_turns"):
        table = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
        if folders:
            os.mkdir(f"{source}/{name}.parquet")
        pq.write_table(table, f"{source}/{name}.parquet" + "/part-0.parquet" * folders)
    fact = D.fact_behavior(spark.read.parquet(f"{source}/behavior_raw.parquet"))
    _same(streams.stream_behavior_ingest(spark, source, out), fact)
    assert streams.stream_merchant_counters(spark, source, out).agg(F.sum("events")).first()[0] == fact.count() > 0
    _same(streams.stream_chat_routing(spark, source, out), M.classify_intent(M.user_turns(spark.read.parquet(f"{source}/chat_turns.parquet"))))


def test_contexts_do_not_depend_on_the_order_of_arrival(spark, data_dir, out):
    turns = spark.read.parquet(f"{data_dir}/odd/chat_turns.parquet")
    table = turns.orderBy(F.xxhash64("thread_id", "turn")).toPandas()
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    for i in range(3):
        spark.createDataFrame(table.iloc[i::3], S.CHAT_TURNS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i}")
        S.keep_contexts(spark, f"{folder}/*", f"{out}/contexts", f"{out}/ckpt")
    _same(S.read_contexts(spark, f"{out}/contexts"), M.conversation_context(turns))
