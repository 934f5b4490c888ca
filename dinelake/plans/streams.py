"""Streaming jobs over a source folder: each keeps its output and progress in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinelake.sources.warehouse import Warehouse
from dinelake.streaming import jobs as S

STREAMS = "streams"


def _paths(spark: SparkSession, source_dir: str, name: str, warehouse: str | None) -> tuple[str, str]:
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return wh.path(STREAMS, name), wh.path(STREAMS, f"{name}_checkpoint")


def _arriving(source_dir: str, name: str) -> str:
    """A pattern that only the table matches: streams read folders, but not a single file by its own path."""
    return f"{source_dir}/{name}.parque[t]"


def stream_behavior_ingest(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the arriving behaviour log into the date-partitioned fact; return the fact."""
    out, ckpt = _paths(spark, source_dir, "fact_behavior", warehouse)
    S.ingest_behavior(spark, _arriving(source_dir, "behavior_raw"), out, ckpt)
    return S.read_fact(spark, out)


def stream_merchant_counters(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Running per-merchant counters over the arriving behaviour log; return the result table."""
    out, ckpt = _paths(spark, source_dir, "merchant_counters", warehouse)
    S.count_merchants(spark, _arriving(source_dir, "behavior_raw"), out, ckpt)
    return S.read_counters(spark, out)


def stream_chat_routing(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Route arriving chat messages once each; return the routed table."""
    out, ckpt = _paths(spark, source_dir, "chat_routing", warehouse)
    S.route_chat(spark, _arriving(source_dir, "chat_turns"), out, ckpt)
    return S.read_routed(spark, out)


def stream_conversation_context(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the context of arriving chat messages up to date; return the newest contexts."""
    out, ckpt = _paths(spark, source_dir, "conversation_context", warehouse)
    S.keep_contexts(spark, _arriving(source_dir, "chat_turns"), out, ckpt)
    return S.read_contexts(spark, out)
