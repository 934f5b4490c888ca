"""Chat jobs: keyword routing, parameter extraction and recommendations for tables of messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.operators import messages as M
from dinelake.operators import recommend as R
from dinelake.plans import recommend as PR
from dinelake.plans import warehouse as P
from dinelake.session import checkpoint_dir
from dinelake.sources.warehouse import Warehouse, read_source

SERVING = "serving"


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.user_turns(read_source(spark, source_dir, "chat_turns"))


def classify_intent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword routing of every user message."""
    return M.classify_intent(_messages(spark, source_dir))


def classify_intent_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routing of every user message by the stored replies of a routing model, else by keywords."""
    return M.route_by_reply(_messages(spark, source_dir), read_source(spark, source_dir, "intent_replies"))


def score_request_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request type of every user message by keyword hits per type."""
    return M.score_request_type(_messages(spark, source_dir), read_source(spark, source_dir, "rule_lists"))


def extract_user_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """User id mentioned in every user message, else the default user."""
    return M.extract_user_id(_messages(spark, source_dir))


def extract_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cuisine and price range named in every user message."""
    return M.extract_tags(_messages(spark, source_dir))


def conversation_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user message with its thread's recent history."""
    return M.conversation_context(read_source(spark, source_dir, "chat_turns"))


def conversation_stats(spark: SparkSession, source_dir: str, cleared_suffix: str = "0") -> DataFrame:
    """Active threads and messages, leaving out the threads cleared (ids ending in ``cleared_suffix``)."""
    turns = read_source(spark, source_dir, "chat_turns")
    cleared = turns.select("thread_id").where(F.col("thread_id").endswith(cleared_suffix)).distinct()
    return M.conversation_stats(turns, cleared)


def tools_used(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tools of every agent request in order of first use."""
    return M.tools_used(read_source(spark, source_dir, "agent_trace"))


def _answers(spark: SparkSession, source_dir: str, dt: str) -> tuple[DataFrame, DataFrame]:
    """What every user message asks for, and the recommendations that answer it.

    The messages are read once: what they ask for is stored before the recommenders use it.
    """
    key = ["thread_id", "turn"]
    msgs = _messages(spark, source_dir)
    types = M.score_request_type(msgs, read_source(spark, source_dir, "rule_lists"))
    checkpoint_dir(spark)
    asked = reduce(lambda left, right: left.join(right.hint("merge"), key),
                   [M.classify_intent(msgs), types, M.extract_user_id(msgs), M.extract_tags(msgs)]).checkpoint()
    i = PR.inputs(spark, source_dir, dt)
    return asked, R.recommend_for_messages(asked, asked, asked, i.interactions, i.merchants)


def recommend_from_text(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Recommendations for every recommendation-type user message."""
    return _answers(spark, source_dir, dt)[-1]


def answer_chat_batch(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE,
                      warehouse: str | None = None) -> DataFrame:
    """Route every user message, extract its parameters and recommendations, and write the answers."""
    asked, recs = _answers(spark, source_dir, dt)
    key = ["thread_id", "turn"]
    lists = recs.groupBy(*key).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "merchant_id"))),
                                               lambda s: s["merchant_id"]).alias("recommended"))
    out = (asked.join(lists.hint("merge"), key, "left")
           .select(*key, "intent", "route", "request_type", "user_id", "cuisine", "price_range",
                   F.coalesce(F.col("recommended"), F.array().cast("array<string>")).alias("recommended")))
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    path = wh.write_table(out, SERVING, "chat_answers")
    return spark.read.schema(out.schema).parquet(path)
