"""Recommendation jobs over the run date's marts.

The marts a recommender reads several times (the merchant summary, the
recommendation input and the user-value mart) are first written as the run date's
snapshots and read back, so the warehouse chain runs once per job instead of once
per use, and the lineage of the recommendation plan starts at stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelake.operators import recommend as R
from dinelake.operators import reports
from dinelake.operators.detail import fact_behavior
from dinelake.operators.marts import recommendation_input
from dinelake.plans import warehouse as P
from dinelake.schemas import RECOMMENDATION
from dinelake.session import computed_once
from dinelake.sources.warehouse import Warehouse, read_source

SERVING = "serving"


@dataclass(frozen=True)
class RecommenderInputs:
    merchants: DataFrame
    interactions: DataFrame
    user_value: DataFrame
    requests: DataFrame


def inputs(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE,
           warehouse: str | None = None) -> RecommenderInputs:
    """The stored marts recommenders need for ``dt`` (rebuilt when the raw files changed), with the requests."""
    s = P.stored_layers(spark, source_dir, dt, warehouse)
    rec_input = P.stored_mart(spark, source_dir, "recommendation_input", dt, warehouse)
    value = P.stored_mart(spark, source_dir, "user_value", dt, warehouse)
    return RecommenderInputs(R.merchant_table(s.merchant_stats), rec_input, value,
                             read_source(spark, source_dir, "rec_requests"))


def interaction_matrix(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Sparse user x merchant weights of the run date."""
    return R.interaction_matrix(inputs(spark, source_dir, dt).interactions)


def user_similarity(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Cosine similarity of each requesting user to every other user sharing a merchant."""
    i = inputs(spark, source_dir, dt)
    return R.user_similarity(R.interaction_matrix(i.interactions), i.requests)


def similar_users(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, k: int = 5) -> DataFrame:
    """The five nearest other users of each requesting user."""
    i = inputs(spark, source_dir, dt)
    return R.similar_users(R.interaction_matrix(i.interactions), i.requests, k)


def cf_candidates(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Candidate merchants of each requesting user from its neighbours' strongest interactions."""
    i = inputs(spark, source_dir, dt)
    neighbours = R.similar_users(computed_once(R.interaction_matrix(i.interactions)), i.requests)
    return R.cf_candidates(neighbours, i.interactions)


def recommend_cf(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, n: int = 5) -> DataFrame:
    """Collaborative lists for every requesting user (popular lists for users without history)."""
    i = inputs(spark, source_dir, dt)
    return R.recommend_cf(i.requests, i.interactions, i.merchants, n)


def recommend_popular(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, n: int = 5) -> DataFrame:
    """The global top five merchants."""
    return R.recommend_popular(inputs(spark, source_dir, dt).merchants, n)


def recommend_by_tags(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, n: int = 5) -> DataFrame:
    """Tag-based lists for every request."""
    i = inputs(spark, source_dir, dt)
    return R.recommend_by_tags(i.requests, i.merchants, n)


def merge_recommendations(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Each requesting user's collaborative and tag lists merged into ten items."""
    i = inputs(spark, source_dir, dt)
    cf = R.recommend_cf(i.requests, i.interactions, i.merchants)
    tags = R.recommend_by_tags(i.requests, i.merchants)
    return R.merge_recommendations(cf, tags)


def explain_recommendations(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Display rows with reasons for the collaborative, popular and tag lists."""
    i = inputs(spark, source_dir, dt)
    cf = R.recommend_cf(i.requests, i.interactions, i.merchants)
    tags = R.recommend_by_tags(i.requests, i.merchants)
    return R.explain_recommendations(cf, tags, i.requests)


def recommend_for_requests(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE,
                           warehouse: str | None = None) -> DataFrame:
    """Answer every request and write the recommendations table (a rerun replaces it)."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    i = inputs(spark, source_dir, dt, warehouse)
    recs = R.recommend_for_requests(i.requests, i.user_value, i.interactions, i.merchants)
    path = wh.write_table(recs, SERVING, "request_recommendations")
    return spark.read.schema(recs.schema).parquet(path)


def recommend_all_users(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE,
                        warehouse: str | None = None) -> DataFrame:
    """Nightly collaborative lists for every user of the matrix, written as the ``dt`` snapshot."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    i = inputs(spark, source_dir, dt, warehouse)
    everyone = i.interactions.select("user_id").distinct()
    recs = R.recommend_cf(everyone, i.interactions, i.merchants).withColumn("dt", F.lit(dt))
    wh.write_snapshot(recs, SERVING, "user_recommendations")
    schema = T.StructType([*RECOMMENDATION.fields, T.StructField("dt", T.StringType())])
    return wh.read_snapshot(SERVING, "user_recommendations", schema, dt).drop("dt")


def interaction_pivot(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE) -> DataFrame:
    """Dense weights of every matrix user over the ten most popular merchants."""
    i = inputs(spark, source_dir, dt)
    top = reports.top_merchants(P.stored_layers(spark, source_dir, dt).merchant_stats, 10)
    return R.interaction_pivot(R.interaction_matrix(i.interactions), top)


def neighbours_of_all(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, k: int = 5) -> DataFrame:
    """Up to five nearest users of every matrix user, without padding by users that share nothing."""
    return R.neighbours_of_all(R.interaction_matrix(inputs(spark, source_dir, dt).interactions), k)


def lists_for_all(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, n: int = 5,
                  warehouse: str | None = None) -> DataFrame:
    """Nightly lists for all users from neighbours that share a merchant, written as the ``dt`` snapshot."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    i = inputs(spark, source_dir, dt, warehouse)
    near = R.neighbours_of_all(computed_once(R.interaction_matrix(i.interactions)))
    lists = R.lists_from_neighbours(near, i.interactions, i.merchants, n).withColumn("dt", F.lit(dt))
    return wh.read_version(wh.write_snapshot(lists, SERVING, "neighbour_recommendations"), lists.schema).drop("dt")


def similar_merchants(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE, k: int = 5) -> DataFrame:
    """For every merchant the five others visited by the most similar users."""
    i = inputs(spark, source_dir, dt)
    return R.similar_merchants(R.interaction_matrix(i.interactions), i.merchants, k)


def backtest_recommendations(spark: SparkSession, source_dir: str, cutoff: str = "2026-03-01",
                             warehouse: str | None = None) -> DataFrame:
    """Build lists from the events before ``cutoff`` and score them on the events from then on."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    events = read_source(spark, source_dir, "behavior_raw")
    day = F.translate(F.substring("behavior_time", 1, 10), "/", "-")
    s = P.summary_from_source(spark, source_dir, cutoff, events.where(day < cutoff))
    store = lambda df, name: spark.read.parquet(wh.write_table(df, "backtest", name))
    merchants = store(R.merchant_table(s.merchant_stats), "merchants")
    training = store(recommendation_input(s.match, cutoff), "interactions")
    lists = R.recommend_cf(training.select("user_id").distinct(), training, merchants)
    return R.backtest(lists, R.recommend_popular(merchants), training, fact_behavior(events.where(day >= cutoff)))
