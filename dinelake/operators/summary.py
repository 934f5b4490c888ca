"""Summary layer: all-history totals per merchant, user, area and user x merchant pair.

Events are aggregated per key *before* any join to the dimensions, so a merchant
or user holding a large share of the log is collapsed by partial (map-side)
aggregation and never reaches a join as one huge key.  Where the definition
multiplies events by repeated dimension rows, the multiplicity is applied to the
pre-aggregated totals instead of materialising the fanned-out rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions.numeric import money, money_avg, round_half_up
from dinelake.schemas import AREA_STATS, MERCHANT_STATS, USER_MERCHANT_MATCH, USER_STATS, names


def money_zero() -> Column:
    return F.lit(0).cast("decimal(38,10)")


def _is(type_: str) -> Column:
    return F.col("behavior_type") == type_


def event_totals(fact: DataFrame, key: str | list[str], with_rating: bool = False,
                 with_events: bool = False) -> DataFrame:
    """Orders, order amount (decimal), views, favourites, reviews (rating sum, all events) per key."""
    aggs = [
        F.count_if(_is(rules.ORDER)).alias("orders"),
        F.sum(F.when(_is(rules.ORDER), F.coalesce(money("amount"), money_zero()))).alias("amount"),
        F.count_if(_is(rules.VIEW)).alias("views"),
        F.count_if(_is(rules.FAVOURITE)).alias("collections"),
        F.count_if(_is(rules.REVIEW)).alias("reviews"),
    ]
    if with_rating:
        aggs.append(F.sum(F.when(_is(rules.REVIEW), F.coalesce(money("rating"), money_zero())))
                    .alias("rating_sum"))
    if with_events:
        aggs.append(F.count(F.lit(1)).alias("events"))
    return fact.groupBy(key).agg(*aggs)


TOTAL_COLUMNS = ["orders", "amount", "views", "collections", "reviews", "rating_sum"]


def day_totals(fact: DataFrame) -> DataFrame:
    """Event totals per user, merchant and event date: the one pass over the fact the other summaries
    roll up from, and what is replaced when a day changes."""
    return event_totals(fact, ["user_id", "merchant_id", "dt"], with_rating=True)


def rollup_totals(pairs: DataFrame, key: str) -> DataFrame:
    """Per-key totals summed from finer ones (decimal sums, so exact in any order)."""
    return pairs.groupBy(key).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])


def _totals_columns(with_rating: bool) -> list[Column]:
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    amount = F.coalesce(F.col("amount"), money_zero())
    cols = [
        orders.alias("total_orders"),
        round_half_up(amount, 2).alias("total_amount"),
        money_avg(amount, orders).alias("avg_order_amount"),
        F.coalesce(F.col("views"), F.lit(0)).cast("long").alias("total_views"),
        F.coalesce(F.col("collections"), F.lit(0)).cast("long").alias("total_collections"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("total_reviews"),
    ]
    if with_rating:
        reviews = F.coalesce(F.col("reviews"), F.lit(0))
        cols.append(money_avg(F.coalesce(F.col("rating_sum"), money_zero()), reviews).alias("avg_rating"))
    return cols


def merchant_stats(merchants: DataFrame, fact: DataFrame | None, dt: str,
                   pairs: DataFrame | None = None) -> DataFrame:
    """One row per merchant id: column-wise maximum of its dimension rows plus event totals.

    With ``pairs`` (``day_totals`` of the fact) the totals are rolled up from them
    instead of scanning the fact again.
    """
    attrs = ["merchant_name", "area", "avg_price", "score", "main_scene", "price_level", "score_level"]
    dims = merchants.groupBy("merchant_id").agg(*[F.max(c).alias(c) for c in attrs])
    totals = rollup_totals(pairs, "merchant_id") if pairs is not None else \
        event_totals(fact, "merchant_id", with_rating=True)
    joined = dims.join(totals, "merchant_id", "left")
    out = joined.select(
        "merchant_id", "merchant_name", "area",
        round_half_up(F.col("avg_price"), 2).alias("avg_price"),
        round_half_up(F.col("score"), 2).alias("score"),
        "main_scene", "price_level", "score_level",
        *_totals_columns(with_rating=True), F.lit(dt).alias("dt"))
    return out.select(*names(MERCHANT_STATS))


def user_stats(users: DataFrame, fact: DataFrame | None, dt: str, pairs: DataFrame | None = None) -> DataFrame:
    """One row per user id: column-wise maximum of its dimension rows plus event totals."""
    attrs = {"age": "age", "gender": "gender", "location": "location", "occupation": "occupation",
             "age_group": "age_group", "user_level": "user_level",
             "preferred_cuisine": "preference_cuisine",
             "preferred_price_range": "preference_price_range",
             "preferred_scene": "preference_scene"}
    dims = users.groupBy("user_id").agg(*[F.max(src).alias(dst) for dst, src in attrs.items()])
    totals = rollup_totals(pairs, "user_id") if pairs is not None else event_totals(fact, "user_id")
    joined = dims.join(totals, "user_id", "left")
    out = joined.select("user_id", *attrs.keys(), *_totals_columns(with_rating=False),
                        F.lit(dt).alias("dt"))
    return out.select(*names(USER_STATS))


def area_stats(merchants: DataFrame, fact: DataFrame | None, dt: str, pairs: DataFrame | None = None) -> DataFrame:
    """One row per non-null area of the merchant dimension.

    Orders count once per dimension row of their merchant, so a repeated merchant
    id counts its orders once per copy.  The popular scene is that of the row with
    the highest score (ties: smaller merchant id, then smaller scene), found by a
    MIN over a struct, which aggregates partially instead of ranking whole areas.
    """
    rows = merchants.where(F.col("area").isNotNull())
    per_merchant = (rollup_totals(pairs, "merchant_id") if pairs is not None else
                    event_totals(fact, "merchant_id")).select("merchant_id", "orders", "amount")
    rows = rows.join(per_merchant, "merchant_id", "left")
    top = F.min(F.struct((-F.col("score")).alias("neg_score"), F.col("merchant_id"),
                         F.col("main_scene")))
    agg = rows.groupBy("area").agg(
        F.count_distinct("merchant_id").alias("total_merchants"),
        F.sum(money("score")).alias("score_sum"),
        F.sum(money("avg_price")).alias("price_sum"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(F.col("orders"), F.lit(0))).alias("orders"),
        F.sum(F.coalesce(F.col("amount"), money_zero())).alias("amount"),
        top.alias("top"))
    orders = F.col("orders").cast("long")
    out = agg.select(
        "area", F.col("total_merchants").cast("long").alias("total_merchants"),
        money_avg(F.col("score_sum"), F.col("n_rows")).alias("avg_merchant_score"),
        money_avg(F.col("price_sum"), F.col("n_rows")).alias("avg_price"),
        orders.alias("total_orders"),
        round_half_up(F.col("amount"), 2).alias("total_amount"),
        money_avg(F.col("amount"), orders).alias("avg_order_amount"),
        F.col("top.main_scene").alias("popular_cuisine"),
        F.col("top.main_scene").alias("popular_scene"),
        F.lit(dt).alias("dt"))
    return out.select(*names(AREA_STATS))


def user_merchant_match(fact: DataFrame, users: DataFrame, merchants: DataFrame,
                        wide: DataFrame, dt: str) -> DataFrame:
    """Per user x merchant x dimension labels: match flags, order totals and interaction count.

    Each event counts once per combination of a matching user row, merchant row and
    wide row of its behaviour id.  The wide rows are first reduced to a count and
    the flag maxima per behaviour id, events are totalled per (user, merchant) with
    that count as weight, and the totals are then scaled by the number of user and
    merchant dimension rows carrying each label combination.
    """
    per_id = wide.groupBy("behavior_id").agg(
        F.count(F.lit(1)).alias("w"), F.max("price_match").alias("pm"),
        F.max("scene_match").alias("sm"))
    events = fact.select("behavior_id", "user_id", "merchant_id", "behavior_type", "amount")
    weighted = events.join(per_id, "behavior_id", "left").withColumn(
        "w", F.coalesce(F.col("w"), F.lit(1)).cast("long"))
    is_order = _is(rules.ORDER)
    pairs = weighted.groupBy("user_id", "merchant_id").agg(
        F.sum("w").alias("events"),
        F.sum(F.when(is_order, F.col("w")).otherwise(0)).alias("orders"),
        F.sum(F.when(is_order, F.coalesce(money("amount"), money_zero()) * F.col("w"))
              .otherwise(money_zero())).alias("amount"),
        F.max("pm").alias("price_match"), F.max("sm").alias("scene_match"))
    u = users.groupBy("user_id", F.col("age_group").alias("user_age_group"), "user_level") \
        .agg(F.count(F.lit(1)).alias("cu"))
    m = merchants.groupBy("merchant_id", F.col("price_level").alias("merchant_price_level"),
                          F.col("score_level").alias("merchant_score_level")) \
        .agg(F.count(F.lit(1)).alias("cm"))
    joined = pairs.join(u, "user_id", "left").join(m, "merchant_id", "left")
    factor = (F.coalesce(F.col("cu"), F.lit(1)) * F.coalesce(F.col("cm"), F.lit(1))).cast("long")
    amount = F.col("amount") * factor.cast("decimal(20,0)")
    out = joined.select(
        "user_id", "merchant_id", "user_age_group", "user_level", "merchant_price_level",
        "merchant_score_level", F.col("price_match").cast("int"), F.col("scene_match").cast("int"),
        (F.col("orders") * factor).alias("total_orders"),
        round_half_up(amount, 2).alias("total_amount"),
        money_avg(F.col("amount"), F.col("orders")).alias("avg_order_amount"),
        (F.col("events") * factor).alias("interaction_count"),
        F.lit(dt).alias("dt"))
    return out.select(*names(USER_MERCHANT_MATCH))
