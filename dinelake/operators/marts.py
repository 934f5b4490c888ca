"""Mart layer: merchant ranking, user value, area business, recommendation input, business overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions.labels import band_at_least
from dinelake.functions.numeric import count_ratio, money, round_half_up
from dinelake.functions.ranking import global_row_number, row_number_within
from dinelake.schemas import (AREA_BUSINESS, BUSINESS_OVERVIEW, MERCHANT_RANKING,
                              RECOMMENDATION_INPUT, USER_VALUE, names)


def merchant_ranking(merchant_stats: DataFrame, dt: str) -> DataFrame:
    """Three global ranks 1..n: by orders, by score and by orders x 0.6 + score x 20.

    Every order ends with ``merchant_id`` so ranks are unique and repeatable; the
    composite key is rounded to 9 places so float noise cannot reorder ties.
    """
    base = merchant_stats.select(
        "merchant_id", "merchant_name", "area", "score", "total_orders", "total_amount",
        "total_views", "avg_order_amount",
        F.round(F.col("total_orders") * rules.COMPOSITE_ORDER_WEIGHT
                + F.col("score") * rules.COMPOSITE_SCORE_WEIGHT, 9).alias("_composite"))
    mid = F.col("merchant_id").asc()
    ranked = global_row_number(base, [F.col("total_orders").desc(), mid], "order_ranking")
    ranked = global_row_number(ranked, [F.col("score").desc(), mid], "score_ranking")
    ranked = global_row_number(ranked, [F.col("_composite").desc(), mid], "composite_ranking")
    return ranked.withColumn("dt", F.lit(dt)).select(*[F.col(f.name).cast(f.dataType) for f in MERCHANT_RANKING.fields])


def ranking_history(merchant_stats: DataFrame) -> DataFrame:
    """``merchant_ranking`` for every run date in ``merchant_stats`` at once, ranked within each date.

    ``places_gained`` tells how far a merchant rose by orders since the run date before.
    """
    composite = F.round(F.col("total_orders") * rules.COMPOSITE_ORDER_WEIGHT + F.col("score") * rules.COMPOSITE_SCORE_WEIGHT, 9)
    ranked = merchant_stats.withColumn("_composite", composite)
    for key, name in (("total_orders", "order_ranking"), ("score", "score_ranking"), ("_composite", "composite_ranking")):
        ranked = row_number_within(ranked, ["dt"], [F.col(key).desc(), F.col("merchant_id").asc()], name)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in MERCHANT_RANKING.fields]
    before = F.lag("order_ranking").over(Window.partitionBy("merchant_id").orderBy("dt"))
    out = ranked.select(*columns).withColumn("places_gained", before - F.col("order_ranking"))
    return out.select(*[c for c in names(MERCHANT_RANKING) if c != "dt"], "places_gained", "dt")


def user_value(user_stats: DataFrame, match: DataFrame, dt: str) -> DataFrame:
    """Users with activity and value levels and their count of distinct merchants interacted with."""
    merchants = match.groupBy("user_id").agg(F.count_distinct("merchant_id").alias("total_merchants"))
    joined = user_stats.join(merchants, "user_id", "left")
    out = joined.select(
        "user_id", "age", "gender", "total_amount", "total_orders", "avg_order_amount",
        F.coalesce(F.col("total_merchants"), F.lit(0)).cast("long").alias("total_merchants"),
        band_at_least(F.col("total_orders"), rules.ACTIVITY_LEVELS, rules.ACTIVITY_LEVEL_ELSE)
        .alias("activity_level"),
        band_at_least(F.col("total_amount"), rules.VALUE_LEVELS, rules.VALUE_LEVEL_ELSE)
        .alias("value_level"),
        "preferred_cuisine", "preferred_price_range", F.lit(dt).alias("dt"))
    return out.select(*names(USER_VALUE))


def area_business(area_stats: DataFrame, dt: str) -> DataFrame:
    """Areas with order density and revenue per merchant (NULL without merchants)."""
    n = F.col("total_merchants")
    out = area_stats.select(
        "area", "total_merchants", "total_orders", "total_amount", "avg_order_amount",
        "avg_merchant_score", "avg_price", "popular_scene",
        count_ratio(F.col("total_orders"), n, 2).alias("order_density"),
        F.when(n != 0, round_half_up(money("total_amount") / n.cast("decimal(20,0)"), 2))
        .alias("revenue_per_merchant"),
        F.lit(dt).alias("dt"))
    return out.select(*names(AREA_BUSINESS))


def recommendation_input(match: DataFrame, dt: str) -> DataFrame:
    """Match rows with match_score = 0.3 price + 0.3 scene + 0.2 interactions + 0.2 orders.

    The weighted sum is formed in integer tenths, so the score is exact; it is NULL
    when either flag is NULL.
    """
    a, b, c, d = rules.MATCH_SCORE_TENTHS
    tenths = (F.col("price_match") * a + F.col("scene_match") * b
              + F.col("interaction_count") * c + F.col("total_orders") * d)
    score = round_half_up(tenths.cast("decimal(38,0)") / F.lit(10).cast("decimal(2,0)"), 2)
    out = match.select("*", score.alias("match_score")).withColumn("dt", F.lit(dt))
    return out.select(*names(RECOMMENDATION_INPUT))


def business_overview(user_stats: DataFrame, merchant_stats: DataFrame, dt: str,
                      compat: bool = False) -> DataFrame:
    """One row of business totals and ratios.

    Both sides are aggregated on their own and combined through a union, so no
    join is needed.  With ``compat=True`` the totals are those of summing over
    every (user row, merchant row) pair: orders and amount multiplied by the
    number of user rows, and everything but the two counts NULL when a side is empty.
    """
    u = user_stats.select(
        F.col("user_id").alias("u_id"), F.col("total_orders").alias("u_orders"),
        F.lit(None).cast("string").alias("m_id"), F.lit(None).cast("long").alias("m_orders"),
        F.lit(None).cast("decimal(38,10)").alias("m_amount"),
        F.lit(None).cast("long").alias("m_views"), F.lit(None).cast("decimal(38,10)").alias("m_score"),
        F.lit(1).alias("u_row"), F.lit(0).alias("m_row"))
    m = merchant_stats.select(
        F.lit(None).cast("string").alias("u_id"), F.lit(None).cast("long").alias("u_orders"),
        F.col("merchant_id").alias("m_id"), F.col("total_orders").alias("m_orders"),
        money("total_amount").alias("m_amount"), F.col("total_views").alias("m_views"),
        money("score").alias("m_score"), F.lit(0).alias("u_row"), F.lit(1).alias("m_row"))
    # The summaries hold one row per id, so counting rows counts distinct ids; this
    # avoids the row expansion Spark uses for several distinct aggregates at once.
    agg = u.unionByName(m).agg(
        F.count("u_id").alias("total_users"),
        F.count("m_id").alias("total_merchants"),
        F.count_if(F.col("u_orders") > 0).alias("active"),
        F.count_if(F.col("u_orders") > 1).alias("repeat"),
        F.sum("m_orders").alias("orders"), F.sum("m_amount").alias("amount"),
        F.sum("m_views").alias("views"), F.sum("m_score").alias("score_sum"),
        F.sum("m_row").alias("m_rows"), F.sum("u_row").alias("u_rows"))
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,10)"))
    m_rows = F.coalesce(F.col("m_rows"), F.lit(0))
    avg_amount = F.when(orders != 0, round_half_up(amount / orders.cast("decimal(20,0)"), 2))
    avg_score = F.when(m_rows != 0, round_half_up(F.col("score_sum") / m_rows.cast("decimal(20,0)"), 2))
    ratios = [
        count_ratio(F.col("active"), F.col("total_users"), 4).alias("active_user_ratio"),
        count_ratio(orders, F.col("views"), 4).alias("order_conversion_rate"),
        count_ratio(F.col("repeat"), F.col("active"), 4).alias("repeat_purchase_rate"),
    ]
    if not compat:
        out = agg.select(
            F.col("total_users").cast("long"), F.col("total_merchants").cast("long"),
            orders.alias("total_orders"), round_half_up(amount, 2).alias("total_amount"),
            avg_amount.alias("avg_order_amount"), avg_score.alias("avg_merchant_score"),
            *ratios, F.lit(dt).alias("dt"))
    else:
        u_rows = F.coalesce(F.col("u_rows"), F.lit(0))
        both = (u_rows > 0) & (m_rows > 0)
        out = agg.select(
            F.when(both, F.col("total_users")).otherwise(0).cast("long").alias("total_users"),
            F.when(both, F.col("total_merchants")).otherwise(0).cast("long").alias("total_merchants"),
            F.when(both, orders * u_rows).cast("long").alias("total_orders"),
            F.when(both, round_half_up(amount * u_rows.cast("decimal(20,0)"), 2)).alias("total_amount"),
            F.when(both, avg_amount).alias("avg_order_amount"),
            F.when(both, avg_score).alias("avg_merchant_score"),
            *[F.when(both, r) for r in ratios], F.lit(dt).alias("dt"))
        out = out.toDF(*names(BUSINESS_OVERVIEW))
    return out.select(*names(BUSINESS_OVERVIEW))
