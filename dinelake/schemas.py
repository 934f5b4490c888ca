"""Declared schemas of the raw tables and of tables read back from the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_MERCHANT = struct(
    ("merchant_id", S), ("merchant_name", S), ("area", S), ("avg_price", D), ("score", D),
    ("main_scene", S), ("business_hours", S), ("dish_feature", S))

RAW_USER = struct(
    ("user_id", S), ("age", I), ("gender", S), ("location", S), ("occupation", S),
    ("preference_cuisine", S), ("preference_price_range", S), ("preference_scene", S),
    ("registration_date", S))

RAW_BEHAVIOR = struct(
    ("behavior_id", S), ("user_id", S), ("merchant_id", S), ("merchant_area", S),
    ("merchant_avg_price", D), ("merchant_score", D), ("merchant_scene", S),
    ("behavior_type", S), ("behavior_time", S), ("amount", D), ("rating", D),
    ("review_content", S))

RAW_SCHEMAS = {"merchant": RAW_MERCHANT, "users": RAW_USER, "behavior": RAW_BEHAVIOR}

CATALOG = struct(
    ("row_no", L), ("category", S), ("area", S), ("avg_price", I), ("score", D),
    ("main_scene", S), ("business_hours", S), ("dish_feature", S))

DIM_MERCHANT = struct(*[(f.name, f.dataType) for f in RAW_MERCHANT.fields],
                      ("price_level", S), ("score_level", S))

DIM_USER = struct(*[(f.name, f.dataType) for f in RAW_USER.fields],
                  ("age_group", S), ("user_level", S))

FACT_BEHAVIOR = struct(
    ("behavior_id", S), ("user_id", S), ("merchant_id", S), ("behavior_type", S),
    ("behavior_time", S), ("behavior_date", S), ("behavior_hour", I), ("amount", D),
    ("rating", D), ("review_content", S), ("is_paid", I), ("is_rated", I), ("dt", S))

BEHAVIOR_WIDE = struct(
    ("behavior_id", S), ("user_id", S), ("user_age", I), ("user_gender", S),
    ("user_location", S), ("user_occupation", S), ("user_preference_cuisine", S),
    ("user_preference_price_range", S), ("user_preference_scene", S), ("user_age_group", S),
    ("user_level", S), ("merchant_id", S), ("merchant_name", S), ("merchant_area", S),
    ("merchant_avg_price", D), ("merchant_score", D), ("merchant_main_scene", S),
    ("merchant_price_level", S), ("merchant_score_level", S), ("behavior_type", S),
    ("behavior_time", S), ("behavior_date", S), ("behavior_hour", I), ("amount", D),
    ("rating", D), ("review_content", S), ("is_paid", I), ("is_rated", I),
    ("price_match", I), ("scene_match", I), ("dt", S))

MERCHANT_STATS = struct(
    ("merchant_id", S), ("merchant_name", S), ("area", S), ("avg_price", D), ("score", D),
    ("main_scene", S), ("price_level", S), ("score_level", S), ("total_orders", L),
    ("total_amount", D), ("avg_order_amount", D), ("total_views", L),
    ("total_collections", L), ("total_reviews", L), ("avg_rating", D), ("dt", S))

USER_STATS = struct(
    ("user_id", S), ("age", I), ("gender", S), ("location", S), ("occupation", S),
    ("age_group", S), ("user_level", S), ("total_orders", L), ("total_amount", D),
    ("avg_order_amount", D), ("total_views", L), ("total_collections", L),
    ("total_reviews", L), ("preferred_cuisine", S), ("preferred_price_range", S),
    ("preferred_scene", S), ("dt", S))

AREA_STATS = struct(
    ("area", S), ("total_merchants", L), ("avg_merchant_score", D), ("avg_price", D),
    ("total_orders", L), ("total_amount", D), ("avg_order_amount", D),
    ("popular_cuisine", S), ("popular_scene", S), ("dt", S))

USER_MERCHANT_MATCH = struct(
    ("user_id", S), ("merchant_id", S), ("user_age_group", S), ("user_level", S),
    ("merchant_price_level", S), ("merchant_score_level", S), ("price_match", I),
    ("scene_match", I), ("total_orders", L), ("total_amount", D), ("avg_order_amount", D),
    ("interaction_count", L), ("dt", S))

MERCHANT_RANKING = struct(
    ("merchant_id", S), ("merchant_name", S), ("area", S), ("score", D), ("total_orders", L),
    ("total_amount", D), ("total_views", L), ("avg_order_amount", D), ("order_ranking", I),
    ("score_ranking", I), ("composite_ranking", I), ("dt", S))

USER_VALUE = struct(
    ("user_id", S), ("age", I), ("gender", S), ("total_amount", D), ("total_orders", L),
    ("avg_order_amount", D), ("total_merchants", L), ("activity_level", S),
    ("value_level", S), ("preferred_cuisine", S), ("preferred_price_range", S), ("dt", S))

AREA_BUSINESS = struct(
    ("area", S), ("total_merchants", L), ("total_orders", L), ("total_amount", D),
    ("avg_order_amount", D), ("avg_merchant_score", D), ("avg_price", D),
    ("popular_scene", S), ("order_density", D), ("revenue_per_merchant", D), ("dt", S))

RECOMMENDATION_INPUT = struct(
    ("user_id", S), ("merchant_id", S), ("user_age_group", S), ("user_level", S),
    ("merchant_price_level", S), ("merchant_score_level", S), ("price_match", I),
    ("scene_match", I), ("interaction_count", L), ("total_orders", L), ("total_amount", D),
    ("avg_order_amount", D), ("match_score", D), ("dt", S))

BUSINESS_OVERVIEW = struct(
    ("total_users", L), ("total_merchants", L), ("total_orders", L), ("total_amount", D),
    ("avg_order_amount", D), ("avg_merchant_score", D), ("active_user_ratio", D),
    ("order_conversion_rate", D), ("repeat_purchase_rate", D), ("dt", S))

RECOMMENDATION = struct(
    ("user_id", S), ("rank", I), ("merchant_id", S), ("merchant_name", S), ("area", S),
    ("score", D), ("total_orders", L), ("avg_order_amount", D), ("strategy", S))


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
