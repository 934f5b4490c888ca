"""Detail layer: cleaned dimensions, the validated behaviour fact and the wide behaviour table.

Rows are filtered, never merged: repeated ids stay, and the wide table fans out
on them like the inner joins it is defined by.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions.labels import band_below, lookup
from dinelake.schemas import BEHAVIOR_WIDE, FACT_BEHAVIOR, names


def merchant_checks() -> dict[str, Column]:
    """What each column of a raw merchant has to fulfil."""
    return {"merchant_id": F.col("merchant_id").isNotNull(), "merchant_name": F.col("merchant_name").isNotNull(),
            "avg_price": F.col("avg_price") > 0, "score": F.col("score").between(*rules.SCORE_RANGE)}


def user_checks() -> dict[str, Column]:
    """What each column of a raw user has to fulfil."""
    return {"user_id": F.col("user_id").isNotNull(), "age": F.col("age").between(*rules.AGE_RANGE),
            "gender": F.col("gender").isNotNull()}


def event_checks() -> dict[str, Column]:
    """What each column of a raw event has to fulfil; amount and rating may be missing."""
    amount, rating = F.col("amount"), F.col("rating")
    needed = ("behavior_id", "user_id", "merchant_id", "behavior_type", "behavior_time")
    return {c: F.col(c).isNotNull() for c in needed} | {
        "amount": amount.isNull() | ((amount > 0) & (amount < rules.AMOUNT_LIMIT)),
        "rating": rating.isNull() | rating.between(*rules.RATING_RANGE)}


def passing(raw: DataFrame, checks: dict[str, Column]) -> DataFrame:
    return raw.where(reduce(and_, checks.values()))


def rejected(raw: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """The rows that ``passing`` drops, with ``reasons``: the columns that fail, in the order of the checks."""
    reasons = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(c)) for c, ok in checks.items()]))
    return raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def dim_merchant(raw: DataFrame) -> DataFrame:
    """Merchants with an id, a name (empty allowed), a positive price and a score in [1, 5]."""
    kept = passing(raw, merchant_checks())
    return kept.select(
        *[F.col(c) for c in ("merchant_id", "merchant_name", "area", "avg_price", "score",
                             "main_scene", "business_hours", "dish_feature")],
        band_below(F.col("avg_price"), rules.PRICE_LEVELS, rules.PRICE_LEVEL_ELSE).alias("price_level"),
        band_below(F.col("score"), rules.SCORE_LEVELS, rules.SCORE_LEVEL_ELSE).alias("score_level"))


def dim_user(raw: DataFrame) -> DataFrame:
    """Users with an id, a gender (empty allowed) and an age in [18, 80]."""
    kept = passing(raw, user_checks())
    return kept.select(
        *[F.col(c) for c in ("user_id", "age", "gender", "location", "occupation",
                             "preference_cuisine", "preference_price_range",
                             "preference_scene", "registration_date")],
        band_below(F.col("age"), rules.AGE_GROUPS, rules.AGE_GROUP_ELSE).alias("age_group"),
        lookup(F.col("occupation"), rules.USER_LEVELS, rules.USER_LEVEL_ELSE).alias("user_level"))


def fact_behavior(raw: DataFrame) -> DataFrame:
    """Valid events with event date (``dt``), hour and paid / rated flags.

    An event needs its three ids, a type and a time; an amount, when present, in
    (0, 10000); a rating, when present, in [1, 5].  Date and hour are cut from the
    time text as it is, so a malformed time keeps its own date text.
    """
    kept = passing(raw, event_checks())
    day = F.substring("behavior_time", 1, 10)
    out = kept.select(
        "behavior_id", "user_id", "merchant_id", "behavior_type", "behavior_time",
        day.alias("behavior_date"),
        F.substring("behavior_time", 12, 2).try_cast("int").alias("behavior_hour"),
        "amount", "rating", "review_content",
        F.when(F.col("behavior_type") == rules.ORDER, 1).otherwise(0).alias("is_paid"),
        F.when(F.col("behavior_type") == rules.REVIEW, 1).otherwise(0).alias("is_rated"),
        day.alias("dt"))
    return out.select(*names(FACT_BEHAVIOR))


def price_matches(preference, price_level):
    cond = None
    for pref, level in rules.PRICE_MATCH:
        c = (preference == pref) & (price_level == level)
        cond = c if cond is None else (cond | c)
    return F.when(cond, 1).otherwise(0)


def behavior_wide(fact: DataFrame, users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Events joined to both dimensions, with price and scene preference match flags."""
    u = users.select(
        "user_id", F.col("age").alias("user_age"), F.col("gender").alias("user_gender"),
        F.col("location").alias("user_location"), F.col("occupation").alias("user_occupation"),
        F.col("preference_cuisine").alias("user_preference_cuisine"),
        F.col("preference_price_range").alias("user_preference_price_range"),
        F.col("preference_scene").alias("user_preference_scene"),
        F.col("age_group").alias("user_age_group"), "user_level")
    m = merchants.select(
        "merchant_id", "merchant_name", F.col("area").alias("merchant_area"),
        F.col("avg_price").alias("merchant_avg_price"), F.col("score").alias("merchant_score"),
        F.col("main_scene").alias("merchant_main_scene"),
        F.col("price_level").alias("merchant_price_level"),
        F.col("score_level").alias("merchant_score_level"))
    wide = fact.join(u, "user_id", "inner").join(m, "merchant_id", "inner")
    wide = wide.withColumn(
        "price_match", price_matches(F.col("user_preference_price_range"), F.col("merchant_price_level"))
    ).withColumn(
        "scene_match",
        F.when(F.col("user_preference_scene") == F.col("merchant_main_scene"), 1).otherwise(0))
    return wide.select(*names(BEHAVIOR_WIDE))
