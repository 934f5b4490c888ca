"""Dashboard reports over the marts: top merchants, preference counts, user lookup, areas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions.numeric import count_ratio, money, round_half_up
from dinelake.functions.ranking import attach_scalar


def popularity_order() -> list[Column]:
    """Score descending, then orders descending, then merchant id ascending."""
    return [F.col("score").desc_nulls_last(), F.col("total_orders").desc_nulls_last(),
            F.col("merchant_id").asc_nulls_last()]


def top_merchants(merchant_stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular merchants with a 1-based rank (a top-n sort, never a full sort)."""
    top = merchant_stats.orderBy(*popularity_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*popularity_order())))
    return ranked.select(F.col("rank").cast("int"), "merchant_id", "merchant_name", "area",
                         "score", "total_orders", "avg_order_amount")


def preference_distribution(user_value: DataFrame) -> DataFrame:
    """User counts per declared cuisine and per declared price range; NULL values dropped."""
    pairs = user_value.select(F.explode(F.array(
        F.struct(F.lit("cuisine").alias("dimension"), F.col("preferred_cuisine").alias("value")),
        F.struct(F.lit("price_range").alias("dimension"),
                 F.col("preferred_price_range").alias("value")))).alias("p")).select("p.*")
    return (pairs.where(F.col("value").isNotNull())
                 .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("user_count")))


def lookup_users(user_ids: DataFrame, user_value: DataFrame) -> DataFrame:
    """For each distinct non-null id: whether it is a known user, and that user's profile."""
    ids = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = user_value.select("user_id", "preferred_cuisine", "preferred_price_range", "age",
                              "gender", F.lit(True).alias("found"))
    out = ids.join(known, "user_id", "left")
    return out.select("user_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                      "preferred_cuisine", "preferred_price_range", "age", "gender")


def area_report(area_business: DataFrame) -> DataFrame:
    """Per-area merchants, orders, amount and mean score, with the number of areas on every row."""
    count = area_business.agg(F.count(F.lit(1)).alias("area_count"))
    rows = area_business.select("area", "total_merchants", "total_orders", "total_amount",
                                "avg_merchant_score")
    return attach_scalar(rows, count)


def daily_business_trend(fact: DataFrame) -> DataFrame:
    """Per event date: events, orders, order amount, active users, buyers and view-to-order conversion.

    Dates written with slashes count for the same day as those with dashes.
    """
    is_order = F.col("behavior_type") == rules.ORDER
    no_money = F.lit(0).cast("decimal(38,10)")
    per_user = fact.groupBy(F.translate("dt", "/", "-").alias("dt"), "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_order).alias("orders"),
        F.sum(F.when(is_order, F.coalesce(money("amount"), no_money))).alias("amount"),
        F.count_if(F.col("behavior_type") == rules.VIEW).alias("views"))
    agg = per_user.groupBy("dt").agg(
        F.sum("events").alias("events"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount"),
        F.sum("views").alias("views"), F.count("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("orders") > 0)).alias("buyers"))
    return agg.select(
        "dt", F.col("events").cast("long"), F.col("orders").cast("long"),
        round_half_up(F.coalesce(F.col("amount"), no_money), 2).alias("order_amount"),
        F.col("active_users").cast("long"), F.col("buyers").cast("long"),
        count_ratio(F.col("orders"), F.col("views"), 4).alias("order_conversion_rate"))


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    """Orders and order amount per hour of day, with each hour's share of all orders."""
    orders = fact.where(F.col("behavior_type") == rules.ORDER)
    per_hour = orders.groupBy("behavior_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(money("amount"), F.lit(0).cast("decimal(38,10)"))).alias("amount"))
    total = orders.agg(F.count(F.lit(1)).alias("_all"))
    return attach_scalar(per_hour, total).select(
        "behavior_hour", F.col("orders").cast("long"), round_half_up(F.col("amount"), 2).alias("order_amount"),
        count_ratio(F.col("orders"), F.col("_all"), 4).alias("order_share"))


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Per week of first order and weeks since: the users who ordered, and their share of the cohort.

    Weeks start on Monday.  Orders without a real date do not count.
    """
    day = F.translate("behavior_date", "/", "-")
    ordered = fact.where((F.col("behavior_type") == rules.ORDER) & day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    weeks = ordered.select("user_id", F.trunc(day.try_cast("date"), "week").alias("week")).where("week is not null")
    users = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
                   .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
                   .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))  # all are active in their first week
    return active.withColumn("cohort_users", size).select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        count_ratio(F.col("active_users"), F.col("cohort_users"), 4).alias("retention"))


def conversion_funnel(fact: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Per area: user and merchant pairs that viewed, then ordered, then reviewed, with the rate of each step.

    A step counts at or after the first event of the step before.  Times may be written with
    slashes or without seconds; events without a real time do not count.  Merchants without
    an area, or missing from ``merchant_stats``, share the row of the null area.
    """
    pair = ["user_id", "merchant_id"]
    text = F.translate("behavior_time", "/", "-")
    at = F.when(F.char_length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(text)
    events = fact.select(*pair, "behavior_type", at.alias("at")).where(
        F.col("at").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        & F.try_to_timestamp("at", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())

    def first(kind: str, since: DataFrame | None = None) -> DataFrame:
        own = events.where(F.col("behavior_type") == kind)
        if since is not None:
            own = own.join(since.select(*pair, F.col("at").alias("since")), pair).where("at >= since")
        return own.groupBy(*pair).agg(F.min("at").alias("at"))

    viewed = first(rules.VIEW)
    ordered = first(rules.ORDER, viewed)
    reviewed = first(rules.REVIEW, ordered)
    steps = None
    for name, pairs in (("viewed", viewed), ("ordered", ordered), ("reviewed", reviewed)):
        counted = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias(name))
        steps = counted if steps is None else steps.join(counted, "merchant_id", "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    areas = steps.join(merchant_stats.select("merchant_id", "area"), "merchant_id", "left").groupBy("area")
    return areas.agg(total("viewed"), total("ordered"), total("reviewed")).select(
        "*", count_ratio(F.col("ordered"), F.col("viewed"), 4).alias("order_rate"),
        count_ratio(F.col("reviewed"), F.col("ordered"), 4).alias("review_rate"))


def reconcile(events: dict[str, DataFrame], totals: dict[str, DataFrame], base: str) -> DataFrame:
    """Orders and amount that each layer reports, and how many more orders than the layer ``base``.

    ``events`` holds tables of single events, ``totals`` tables with total_orders and
    total_amount.  An empty layer reports 0 and 0.
    """
    is_order = F.col("behavior_type") == rules.ORDER
    parts = [df.where(is_order).select(F.lit(1).alias("orders"), "amount") for df in events.values()]
    parts += [df.select(F.col("total_orders").alias("orders"), F.col("total_amount").alias("amount")) for df in totals.values()]
    rows = [df.agg(F.lit(name).alias("layer"), F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
                   F.coalesce(F.sum(money("amount")), F.lit(0)).cast("double").alias("amount"))
            for name, df in zip([*events, *totals], parts)]
    own = F.max(F.when(F.col("layer") == base, F.col("orders"))).over(Window.partitionBy())  # one row per layer
    return reduce(DataFrame.unionByName, rows).withColumn("extra_orders", F.col("orders") - own)
