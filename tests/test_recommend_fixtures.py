"""Recommendation lists on a few merchants, one of which every user visits."""

import pytest
from pyspark.sql import functions as F

from dinelake.operators import recommend as R

MERCHANTS = [  # two share a name, two have equal orders
    ("r1", "川香厨房", "城东", 4.1, 40, 45.0),
    ("r2", "云顶牛排", "城西", 4.5, 90, 260.0),
    ("r3", "老街火锅", "城东", 3.9, 90, 80.0),
    ("r4", "渔家", "城北", 4.4, 10, 95.0),
    ("r5", "渔家", "城南", 4.0, 5, 30.0),
    ("r6", "粥铺", "城南", 3.5, 2, 12.0),
]
MERCHANT_SCHEMA = ("merchant_id string, merchant_name string, area string, score double, "
                   "total_orders bigint, avg_order_amount double")
INTERACTIONS = [  # everybody goes to r3; one pair is repeated
    *((f"v{i}", "r3", 1, 1, 0.5 + i / 20) for i in range(8)),
    ("v1", "r1", 4, 2, 0.9),
    ("v2", "r1", 2, 2, 0.6),
    ("v2", "r1", 4, 1, 1.0),
    ("v3", "r2", 1, 0, 0.7),
    ("w1", "r4", 3, 3, 0.8),
]
INTERACTION_SCHEMA = "user_id string, merchant_id string, interaction_count bigint, total_orders bigint, match_score double"


@pytest.fixture(scope="module")
def merchants(spark):
    return spark.createDataFrame(MERCHANTS, MERCHANT_SCHEMA)


@pytest.fixture(scope="module")
def interactions(spark):
    return spark.createDataFrame(INTERACTIONS, INTERACTION_SCHEMA)


def ids(df, key=None, value=None):
    if key is not None:
        df = df.where(F.col(key) == value)
    return [r.merchant_id for r in df.orderBy("rank").collect()]


def test_popular_order(merchants):
    assert ids(R.recommend_popular(merchants)) == ["r2", "r4", "r1", "r5", "r3"]


def test_popular_empty(spark, merchants):
    assert R.recommend_popular(merchants.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark, interactions):
    matrix = R.interaction_matrix(interactions)
    weights = {}
    for user, merchant, weight in matrix.select("user_id", "merchant_id", matrix.columns[2]).collect():
        weights.setdefault(user, {})[merchant] = weight
    norm = lambda w: sum(x * x for x in w.values()) ** 0.5
    for target in ("v1", "v2", "v5", "w1"):
        own = weights[target]
        scores = {u: sum(own.get(m, 0) * x for m, x in w.items()) / norm(own) / norm(w) for u, w in weights.items() if u != target}
        rows = R.similar_users(matrix, spark.createDataFrame([(target,)], "user_id string")).orderBy("neighbour_rank").collect()
        assert [round(r.similarity, 6) for r in rows] == [round(x, 6) for x in sorted(scores.values(), reverse=True)[:5]]
        assert all(abs(r.similarity - scores[r.neighbour_id]) < 1e-6 for r in rows)


def test_users_without_history_get_popular_merchants(spark, merchants, interactions):
    out = R.recommend_cf(spark.createDataFrame([("nobody",), (None,), ("v5",)], "user_id string"), interactions, merchants)
    assert ids(out, "user_id", "nobody") == ids(R.recommend_popular(merchants))
    assert ids(out, "user_id", "v5") and "r3" not in ids(out, "user_id", "v5")


def test_collaborative_never_offers_seen(spark, merchants, interactions):
    targets = interactions.select("user_id")
    out = R.recommend_cf(targets, interactions, merchants)
    seen = {(r.user_id, r.merchant_id) for r in interactions.collect()}
    assert out.count() > 0
    assert not {(r.user_id, r.merchant_id) for r in out.collect()} & seen


ALL = ["r2", "r4", "r1", "r5", "r3"]


@pytest.mark.parametrize("cuisine,price,expected", [
    ("川菜", None, ["r1"]), ("火锅", None, ["r3"]), (None, "经济型", ["r1", "r5", "r6"]), (None, "中档", ["r4", "r3"]), (None, "高档", ["r2"]),
    ("私房菜", None, ALL), ("私房菜", "高档", ["r2"]), ("", "随便", ALL), ("c++(辣)", None, ALL),
])
def test_tag_lists(spark, merchants, cuisine, price, expected):
    # Requests are made up for the test; request 2 repeats request 1's row.
    reqs = spark.createDataFrame([(1, "u1", cuisine, price), (1, "u1", cuisine, price)],
                                 "request_id bigint, user_id string, cuisine_tag string, price_tag string")
    assert ids(R.recommend_by_tags(reqs, merchants)) == expected


def test_tags_without_merchants(spark, merchants):
    reqs = spark.createDataFrame([(1, "u1", "川菜", "高档")],
                                 "request_id bigint, user_id string, cuisine_tag string, price_tag string")
    assert R.recommend_by_tags(reqs, merchants.limit(0)).count() == 0


def test_merge_keeps_first_per_name(spark):
    cf = spark.createDataFrame(
        [("u1", 1, "m1", "A", 4.0, "collaborative"), ("u1", 2, "m2", "B", 4.5, "collaborative")],
        "user_id string, rank int, merchant_id string, merchant_name string, score double, strategy string")
    tags = spark.createDataFrame(
        [(7, "u1", 1, "m3", "A", 5.0, "tags"), (7, "u1", 2, "m4", None, 3.0, "tags"),
         (8, "u1", 1, "m5", None, 4.5, "tags")],
        "request_id bigint, user_id string, rank int, merchant_id string, merchant_name string, "
        "score double, strategy string")
    rows = R.merge_recommendations(cf, tags).orderBy("merged_rank").collect()
    assert [r.merchant_id for r in rows] == ["m2", "m1", "m4"]
    assert {r.unique_count for r in rows} == {3}


def reads(df):
    """How often the plan reads a range."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Range (")


def test_neighbours_are_searched_once(spark, interactions, merchants):
    near = spark.range(1, 3).selectExpr("concat('v', id) as user_id", "concat('v', id + 1) as neighbour_id")
    found = R.cf_candidates(near, interactions)
    assert reads(found) == 1
    assert sorted(map(tuple, found.collect())) == [("v2", "r2")]
    assert reads(R.lists_from_neighbours(near, interactions, merchants)) == 1


def test_lists_are_made_once_for_display_and_merging(spark, merchants):
    requests = spark.createDataFrame([(7, "v1", "火锅", None)], "request_id bigint, user_id string, cuisine_tag string, price_tag string")
    tags = R.recommend_by_tags(requests, merchants, 2)
    lists = spark.range(1, 4).selectExpr("'v1' as user_id", "cast(id as int) as rank", "concat('r', id) as merchant_id").join(
        merchants, "merchant_id").withColumn("strategy", F.lit(R.COLLABORATIVE))
    merged, shown = R.merge_recommendations(lists, tags), R.explain_recommendations(lists, tags, requests)
    assert reads(merged) == reads(shown) == 1
    assert [(r.merchant_id, r.unique_count) for r in merged.orderBy("merged_rank").collect()] == [("r2", 3), ("r1", 3), ("r3", 3)]
    assert sorted((r.list_key, r.rank, r.total_found) for r in shown.collect()) == [("7", 1, 1), ("v1", 1, 3), ("v1", 2, 3), ("v1", 3, 3)]
