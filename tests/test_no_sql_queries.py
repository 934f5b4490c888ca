"""Queries without reference SQL: round trips, rerun laws, recall against exact results, brute force."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dinelake.operators import recommend as R
from dinelake.plans import publish, recommend


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_publish_twice_adds_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    publish.publish_marts(spark, src).collect()
    second = {(r.mart, r.export_status): r.rows for r in publish.publish_marts(spark, src).collect()}
    assert not any(status == "exported" for _, status in second)
    assert second[("business_overview", "already_present")] == 1


def test_interaction_pivot_matches_brute_force(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out = {r.user_id: r.weights for r in recommend.interaction_pivot(spark, src).collect()}
    i = recommend.inputs(spark, src)
    matrix = {(r.user_id, r.merchant_id): r.weight for r in R.interaction_matrix(i.interactions).collect()}
    top = [r.merchant_id for r in i.merchants.orderBy(F.col("score").desc(), F.col("total_orders").desc(),
                                                       "merchant_id").limit(10).collect()]
    users = {u for u, _ in matrix}
    assert set(out) == users
    for u in users:
        assert out[u] == [matrix.get((u, m), 0.0) for m in top]
