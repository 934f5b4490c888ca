"""Rejected rows, weekly cohorts, router counts and new merchant ids on a few rows."""

import datetime as dt

from dinelake.operators import detail, evaluation, reports
from dinelake.schemas import RAW_MERCHANT


def test_rejected_rows_name_every_failing_column(spark):
    raw = spark.createDataFrame([("m1", "", None, 1.0, 5.0, None, None, None), (None, None, None, None, 6.0, None, None, None),
                                 ("m2", "x", None, 0.0, 3.0, None, None, None)], RAW_MERCHANT)
    rows = {r.merchant_id: r.reasons for r in detail.rejected(raw, detail.merchant_checks()).collect()}
    assert rows == {None: ["merchant_id", "merchant_name", "avg_price", "score"], "m2": ["avg_price"]}
    assert [r.merchant_id for r in detail.dim_merchant(raw).collect()] == ["m1"]


def test_cohorts_by_week_of_first_order(spark):
    fact = spark.createDataFrame([
        ("u1", "下单", "2026-01-05"), ("u1", "下单", "2026-01-05"), ("u1", "下单", "2026/01/19"), ("u2", "下单", "2026-01-11"),
        ("u3", "下单", "2026-01-12"), ("u3", "浏览", "2026-01-01"), ("u4", "下单", "2026-02-30"), ("u5", "下单", "")],
        "user_id string, behavior_type string, behavior_date string")
    rows = sorted(tuple(r) for r in reports.retention_cohorts(fact).collect())
    assert rows == [(dt.date(2026, 1, 5), 0, 2, 2, 1.0), (dt.date(2026, 1, 5), 2, 2, 1, 0.5), (dt.date(2026, 1, 12), 0, 1, 1, 1.0)]


def test_router_counts(spark):
    # The inputs are made up for the test.
    cases = spark.createDataFrame([("chat", "..."), ("analysis", "..."), ("", "..."), ("chat", "...")], "expected_intent string, input string")
    rows = {r.expected_intent: tuple(r)[1:] for r in evaluation.router_confusion(cases).collect()}
    assert rows == {"chat": ("chat", 2, 1.0, True), "analysis": ("chat", 1, 1.0, False), "": ("chat", 1, 1.0, True)}
