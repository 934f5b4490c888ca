"""Physical plans: JVM-only expressions, no unbounded pair joins, pushdown into the Parquet scan."""

import pytest

from dinelake.operators import detail as D
from dinelake.operators import recommend as R
from dinelake.operators import summary as W
from dinelake.plans import warehouse as P
from dinelake.sources.warehouse import read_source

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.01"


def test_fact_filters_reach_the_scan(spark, src):
    text = plan(D.fact_behavior(read_source(spark, src, "behavior_raw")))
    assert "PushedFilters: [IsNotNull(behavior_id), IsNotNull(user_id), IsNotNull(merchant_id)" in text


def test_summary_reads_only_needed_columns(spark, src):
    fact = D.fact_behavior(read_source(spark, src, "behavior_raw"))
    text = plan(W.event_totals(fact, "merchant_id"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "review_content" not in scan and "merchant_scene" not in scan


def test_top_k_limits_groups_before_the_shuffle(spark, src):
    merchants = R.merchant_table(P.summary_from_source(spark, src).merchant_stats)
    text = plan(R.recommend_by_tags(read_source(spark, src, "rec_requests"), merchants))
    assert "WindowGroupLimit" in text


def test_business_overview_has_no_row_expansion(spark, src):
    from dinelake.operators import marts as A
    s = P.summary_from_source(spark, src)
    assert "Expand" not in plan(A.business_overview(s.user_stats, s.merchant_stats, "2026-04-01"))
