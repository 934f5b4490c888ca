"""Properties: results do not depend on partitioning; distributed ranks equal a single-partition rank."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dinelake.functions.ranking import global_row_number
from dinelake.plans import warehouse as P
from dinelake.sources.warehouse import read_source


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_summaries_do_not_depend_on_partitioning(spark, data_dir):
    src = f"{data_dir}/odd"
    raw = [read_source(spark, src, t) for t in ("merchant_raw", "user_raw", "behavior_raw")]
    shuffled = [df.repartition(7, F.rand(3)) for df in raw]
    a = P.summary_from_detail(P.detail_from_raw(*raw), "2026-04-01")
    b = P.summary_from_detail(P.detail_from_raw(*shuffled), "2026-04-01")
    for x, y in [(a.merchant_stats, b.merchant_stats), (a.user_stats, b.user_stats),
                 (a.area_stats, b.area_stats), (a.match, b.match)]:
        _same(x, y)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10 ** 6)), min_size=0, max_size=60, unique_by=lambda t: t[1]))
def test_global_row_number_matches_single_partition(spark, rows):
    df = spark.createDataFrame(rows, "k int, id int").repartition(4)
    order = [F.col("k").desc(), F.col("id").asc()]
    mine = global_row_number(df, order, "pos")
    ref = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    _same(mine, ref)


@settings(max_examples=4, deadline=None)
@given(st.integers(200, 2000), st.integers(0, 30))
def test_row_number_within_matches_window_for_a_dominant_group(spark, hot_rows, cold_groups):
    from dinelake.functions.ranking import row_number_within
    rows = [("hot", i * 3) for i in range(hot_rows)] + [(f"g{g}", i) for g in range(cold_groups) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int").repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        hot_parts = (df.orderBy("k", "t").withColumn("_p", F.spark_partition_id())
                       .where("k = 'hot'").select("_p").distinct().count())
        assert hot_parts > 1
        mine = row_number_within(df, ["k"], [F.col("t").asc()], "pos")
        ref = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("t")).cast("long"))
        _same(mine, ref)
    finally:
        spark.conf.set(key, "true")


def test_rolled_up_summaries_equal_direct_ones(spark, data_dir):
    from dinelake.operators import summary as W
    src = f"{data_dir}/odd"
    d = P.detail_from_source(spark, src)
    direct = P.summary_from_detail(d, "2026-04-01")
    rolled = P.summary_from_detail(d, "2026-04-01", W.day_totals(d.fact))
    for x, y in [(direct.merchant_stats, rolled.merchant_stats), (direct.user_stats, rolled.user_stats),
                 (direct.area_stats, rolled.area_stats)]:
        _same(x, y)
