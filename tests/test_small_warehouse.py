"""Warehouse jobs on small tables with results worked out by hand."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from dinelake.operators import marts, reports
from dinelake.plans import publish, streams
from dinelake.plans import warehouse as wh
from dinelake.sources.warehouse import Warehouse
from tests import small_tables

EXPECTED = {  # job: columns, rows
    "merchant_stats": ("merchant_id price_level score_level total_orders total_amount avg_order_amount total_views total_collections total_reviews avg_rating", [
        ("m1", "中价", "高分", 2, 30.5, 15.25, 1, 0, 1, 4.0), ("m2", "高价", "低分", 1, 300.0, 300.0, 0, 1, 0, 0.0), ("m3", "高价", "中分", 0, 0.0, 0.0, 0, 0, 0, 0.0)]),
    "user_stats": ("user_id age_group user_level total_orders total_amount total_views total_collections total_reviews", [
        ("u1", "青年", "学生用户", 2, 30.5, 0, 0, 1), ("u2", "老年", "专业用户", 1, 300.0, 1, 1, 0), ("u3", "中年", "专业用户", 0, 0.0, 0, 0, 0)]),
    "area_stats": ("area total_merchants avg_merchant_score avg_price total_orders avg_order_amount popular_scene", [
        ("北城", 2, 3.85, 90.0, 3, 110.17, "早餐"), ("南湾", 1, 4.0, 60.0, 0, 0.0, "聚餐")]),
    "user_merchant_match": ("user_id merchant_id price_match scene_match total_orders total_amount interaction_count", [
        ("u1", "m1", 0, 1, 2, 30.5, 3), ("u2", "m1", 0, 0, 0, 0.0, 1), ("u2", "m2", 1, 1, 1, 300.0, 2), ("u9", "m9", None, None, 0, 0.0, 1)]),
    "merchant_ranking": ("merchant_id order_ranking score_ranking composite_ranking", [("m1", 1, 1, 1), ("m2", 2, 3, 3), ("m3", 3, 2, 2)]),
    "user_value": ("user_id total_merchants activity_level value_level", [("u1", 1, "低活跃", "低价值"), ("u2", 2, "低活跃", "低价值"), ("u3", 0, "低活跃", "低价值")]),
    "area_business": ("area order_density revenue_per_merchant", [("北城", 1.5, 165.25), ("南湾", 0.0, 0.0)]),
    "recommendation_input": ("user_id merchant_id match_score", [("u1", "m1", 1.3), ("u2", "m1", 0.2), ("u2", "m2", 1.2), ("u9", "m9", None)]),
    "business_overview": ("total_users total_merchants total_orders total_amount avg_merchant_score active_user_ratio order_conversion_rate repeat_purchase_rate", [
        (3, 3, 3, 330.5, 3.9, 0.6667, 3.0, 0.5)]),
    "area_report": ("area total_orders area_count", [("北城", 3, 2), ("南湾", 0, 2)]),
    "behavior_wide": ("behavior_id user_id merchant_name price_match scene_match dt", [
        ("b1", "u1", "河边小馆", 0, 1, "2026-02-01"), ("b2", "u1", "河边小馆", 0, 1, "2026-02-02"), ("b3", "u1", "河边小馆", 0, 1, "2026-02-02"),
        ("b4", "u2", "河边小馆", 0, 0, "2026/02/02"), ("b5", "u2", "山顶烤肉", 1, 1, "2026-02-03"), ("b6", "u2", "山顶烤肉", 1, 1, "")]),
    "dim_merchant": ("merchant_id area price_level score_level", [("m1", "北城", "中价", "高分"), ("m2", "北城", "高价", "低分"), ("m3", "南湾", "高价", "中分")]),
    "dim_user": ("user_id age_group user_level", [("u1", "青年", "学生用户"), ("u2", "老年", "专业用户"), ("u3", "中年", "专业用户")]),
    "fact_behavior": ("behavior_id behavior_hour is_paid is_rated dt", [
        ("b1", 8, 1, 0, "2026-02-01"), ("b2", 8, 1, 0, "2026-02-02"), ("b3", 9, 0, 1, "2026-02-02"), ("b4", 10, 0, 0, "2026/02/02"),
        ("b5", 19, 1, 0, "2026-02-03"), ("b6", None, 0, 0, ""), ("b7", 20, 0, 0, "2026-02-03")]),
    "overwrite_fact_partitions": ("behavior_id dt", [
        ("b1", "2026-02-01"), ("b2", "2026-02-02"), ("b3", "2026-02-02"), ("b4", "2026/02/02"), ("b5", "2026-02-03"), ("b6", ""), ("b7", "2026-02-03")]),
    "hourly_order_profile": ("behavior_hour orders order_amount order_share", [(8, 2, 30.5, 0.6667), (19, 1, 300.0, 0.3333)]),
    "business_overview_compat": ("total_users total_orders total_amount", [(3, 9, 991.5)]),
    "overview_report": ("total_users total_merchants total_orders total_amount", [(3, 3, 3, 330.5)]),
    "top_merchants": ("rank merchant_id score total_orders", [(1, "m1", 4.6, 2), (2, "m3", 4.0, 0), (3, "m2", 3.1, 1)]),
    "daily_business_trend": ("dt events orders active_users buyers", [("", 1, 0, 1, 0), ("2026-02-01", 1, 1, 1, 1), ("2026-02-02", 3, 1, 2, 1), ("2026-02-03", 2, 1, 2, 1)]),
}


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=str)


@pytest.mark.parametrize("job", EXPECTED)
def test_results(spark, tmp_path, job):
    columns, want = EXPECTED[job]
    source = small_tables.write(spark, tmp_path)
    assert rows(getattr(wh, job)(spark, source), columns) == sorted(want, key=str)


def test_jobs_that_run_together_leave_whole_tables(spark, tmp_path):
    source, root = small_tables.write(spark, tmp_path), str(tmp_path / "wh")
    jobs = [wh.build_detail_layer, wh.build_summary_layer, wh.build_mart_layer, publish.publish_marts, wh.warehouse_refresh]
    with ThreadPoolExecutor(len(jobs)) as pool:
        results = [f.result() for f in [pool.submit(job, spark, source, warehouse=root) for job in jobs]]
    assert [df.count() for df in results[:3]] == [6, 3, 1] and results[4].count() == 3
    stored = Warehouse(spark, root)
    for name, layer in wh.SNAPSHOT_LAYER.items():
        columns, want = EXPECTED[name]
        assert rows(stored.read_snapshot(layer, name, wh.SNAPSHOT_SCHEMAS[name], wh.RUN_DATE), columns) == sorted(want, key=str)


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    day = lambda dt, x: spark.createDataFrame([(x, dt)], "x int, dt string")
    store.write_partitions(day("2026-01-01", 1).union(day("", 2)).union(day(None, 3)), "a", "t")
    before = store.read("a", "t", day("", 0).schema)
    broken = day("2026-01-01", 9).withColumn("x", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        store.write_partitions(broken, "a", "t")
    assert rows(store.read("a", "t", before.schema), "x dt") == [(1, "2026-01-01"), (2, ""), (3, None)]
    store.write_partitions(day("2026-01-01", 4), "a", "t")
    assert rows(store.read("a", "t", before.schema), "x") == [(2,), (3,), (4,)] and rows(before, "x") == [(1,), (2,), (3,)]


def test_refresh_agrees_with_single_jobs_after_the_log_shrinks(spark, tmp_path):
    root = str(tmp_path / "wh")
    wh.warehouse_refresh(spark, small_tables.write(spark, tmp_path), warehouse=root).count()
    source = small_tables.write(spark, tmp_path, small_tables.EVENTS[:1])
    ranking = wh.warehouse_refresh(spark, source, warehouse=root)
    assert rows(ranking, "merchant_id total_orders") == rows(wh.merchant_stats(spark, source, warehouse=root), "merchant_id total_orders") == [("m1", 1), ("m2", 0), ("m3", 0)]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source, root = small_tables.write(spark, tmp_path), str(tmp_path / "wh")
    fact = streams.stream_behavior_ingest(spark, source, warehouse=root)
    assert rows(fact, "behavior_id dt") == rows(wh.fact_behavior(spark, source, warehouse=root), "behavior_id dt") and fact.count() == 7
    assert rows(streams.stream_merchant_counters(spark, source, warehouse=root), "merchant_id total_orders events") == [("m1", 2, 4), ("m2", 1, 2), ("m9", 0, 1)]


def test_a_repeated_dashboard_reads_no_raw_table(spark, tmp_path):
    source = small_tables.write(spark, tmp_path)
    for report in (wh.top_merchants, wh.overview_report, wh.area_report, wh.preference_distribution, wh.merchant_ranking):
        report(spark, source)
        assert not any("_raw.parquet" in file for file in report(spark, source).inputFiles())


def test_new_and_corrected_days_give_the_tables_of_a_full_run(spark, tmp_path):
    events = [*small_tables.EVENTS, ("b2", "u2", "m1", "浏览", "2026-02-03 09:00:00", None, None)]  # an id that recurs on another day
    source = small_tables.write(spark, tmp_path, events)
    merchants, users, log = (spark.read.parquet(f"{source}/{name}.parquet") for name in wh.RAW_TABLES)
    step, whole = Warehouse(spark, f"{tmp_path}/step"), Warehouse(spark, f"{tmp_path}/whole")
    day = F.substring("behavior_time", 1, 10)
    wh.refresh(step, merchants, users, log.where(day < "2026-02-03"), "2026-02-03")
    before = rows(step.read_snapshot(wh.SUMMARY, "merchant_stats", wh.SNAPSHOT_SCHEMAS["merchant_stats"], "2026-02-03"), "merchant_id total_orders")
    batch = log.where(day >= "2026-02-03")  # and nothing is left of the first day
    wh.refresh(whole, merchants, users, log.where(day != "2026-02-01"), "2026-02-04")
    for _ in range(2):
        wh.advance(step, (merchants, users), batch, ["2026-02-01"], "2026-02-04")
        for name, layer in wh.SNAPSHOT_LAYER.items():
            stored = [store.read_snapshot(layer, name, wh.SNAPSHOT_SCHEMAS[name], "2026-02-04") for store in (step, whole)]
            assert rows(stored[0], "*") == rows(stored[1], "*") != []
        assert rows(step.read(wh.DETAIL, "fact_behavior", wh.FACT_BEHAVIOR), "behavior_id dt") == rows(whole.read(wh.DETAIL, "fact_behavior", wh.FACT_BEHAVIOR), "behavior_id dt")
    assert rows(step.read_snapshot(wh.SUMMARY, "merchant_stats", wh.SNAPSHOT_SCHEMAS["merchant_stats"], "2026-02-03"), "merchant_id total_orders") == before


def test_text_files_keep_their_line_numbers(spark, tmp_path):
    from dinelake.plans import landing

    texts = {"merchant/0.txt": "m1,店,北城,30,4.5\n\nm2\r\n坏行\rlast", "merchant/1.txt": "", "users/a.txt": "u1,22\n", "behavior/0.txt": "".join(f"b{i},u1,m1\n" for i in range(5000))}
    for name, text in texts.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    want = [(name.split("/")[0], name, i, line) for name, text in texts.items() for i, line in enumerate(text.splitlines(), 1)]
    store, before = Warehouse(spark, str(tmp_path / "wh")), spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (before, "10000"):  # also with large files cut among tasks
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        found = sorted(map(tuple, landing.land_text_files(store, str(tmp_path / "in")).collect()))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert found == sorted(want)
    landed = store.read("raw", "merchant_raw_landed", spark.createDataFrame([], "file string, line_no bigint, merchant_id string, score double").schema)
    assert rows(landed, "line_no merchant_id score") == [(1, "m1", 4.5), (2, "", None), (3, "m2", None), (4, "坏行", None), (5, "last", None)]


def test_latency_percentiles_from_sketches_of_several_runs(spark):
    from dinelake.operators import evaluation

    runs = [spark.range(n).select(F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("category"), (F.col("id") * 7919 % n).cast("double").alias("latency_ms")) for n in (20_000, 5000)]
    sketches = evaluation.latency_sketches(runs[0]).union(evaluation.latency_sketches(runs[1]))
    found = {r["category"]: tuple(r)[1:] for r in evaluation.latency_percentiles(sketches).collect()}
    every = runs[0].union(runs[1]).toPandas()
    for name, (results, *values) in found.items():
        own = every if name is None else every[every.category == name]
        assert results == len(own)
        for share, value in zip((0.5, 0.95), values):
            assert (own.latency_ms == value).any() and abs((own.latency_ms <= value).mean() - share) < 0.01
    assert len(found) == 3
    assert [tuple(r) for r in evaluation.latency_percentiles(sketches.limit(0)).collect()] == [(None, 0, None, None)]


def test_funnel_counts_steps_in_their_order(spark):
    events = [  # user, merchant, kind, time
        ("u1", "m1", "浏览", "2026/02/01 10:00"), ("u1", "m1", "下单", "2026-02-01 10:00:00"), ("u1", "m1", "评价", "2026-02-01 09:00:00"),
        ("u2", "m1", "下单", "2026-02-01 08:00:00"), ("u2", "m1", "浏览", "2026-02-01 09:00:00"), ("u2", "m1", "浏览", "2026-02-01 09:00:00"),
        ("u3", "m1", "浏览", "2026-02-01 09:00:00"), ("u3", "m1", "下单", "2026-02-03 09:00:00"), ("u3", "m1", "评价", "2026-02-04 09:00:00"),
        ("u3", "m2", "浏览", "2026-02-01 09:00:00"), ("u3", "m9", "浏览", "2026-02-01 09:00:00"), ("u4", "m1", "浏览", "2026-02-30 09:00:00"), ("u4", "m3", "下单", "2026-02-01 09:00:00"),
    ]
    fact = spark.createDataFrame(events, "user_id string, merchant_id string, behavior_type string, behavior_time string")
    merchants = spark.createDataFrame([("m1", "北城"), ("m2", None), ("m3", "南湾")], "merchant_id string, area string")
    assert rows(reports.conversion_funnel(fact, merchants), "*") == [("北城", 3, 2, 1, 0.6667, 0.5), (None, 2, 0, 0, 0.0, None)]


def test_layers_are_compared_with_the_fact(spark, tmp_path):
    found = rows(wh.reconcile_layers(spark, small_tables.write(spark, tmp_path)), "layer orders amount extra_orders")
    assert found == sorted([("behavior_raw", 5, 20335.5, 2)] + [(name, 3, 330.5, 0) for name in (
        "fact_behavior", "behavior_wide", "merchant_stats", "user_stats", "area_stats", "user_merchant_match", "business_overview")])


def test_past_rankings_equal_single_runs(spark, tmp_path):
    source, store = small_tables.write(spark, tmp_path), Warehouse(spark, f"{tmp_path}/wh")
    for _ in range(2):
        found = wh.backfill_rankings(spark, source, "2026-01-27", 2, store.root)
    assert rows(found, "dt merchant_id total_orders order_ranking places_gained") == [
        ("2026-01-27", "m1", 0, 1, None), ("2026-01-27", "m2", 0, 2, None), ("2026-01-27", "m3", 0, 3, None),
        ("2026-02-03", "m1", 2, 1, 0), ("2026-02-03", "m2", 0, 2, 0), ("2026-02-03", "m3", 0, 3, 0)]
    single = wh.summary_from_source(spark, source, "2026-02-03", wh.events_before(spark, source, "2026-02-03")).merchant_stats
    snapshot = store.read_snapshot(wh.MARTS, "merchant_ranking", wh.MERCHANT_RANKING, "2026-02-03")
    assert rows(snapshot, "*") == rows(marts.merchant_ranking(single, "2026-02-03"), "*")
