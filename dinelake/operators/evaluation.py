"""Scoring of evaluation runs: per-case checks, overall figures and per-category status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelake import rules
from dinelake.functions.numeric import count_ratio, round_half_up
from dinelake.functions.ranking import attach_scalar, global_row_number
from dinelake.operators.messages import route_text

SCORED_COLUMNS = ["case_id", "category", "passed", "intent_match", "tool_hit", "keyword_hit", "errored",
                  "latency_ms", "response_preview"]


def checked_results(cases: DataFrame, results: DataFrame) -> DataFrame:
    """One row per case and distinct result, with the columns of both and those of ``score_cases``."""
    joined = cases.join(results.distinct(), "case_id")
    errored = F.col("error").isNotNull()
    intent = (F.col("expected_intent") == "") | F.coalesce(F.col("intent") == F.col("expected_intent"), F.lit(False))
    tools = (F.size("expected_tools_any") == 0) | F.coalesce(
        F.arrays_overlap("tools_used", "expected_tools_any"), F.lit(False))
    keywords = (F.size("expected_keywords_any") == 0) | F.coalesce(
        F.exists("expected_keywords_any", lambda k: F.contains(F.col("response"), k)), F.lit(False))
    return joined.withColumns({
        "passed": ~errored & intent & tools & keywords, "intent_match": ~errored & intent,
        "tool_hit": ~errored & tools, "keyword_hit": ~errored & keywords, "errored": errored,
        "response_preview": F.substring("response", 1, rules.PREVIEW_CHARS)})


def missed_checks() -> Column:
    """The checks that a scored row missed, or only ``error``."""
    return F.when(F.col("errored"), F.array(F.lit("error"))).otherwise(F.array_compact(F.array(
        F.when(~F.col("intent_match"), F.lit("intent")), F.when(~F.col("tool_hit"), F.lit("tool")),
        F.when(~F.col("keyword_hit"), F.lit("keyword")))))


def score_cases(cases: DataFrame, results: DataFrame) -> DataFrame:
    """One row per case and distinct result: intent, any expected tool, any expected keyword.

    An empty expectation is met; an errored result misses every check.
    """
    return checked_results(cases, results).select(*SCORED_COLUMNS)


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def eval_summary(scored: DataFrame) -> DataFrame:
    """Totals, accuracy rates (4 places) and latency mean, median and p95 (1 place).

    The p95 is the value at 1-based position floor(0.95 n) + 1.  Positions come from
    a distributed global sort, so no task holds every latency.
    """
    counts = scored.agg(
        F.count(F.lit(1)).alias("total"), _count(F.col("passed")).alias("passed"),
        _count(F.col("intent_match")).alias("intents"), _count(F.col("tool_hit")).alias("tools"),
        _count(F.col("keyword_hit")).alias("keywords"),
        F.sum(F.col("latency_ms").cast("decimal(38,10)")).alias("latency_sum"))
    positioned = global_row_number(scored.select("latency_ms"), [F.col("latency_ms").asc()], "pos")
    n = scored.agg(F.count(F.lit(1)).alias("n"))
    marks = attach_scalar(positioned, n).select(
        "pos", "latency_ms", "n",
        F.floor((F.col("n") + 1) / 2).alias("lo"), F.floor(F.col("n") / 2 + 1).alias("hi"),
        (F.floor(F.col("n") * 0.95) + 1).alias("p95"))
    picks = marks.agg(
        F.sum(F.when((F.col("pos") == F.col("lo")) | (F.col("pos") == F.col("hi")),
                     F.col("latency_ms").cast("decimal(38,10)"))).alias("mid_sum"),
        F.count_if((F.col("pos") == F.col("lo")) | (F.col("pos") == F.col("hi"))).alias("mid_n"),
        F.max(F.when(F.col("pos") == F.col("p95"), F.col("latency_ms"))).alias("p95_value"))
    out = attach_scalar(counts, picks)
    total = F.col("total")
    has = total > 0
    return out.select(
        total.cast("long").alias("total"),
        F.when(has, F.col("passed")).cast("long").alias("passed"),
        count_ratio(F.col("passed"), total, 4).alias("overall_accuracy"),
        count_ratio(F.col("intents"), total, 4).alias("intent_accuracy"),
        count_ratio(F.col("tools"), total, 4).alias("tool_coverage"),
        count_ratio(F.col("keywords"), total, 4).alias("keyword_coverage"),
        F.when(has, round_half_up(F.col("latency_sum") / total.cast("decimal(20,0)"), 1)).alias("avg_latency_ms"),
        F.when(has, round_half_up(F.col("mid_sum") / F.col("mid_n").cast("decimal(20,0)"), 1)).alias("p50_latency_ms"),
        F.when(has, round_half_up(F.col("p95_value").cast("decimal(38,10)"), 1)).alias("p95_latency_ms"))


def latency_sketches(scored: DataFrame, size: int = 1000) -> DataFrame:
    """Per category the number of results and a sketch of their latencies.

    Sketches of any results combine (``latency_percentiles``) without sorting them again.
    With 1,000 kept values a percentile is off by well under one percent of the places.
    """
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("results"), F.kll_sketch_agg_double("latency_ms", F.lit(size)).alias("latencies"))


def latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Median and 95th percentile latency per category, and of all results in a row without category.

    ``sketches`` may hold several rows for a category, such as those of several runs.
    """
    merged = [F.sum("results").alias("results"), F.kll_merge_agg_double("latencies").alias("latencies")]
    every = sketches.agg(*merged).select(F.lit(None).cast("string").alias("category"), "results", "latencies")
    at = lambda share: F.when(F.col("results") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(share)))
    return sketches.groupBy("category").agg(*merged).unionByName(every).select(
        "category", F.coalesce("results", F.lit(0)).cast("long").alias("results"), at(0.5).alias("p50_latency_ms"), at(0.95).alias("p95_latency_ms"))


def eval_by_category(scored: DataFrame) -> DataFrame:
    """Total, passed, accuracy and PASS / FAIL / PARTIAL per category."""
    agg = scored.groupBy("category").agg(F.count(F.lit(1)).alias("total"),
                                         _count(F.col("passed")).alias("passed"))
    accuracy = count_ratio(F.col("passed"), F.col("total"), 4)
    return agg.select(
        "category", F.col("total").cast("long"), F.col("passed").cast("long"), accuracy.alias("accuracy"),
        F.when(accuracy == 1, "PASS").when(accuracy == 0, "FAIL").otherwise("PARTIAL").alias("status"))


def failed_cases(cases: DataFrame, results: DataFrame, category: str | None = None,
                 limit: int | None = None) -> DataFrame:
    """Failures among the cases of ``category`` (or of all), or among its first ``limit`` by case number."""
    chosen = cases if category is None else cases.where(F.col("category") == category)
    if limit is not None:
        chosen = chosen.orderBy("case_no").limit(limit)
    return checked_results(chosen, results).where(~F.col("passed")).select(
        "case_id", "case_no", missed_checks().alias("missed"), "response_preview")


def failure_report(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Every failed case and result: what was expected, what came back and which checks it missed."""
    return checked_results(cases, results).where(~F.col("passed")).select(
        "case_id", "category", "input", "expected_intent", F.col("intent").alias("actual_intent"), "expected_tools_any",
        F.col("tools_used").alias("actual_tools"), "expected_keywords_any", missed_checks().alias("missed"), "error",
        "response_preview")


def router_confusion(cases: DataFrame) -> DataFrame:
    """How often the keyword router takes each expected intent for which; no expectation is always met."""
    intent, _ = route_text(F.coalesce("input", F.lit("")))
    counts = cases.groupBy("expected_intent", intent.alias("routed_intent")).agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("expected_intent"))
    expected = F.col("expected_intent")
    return counts.select("expected_intent", "routed_intent", "cases", count_ratio(F.col("cases"), total, 4).alias("share"),
                         ((expected == "") | (expected == F.col("routed_intent"))).alias("correct"))
