"""Evaluation jobs: score a run's results against its cases and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinelake.operators import evaluation as E
from dinelake.sources.warehouse import Warehouse, read_source


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.score_cases(read_source(spark, source_dir, "eval_cases"),
                         read_source(spark, source_dir, "eval_results"))


def score_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-case checks of the run."""
    return _scored(spark, source_dir)


def eval_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall figures of the run."""
    return E.eval_summary(_scored(spark, source_dir))


def eval_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category figures of the run."""
    return E.eval_by_category(_scored(spark, source_dir))


def latency_percentiles(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store a latency sketch per category and read the percentiles from the stored sketches."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    sketches = E.latency_sketches(_scored(spark, source_dir))
    return E.latency_percentiles(wh.read_version(wh.write_table(sketches, "reports", "latency_sketches"), sketches.schema))


def failed_cases(spark: SparkSession, source_dir: str, category: str | None = "recommendation_cuisine",
                 limit: int | None = 20) -> DataFrame:
    """Failures among the first cases of one category; None stands for all categories or all cases."""
    return E.failed_cases(read_source(spark, source_dir, "eval_cases"),
                          read_source(spark, source_dir, "eval_results"), category, limit)


def failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every failed case of all categories, with what was expected and what came back."""
    return E.failure_report(read_source(spark, source_dir, "eval_cases"), read_source(spark, source_dir, "eval_results"))


def evaluate_router(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which intents the keyword router takes for which, over all cases."""
    return E.router_confusion(read_source(spark, source_dir, "eval_cases"))


def evaluate_run(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Score the run and write a JSON report (summary, categories, results); return the summary row."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    scored = _scored(spark, source_dir)
    root = wh.path("reports", "evaluation")
    scored.write.mode("overwrite").json(root + "/results")
    stored = spark.read.schema(scored.schema).json(root + "/results")
    E.eval_by_category(stored).write.mode("overwrite").json(root + "/categories")
    summary = E.eval_summary(stored)
    summary.write.mode("overwrite").json(root + "/summary")
    return spark.read.schema(summary.schema).json(root + "/summary")
