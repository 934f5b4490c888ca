"""Publish the run date's marts to serving tables keyed by grain plus date.

Rows are labelled first (exported, NULL key, duplicate key, key already published)
and the labels are stored, then only the exported rows are appended.  A rerun or a
restart finds its keys already published and appends nothing twice.  The serving
tables are Parquet in the warehouse by default; with ``jdbc_url`` they are tables of
that database (see ``sources.files.export_mart``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.plans import warehouse as P
from dinelake.sources import files
from dinelake.sources.warehouse import Warehouse

PUBLISHED = "published"

# A pair has a row for each combination of these labels; any of them may be missing.
LABELS = ("user_age_group", "user_level", "merchant_price_level", "merchant_score_level")

# Serving keys of the marts: grain plus run date.
MART_KEYS = {
    "merchant_ranking": ["merchant_id", "dt"],
    "user_value": ["user_id", "dt"],
    "area_business": ["area", "dt"],
    "recommendation_input": ["user_id", "merchant_id", *LABELS, "dt"],
    "business_overview": ["dt"],
}


def publish_marts(spark: SparkSession, source_dir: str, dt: str = P.RUN_DATE,
                  warehouse: str | None = None) -> DataFrame:
    """Append the ``dt`` marts to their serving tables; return per-mart counts of each export status."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    reports = []
    for name, key in MART_KEYS.items():
        mart = P.stored_mart(spark, source_dir, name, dt, warehouse)
        existing = wh.read(PUBLISHED, name, mart.schema) if wh.exists(PUBLISHED, name) else None
        labelled = spark.read.parquet(wh.write_table(files.label_for_export(mart, key, existing, LABELS), PUBLISHED, f"{name}_labelled"))
        out = labelled.where(F.col("export_status") == files.EXPORTED).drop("export_status")
        wh.append(out, PUBLISHED, name)
        reports.append(labelled.groupBy(F.lit(name).alias("mart"), "export_status")
                       .agg(F.count(F.lit(1)).cast("long").alias("rows")))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
