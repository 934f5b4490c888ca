"""Landing jobs: parse raw comma-delimited lines into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinelake.sources import landing as L
from dinelake.sources.warehouse import Warehouse, read_source

RAW = "raw"
RAW_TABLES = {"merchant": "merchant_raw", "users": "user_raw", "behavior": "behavior_raw"}


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landing_lines")


def parse_merchant_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_lines(_lines(spark, source_dir), "merchant")


def parse_user_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_lines(_lines(spark, source_dir), "users")


def parse_behavior_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_lines(_lines(spark, source_dir), "behavior")


def land_raw_files(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Parse every landing line into its raw table (no line dropped), write the tables, report per source."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    lines = _lines(spark, source_dir)
    for source, table in RAW_TABLES.items():
        wh.write_table(L.parse_lines(lines, source).drop("line_no"), RAW, table)
    return L.line_report(lines).join(lines.select("source").distinct(), "source", "left_semi")


def land_text_files(wh: Warehouse, folder: str) -> DataFrame:
    """Read folders of raw text files into the raw tables, with file and line number; return the lines.

    ``folder`` has a subfolder for each source.  No line is dropped, and a rerun replaces the tables.
    """
    lines = L.read_text_files(wh.spark, folder)
    stored = wh.read_version(wh.write_table(lines, RAW, "landed_lines"), lines.schema)
    for source, table in RAW_TABLES.items():
        wh.write_table(L.parse_lines(stored, source, ("file", "line_no")), RAW, f"{table}_landed")
    return stored
