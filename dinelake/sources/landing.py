"""Raw landing lines: comma-delimited rows without quoting, ``\\N`` for a missing value.

Spark's CSV reader turns an empty field into NULL; here an empty text field stays
empty, as the raw layer keeps it, so lines are split with ``split(line, ',', -1)``
and typed column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelake.functions.numeric import coerce_to_number, parse_plain_number
from dinelake.schemas import RAW_SCHEMAS
from dinelake.session import checkpoint_dir

MISSING = "\\N"
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"


def fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based); NULL when the line is shorter or the field is ``\\N``."""
    v = F.get(parts, i)
    return F.when(v != MISSING, v)


def typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return parse_plain_number(value)
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INTEGER_TEXT), F.regexp_extract(value, INTEGER_TEXT, 1).try_cast("int"))
    return value


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``source``, ``file``, ``line_no`` and ``line`` of every line of the text files ``<folder>/<source>/<name>``.

    A line feed, a carriage return or both end a line.  Large files are read by several tasks: each
    numbers the lines of its part, and the lines of the parts before are added.
    """
    path = F.col("_metadata.file_path")
    read = spark.read.text(f"{folder}/*/*").select(
        F.regexp_extract(path, "([^/]+/[^/]+)$", 1).alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    checkpoint_dir(spark)
    lines = read.checkpoint()
    parts = lines.groupBy("file", "part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file", "part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return lines.join(parts, ["file", "part"]).select(
        F.substring_index("file", "/", 1).alias("source"), "file", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def parse_lines(lines: DataFrame, source: str, keys: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Lines of one source typed into its raw schema, with the columns in ``keys``."""
    schema = RAW_SCHEMAS[source]
    parts = fields(F.col("line"))
    rows = lines.where(F.col("source") == source).select(*keys, parts.alias("_f"))
    return rows.select(*keys, *[typed(field(F.col("_f"), i), f.dataType).alias(f.name)
                                    for i, f in enumerate(schema.fields)])


def line_report(lines: DataFrame) -> DataFrame:
    """Per source: lines, short lines, long lines and lines with an unreadable number."""
    reports = []
    for source, schema in RAW_SCHEMAS.items():
        parts = fields(F.col("line"))
        numeric = [(i, f) for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)]
        bad = [F.get(F.col("_f"), i).isNotNull() & (F.get(F.col("_f"), i) != MISSING)
               & typed(field(F.col("_f"), i), f.dataType).isNull() for i, f in numeric]
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        n = len(schema.fields)
        rows = lines.where(F.col("source") == source).select(parts.alias("_f"))
        reports.append(rows.groupBy(F.lit(source).alias("source")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.size("_f") < n).alias("short_lines"),
            F.count_if(F.size("_f") > n).alias("long_lines"), F.count_if(any_bad).alias("null_numbers")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("source", *[F.col(c).cast("long") for c in ("lines", "short_lines", "long_lines",
                                                                    "null_numbers")])


def coerce_numeric(lines: DataFrame, columns: dict[str, int] | None = None, source: str = "merchant") -> DataFrame:
    """Numbers from fields of one source's lines, where anything missing or invalid becomes 0.

    ``columns`` maps output names to 1-based field positions (default: merchant
    price and score, fields 4 and 5).
    """
    columns = columns or {"avg_price": 4, "score": 5}
    parts = fields(F.col("line"))
    rows = lines.where(F.col("source") == source).select("line_no", parts.alias("_f"))
    return rows.select("line_no", *[coerce_to_number(F.get(F.col("_f"), pos - 1)).alias(name)
                                    for name, pos in columns.items()])
