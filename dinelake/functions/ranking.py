"""Ranking helpers: global dense positions without a single-partition window, and per-group top-k.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
``global_row_number`` instead range-partitions the rows by the sort key, fixes
that partitioning with a reliable checkpoint (range bounds are sampled, so a
recomputation could otherwise cut the data differently), numbers the rows inside
each partition and adds the row counts of the partitions before it.  Only one
count per partition reaches a broadcast, which is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelake.session import checkpoint_dir

_POSITION_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole frame.

    ``order`` must be a total order (end it with a unique key) for the result to be
    repeatable.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS))
                    .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
                  .drop("_rid", "_part", "_pos", "_offset"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` with a 1-based ``rank_name``.

    Spark plans the ``rank <= k`` filter as a per-partition group limit before the
    shuffle's final window, so each group never holds more than ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))


def attach_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row.

    The row is read once as a scalar subquery and handed to every task as a value,
    so no join (and no pairing of rows) takes place.
    """
    packed = scalar.select(F.struct(*scalar.columns).alias("_s")).scalar()
    return df.withColumn("_s", packed).select(*df.columns, *[F.col("_s")[c].alias(c) for c in scalar.columns])


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group, in ``order``.

    Unlike a window partitioned by the keys, a group larger than a task is never
    gathered in one task: the rows are range-sorted by (keys, order) and fixed by a
    checkpoint, so a large group spans several partitions; each partition numbers its
    rows, and a group's offset in a partition is the count of its rows in earlier
    partitions (a window over at most one row per partition of that group).
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(k) for k in keys], *order).checkpoint(eager=True)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS))
                    .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    pieces = tagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*keys, "_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(pieces, [*keys, "_part"])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
                  .drop("_rid", "_part", "_pos", "_first", "_offset"))
