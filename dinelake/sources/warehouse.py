"""The layered Parquet warehouse: detail tables, facts by event date and run-date snapshots.

Every write goes to a folder of its own, ``<root>/<layer>/<table>/version=<id>``, which is
never changed afterwards.  An empty file in ``<table>/commits`` then makes it current, so
readers see a write whole or not at all, and frames that still read an older version stay
valid while jobs rewrite the table.  A write by date replaces only the dates it holds.  A job
that stops before its commit leaves the table as it was, and a rerun ends as one clean run.
Old versions stay on disk until they are cleared from outside.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelake.session import warehouse_base


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the tables of ``source_dir``.

    Taken from ``spark.dinelake.warehouse.dir`` when set, else from Spark's own
    ``spark.sql.warehouse.dir``; each source folder gets its own namespace (its name
    plus a hash of its full path) so warehouses built from different inputs never mix.
    """
    base = warehouse_base(spark)
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/")) or "source")
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return _join(base, "dinelake", f"{name}-{digest}")


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "Warehouse":
        return cls(spark, root or default_root(spark, source_dir))

    def path(self, layer: str, table: str) -> str:
        return _join(self.root, layer, table)

    def _files(self, path: str):
        """The file system of ``path`` and the path as it knows it."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _names(self, path: str) -> list[str]:
        fs, jpath = self._files(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(jpath)) if fs.exists(jpath) else []

    def _write(self, df: DataFrame, layer: str, table: str, mode: str, days: Sequence[str] = ()) -> str:
        """Write one version and make it current: ``all`` replaces the table, ``dates`` the dates
        it holds and ``days``, ``more`` adds to the table, ``batch=<name>`` adds to it once."""
        version = uuid.uuid4().hex
        path = _join(self.path(layer, table), f"version={version}")
        writer = df.withColumn("day", F.col("dt")).write.partitionBy("day") if mode == "dates" else df.write
        writer.parquet(path)
        for day in days:
            if not re.fullmatch("[0-9-]+", day):
                raise ValueError(f"a date to replace is written yyyy-MM-dd: {day!r}")
            fs, folder = self._files(_join(path, f"day={day}"))
            fs.mkdirs(folder)
        fs, commit = self._files(_join(self.path(layer, table), "commits", f"{time.time_ns():020d}.{mode}.{version}"))
        fs.mkdirs(commit.getParent())
        fs.createNewFile(commit)
        return path

    def write_table(self, df: DataFrame, layer: str, table: str) -> str:
        """Replace a whole table; return the folder of this version."""
        return self._write(df, layer, table, "all")

    def append(self, df: DataFrame, layer: str, table: str) -> str:
        """Add rows to a table; return the folder of the added rows."""
        return self._write(df, layer, table, "more")

    def append_once(self, df: DataFrame, layer: str, table: str, batch: str) -> bool:
        """Add rows under the name of their batch, unless the table has this batch; tell whether they were added.

        The name becomes part of the commit, so rows and name show together or not at all.  If
        two deliveries are written at the same time, readers take the one committed first.
        """
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(f"a batch name has letters, digits, _ and - only: {batch!r}")
        if any(commit.split(".")[1] == f"batch={batch}" for commit in self._names(_join(self.path(layer, table), "commits"))):
            return False
        self._write(df, layer, table, f"batch={batch}")
        return True

    def write_partitions(self, df: DataFrame, layer: str, table: str, rebalance: bool = False, days: Sequence[str] = ()) -> str:
        """Replace only the ``dt`` values present in ``df`` and those in ``days``; return the folder of this version.

        ``rebalance`` spreads many dates over evenly sized tasks (AQE splits large
        dates), so files stay large and few instead of one per date per task.
        """
        return self._write(df.hint("rebalance", "dt") if rebalance else df, layer, table, "dates", days)

    def write_snapshot(self, df: DataFrame, layer: str, table: str) -> str:
        """Write the run-date snapshot held in ``df`` (one ``dt`` value), keeping other dates."""
        return self.write_partitions(df, layer, table)

    def read_marker(self, name: str) -> str | None:
        """Text of a small marker, or None when it was never written."""
        row = self.read("markers", name, T.StructType([T.StructField("text", T.StringType())])).first()
        return row and row["text"]

    def write_marker(self, name: str, text: str) -> None:
        self.write_table(self.spark.createDataFrame([(text,)], "text string").coalesce(1), "markers", name)

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._names(_join(self.path(layer, table), "commits")))

    def _current(self, layer: str, table: str, dt: str | None) -> list[str]:
        """Folders that make up the table now; with ``dt`` those that may hold this date."""
        table_path = self.path(layer, table)
        whole, dates, batches = [], {}, set()
        for commit in self._names(_join(table_path, "commits")):
            _, mode, version = commit.split(".")
            folder = _join(table_path, f"version={version}")
            if mode == "all":
                whole, dates, batches = [], {}, set()
            if mode in batches:
                continue
            batches |= {mode} if mode.startswith("batch=") else set()
            if mode == "dates":
                dates |= {day: _join(folder, day) for day in self._names(folder) if day.startswith("day=")}
            else:
                whole.append(folder)
        return whole + [path for day, path in dates.items() if dt is None or day == f"day={dt}"]

    def read(self, layer: str, table: str, schema: T.StructType, dt: str | None = None) -> DataFrame:
        """The table as it is now; with ``dt`` (a date) only the files of that date."""
        paths = self._current(layer, table, dt)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_version(self, path: str, schema: T.StructType) -> DataFrame:
        """Exactly the rows of one write, whatever other jobs write meanwhile."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def read_snapshot(self, layer: str, table: str, schema: T.StructType, dt: str,
                      columns: list[str] | None = None) -> DataFrame:
        """One run date of a snapshot table; a date never written gives no rows."""
        df = self.read(layer, table, schema, dt).where(F.col("dt") == F.lit(dt))
        return df.select(*columns) if columns else df


def source_fingerprint(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """Size, number of files and last change of each named source table, as one text.

    Equal fingerprints mean that results built from those tables are still current.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(_join(source_dir, f"{name}.parquet"))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{name}:missing")
            continue
        content = fs.getContentSummary(path)
        parts.append(f"{name}:{content.getLength()}:{content.getFileCount()}:{fs.getFileStatus(path).getModificationTime()}")
    return "|".join(parts)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(_join(source_dir, f"{name}.parquet"))
