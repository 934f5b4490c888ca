"""Session settings the jobs are designed for.

The jobs never change settings of a session they are handed, except where a
write needs a per-write option.  ``recommended_conf`` lists what a cluster
deployment should set; ``build_session`` applies it for local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions
    # (one merchant can hold a large share of all events).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Times in the data are local wall-clock text; keep the session zone fixed.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "dinelake", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


WAREHOUSE_CONF = "spark.dinelake.warehouse.dir"


def warehouse_base(spark: SparkSession) -> str:
    """Base folder of the warehouse: ``spark.dinelake.warehouse.dir``, else Spark's warehouse folder."""
    return spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names (``spark.checkpoint.dir``).

    Only when the session has none, a ``_checkpoints`` folder inside the (shared)
    warehouse folder is used.  A cluster has to name one of the two.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        named = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WAREHOUSE_CONF, None)
        if not named and not sc.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir or {WAREHOUSE_CONF} to a folder that all executors share")
        path = spark.conf.get("spark.checkpoint.dir", None) or (
            warehouse_base(spark).rstrip("/") + "/dinelake/_checkpoints")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, kept in the checkpoint folder: plans that read them several times do their work once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
