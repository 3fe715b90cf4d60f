"""Session-level settings the jobs rely on: the shared folder for written
tables and checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shopflow.output.dir"
REMOVE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage, so a missing value is
    an error. Only a local-mode session without one (tests, a laptop) gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="shopflow-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write when no path is given.

    ``spark.shopflow.output.dir`` when set, otherwise a ``shopflow`` folder
    inside the checkpoint folder, which is shared by every executor.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/shopflow"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so a lost executor
    recomputes from the checkpoint rather than from the sources. Spark removes
    the shuffle files that led to it, which nothing reads again."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(REMOVE_SHUFFLES_CONF)
    spark.conf.set(REMOVE_SHUFFLES_CONF, "true")
    try:
        # A plan of its own: that of ``df`` may have shuffles which the caller reads again.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(REMOVE_SHUFFLES_CONF, before)
