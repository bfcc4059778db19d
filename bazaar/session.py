"""Spark session settings and shared storage locations.

Every job runs on a plain SparkSession. The settings below matter at any scale:
UTC session time (all event times in the shop data are instants), ANSI SQL,
adaptive execution with skew-join splitting (one flash-sale goods id carries a
large share of events), and Arrow for the few pandas UDFs.

Jobs that write side tables or need to cut lineage use the shared folder named
by ``spark.checkpoint.dir``. On a cluster that folder must already be set; a
fresh temporary folder is only chosen when the session is local and has none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = (SparkSession.builder.master(master).appName("bazaar")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value into Python tasks.

    Used by the few modules whose code runs inside tasks (HTML parsing, paged
    report fetches), so executors need not have this package installed.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only when unset locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="bazaar-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job's side tables, under the shared checkpoint root.

    Spark's checkpoint folder is made of per-application sub-folders, so the run
    folder sits next to them and is unique per call.
    """
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/bazaar-out/{job}/{uuid.uuid4().hex}"
    if ":" not in path.split("/")[0]:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise to the shared folder and drop the plan history."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
