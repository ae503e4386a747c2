"""Session settings and the shared work folder used by the jobs.

Every job writes its tables below one shared folder.  On a cluster that folder
is the one named by ``spark.checkpoint.dir`` (it must be visible to all
executors); when a local session names none, a folder below the SQL warehouse is used
and registered as the checkpoint folder, so lineage cuts land there too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from shopmart.functions.scalars import register_functions

# Settings the jobs rely on for correct results: timestamps are UTC instants.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that keep plans adaptive at scale; applied only where unset.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles start with many small parts, which are joined up to a fitting size: so a task's share
    # stays bounded and is sorted in memory when tables grow.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs need; leave cluster-tuned settings alone.

    Every job starts with this, so the library's SQL functions exist in its session from then on.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in ADAPTIVE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    register_functions(spark)
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` names it; else the checkpoint folder already set on the
    session's context, else a folder below the SQL warehouse.  On a cluster the last one
    must not be local to one machine, so a local warehouse path is refused there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        local = root.startswith(("file:", "/")) and not spark.conf.get(
            "spark.hadoop.fs.defaultFS", "file:///"
        ).startswith("hdfs")
        if local and not context.master.startswith("local"):
            raise ValueError(
                "Jobs store tables that every executor must see. Set spark.checkpoint.dir to a "
                f"folder shared by the cluster; {root} is local to one machine."
            )
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/shopmart/{name}-{uuid.uuid4().hex[:12]}"
