"""Session settings and shared storage locations.

Jobs read their storage locations from the session: tables go under
``spark.marquee.warehouse`` (else ``spark.sql.warehouse.dir``) and lineage
cuts under ``spark.checkpoint.dir``. Both name shared storage on a cluster.
``build_session`` is for local runs and tests only; it fills in the settings
a cluster would provide.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.marquee.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Spark applications this package has been shipped to (see ship_package).
_SHIPPED: set[str] = set()

# Settings every job relies on: UTC session clock, adaptive execution with
# partition coalescing and skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """Local session for tests and timing runs, with the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``;
    only when neither is set does it take a folder under the warehouse root,
    which is shared storage on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get(CHECKPOINT_CONF, None) or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables, from the session."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the warehouse for one job's tables."""
    return f"{warehouse_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Jobs that run Python in tasks (a pandas UDF, ``applyInPandas``) pickle
    functions that refer to this package. The package is zipped on the
    driver and added with ``addPyFile``, Spark's way of shipping Python
    dependencies to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    folder = Path(tempfile.mkdtemp(prefix="marquee-package-"))
    archive = shutil.make_archive(str(folder / "marquee"), "zip", root_dir=package.parent, base_dir=package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
