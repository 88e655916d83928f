"""Session helpers: settings the jobs rely on and shared scratch locations.

Jobs never pick a machine-local folder for state.  Checkpoints and staging go
under the folder the cluster names in ``spark.checkpoint.dir``; only when that
is unset (a local session, as in tests) is a folder under the warehouse chosen
and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; none of them changes a result.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up under the warehouse if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the checkpoint root for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create and return a new, empty database for one run of a job."""
    safe = re.sub(r"[^a-z0-9_]+", "_", purpose.lower())
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"

