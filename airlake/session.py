"""Session settings and the shared working folder of the jobs.

Jobs write their tables (bronze, silver, gold, quarantine, models and
streaming checkpoints) under one shared root. The root comes from the
session: ``spark.airlake.root`` when set, else a folder inside the cluster's
``spark.checkpoint.dir``. A machine-local temporary folder is never chosen on
the library's own initiative.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

ROOT_CONF = "spark.airlake.root"
DATABASE_CONF = "spark.airlake.database"

# Settings the jobs rely on; applied by ``configure`` and by ``build_session``.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tasks that list folders; by default each of thousands of landing days has its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Long texts would otherwise make batches of thousands of rows too large for a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the SQL settings the jobs need to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "airlake", **conf: str) -> SparkSession:
    """Creates (or returns) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SQL_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, as set on the session or its context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; the context is pointed at it when only the conf names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def root(spark: SparkSession) -> str:
    """Shared root folder of the jobs' tables."""
    explicit = spark.conf.get(ROOT_CONF, None)
    if explicit:
        return explicit
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {ROOT_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return os.path.join(base, "airlake")


def _slug(data_dir: str) -> str:
    name = os.path.basename(os.path.normpath(data_dir))
    return re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_") or "data"


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from one data folder, stable across runs."""
    digest = hashlib.sha1(os.path.normpath(data_dir).encode()).hexdigest()[:10]
    return os.path.join(root(spark), f"{_slug(data_dir)}-{digest}")


def database(spark: SparkSession, data_dir: str) -> str:
    """Catalog database that names the tables of one data folder.

    ``spark.airlake.database`` when set, else ``airlake_`` and the folder's name. Of two folders
    with the same name, the database shows the tables of the one used last.
    """
    return spark.conf.get(DATABASE_CONF, None) or f"airlake_{_slug(data_dir)}".lower()
