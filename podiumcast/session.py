"""Spark session setup and the locations where jobs keep their tables.

Every job writes its tables under one *store* folder.  The store is read from
the session setting ``spark.podiumcast.store``; when that is unset it lives
under ``spark.sql.warehouse.dir``, which on a cluster names shared storage.  A
cluster session that leaves the warehouse at its default, a folder of the Spark
driver's machine, keeps the store beside its checkpoints, which every executor
can reach.
Inside the store each input dataset gets its own folder, named from a digest of
the input folder's path, so jobs over different inputs never overwrite each
other.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``.  Only when no checkpoint folder is configured (local
runs and tests) is one created inside the store.
"""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import SparkSession

STORE_CONF = "spark.podiumcast.store"


class StoreSettingError(RuntimeError):
    """A cluster session names no shared folder for the tables that jobs write."""


def local_session(app_name: str = "podiumcast", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Start (or reuse) a local session configured the way the jobs expect.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on adaptive execution being on.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _qualify(path: str) -> str:
    if "://" in path or path.startswith("file:"):
        return path
    return os.path.abspath(path)


def store_root(spark: SparkSession) -> str:
    """The folder that holds every table the jobs write.  It's the same for every
    session with the same settings."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return _qualify(configured)
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    # Spark took its default from the folder it was started in, which this process may have left since.
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    if not is_local(spark) and warehouse.removeprefix("file:") == posixpath.join(started_in, "spark-warehouse"):
        checkpoints = _checkpoint_dir(spark)
        if not checkpoints:
            raise StoreSettingError(f"set {STORE_CONF}, spark.sql.warehouse.dir or spark.checkpoint.dir "
                                    "to a folder that every executor can reach")
        # Spark gives each session a folder of its own inside the configured one.
        return posixpath.join(posixpath.dirname(checkpoints), "podiumcast")
    return posixpath.join(_qualify(warehouse), "podiumcast")


def is_local(spark: SparkSession) -> bool:
    """Whether the executors share the Spark driver's process and disk."""
    return spark.sparkContext.master.split("[")[0] == "local"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whichever file system ``path`` names."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def dataset_tag(data_dir: str) -> str:
    """Stable short name for an input folder, used to separate its outputs."""
    norm = _qualify(data_dir).rstrip("/")
    base = posixpath.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Location of one output table (or model) derived from ``data_dir``."""
    return posixpath.join(store_root(spark), dataset_tag(data_dir), *parts)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None if no setting names one."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring one only if unset."""
    current = _checkpoint_dir(spark)
    if current:
        return current
    target = posixpath.join(store_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target
