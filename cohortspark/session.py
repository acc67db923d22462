"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "cohortspark") -> SparkSession:
    """A local session configured the way the library expects (AQE on, UTC, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or an earlier ``setCheckpointDir``). Only when
    neither is set, as in a bare local session, a private folder is created and registered. On a
    cluster that is an error: executors would not see the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortspark-checkpoint-"))
    return sc.getCheckpointDir()


def source_key(source: str) -> str:
    """The folder ``source`` by a name that does not depend on the working directory; addresses with a scheme keep theirs."""
    return source.rstrip("/") if "://" in source else os.path.abspath(source)


def work_path(spark: SparkSession, kind: str, source: str) -> str:
    """A folder under the shared checkpoint folder for tables derived from the inputs at ``source``.

    It is the same one for every application with this ``spark.checkpoint.dir``, so that a later one
    can go on from what an earlier one left.
    """
    digest = hashlib.sha1(source_key(source).encode("utf-8")).hexdigest()[:16]
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/cohortspark/{kind}/{digest}"
