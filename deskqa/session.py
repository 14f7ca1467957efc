"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "deskqa") -> SparkSession:
    """Return a session configured for the ticket jobs.

    On a cluster, pass no master and let ``spark-submit`` decide.  AQE is
    enabled so that shuffle partition counts and skewed joins are re-planned
    at run time; the UI is off because batch jobs have no use for it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local master
    may leave it unset: then a new temporary folder is used, as no other
    machine has to see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="deskqa-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for staged tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to Python workers that cannot import it yet."""
    import deskqa

    pkg_dir = os.path.dirname(os.path.abspath(deskqa.__file__))
    parent = os.path.dirname(pkg_dir)
    conf_key = "deskqa.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    if not os.path.isdir(pkg_dir):
        # Already running from a shipped archive.
        return
    out = tempfile.mkdtemp(prefix="deskqa-zip-")
    archive = shutil.make_archive(os.path.join(out, "deskqa"), "zip", parent, "deskqa")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
