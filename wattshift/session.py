"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Feeds carry instants; all wall-clock output is UTC unless a column says local.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so instants render as UTC wall-clock,
    and keep adaptive execution on: the jobs rely on it to broadcast small
    lookup sides by their measured size and to split skewed join partitions
    (a hot zone's load tasks) at run time."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only when neither is set, as in a local test session, a fresh
    scratch folder is made and registered.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    own = tempfile.mkdtemp(prefix="wattshift-ckpt-")
    sc.setCheckpointDir(own)
    return own


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def workspace(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for tables derived from one input folder.

    Lives under the checkpoint root so that every executor can reach it; the
    input path is hashed so that different inputs never share derived tables.
    """
    root = checkpoint_root(spark).rstrip("/")
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    base = root if "://" in root and not root.startswith("file:") else _strip_scheme(root)
    return f"{base}/wattshift/{tag}/{name}"
