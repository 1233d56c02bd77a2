"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift.session import checkpoint_root

BROADCAST_BYTES = 32 * 1024 * 1024


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder that every executor and the driver can reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/wattshift/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back: its lineage ends here, so a lost
    executor costs no more than the tasks it was running."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a saved table for broadcasting when its counted rows fit; otherwise
    leave the join to a shuffle. ``row_bytes`` is what one row takes at most."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
