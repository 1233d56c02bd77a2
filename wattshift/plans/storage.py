"""Versioned tables with all-or-nothing replacement.

A table lives in one folder::

    <table>/data/<version>/                 parquet files of one complete version
    <table>/_numbers/<number>               taken by the commit that created it
    <table>/_committed/<number>.<version>   empty marker, created after validation

Readers take the version with the greatest number, so they never see a
half-written or unvalidated one, and a job stopped midway leaves only an
uncommitted folder that nobody reads. Numbers are given out at commit, by
creating a file that must not exist yet: the last commit wins, whatever the
clocks of the machines say and whichever job started first. Older versions stay
in place for readers still using them.

A version's name ends with a tag that says what it was made from.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """A candidate broke a table rule and was not published."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails where there is one."""
    fs, hpath, _ = _fs(spark, path)
    fs.create(hpath, False).close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, size and modification time of every file below the inputs.

    Spark lists the files; their content is not read.
    """
    present = [p for p in paths if exists(spark, p)]
    if not present:
        return hashlib.sha1(repr(paths).encode()).hexdigest()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(present)
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)), F.sum(file_hash)).first()
    return hashlib.sha1(repr((present, *row)).encode()).hexdigest()


def new_version(tag: str = "") -> str:
    """A name for a version that no other run uses."""
    return f"{uuid.uuid4().hex}-{tag}"


def tag_of(version: str | None) -> str:
    return version.partition("-")[2] if version else ""


def current_version(spark: SparkSession, table: str) -> str | None:
    names = list_names(spark, f"{table}/_committed")
    return names[-1].partition(".")[2] if names else None


def commit(spark: SparkSession, table: str, version: str) -> None:
    """Make a written version the current one."""
    taken = list_names(spark, f"{table}/_numbers")
    number = int(taken[-1]) + 1 if taken else 1
    while True:
        try:
            touch(spark, f"{table}/_numbers/{number:012d}")
            break
        except Py4JJavaError:
            if not exists(spark, f"{table}/_numbers/{number:012d}"):
                raise
            number += 1
    touch(spark, f"{table}/_committed/{number:012d}.{version}")


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    path = current_path(spark, table)
    return None if path is None else spark.read.parquet(path)


def replace(
    spark: SparkSession,
    table: str,
    candidate: DataFrame,
    validate: Callable[[DataFrame], None] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Write ``candidate`` as a new version, validate it, then commit it.

    ``validate`` receives the written version and raises to refuse it; the
    previous version then stays current. Without a ``version`` the new one keeps
    the tag of the current one. Returns the committed version.
    """
    version = version or new_version(tag_of(current_version(spark, table)))
    written = write_once(candidate, f"{table}/data/{version}")
    if validate is not None:
        validate(written)
    commit(spark, table, version)
    return written


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` at a fresh path and read it back (cuts lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def current_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the current version under ``base``, if any."""
    version = current_version(spark, base)
    return None if version is None else f"{base}/data/{version}"


def commit_new(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a fresh version folder, then commit it."""
    version = new_version()
    path = f"{base}/data/{version}"
    write(path)
    commit(spark, base, version)
    return path
