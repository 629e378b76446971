"""Versions of a group of tables: written beside each other, switched in one step.

A group is a folder of numbered versions. A version becomes current when an empty
marker file is created in it, which every file system does in one step, so readers see all of
its tables or none. Earlier versions stay for readers that still use them. A run
that stops part-way leaves a version without a marker, which nobody reads.
One run at a time publishes a group.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_PUBLISHED"


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, group: str) -> list[int]:
    _, at, fs = _folder(spark, group)
    names = [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []
    return sorted(int(n) for n in names if n.isdigit())


def new_version(spark: SparkSession, group: str) -> str:
    """The folder of a version after all that were begun before."""
    return f"{group}/{max(_versions(spark, group), default=0) + 1:08d}"


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a wholly written version the current one."""
    jvm, at, fs = _folder(spark, version)
    fs.create(jvm.org.apache.hadoop.fs.Path(at, MARKER), True).close()


def current_version(spark: SparkSession, group: str) -> str | None:
    """The folder of the latest published version, or None. Read all tables of the group from it."""
    jvm, at, fs = _folder(spark, group)
    for n in reversed(_versions(spark, group)):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(at, f"{n:08d}/{MARKER}")):
            return f"{group}/{n:08d}"
    return None
