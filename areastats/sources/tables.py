"""Access to the input tables and to the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """The Parquet tables of one folder, read lazily by name.

    ``Tables(spark, "/data/pad")["area_facts"]`` reads ``/data/pad/area_facts.parquet``.
    Reads are plain ``spark.read.parquet`` so that filters and column pruning
    reach the scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a large
    input. Used before every explicit broadcast whose size is not fixed by
    configuration.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir``. Only a local session
    without one (a test) gets a private folder, registered as its checkpoint
    folder; on a cluster a missing setting is an error, since a machine's own
    temporary folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="areastats-")
        sc.setCheckpointDir(base)
    base = base.rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def column_inventory(spark: SparkSession, folder: str, year: int | str | None = None) -> DataFrame:
    """``(table_name, ordinal, column_name, data_type)`` of every table folder under ``folder``.

    Folders whose names start with ``_`` (registry, audit, reports) are
    skipped; with ``year``, only tables whose names contain it are kept.
    Only table schemas are read (file footers), never their rows; the list
    is as long as the number of tables times their columns.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(root)
        if st.isDirectory() and not st.getPath().getName().startswith(("_", "."))
    )
    if year is not None:
        names = [n for n in names if str(year) in n]
    rows = []
    for name in names:
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}").schema
        rows += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")
