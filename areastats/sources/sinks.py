"""Writers: tables, partition replacement, staging and text documents.

Every writer is a plain ``DataFrameWriter`` call, so the data is written by
the executors in parallel and never passes through the driver.

* ``write_table`` replaces a whole table folder.
* ``replace_partitions`` replaces only the partitions present in the new rows
  (dynamic partition overwrite): reloading one year leaves the other years'
  rows as they are, and writing the same rows again changes nothing.
* ``replace_from_stage`` does the same with a staged table and notes it beside
  the target, so ``finish_replacement`` can complete it after a stop part-way.
* ``stage`` writes an intermediate result to a fresh folder under the
  cluster's checkpoint folder and reads it back. It cuts the lineage, so a
  lost executor recomputes from the staged files, and lets a job read and then
  replace the same table.
* ``write_documents`` writes one text document per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from areastats.sources.tables import work_dir


# Folder of the note of an unfinished replacement; readers of a table skip names that start with "_".
REPLACEMENT = "_replacement"


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by partition value, in tasks and so files of about the session's advisory partition size.

    Without this, every task of a wide plan writes one file into every partition
    value it holds: thousands of tasks times hundreds of values make millions of
    small files. Adaptive execution splits a large partition value over as many
    tasks as its size asks for.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing whatever table was there."""
    w = cluster_for_write(df, partition_by).write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep all others."""
    (
        cluster_for_write(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_from_stage(spark: SparkSession, staged: str, path: str, partition_by: Sequence[str]) -> None:
    """Replace partitions of ``path`` by the table in the folder ``staged``, noting the folder until it is done.

    Spark deletes the old partitions before it moves the new ones in. After a stop
    between the two, ``finish_replacement`` writes them from ``staged`` again.
    """
    note = spark.createDataFrame([(staged,)], "staged string")
    write_table(note, f"{path}/{REPLACEMENT}")
    replace_partitions(spark.read.parquet(staged), path, partition_by)
    write_table(note.limit(0), f"{path}/{REPLACEMENT}")


def finish_replacement(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Complete the replacement that a stopped job left unfinished at ``path``, if any."""
    note = read_table(spark, f"{path}/{REPLACEMENT}")
    for row in note.collect() if note is not None else []:
        replace_from_stage(spark, row["staged"], path, partition_by)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stage(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it read back."""
    return stage_at(df, name, partition_by)[1]


def stage_at(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> tuple[str, DataFrame]:
    """As ``stage``, also giving the folder, so the caller can remove it when done."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    write_table(df, path, partition_by)
    return path, spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job staged, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_documents(df: DataFrame, path: str, key: str, document: str) -> None:
    """One text file per value of ``key``, holding that row's ``document``.

    Rows are partitioned by ``key`` first, so each key's folder gets exactly
    one file; documents are small, one row each.
    """
    (
        df.select(key, document)
        .repartition(key)
        .write.mode("overwrite")
        .partitionBy(key)
        .text(path)
    )


def run_writes(writes: Iterable[tuple[DataFrame, str]], threads: int = 8, partition_by: Sequence[str] = ()) -> list[str]:
    """Write several tables at once: one Spark job per table, submitted from a few threads.

    The number of tables is set by configuration (projects, files, levels),
    not by the data; concurrent submission keeps the cluster busy while each
    small job's driver-side work runs.
    """
    jobs = list(writes)

    def one(job: tuple[DataFrame, str]) -> str:
        df, path = job
        write_table(df, path, partition_by)
        return path

    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        return list(pool.map(one, jobs))
