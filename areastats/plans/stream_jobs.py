"""Streaming jobs run to completion over the files present, then read back.

Each job streams one table's files (``availableNow``), so it processes every
row once and stops; the same call with the same folders goes on after the
last completed batch when new files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats.plans.load_jobs import MERGE_FACT_DELIVERIES_SQL
from areastats.sources import Tables, work_dir
from areastats.streaming.deliveries import read_snapshot, stream_latest_facts, stream_registration_counts


def _run(spark: SparkSession, data_dir: str, table: str, starter, name: str) -> str:
    folder = work_dir(spark, name)
    tables = Tables(spark, data_dir)
    # A pattern that only this table's path matches: a stream takes a single file by pattern only, and a folder of files either way.
    source = f"{tables.folder}/{{{table}.parquet}}"
    q = starter(spark, source, f"{folder}/out", f"{folder}/checkpoint", file_glob="*", schema=tables[table].schema)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return f"{folder}/out"


def stream_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per project, file, level and code after streaming every delivery."""
    facts = Tables(spark, data_dir)["area_facts"]
    out = _run(spark, data_dir, "area_facts", stream_latest_facts, "fact-deliveries")
    return spark.read.parquet(out).select(*facts.columns)


def stream_registration_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct register records per municipality and month after streaming every record."""
    return read_snapshot(spark, _run(spark, data_dir, "residents", stream_registration_counts, "registration-counts"))


# DuckDB statement of the final result: the merge of every delivery.
STREAM_FACT_DELIVERIES_SQL = MERGE_FACT_DELIVERIES_SQL
