"""Structured Streaming jobs: fact deliveries and register records as they arrive.

Fact deliveries are upserted batch by batch into a merged fact table; only
the partitions a batch touches are rewritten. Register counts are a streaming
aggregation whose complete result is written as a versioned snapshot per
batch: batch ``n`` writes ``v{n}`` and then records ``n`` in a small
``_versions`` table, so readers only ever see whole snapshots. In both, a
batch that runs again after a stop gives the same result, and the checkpoint
folder makes the stream go on after the last completed batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areastats.operators.facts import FACT_KEYS, upsert_latest
from areastats.sources import remove_folder


def _version_path(target: str, batch_id: int) -> str:
    return f"{target}/v{batch_id:012d}"


def latest_version(spark: SparkSession, target: str, before: int | None = None) -> int | None:
    """Newest committed snapshot number, optionally older than ``before``."""
    try:
        versions = spark.read.parquet(f"{target}/_versions")
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.filter(F.col("batch_id") < before)
    row = versions.agg(F.max("batch_id").alias("v")).collect()[0]
    return row["v"]


def read_snapshot(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed snapshot, or None when nothing was committed yet."""
    v = latest_version(spark, target)
    return None if v is None else spark.read.parquet(_version_path(target, v))


def _commit(spark: SparkSession, target: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{target}/_versions")


def upsert_latest_batch(target: str, keys: tuple[str, ...] = FACT_KEYS):
    """foreachBatch function: upsert a micro-batch into the latest-row-per-key table.

    Only the partitions (project, file) with a changed key are rewritten, so
    a batch costs in proportion to what it touches, not to the whole table.
    Upserting is idempotent and keeps the latest row, so a batch that runs
    again after a stop changes nothing more.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, target, keys, keep_changes=False)

    return run


def stream_latest_facts(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    *,
    file_glob: str = "*.parquet",
    schema=None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply fact files as they are delivered, keeping the latest row per area.

    Reads Parquet files under ``source_dir`` as a stream and upserts every
    micro-batch into the table at ``target`` (partitioned by project and
    file). Rows delivered after newer ones for their key never replace them,
    whatever the batch order. Runs until the files present are processed
    (``availableNow``); started again with the same checkpoint, it goes on
    after the last completed batch.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(upsert_latest_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def overwrite_snapshot_batch(target: str, keep: int = 2):
    """foreachBatch function for complete-mode output: each batch is a full snapshot.

    Of the snapshots this query run writes, only the newest ``keep`` stay:
    older ones are removed once a newer one is committed, so the target does
    not grow with the number of batches. Readers always open the newest
    committed snapshot.
    """
    written: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(_version_path(target, batch_id))
        _commit(spark, target, batch_id)
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep:
            remove_folder(spark, _version_path(target, written.pop(0)))

    return run


# The record numbers seen so far stay on the executors' disks, within a fixed share of memory for all partitions together.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; a query keeps those it was started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def registration_counts(records: DataFrame) -> DataFrame:
    """Distinct records per municipality and registration month (streaming or batch)."""
    month = F.trunc(F.to_date("registered_at"), "month")
    return (
        records.dropDuplicates(["record_id"])
        .groupBy("municipality_code", month.alias("month"))
        .agg(F.count("*").alias("registrations"))
    )


def stream_registration_counts(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    *,
    file_glob: str = "*.parquet",
    schema=None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count register records by municipality and month as they stream in.

    Repeated records count once (the deduplication state keeps every record
    number seen); late records update their month, none is dropped. The
    state lives in the checkpoint, so a restart neither loses nor doubles
    counts. Between batches it is kept on disk, so memory does not grow with
    the number of records.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = registration_counts(reader.parquet(source_dir))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(overwrite_snapshot_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _settings(spark, DISK_STATE):
        return writer.start()
