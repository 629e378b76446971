"""Streaming jobs: the final result equals the batch result, also across a stop and restart.

The source folder is a copy of a table cut into several files; the stream
first sees some of them, stops, and is started again after the rest arrive.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from areastats.plans import load_jobs, stream_jobs
from areastats.streaming.deliveries import (
    read_snapshot,
    registration_counts,
    stream_latest_facts,
    stream_registration_counts,
)

from .conftest import rows_of


def split_into_files(df, folder, n):
    staging = f"{folder}_all"
    df.repartition(n).write.parquet(staging)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.makedirs(folder)
    return staging, parts


def arrive(staging, folder, parts):
    for p in parts:
        shutil.copy(os.path.join(staging, p), os.path.join(folder, p))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_fact_deliveries_restart_gives_the_merge(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    facts = spark.read.parquet(f"{src}/area_facts.parquet")
    # Newest deliveries first, so later files bring older rows that must not win.
    ordered = facts.orderBy(F.desc("delivered_at"))
    folder = str(tmp_path / "in")
    staging, parts = split_into_files(ordered, folder, 4)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    arrive(staging, folder, parts[:2])
    run(stream_latest_facts(spark, folder, target, ckpt, schema=facts.schema, max_files_per_trigger=1))
    arrive(staging, folder, parts[2:])
    run(stream_latest_facts(spark, folder, target, ckpt, schema=facts.schema, max_files_per_trigger=1))
    got = spark.read.parquet(target).select(*facts.columns)
    want = load_jobs.merge_fact_deliveries(spark, src)
    keys = ["project", "source_file", "sumlev", "geo", "delivered_at"]
    assert rows_of([r.asDict() for r in got.collect()], keys) == rows_of([r.asDict() for r in want.collect()], keys)


def test_fact_deliveries_of_a_table_in_several_files(spark, tmp_path):
    # Made-up deliveries for the test; the second one corrects five areas.
    rows = [("P1", "A.csv", "2020-01-01 00:00:00", f"ES{i % 20:02d}", "SL020", i) for i in range(20)]
    rows += [("P1", "A.csv", "2021-01-01 00:00:00", f"ES{i:02d}", "SL020", 100 + i) for i in range(5)]
    facts = spark.createDataFrame(rows, "project string, source_file string, delivered_at string, geo string, sumlev string, pad_v1 long")
    facts = facts.withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    facts.repartition(3).write.parquet(str(tmp_path / "area_facts.parquet"))
    got = stream_jobs.stream_fact_deliveries(spark, str(tmp_path))
    assert got.columns == facts.columns
    assert {r["geo"]: r["pad_v1"] for r in got.collect()} == {f"ES{i:02d}": 100 + i if i < 5 else i for i in range(20)}
    assert got.count() == 20


def test_registration_counts_restart_neither_loses_nor_doubles(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    residents = spark.read.parquet(f"{src}/residents.parquet")
    folder = str(tmp_path / "in")
    staging, parts = split_into_files(residents, folder, 3)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    arrive(staging, folder, parts[:1])
    run(stream_registration_counts(spark, folder, target, ckpt, schema=residents.schema, max_files_per_trigger=1))
    arrive(staging, folder, parts[1:])
    # A file that arrives twice brings only repeated records.
    shutil.copy(os.path.join(staging, parts[0]), os.path.join(folder, "again-" + parts[0]))
    run(stream_registration_counts(spark, folder, target, ckpt, schema=residents.schema, max_files_per_trigger=1))
    # Each run keeps only its newest snapshots.
    snapshots = [d for d in os.listdir(target) if d.startswith("v")]
    assert len(snapshots) <= 3
    got = read_snapshot(spark, target)
    want = registration_counts(residents)
    cols = ["municipality_code", "month", "registrations"]
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([r.asDict() for r in want.collect()], cols)


def test_registration_counts_of_a_table_in_several_files(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    # Made-up register records for the test, five of them repeated.
    rows = [(f"r{i}", f"ES{i % 2}", f"2020-0{1 + i % 3}-15 10:00:00") for i in range(12)]
    residents = spark.createDataFrame(rows + rows[:5], "record_id string, municipality_code string, registered_at string")
    residents = residents.withColumn("registered_at", F.col("registered_at").cast("timestamp_ntz"))
    residents.repartition(3).write.parquet(str(tmp_path / "residents.parquet"))
    got = stream_jobs.stream_registration_counts_job(spark, str(tmp_path)).collect()
    assert {(r["municipality_code"], r["month"].month): r["registrations"] for r in got} == {
        (f"ES{a}", m): 2 for a in range(2) for m in (1, 2, 3)
    }
    assert len(got) == 6
    # The stream's own settings end with its start.
    assert spark.conf.get(provider) == before
