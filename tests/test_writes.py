"""The jobs that write tables: level tables, registry, merged facts, quarantine, register.

Each writes into a fresh folder and is checked by reading back what it wrote,
and by running it again: a rerun must leave the same tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.operators.facts import FACT_KEYS
from areastats.plans import level_tables, load_jobs, register_jobs

from .conftest import rows_of


def table_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_level_tables_are_written_once_per_level_and_file(spark, small, tmp_path):
    target = str(tmp_path / "load")
    out = level_tables.write_level_tables(spark, small, target)
    tables = out["tables"].collect()
    assert tables, "the load wrote no table"
    conformed = load_jobs.load_level_tables(spark, small)
    for spec in tables[:6]:
        got = spark.read.parquet(spec["path"])
        p, suffix = spec["project"], spec["table_suffix"]
        assert spec["table_name"] == f"{p}_{spec['sumlev']}_{suffix}"
        measures = [c for c in got.columns if c.startswith(f"{p}_{suffix}_pad_v")]
        assert measures, "measures are named {project}_{suffix}_{measure}"
        assert {"PAIS", "CA", "PROVINCIA", "MUNICIPIO"} <= set(got.columns)
        want = conformed.filter(
            (F.col("project") == p) & (F.col("source_file") == spec["source_file"]) & (F.col("sumlev") == spec["sumlev"])
        )
        assert got.count() == want.count()
        assert got.filter(~F.col("PROVINCIA").eqNullSafe(F.col("sl040_fips"))).count() == 0


def test_column_inventory_of_written_tables(spark, small, tmp_path):
    from areastats.sources import column_inventory

    target = str(tmp_path / "load")
    out = level_tables.write_level_tables(spark, small, target)
    inv = column_inventory(spark, target, 2018)
    tables = {r["table_name"] for r in inv.select("table_name").distinct().collect()}
    assert tables == {r["table_name"] for r in out["tables"].filter(F.col("project") == "PAD2018").collect()}
    first = inv.filter((F.col("table_name") == "PAD2018_SL040_005") & (F.col("ordinal") == 1)).first()
    assert (first["column_name"], first["data_type"]) == ("fips", "string")
    assert inv.filter(F.col("column_name") == "PAD2018_005_pad_v4").select("data_type").distinct().first()[0] == "double"


def test_level_tables_rerun_leaves_tables_and_registry(spark, small, tmp_path):
    target = str(tmp_path / "load")
    registry = str(tmp_path / "registry")
    # An earlier year that this load does not touch must survive it.
    spark.createDataFrame([("OLD_Tabla.csv", "005", 1999)], "desc_name string, code_name string, project_year int").write.partitionBy(
        "project_year"
    ).parquet(registry)
    first = level_tables.write_level_tables(spark, small, target, registry=registry)
    names = [r["path"] for r in first["tables"].collect()]
    before = {p: table_rows(spark.read.parquet(p)) for p in names[:5]}
    reg_before = table_rows(first["registry"])
    again = level_tables.write_level_tables(spark, small, target, registry=registry)
    assert {p: table_rows(spark.read.parquet(p)) for p in names[:5]} == before
    reg_after = table_rows(again["registry"])
    assert reg_after == reg_before
    years = {r["project_year"] for r in again["registry"].collect()}
    assert 1999 in years and 2018 in years
    assert again["registry"].count() == again["registry"].distinct().count()


def test_wide_files_are_split_into_numbered_chunks(spark, small, tmp_path):
    target = str(tmp_path / "load")
    out = level_tables.write_level_tables(spark, small, target, width=2)
    chunks = out["tables"].filter(
        (F.col("project") == "PAD2018") & (F.col("source_file") == "PAD_Tabla1.csv") & (F.col("sumlev") == "SL040")
    ).orderBy("chunk_no").collect()
    assert [c["chunk_no"] for c in chunks] == [1, 2, 3]  # five measures, two per chunk
    assert [c["table_name"][-3:] for c in chunks] == ["001", "002", "003"]
    parts = [spark.read.parquet(c["path"]) for c in chunks]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p.select("fips", *[c for c in p.columns if "_pad_v" in c]), "fips")
    assert joined.count() == parts[0].count()
    assert sorted(c for c in joined.columns if "_pad_v" in c) == sorted(f"PAD2018_005_pad_v{n}" for n in range(1, 6))


def test_placeholder_tables_have_typed_null_measures(spark, small, tmp_path):
    out = level_tables.write_placeholder_tables(spark, small, str(tmp_path / "ph")).collect()
    missing = load_jobs.missing_level_tables(spark, small).count()
    assert len(out) == missing
    for r in out:
        t = spark.read.parquet(str(tmp_path / "ph" / r["table_name"]))
        ms = [f for f in t.schema.fields if "_pad_v" in f.name]
        assert ms and all(t.filter(F.col(f.name).isNotNull()).count() == 0 for f in ms)


def test_registry_replaces_only_loaded_years(spark, small, tmp_path):
    registry = str(tmp_path / "registry")
    first = table_rows(load_jobs.write_table_registry(spark, small, registry))
    assert first == table_rows(load_jobs.write_table_registry(spark, small, registry))
    assert first == table_rows(load_jobs.refresh_table_registry(spark, small))


def test_merged_fact_upsert_is_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    target = str(tmp_path / "facts")
    load_jobs.write_merged_facts(spark, folder, target)
    want = load_jobs.merge_fact_deliveries(spark, folder)
    cols = want.columns
    got = spark.read.parquet(target).select(*cols)
    assert got.groupBy(*FACT_KEYS).count().filter("count > 1").count() == 0
    assert got.count() == want.count()
    changed = load_jobs.write_merged_facts(spark, folder, target)
    assert changed.count() == 0
    assert table_rows(spark.read.parquet(target).select(*cols)) == table_rows(got)


def test_upsert_applies_only_newer_rows(spark, tmp_path):
    target = str(tmp_path / "facts")
    schema = "project string, source_file string, delivered_at timestamp_ntz, geo string, sumlev string, pad_v1 bigint"
    first = spark.createDataFrame(
        [
            ("P", "F_a.csv", "2020-01-01 00:00:00", "01", "SL030", 1),
            ("P", "F_a.csv", "2020-01-01 00:00:00", "02", None, 2),
            ("P", "F_b.csv", "2020-01-01 00:00:00", "01", "SL030", 3),
        ],
        "project string, source_file string, delivered_at string, geo string, sumlev string, pad_v1 bigint",
    ).withColumn("delivered_at", F.to_timestamp_ntz("delivered_at"))
    from areastats.operators.facts import upsert_latest

    upsert_latest(first.select(*[c.split()[0] for c in schema.split(", ")]), target)
    later = spark.createDataFrame(
        [
            ("P", "F_a.csv", "2021-01-01 00:00:00", "01", "SL030", 10),  # newer: replaces
            ("P", "F_a.csv", "2019-01-01 00:00:00", "02", None, 20),  # older: ignored
        ],
        "project string, source_file string, delivered_at string, geo string, sumlev string, pad_v1 bigint",
    ).withColumn("delivered_at", F.to_timestamp_ntz("delivered_at"))
    changed = upsert_latest(later, target)
    assert changed.count() == 1
    got = {(r["source_file"], r["geo"]): r["pad_v1"] for r in spark.read.parquet(target).collect()}
    assert got == {("F_a.csv", "01"): 10, ("F_a.csv", "02"): 2, ("F_b.csv", "01"): 3}


def test_upsert_recovers_partitions_lost_in_a_stop(spark, tmp_path, monkeypatch):
    import shutil

    from areastats.operators.facts import upsert_latest
    from areastats.sources import sinks

    def delivery(*rows):
        columns = "project string, source_file string, delivered_at string, geo string, sumlev string, pad_v1 bigint"
        return spark.createDataFrame([("P", file, day, geo, None, v) for file, day, geo, v in rows], columns)

    def stop_part_way(staged, path, partition_by):
        shutil.rmtree(f"{path}/project=P/source_file=a.csv")
        raise KeyboardInterrupt

    target = str(tmp_path / "facts")
    upsert_latest(delivery(("a.csv", "2020", "01", 1), ("a.csv", "2020", "02", 2), (None, "2020", "01", 3), (None, "2020", "02", 4)), target)
    update = delivery(("a.csv", "2021", "01", 10), (None, "2021", "01", 30))
    with monkeypatch.context() as m:
        m.setattr(sinks, "replace_partitions", stop_part_way)
        with pytest.raises(KeyboardInterrupt):
            upsert_latest(update, target)
    upsert_latest(update, target)
    got = {(r["source_file"], r["geo"]): r["pad_v1"] for r in spark.read.parquet(target).collect()}
    assert got == {("a.csv", "01"): 10, ("a.csv", "02"): 2, (None, "01"): 30, (None, "02"): 4}


def test_quarantine_is_written_with_all_columns(spark, small, tmp_path):
    got = load_jobs.write_quarantine(spark, small, str(tmp_path / "q"))
    facts = spark.read.parquet(f"{small}/area_facts.parquet")
    assert set(facts.columns) | {"reason"} == set(got.columns)
    assert got.count() == load_jobs.quarantine_unmatched_facts(spark, small).count()


def test_deduped_register_written_by_year(spark, small, tmp_path):
    target = str(tmp_path / "register")
    once = register_jobs.write_deduped_records(spark, small, target)
    assert once.count() == once.select("record_id").distinct().count()
    cols = once.columns
    first = table_rows(once)
    twice = register_jobs.write_deduped_records(spark, small, target).select(*cols)
    assert table_rows(twice) == first


def test_register_counts_become_load_input(spark, small, tmp_path):
    facts = spark.read.parquet(f"{small}/area_facts.parquet")
    got = register_jobs.write_register_facts(spark, small, str(tmp_path / "ren")).select(*facts.columns)
    assert [f.dataType for f in got.schema] == [f.dataType for f in facts.schema]
    counts = register_jobs.tabulate_residents_by_area(spark, small)
    assert got.count() == counts.count()
    # The country row of a year counts every distinct record of that year.
    country = {r["project"]: r["pad_v1"] for r in got.filter("sumlev = 'SL010'").collect()}
    records = register_jobs.dedupe_register_records(spark, small).groupBy("year").count().collect()
    assert country == {f"PAD{r['year']}": r["count"] for r in records}


def test_inventory_lists_exactly_the_written_tables(spark, small, tmp_path):
    written = level_tables.write_level_tables(spark, small, str(tmp_path / "load"), width=3)["tables"]
    listed = level_tables.load_table_inventory(spark, small, width=3)
    cols = ["project", "source_file", "sumlev", "table_suffix", "chunk_no", "table_name"]
    assert table_rows(written.select(*cols)) == table_rows(listed.select(*cols))


def test_partitioned_writes_size_files_from_the_data(spark, tmp_path):
    import os

    from areastats.sources import write_table

    # One partition value holds nearly all rows, the others one row for each task.
    part = F.when(F.col("id") % 1000 < 2, F.col("id") % 1000).otherwise(9)
    df = spark.range(0, 400_000, numPartitions=100).select(part.alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        write_table(df, str(tmp_path / "t"), ["part"])
    finally:
        spark.conf.unset(size)
    files = {p: len([f for f in os.listdir(tmp_path / "t" / f"part={p}") if f.endswith(".parquet")]) for p in (0, 1, 9)}
    assert files[0] <= 4 and files[1] <= 4 and files[9] > 64
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400_000
