"""Raw fact files with free measure names, the population per municipality and additivity, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from areastats.operators.levels import clean_levels
from areastats.plans import delivery_jobs, rollup_jobs
from areastats.plans.register_jobs import published_population
from areastats.sources.files import fact_lines, read_fact_files

# A made-up delivery: byte-order mark, quoted names and cells, blank line, doubled and reserved columns, short line.
RAW = '﻿Geo,SUMLEV,FIPS,FIPS_X,Total,"Size, m2",Note,Total\r\n00,SL010,1,1, 7 ,1.5,"a ""b""\r\nc",9\r\n\r\n01,SL030,1,1,NA,,5,9\r\n02\r\n'


def test_lines_keep_every_measure():
    first, second, third = fact_lines("P/D_1.csv", RAW)
    assert first[1:5] == (True, 0, "00", "SL010") and third[2:] == (2, "02", "", [])
    assert [tuple(c.values()) for c in first[5]] == [("Total", 7.0, None, True), ("Size, m2", 1.5, None, False), ("Note", None, 'a "b"\r\nc', False)]
    assert [tuple(c.values()) for c in second[5]] == [("Note", None, "5", False)]
    assert fact_lines("p", None) == [("p", False, None, None, None, [])]
    assert fact_lines("p", "A,B\n1,2")[0][1:5] == (False, 0, None, None)


def test_fact_files_keep_measures_of_any_name(spark, tmp_path):
    path = tmp_path / "D_1.csv"
    path.write_text("Geo,D_V10,Total,D_V2,Size v. 2\n01,1,2,3,4\n")
    rows = read_fact_files(spark, [("P", str(path))])
    assert rows.columns[5:] == ["pad_v2", "pad_v10", "Total", "Size v. 2"] and tuple(rows.first())[5:] == (3, 1, 2, 4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_agrees_with_loaded_lines(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    report = {r.path: r for r in delivery_jobs.raw_fact_file_report(spark, path).collect()}
    loaded = {r.path for r in delivery_jobs.load_raw_fact_files(spark, path).select("path").distinct().collect()}
    assert loaded and loaded == {p for p, r in report.items() if r.lines_matched}
    assert all(r.lines_read == r.lines_matched + r.lines_lost for r in report.values())


def test_one_population_per_code_with_and_without_level(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [("PAD2016", "PAD_Tabla1.csv", "00140400102", "SL050", day, 5), ("PAD2016", "PAD_Tabla1.csv", "00140400102", None, day + dt.timedelta(1), 6)]
    facts = spark.createDataFrame(rows, "project string, source_file string, geo string, sumlev string, delivered_at timestamp_ntz, pad_v1 long")
    assert [tuple(r) for r in published_population(facts).collect()] == [(2016, "00140400102", 6)]


def test_integer_measures_must_add_up_exactly(spark, tmp_path, data_root):
    tables = f"{data_root}/sf0.001"
    levels = spark.read.parquet(f"{tables}/geo_levels.parquet")
    top, below = clean_levels(levels).where("project = 'PAD2018'").orderBy("ord").limit(2).collect()
    levels.write.parquet(f"{tmp_path}/geo_levels.parquet")
    schema = spark.read.parquet(f"{tables}/area_facts.parquet").schema
    blank = dict.fromkeys(schema.names) | {"project": "PAD2018", "source_file": "PAD_Tabla1.csv", "delivered_at": dt.datetime(2020, 1, 1)}
    parent = blank | {"sumlev": top.sumlev, "geo": "0" * top.code_len, "pad_v1": 2_000_000_001, "pad_v4": 0.3}
    children = [blank | {"sumlev": below.sumlev, "geo": str(k).zfill(below.code_len), "pad_v1": 10**9, "pad_v4": v} for k, v in ((1, 0.1), (2, 0.2))]
    spark.createDataFrame([parent, *children], schema).write.parquet(f"{tmp_path}/area_facts.parquet")
    assert [(r.measure, r.parent_value, r.children_sum, r.n_children) for r in rollup_jobs.check_additivity(spark, str(tmp_path)).collect()] == [
        ("pad_v1", 2_000_000_001.0, 2e9, 2)
    ]


def test_density_reads_only_its_columns(spark, data_root):
    plan = rollup_jobs.rollup_density(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "delivered_at" in line)
    assert "pad_v1#" in scan and "pad_v4#" in scan and "pad_v2#" not in scan
