"""Publishing delivered CSV files: the list of columns, the written tables and the switch between versions."""

from __future__ import annotations

import csv
import io
import re

import pytest
from pyspark.sql import functions as F

from areastats.operators.elements import read_elements
from areastats.plans import delivery_jobs
from areastats.sources import Tables
from areastats.sources.versions import current_version, new_version, publish_version


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_columns_follow_the_files(spark, folder):
    """Names, types and counts worked out from the file texts and the loaded values."""
    rows = delivery_jobs.publish_raw_fact_files(spark, folder).collect()
    t = Tables(spark, folder)
    values = delivery_jobs.load_raw_fact_files(spark, folder).collect()
    filled = {}
    for v in values:
        filled.setdefault((v.path, v.measure, v.sumlev), set()).add(v.fips)
    assert {(f"{r.project}/{r.source_file}", r.measure) for r in rows} == {(p, m) for p, m, _ in filled}
    listed = {r["project"]: r["count"] for r in t["file_manifest"].select("project", "line").distinct().groupBy("project").count().collect()}
    files = {r.path: r.content for r in t["raw_fact_files"].collect()}
    for r in rows:
        path = f"{r.project}/{r.source_file}"
        place = sorted(p for p in files if p.startswith(f"{r.project}/")).index(path) + 1
        suffix = f"{4 + listed.get(r.project, 0) + place:03d}"
        assert (r.table_name, r.column_name) == (f"{r.project}_{r.sumlev}_{suffix}", f"{r.project}_{suffix}_{r.measure}")
        assert r.n_filled == len(filled.get((path, r.measure, r.sumlev), ())) <= r.n_areas
        lines = [x for x in csv.reader(io.StringIO(files[path].removeprefix("﻿"), newline="")) if x]
        at = lines[0].index(r.measure)
        cells = [x[at] for x in lines[1:] if len(x) > at and x[at] not in ("", "NA")]
        number = all(re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", c) for c in cells)
        assert r.data_type == (2 if not number else 4 if all(re.fullmatch(r"\s*[+-]?\d+\s*", c) for c in cells) else 7)


def test_a_version_is_read_whole_or_not_at_all(spark, tmp_path):
    group = str(tmp_path / "group")
    assert current_version(spark, group) is None
    first = new_version(spark, group)
    spark.range(3).write.parquet(f"{first}/a")
    assert current_version(spark, group) is None
    publish_version(spark, first)
    second = new_version(spark, group)
    spark.range(4).write.parquet(f"{second}/a")  # a run that stops here
    assert current_version(spark, group) == first
    third = new_version(spark, group)
    assert third > second
    spark.range(5).write.parquet(f"{third}/a")
    publish_version(spark, third)
    assert current_version(spark, group) == third and spark.read.parquet(f"{first}/a").count() == 3


def test_published_tables_hold_every_covered_area(spark, folder, tmp_path):
    # The files of one project, so that the test writes few tables.
    small = str(tmp_path / "tables")
    t = Tables(spark, folder)
    for name in ("gazetteer", "geo_levels", "geo_coverage", "file_manifest"):
        t[name].write.parquet(f"{small}/{name}.parquet")
    one = t["raw_fact_files"].agg(F.min("path")).first()[0]
    t["raw_fact_files"].where(F.col("path") == one).write.parquet(f"{small}/raw_fact_files.parquet")
    target = str(tmp_path / "out")
    for run in (1, 2):
        versions = delivery_jobs.write_raw_publication(spark, small, target)
        (project,) = versions
        current = current_version(spark, f"{target}/{project}")
        assert current == versions[project] and current.endswith(f"{run:08d}")
    columns = delivery_jobs.publish_raw_fact_files(spark, small).collect()
    for name in {c.table_name for c in columns}:
        table = spark.read.parquet(f"{current}/tables/{name}")
        own = [c for c in columns if c.table_name == name]
        assert table.count() == own[0].n_areas == table.select("fips").distinct().count()
        for c in own:
            assert table.where(F.col(f"`{c.column_name}`").isNotNull()).count() == c.n_filled
            assert dict(table.dtypes)[c.column_name] == {2: "string", 4: "bigint", 7: "double"}[c.data_type]
    elements = read_elements(spark.read.parquet(f"{current}/catalog"))
    assert {r.name for r in elements.where("element = 'variable'").collect()} == {c.column_name for c in columns}
    assert spark.read.parquet(f"{current}/registry").count() == 1
    assert spark.read.parquet(f"{current}/report").first().path == one
