"""Jobs that write catalogs and cutpoint documents to a new location, with their reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from areastats.plans import breaks_jobs, catalog_jobs

from .conftest import rows_of


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_catalog_is_never_written_over_its_input(spark, folder):
    with pytest.raises(ValueError):
        catalog_jobs.write_repaired_catalog(spark, folder, folder)


def test_rolled_forward_catalog_written_with_reports(spark, folder, tmp_path):
    target = str(tmp_path / "catalog")
    reports = catalog_jobs.write_rolled_forward_catalog(spark, folder, target)
    assert set(reports) == {"unbound_operands", "ambiguous_settings", "unmatched_relabels"}
    variables = spark.read.parquet(f"{target}/variables")
    want = catalog_jobs.roll_forward_catalog(spark, folder)
    assert variables.count() == want.count()
    surveys = {r["survey"]: r["display_name"] for r in spark.read.parquet(f"{target}/surveys").collect()}
    assert surveys["PAD2015"] == "Padrón municipal 2015"
    docs = spark.read.text(f"{target}/documents")
    assert docs.select("survey").distinct().count() == len(surveys)
    # A sheet row naming a table that does not exist is reported.
    assert reports["unmatched_relabels"].filter(F.col("table_old_name") == "Tabla inexistente").count() >= 1


def test_rerun_of_copy_replaces_rather_than_duplicates(spark, folder, tmp_path):
    from areastats.operators import catalog

    target = str(tmp_path / "one")
    catalog_jobs.write_copied_catalog(spark, folder, target)
    once = spark.read.parquet(f"{target}/variables")
    assert once.groupBy("survey", "name").count().filter("count > 1").count() == 0
    template = once.filter((F.col("dataset") == "SE") & (F.col("survey") == "PAD2018")).count()
    derived = once.filter((F.col("dataset") == "SE") & (F.col("survey") != "PAD2018"))
    assert derived.groupBy("survey").count().filter(F.col("count") != template).count() == 0
    # Copying again onto the copied catalog gives the same rows.
    targets = sorted(r["survey"] for r in once.select("survey").distinct().collect() if r["survey"] != "PAD2018")
    copies, _ = catalog.copy_derived(once, "PAD2018", targets)
    twice = catalog.replace_derived(once, copies, targets)
    cols = sorted(once.columns)
    assert rows_of([r.asDict() for r in twice.collect()], cols) == rows_of([r.asDict() for r in once.collect()], cols)


def test_settings_report_lists_ambiguous_variables(spark, folder, tmp_path):
    report = catalog_jobs.write_settings_catalog(spark, folder, str(tmp_path / "settings"))
    assert {"guid", "survey", "matches"} <= set(report.columns)
    assert report.filter("matches < 2").count() == 0


def test_built_catalog_has_stable_ids_and_one_document_per_project(spark, folder, tmp_path):
    report = catalog_jobs.write_built_catalog(spark, folder, str(tmp_path / "a"))
    catalog_jobs.write_built_catalog(spark, folder, str(tmp_path / "b"))
    ids_a = sorted(r["guid"] for r in spark.read.parquet(str(tmp_path / "a" / "variables")).collect())
    ids_b = sorted(r["guid"] for r in spark.read.parquet(str(tmp_path / "b" / "variables")).collect())
    assert ids_a == ids_b and len(set(ids_a)) == len(ids_a)
    projects = {d for d in os.listdir(tmp_path / "a" / "documents") if d.startswith("survey=")}
    assert len(projects) == 6
    assert {"project", "measure", "id"} <= set(report.columns)


def test_cutpoint_documents_one_per_measure(spark, folder, tmp_path):
    skipped = breaks_jobs.write_cutpoint_documents(spark, folder, str(tmp_path / "cut"))
    sets = breaks_jobs.publish_cutpoints(spark, folder).select("set_name").distinct().count()
    docs = spark.read.text(str(tmp_path / "cut" / "documents"), wholetext=True)
    assert docs.count() == sets
    one = docs.first()["value"]
    assert 'valueFormat="Number"' in one and one.count("<Filter ") == 11
    assert set(skipped.columns) >= {"project", "source_file", "measure", "distinct_values"}


def test_inherited_catalog_takes_template_attributes_and_names(spark, folder, tmp_path):
    target = str(tmp_path / "inherited")
    catalog_jobs.write_inherited_catalog(spark, folder, target)
    tables = spark.read.parquet(f"{target}/tables")
    tpl = {r["db_table_suffix"]: r["title"] for r in tables.filter("survey = 'PAD2018' AND dataset = 'ORG'").collect()}
    for r in tables.filter("survey != 'PAD2018' AND dataset = 'ORG'").collect():
        if r["db_table_suffix"] in tpl:
            assert r["title"] == tpl[r["db_table_suffix"]]
    names = {r["survey"]: r["display_name"] for r in spark.read.parquet(f"{target}/surveys").collect()}
    template = names["PAD2018"]
    for survey, name in names.items():
        if survey != "PAD2018":
            assert name == template.replace("2018", survey[-4:]) or name == f"{template} {survey[-4:]}"
    variables = spark.read.parquet(f"{target}/variables").select("guid", "label")
    want = catalog_jobs.inherit_from_template(spark, folder).select("guid", "label")
    assert want.exceptAll(variables).count() == 0


def test_repaired_catalog_is_a_fixed_point(spark, folder, tmp_path):
    once = str(tmp_path / "once")
    catalog_jobs.write_repaired_catalog(spark, folder, once)
    labels = [r["label"] for r in spark.read.parquet(f"{once}/variables").collect() if r["label"]]
    assert labels and not any("Ã³" in x or "Ã±" in x for x in labels)
    titles = spark.read.parquet(f"{once}/tables").select("guid", "title", "title_wrapped")
    from areastats.operators import catalog

    again = catalog.repair_table_text(titles)
    assert again.exceptAll(titles).count() == 0


def test_relabelled_catalog_reports_unmatched_rows(spark, folder, tmp_path):
    target = str(tmp_path / "relabelled")
    report = catalog_jobs.write_relabelled_catalog(spark, folder, target)
    assert report.filter("table_old_name = 'Tabla inexistente'").count() >= 1
    names = {r["survey"]: r["display_name"] for r in spark.read.parquet(f"{target}/surveys").collect()}
    assert names["PAD2016"] == "Padrón municipal 2016"
    want = catalog_jobs.relabel_catalog(spark, folder).select("guid", "title", "data_categories")
    got = spark.read.parquet(f"{target}/tables").select("guid", "title", "data_categories")
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_unbound_copied_operands_name_what_is_missing(spark, folder):
    report = catalog_jobs.unbound_copied_operands(spark, folder).collect()
    copies = catalog_jobs.copy_derived_tables(spark, folder)
    # Every reported operand left an empty field in the copied rule.
    for r in report:
        rules = [c["aggregation_str"] for c in copies.filter(F.col("survey") == r["survey"]).collect()]
        assert any("||" in x or x.endswith("|") for x in rules if x)
        assert r["wanted_name"].startswith(r["survey"])


def test_copy_reports_operands_without_counterpart(spark):
    from areastats.operators import catalog

    cols = "survey string, dataset string, table_name string, ord int, guid string, name string, aggregation_str string"
    # A made-up catalog: the target year lacks the variable of the second operand.
    v = spark.createDataFrame(
        [
            ("P2018", "ORG", "P2018_005", 1, "g-pop-18", "P2018_005_PAD_V1", "Add"),
            ("P2018", "ORG", "P2018_005", 4, "g-km2-18", "P2018_005_PAD_V4", "Add"),
            ("P2018", "SE", "P2018_SE01", 1, "g-den-18", "P2018_SE01_PAD_D1", "DivisionOfSums|g-pop-18|g-km2-18"),
            ("P2017", "ORG", "P2017_005", 1, "g-pop-17", "P2017_005_PAD_V1", "Add"),
        ],
        cols,
    )
    copies, report = catalog.copy_derived(v, "P2018", ["P2017"])
    got = copies.collect()
    assert [(r["survey"], r["name"], r["aggregation_str"]) for r in got] == [
        ("P2017", "P2017_SE01_PAD_D1", "DivisionOfSums|g-pop-17|")
    ]
    rep = [(r["survey"], r["field"], r["operand"], r["wanted_name"]) for r in report.collect()]
    assert rep == [("P2017", 3, "g-km2-18", "P2017_005_PAD_V4")]
