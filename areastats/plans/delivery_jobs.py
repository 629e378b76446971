"""Jobs over raw fact files as senders deliver them: one CSV text per row, with measures of any name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions import stable_guid, table_suffix
from areastats.operators.documents import catalog_documents
from areastats.operators.hierarchy import ancestor_columns, attach_ancestors
from areastats.operators.levels import clean_levels, collect_levels
from areastats.operators.load import FIRST_TABLE_NUMBER, file_dataset, file_labels, number_tables, project_areas
from areastats.sources import Tables, write_table
from areastats.sources.files import parse_fact_lines
from areastats.sources.sinks import run_writes, stage
from areastats.sources.versions import new_version, publish_version


def _lines_and_areas(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The files' lines, and the areas that each dataset covers in each project."""
    t = Tables(spark, data_dir)
    files = t["raw_fact_files"]
    dataset = file_dataset(F.substring_index("path", "/", -1)).alias("dataset")
    lines = parse_fact_lines(files).withColumns({"project": F.substring_index("path", "/", 1), "dataset": file_dataset(F.substring_index("path", "/", -1))})
    # A dataset without coverage stops the job here.
    labels = file_labels(files.select(dataset).distinct(), t["geo_coverage"]).withColumnRenamed("label", "type")
    areas = project_areas(t["gazetteer"], t["geo_levels"]).join(F.broadcast(labels), "type")
    return lines, areas.select(
        F.col("project").alias("_project"), F.col("dataset").alias("_dataset"), F.col("sumlev").alias("_sumlev"), "fips", "name"
    )


# A file without a level column has null levels and matches on the code alone.
SAME_AREA = "project = _project and dataset = _dataset and geo = fips and (sumlev is null or sumlev = _sumlev)"


def load_raw_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the delivered files at an area that their dataset covers.

    One row per matching gazetteer row and filled cell. A column whose filled
    cells are all decimal numbers gives ``value``, any other ``text``.
    """
    lines, areas = _lines_and_areas(spark, data_dir)
    matched = lines.join(areas, F.expr(SAME_AREA))
    return matched.select("path", "project", F.col("_sumlev").alias("sumlev"), "fips", "name", F.inline("cells")).drop("whole")


def raw_fact_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, matched to a covered area and lost, per delivered file; ``has_geo`` is false where no column ``Geo`` exists."""
    lines, areas = _lines_and_areas(spark, data_dir)
    lines = lines.drop("cells")
    found = lines.join(areas, F.expr(SAME_AREA), "left_semi").groupBy("path").agg(F.count("*").alias("matched"))
    read = lines.groupBy("path").agg(F.bool_and("has_geo").alias("has_geo"), F.count("line").alias("lines_read"))
    matched = F.coalesce("matched", F.lit(0))
    return read.join(found, "path", "left").select(
        "path", "has_geo", "lines_read", matched.alias("lines_matched"), (F.col("lines_read") - matched).alias("lines_lost")
    )


def write_raw_facts(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the loaded values as a table partitioned by project."""
    write_table(load_raw_fact_files(spark, data_dir), target, ["project"])
    return spark.read.parquet(target)


def _published_measures(t: Tables, lines: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``publish_raw_fact_files`` returns, with ``path``, ``suffix`` and ``dataset``; and the cells of every covered area."""
    matched = lines.join(areas, F.expr(SAME_AREA)).select("path", "line", F.col("_sumlev").alias("sumlev"), "fips", F.inline("cells"))
    # A repeated line gives its cells again; of different ones the last counts.
    cells = matched.groupBy("path", "sumlev", "fips", "measure").agg(F.max_by(F.struct("value", "text", "whole"), "line").alias("cell"))
    filled = cells.groupBy("path", "sumlev", "measure").agg(F.count("*").alias("n_filled"))
    data_type = F.when(F.bool_or(F.col("cell.text").isNotNull()), 2).when(F.bool_and("cell.whole"), 4).otherwise(7)
    measures = cells.groupBy("path", "measure").agg(data_type.alias("data_type"))

    listed = number_tables(t["file_manifest"]).groupBy("project").agg(F.count("*").alias("listed"))
    files = t["raw_fact_files"].select("path", F.substring_index("path", "/", 1).alias("project")).distinct()
    place = F.row_number().over(Window.partitionBy("project").orderBy("path"))  # one short row per file
    files = files.withColumn("place", place).join(F.broadcast(listed), "project", "left").select(
        "path", "project", F.expr("substr(path, instr(path, '/') + 1)").alias("source_file"),
        table_suffix(F.coalesce("listed", F.lit(0)) + F.col("place") + FIRST_TABLE_NUMBER - 1).alias("suffix"),
    )
    files = files.withColumn("dataset", file_dataset(F.substring_index("path", "/", -1)))
    levels = areas.groupBy(F.col("_project").alias("project"), F.col("_dataset").alias("dataset"), F.col("_sumlev").alias("sumlev")).agg(F.countDistinct("fips").alias("n_areas"))
    rows = files.join(measures, "path").join(F.broadcast(levels), ["project", "dataset"]).join(filled, ["path", "sumlev", "measure"], "left")
    return rows.select(
        "path", "suffix", "dataset", "project", "source_file", "sumlev", "measure",
        F.concat_ws("_", "project", "sumlev", "suffix").alias("table_name"),
        F.concat_ws("_", "project", "suffix", "measure").alias("column_name"),
        "data_type", "n_areas", F.coalesce("n_filled", F.lit(0)).cast("long").alias("n_filled"),
    ), cells


def publish_raw_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that publishing the delivered files gives: one row per file, level and measure, with its table, type and fill."""
    rows, _ = _published_measures(Tables(spark, data_dir), *_lines_and_areas(spark, data_dir))
    return rows.drop("path", "suffix", "dataset")


COLUMN_TYPES = {2: "string", 4: "long", 7: "double"}


def write_raw_publication(spark: SparkSession, data_dir: str, target: str, threads: int = 8) -> dict[str, str]:
    """Publish the delivered files of every project; return each project's new version folder.

    ``{target}/{project}/{version}`` holds ``tables/{name}`` for each file and
    level (every covered area once, with its ancestors), the project's ``catalog``
    document, its ``registry`` rows and the ``report`` of its files. Readers find the version
    with ``current_version`` and see a project's new tables all at once; a
    rerun writes the same tables as a new version.
    """
    t = Tables(spark, data_dir)
    lines, areas = _lines_and_areas(spark, data_dir)
    measures, cells = _published_measures(t, lines, areas)
    measures = stage(measures, "raw-measures")
    values = F.map_from_entries(F.collect_list(F.struct("measure", F.struct("cell.value", "cell.text"))))
    cells = stage(cells.groupBy("path", "sumlev", "fips").agg(values.alias("cells")), "raw-cells", ["path", "sumlev"])

    lv = clean_levels(t["geo_levels"])
    levels = collect_levels(lv)
    named = attach_ancestors(project_areas(t["gazetteer"], lv), t["gazetteer"], lv, levels)
    shown = ["name", "qname", *ancestor_columns(levels)]
    named = stage(named.groupBy("project", "sumlev", "fips").agg(F.min(F.struct(*shown)).alias("area")).select("project", "sumlev", "fips", "area.*"), "raw-areas", ["project", "sumlev"])

    # One entry per column of the published tables, as the catalog documents list them.
    tables: dict[str, list] = {}
    for r in measures.orderBy("table_name", "measure").collect():
        tables.setdefault(r["table_name"], []).append(r)
    projects = sorted({rows[0]["project"] for rows in tables.values()})
    versions = {p: new_version(spark, f"{target}/{p}") for p in projects}

    def table(columns: list) -> DataFrame:
        at = columns[0]
        own = cells.where((F.col("path") == at["path"]) & (F.col("sumlev") == at["sumlev"])).select("fips", "cells")
        rows = named.where((F.col("project") == at["project"]) & (F.col("sumlev") == at["sumlev"])).drop("project", "sumlev").join(own, "fips", "left")
        typed = [
            F.try_element_at("cells", F.lit(c["measure"]))["text" if c["data_type"] == 2 else "value"].cast(COLUMN_TYPES[c["data_type"]]).alias(c["column_name"])
            for c in columns
        ]
        return rows.select("fips", *shown, *typed)

    run_writes(((table(c), f"{versions[c[0]['project']]}/tables/{name}") for name, c in tables.items()), threads=threads)
    report = stage(raw_fact_file_report(spark, data_dir).withColumn("project", F.substring_index("path", "/", 1)), "raw-report")
    documents = stage(_catalog_documents(measures, lv), "raw-catalogs")
    registry = measures.select("project", F.col("source_file").alias("desc_name"), F.col("suffix").alias("code_name"), F.right("project", F.lit(4)).cast("int").alias("project_year")).distinct()
    for project, version in versions.items():
        write_table(documents.where(F.col("survey") == project), f"{version}/catalog")
        write_table(registry.where(F.col("project") == project).drop("project"), f"{version}/registry")
        write_table(report.where(F.col("project") == project).drop("project"), f"{version}/report")
        publish_version(spark, version)
    return versions


def _catalog_documents(measures: DataFrame, levels: DataFrame) -> DataFrame:
    """``survey, document``: a catalog with one table per file and one variable per measure."""
    columns = measures.select("project", "source_file", "suffix", "measure", "column_name", "data_type").distinct()
    name = F.concat_ws("_", "project", "suffix")
    tables = columns.select(
        F.col("project").alias("survey"), F.lit("ORG").alias("dataset"), F.col("suffix").cast("int").alias("ord"), name.alias("name"),
        stable_guid(F.lit("table"), name).alias("guid"), F.col("source_file").alias("title"), F.col("suffix").alias("db_table_suffix"),
    ).distinct()
    place = F.row_number().over(Window.partitionBy("project", "suffix").orderBy("measure"))
    rule = F.when(F.col("data_type") == 4, "Add").otherwise("None")
    variables = columns.select(
        F.col("project").alias("survey"), F.lit("ORG").alias("dataset"), name.alias("table_name"), place.alias("ord"), F.col("column_name").alias("name"),
        stable_guid(F.lit("variable"), "column_name").alias("guid"), F.col("measure").alias("label"), F.col("data_type").cast("string").alias("data_type"),
        rule.alias("aggregation_str"),
    )
    return catalog_documents(tables, variables, levels)
