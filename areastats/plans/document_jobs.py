"""Jobs over published catalog documents (``catalog_documents``: survey, template, document)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import elements, formulas
from areastats.sources import Tables, write_documents, write_table
from areastats.sources.sinks import stage


def _rolled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Elements of all surveys with a template, brought in line with it, and the operands left empty."""
    documents = Tables(spark, data_dir)["catalog_documents"]
    return elements.roll_forward(stage(elements.read_elements(documents), "catalog-elements"), documents.select("survey", "template"))


def roll_forward_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute of every table and variable after its catalog is brought in line with its template's."""
    return elements.attribute_rows(_rolled(spark, data_dir)[0])


def unbound_document_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule operands that the roll-forward empties, since the survey has no counterpart of the template's element."""
    return _rolled(spark, data_dir)[1]


def unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``survey, problem`` of documents that a roll-forward leaves out: missing or broken ones, and those with such a template."""
    documents = Tables(spark, data_dir)["catalog_documents"]
    broken = stage(elements.unreadable(documents), "unreadable-documents")
    readable = documents.select("survey").join(broken, "survey", "left_anti").withColumnRenamed("survey", "template")
    orphans = documents.where("template is not null").join(broken, "survey", "left_anti").join(readable, "template", "left_anti")
    return broken.select("survey", F.lit("unreadable").alias("problem")).union(
        orphans.select("survey", F.lit("template missing or unreadable").alias("problem"))
    )


def write_rolled_documents(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the rolled documents, one file per survey, with reports of empty operands and unreadable documents.

    Documents without a template are not written: they stay as they are.
    """
    documents = Tables(spark, data_dir)["catalog_documents"]
    templates = documents.select("survey", "template")
    parsed = stage(elements.read_elements(documents), "catalog-elements")
    rolled, unbound = elements.roll_forward(parsed, templates)
    names = elements.display_names(parsed, templates)
    write_documents(elements.write_elements(documents, rolled, names), f"{target}/documents", "survey", "document")
    write_table(unbound, f"{target}/unbound_operands")
    write_table(unreadable_documents(spark, data_dir), f"{target}/unreadable_documents")


def formula_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything each published variable is computed from, directly (distance 1) or through others."""
    parsed = stage(elements.read_elements(Tables(spark, data_dir)["catalog_documents"]), "catalog-elements")
    published = parsed.where(F.col("dataset").isin(*elements.PUBLISHED))
    return formulas.all_uses(formulas.direct_uses(published))
