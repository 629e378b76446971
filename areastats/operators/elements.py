"""Catalog documents as open elements: every table and variable with all its attributes.

``operators.documents`` writes catalogs from flat tables with a fixed set of
columns. Published catalogs carry more attributes than that, and the set grows.
Here each table and variable is a row with a map of whatever attributes it has,
so that a catalog can be read, changed and written again without losing any.

XML is parsed and written in Spark tasks, one document at a time; everything
between is joins over the elements of all documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions import stable_guid
from areastats.operators.catalog import year_display_name

# The parser runs in Python workers; ship this module's code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT = (
    "survey string, dataset string, element string, table_place int, place int, "
    "name string, guid string, table_guid string, attributes map<string,string>"
)
PUBLISHED = ("ORG", "SE")  # original and derived tables

# A table takes all of the template's attributes but those that identify it.
OWN_TABLE_ATTRIBUTES = ("GUID", "name", "displayName", "uniqueTableId")
# A variable takes these: outline, type and format, roll-up, suppression, map settings and labels.
INHERITED_VARIABLE_ATTRIBUTES = (
    "indent", "dataType", "dataTypeLength", "formatting", "customFormatStr",
    "aggMethod", "AggregationStr",
    "suppType", "SuppField", "suppFlags",
    "BubbleSizeHint", "FR", "PN", "PT",
    "label", "qLabel",
)
# Attributes of derived elements that spell out the survey's name.
NAMING_ATTRIBUTES = ("name", "uniqueTableId", "FormulaFunctionBodyCSharp")


def _parse(document: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring((document or "").strip().encode("utf-8", "replace"))
    except ElementTree.ParseError:
        return None


def _datasets(root: ElementTree.Element) -> dict[str, ElementTree.Element]:
    return {d.get("abbreviation"): d for d in [*root.iter("GeoSurveyDataset"), *root.iter("SurveyDataset")]}


def read_elements(documents: DataFrame) -> DataFrame:
    """The survey, tables and variables of ``documents`` (survey, document), one row each, in document order by their places.

    ``place`` is 0 for a table; the survey's own row has no dataset. A document that cannot be read gives no rows; ``unreadable`` lists them.
    """
    def shred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ELEMENT.split(", ")]
        for batch in batches:
            rows = []
            for survey, document in zip(batch["survey"], batch["document"]):
                root = _parse(document)
                if root is None:
                    continue
                rows.append((survey, None, "survey", 0, 0, root.get("name"), root.get("GUID"), None, dict(root.attrib)))
                for dataset, content in _datasets(root).items():
                    for t, table in enumerate(content.iter("table"), 1):
                        for v, e in enumerate([table, *table.iter("variable")]):
                            rows.append((survey, dataset, e.tag, t, v, e.get("name"), e.get("GUID"), table.get("GUID"), dict(e.attrib)))
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return documents.select("survey", "document").mapInPandas(shred, ELEMENT)


def unreadable(documents: DataFrame) -> DataFrame:
    """``survey`` of the documents that are missing or are not well-formed XML."""
    def failing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bad = [_parse(d) is None for d in batch["document"]]
            if any(bad):
                yield batch.loc[bad, ["survey"]]

    return documents.select("survey", "document").mapInPandas(failing, "survey string")


def _after(name: Column, survey: Column) -> Column:
    """What follows the survey's name in an element's name: by it, elements of two surveys correspond."""
    return F.when(name.startswith(survey), F.substring(name, F.length(survey) + 1, F.length(name))).otherwise(name)


def roll_forward(elements: DataFrame, templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Elements of every survey brought in line with its template, and the rule operands left without a counterpart.

    ``templates`` is (survey, template). Original elements take the template's
    attributes where they correspond; derived ones are replaced by copies of the
    template's. Operands of a rule that name the template's elements by GUID are
    bound to the survey's own, derived copies included, or emptied. GUIDs of
    copies are hashes of survey, kind and name, so they stay the same across runs.
    The rolled rows keep the places of their original or template elements, and
    have ``operand_names`` with the name behind each operand that was bound.
    """
    key = _after(F.col("name"), F.col("survey")).alias("key")
    of_template = elements.where("dataset is not null").select(
        F.col("survey").alias("template"), "element", key, "dataset", "table_place", "place",
        F.col("guid").alias("template_guid"), F.col("attributes").alias("given"),
    )
    readable = elements.where("element = 'survey'").select("survey")
    pairs = templates.where("template <> survey").join(readable, "survey", "left_semi")
    pairs = pairs.join(readable.withColumnRenamed("survey", "template"), "template", "left_semi")

    # Original elements: a template listing a name twice gives its last one.
    last = of_template.where("dataset = 'ORG'").groupBy("template", "element", "key").agg(F.max_by("given", F.struct("table_place", "place")).alias("given"))
    kept = F.map_filter(
        "given",
        lambda k, _: F.when(F.col("element") == "table", ~k.isin(*OWN_TABLE_ATTRIBUTES)).otherwise(k.isin(*INHERITED_VARIABLE_ATTRIBUTES)),
    )
    own = elements.where("dataset = 'ORG'").select("*", key).join(pairs, "survey").join(last, ["template", "element", "key"], "left")
    own = own.withColumn("given", F.coalesce(kept, F.create_map().cast("map<string,string>")))
    merged = F.map_concat(F.map_filter("attributes", lambda k, _: ~F.map_contains_key("given", k)), "given")
    columns = ["survey", "template", "dataset", "element", "key", "table_place", "place", "guid", "attributes"]
    original = own.withColumn("attributes", merged).select(*columns)

    # Derived elements: copies under the survey's name.
    def renamed(k: Column, v: Column) -> Column:
        return F.when(k.isin(*NAMING_ATTRIBUTES), F.replace(v, F.col("template"), F.col("survey"))).otherwise(v)

    guid = stable_guid(F.lit("derived"), F.col("survey"), F.col("element"), F.col("key"))
    copies = of_template.where("dataset = 'SE'").join(pairs, "template").withColumn("guid", guid)
    copies = copies.withColumn("attributes", F.map_zip_with(F.transform_values("given", renamed), F.create_map(F.lit("GUID"), F.col("guid")), lambda k, a, b: F.coalesce(b, a)))
    rolled = original.union(copies.select(*columns)).withColumn("name", F.element_at("attributes", F.lit("name")))

    # Geography elements keep their GUIDs and can be operands too.
    geography = elements.where("dataset = 'Geo'").join(pairs, "survey").select("survey", "template", "element", key, "guid", "name")
    targets = rolled.select("survey", "template", "element", "key", "guid", "name").union(geography)
    targets = targets.groupBy("survey", "template", "element", "key").agg(F.min(F.struct("guid", "name")).alias("target"))
    known = of_template.select("template", "element", "key", F.col("template_guid").alias("field")).distinct()
    bound, unbound = _bind_operands(rolled, known, targets)
    return bound, unbound


def _bind_operands(rolled: DataFrame, known: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    at = ["survey", "dataset", "element", "table_place", "place"]
    fields = rolled.select(*at, "template", F.col("name").alias("of"), F.posexplode(F.split(F.element_at("attributes", F.lit("AggregationStr")), r"\|", -1)).alias("p", "field"))
    fields = fields.where("p > 0 and field <> ''")
    # The element kind of an operand is that of the template's element it names.
    operands = fields.join(known.withColumnRenamed("element", "kind"), ["template", "field"]).join(
        targets.withColumnRenamed("element", "kind"), ["survey", "template", "kind", "key"], "left"
    )
    pieces = operands.groupBy(*at).agg(
        F.map_from_entries(F.collect_set(F.struct("field", F.coalesce("target.guid", F.lit(""))))).alias("bound"),
        F.map_from_entries(F.collect_set(F.struct(F.coalesce("target.guid", F.lit("")), F.coalesce("target.name", F.lit(""))))).alias("operand_names"),
    )
    rule = F.split(F.element_at("attributes", F.lit("AggregationStr")), r"\|", -1)
    rebound = F.array_join(F.transform(rule, lambda f, i: F.when(i > 0, F.coalesce(F.element_at("bound", f), f)).otherwise(f)), "|")
    attributes = F.transform_values("attributes", lambda k, v: F.when((k == "AggregationStr") & F.col("bound").isNotNull(), rebound).otherwise(v))
    unbound = operands.where("target is null").select("survey", "dataset", F.col("of").alias("name"), F.col("field").alias("operand"), F.col("key").alias("wanted"))
    return rolled.join(pieces, at, "left").withColumn("attributes", attributes).drop("bound", "key"), unbound.distinct()


def attribute_rows(rolled: DataFrame) -> DataFrame:
    """``survey, dataset, element, name, attribute, value`` for all attributes but GUIDs; operands that were bound appear by name."""
    rows = rolled.select("survey", "dataset", "element", "name", "operand_names", F.explode("attributes").alias("attribute", "value"))
    by_name = F.array_join(
        F.transform(F.split("value", r"\|", -1), lambda f, i: F.when(i > 0, F.coalesce(F.element_at("operand_names", f), f)).otherwise(f)), "|"
    )
    value = F.when((F.col("attribute") == "AggregationStr") & F.col("operand_names").isNotNull(), by_name).otherwise(F.col("value"))
    return rows.where("attribute <> 'GUID'").select("survey", "dataset", "element", "name", "attribute", value.alias("value"))


def display_names(elements: DataFrame, templates: DataFrame) -> DataFrame:
    """``survey, display_name``: the template's display name with the survey's own year."""
    read = elements.where("element = 'survey'").select(
        "survey", *[F.element_at("attributes", F.lit(a)).alias(c) for a, c in (("DisplayName", "shown"), ("year", "year"))]
    )
    given = read.select(F.col("survey").alias("template"), F.col("shown").alias("given"), F.col("year").alias("given_year"))
    rows = read.join(templates, "survey").join(given, "template")
    return rows.select("survey", year_display_name(F.col("given"), F.col("year"), F.col("given_year")).alias("display_name"))


def write_elements(documents: DataFrame, rolled: DataFrame, names: DataFrame) -> DataFrame:
    """``survey, document``: each document with its rolled elements and display name in place of its own.

    What is not a table or variable of the original and derived datasets stays as it is.
    """
    element = F.struct("table_place", "place", "dataset", "element", "attributes")
    per_survey = rolled.groupBy("survey").agg(F.collect_list(element).alias("elements"))  # as long as one catalog
    rows = documents.select("survey", "document").join(per_survey, "survey").join(names, "survey", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [_rewritten(*row) for row in zip(batch["document"], batch["elements"], batch["display_name"])]
            yield pd.DataFrame({"survey": batch["survey"], "document": texts})

    return rows.mapInPandas(write, "survey string, document string")


def _rewritten(document: str, elements: list, display_name: str | None) -> str:
    root = _parse(document)
    if display_name is not None:
        root.set("DisplayName", display_name)
    datasets = _datasets(root)
    if "SE" not in datasets:
        parent = root.find("SurveyDatasets")
        parent = ElementTree.SubElement(root, "SurveyDatasets") if parent is None else parent
        datasets["SE"] = ElementTree.SubElement(parent, "SurveyDataset", {"abbreviation": "SE"})
    derived = datasets["SE"]
    for tables in derived.findall("tables"):
        derived.remove(tables)
    derived = ElementTree.SubElement(derived, "tables")
    originals = [[t, *t.iter("variable")] for t in datasets["ORG"].iter("table")] if "ORG" in datasets else []
    for e in sorted(elements, key=lambda e: (e["table_place"], e["place"])):
        attributes = dict(e["attributes"])
        if e["dataset"] == "ORG":
            at = originals[e["table_place"] - 1][e["place"]]
            at.attrib.update(attributes)
        else:
            parent = derived if e["element"] == "table" else derived[-1]
            ElementTree.SubElement(parent, e["element"], attributes)
    return ElementTree.tostring(root, encoding="unicode")
