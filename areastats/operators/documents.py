"""Catalog documents: one XML document per survey, in the publisher's catalog layout.

A document nests a survey's levels, the level bindings of each dataset, and
its tables and variables:

```
survey                     GUID name DisplayName year
  geoTypes/geoType*        GUID Name Label Indent Sumlev FipsCodeLength FipsCodePartialLength
  GeoSurveyDataset         abbreviation "Geo", with the level bindings
  SurveyDatasets/SurveyDataset*   GUID abbreviation name ("SE" derived, "ORG" original)
    datasets/dataset*      GeoTypeName GeoIdDbTableName DbTableNamePrefix DbPrimaryKey
    tables*/table*         table attributes, then its variable* elements
  Categories/string*
```

Attributes are text. Element order carries the order of levels, tables and
variables, so ``ord`` columns become positions on the way out and come back
from positions on the way in. Writing is a grouping by table and by survey
(sizes bounded by a catalog's design) and ``to_xml``; reading is Spark's XML
source with an explicit schema (so suffix ``001`` stays text) and ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from areastats.functions import stable_guid

# Catalog columns and the attribute names the catalog layout gives them.
TABLE_ATTRIBUTES = {
    "guid": "GUID",
    "name": "name",
    "title": "title",
    "title_wrapped": "titleWrapped",
    "db_table_suffix": "DbTableSuffix",
    "data_categories": "DataCategories",
    "percent_base_min": "PercentBaseMin",
    "universe": "universe",
    "visible": "Visible",
    "notes": "notes",
}
VARIABLE_ATTRIBUTES = {
    "guid": "GUID",
    "name": "name",
    "label": "label",
    "q_label": "qLabel",
    "indent": "indent",
    "data_type": "dataType",
    "formatting": "formatting",
    "agg_method": "aggMethod",
    "aggregation_str": "AggregationStr",
    "fr": "FR",
    "pn": "PN",
    "formula": "FormulaFunctionBodyCSharp",
    "bracket_from": "BracketFromVal",
    "bracket_to": "BracketToVal",
}
LEVEL_ATTRIBUTES = ("GUID", "Name", "Label", "Indent", "Sumlev", "FipsCodeLength", "FipsCodePartialLength")
BINDING_ATTRIBUTES = ("GeoTypeName", "GeoIdDbTableName", "DbTableNamePrefix", "DbPrimaryKey")
DATASETS = ("SE", "ORG")
DATASET_NAMES = {"SE": "Derived Tables", "ORG": "Original Tables", "Geo": "Geography Summary File"}


def _attrs(names) -> list[StructField]:
    return [StructField(f"_{n}", StringType()) for n in names]


def document_schema() -> StructType:
    """Schema of a catalog document read with row tag ``survey``; every attribute as text."""
    variable = StructType(_attrs(VARIABLE_ATTRIBUTES.values()))
    table = StructType(_attrs(TABLE_ATTRIBUTES.values()) + [StructField("variable", ArrayType(variable))])
    bindings = StructType([StructField("dataset", ArrayType(StructType(_attrs(BINDING_ATTRIBUTES))))])
    dataset_fields = _attrs(("GUID", "abbreviation", "name")) + [
        StructField("datasets", bindings),
        StructField("tables", ArrayType(StructType([StructField("table", ArrayType(table))]))),
    ]
    return StructType(
        _attrs(("GUID", "name", "DisplayName", "year"))
        + [
            StructField("geoTypes", StructType([StructField("geoType", ArrayType(StructType(_attrs(LEVEL_ATTRIBUTES))))])),
            StructField("GeoSurveyDataset", StructType(dataset_fields)),
            StructField(
                "SurveyDatasets", StructType([StructField("SurveyDataset", ArrayType(StructType(dataset_fields)))])
            ),
            StructField("Categories", StructType([StructField("string", ArrayType(StringType()))])),
        ]
    )


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _present(df: DataFrame, mapping: dict[str, str]) -> list[Column]:
    return [_text(c).alias(f"_{a}") for c, a in mapping.items() if c in df.columns]


def nested_documents(
    tables: DataFrame,
    variables: DataFrame,
    levels: DataFrame,
    bindings: DataFrame | None = None,
    surveys: DataFrame | None = None,
) -> DataFrame:
    """``(survey, body)``: each survey's catalog as a struct in the document layout.

    ``levels`` are ``(project, ord, sumlev, label, indent, code_len,
    part_len)`` rows; ``bindings`` ``(project, sumlev, table_prefix,
    anchor_table, key_columns)``; ``surveys`` ``(survey, display_name)``.
    Every survey of the tables or variables gets a document.
    """
    var_cols = _present(variables, VARIABLE_ATTRIBUTES)
    per_table = variables.groupBy("survey", "dataset", F.col("table_name").alias("name")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("ord").alias("o"), F.struct(*var_cols).alias("v")))),
            lambda x: x["v"],
        ).alias("variable")
    )
    tab = tables.join(per_table, ["survey", "dataset", "name"], "left")
    tab_struct = F.struct(*_present(tab, TABLE_ATTRIBUTES), F.col("variable"))
    per_dataset = tab.groupBy("survey", "dataset").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("ord").alias("o"), tab_struct.alias("t")))),
            lambda x: F.struct(F.array(x["t"]).alias("table")),
        ).alias("tables")
    )
    ids = tables.select("survey").union(variables.select("survey")).distinct()
    lv = levels.select(F.col("project").alias("survey"), "ord", "sumlev", "label", "indent", "code_len", "part_len")
    geo_types = lv.groupBy("survey").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("ord", "sumlev", "label", "indent", "code_len", "part_len"))),
            lambda x: F.struct(
                stable_guid(F.lit("level"), x["sumlev"], x["label"]).alias("_GUID"),
                x["sumlev"].alias("_Name"),
                x["label"].alias("_Label"),
                x["indent"].cast("string").alias("_Indent"),
                F.regexp_replace(x["sumlev"], "^SL", "").alias("_Sumlev"),
                x["code_len"].cast("string").alias("_FipsCodeLength"),
                x["part_len"].cast("string").alias("_FipsCodePartialLength"),
            ),
        ).alias("geoType")
    )
    doc = ids.join(geo_types, "survey", "left")
    if bindings is not None:
        ordered = bindings.join(lv.select("survey", "sumlev", "ord"), (bindings["project"] == lv["survey"]) & (bindings["sumlev"] == lv["sumlev"]), "left")
        b = ordered.groupBy(bindings["project"].alias("survey")).agg(
            F.transform(
                F.sort_array(
                    F.collect_list(
                        F.struct(
                            F.col("ord").alias("o"),
                            bindings["sumlev"].alias("_GeoTypeName"),
                            F.col("anchor_table").alias("_GeoIdDbTableName"),
                            F.concat(F.col("table_prefix"), F.lit("_")).alias("_DbTableNamePrefix"),
                            F.array_join(F.transform("key_columns", lambda k: F.upper(k)), ",").alias("_DbPrimaryKey"),
                        )
                    )
                ),
                lambda x: x.dropFields("o"),
            ).alias("_bind")
        )
        doc = doc.join(b, "survey", "left")
    else:
        doc = doc.withColumn("_bind", F.lit(None).cast(document_schema()["GeoSurveyDataset"].dataType["datasets"].dataType["dataset"].dataType))
    for ds in DATASETS:
        d = per_dataset.filter(F.col("dataset") == ds).select("survey", F.col("tables").alias(f"_tables_{ds}"))
        doc = doc.join(d, "survey", "left")
    names = None
    if surveys is not None:
        names = surveys.select("survey", F.col("display_name").alias("_display"))
        doc = doc.join(names, "survey", "left")
    if "data_categories" in tables.columns:
        cats = tables.select("survey", F.explode(F.split("data_categories", ";")).alias("c")).filter(F.col("c") != "")
        cats = cats.groupBy("survey").agg(F.array_sort(F.collect_set("c")).alias("_cats"))
        doc = doc.join(cats, "survey", "left")
    else:
        doc = doc.withColumn("_cats", F.lit(None).cast("array<string>"))

    def dataset(abbreviation: str, tables_col: Column | None) -> Column:
        return F.struct(
            stable_guid(F.lit("dataset"), F.col("survey"), F.lit(abbreviation)).alias("_GUID"),
            F.lit(abbreviation).alias("_abbreviation"),
            F.lit(DATASET_NAMES[abbreviation]).alias("_name"),
            F.struct(F.col("_bind").alias("dataset")).alias("datasets"),
            (tables_col if tables_col is not None else F.lit(None).cast(document_schema()["GeoSurveyDataset"].dataType["tables"].dataType)).alias("tables"),
        )

    display = F.col("_display") if names is not None else F.col("survey")
    body = F.struct(
        stable_guid(F.lit("survey"), F.col("survey")).alias("_GUID"),
        F.col("survey").alias("_name"),
        F.coalesce(display, F.col("survey")).alias("_DisplayName"),
        F.regexp_extract("survey", r"(\d{4})$", 1).alias("_year"),
        F.struct(F.col("geoType")).alias("geoTypes"),
        dataset("Geo", None).alias("GeoSurveyDataset"),
        F.struct(F.array(*[dataset(ds, F.col(f"_tables_{ds}")) for ds in DATASETS]).alias("SurveyDataset")).alias("SurveyDatasets"),
        F.struct(F.col("_cats").alias("string")).alias("Categories"),
    )
    return doc.select("survey", body.alias("body"))


def catalog_documents(
    tables: DataFrame,
    variables: DataFrame,
    levels: DataFrame,
    bindings: DataFrame | None = None,
    surveys: DataFrame | None = None,
) -> DataFrame:
    """``(survey, document)``: each survey's catalog as XML text."""
    nested = nested_documents(tables, variables, levels, bindings, surveys)
    return nested.select("survey", F.to_xml("body", {"rowTag": "survey"}).alias("document"))


def read_documents(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Shred catalog documents under ``path`` into flat DataFrames.

    Returns ``surveys``, ``levels``, ``bindings``, ``tables`` and
    ``variables``; ``ord`` is the position of a level, table or variable in
    its document (from 1). Surrounding spaces in text are kept.
    """
    docs = (
        spark.read.format("xml")
        .option("rowTag", "survey")
        .option("ignoreSurroundingSpaces", False)
        .schema(document_schema())
        .load(path)
    )
    surveys = docs.select(
        F.col("_name").alias("survey"), F.col("_GUID").alias("guid"), F.col("_DisplayName").alias("display_name"),
        F.col("_year").alias("year"),
    )
    levels = docs.select(F.col("_name").alias("survey"), F.posexplode("geoTypes.geoType").alias("p", "g")).select(
        "survey", (F.col("p") + 1).alias("ord"), F.col("g._Name").alias("sumlev"), F.col("g._Label").alias("label"),
        F.col("g._Indent").cast("int").alias("indent"), F.col("g._FipsCodeLength").cast("int").alias("code_len"),
        F.col("g._FipsCodePartialLength").cast("int").alias("part_len"),
    )
    sets = docs.select(
        F.col("_name").alias("survey"),
        F.explode(F.concat(F.array("GeoSurveyDataset"), F.coalesce("SurveyDatasets.SurveyDataset", F.array()))).alias("d"),
    )
    bindings = sets.select("survey", F.col("d._abbreviation").alias("dataset"), F.explode("d.datasets.dataset").alias("b")).select(
        "survey", "dataset", F.col("b._GeoTypeName").alias("sumlev"), F.col("b._GeoIdDbTableName").alias("anchor_table"),
        F.regexp_replace("b._DbTableNamePrefix", "_$", "").alias("table_prefix"),
        F.transform(F.split("b._DbPrimaryKey", ","), lambda k: F.lower(k)).alias("key_columns"),
    )
    # Tables may sit in one wrapper each, all in one, or none.
    flat = sets.select(
        "survey", F.col("d._abbreviation").alias("dataset"),
        F.flatten(F.transform(F.coalesce("d.tables", F.array()), lambda w: F.coalesce(w["table"], F.array()))).alias("ts"),
    )
    tabs = flat.select("survey", "dataset", F.posexplode("ts").alias("p", "t"))
    tables = tabs.select(
        "survey", "dataset", (F.col("p") + 1).cast("int").alias("ord"),
        *[F.col(f"t._{a}").alias(c) for c, a in TABLE_ATTRIBUTES.items()],
    )
    variables = tabs.select("survey", "dataset", F.col("t._name").alias("table_name"), F.posexplode("t.variable").alias("p", "v")).select(
        "survey", "dataset", "table_name", (F.col("p") + 1).cast("int").alias("ord"),
        *[F.col(f"v._{a}").alias(c) for c, a in VARIABLE_ATTRIBUTES.items()],
    )
    return {"surveys": surveys, "levels": levels, "bindings": bindings, "tables": tables, "variables": variables}
