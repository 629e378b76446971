"""Column functions and small configuration operators, on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.functions import acronym, pad_code, parse_rule, repair_mojibake, stable_guid, title_case
from areastats.operators import catalog, hierarchy, load
from areastats.operators.levels import level_key_columns


def one(spark, expr, *values, schema="a string"):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr).collect()]


def test_pad_code_never_shortens(spark):
    assert one(spark, pad_code("a", 4), "1", "12345", " 7") == ["0001", "12345", "00 7"]


def test_acronyms(spark):
    got = one(spark, acronym("a"), "Province", "Census Tract (2011)", "COMUNIDAD AUTONOMA", " Region. ", "País")
    assert got == ["PROVINCE", "CT2", "CA", "REGION", "PAÍS"]


def test_title_case_like_python(spark):
    words = ["pad_v12", "hello world", "o'neil-smith", "ÁREA total", "x1y"]
    assert one(spark, title_case("a"), *words) == [w.title() for w in words]


def test_repair_of_broken_text_is_idempotent(spark):
    got = one(spark, repair_mojibake("a"), "PoblaciÃ³n", "Ã¡rea Ã±u Ãºltimo cafÃ©", None, "Ã­ntegro")
    assert got == ["Población", "área ñu último café", None, "Ã­ntegro"]
    twice = one(spark, repair_mojibake(repair_mojibake("a")), "PoblaciÃ³n")
    assert twice == ["Población"]


def test_stable_guid_shape_and_stability(spark):
    a = one(spark, stable_guid(F.lit("variable"), "a"), "PAD2018_005_PAD_V1", "PAD2018_005_PAD_V2")
    b = one(spark, stable_guid(F.lit("variable"), "a"), "PAD2018_005_PAD_V1")
    assert a[0] == b[0] and a[0] != a[1]
    assert [len(p) for p in a[0].split("-")] == [8, 4, 4, 4, 12]


def test_rule_parsing(spark):
    rules = ["Add", "None", "Rate|||100000", "DivisionOfSums|g1|g2", "Rate|g1|g2|100", "WeightedAvg|w", "Median|a|ref|b||d", None]
    got = spark.createDataFrame([(r,) for r in rules], "a string").select(parse_rule("a").alias("r")).collect()
    parsed = [(r.r.kind, list(r.r.operands), r.r.multiplier, list(r.r.extra)) for r in got]
    assert parsed == [
        ("Add", [], None, []),
        ("None", [], None, []),
        ("Rate", [], 100000.0, []),
        ("DivisionOfSums", ["g1", "g2"], None, []),
        ("Rate", ["g1", "g2"], 100.0, []),
        ("WeightedAvg", ["w"], None, []),
        ("Median", ["ref"], None, ["a", "b", "", "d"]),
        (None, [], None, []),
    ]


def test_table_numbers_keep_gaps_for_missing_files(spark):
    manifest = spark.createDataFrame(
        [("P", 2, "P_a.csv", "A", "X"), ("P", 3, "P_b.csv", "B", "X"), ("P", 4, "P_c.csv", "C", "X")],
        "project string, line int, filename string, name string, datacategories string",
    )
    got = {r["filename"]: r["table_suffix"] for r in load.number_tables(manifest).collect()}
    assert got == {"P_a.csv": "005", "P_b.csv": "006", "P_c.csv": "007"}
    delivered = spark.createDataFrame([("P", "P_a.csv"), ("P", "P_c.csv")], "project string, filename string")
    kept = load.number_tables(manifest).join(delivered, ["project", "filename"], "left_semi")
    assert sorted(r["table_suffix"] for r in kept.collect()) == ["005", "007"]


def test_key_columns_skip_sibling_levels(spark):
    levels = spark.createDataFrame(
        [
            ("P", 1, "SL010", "Country", 2, 2, 0),
            ("P", 2, "SL030", "Region", 4, 2, 1),
            ("P", 3, "SL040", "Province", 6, 2, 2),
            ("P", 4, "SL045", "Island", 6, 2, 2),
            ("P", 5, "SL050", "Municipality", 11, 5, 3),
        ],
        "project string, ord int, sumlev string, label string, code_len int, part_len int, indent int",
    )
    got = {r["sumlev"]: list(r["key_columns"]) for r in level_key_columns(levels).collect()}
    assert got["SL040"] == ["sl010_fips", "sl030_fips", "sl040_fips"]
    assert got["SL050"] == ["sl010_fips", "sl030_fips", "sl045_fips", "sl050_fips"]
    assert got["SL010"] == ["sl010_fips"]


def test_coverage_is_required(spark):
    gaz = spark.createDataFrame([("00", "Country", "SL010", "PAIS")], "fips string, name string, sumlev string, type string")
    cov = spark.createDataFrame([("PAD", "PAIS")], "dataset string, label string")
    assert hierarchy.covered_areas(gaz, cov, ["PAD"]).count() == 1
    with pytest.raises(hierarchy.CoverageError):
        hierarchy.covered_areas(gaz, cov, ["REN"])


def test_display_name_takes_the_year(spark):
    surveys = spark.createDataFrame(
        [("POP2011", "Census 2011"), ("POP2016", None), ("POP1990", None)], "survey string, display_name string"
    )
    got = {r["survey"]: r["display_name"] for r in catalog.inherit_display_names(surveys, "POP2011").collect()}
    assert got == {"POP2011": "Census 2011", "POP2016": "Census 2016", "POP1990": "Census 1990"}
    plain = spark.createDataFrame([("POP2011", "Census"), ("POP2016", None)], "survey string, display_name string")
    got = {r["survey"]: r["display_name"] for r in catalog.inherit_display_names(plain, "POP2011").collect()}
    assert got["POP2016"] == "Census 2016"


def test_display_names_fall_back_to_the_template(spark):
    tables = spark.createDataFrame([("POP2011",), ("POP2016",), ("POP2021",)], "survey string")
    variables = spark.createDataFrame([], "survey string")
    # Made-up relabelling sheet: the template and one other survey have rows.
    sheet = spark.createDataFrame(
        [("POP2011", "Census 2011", 0), ("POP2021", "Census 2021 (draft)", 1), ("POP2021", "Other", 2)],
        "survey_id string, project_name string, ord long",
    )
    got = {r["survey"]: r["display_name"] for r in catalog.display_names(tables, variables, sheet, "POP2011").collect()}
    assert got == {"POP2011": "Census 2011", "POP2016": "Census 2016", "POP2021": "Census 2021 (draft)"}
