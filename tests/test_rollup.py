"""Roll-ups: hand-worked cases, the catalog-driven job and its rule checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.operators import rollup
from areastats.plans import rollup_jobs

LEVELS = [
    ("T", 1, "SL010", "Country", 2, 2, 0),
    ("T", 2, "SL030", "Region", 4, 2, 1),
    ("T", 3, "SL040", "Province", 6, 2, 2),
    ("T", 4, "SL050", "Municipality", 11, 5, 3),
]
LEVEL_SCHEMA = "project string, ord int, sumlev string, label string, code_len int, part_len int, indent int"


@pytest.fixture
def expanded(spark):
    # Made-up areas: two municipalities of one region, the hand-worked example.
    rows = spark.createDataFrame(
        [
            ("T", "F_1.csv", "00010100001", 100, 10.0, 2, 6, 2),
            ("T", "F_1.csv", "00010100002", None, None, None, None, None),
            ("T", "F_1.csv", "00010200003", 300, 5.0, 0, 0, 0),
        ],
        "project string, source_file string, geo string, pop bigint, km2 double, b1 bigint, b2 bigint, b3 bigint",
    )
    return rollup.expand_levels(rows, spark.createDataFrame(LEVELS, LEVEL_SCHEMA), "SL050")


def by_area(df, value):
    return {(r["sumlev"], r["fips"]): r[value] for r in df.collect()}


def test_sums_and_ratio_of_sums(expanded):
    sums = rollup.rollup_add(expanded, ["pop", "km2"], by_file=False)
    pop = by_area(sums.filter("measure = 'pop'"), "value")
    assert pop[("SL030", "0001")] == 400 and pop[("SL040", "000101")] == 100 and pop[("SL010", "00")] == 400
    # The area without data sums to NULL, not 0.
    assert pop[("SL050", "00010100002")] is None
    density = by_area(rollup.ratio_of_sums(expanded, "pop", "km2"), "ratio")
    assert density[("SL030", "0001")] == pytest.approx(400 / 15)  # not 35, the mean of the densities


def test_bracket_median(expanded):
    brackets = [rollup.Bracket("b1", 0, 10), rollup.Bracket("b2", 10, 20), rollup.Bracket("b3", 20, 30)]
    med = by_area(rollup.bracket_median(expanded, brackets), "median")
    # Counts 2, 6, 2: half is 5, reached in the second bracket, 3 of its 6 in.
    assert med[("SL050", "00010100001")] == pytest.approx(15.0)
    assert med[("SL050", "00010200003")] is None  # no households
    open_top = by_area(rollup.bracket_median(expanded, [rollup.Bracket("b1", 0, 10), rollup.Bracket("b2", 10, None)]), "median")
    assert open_top[("SL050", "00010100001")] == 10.0


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_catalog_rollup_rejects_arithmetic_on_text(spark, folder):
    with pytest.raises(rollup.RuleError):
        rollup_jobs.rollup_by_catalog(spark, folder, overrides={"pad_v23": "Add"})


def test_catalog_rollup_override_matches_the_density_job(spark, folder):
    cat = spark.read.parquet(f"{folder}/catalog_variables.parquet").filter(
        (F.col("survey") == "PAD2018") & (F.col("dataset") == "ORG")
    )
    guid = {r["name"].rsplit("_", 1)[1]: r["guid"] for r in cat.filter(F.col("name").rlike("_PAD_V[14]$")).collect()}
    rule = f"DivisionOfSums|{guid['V1']}|{guid['V4']}"
    got = rollup_jobs.rollup_by_catalog(spark, folder, overrides={"pad_v5": rule}).filter("measure = 'pad_v5'")
    want = rollup_jobs.rollup_density(spark, folder)
    a = {(r["project"], r["sumlev"], r["fips"]): r["value"] for r in got.collect()}
    b = {(r["project"], r["sumlev"], r["fips"]): r["density"] for r in want.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k]) for k in a)
    assert {r["rule"] for r in got.collect()} == {rule}


def test_catalog_rollup_keeps_non_additive_values_at_source_only(spark, folder):
    out = rollup_jobs.rollup_by_catalog(spark, folder)
    rules = {r["rule"] for r in out.filter("measure = 'pad_v5'").collect()}
    assert rules and not any(r == "Add" for r in rules if r)
    upper = out.filter("measure = 'pad_v5' AND sumlev != 'SL050' AND value IS NOT NULL")
    assert upper.count() == 0
    keys = ["project", "sumlev", "fips", "measure"]
    assert out.groupBy(*keys).count().filter("count > 1").count() == 0


def test_rollup_to_user_groups(spark):
    rows = spark.createDataFrame(
        [("T", "F_1.csv", "00010100001", 100, 10.0), ("T", "F_1.csv", "00010100002", 50, 5.0), ("T", "F_1.csv", "00020100003", 300, 5.0)],
        "project string, source_file string, geo string, pop bigint, km2 double",
    )
    # Made-up groups: a metro area across two regions, and one area alone.
    mapping = spark.createDataFrame(
        [("00010100001", "metro"), ("00020100003", "metro"), ("00010100002", "rural")], "fips string, group string"
    )
    grouped = rollup.expand_groups(rows, mapping, "METRO")
    sums = {(r["sumlev"], r["fips"]): r["value"] for r in rollup.rollup_add(grouped, ["pop"], by_file=False).collect()}
    assert sums == {("METRO", "metro"): 400.0, ("METRO", "rural"): 50.0}
    dens = {r["fips"]: r["ratio"] for r in rollup.ratio_of_sums(grouped, "pop", "km2").collect()}
    assert dens["metro"] == pytest.approx(400 / 15)


def test_only_missing_variables_take_the_template_rule(spark):
    rows = [("PAD2018", "Add"), ("PAD2019", None), ("PAD2020", "None")]
    variables = spark.createDataFrame(
        [(s, "ORG", f"{s}_001", 1, f"{s}_001_PAD_V1", f"guid-{s}", rule) for s, rule in rows],
        "survey string, dataset string, table_name string, ord int, name string, guid string, aggregation_str string",
    )
    projects = spark.createDataFrame([(s,) for s, _ in rows] + [("PAD2015",)], "project string")
    got = rollup.measure_rules(variables, projects, ["pad_v1"], "PAD2018")
    assert {r["project"]: r["rule"] for r in got.collect()} == {"PAD2018": "Add", "PAD2019": None, "PAD2020": "None", "PAD2015": "Add"}
