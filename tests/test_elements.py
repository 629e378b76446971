"""Catalog documents with open attributes: roll-forward, writing, and the graph of formulas. Documents are made up for the test."""

import glob

import pytest

from areastats.operators import elements, formulas
from areastats.plans import document_jobs

VARIABLE = '<variable GUID="{guid}" name="{name}" label="{label}" indent="{indent}" AggregationStr="{rule}" FormulaFunctionBodyCSharp="{formula}" BracketFromVal="7" Brandnew="&lt;{name}&gt;"/>'
TABLE = '<table GUID="{guid}" name="{name}" displayName="d-{name}" uniqueTableId="{name}" title="{title}" PaletteType="p" source="{title} &amp; co">{variables}</table>'


def variable(guid, name, label="", indent=0, rule="None", formula=""):
    return VARIABLE.format(guid=guid, name=name, label=label, indent=indent, rule=rule, formula=formula)


def table(guid, name, title, *variables):
    return TABLE.format(guid=guid, name=name, title=title, variables="".join(variables))


def survey(name, year, shown, original, derived):
    return (
        f'<survey name="{name}" year="{year}" DisplayName="{shown}" Extra="kept"><Description>text</Description><GeoSurveyDataset abbreviation="Geo"/>'
        f'<SurveyDatasets><SurveyDataset abbreviation="SE">{derived}</SurveyDataset>'
        f'<SurveyDataset abbreviation="ORG" Note="n">{original}</SurveyDataset></SurveyDatasets></survey>'
    )


TEMPLATE = survey(
    "AA2018", 2018, "Census 2018 (base 2011)",
    "<tables>" + table("t1", "AA2018_001", "People",
        variable("v1", "AA2018_001_V1", "All people", 1, "Add"),
        variable("v2", "AA2018_001_V2", "Density", 2, "Rate|v1|v9|1000"),
        variable("v9", "AA2018_001_V9", "Only here", 1, "Add")) + "</tables>",
    "<tables>" + table("s1", "AA2018_SE001", "Shares",
        variable("d1", "AA2018_SE001_D1", "Share", 0, "DivisionOfSums|v1|v2", "return AA2018_001_V1 / AA2018_001_V2;"),
        variable("d2", "AA2018_SE001_D2", "Share of share", 0, "DivisionOfSums|d1|d2|t1")) + "</tables>",
)
TARGET = survey(
    "AA2020", 2020, "",
    "<tables>" + table("u1", "AA2020_001", "", variable("w2", "AA2020_001_V2"), variable("w1", "AA2020_001_V1")) + "</tables><tables>"
    + table("u2", "AA2020_002", "Own", variable("w3", "AA2020_002_V1", "Stays", 3, "Add|w1")) + "</tables>",
    "<tables/>",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("catalogs"))
    rows = [
        ("AA2018", None, TEMPLATE), ("AA2020", "AA2018", TARGET), ("BB2018", "BB2017", TARGET),
        ("CC2018", "AA2018", "<survey><broken></survey>"), ("DD2018", "AA2018", None), ("EE2018", "CC2018", TARGET),
    ]
    spark.createDataFrame(rows, "survey string, template string, document string").write.parquet(f"{path}/catalog_documents.parquet")
    return path


def test_attributes_follow_the_template(spark, folder):
    rows = document_jobs.roll_forward_documents(spark, folder).collect()
    assert {r.survey for r in rows} == {"AA2020"}
    got = {(r.name, r.attribute): r.value for r in rows}
    assert len(got) == len(rows)
    assert got["AA2020_001", "title"] == "People" and got["AA2020_001", "source"] == "People & co"
    assert got["AA2020_001", "displayName"] == "d-AA2020_001"
    assert got["AA2020_001_V1", "label"] == "All people" and got["AA2020_001_V1", "Brandnew"] == "<AA2020_001_V1>"
    assert got["AA2020_001_V2", "AggregationStr"] == "Rate|AA2020_001_V1||1000"
    assert got["AA2020_002_V1", "AggregationStr"] == "Add|w1" and got["AA2020_002_V1", "label"] == "Stays"
    # Derived variables point to the copies of other derived ones, and to tables.
    assert got["AA2020_SE001_D2", "AggregationStr"] == "DivisionOfSums|AA2020_SE001_D1|AA2020_SE001_D2|AA2020_001"
    assert got["AA2020_SE001_D1", "FormulaFunctionBodyCSharp"] == "return AA2020_001_V1 / AA2020_001_V2;"
    assert not [r for r in rows if r.attribute == "GUID"]


def test_reports_name_what_was_left_out(spark, folder):
    unbound = document_jobs.unbound_document_operands(spark, folder).collect()
    assert [(r.survey, r.name, r.operand) for r in unbound] == [("AA2020", "AA2020_001_V2", "v9")]
    problems = {tuple(r) for r in document_jobs.unreadable_documents(spark, folder).collect()}
    assert problems == {
        ("CC2018", "unreadable"), ("DD2018", "unreadable"),
        ("BB2018", "template missing or unreadable"), ("EE2018", "template missing or unreadable"),
    }


def test_written_documents_hold_every_attribute(spark, folder, tmp_path):
    document_jobs.write_rolled_documents(spark, folder, str(tmp_path))
    (path,) = glob.glob(f"{tmp_path}/documents/survey=AA2020/part-*")
    text = open(path, encoding="utf-8").read()
    assert 'DisplayName="Census 2020 (base 2011)"' in text and 'Extra="kept"' in text and 'Note="n"' in text and "<Description>text" in text
    again = elements.read_elements(spark.createDataFrame([("AA2020", text)], "survey string, document string"))
    written = {(r.dataset, r.element, r.name): r.attributes for r in again.where("dataset in ('ORG', 'SE')").collect()}
    rolled, _ = document_jobs._rolled(spark, folder)
    assert written == {(r.dataset, r.element, r.name): r.attributes for r in rolled.collect()}
    # Operands of written rules are GUIDs of the same document.
    guids = {a["GUID"] for a in written.values()}
    assert set(written["SE", "variable", "AA2020_SE001_D2"]["AggregationStr"].split("|")[1:]) <= guids


def test_dependencies_follow_rules_formulas_and_circles(spark):
    document = survey("X", 2020, "", table("t", "X_1", "", variable("a", "X_1_A"), variable("b", "X_1_B", rule="Add|a")),
        table("s", "X_S", "",
            variable("c", "X_S_C", formula="return X_1_B+X_1_AB+_X_1_A;"),
            variable("d", "X_S_D", rule="Rate|c|e|100"),
            variable("e", "X_S_E", rule="Rate|d||7"),
            variable("f", "X_S_F", rule="Sum|t"),
            variable("g", "X_S_G.h", formula="X_S_G"),
            variable("i", "X_S_I", formula="(X_S_G.h)")))
    rows = elements.read_elements(spark.createDataFrame([("X", document), ("Y", "<"), ("Z", None)], "survey string, document string"))
    got = {(r.name[4:], r.depends_on[4:], r.distance) for r in formulas.all_uses(formulas.direct_uses(rows)).collect()}
    assert got == {
        ("B", "A", 1), ("C", "B", 1), ("C", "A", 2),
        ("D", "C", 1), ("D", "B", 2), ("D", "A", 3), ("D", "E", 1), ("D", "D", 2),
        ("E", "D", 1), ("E", "C", 2), ("E", "B", 3), ("E", "A", 4), ("E", "E", 2),
        ("F", "A", 1), ("F", "B", 1), ("I", "G.h", 1),
    }


def test_documents_without_any_element(spark):
    none = elements.read_elements(spark.createDataFrame([(None, None), ("A", ""), ("B", "<survey/>")], "survey string, document string"))
    assert [r.survey for r in none.collect()] == ["B"]
    assert formulas.all_uses(formulas.direct_uses(none)).count() == 0
