"""Derived variables in dependency order, and copies of derived tables, on a small catalog made up for the test."""

import pytest

from areastats.operators import catalog, derived

COLUMNS = (
    "survey string, dataset string, table_name string, ord int, guid string, name string, label string, "
    "aggregation_str string, formula string, bracket_from string, bracket_to string"
)


def org(n, label="", low=None, high=None):
    return ("A2018", "ORG", "A2018_1", n, f"v{n}", f"A2018_1_PAD_V{n}", label, "Add", None, low, high)


def se(n, rule, label="", formula=None):
    return ("A2018", "SE", "A2018_S", n, f"d{n}", f"A2018_S_D{n}", label, rule, formula, None, None)


CATALOG = [
    org(1, "People"), org(2, "Area"), org(3, "Size"), org(4, "Few", "0", "10"), org(5, "Many", "10", "0"), org(9, "Note"),
    se(1, "DivisionOfSums|d2|v2"),       # built on a later one
    se(2, "Rate|v1|v2|100", formula="A2018_1_PAD_V1 / A2018_1_PAD_V2"),
    se(3, "DivisionOfSums|d4|v1"), se(4, "Rate|v1|d3|2"),  # a circle
    se(5, "DivisionOfSums|d3|v1"),       # built on the circle
    se(6, "Median|x|v4|0|0|0"), se(7, "WeightedAvg|v1", "Size weighted"), se(8, "WeightedAvg|v1", "Nothing alike"),
    se(10, "Rate|v1|v9|100"), se(11, "Rate|v1"), se(12, None), se(13, "DivisionOfSums|gone|v1"), se(14, "DivisionOfSums|d12|v1"),
]


@pytest.fixture(scope="module")
def variables(spark):
    return spark.createDataFrame(CATALOG, COLUMNS)


@pytest.fixture(scope="module")
def rules(variables):
    return derived.read_derived(variables, "A2018", [f"pad_v{n}" for n in range(1, 6)])


def test_values_follow_the_order_of_dependencies(spark, rules):
    areas = spark.createDataFrame(
        [("a", 50, 10, 2.5, 6, 2), ("b", 50, 0, None, 1, 3), ("c", None, 10, 1.0, None, None)],
        "area string, pad_v1 long, pad_v2 long, pad_v3 double, pad_v4 long, pad_v5 long",
    )
    rows = derived.evaluate(areas.withColumns(derived.weighted_sums(rules)), ["area"], rules).collect()
    got = {(r.area, int(r.variable.split("_D")[1])): r.value for r in rows}
    assert len(got) == len(rows) == 3 * len(rules)
    assert got["a", 2] == 500 and got["a", 1] == 50
    assert got["a", 6] == pytest.approx(10 * 4 / 6) and got["b", 6] == 10 and got["c", 6] is None
    assert got["a", 7] == 2.5 and got["b", 7] is None and got["c", 7] is None
    assert got["b", 1] is None and got["b", 2] is None
    assert all(got["a", n] is None for n in (3, 4, 5, 8, 10, 11, 12, 13, 14))


def test_every_variable_without_a_value_is_reported(rules):
    reported = {name.split("_D")[1]: problem for name, _, problem in derived.problems(rules)}
    assert reported == {
        "3": "circular", "4": "circular", "5": "circular", "8": "no variable to average", "10": "unknown or text operand",
        "11": "missing operand", "12": "rule gives no value", "13": "unknown or text operand", "14": "built on a variable without a value",
    }


def test_copies_point_to_each_other(spark, variables):
    """Also on a second run, when the target already holds copies."""
    target = [("A2019", "ORG", "A2019_1", n, f"w{n}", f"A2019_1_PAD_V{n}", "", "Add", None, None, None) for n in (1, 2)]
    old = [("A2019", "SE", "A2019_S", 2, "old", "A2019_S_D2", "", "Add", None, None, None)]
    before = variables.union(spark.createDataFrame(target + old, COLUMNS))
    runs = []
    for _ in range(2):
        copies, _ = catalog.copy_derived(before, "A2018", ["A2019"])
        runs.append({r.name: (r.guid, r.aggregation_str, r.formula) for r in copies.collect()})
        before = catalog.replace_derived(before, copies, ["A2019"])
    assert runs[0] == runs[1]
    first, second = runs[0]["A2019_S_D1"], runs[0]["A2019_S_D2"]
    assert first[1] == f"DivisionOfSums|{second[0]}|w2"
    assert second[1:] == ("Rate|w1|w2|100", "A2019_1_PAD_V1 / A2019_1_PAD_V2")
