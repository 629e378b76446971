"""Natural breaks: the solver against brute force, the Spark job, classes and intervals."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areastats.operators import breaks


def brute_force(values, counts, k):
    """Best breaks by trying every split of the sorted distinct values; ties to smaller breaks first."""
    order = np.argsort(values)
    v, c = np.asarray(values, float)[order], np.asarray(counts, float)[order]
    best = None
    for cuts in itertools.combinations(range(1, len(v)), k - 1):
        bounds = (0, *cuts, len(v))
        cost = 0.0
        for a, b in zip(bounds, bounds[1:]):
            w, x = c[a:b], v[a:b]
            mean = np.sum(w * x) / np.sum(w)
            cost += float(np.sum(w * (x - mean) ** 2))
        key = (round(cost, 9), [v[b - 1] for b in bounds[1:]])
        if best is None or key < best[0]:
            best = (key, [float(v[0])] + [float(v[b - 1]) for b in bounds[1:]])
    return best[1]


def test_worked_example():
    assert breaks.breaks_of_values(np.array([1, 2, 3, 10, 11, 12, 50, 52]), np.ones(8), 3) == [1, 3, 12, 52]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(-50, 200), min_size=4, max_size=11, unique=True),
    st.lists(st.integers(1, 5), min_size=11, max_size=11),
    st.integers(2, 4),
)
def test_solver_equals_brute_force(values, counts, k):
    if len(values) < k:
        return
    counts = counts[: len(values)]
    got = breaks.breaks_of_values(np.array(values, float), np.array(counts, float), k)
    assert got == brute_force(values, counts, k)


def test_spark_job_equals_brute_force_per_group(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b"):
        vals = rng.integers(0, 40, size=60)
        rows += [(g, float(x)) for x in vals]
    rows.append(("few", 1.0))  # fewer distinct values than classes: no rows
    df = spark.createDataFrame(rows, "g string, value double")
    out = breaks.natural_breaks(df, ["g"], k=3).orderBy("g", "class_no").collect()
    assert {r["g"] for r in out} == {"a", "b"}
    for g in ("a", "b"):
        vals = [x for gg, x in rows if gg == g]
        uniq, cnt = np.unique(vals, return_counts=True)
        want = brute_force(list(uniq), list(cnt), 3)
        got = [r for r in out if r["g"] == g]
        assert [r["hi"] for r in got] == [want[1], want[2], None]
        assert [r["lo"] for r in got] == [None, want[1], want[2]]
        assert not any(r["approximate"] for r in got)


def test_binned_path_is_flagged_and_close(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(100, 5, 3000), rng.normal(1000, 20, 3000), rng.normal(5000, 50, 3000)])
    df = spark.createDataFrame([("m", float(x)) for x in vals], "g string, value double")
    exact = breaks.natural_breaks(df, ["g"], k=3).orderBy("class_no").collect()
    approx = breaks.natural_breaks(df, ["g"], k=3, force_bins=True).orderBy("class_no").collect()
    assert all(r["approximate"] for r in approx)
    for e, a in zip(exact[:2], approx[:2]):
        assert a["hi"] == pytest.approx(e["hi"], rel=0.01)


def test_close_values_get_binned_classes(spark):
    df = spark.createDataFrame(
        [("close", 100_000.0 + i) for i in range(60)] + [("few", 1e9 + i) for i in range(11)], "g string, value double"
    )
    out = breaks.natural_breaks(df, ["g"], force_bins=True)
    assert {r["g"]: r["count"] for r in out.groupBy("g").count().collect()} == {"close": 11, "few": 11}


def test_classify_uses_open_ends(spark):
    cut = spark.createDataFrame(
        [("m", 1, None, 3.0), ("m", 2, 3.0, 12.0), ("m", 3, 12.0, None)], "g string, class_no int, lo double, hi double"
    )
    vals = spark.createDataFrame([("m", x) for x in (-5.0, 3.0, 3.5, 12.0, 99.0)], "g string, value double")
    got = {r["value"]: r["class_no"] for r in breaks.classify(vals, cut, ["g"]).collect()}
    assert got == {-5.0: 1, 3.0: 1, 3.5: 2, 12.0: 2, 99.0: 3}


def test_intervals_exact_and_legacy(spark):
    b = spark.createDataFrame([("m", i, v) for i, v in enumerate([1.0, 3.0, 12.0, 52.0])], "g string, i int, value double")
    exact = [(r["lo"], r["hi"]) for r in breaks.breaks_to_intervals(b, ["g"]).orderBy("class_no").collect()]
    assert exact == [(None, 3.0), (3.0, 12.0), (12.0, None)]
    legacy = [(r["lo"], r["hi"]) for r in breaks.breaks_to_intervals(b, ["g"], legacy=True).orderBy("class_no").collect()]
    assert legacy == [(1.0, 3.0), (3.0, 12.0), (12.0, 52.0), (52.0, None)]


def test_set_names_are_title_cased(spark):
    df = spark.createDataFrame([("PAD2018", "pad_v12")], "p string, m string")
    assert df.select(breaks.set_name("p", "m")).first()[0] == "cutpoints_PAD2018_Pad_V12"


def test_published_cutpoints_have_eleven_classes(spark, data_root):
    from areastats.plans import breaks_jobs

    out = breaks_jobs.publish_cutpoints(spark, f"{data_root}/sf0.01")
    per_set = out.groupBy("project", "source_file", "set_name").agg(F.count("*").alias("n"), F.min("class_no"), F.max("class_no"))
    assert per_set.filter("n != 11").count() == 0
    # Class bounds increase within a set.
    bad = out.filter("lo IS NOT NULL AND hi IS NOT NULL AND lo >= hi")
    assert bad.count() == 0


def test_one_huge_value_does_not_hide_the_best_classes():
    v = np.append(np.arange(1.0, 61.0), 54_000_000.0)
    ends = breaks.solve_breaks(np.ones(61), v, np.zeros(61), 11)
    assert v[ends].tolist() == [6, 12, 18, 24, 30, 36, 42, 48, 54, 60, 54_000_000]


@pytest.mark.parametrize("outlier", [5_400_000_000, 54_000_000_000, 1e15])
def test_a_huge_value_does_not_blur_narrow_classes(outlier):
    values = np.array([*range(1, 61), outlier], float)
    got = breaks.breaks_of_values(values, np.ones(61), 11)
    assert got == [1.0, *range(6, 61, 6), outlier]
