"""Register tabulations: approximations against exact counts, and small hand-made cases."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from areastats.operators import register
from areastats.plans import register_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_persons_within_bounds(spark, folder):
    est = register_jobs.approx_distinct_persons(spark, folder)
    exact = spark.read.parquet(f"{folder}/residents.parquet").groupBy("year", "municipality_code").agg(
        F.count_distinct("person_id").alias("exact")
    )
    rows = est.join(exact, ["year", "municipality_code"], "full").collect()
    assert rows
    for r in rows:
        assert r["est_persons"] is not None and r["exact"] is not None
        if r["exact"] <= 100:
            assert r["est_persons"] == r["exact"]
        else:
            assert abs(r["est_persons"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_median_age_rank_within_one_percent(spark, folder):
    got = register_jobs.approx_median_age(spark, folder)
    records = register_jobs.dedupe_register_records(spark, folder).filter(F.col("age").isNotNull())
    ages = records.groupBy("year", "municipality_code").agg(F.sort_array(F.collect_list("age")).alias("ages"))
    for r in got.join(ages, ["year", "municipality_code"]).collect():
        a = r["ages"]
        n = len(a)
        assert r["n"] == n
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, x in enumerate(a) if x == r["median_age"]]
        assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_hand_made_records(spark):
    # Made-up register records for the test: a repeated record, padded and
    # lower-case sex codes, an unknown age and a late registration.
    rows = [
        (1, 10, 2020, "00010100001", 5, "H", "Misma comunidad", 1.5, "2019-05-01 00:00:00"),
        (1, 10, 2020, "00010100001", 5, "H", "Misma comunidad", 1.5, "2019-05-01 00:00:00"),
        (2, 11, 2020, "00010100001", 40, " m ", "Extranjero - Europa", 2.0, "2020-03-01 00:00:00"),
        (3, 12, 2020, "00010100001", None, "M", " EXTRANJERO - ÁFRICA", 1.0, "2018-01-01 00:00:00"),
        (4, 13, 2020, "00010100001", 70, None, None, 1.0, "2017-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(
        rows,
        "record_id bigint, person_id bigint, year int, municipality_code string, age int, sex string, "
        "birth_place string, weight double, registered_at string",
    ).withColumn("registered_at", F.to_timestamp_ntz("registered_at"))
    records = register.dedupe_records(df)
    assert records.count() == 4
    ages = register.age_structure(records).first()
    assert (ages["under_18"], ages["age_35_64"], ages["age_65_plus"], ages["unknown_age"]) == (1, 1, 1, 1)
    assert ages["mean_age"] == pytest.approx((5.5 + 40.5 + 70.5) / 3)
    sex = register.sex_ratio(records).first()
    assert (sex["men"], sex["women"], sex["women_per_100_men"]) == (1, 2, 200.0)
    share = register.foreign_born_share(records).first()
    assert (share["known"], share["abroad"]) == (3, 2)
    assert share["weighted_share"] == pytest.approx(3.0 / 4.5)
    late = register.late_registrations(records).first()
    assert (late["records"], late["late_records"], late["max_days_late"]) == (4, 1, 60)
    top = register.top_birth_place(records).first()
    # Three groups of one person each: the tie goes to the smallest name.
    assert (top["birth_place"], top["persons"]) == ("extranjero - europa", 1)


def test_cube_computes_subtotals_within_each_area(spark):
    cols = ("record_id long, year int, municipality_code string, tract_code string, sex string, age int, "
            "nationality string, birth_place string, weight double")
    # Made-up register records for the test, one of them repeated.
    rows = [
        (1, 2020, "00010100100", "0001010010000001", " h", 10, "ES", "Misma comunidad", 1.0),
        (1, 2020, "00010100100", "0001010010000001", " h", 10, "ES", "Misma comunidad", 1.0),
        (2, 2020, "00010100100", None, "M", None, "FR", "Extranjero UE", 2.0),
        (3, 2020, "00010100200", "0001010020000001", "x", 70, "ES", None, 0.5),
    ]
    cube = register.cube_by_area(spark.createDataFrame(rows, cols), [("SL010", 2), ("SL050", 11), ("SL140", 16)])
    # Sixteen rows for every count would otherwise be held and shuffled.
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    got = {(r["fips"], r["sex"], r["age_group"], r["nationality"], r["born"]): (r["persons"], r["weighted_persons"]) for r in cube.collect()}
    traits = {
        1: ("H", "under 18", "Spanish", "Spain"), 2: ("M", "unknown", "foreign", "abroad"), 3: ("unknown", "65+", "Spanish", "unknown"),
    }
    areas = {1: ("00", "00010100100", "0001010010000001"), 2: ("00", "00010100100"), 3: ("00", "00010100200", "0001010020000001")}
    want = {}
    for record, weight in ((1, 1.0), (2, 2.0), (3, 0.5)):
        for fips in areas[record]:
            for key in itertools.product([fips], *[(t, "total") for t in traits[record]]):
                n, w = want.get(key, (0, 0.0))
                want[key] = (n + 1, w + weight)
    assert got == want
