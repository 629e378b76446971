"""The load on a hand-worked hierarchy: matching, padding, ancestors, names and audit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.operators import hierarchy, load
from areastats.operators.levels import collect_levels
from areastats.sources.tables import Tables

LEVELS = [
    ("T2000", 1, "SL010", "Country", 2, 2, 0),
    ("T2000", 2, "SL030", "Region", 4, 2, 1),
    ("T2000", 3, "SL040", "Province", 6, 2, 2),
    ("T2000", 4, "SL050", "Municipality", 11, 5, 3),
]
# Made-up places for the test.
GAZETTEER = [
    ("00", "Country", "SL010", "Country"),
    ("0001", "North", "SL030", "Region"),
    ("000101", "NAVARRA", "SL040", "Province"),
    ("00010100001", "Alfa", "SL050", "Municipality"),
    ("00010100002", "Beta", "SL050", "Municipality"),
    ("000102", "Coast", "SL040", "Province"),
    ("00010200003", "Gamma", "SL050", "Municipality"),
    ("00099900004", "Lost", "SL050", "Municipality"),  # its province is not listed
]
FACTS = [
    ("T2000", "T_Tabla1.csv", "2000-01-01 00:00:00", "00010100001", "SL050", 100, 10.0),
    ("T2000", "T_Tabla1.csv", "2000-01-01 00:00:00", "00010200003", "SL050", 300, 5.0),
    ("T2000", "T_Tabla1.csv", "2000-01-01 00:00:00", "99999999999", "SL050", 7, 1.0),
]


@pytest.fixture
def inputs(spark):
    from pyspark.sql import functions as F

    levels = spark.createDataFrame(
        LEVELS, "project string, ord int, sumlev string, label string, code_len int, part_len int, indent int"
    )
    gaz = spark.createDataFrame(GAZETTEER, "fips string, name string, sumlev string, type string")
    cov = spark.createDataFrame([("T", lab) for lab in ("Country", "Region", "Province", "Municipality")], "dataset string, label string")
    facts = spark.createDataFrame(
        FACTS, "project string, source_file string, delivered_at string, geo string, sumlev string, pad_v1 bigint, pad_v4 double"
    ).withColumn("delivered_at", F.to_timestamp_ntz("delivered_at"))
    manifest = spark.createDataFrame(
        [("T2000", 2, "T_Tabla1.csv", "Population", "POP")],
        "project string, line int, filename string, name string, datacategories string",
    )
    return facts, gaz, cov, levels, manifest


def test_conform_pads_and_names(spark, inputs):
    facts, gaz, cov, levels, manifest = inputs
    out = load.conform(facts, gaz, cov, levels, collect_levels(levels), manifest)
    rows = {r["fips"]: r for r in out.collect()}
    assert len(rows) == 8  # every covered area once; the unknown code is dropped
    assert sum(r["pad_v1"] is None for r in rows.values()) == 6
    alfa = rows["00010100001"]
    assert (alfa["sl010_fips"], alfa["sl030_fips"], alfa["sl040_fips"], alfa["sl050_fips"]) == ("00", "01", "01", "00001")
    assert alfa["qname"] == "Alfa, NAVARRA, North, Country"
    assert alfa["table_suffix"] == "005"
    north = rows["0001"]
    assert north["sl040_fips"] is None and north["qname"] == "North, Country"
    lost = rows["00099900004"]
    # The missing province gives a segment but no name; the name is skipped in qname.
    assert lost["sl040_fips"] == "99" and lost["sl040_name"] is None
    assert lost["qname"] == "Lost, Country"


def test_audit_counts(spark, inputs):
    facts, gaz, cov, levels, _ = inputs
    a = load.load_audit(facts, gaz, cov, levels).first()
    assert (a["input_rows"], a["matched_rows"], a["rejected_rows"], a["fanout_rows"], a["padded_rows"]) == (3, 2, 1, 0, 6)
    q = load.quarantine(facts, gaz, cov, levels).collect()
    assert [(r["geo"], r["reason"]) for r in q] == [("99999999999", "unknown_code")]


def test_orphans(spark, inputs):
    _, gaz, _, levels, _ = inputs
    got = [(r["fips"], r["parent_code"]) for r in hierarchy.orphan_areas(gaz, levels, "T2000").collect()]
    assert got == [("00099900004", "000999")]
    # Orders need not be consecutive.
    apart = levels.withColumn("ord", F.col("ord") * 10)
    assert [r["fips"] for r in hierarchy.orphan_areas(gaz, apart, "T2000").collect()] == ["00099900004"]


def test_dataset_without_coverage_stops_the_load(spark, inputs):
    facts, gaz, cov, levels, manifest = inputs
    other = facts.withColumn("source_file", facts["source_file"].substr(2, 100))  # dataset "_Tabla1.csv" prefix ""
    with pytest.raises(hierarchy.CoverageError):
        load.conform(other, gaz, cov, levels, collect_levels(levels), manifest)


def test_repair_pads_lost_zeros(spark, inputs):
    from pyspark.sql import functions as F

    facts, gaz, _, levels, _ = inputs
    broken = facts.withColumn("geo", F.when(F.col("geo") == "00010100001", F.lit(" 10100001")).otherwise(F.col("geo")))
    got = [(r["geo"], r["repaired_geo"], r["sumlev"]) for r in load.repair_codes(broken, gaz, levels).collect()]
    assert got == [(" 10100001", "00010100001", "SL050")]


def test_a_hot_unknown_code_is_dropped_before_the_shuffle(spark, inputs):
    from pyspark.sql import functions as F

    facts, gaz, cov, levels, manifest = inputs
    # Made-up dirty delivery: one unknown code repeated in most rows.
    hot = facts.filter(F.col("geo") == "99999999999").withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(300))))
    hot = hot.select(*facts.columns)
    skewed = facts.unionByName(hot)
    out = load.conform(skewed, gaz, cov, levels, collect_levels(levels), manifest)
    assert out.count() == 8
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan


def test_a_hot_valid_code_is_split_over_tasks(spark, inputs, tmp_path):
    facts, gaz, cov, levels, manifest = inputs
    # Made-up delivery: most rows are about one area.
    many = spark.range(200_000).select(F.lit("00010100001").alias("geo"), F.col("id").alias("pad_v1"))
    rest = facts.drop("geo", "pad_v1").limit(1)
    many.crossJoin(rest).select(*facts.columns).unionByName(facts).write.parquet(f"{tmp_path}/facts")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = load.conform(spark.read.parquet(f"{tmp_path}/facts"), gaz, cov, levels, collect_levels(levels), manifest)
        assert len(out.collect()) == 200_008
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_rows_of_a_dataset_without_coverage_are_quarantined(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    renamed = t["area_facts"].where("project = 'PAD2018'").withColumn("source_file", F.lit("NEW_Tabla1.csv"))
    rows = load.quarantine(renamed, t["gazetteer"], t["geo_coverage"], t["geo_levels"])
    assert rows.count() == renamed.count()
