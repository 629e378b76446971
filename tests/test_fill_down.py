"""Ancestors by code order agree with ancestors by code prefix on a complete hierarchy."""

from __future__ import annotations

from pyspark.sql import functions as F

from areastats.operators import hierarchy
from areastats.operators.levels import clean_levels, collect_levels

from .conftest import rows_of


def test_fill_down_equals_prefix_joins_on_complete_hierarchy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    gaz = spark.read.parquet(f"{folder}/gazetteer.parquet")
    levels = clean_levels(spark.read.parquet(f"{folder}/geo_levels.parquet"))
    lv = levels.filter(F.col("project") == "PAD2018")
    ids = collect_levels(lv)
    # Keep a complete hierarchy: one row per code and every ancestor named.
    once = gaz.groupBy("fips").agg(F.count("*").alias("n")).filter("n = 1").select("fips")
    gaz = gaz.join(once, "fips", "left_semi")
    areas = hierarchy.gazetteer_at_levels(gaz, lv, "PAD2018").select("project", "sumlev", "fips", "name")
    full = hierarchy.attach_ancestors(areas, gaz, lv, ids)
    complete = F.lit(True)
    for lev in ids:
        p = lev.sumlev.lower()
        complete = complete & (F.col(f"{p}_fips").isNull() | F.col(f"{p}_name").isNotNull())
    gaz = gaz.join(full.filter(complete).select("fips"), "fips", "left_semi")
    areas = hierarchy.gazetteer_at_levels(gaz, lv, "PAD2018").select("project", "sumlev", "fips", "name")
    by_prefix = hierarchy.attach_ancestors(areas, gaz, lv, ids)
    by_order = hierarchy.fill_down_ancestors(gaz, levels, "PAD2018", partitions=7)
    cols = [c for c in by_order.columns]
    assert rows_of([r.asDict() for r in by_order.collect()], cols) == rows_of(
        [r.asDict() for r in by_prefix.select(*cols).collect()], cols
    )


def test_fill_down_gives_orphans_the_previous_branch(spark):
    levels = spark.createDataFrame(
        [("T", 1, "SL010", "C", 2, 2, 0), ("T", 2, "SL040", "P", 6, 4, 1), ("T", 3, "SL050", "M", 11, 5, 2)],
        "project string, ord int, sumlev string, label string, code_len int, part_len int, indent int",
    )
    # Made-up codes: municipality 00020000001 has no province row.
    gaz = spark.createDataFrame(
        [("00", "Root", "SL010", "C"), ("000100", "Prov1", "SL040", "P"), ("00010000001", "M1", "SL050", "M"),
         ("00020000001", "M2", "SL050", "M")],
        "fips string, name string, sumlev string, type string",
    )
    got = {r["fips"]: r["sl040_name"] for r in hierarchy.fill_down_ancestors(gaz, levels, "T", partitions=3).collect()}
    assert got == {"00": None, "000100": "Prov1", "00010000001": "Prov1", "00020000001": "Prov1"}
