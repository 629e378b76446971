"""Readers of raw files: each reads back what the test wrote from the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from areastats.sources.files import header_name, read_coverage, read_fact_files, read_gazetteer, read_sheet


def test_header_names():
    assert [header_name(h) for h in ["Color palette", " Type of map", "Project", "name_variable"]] == [
        "color_palette", "type_of_map", "project", "name_variable",
    ]


def test_fact_files_round_trip(spark, data_root, tmp_path):
    facts = spark.read.parquet(f"{data_root}/sf0.001/area_facts.parquet").filter(F.col("project") == "PAD2018")
    files = []
    for name, lo, hi in [("PAD_Tabla1.csv", 1, 5), ("PAD_Tabla2.csv", 6, 11)]:
        part = facts.filter(F.col("source_file") == name)
        out = tmp_path / name
        cols = [F.col("geo").alias("Geo"), F.col("sumlev").alias("SUMLEV")]
        cols += [F.col(f"pad_v{n}").alias(f"PAD_V{n}") for n in range(lo, hi + 1)]
        part.select(*cols).coalesce(1).write.option("header", True).csv(str(out))
        files.append(("PAD2018", str(out)))
    got = read_fact_files(spark, files)
    assert got.columns[:5] == ["project", "source_file", "delivered_at", "geo", "sumlev"]
    assert got.columns[5:] == [f"pad_v{n}" for n in range(1, 12)]
    types = dict(got.dtypes)
    assert types["geo"] == "string" and types["pad_v1"] in ("int", "bigint") and types["pad_v4"] == "double"
    # Codes keep their leading zeros.
    assert got.filter(F.col("geo").startswith("0")).count() > 0
    want = facts.filter(F.col("source_file").isin("PAD_Tabla1.csv", "PAD_Tabla2.csv"))
    assert got.count() == want.count()
    assert {r["source_file"] for r in got.select("source_file").distinct().collect()} == {"PAD_Tabla1.csv", "PAD_Tabla2.csv"}
    a = got.groupBy().agg(F.sum("pad_v1"), F.sum("pad_v6")).first()
    b = want.groupBy().agg(F.sum("pad_v1"), F.sum("pad_v6")).first()
    assert tuple(a) == tuple(b)


def test_gazetteer_by_position_and_coverage(spark, tmp_path):
    # Made-up gazetteer rows with the code and name under other headers.
    g = tmp_path / "gaz.csv"
    g.write_text("CODE,NOMBRE,SUMLEV,TYPE\n00,Total,SL010,PAIS\n0001,\"Norte, el\",SL030,COMUNIDAD AUTONOMA\n", encoding="utf-8")
    got = [tuple(r) for r in read_gazetteer(spark, str(g)).collect()]
    assert got == [("00", "Total", "SL010", "PAIS"), ("0001", "Norte, el", "SL030", "COMUNIDAD AUTONOMA")]
    c = tmp_path / "cov.txt"
    c.write_text("PAD,PAIS\nPAD,PROVINCIA\n", encoding="utf-8")
    assert [tuple(r) for r in read_coverage(spark, str(c)).collect()] == [("PAD", "PAIS"), ("PAD", "PROVINCIA")]


def test_latin1_sheet_keeps_order(spark, tmp_path):
    folder = tmp_path / "sheets"
    folder.mkdir()
    # A made-up settings sheet in Latin-1.
    (folder / "a.csv").write_bytes(
        "Project,variable,name_variable,Color palette,Type of map\nPAD2018,PAD_V1,Población,grey scale,Bubbles\nPAD2018,PAD_V5,,orange red,\n".encode("latin-1")
    )
    (folder / "notes.txt").write_text("ignored", encoding="utf-8")
    rows = read_sheet(spark, str(folder)).orderBy("ord").collect()
    assert [r["variable"] for r in rows] == ["PAD_V1", "PAD_V5"]
    assert rows[0]["name_variable"] == "Población" and rows[1]["name_variable"] is None
    assert rows[1]["type_of_map"] is None and rows[0]["color_palette"] == "grey scale"


def test_reserved_columns_are_dropped(spark, tmp_path):
    # A made-up fact file that also carries code columns of its own.
    f = tmp_path / "PAD_Tabla9.csv"
    f.write_text("Geo,FIPS,SL040_FIPS,PAD_V1\n0001,0001,01,5\n000101,000101,01,7\n", encoding="utf-8")
    got = read_fact_files(spark, [("PAD2018", str(f))])
    assert got.columns == ["project", "source_file", "delivered_at", "geo", "sumlev", "pad_v1"]
    assert sorted((r["geo"], r["pad_v1"]) for r in got.collect()) == [("0001", 5), ("000101", 7)]
