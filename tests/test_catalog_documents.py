"""Catalog documents: written, read back, and read from hand-made documents of the same layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from areastats.operators import documents
from areastats.operators.levels import clean_levels
from areastats.plans import load_jobs
from areastats.sources import write_documents

from .conftest import rows_of


def test_documents_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    tables = spark.read.parquet(f"{folder}/catalog_tables.parquet")
    variables = spark.read.parquet(f"{folder}/catalog_variables.parquet")
    levels = clean_levels(spark.read.parquet(f"{folder}/geo_levels.parquet"))
    bindings = load_jobs.level_bindings(spark, folder)
    docs = documents.catalog_documents(tables, variables, levels, bindings)
    write_documents(docs, str(tmp_path / "docs"), "survey", "document")
    back = documents.read_documents(spark, str(tmp_path / "docs"))
    for name, frame in (("tables", tables), ("variables", variables)):
        cols = frame.columns
        got = back[name].select(*cols)
        assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of([r.asDict() for r in frame.collect()], cols)
    lv_cols = ["ord", "sumlev", "label", "indent", "code_len", "part_len"]
    got_lv = back["levels"].filter(F.col("survey") == "PAD2017").select(*lv_cols)
    want_lv = levels.filter(F.col("project") == "PAD2017").select(*lv_cols)
    assert sorted(map(tuple, got_lv.collect())) == sorted(map(tuple, want_lv.collect()))
    keys = {r["sumlev"]: r["key_columns"] for r in back["bindings"].filter("survey = 'PAD2018' AND dataset = 'ORG'").collect()}
    assert keys["SL040"] == ["sl010_fips", "sl030_fips", "sl040_fips"]
    docs_text = docs.filter(F.col("survey") == "PAD2018").first()["document"]
    assert 'abbreviation="ORG"' in docs_text and 'DbPrimaryKey="SL010_FIPS,SL030_FIPS"' in docs_text


def test_hand_made_documents_in_every_table_shape(spark, tmp_path):
    # Made-up catalog documents: one keeps each table in its own wrapper, one
    # has all tables in one wrapper and an empty wrapper, and is one line long.
    (tmp_path / "a.xml").write_text(
        """<survey GUID="s1" name="XYZ2001" DisplayName="Xyz 2001" year="2001">
  <geoTypes>
    <geoType GUID="l1" Name="SL010" Label="TOTAL" Indent="0" Sumlev="010" FipsCodeLength="2" FipsCodePartialLength="2"/>
  </geoTypes>
  <SurveyDatasets>
    <SurveyDataset GUID="d1" abbreviation="ORG" name="Original Tables">
      <datasets><dataset GeoTypeName="SL010" GeoIdDbTableName="XYZ2001_SL010_001" DbTableNamePrefix="XYZ2001_SL010_" DbPrimaryKey="SL010_FIPS"/></datasets>
      <tables>
        <table GUID="t1" name="XYZ2001_001" title="First " DbTableSuffix="001">
          <variable GUID="v1" name="XYZ2001_001_XYZ_V1" label="Total" indent="0" AggregationStr="Add"/>
          <variable GUID="v2" name="XYZ2001_001_XYZ_V2" label="Part" indent="1"/>
        </table>
      </tables>
      <tables>
        <table GUID="t2" name="XYZ2001_002" title="Second" DbTableSuffix="002">
          <variable GUID="v3" name="XYZ2001_002_XYZ_V3" label="Other"/>
        </table>
      </tables>
    </SurveyDataset>
  </SurveyDatasets>
</survey>
""",
        encoding="utf-8",
    )
    (tmp_path / "b.xml").write_text(
        '<survey GUID="s2" name="XYZ2002" year="2002"><SurveyDatasets><SurveyDataset abbreviation="SE"><tables/></SurveyDataset>'
        '<SurveyDataset abbreviation="ORG"><tables><table GUID="t3" name="XYZ2002_001" DbTableSuffix="001"><variable GUID="v4" name="XYZ2002_001_XYZ_V1"/></table>'
        '<table GUID="t4" name="XYZ2002_002" DbTableSuffix="002"/></tables></SurveyDataset></SurveyDatasets></survey>',
        encoding="utf-8",
    )
    back = documents.read_documents(spark, str(tmp_path))
    tables = sorted((r["survey"], r["dataset"], r["ord"], r["name"], r["title"], r["db_table_suffix"]) for r in back["tables"].collect())
    assert tables == [
        ("XYZ2001", "ORG", 1, "XYZ2001_001", "First ", "001"),
        ("XYZ2001", "ORG", 2, "XYZ2001_002", "Second", "002"),
        ("XYZ2002", "ORG", 1, "XYZ2002_001", None, "001"),
        ("XYZ2002", "ORG", 2, "XYZ2002_002", None, "002"),
    ]
    variables = sorted((r["table_name"], r["ord"], r["name"], r["aggregation_str"]) for r in back["variables"].collect())
    assert variables == [
        ("XYZ2001_001", 1, "XYZ2001_001_XYZ_V1", "Add"),
        ("XYZ2001_001", 2, "XYZ2001_001_XYZ_V2", None),
        ("XYZ2001_002", 1, "XYZ2001_002_XYZ_V3", None),
        ("XYZ2002_001", 1, "XYZ2002_001_XYZ_V1", None),
    ]
    assert [tuple(r) for r in back["levels"].select("survey", "sumlev", "code_len").collect()] == [("XYZ2001", "SL010", 2)]
