"""Readers of the raw delivery formats: fact CSV files, gazetteer, coverage and sheets.

The jobs read Parquet tables; these readers turn the files a publisher
receives into those tables' shapes.

* Fact files are CSV with a header: ``Geo`` (area code), an optional
  ``SUMLEV`` and measures named ``{DATASET}_V{n}``. Area codes stay text
  (never inferred as numbers, which would drop leading zeros); measures are
  typed from the data unless a schema is given. Each file is one table, so
  files are read one by one (their headers differ) and stacked by column
  name; ``source_file`` is the file's name and ``delivered_at`` its
  modification time.
* Fact files that arrive as texts in a table, with measures of any name, are
  parsed file by file inside the tasks (``parse_fact_lines``).
* The gazetteer's first two columns are the code and the name, whatever
  their headers say; level id and level label follow.
* Coverage lists are headerless ``dataset,label`` pairs.
* Settings and relabelling sheets are Latin-1 CSV; their headers become
  lower-case names with underscores (``Color palette`` gives ``color_palette``).
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Fact files are parsed in Python workers; ship this module's code with the job so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GEO_COLUMNS = ("Geo", "SUMLEV")
_MEASURE = re.compile(r"^[A-Za-z0-9]+_V(\d+)$")


def header_name(text: str) -> str:
    """A sheet header as a column name: trimmed, lower case, runs of non-word characters as ``_``."""
    return re.sub(r"\W+", "_", text.strip().lower()).strip("_")


def _reserved(columns: list[str]) -> list[str]:
    """Columns dropped from a fact file: every column containing ``FIPS`` when a ``FIPS`` column exists."""
    if "FIPS" not in columns:
        return []
    return [c for c in columns if "FIPS" in c]


def read_fact_file(
    spark: SparkSession, path: str, project: str, measure_prefix: str = "pad_v", schema: StructType | None = None
) -> DataFrame:
    """One fact CSV file as rows of the fact table shape.

    Returns ``project, source_file, delivered_at, geo, sumlev`` and the
    measures: numbered ones renamed ``{measure_prefix}{n}``, others under their
    own names. ``sumlev`` is NULL when the
    file has no level column. Without ``schema`` the measure types are
    inferred in one pass over the file and then the file is read with
    ``Geo``/``SUMLEV`` forced to text.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(path).schema
        schema = StructType(
            [StructField(f.name, StringType() if f.name in GEO_COLUMNS else f.dataType, True) for f in inferred.fields]
        )
    df = reader.schema(schema).csv(path)
    df = df.drop(*_reserved(df.columns))
    measures = [(c, _MEASURE.match(c)) for c in df.columns if c not in GEO_COLUMNS]
    cols = [
        F.lit(project).alias("project"),
        F.lit(posixpath.basename(path.rstrip("/"))).alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.col("Geo").alias("geo"),
        (F.col("SUMLEV") if "SUMLEV" in df.columns else F.lit(None).cast("string")).alias("sumlev"),
    ]
    cols += [F.col(f"`{c}`").alias(f"{measure_prefix}{int(m.group(1))}" if m else c) for c, m in measures]
    return df.select(*cols)


def read_fact_files(
    spark: SparkSession, files: Sequence[tuple[str, str]], measure_prefix: str = "pad_v",
    schemas: dict[str, StructType] | None = None,
) -> DataFrame:
    """Stack several fact files, given as ``(project, path)`` pairs, by column name.

    A file lacks the measures of the others, which become NULL, as in a
    fact table where each file fills only its own measures.
    """
    schemas = schemas or {}
    out = None
    for project, path in files:
        df = read_fact_file(spark, path, project, measure_prefix, schemas.get(path))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no fact files given")
    fixed = ["project", "source_file", "delivered_at", "geo", "sumlev"]
    numbered = re.compile(re.escape(measure_prefix) + r"(\d+)")
    found = [(c, numbered.fullmatch(c)) for c in out.columns if c not in fixed]
    measures = [c for c, m in sorted((x for x in found if x[1]), key=lambda x: int(x[1].group(1)))] + [c for c, m in found if not m]
    return out.select(*fixed, *[F.col(f"`{c}`") for c in measures])


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """The gazetteer CSV as ``(fips, name, sumlev, type)``; code and name are the first two columns."""
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    first, second = raw.columns[0], raw.columns[1]
    upper = {c.upper(): c for c in raw.columns}
    return raw.select(
        F.col(f"`{first}`").alias("fips"),
        F.col(f"`{second}`").alias("name"),
        F.col(f"`{upper['SUMLEV']}`").alias("sumlev"),
        F.col(f"`{upper['TYPE']}`").alias("type"),
    )


def read_coverage(spark: SparkSession, path: str) -> DataFrame:
    """The headerless coverage list as ``(dataset, label)``."""
    schema = StructType([StructField("dataset", StringType()), StructField("label", StringType())])
    return spark.read.option("header", False).schema(schema).csv(path)


def read_sheet(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", glob: str = "*.csv") -> DataFrame:
    """A settings or relabelling sheet (a file or a folder of CSV files) with every cell as text.

    Empty cells are NULL. ``ord`` is ``struct(file, pos)``: sorting by it
    gives the rows in file order (by file name, then position in the file),
    so "the first row" stays defined.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("pathGlobFilter", glob)
        .option("inferSchema", False)
        .csv(path)
    )
    named = raw.select(*[F.col(f"`{c}`").alias(header_name(c)) for c in raw.columns])
    # Ids increase with the position inside a file; with the file name first
    # the pair sorts rows in file order without a global sort.
    return named.withColumn("ord", F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("pos")))


_DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", re.ASCII)
_WHOLE = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)
LINES = "path string, has_geo boolean, line int, geo string, sumlev string, cells array<struct<measure: string, value: double, text: string, whole: boolean>>"


def fact_lines(path: str, content: str | None) -> list[tuple]:
    """Lines of one fact file as rows of ``LINES``; one row without a line number if the file has none."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    rows = [r for r in rows if r and (len(r) > 1 or r[0].strip())]
    header, lines = (rows[0], rows[1:]) if rows else ([], [])
    has_geo = "Geo" in header
    place = {name: header.index(name) for name in header}  # of equal names the first
    filled = {
        name: {k: r[at] for k, r in enumerate(lines) if at < len(r) and r[at] not in ("", "NA")}
        for name, at in place.items() if name not in GEO_COLUMNS and name not in _reserved(header)
    }
    numeric, whole = ({name for name, cells in filled.items() if all(map(form.fullmatch, cells.values()))} for form in (_DECIMAL, _WHOLE))

    def cell(name: str, text: str) -> dict:
        number = name in numeric
        return {"measure": name, "value": float(text) if number else None, "text": None if number else text, "whole": name in whole}

    def key(row: list[str], name: str) -> str | None:
        return (row[place[name]] if place[name] < len(row) else "") if name in place else None

    out = [
        (path, has_geo, k, key(r, "Geo"), key(r, "SUMLEV"), [cell(name, cells[k]) for name, cells in filled.items() if k in cells])
        for k, r in enumerate(lines)
    ]
    return out or [(path, has_geo, None, None, None, [])]


def parse_fact_lines(files: DataFrame) -> DataFrame:
    """Lines of fact files given as rows ``path, content``: codes as written and the filled cells of every measure.

    ``whole``: all filled cells of the file's column are digits with an optional sign.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = pd.DataFrame(fact_lines(path, content), columns=["path", "has_geo", "line", "geo", "sumlev", "cells"])
                yield rows.astype({"line": "Int32"})

    return files.select("path", "content").mapInPandas(parse, LINES)
