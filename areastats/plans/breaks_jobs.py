"""Natural-break cutpoint jobs over the published area facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import breaks
from areastats.operators.facts import measure_columns, numeric_measures
from areastats.plans.load_jobs import FILLED_MEASURES_SQL
from areastats.sources import Tables, write_documents, write_table

SET_KEYS = ["project", "source_file", "measure"]


def complete_file_values(facts: DataFrame) -> DataFrame:
    """Long values of each file's rows that have every measure the file fills.

    Returns ``(project, source_file, geo, sumlev, measure, value)`` for the
    file's numeric filled measures. Which measures a file fills is one row of
    flags per file, broadcast to the facts; the complete-row test and the
    unpivot are plain column expressions inside generated code.
    """
    ms = measure_columns(facts)
    nums = numeric_measures(facts)
    flags = facts.groupBy("project", "source_file").agg(*[(F.count(m) > 0).alias(f"_f_{m}") for m in ms])
    rows = facts.join(F.broadcast(flags), ["project", "source_file"])
    complete = F.lit(True)
    for m in ms:
        complete = complete & (~F.col(f"_f_{m}") | F.col(m).isNotNull())
    kept = rows.filter(complete).select(
        "project", "source_file", "geo", "sumlev",
        *[F.when(F.col(f"_f_{m}"), F.col(m).cast("double")).alias(m) for m in nums],
    )
    long = kept.unpivot(["project", "source_file", "geo", "sumlev"], nums, "measure", "value")
    return long.filter(F.col("value").isNotNull())


def cutpoint_sets(
    facts: DataFrame, k: int = breaks.DEFAULT_CLASSES, *, force_bins: bool = False
) -> DataFrame:
    """k natural-break classes of every numeric measure of every project and file."""
    values = complete_file_values(facts)
    out = breaks.natural_breaks(values, SET_KEYS, k, force_bins=force_bins)
    return out.withColumn("set_name", breaks.set_name("project", "measure"))


def publish_cutpoints(spark: SparkSession, data_dir: str, k: int = breaks.DEFAULT_CLASSES) -> DataFrame:
    """11 natural-break classes per numeric measure and file, as named cutpoint sets."""
    sets = cutpoint_sets(Tables(spark, data_dir)["area_facts"], k)
    return sets.select("project", "source_file", "set_name", "class_no", "lo", "hi")


def approx_natural_breaks(
    spark: SparkSession, data_dir: str, k: int = breaks.DEFAULT_CLASSES, rel_width: float = breaks.BIN_REL_WIDTH
) -> DataFrame:
    """Natural breaks computed on geometric bins of every measure, flagged approximate."""
    values = complete_file_values(Tables(spark, data_dir)["area_facts"])
    out = breaks.natural_breaks(values, SET_KEYS, k, rel_width=rel_width, force_bins=True)
    return out.withColumn("set_name", breaks.set_name("project", "measure")).select(
        "project", "source_file", "measure", "set_name", "class_no", "lo", "hi", "approximate", "n_values"
    )


def classify_values(spark: SparkSession, data_dir: str, k: int = breaks.DEFAULT_CLASSES) -> DataFrame:
    """Class of every published numeric value in its measure's cutpoint set."""
    facts = Tables(spark, data_dir)["area_facts"]
    sets = cutpoint_sets(facts, k)
    nums = numeric_measures(facts)
    wide = facts.select("project", "source_file", "sumlev", "geo", *[F.col(m).cast("double").alias(m) for m in nums])
    values = wide.unpivot(["project", "source_file", "sumlev", "geo"], nums, "measure", "value").filter(
        F.col("value").isNotNull()
    )
    out = breaks.classify(values, sets.select(*SET_KEYS, "class_no", "hi"), SET_KEYS, k)
    return out.select("project", "source_file", "sumlev", "geo", "measure", "value", "class_no")


def skipped_cutpoint_measures(spark: SparkSession, data_dir: str, k: int = breaks.DEFAULT_CLASSES) -> DataFrame:
    """Measures with too few distinct values to get k classes."""
    return breaks.skipped_measures(complete_file_values(Tables(spark, data_dir)["area_facts"]), SET_KEYS, k)


def write_cutpoint_documents(spark: SparkSession, data_dir: str, target: str, k: int = breaks.DEFAULT_CLASSES) -> DataFrame:
    """Write one cutpoint document per measure and report the measures that get none.

    Documents go to ``{target}/documents`` (one folder per set name, value
    format ``Number``); the measures with fewer than k distinct values to
    ``{target}/_skipped``, which is returned.
    """
    facts = Tables(spark, data_dir)["area_facts"]
    sets = cutpoint_sets(facts, k)
    write_documents(breaks.cutpoint_documents(sets), f"{target}/documents", "set_name", "document")
    skipped = breaks.skipped_measures(complete_file_values(facts), SET_KEYS, k)
    write_table(skipped, f"{target}/_skipped")
    return spark.read.parquet(f"{target}/_skipped")


# ---------------------------------------------------------------------------
# DuckDB statement of the skipped measures, over views named like the tables.

_NUMERIC = [f"pad_v{n}" for n in range(1, 23)]
SKIPPED_CUTPOINT_MEASURES_SQL = f"""
WITH f AS ({FILLED_MEASURES_SQL}),
fl AS (SELECT project, source_file, list(measure) AS ms FROM f GROUP BY ALL),
r AS (SELECT a.*, fl.ms FROM area_facts a JOIN fl ON fl.project = a.project AND fl.source_file = a.source_file),
c AS (SELECT * FROM r WHERE {" AND ".join(f"(NOT list_contains(ms, 'pad_v{n}') OR pad_v{n} IS NOT NULL)" for n in range(1, 24))}),
u AS (SELECT * FROM (UNPIVOT (SELECT project, source_file, ms, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in _NUMERIC)} FROM c)
      ON {", ".join(_NUMERIC)} INTO NAME measure VALUE value))
SELECT project, source_file, measure, count(DISTINCT value) AS distinct_values FROM u
WHERE list_contains(ms, measure) GROUP BY project, source_file, measure HAVING count(DISTINCT value) < 11
"""
