"""Jobs that compute the catalog's derived tables from the published facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import derived, rollup
from areastats.operators.catalog import swap_survey
from areastats.operators.facts import FACT_KEYS, latest_values, numeric_measures
from areastats.plans.rollup_jobs import SOURCE_LEVEL, TEMPLATE_SURVEY
from areastats.sources import Tables, write_table


def _read(t: Tables, template: str) -> tuple[list[derived.Derived], list[str]]:
    """The template's derived variables, and the measures that they need."""
    measures = numeric_measures(t["area_facts"])
    variables = derived.read_derived(t["catalog_variables"], template, measures)
    used = {o for d in variables for o in (*d.operands, d.averaged, *(m for m, _, _ in d.brackets))}
    return variables, [m for m in measures if m in used] or measures[:1]


def publish_derived_tables(
    spark: SparkSession, data_dir: str, source_level: str = SOURCE_LEVEL, template: str = TEMPLATE_SURVEY
) -> DataFrame:
    """The template's derived variables for every project and every area from the source level up.

    An area's files are summed up first, so that a weighted average finds value
    and weight in one row; one aggregation then gives the totals of all levels.
    """
    t = Tables(spark, data_dir)
    variables, used = _read(t, template)
    rows = rollup.source_rows(t["area_facts"], t["gazetteer"], source_level, used)
    areas = rows.groupBy("project", "geo").agg(*[F.sum(m).alias(m) for m in used])
    areas = areas.withColumns(derived.weighted_sums(variables) or {"none": F.lit(0)})
    summed = [c for c in areas.columns if c not in ("project", "geo")]
    totals = rollup.expand_levels(areas, t["geo_levels"], source_level).groupBy("project", "_lv", "_fips").agg(*[F.sum(c).alias(c) for c in summed])
    return derived.evaluate(totals, ["project", "_lv", "_fips"], variables).select(
        "project", F.col("_lv").alias("sumlev"), F.col("_fips").alias("fips"), swap_survey("variable", F.lit(template), F.col("project")).alias("name"), "value"
    )


def derived_variable_problems(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """``name, rule, problem`` of derived variables without a value: circular rules, unknown operands and the like."""
    variables, _ = _read(Tables(spark, data_dir), template)
    return spark.createDataFrame(derived.problems(variables), "name string, rule string, problem string")


def write_derived_tables(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the derived tables, one folder per project and level, and the report of variables without a value."""
    rows = publish_derived_tables(spark, data_dir)
    write_table(rows, f"{target}/derived", ["project", "sumlev"])
    write_table(derived_variable_problems(spark, data_dir), f"{target}/derived_problems")


def derived_weighted_averages(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """The derived variables that are weighted averages, for every area at every level: ``project, sumlev, fips, name, value``."""
    variables, _ = _read(Tables(spark, data_dir), template)
    kept = [n for d in variables if d.kind == "WeightedAvg" for n in [d.name.removeprefix(template)]]
    rows = publish_derived_tables(spark, data_dir, template=template)
    return rows.where(F.col("name").isin([])) if not kept else rows.where(reduce(Column.__or__, [F.endswith("name", F.lit(n)) for n in kept]))


def derived_bracket_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median of every published area for each ``Median`` variable of its project, from the area's own bracket counts."""
    t = Tables(spark, data_dir)
    measures = numeric_measures(t["area_facts"])
    catalog = t["catalog_variables"]
    surveys = catalog.where("dataset = 'SE' and aggregation_str like 'Median|%'").select("survey").distinct().collect()
    parts = [spark.createDataFrame([], "survey string, guid string, name string, source_file string, sumlev string, geo string, total long, median double")]
    for (survey,) in sorted(surveys):
        medians = [d for d in derived.read_derived(catalog, survey, measures) if d.brackets]
        if not medians:
            continue
        used = sorted({m for d in medians for m, _, _ in d.brackets})
        facts = latest_values(t["area_facts"].where(F.col("project") == survey), used)
        cells = []
        for d in medians:
            counts = [F.col(m) for m, _, _ in d.brackets]
            total = reduce(Column.__add__, [F.coalesce(c, F.lit(0)) for c in counts]).cast("long")
            cell = F.struct(F.lit(d.guid).alias("guid"), F.lit(d.name).alias("name"), total.alias("total"), derived.bracket_median(d.brackets).alias("median"))
            cells.append(F.when(F.coalesce(*counts).isNotNull(), cell))
        rows = facts.select(*FACT_KEYS, F.inline(F.array_compact(F.array(*cells))))
        parts.append(rows.select(F.col("project").alias("survey"), "guid", "name", "source_file", "sumlev", "geo", "total", "median"))
    return reduce(DataFrame.union, parts)
