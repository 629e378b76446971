"""Roll-up jobs over the published area facts.

The measure layout of the municipal register publication:

* additive counts: population, men, women, area (km2), age groups, birth
  place, households by income band and total households;
* ``pad_v5`` is a precomputed density, ``pad_v21`` a mean household size and
  ``pad_v22`` a rate per 1,000: they are not additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from areastats.operators import rollup
from areastats.operators.catalog import clean_dictionary
from areastats.operators.facts import filled_measures, latest_values, measure_columns, numeric_measures
from areastats.operators.levels import clean_levels
from areastats.plans.catalog_jobs import VARIABLE_DICTIONARY_SQL
from areastats.plans.load_jobs import FILLED_MEASURES_SQL
from areastats.sources import Tables

SOURCE_LEVEL = "SL050"
TEMPLATE_SURVEY = "PAD2018"

# Additive measures of the register publication: pad_v1-v4 and pad_v6-v20.
ADDITIVE_MEASURES = [f"pad_v{n}" for n in (1, 2, 3, 4, *range(6, 21))]
POPULATION, MEN, WOMEN, AREA_KM2 = "pad_v1", "pad_v2", "pad_v3", "pad_v4"
HOUSEHOLDS, MEAN_HOUSEHOLD_SIZE = "pad_v20", "pad_v21"
# Household income bands (euros) of pad_v12 to pad_v19; the last is open above.
INCOME_BRACKETS = [
    rollup.Bracket("pad_v12", 0, 6000),
    rollup.Bracket("pad_v13", 6000, 9000),
    rollup.Bracket("pad_v14", 9000, 12000),
    rollup.Bracket("pad_v15", 12000, 15000),
    rollup.Bracket("pad_v16", 15000, 20000),
    rollup.Bracket("pad_v17", 20000, 30000),
    rollup.Bracket("pad_v18", 30000, 50000),
    rollup.Bracket("pad_v19", 50000, None),
]
# Percent-of-parent is not shown when the parent value is below this base.
PERCENT_BASE_MIN = 1.0
# Relative difference under which a floating-point parent value equals the sum of its children.
ADDITIVITY_TOLERANCE = 1e-9


def _expanded(spark: SparkSession, data_dir: str, source_level: str, measures: list[str]) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = rollup.source_rows(t["area_facts"], t["gazetteer"], source_level, measures)
    return rollup.expand_levels(rows, t["geo_levels"], source_level)


def rollup_add(spark: SparkSession, data_dir: str, source_level: str = SOURCE_LEVEL) -> DataFrame:
    """Sums of every additive measure from the source level up through all higher levels."""
    return rollup.rollup_add(_expanded(spark, data_dir, source_level, ADDITIVE_MEASURES), ADDITIVE_MEASURES)


def rollup_density(spark: SparkSession, data_dir: str, source_level: str = SOURCE_LEVEL) -> DataFrame:
    """Population density at every level as summed population over summed area."""
    r = rollup.ratio_of_sums(_expanded(spark, data_dir, source_level, [POPULATION, AREA_KM2]), POPULATION, AREA_KM2)
    return r.select(
        "project", "sumlev", "fips",
        F.col("_num").cast("long").alias("population"),
        F.col("_den").cast("double").alias("area_km2"),
        F.col("ratio").alias("density"),
    )


def rollup_sex_ratio(spark: SparkSession, data_dir: str, source_level: str = SOURCE_LEVEL) -> DataFrame:
    """Women per 100 men at every level as a scaled ratio of sums."""
    r = rollup.ratio_of_sums(_expanded(spark, data_dir, source_level, [WOMEN, MEN]), WOMEN, MEN, 100.0)
    return r.select(
        "project", "sumlev", "fips",
        F.col("_den").cast("long").alias("men"),
        F.col("_num").cast("long").alias("women"),
        F.col("ratio").alias("women_per_100_men"),
    )


def rollup_household_size(spark: SparkSession, data_dir: str, source_level: str = SOURCE_LEVEL) -> DataFrame:
    """Mean household size at every level, weighted by households."""
    t = Tables(spark, data_dir)
    used = [HOUSEHOLDS, MEAN_HOUSEHOLD_SIZE]
    pairs = rollup.pair_by_area(rollup.source_rows(t["area_facts"], t["gazetteer"], source_level, used), used)
    expanded = rollup.expand_levels(pairs, t["geo_levels"], source_level)
    r = rollup.weighted_average(expanded, MEAN_HOUSEHOLD_SIZE, HOUSEHOLDS)
    return r.select(
        "project", "sumlev", "fips", F.col("_w").cast("long").alias("households"), F.col("_avg").alias("mean_size")
    )


def rollup_median_income(spark: SparkSession, data_dir: str, source_level: str = SOURCE_LEVEL) -> DataFrame:
    """Median household income at every level, interpolated within summed brackets."""
    r = rollup.bracket_median(_expanded(spark, data_dir, source_level, [b.measure for b in INCOME_BRACKETS]), INCOME_BRACKETS)
    return r.select("project", "sumlev", "fips", "households", F.col("median").alias("median_income"))


def rollup_by_catalog(
    spark: SparkSession,
    data_dir: str,
    source_level: str = SOURCE_LEVEL,
    overrides: dict | None = None,
    template: str = TEMPLATE_SURVEY,
) -> DataFrame:
    """Every numeric measure rolled up by its own catalog rule, for all projects in one job.

    Rules are resolved and attached with joins; each output cell is an
    expression over the group's sums. Arithmetic rules on text measures stop
    the job with ``RuleError``; ``overrides`` maps a measure, or a
    ``(project, measure)`` pair, to rule text for this call.
    """
    t = Tables(spark, data_dir)
    facts = t["area_facts"]
    measures = numeric_measures(facts)
    every = [c for c in measure_columns(facts)]
    projects = clean_levels(t["geo_levels"]).select("project")
    rules = rollup.measure_rules(t["catalog_variables"], projects, every, template, overrides)
    rollup.check_rule_types(rules, measures)
    rows = rollup.source_rows(facts, t["gazetteer"], source_level)
    expanded = rollup.expand_levels(rows, t["geo_levels"], source_level)
    return rollup.rollup_by_rules(expanded, rules, measures, source_level)


def percent_of_parent(spark: SparkSession, data_dir: str, base_min: float = PERCENT_BASE_MIN) -> DataFrame:
    """Each measure as a percentage of its parent in the variable outline, per area.

    The outline of a file is its filled measures in number order with their
    dictionary indents; a measure's parent is the nearest earlier one with a
    smaller indent. The outline is a few rows per file; fact values are looked
    up by measure name from a per-row map, so there is no self-join of facts.
    """
    t = Tables(spark, data_dir)
    facts = t["area_facts"]
    dictionary = clean_dictionary(t["var_dictionary"]).select("id", "indent")
    outline = (
        filled_measures(facts)
        .select("project", "source_file", F.explode("measures").alias("measure"))
        .withColumn("n", F.regexp_extract("measure", r"(\d+)$", 1).cast("int"))
        .withColumn("id", F.upper("measure"))
        .join(dictionary, "id", "left")
        .select("project", "source_file", "measure", "n", F.coalesce("indent", F.lit(0)).alias("indent"))
    )
    a, b = outline.alias("a"), outline.alias("b")
    # Theta self-join within one file's outline (a few measures per file).
    cand = a.join(
        b,
        (F.col("a.project") == F.col("b.project"))
        & (F.col("a.source_file") == F.col("b.source_file"))
        & (F.col("b.n") < F.col("a.n"))
        & (F.col("b.indent") < F.col("a.indent")),
    )
    parents = cand.groupBy(F.col("a.project").alias("project"), F.col("a.source_file").alias("source_file"), F.col("a.measure").alias("measure")).agg(
        F.max(F.struct(F.col("b.n"), F.col("b.measure")))["measure"].alias("parent_measure")
    )
    pairs = parents.groupBy("project", "source_file").agg(
        F.collect_list(F.struct("measure", "parent_measure")).alias("_pairs")
    )
    nums = numeric_measures(facts)
    values = F.create_map(*[x for m in nums for x in (F.lit(m), F.col(m).cast("double"))])
    merged = latest_values(facts, nums)
    rows = merged.join(F.broadcast(pairs), ["project", "source_file"]).select(
        "project", "source_file", "sumlev", "geo", values.alias("_v"), F.explode("_pairs").alias("_p")
    )
    v = F.element_at("_v", F.col("_p.measure"))
    pv = F.element_at("_v", F.col("_p.parent_measure"))
    pct = F.when(pv >= F.lit(base_min), F.lit(100.0) * v / pv)
    return rows.select(
        "project", "source_file", "sumlev", "geo",
        F.col("_p.measure").alias("measure"), F.col("_p.parent_measure").alias("parent_measure"), pct.alias("pct"),
    )


def check_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose published additive measures differ from the sum over their children.

    A child is a row of the same project and file at the next level whose code
    starts with the parent's. Children are aggregated per candidate parent
    code (one prefix per distinct parent code length of the level, a small
    set), then joined to the parents: no row-by-row comparison. Integer
    measures must agree exactly; sums of floating-point ones depend on the order
    of addition and may differ by ``ADDITIVITY_TOLERANCE``.
    """
    t = Tables(spark, data_dir)
    facts = t["area_facts"].filter(F.col("sumlev").isNotNull())
    floats = {f.name for f in facts.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))}
    merged = latest_values(facts, ADDITIVE_MEASURES)
    lv = clean_levels(t["geo_levels"])
    below = F.lead("sumlev").over(Window.partitionBy("project").orderBy("ord"))
    nxt = lv.select("project", F.col("sumlev").alias("_parent_lv"), below.alias("_child_lv")).filter(F.col("_child_lv").isNotNull())
    parents = merged.select("project", "source_file", "sumlev", "geo", *ADDITIVE_MEASURES)
    lens = facts.groupBy("project", "source_file", F.col("sumlev").alias("_parent_lv")).agg(
        F.collect_set(F.length("geo")).alias("_lens")
    )
    children = (
        merged.join(F.broadcast(nxt), (merged["project"] == nxt["project"]) & (merged["sumlev"] == nxt["_child_lv"]))
        .drop(nxt["project"])
        .join(F.broadcast(lens), ["project", "source_file", "_parent_lv"])
        .withColumn("_len", F.explode("_lens"))
        .withColumn("_pgeo", F.col("geo").substr(F.lit(1), F.col("_len")))
    )
    child_aggs = children.groupBy("project", "source_file", "_parent_lv", "_pgeo").agg(
        *[F.sum(m).alias(f"_s_{m}") for m in ADDITIVE_MEASURES],
        *[F.count(m).alias(f"_n_{m}") for m in ADDITIVE_MEASURES],
    )
    joined = parents.join(
        child_aggs,
        (parents["project"] == child_aggs["project"])
        & (parents["source_file"] == child_aggs["source_file"])
        & (parents["sumlev"] == child_aggs["_parent_lv"])
        & (parents["geo"] == child_aggs["_pgeo"]),
    ).drop(child_aggs["project"]).drop(child_aggs["source_file"])
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(m).cast("double").alias("parent_value"),
                F.col(f"_s_{m}").cast("double").alias("children_sum"),
                F.col(f"_n_{m}").alias("n_children"),
                _differs(F.col(m), F.col(f"_s_{m}"), m in floats).alias("_differs"),
            )
            for m in ADDITIVE_MEASURES
        ]
    )
    long = joined.select("project", "source_file", "sumlev", "geo", F.inline(cells))
    # Null where the parent or every child has no value.
    return long.filter("_differs").drop("_differs")


def _differs(value: Column, total: Column, floating: bool) -> Column:
    if not floating:
        return value != total
    return F.abs(total - value) > F.lit(ADDITIVITY_TOLERANCE) * F.greatest(F.abs(value), F.abs(total))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables
# (default source level).

_LATEST_FACTS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY project, source_file, sumlev, geo "
    "ORDER BY delivered_at DESC, "
    + ", ".join(f"pad_v{n} DESC NULLS LAST" for n in range(1, 24))
    + ") AS rn FROM area_facts) WHERE rn = 1"
)

# Source rows expanded to every level at or above the source level: (project, source_file, sumlev, fips, measures).
EXPANDED_SOURCE_ROWS_SQL = f"""
SELECT s.project, s.source_file, up.sumlev, left(s.geo, up.code_len) AS fips, s.geo,
       s.* EXCLUDE (project, source_file, sumlev, geo, delivered_at)
FROM ({_LATEST_FACTS_SQL}) s
JOIN (SELECT l.project, l.sumlev, l.code_len
      FROM (SELECT DISTINCT project, ord, sumlev, code_len FROM geo_levels) l
      JOIN (SELECT DISTINCT project, ord FROM geo_levels WHERE sumlev = '{SOURCE_LEVEL}') src
        ON src.project = l.project AND l.ord <= src.ord) up ON up.project = s.project
WHERE (s.sumlev = '{SOURCE_LEVEL}' OR s.sumlev IS NULL)
  AND s.geo IN (SELECT fips FROM gazetteer WHERE sumlev = '{SOURCE_LEVEL}')
"""

ROLLUP_ADD_SQL = f"""
WITH x AS ({EXPANDED_SOURCE_ROWS_SQL}),
y AS (SELECT project, source_file, sumlev, fips,
        {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in ADDITIVE_MEASURES)} FROM x),
u AS (SELECT * FROM y UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(ADDITIVE_MEASURES)})))
SELECT project, source_file, sumlev, fips, measure, sum(value) AS value, count(value) AS n_sources
FROM u GROUP BY ALL
"""

ROLLUP_DENSITY_SQL = f"""
WITH x AS ({EXPANDED_SOURCE_ROWS_SQL})
SELECT project, sumlev, fips, CAST(sum(pad_v1) AS BIGINT) AS population, sum(pad_v4) AS area_km2,
       CASE WHEN sum(pad_v4) = 0 THEN NULL ELSE sum(pad_v1) / sum(pad_v4) END AS density
FROM x GROUP BY ALL
"""

ROLLUP_SEX_RATIO_SQL = f"""
WITH x AS ({EXPANDED_SOURCE_ROWS_SQL})
SELECT project, sumlev, fips, CAST(sum(pad_v2) AS BIGINT) AS men, CAST(sum(pad_v3) AS BIGINT) AS women,
       CASE WHEN sum(pad_v2) = 0 THEN NULL ELSE 100.0 * sum(pad_v3) / sum(pad_v2) END AS women_per_100_men
FROM x GROUP BY ALL
"""

ROLLUP_HOUSEHOLD_SIZE_SQL = f"""
WITH x AS ({EXPANDED_SOURCE_ROWS_SQL}),
p AS (SELECT project, sumlev, fips, geo, max(pad_v20) AS hh, max(pad_v21) AS size FROM x GROUP BY ALL),
a AS (SELECT project, sumlev, fips,
             sum(hh) FILTER (WHERE hh IS NOT NULL AND size IS NOT NULL) AS households,
             sum(hh * size) FILTER (WHERE hh IS NOT NULL AND size IS NOT NULL) AS weighted
      FROM p GROUP BY ALL)
SELECT project, sumlev, fips, CAST(households AS BIGINT) AS households,
       CASE WHEN households = 0 THEN NULL ELSE weighted / households END AS mean_size
FROM a
"""

_BRACKET_SUMS = ", ".join(f"coalesce(sum({b.measure}), 0) AS b{i}" for i, b in enumerate(INCOME_BRACKETS))
_RUNNING = [" + ".join(f"b{j}" for j in range(i + 1)) for i in range(len(INCOME_BRACKETS))]
_MEDIAN_CASES = " ".join(
    f"WHEN ({_RUNNING[i]}) >= n / 2.0 THEN "
    + (
        f"{float(b.lo)}"
        if b.hi is None
        else f"{float(b.lo)} + (n / 2.0 - ({_RUNNING[i - 1] if i else '0'})) / b{i} * {float(b.hi - b.lo)}"
    )
    for i, b in enumerate(INCOME_BRACKETS)
)

ROLLUP_MEDIAN_INCOME_SQL = f"""
WITH x AS ({EXPANDED_SOURCE_ROWS_SQL}),
a AS (SELECT project, sumlev, fips, {_BRACKET_SUMS} FROM x GROUP BY ALL),
b AS (SELECT *, {" + ".join(f"b{i}" for i in range(len(INCOME_BRACKETS)))} AS n FROM a)
SELECT project, sumlev, fips, CAST(n AS BIGINT) AS households,
       CASE WHEN n = 0 THEN NULL {_MEDIAN_CASES} END AS median_income
FROM b
"""

MEASURE_COLUMNS = [f"pad_v{n}" for n in range(1, 24)]
TEXT_MEASURE_COLUMNS = {"pad_v23"}

_VALS = ", ".join(f"CAST({'NULL' if m in TEXT_MEASURE_COLUMNS else m} AS DOUBLE) AS {m}" for m in MEASURE_COLUMNS)

PERCENT_OF_PARENT_SQL = f"""
WITH dict AS ({VARIABLE_DICTIONARY_SQL}), f AS ({FILLED_MEASURES_SQL}),
outl AS (SELECT f.project, f.source_file, f.measure, CAST(substr(f.measure, 6) AS INTEGER) AS n, coalesce(d.indent, 0) AS indent
         FROM f LEFT JOIN dict d ON d.id = upper(f.measure)),
par AS (SELECT a.project, a.source_file, a.measure,
               (SELECT b.measure FROM outl b WHERE b.project = a.project AND b.source_file = a.source_file
                AND b.n < a.n AND b.indent < a.indent ORDER BY b.n DESC LIMIT 1) AS parent FROM outl a),
vals AS (SELECT * FROM (UNPIVOT (SELECT project, source_file, sumlev, geo, {_VALS} FROM ({_LATEST_FACTS_SQL}))
         ON {", ".join(MEASURE_COLUMNS)} INTO NAME measure VALUE value) ),
allv AS (SELECT l.project, l.source_file, l.sumlev, l.geo, u.measure FROM ({_LATEST_FACTS_SQL}) l
         JOIN par u ON u.project = l.project AND u.source_file = l.source_file WHERE u.parent IS NOT NULL)
SELECT a.project, a.source_file, a.sumlev, a.geo, a.measure, p.parent AS parent_measure,
       CASE WHEN v.value IS NULL OR pv.value IS NULL OR pv.value < 1 THEN NULL ELSE 100.0 * v.value / pv.value END AS pct
FROM allv a
JOIN par p ON p.project = a.project AND p.source_file = a.source_file AND p.measure = a.measure
LEFT JOIN vals v ON v.project = a.project AND v.source_file = a.source_file AND v.sumlev IS NOT DISTINCT FROM a.sumlev
     AND v.geo = a.geo AND v.measure = a.measure
LEFT JOIN vals pv ON pv.project = a.project AND pv.source_file = a.source_file AND pv.sumlev IS NOT DISTINCT FROM a.sumlev
     AND pv.geo = a.geo AND pv.measure = p.parent
"""

CHECK_ADDITIVITY_SQL = f"""
WITH latest AS (SELECT * FROM ({_LATEST_FACTS_SQL}) WHERE sumlev IS NOT NULL),
lv AS (SELECT DISTINCT project, ord, sumlev FROM geo_levels),
pc AS (SELECT project, sumlev AS parent_lv, lead(sumlev) OVER (PARTITION BY project ORDER BY ord) AS child_lv FROM lv),
u AS (SELECT * FROM (UNPIVOT (SELECT project, source_file, sumlev, geo, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in ADDITIVE_MEASURES)} FROM latest)
      ON {", ".join(ADDITIVE_MEASURES)} INTO NAME measure VALUE value))
SELECT p.project, p.source_file, p.sumlev, p.geo, p.measure, p.value AS parent_value, sum(c.value) AS children_sum,
       CAST(count(c.value) AS BIGINT) AS n_children
FROM u p JOIN pc ON pc.project = p.project AND pc.parent_lv = p.sumlev
JOIN u c ON c.project = p.project AND c.source_file = p.source_file AND c.sumlev = pc.child_lv
        AND starts_with(c.geo, p.geo) AND c.measure = p.measure
GROUP BY p.project, p.source_file, p.sumlev, p.geo, p.measure, p.value
HAVING CASE WHEN p.measure = '{AREA_KM2}' THEN abs(sum(c.value) - p.value) > {ADDITIVITY_TOLERANCE} * greatest(abs(p.value), abs(sum(c.value)))
            ELSE sum(c.value) <> p.value END
"""

_NUMERIC = [m for m in MEASURE_COLUMNS if m not in TEXT_MEASURE_COLUMNS]
ROLLUP_BY_CATALOG_SQL = f"""
WITH x AS ({EXPANDED_SOURCE_ROWS_SQL}),
g AS (SELECT project, sumlev, fips, {", ".join(f"CAST(sum({m}) AS DOUBLE) AS s_{m}, CAST(max({m}) AS DOUBLE) AS x_{m}" for m in _NUMERIC)}
      FROM x GROUP BY ALL),
sums AS (SELECT * FROM (UNPIVOT (SELECT project, sumlev, fips, {", ".join(f"s_{m} AS {m}" for m in _NUMERIC)} FROM g)
         ON {", ".join(_NUMERIC)} INTO NAME measure VALUE s) ),
maxes AS (SELECT * FROM (UNPIVOT (SELECT project, sumlev, fips, {", ".join(f"x_{m} AS {m}" for m in _NUMERIC)} FROM g)
          ON {", ".join(_NUMERIC)} INTO NAME measure VALUE v) ),
cells AS (SELECT g.project, g.sumlev, g.fips, m.measure FROM g, (SELECT unnest([{", ".join(f"'{m}'" for m in _NUMERIC)}]) AS measure) m),
vm AS (SELECT survey, dataset, table_name, ord, guid, aggregation_str,
              'pad_v' || CAST(CAST(regexp_extract(name, '_PAD_V(\\d+)$', 1) AS INTEGER) AS VARCHAR) AS measure
       FROM catalog_variables WHERE regexp_matches(name, '_PAD_V\\d+$')),
own AS (SELECT survey, measure, aggregation_str FROM
        (SELECT *, row_number() OVER (PARTITION BY survey, measure ORDER BY table_name, ord) AS rn FROM vm WHERE dataset = 'ORG')
        WHERE rn = 1),
projects AS (SELECT DISTINCT project FROM geo_levels),
rules AS (SELECT p.project, m.measure, CASE WHEN o.survey IS NOT NULL THEN o.aggregation_str ELSE t.aggregation_str END AS rule
          FROM projects p, (SELECT unnest([{", ".join(f"'{m}'" for m in _NUMERIC)}]) AS measure) m
          LEFT JOIN own o ON o.survey = p.project AND o.measure = m.measure
          LEFT JOIN own t ON t.survey = '{TEMPLATE_SURVEY}' AND t.measure = m.measure),
parsed AS (SELECT r.*, string_split(rule, '|') AS f FROM rules r),
ops AS (SELECT project, measure, rule, f[1] AS kind,
               (SELECT min(measure) FROM vm WHERE vm.guid = nullif(parsed.f[2], '')) AS num,
               (SELECT min(measure) FROM vm WHERE vm.guid = nullif(parsed.f[3], '')) AS den,
               TRY_CAST(f[4] AS DOUBLE) AS mult
        FROM parsed)
SELECT c.project, c.sumlev, c.fips, c.measure, o.rule,
       CASE WHEN o.kind = 'Add' THEN s.s
            WHEN o.kind = 'DivisionOfSums' AND o.num IS NOT NULL AND o.den IS NOT NULL
                 THEN CASE WHEN sd.s = 0 THEN NULL ELSE sn.s / sd.s END
            WHEN o.kind = 'Rate' AND o.num IS NOT NULL AND o.den IS NOT NULL AND o.mult IS NOT NULL
                 THEN CASE WHEN sd.s = 0 THEN NULL ELSE o.mult * (sn.s / sd.s) END
            WHEN c.sumlev = '{SOURCE_LEVEL}' THEN xv.v END AS value
FROM cells c
JOIN ops o ON o.project = c.project AND o.measure = c.measure
LEFT JOIN sums s ON s.project = c.project AND s.sumlev = c.sumlev AND s.fips = c.fips AND s.measure = c.measure
LEFT JOIN maxes xv ON xv.project = c.project AND xv.sumlev = c.sumlev AND xv.fips = c.fips AND xv.measure = c.measure
LEFT JOIN sums sn ON sn.project = c.project AND sn.sumlev = c.sumlev AND sn.fips = c.fips AND sn.measure = o.num
LEFT JOIN sums sd ON sd.project = c.project AND sd.sumlev = c.sumlev AND sd.fips = c.fips AND sd.measure = o.den
"""
