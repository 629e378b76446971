"""Rolling measures up the area hierarchy by their own rules.

Fact files hold every level already aggregated, so a roll-up starts from one
named source level only; summing every level would count each person several
times. Each source row is expanded once per level at or above the source
level (a broadcast join with the level configuration), keyed by the code
prefix of that level's length, and one grouped aggregation then produces all
levels at once. Spark combines it partially before the shuffle, so the few
upper-level groups never gather raw rows in one task.

Rules (see ``areastats.functions.rules``):

* ``Add``: sum of the non-null values, NULL if all are NULL.
* ``DivisionOfSums|a|b``: sum(a) / sum(b), a ratio of sums and never a mean of ratios.
* ``Rate|a|b|m``: m * sum(a) / sum(b).
* ``WeightedAvg|w``: sum(x * w) / sum(w) over pairs with both present.
* ``Median|a|ref|...``: interpolated median of bracket counts.
* Anything else (``None``, operand-less ``Rate|||100000``): kept at the source level only.

Division by zero gives NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from areastats.functions import code_prefix, parse_rule
from areastats.operators.facts import latest_values, numeric_measures
from areastats.operators.levels import clean_levels
from areastats.sources import fits_broadcast


def source_rows(
    facts: DataFrame, gazetteer: DataFrame, source_level: str = "SL050", measures: list[str] | None = None
) -> DataFrame:
    """Deduplicated fact rows of the source level whose code is a gazetteer code of that level.

    Only ``measures`` (by default every numeric one) are read and kept.
    """
    merged = latest_values(facts, measures or numeric_measures(facts))
    codes = gazetteer.filter(F.col("sumlev") == source_level).select(F.col("fips").alias("geo")).distinct()
    rows = merged.filter((F.col("sumlev") == source_level) | F.col("sumlev").isNull())
    return rows.join(codes, "geo", "left_semi")


def expand_levels(rows: DataFrame, levels_df: DataFrame, source_level: str = "SL050") -> DataFrame:
    """Each source row once per level at or above the source level of its project.

    Adds ``_lv`` (level id) and ``_fips`` (the code prefix of that level's length).
    """
    lv = clean_levels(levels_df)
    src = lv.filter(F.col("sumlev") == source_level).select("project", F.col("ord").alias("_src_ord"))
    up = (
        lv.join(src, "project")
        .filter(F.col("ord") <= F.col("_src_ord"))
        .select("project", F.col("sumlev").alias("_lv"), F.col("code_len").alias("_len"))
    )
    # The level configuration is a few rows per project.
    return rows.join(F.broadcast(up), "project").withColumn("_fips", code_prefix(F.col("geo"), F.col("_len")))


def expand_groups(rows: DataFrame, mapping: DataFrame, level: str = "GROUP", max_broadcast: int = 1_000_000) -> DataFrame:
    """Source rows keyed by user-defined groups of areas instead of code prefixes.

    ``mapping`` holds ``(fips, group)``: an area may belong to several
    groups (each gets the row) or to none (the row is left out). Adds ``_lv``
    (the given level label) and ``_fips`` (the group), so the roll-ups below
    aggregate to the groups exactly as they do to hierarchy levels. The
    mapping is broadcast when it has at most ``max_broadcast`` rows.
    """
    m = mapping.select(F.col("fips").alias("_map_fips"), F.col("group").cast("string").alias("_fips")).distinct()
    if fits_broadcast(m, max_broadcast):
        m = F.broadcast(m)
    return rows.join(m, rows["geo"] == m["_map_fips"]).drop("_map_fips").withColumn("_lv", F.lit(level))


def rollup_add(rows: DataFrame, measures: list[str], by_file: bool = True) -> DataFrame:
    """Sums and non-null counts of ``measures`` per level group, in long form.

    ``rows`` come from ``expand_levels``. Returns ``(project, [source_file,]
    sumlev, fips, measure, value DOUBLE, n_sources)``.
    """
    keys = ["project", "source_file"] if by_file else ["project"]
    agg = rows.groupBy(*keys, "_lv", "_fips").agg(
        *[F.sum(m).alias(f"_s_{m}") for m in measures], *[F.count(m).alias(f"_n_{m}") for m in measures]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_s_{m}").cast("double").alias("value"),
                F.col(f"_n_{m}").alias("n_sources"),
            )
            for m in measures
        ]
    )
    return agg.select(*keys, F.col("_lv").alias("sumlev"), F.col("_fips").alias("fips"), F.inline(cells))


def ratio_of_sums(rows: DataFrame, num: str, den: str, mult: float = 1.0) -> DataFrame:
    """``(project, sumlev, fips, _num, _den, ratio)``: mult * sum(num) / sum(den) per group."""
    agg = rows.groupBy("project", "_lv", "_fips").agg(F.sum(num).alias("_num"), F.sum(den).alias("_den"))
    ratio = F.try_divide(F.col("_num").cast("double") * F.lit(float(mult)), F.nullif(F.col("_den").cast("double"), F.lit(0.0)))
    return agg.select(
        "project", F.col("_lv").alias("sumlev"), F.col("_fips").alias("fips"), "_num", "_den", ratio.alias("ratio")
    )


def weighted_average(pairs: DataFrame, x: str, w: str) -> DataFrame:
    """``(project, sumlev, fips, _w, _avg)``: sum(x * w) / sum(w) over pairs with both present."""
    usable = F.col(x).isNotNull() & F.col(w).isNotNull()
    agg = pairs.groupBy("project", "_lv", "_fips").agg(
        F.sum(F.when(usable, F.col(w))).alias("_w"),
        F.sum(F.when(usable, F.col(x) * F.col(w))).alias("_xw"),
    )
    avg = F.try_divide(F.col("_xw"), F.nullif(F.col("_w").cast("double"), F.lit(0.0)))
    return agg.select("project", F.col("_lv").alias("sumlev"), F.col("_fips").alias("fips"), "_w", avg.alias("_avg"))


def pair_by_area(rows: DataFrame, measures: list[str]) -> DataFrame:
    """One row per (project, geo) holding each measure from the file that fills it.

    A file fills only its own measures, so the non-null value of each measure
    for an area comes from exactly one file.
    """
    return rows.groupBy("project", "geo").agg(*[F.max(m).alias(m) for m in measures])


@dataclass(frozen=True)
class Bracket:
    measure: str
    lo: float
    hi: float | None  # None: open above


def bracket_median(rows: DataFrame, brackets: list[Bracket]) -> DataFrame:
    """Interpolated median of summed bracket counts per group.

    The median bracket is the first whose running total reaches N/2;
    ``lo + (N/2 - below) / count * (hi - lo)``, or the lower bound of an open
    bracket. N = 0 gives NULL. Returns ``(project, sumlev, fips, households, median)``.
    """
    agg = rows.groupBy("project", "_lv", "_fips").agg(
        *[F.coalesce(F.sum(b.measure), F.lit(0)).alias(f"_b{i}") for i, b in enumerate(brackets)]
    )
    total = sum((F.col(f"_b{i}") for i in range(len(brackets))), F.lit(0))
    half = total.cast("double") / 2
    median: Column = F.lit(None).cast("double")
    running: Column = F.lit(0)
    cases = []
    for i, b in enumerate(brackets):
        below = running
        running = running + F.col(f"_b{i}")
        if b.hi is None:
            value = F.lit(float(b.lo))
        else:
            value = F.lit(float(b.lo)) + (half - below) / F.col(f"_b{i}") * F.lit(float(b.hi - b.lo))
        cases.append((running >= half, value))
    expr = None
    for cond, value in cases:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    median = F.when(total == 0, F.lit(None).cast("double")).otherwise(expr)
    return agg.select(
        "project",
        F.col("_lv").alias("sumlev"),
        F.col("_fips").alias("fips"),
        total.cast("long").alias("households"),
        median.alias("median"),
    )


# ---------------------------------------------------------------------------
# Catalog-driven roll-up
#
# Rules stay in DataFrames: each (project, measure) rule is parsed with column
# expressions, its operand ids are resolved to measure names by a join, and
# the rules of a project travel as one array to the aggregated rows. A value
# is then an expression over the group's map of sums, so the catalog is never
# collected and the whole roll-up is one aggregation plus a broadcast join of
# a row per project.


class RuleError(ValueError):
    """A rule asks for arithmetic the measure's type does not allow."""


ARITHMETIC_KINDS = ("Add", "DivisionOfSums", "Rate", "WeightedAvg", "Median")
# Above this many (project, measure) rules the rule table is joined without a broadcast.
BROADCAST_RULES = 1_000_000


def variable_measures(variables: DataFrame, measure_prefix: str = "pad_v") -> DataFrame:
    """``(guid, survey, dataset, table_name, ord, name, aggregation_str, measure)`` of variables named ``..._PAD_V{N}``."""
    n = F.regexp_extract("name", r"_PAD_V(\d+)$", 1)
    return variables.filter(F.col("name").rlike(r"_PAD_V\d+$")).withColumn(
        "measure", F.concat(F.lit(measure_prefix), n.cast("int").cast("string"))
    )


def resolve_operands(rules: DataFrame, variables: DataFrame) -> DataFrame:
    """Add ``kind``, ``num``, ``den`` (measure names) and ``multiplier`` parsed from column ``rule``.

    Operands are variable ids of any survey; each resolves to the measure its
    variable carries, NULL when it names no measure variable.
    """
    parsed = rules.withColumn("_p", parse_rule("rule"))
    ops = parsed.withColumns({"_g1": F.get("_p.operands", 0), "_g2": F.get("_p.operands", 1)})
    owners = variable_measures(variables).groupBy("guid").agg(F.min("measure").alias("_m"))
    o1 = owners.select(F.col("guid").alias("_g1"), F.col("_m").alias("num"))
    o2 = owners.select(F.col("guid").alias("_g2"), F.col("_m").alias("den"))
    out = ops.join(o1, "_g1", "left").join(o2, "_g2", "left")
    return out.withColumns(
        {
            "kind": F.col("_p.kind"),
            "multiplier": F.col("_p.multiplier"),
            "n_operands": F.size("_p.operands"),
        }
    ).drop("_p", "_g1", "_g2")


def measure_rules(
    variables: DataFrame,
    projects: DataFrame,
    measures: list[str],
    template: str,
    overrides: dict | None = None,
) -> DataFrame:
    """Rule of every (project, measure): ``(project, measure, rule, kind, num, den, multiplier, n_operands)``.

    The rule is the ``aggregation_str`` of the project's own ORG variable
    carrying the measure (the first by table and order), else of the
    template survey's if the project has no such variable. A null rule stays null: such a
    measure is not rolled up. ``overrides`` maps a measure, or a ``(project,
    measure)`` pair, to rule text and wins over the catalog. ``projects`` has
    a ``project`` column; ``measures`` are column names (schema, not data).
    """
    org = variable_measures(variables).filter(F.col("dataset") == "ORG")
    first = org.groupBy("survey", "measure").agg(
        F.min(F.struct("table_name", "ord", "aggregation_str"))["aggregation_str"].alias("_rule")
    )
    own = first.withColumnRenamed("survey", "project").withColumn("_own", F.lit(True))
    tpl = first.filter(F.col("survey") == template).select("measure", F.col("_rule").alias("_tpl"))
    grid = projects.select("project").distinct().withColumn("measure", F.explode(F.array(*[F.lit(m) for m in measures])))
    rules = grid.join(own, ["project", "measure"], "left").join(tpl, "measure", "left")
    rule = F.when(F.col("_own"), F.col("_rule")).otherwise(F.col("_tpl"))
    overrides = overrides or {}
    if overrides:
        spark = variables.sparkSession
        pairs = [(k[0], k[1], v) if isinstance(k, tuple) else (None, k, v) for k, v in overrides.items()]
        ov = spark.createDataFrame(pairs, "o_project string, o_measure string, o_rule string")
        by_pair = ov.filter(F.col("o_project").isNotNull()).select(
            F.col("o_project").alias("project"), F.col("o_measure").alias("measure"), F.col("o_rule").alias("_ov_pair")
        )
        by_measure = ov.filter(F.col("o_project").isNull()).select(
            F.col("o_measure").alias("measure"), F.col("o_rule").alias("_ov_measure")
        )
        rules = rules.join(by_pair, ["project", "measure"], "left").join(by_measure, "measure", "left")
        rule = F.coalesce(F.col("_ov_pair"), F.col("_ov_measure"), rule)
    rules = rules.select("project", "measure", rule.alias("rule"))
    return resolve_operands(rules, variables)


def text_rule_violations(rules: DataFrame, numeric: list[str]) -> DataFrame:
    """Rules doing arithmetic on a text measure, as target or operand."""
    num = F.array(*[F.lit(m) for m in numeric]) if numeric else F.array().cast("array<string>")
    arithmetic = (F.col("kind") == "Add") | (F.col("kind").isin(*ARITHMETIC_KINDS[1:]) & (F.col("n_operands") > 0))
    involved = F.filter(F.array("measure", "num", "den"), lambda x: x.isNotNull())
    text = F.filter(involved, lambda x: ~F.array_contains(num, x))
    return rules.filter(arithmetic & (F.size(text) > 0)).select("project", "measure", "rule", text.alias("text_measures"))


def check_rule_types(rules: DataFrame, numeric: list[str], show: int = 10) -> None:
    """Raise ``RuleError`` when a rule does arithmetic on text measures (a few examples in the message)."""
    bad = text_rule_violations(rules, numeric).limit(show).collect()
    if bad:
        listed = "; ".join(f"{r['project']} {r['measure']} {r['rule']!r} on {list(r['text_measures'])}" for r in bad)
        raise RuleError(f"arithmetic rules on text measures: {listed}")


def is_ratio_rule(kind: Column, num: Column, den: Column, mult: Column) -> Column:
    """True for a ``DivisionOfSums`` or ``Rate`` rule whose operands (and multiplier) are all known."""
    return ((kind == "DivisionOfSums") | ((kind == "Rate") & mult.isNotNull())) & num.isNotNull() & den.isNotNull()


def ratio_value(kind: Column, num: Column, den: Column, mult: Column, values: Column) -> Column:
    """``values[num] / values[den]``, times the multiplier for ``Rate``; NULL on a zero denominator."""
    ratio = F.try_divide(F.try_element_at(values, num), F.nullif(F.try_element_at(values, den), F.lit(0.0)))
    return F.when(kind == "Rate", mult * ratio).otherwise(ratio)


def rollup_by_rules(rows: DataFrame, rules: DataFrame, measures: list[str], source_level: str) -> DataFrame:
    """Apply each (project, measure) rule in one aggregation over all projects.

    ``rows`` come from ``expand_levels``; ``rules`` from ``measure_rules``.
    Every measure's sum and maximum is computed once per group. ``Add`` gives
    the sum, ratio rules the ratio of sums (NULL on a zero denominator), and
    any other rule the value at the source level only.
    Returns ``(project, sumlev, fips, measure, rule, value)``.
    """
    agg = rows.groupBy("project", "_lv", "_fips").agg(
        *[F.sum(m).cast("double").alias(f"_s_{m}") for m in measures],
        *[F.max(m).cast("double").alias(f"_x_{m}") for m in measures],
    )
    sums = F.create_map(*[x for m in measures for x in (F.lit(m), F.col(f"_s_{m}"))])
    maxes = F.create_map(*[x for m in measures for x in (F.lit(m), F.col(f"_x_{m}"))])
    per_project = rules.filter(F.col("measure").isin(*measures)).groupBy("project").agg(
        F.sort_array(F.collect_list(F.struct("measure", "rule", "kind", "num", "den", "multiplier"))).alias("_rules")
    )
    if fits_broadcast(per_project, BROADCAST_RULES):
        per_project = F.broadcast(per_project)
    j = agg.select("project", "_lv", "_fips", sums.alias("_sums"), maxes.alias("_maxes")).join(per_project, "project")
    at_source = F.col("_lv") == source_level

    def cell(r: Column) -> Column:
        kind, num, den, mult = r["kind"], r["num"], r["den"], r["multiplier"]
        value = (
            F.when(kind == "Add", F.try_element_at("_sums", r["measure"]))
            .when(is_ratio_rule(kind, num, den, mult), ratio_value(kind, num, den, mult, F.col("_sums")))
            .otherwise(F.when(at_source, F.try_element_at("_maxes", r["measure"])))
        )
        return F.struct(r["measure"].alias("measure"), r["rule"].alias("rule"), value.cast("double").alias("value"))

    return j.select(
        "project", F.col("_lv").alias("sumlev"), F.col("_fips").alias("fips"), F.inline(F.transform("_rules", cell))
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
