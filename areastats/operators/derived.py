"""Derived variables: catalog rules over an area's measures and over other derived variables.

The rules of one template's derived tables are read once (as many rows as the
tables have variables) and become column expressions over a row of totals per
area, evaluated in the order of their dependencies. A variable that needs itself,
directly or through others, has no value and is reported, as are unknown operands.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions import parse_rule, repair_mojibake


@dataclass(frozen=True)
class Derived:
    """One derived variable: its rule with operands as measure columns or as guids of other derived variables."""

    guid: str
    name: str
    rule: str | None
    kind: str | None
    multiplier: float | None
    operands: tuple[str | None, ...]
    brackets: tuple[tuple[str, float, float | None], ...] = ()  # measure, from, to (None: open)
    averaged: str | None = None
    problem: str | None = field(default=None, compare=False)


def read_derived(variables: DataFrame, template: str, measures: list[str], prefix: str = "pad_v") -> list[Derived]:
    """The derived variables of ``template`` with their operands looked up in the catalog.

    An original variable ``..._PAD_V{N}`` of any survey stands for measure N. A
    ``Median`` takes the variables with bounds in its operand's table as brackets.
    A ``WeightedAvg`` names its weight only: it averages the original variable whose label its own label starts with.
    """
    number = F.regexp_extract("name", r"_PAD_V(\d+)$", 1)
    measure = F.when(number != "", F.concat(F.lit(prefix), number.cast("int").cast("string")))
    rows = variables.select("*", measure.alias("measure"), repair_mojibake("label").alias("shown"))
    own = rows.where((F.col("survey") == template) & (F.col("dataset") == "SE"))
    own = own.select("guid", "name", "shown", "ord", "table_name", F.col("aggregation_str").alias("rule"), parse_rule("aggregation_str").alias("parsed"))
    defs = own.orderBy("table_name", "ord").collect()
    named = own.select(F.explode("parsed.operands").alias("guid")).distinct()
    known = {r["guid"]: r for r in rows.join(named, "guid", "left_semi").select("guid", "survey", "dataset", "measure", "table_name").collect()}

    def bound(c: str) -> Column:
        return F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c)

    tables = rows.join(named, "guid", "left_semi").select("survey", "dataset", "table_name").distinct()
    bounds = rows.join(tables, ["survey", "dataset", "table_name"], "left_semi").select("survey", "dataset", "table_name", "ord", "measure", bound("bracket_from"), bound("bracket_to"))
    bounds = bounds.where("bracket_from <> 0 or bracket_to <> 0").orderBy("bracket_from", "ord").collect()
    labels = {r["shown"]: r["measure"] for r in rows.where((F.col("survey") == template) & (F.col("dataset") == "ORG") & (F.col("shown") != "")).select("shown", "measure").collect()}

    guids = {d["guid"] for d in defs}
    found = []
    for d in defs:
        p, problem = d["parsed"], None
        operands = []
        for guid in p["operands"]:
            at = known.get(guid)
            usable = at is not None and at["dataset"] == "ORG" and at["measure"] in measures
            operands.append(guid if guid in guids else at["measure"] if usable else None)
        if None in operands:
            problem = "unknown or text operand"
        brackets, averaged = (), None
        if p["kind"] == "Median" and p["operands"] and p["operands"][0] in known:
            at = known[p["operands"][0]]
            brackets = tuple(
                (b["measure"], b["bracket_from"], b["bracket_to"] or None)
                for b in bounds
                if (b["survey"], b["dataset"], b["table_name"]) == (at["survey"], at["dataset"], at["table_name"]) and b["measure"] in measures
            )
            problem = None if brackets else "no brackets"
        if p["kind"] == "WeightedAvg":
            averaged = labels.get(max((s for s in labels if (d["shown"] or "").startswith(s)), key=len, default=None))
            averaged = averaged if averaged in measures else None
            problem = problem or (None if averaged else "no variable to average")
        if p["kind"] not in ("DivisionOfSums", "Rate", "Median", "WeightedAvg"):
            problem = "rule gives no value"
        elif not p["operands"] or (p["kind"] in ("DivisionOfSums", "Rate") and len(p["operands"]) < 2):
            problem = "missing operand"
        elif p["kind"] == "Rate" and p["multiplier"] is None:
            problem = "missing multiplier"
        found.append(Derived(d["guid"], d["name"], d["rule"], p["kind"], p["multiplier"], tuple(operands), brackets, averaged, problem))
    return found


def in_order(derived: list[Derived]) -> tuple[list[list[Derived]], list[Derived]]:
    """Rounds of variables that need only earlier rounds, and those that no round can reach."""
    guids = {d.guid for d in derived}
    needs = {d.guid: {o for o in d.operands if o in guids} if d.kind in ("DivisionOfSums", "Rate") else set() for d in derived}
    rounds, done, left = [], set(), derived
    while now := [d for d in left if needs[d.guid] <= done]:
        rounds.append(now)
        done |= {d.guid for d in now}
        left = [d for d in left if d.guid not in done]
    return rounds, left


def problems(derived: list[Derived]) -> list[tuple[str, str | None, str]]:
    """``name, rule, problem`` of every variable without a value of its own, those built on such ones included."""
    rounds, circular = in_order(derived)
    bad = {d.guid: d.problem for d in derived if d.problem}
    for d in (d for some in rounds for d in some):
        if d.guid not in bad and d.kind in ("DivisionOfSums", "Rate") and any(o in bad for o in d.operands):
            bad[d.guid] = "built on a variable without a value"
    bad |= {d.guid: "circular" for d in circular}
    return [(d.name, d.rule, bad[d.guid]) for d in derived if d.guid in bad]


def weighted_sums(derived: list[Derived]) -> dict[str, Column]:
    """Columns that an area's row needs before it is summed up: value times weight, and the weight where there is a value."""
    out = {}
    for d in derived:
        if d.averaged and not d.problem:
            x, w = F.col(d.averaged), F.col(d.operands[0])
            name = f"{d.averaged}_by_{d.operands[0]}"
            out[name], out[f"{name}_weight"] = x * w, F.when(x.isNotNull(), w)
    return out


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def bracket_median(brackets: tuple[tuple[str, float, float | None], ...]) -> Column:
    """Interpolated median of the counts in ordered brackets; null if nothing is counted."""
    counts = [F.coalesce(F.col(m), F.lit(0)).cast("double") for m, _, _ in brackets]
    total = sum(counts[1:], counts[0])
    value, below = F.when(~(total > 0), F.lit(None).cast("double")), F.lit(0.0)
    for n, (_, low, high) in zip(counts, brackets):
        inside = F.lit(low) if high is None else F.lit(low) + F.try_divide(total / 2 - below, n) * F.lit(high - low)
        value, below = value.when(below + n >= total / 2, inside), below + n
    return value


def evaluate(rows: DataFrame, keys: list[str], derived: list[Derived]) -> DataFrame:
    """``keys``, ``variable`` (the template's name) and ``value`` of every derived variable for each row.

    ``rows`` hold measure totals and the columns of ``weighted_sums``. Variables without a value are null.
    """
    column = {d.guid: f"derived_{i}" for i, d in enumerate(derived)}
    nothing = F.lit(None).cast("double")

    def value(d: Derived) -> Column:
        if d.problem:
            return nothing
        if d.kind == "Median":
            return bracket_median(d.brackets)
        if d.kind == "WeightedAvg":
            name = f"{d.averaged}_by_{d.operands[0]}"
            return _ratio(F.col(name), F.col(f"{name}_weight"))
        a, b = (F.col(column.get(o, o)) for o in d.operands[:2])
        return _ratio(a, b) * F.lit(1.0 if d.kind == "DivisionOfSums" else d.multiplier)

    rounds, circular = in_order(derived)
    for some in rounds:
        rows = rows.withColumns({column[d.guid]: value(d) for d in some})
    rows = rows.withColumns({column[d.guid]: nothing for d in circular})
    cells = [F.struct(F.lit(d.name).alias("variable"), F.col(column[d.guid]).alias("value")) for d in derived]
    none = F.array().cast("array<struct<variable:string,value:double>>")
    return rows.select(*keys, F.inline(F.array(*cells) if cells else none))
