"""Which variables a variable is computed from, directly and through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.sources.sinks import stage

# What a variable's name may not touch where a formula uses it.
WORD = r"[\p{L}\p{Nd}_]"


def direct_uses(elements: DataFrame) -> DataFrame:
    """``survey, name, depends_on``: a variable and one that its rule or formula uses.

    A field of the rule that is the GUID of a variable uses it, one that is the
    GUID of a table uses all of the table's variables. A formula uses the variables whose names stand in it as whole words.
    ``elements`` are the rows of ``elements.read_elements``; equal names of one survey are one variable.
    """
    variables = elements.where("element = 'variable' and name is not null")
    rule = F.element_at("attributes", F.lit("AggregationStr"))
    fields = variables.select("survey", "name", F.explode(F.split(rule, r"\|", -1)).alias("field")).where("field <> ''").distinct()
    targets = variables.select("survey", F.col("name").alias("depends_on"), F.explode(F.array("guid", "table_guid")).alias("field"))
    by_rule = fields.join(targets.where("field is not null"), ["survey", "field"]).select("survey", "name", "depends_on")

    # A name's first word brings it together with the formulas that hold this word; the whole name then decides.
    formula = F.element_at("attributes", F.lit("FormulaFunctionBodyCSharp"))
    words = variables.select("survey", "name", formula.alias("formula")).where("formula <> ''").distinct()
    words = words.select("*", F.explode(F.array_distinct(F.regexp_extract_all("formula", F.lit(f"{WORD}+"), F.lit(0)))).alias("word"))
    named = variables.select("survey", F.col("name").alias("depends_on"), F.regexp_extract("name", f"{WORD}+", 0).alias("word")).where("word <> ''").distinct()
    # Names without a word character next to them on either side; quotes inside a quoted pattern are split.
    quoted = F.concat(F.lit(rf"(?<!{WORD})\Q"), F.replace("depends_on", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(rf"\E(?!{WORD})"))
    by_name = words.join(named, ["survey", "word"]).where(F.regexp_like("formula", quoted)).select("survey", "name", "depends_on")
    return by_rule.union(by_name).distinct()


def all_uses(direct: DataFrame) -> DataFrame:
    """``survey, name, depends_on, distance``: everything a variable reaches, by the least number of uses.

    Each round doubles the longest way known: ways of up to ``n`` uses are put
    end to end. A variable on a circle reaches itself; the rounds end when no way is new or shorter.
    """
    key = ["survey", "name", "depends_on"]
    known = stage(direct.select(*key, F.lit(1).alias("distance")), "formula-uses")
    state = None
    while True:
        onward = known.select("survey", F.col("name").alias("depends_on"), F.col("depends_on").alias("next"), F.col("distance").alias("more"))
        longer = known.join(onward, ["survey", "depends_on"]).select("survey", "name", F.col("next").alias("depends_on"), (F.col("distance") + F.col("more")).alias("distance"))
        known = stage(known.union(longer).groupBy(*key).agg(F.min("distance").alias("distance")), "formula-uses")
        # Rows are only added and distances only fall.
        seen, state = state, known.agg(F.count("*"), F.sum("distance")).first()
        if state == seen:
            return known
