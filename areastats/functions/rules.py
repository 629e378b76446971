"""Roll-up rule text (``AggregationStr``) as a struct column.

A rule is pipe-separated: its kind, then operand ids and options. Kinds and
their fields:

* ``Add``, ``None``: no operands.
* ``DivisionOfSums|num|den``: sum of num over sum of den.
* ``Rate|num|den|mult``: mult times the ratio of sums. ``Rate|||100000`` has
  no operands and marks a precomputed ratio.
* ``WeightedAvg|w``: mean weighted by w.
* ``Median|a|ref|b|c|d``: interpolated median of the brackets ``ref`` names;
  slots a to d are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_FIELDS = ("kind", "operands", "multiplier", "extra")


def parse_rule(rule: Column | str) -> Column:
    """Split rule text into ``struct<kind, operands, multiplier, extra>``."""
    text = F.col(rule) if isinstance(rule, str) else rule
    parts = F.split(text, r"\|", -1)
    kind = F.get(parts, 0)

    def fields(*idx: int) -> Column:
        return F.array(*[F.get(parts, i) for i in idx])

    def non_empty(arr: Column) -> Column:
        return F.filter(arr, lambda x: x.isNotNull() & (x != ""))

    operands = (
        F.when(kind.isin("DivisionOfSums", "Rate"), non_empty(fields(1, 2)))
        .when(kind == "WeightedAvg", non_empty(fields(1)))
        .when(kind == "Median", non_empty(fields(2)))
        .otherwise(F.array().cast("array<string>"))
    )
    multiplier = F.when(kind == "Rate", F.get(parts, 3).try_cast("double"))
    extra = F.when(kind == "Median", F.filter(fields(1, 3, 4, 5), lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )
    return F.struct(
        kind.alias("kind"),
        F.when(text.isNull(), F.array().cast("array<string>")).otherwise(operands).alias("operands"),
        multiplier.cast("double").alias("multiplier"),
        F.when(text.isNull(), F.array().cast("array<string>")).otherwise(extra).alias("extra"),
    )
