"""Geographic level configuration.

A project's levels form a straight chain ordered by ``ord`` (1 = top). Each
level has a full code length and the length of its own segment; a parent's
code is a prefix of its child's. The configuration is a handful of rows per
project, so it is the one thing (with roll-up rules) that is collected to the
driver, to build column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions import acronym

LEVEL_COLUMNS = ("project", "ord", "sumlev", "label", "code_len", "part_len", "indent")


@dataclass(frozen=True)
class Level:
    project: str
    ord: int
    sumlev: str
    label: str
    code_len: int
    part_len: int
    indent: int


def clean_levels(geo_levels: DataFrame) -> DataFrame:
    """One row per (project, sumlev)."""
    return geo_levels.select(*LEVEL_COLUMNS).dropDuplicates(["project", "sumlev"])


def collect_levels(levels: DataFrame) -> list[Level]:
    """The level configuration as driver-side values, ordered by project and ord."""
    rows = clean_levels(levels).orderBy("project", "ord").collect()
    return [Level(**r.asDict()) for r in rows]


def level_ids(levels: list[Level]) -> list[str]:
    """Distinct level ids across projects, top level first."""
    first: dict[str, int] = {}
    for lv in levels:
        first[lv.sumlev] = min(first.get(lv.sumlev, lv.ord), lv.ord)
    return sorted(first, key=lambda s: (first[s], s))


def col_prefix(sumlev: str) -> str:
    """Column-name stem of a level: ``SL050`` gives ``sl050``."""
    return sumlev.lower()


def levels_of(levels: list[Level], project: str) -> list[Level]:
    return sorted((lv for lv in levels if lv.project == project), key=lambda lv: lv.ord)


def wide_levels(levels_df: DataFrame, ids: list[str]) -> DataFrame:
    """One row per project with ``_ord_X``, ``_len_X`` and ``_part_X`` per level X."""
    lv = clean_levels(levels_df)
    aggs = []
    for s in ids:
        p = col_prefix(s)
        hit = F.col("sumlev") == s
        aggs += [
            F.max(F.when(hit, F.col("ord"))).alias(f"_ord_{p}"),
            F.max(F.when(hit, F.col("code_len"))).alias(f"_len_{p}"),
            F.max(F.when(hit, F.col("part_len"))).alias(f"_part_{p}"),
        ]
    return lv.groupBy("project").agg(*aggs)


def row_ord(ids: list[str], sumlev: Column | str = "sumlev") -> Column:
    """The ord of a row's own level, from the columns added by ``wide_levels``."""
    s = F.col(sumlev) if isinstance(sumlev, str) else sumlev
    out = F.lit(None).cast("int")
    for lid in reversed(ids):
        out = F.when(s == lid, F.col(f"_ord_{col_prefix(lid)}")).otherwise(out)
    return out


def with_levels(df: DataFrame, levels_df: DataFrame, ids: list[str], project_col: str = "project") -> DataFrame:
    """Attach each project's level lengths to every row (broadcast: one row per project)."""
    wide = wide_levels(levels_df, ids)
    if project_col != "project":
        wide = wide.withColumnRenamed("project", project_col)
    return df.join(F.broadcast(wide), project_col, "left")


def drop_level_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_ord_", "_len_", "_part_"))])


def level_acronyms(levels_df: DataFrame) -> DataFrame:
    """Alias column name of each level, from the acronym of its label."""
    return clean_levels(levels_df).select("project", "sumlev", "label", acronym("label").alias("alias"))


def level_key_columns(levels_df: DataFrame) -> DataFrame:
    """Composite key of each level's tables: ancestor segments root first, then its own.

    An ancestor is an earlier level whose indent is smaller than that of every
    level after it up to this one (the chain of nearest earlier levels with a
    smaller indent). Sibling levels at the same indent are skipped.
    """
    lv = clean_levels(levels_df)
    a = lv.alias("a")
    b = lv.alias("b")
    # Theta self-join within a project: the configuration has a few rows each.
    pairs = a.join(b, (F.col("a.project") == F.col("b.project")) & (F.col("b.ord") <= F.col("a.ord")))
    between = lv.alias("c")
    # b is an ancestor of a (or a itself) when no level strictly between them,
    # nor a itself, has an indent at or below b's.
    blockers = pairs.join(
        between,
        (F.col("c.project") == F.col("a.project"))
        & (F.col("c.ord") > F.col("b.ord"))
        & (F.col("c.ord") <= F.col("a.ord"))
        & (F.col("c.indent") <= F.col("b.indent")),
        "left_anti",
    )
    return blockers.groupBy(F.col("a.project").alias("project"), F.col("a.sumlev").alias("sumlev")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("b.ord").alias("o"), F.col("b.sumlev").alias("s")))),
            lambda x: F.concat(F.lower(x["s"]), F.lit("_fips")),
        ).alias("key_columns")
    )
