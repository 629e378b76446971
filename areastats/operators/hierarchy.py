"""The gazetteer and the area hierarchy.

Ancestors are found by code-prefix arithmetic: the ancestor of an area at
level L is the gazetteer row of level L whose code equals the first
``code_len(L)`` characters of the area's code. Each level is one join. Levels
with few areas (country, regions, provinces) are broadcast after a row-count
check; larger ones go through a shuffle join, so no side that grows with the
data is ever forced into memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions import code_prefix, code_segment
from areastats.operators.levels import Level, col_prefix, level_ids, row_ord, with_levels

# Levels with at most this many gazetteer rows are broadcast in ancestor joins.
BROADCAST_LEVEL_ROWS = 500_000


class CoverageError(ValueError):
    """A dataset has no coverage rows: the levels it publishes are unknown."""


def clean_coverage(coverage: DataFrame) -> DataFrame:
    return coverage.select("dataset", "label").dropDuplicates()


def require_coverage(datasets: list[str], coverage_datasets: list[str]) -> None:
    missing = sorted(set(datasets) - set(coverage_datasets))
    if missing:
        raise CoverageError(f"no coverage rows for dataset(s): {', '.join(missing)}")


def covered_areas(gazetteer: DataFrame, coverage: DataFrame, datasets: list[str] | None = None) -> DataFrame:
    """Per dataset, the gazetteer areas whose type is one of the dataset's labels.

    Labels compare exactly. One row per distinct (dataset, sumlev, fips, name).
    With ``datasets``, each must have coverage rows or ``CoverageError`` is raised.
    """
    cov = clean_coverage(coverage)
    if datasets is not None:
        known = [r["dataset"] for r in cov.select("dataset").distinct().collect()]
        require_coverage(datasets, known)
        cov = cov.filter(F.col("dataset").isin(datasets))
    # Coverage is configuration: a few rows per dataset.
    return (
        gazetteer.join(F.broadcast(cov), gazetteer["type"] == cov["label"])
        .select("dataset", "sumlev", "fips", "name")
        .distinct()
    )


def level_sizes(gazetteer: DataFrame) -> dict[str, int]:
    """Rows per level id: one aggregate over the gazetteer, a few rows back."""
    return {r["sumlev"]: r["n"] for r in gazetteer.groupBy("sumlev").agg(F.count("*").alias("n")).collect()}


def attach_ancestors(
    df: DataFrame,
    gazetteer: DataFrame,
    levels_df: DataFrame,
    levels: list[Level],
    *,
    fips_col: str = "fips",
    sumlev_col: str = "sumlev",
    project_col: str = "project",
    broadcast_rows: int = BROADCAST_LEVEL_ROWS,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Add ``slX_fips``, ``slX_name`` for every level X and ``qname``.

    For each level at or above the row's own (in the row's project):
    ``slX_fips`` is the level's own segment of the code prefix and ``slX_name``
    the name of the gazetteer row of that level with that prefix; an ancestor
    listed more than once gives one row per listing. Deeper levels and levels
    the project lacks are NULL. ``qname`` joins the non-null names from the
    row's level up to the root with ``', '``. ``sizes`` (rows per level id,
    as ``level_sizes`` gives) saves counting the gazetteer again.
    """
    ids = level_ids(levels)
    sizes = level_sizes(gazetteer) if sizes is None else sizes
    out = with_levels(df, levels_df, ids, project_col).withColumn("_row_ord", row_ord(ids, sumlev_col))
    code = F.col(fips_col)
    keys = {}
    for lid in ids:
        p = col_prefix(lid)
        in_chain = F.col(f"_ord_{p}").isNotNull() & (F.col(f"_ord_{p}") <= F.col("_row_ord"))
        prefix = F.when(in_chain, code_prefix(code, F.col(f"_len_{p}")))
        keys[f"{p}_fips"] = code_segment(prefix, F.col(f"_part_{p}"))
        # Rows outside the chain get a key that cannot match a code, spread by
        # their own code, so they do not pile up in one shuffle partition.
        keys[f"_key_{p}"] = F.coalesce(prefix, F.concat(F.lit("\u0000"), code))
    # All keys in one projection, then one join per level: a short plan to analyse.
    out = out.withColumns(keys)
    for lid in ids:
        p = col_prefix(lid)
        names = gazetteer.filter(F.col("sumlev") == lid).select(
            F.col("fips").alias(f"_gk_{p}"), F.col("name").alias(f"{p}_name")
        )
        if sizes.get(lid, 0) <= broadcast_rows:
            names = F.broadcast(names)
        out = out.join(names, F.col(f"_key_{p}") == F.col(f"_gk_{p}"), "left")
    qname = F.concat_ws(", ", *[F.col(f"{col_prefix(s)}_name") for s in reversed(ids)]).alias("qname")
    helper = ("_ord_", "_len_", "_part_", "_key_", "_gk_")
    kept = [c for c in out.columns if not c.startswith(helper) and c != "_row_ord"]
    return out.select(*kept, qname)


def ancestor_columns(levels: list[Level]) -> list[str]:
    cols = []
    for lid in level_ids(levels):
        p = col_prefix(lid)
        cols += [f"{p}_fips", f"{p}_name"]
    return cols


def gazetteer_at_levels(gazetteer: DataFrame, levels_df: DataFrame, project: str) -> DataFrame:
    """Gazetteer rows at one of the project's levels, tagged with the project."""
    lv = levels_df.filter(F.col("project") == project).select("project", "sumlev").distinct()
    return gazetteer.join(F.broadcast(lv), "sumlev")


def orphan_areas(gazetteer: DataFrame, levels_df: DataFrame, project: str) -> DataFrame:
    """Areas whose parent code is not a gazetteer code of the parent level.

    The parent level is the one with the next smaller ord; the parent code is
    the area code's prefix of that level's length.
    """
    lv = levels_df.filter(F.col("project") == project).select("project", "sumlev", "ord", "code_len").distinct()
    above = Window.partitionBy("project").orderBy("ord")  # a few levels
    child_lv = lv.select(
        "sumlev", F.lag("sumlev").over(above).alias("parent_sumlev"), F.lag("code_len").over(above).alias("parent_len")
    ).filter(F.col("parent_sumlev").isNotNull())
    areas = (
        gazetteer.select("sumlev", "fips")
        .distinct()
        .join(F.broadcast(child_lv), "sumlev")
        .withColumn("parent_code", code_prefix(F.col("fips"), F.col("parent_len")))
    )
    parents = gazetteer.select(F.col("sumlev").alias("parent_sumlev"), F.col("fips").alias("parent_code")).distinct()
    return areas.join(parents, ["parent_sumlev", "parent_code"], "left_anti").select("sumlev", "fips", "parent_code")


def duplicate_codes(gazetteer: DataFrame) -> DataFrame:
    """Codes listed in more than one gazetteer row, with their distinct names."""
    return (
        gazetteer.groupBy("fips")
        .agg(F.count("*").alias("n_rows"), F.array_sort(F.collect_set("name")).alias("names"))
        .filter(F.col("n_rows") > 1)
    )


def fill_down_ancestors(
    gazetteer: DataFrame,
    levels_df: DataFrame,
    project: str,
    *,
    partitions: int | None = None,
    broadcast_rows: int = BROADCAST_LEVEL_ROWS,
) -> DataFrame:
    """Ancestors by code order: each row inherits the last row of every upper level above it.

    The gazetteer's rows at the project's levels are sorted by code. The
    level-L ancestor of a row is the last level-L row at or before it, unless
    a row of a level above L comes between them (that row starts a new
    branch, so deeper levels stop inheriting). It finds parents when codes
    sort by hierarchy but are not prefixes of each other; with prefix codes
    and a complete gazetteer it agrees with ``attach_ancestors``, while an
    area whose parent is missing inherits the previous branch's.

    The order is a distributed prefix scan, never one task: rows are range
    partitioned by code and numbered, each partition takes running maxima of
    "last position of level L" and "last position above L", and the carry
    into each partition is the maximum over the partitions before it, taken on
    a table of one row per partition. Names are then joined by position.
    Returns ``(sumlev, fips, name, slX_fips, slX_name ...)`` for the
    project's levels.
    """
    from pyspark.sql import Window

    lv = levels_df.filter(F.col("project") == project).select("sumlev", "ord", "code_len", "part_len").distinct()
    lvs = sorted((r["ord"], r["sumlev"], r["code_len"], r["part_len"]) for r in lv.collect())
    rows = gazetteer.select("sumlev", "fips", "name").join(F.broadcast(lv.select("sumlev", "ord")), "sumlev")
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    ordered = rows.repartitionByRange(n, "fips", "ord", "name").sortWithinPartitions("fips", "ord", "name")
    numbered = ordered.select(
        "sumlev", "fips", "name", "ord",
        F.monotonically_increasing_id().alias("_pos"), F.spark_partition_id().alias("_part"),
    )
    # Positions must not change if a task is run again: keep them on disk.
    from areastats.sources import stage

    numbered = stage(numbered, "fill-down-positions")
    sizes = level_sizes(numbered)
    marks = {}
    for o, sid, _, _ in lvs:
        p = col_prefix(sid)
        marks[f"_at_{p}"] = F.when(F.col("ord") == o, F.col("_pos"))
        marks[f"_up_{p}"] = F.when(F.col("ord") < o, F.col("_pos"))
    marked = numbered.withColumns(marks)
    names = list(marks)
    w = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = marked.withColumns({c: F.max(c).over(w) for c in names})
    per_part = marked.groupBy("_part").agg(*[F.max(c).alias(c) for c in names])
    # One row per partition: the carry into a partition is the maximum over
    # the partitions before it.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_part", *[F.max(c).over(before).alias(f"_c{c}") for c in names])
    filled = local.join(F.broadcast(carry), "_part", "left").withColumns(
        {c: F.greatest(F.col(c), F.col(f"_c{c}")) for c in names}
    )
    out = filled
    for o, sid, _, part_len in lvs:
        p = col_prefix(sid)
        inherits = (F.col("ord") >= o) & F.col(f"_at_{p}").isNotNull() & (
            F.col(f"_up_{p}").isNull() | (F.col(f"_at_{p}") > F.col(f"_up_{p}"))
        )
        out = out.withColumn(f"_anc_{p}", F.when(inherits, F.col(f"_at_{p}")))
        anc = numbered.filter(F.col("ord") == o).select(
            F.col("_pos").alias(f"_anc_{p}"),
            code_segment(F.col("fips"), F.lit(part_len)).alias(f"{p}_fips"),
            F.col("name").alias(f"{p}_name"),
        )
        if sizes.get(sid, 0) <= broadcast_rows:
            anc = F.broadcast(anc)
        out = out.join(anc, f"_anc_{p}", "left")
    cols = []
    for _, sid, _, _ in lvs:
        p = col_prefix(sid)
        cols += [f"{p}_fips", f"{p}_name"]
    return out.select("sumlev", "fips", "name", *cols)
