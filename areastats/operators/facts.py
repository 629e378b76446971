"""Fact tables: stacked fact files keyed by project, file and area code.

A fact table holds key columns (``project``, ``source_file``,
``delivered_at``, ``geo``, ``sumlev``) and then measure columns. Every level
of the hierarchy is in the same file, already aggregated, and a file fills
only its own measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from areastats.sources import finish_replacement, read_table, remove_folder, replace_from_stage, stage_at, write_table

FACT_KEYS = ("project", "source_file", "sumlev", "geo")
FACT_ID_COLUMNS = ("project", "source_file", "delivered_at", "geo", "sumlev")


def measure_columns(df: DataFrame) -> list[str]:
    """Measure columns: everything that is not a fact key column, in table order."""
    return [c for c in df.columns if c not in FACT_ID_COLUMNS]


def numeric_measures(df: DataFrame) -> list[str]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in measure_columns(df) if isinstance(types[c], NumericType)]


def measure_number(measure: str) -> int:
    """Trailing number of a measure name: ``pad_v12`` gives 12."""
    digits = ""
    for ch in reversed(measure):
        if not ch.isdigit():
            break
        digits = ch + digits
    return int(digits) if digits else 0


def merge_latest(facts: DataFrame, keys: tuple[str, ...] = FACT_KEYS, order_col: str = "delivered_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``delivered_at``.

    A NULL ``sumlev`` is a key value of its own. Among rows tied on the
    latest delivery the greatest whole row wins, so the result does not depend
    on input order; exact repeats collapse to one row. ``max`` of a struct is
    partially aggregated before the shuffle.
    """
    others = [c for c in facts.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    merged = facts.groupBy(*keys).agg(best)
    return merged.select(*[F.col(f"_best.{c}").alias(c) if c not in keys else F.col(c) for c in facts.columns])


def latest_values(facts: DataFrame, measures: list[str], keys: tuple[str, ...] = FACT_KEYS) -> DataFrame:
    """``keys``, ``delivered_at`` and ``measures`` of each key's latest row; the scan reads no other column."""
    return merge_latest(facts.select(*keys, "delivered_at", *measures), keys)


def revisions(facts: DataFrame, measures: list[str]) -> DataFrame:
    """Values that a later delivery of the same area changed.

    Each delivery of a key is compared with the one just before it. Repeated rows
    of one delivery count once; of differing ones the greatest row counts. A
    change from or to NULL is a change. Returns the keys, ``measure,
    revised_at, old_value, new_value``.
    """
    row = F.struct(*[F.col(m) for m in measures])
    deliveries = facts.groupBy(*FACT_KEYS, "delivered_at").agg(F.max(row).alias("_new"))
    before = F.lag("_new").over(Window.partitionBy(*FACT_KEYS).orderBy("delivered_at"))
    pairs = deliveries.withColumn("_old", before).where(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")))
    cells = F.array(*[
        F.struct(
            F.lit(m).alias("measure"), F.col("delivered_at").alias("revised_at"),
            F.col(f"_old.{m}").cast("double").alias("old_value"), F.col(f"_new.{m}").cast("double").alias("new_value"),
            F.col(f"_old.{m}").eqNullSafe(F.col(f"_new.{m}")).alias("_same"),
        )
        for m in measures
    ])
    return pairs.select(*FACT_KEYS, F.inline(cells)).where(~F.col("_same")).drop("_same")


def filled_measures(facts: DataFrame, group: tuple[str, ...] = ("project", "source_file")) -> DataFrame:
    """The measures each file fills: non-null in at least one of its rows.

    Returns ``(project, source_file, measures array<string>)`` in table order;
    one row per file, computed with one partial aggregation.
    """
    ms = measure_columns(facts)
    counts = facts.groupBy(*group).agg(*[F.count(c).alias(c) for c in ms])
    return counts.select(
        *group,
        F.filter(
            F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in ms]), lambda x: x.isNotNull()
        ).alias("measures"),
    )


def used_measures(facts: DataFrame) -> DataFrame:
    """``(project, measure)`` for every measure non-null somewhere in the project."""
    return (
        filled_measures(facts, ("project",))
        .select("project", F.explode("measures").alias("measure"))
    )


def long_form(facts: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per fact row and non-null numeric measure, value as DOUBLE."""
    ms = measures or numeric_measures(facts)
    ids = [c for c in FACT_ID_COLUMNS if c in facts.columns]
    wide = facts.select(*ids, *[F.col(m).cast("double").alias(m) for m in ms])
    return wide.unpivot(ids, ms, "measure", "value").filter(F.col("value").isNotNull())


def split_wide(filled: DataFrame, width: int = 200) -> DataFrame:
    """Assign each file's filled measures to column chunks of at most ``width``.

    Measures are ranked by their number; ``chunk_no = (rank - 1) // width + 1``.
    """
    exploded = filled.select("project", "source_file", F.posexplode("measures").alias("_pos", "measure"))
    numbered = exploded.withColumn(
        "_n", F.regexp_extract("measure", r"(\d+)$", 1).cast("int")
    )
    w = Window.partitionBy("project", "source_file").orderBy("_n", "measure")
    return numbered.select(
        "project",
        "source_file",
        "measure",
        (F.floor((F.row_number().over(w) - 1) / width) + 1).cast("int").alias("chunk_no"),
    )


def upsert_latest(
    updates: DataFrame,
    target: str,
    keys: tuple[str, ...] = FACT_KEYS,
    partition_by: tuple[str, ...] = ("project", "source_file"),
    keep_changes: bool = True,
) -> DataFrame | None:
    """Merge ``updates`` into the latest-row-per-key table at ``target``.

    Only partitions holding a key whose latest row changes are rewritten (by
    dynamic partition overwrite); the others are not touched. The rewritten
    partitions are the merge of their current rows with the new ones, staged
    under the checkpoint folder first, because a table cannot be replaced
    while it is being read. A replacement that a stop left unfinished is
    completed from its staged rows first. Merging is idempotent and keeps the
    latest row, so running the same upsert again, also after a stop part-way,
    gives the same table. Returns the changed rows (kept in a staged folder), or
    None with ``keep_changes=False``, which removes every staged folder.
    """
    spark = updates.sparkSession
    incoming = merge_latest(updates, keys)
    finish_replacement(spark, target, partition_by)
    current = read_table(spark, target)
    if current is None:
        write_table(incoming, target, partition_by)
        return incoming
    # Only the partitions the new rows fall in can change; the list of them is
    # bounded by the number of (project, file) pairs, and filtering on it
    # prunes the scan of the table to those partitions.
    parts = [tuple(r) for r in incoming.select(*partition_by).distinct().collect()]
    if not parts:
        return incoming
    in_parts = F.lit(False)
    for values in parts:
        cond = F.lit(True)
        for c, v in zip(partition_by, values):
            cond = cond & F.col(c).eqNullSafe(F.lit(v))
        in_parts = in_parts | cond
    current = current.filter(in_parts).select(*incoming.columns)
    cur = current.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.struct(*current.columns).alias("_cur"))
    on = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_c_{k}"))
        on = cond if on is None else on & cond
    cmp = incoming.join(cur, on, "left")
    changed = cmp.filter(
        F.col("_cur").isNull()
        | (
            ~F.struct(*incoming.columns).eqNullSafe(F.col("_cur"))
            & (F.col("delivered_at") >= F.col("_cur.delivered_at"))
        )
    ).select(*incoming.columns)
    changes_path, changed = stage_at(changed, "fact-upsert-changes")
    touched = changed.select(*[F.col(c).alias(f"_t_{c}") for c in partition_by]).distinct()
    same_partition = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in partition_by]
    # A few rows, one per touched partition.
    rewrite = merge_latest(current.join(F.broadcast(touched), same_partition, "left_semi").unionByName(changed), keys)
    rewrite_path, _ = stage_at(rewrite, "fact-upsert-partitions")
    replace_from_stage(spark, rewrite_path, target, partition_by)
    remove_folder(spark, rewrite_path)
    if keep_changes:
        return changed
    remove_folder(spark, changes_path)
    return None
