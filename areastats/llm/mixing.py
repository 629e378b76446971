"""Mixing of document sources to target weights.

Each source gets a share of all words by its weight, at most ``max_epochs``
times its own words. A source first gives every document as often as whole
epochs fit its target; what is left is filled by weighted sampling without
replacement: each document draws an exponential key scaled by its quality, and
documents are taken in key order until their words reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.llm.scans import running_total
from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"


def quality(text: Column, size: Column) -> Column:
    """Share of words that are letters alone, with at most one closing mark; 0.05 at least."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)) / F.nullif(size, F.lit(0)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order (null last) take ``weights`` in turn and share
    the words of all sources in that proportion. A target stops at ``max_epochs``
    times the source's words and the excess is shared again by weight, which
    ends at one common level: ``target = min(limit, level * weight)``. With the
    sources sorted by limit per weight, the level is the largest of what the
    sources from each place on would get each if all earlier ones were at their
    limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", max_epochs * F.col("source_size").cast("double"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", rest / rest_weight).withColumn("level", F.max("level").over(everything))
    return rows.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, max_epochs: int = 3, seed: int = 1, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, size, source_size, target, times, taken`` for every document, and its columns named in ``carried``.

    ``times``: how often the mix takes the document; ``taken``: its words, repeats counted. The last document taken by sampling is the one
    at which the source's total comes nearest to its target. Null texts have size
    0; a null source is a source of its own; without a doc_id, the text decides the
    draw. Equal inputs give equal results.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    chance = (draw.bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    sized = docs.select("doc_id", "source", size.alias("size"), "text", *carried).select(
        "doc_id", "source", "size", *carried, (-F.log(chance) / quality(F.col("text"), F.col("size"))).alias("key")
    )
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    ordered = stage(running_total(sized, "size", name, ["key", "doc_id"], "before"), "mix-order")
    targets = source_targets(ordered.groupBy("source").agg(F.sum("size").alias("source_size")), max_epochs)
    rows = ordered.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    left = F.col("target") - epochs * F.col("source_size")
    sampled = (F.col("before") + F.col("size") / 2 <= left).cast("long")
    rows = rows.withColumn("times", epochs + sampled)
    return rows.select("doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"), *carried)


def mix_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table."""
    return mix(Tables(spark, folder)["documents"])
