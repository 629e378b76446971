"""Running totals over an ordered table, without any task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.sources.sinks import stage


def running_total(rows: DataFrame, value: str, group: Column, order: list[str], into: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before each one in its group.

    ``group`` is never null. Rows are range-partitioned by group and order, so a
    group with very many rows spreads over several partitions. Each partition is
    summed by itself, and the totals of a group's earlier partitions (one row per
    partition and group) are added.
    """
    ranged = rows.withColumn("_group", group).repartitionByRange("_group", *order).withColumn("_part", F.spark_partition_id())
    ranged = stage(ranged, "running-total")
    within = Window.partitionBy("_part", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("_part", "_group").agg(F.sum(value).alias("_total"))
        .select("_part", "_group", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    )
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(parts, ["_part", "_group"])
        .withColumn(into, F.col("_within") + F.col("_earlier"))
        .drop("_part", "_group", "_within", "_earlier")
    )
