"""Writing the load: one table per project, level and file, with audit and registry.

``write_level_tables`` runs the whole load of a folder of inputs:

1. conform every project's fact files (``load.conform``; a dataset without
   coverage stops the job with ``CoverageError`` before anything is written);
2. stage the conformed rows once, partitioned by project, file and level,
   under the cluster's checkpoint folder;
3. write each level table ``{project}_{sumlev}_{suffix}`` from its staged
   partition (partition pruning reads only that table's rows), with the
   file's measures renamed ``{project}_{suffix}_{measure}`` and one alias
   column per level of the project, named by the acronym of its label and
   holding that level's code segment. A file with more measures than
   ``width`` is written as chunk tables ``..._{suffix}_{chunk}``, numbered
   from 001, each repeating the geography columns;
4. write the load audit, then replace the loaded project years' rows of the
   table registry.

Every table is replaced as a whole and the registry by year, so running the
job again, also after a stop part-way, leaves the same tables and registry.
The number of tables is set by the configuration (projects x files x
levels); the configuration and each file's list of measures are the only
things collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import load
from areastats.operators.facts import filled_measures, measure_columns, measure_number, split_wide
from areastats.operators.hierarchy import ancestor_columns, attach_ancestors
from areastats.operators.levels import Level, clean_levels, collect_levels, col_prefix, level_acronyms
from areastats.plans.load_jobs import MANIFEST_NUMBERS_SQL, SPLIT_WIDE_TABLES_SQL, registry_rows
from areastats.sources import Tables, remove_folder, replace_partitions, run_writes, stage_at, write_table

GEOGRAPHY_COLUMNS = ("fips", "name", "qname")
DEFAULT_WIDTH = 200


@dataclass(frozen=True)
class TableSpec:
    """One level table to write (one chunk of it when the file is split)."""

    project: str
    source_file: str
    table_suffix: str
    sumlev: str
    chunk_no: int
    n_chunks: int
    measures: tuple[str, ...]

    @property
    def name(self) -> str:
        base = f"{self.project}_{self.sumlev}_{self.table_suffix}"
        return base if self.n_chunks == 1 else f"{base}_{self.chunk_no:03d}"


def measure_chunks(measures: list[str], width: int) -> list[tuple[str, ...]]:
    """Measures ordered by their number, cut into chunks of at most ``width``."""
    ordered = sorted(measures, key=lambda m: (measure_number(m), m))
    return [tuple(ordered[i : i + width]) for i in range(0, len(ordered), width)] or [()]


def aliases_by_project(geo_levels: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Per project, ``(alias, segment column)`` of each of its levels, top first."""
    rows = level_acronyms(geo_levels).join(clean_levels(geo_levels).select("project", "sumlev", "ord"), ["project", "sumlev"])
    out: dict[str, list[tuple[str, str]]] = {}
    for r in rows.orderBy("project", "ord").collect():
        out.setdefault(r["project"], []).append((r["alias"], f"{col_prefix(r['sumlev'])}_fips"))
    return out


def table_specs(
    facts: DataFrame, manifest: DataFrame, coverage: DataFrame, levels_df: DataFrame, width: int = DEFAULT_WIDTH
) -> tuple[list[TableSpec], list[tuple[str, str]]]:
    """The tables of a load, and the delivered files that the manifest does not list.

    A table exists for every listed, delivered file and every level of its
    project that the file's dataset covers, whether or not the file has rows
    at that level (areas without data are padded).
    """
    files = load.delivered_files(facts)
    numbered = load.number_tables(manifest).select("project", F.col("filename").alias("source_file"), "table_suffix")
    labels = load.file_labels(files, coverage)
    lv = clean_levels(levels_df).select("project", "sumlev", "label")
    pairs = labels.join(lv, ["project", "label"]).select("project", "source_file", "sumlev")
    listed = pairs.join(numbered, ["project", "source_file"], "left")
    fills = {(r["project"], r["source_file"]): list(r["measures"]) for r in filled_measures(facts).collect()}
    specs, unlisted = [], set()
    for r in listed.orderBy("project", "source_file", "sumlev").collect():
        if r["table_suffix"] is None:
            unlisted.add((r["project"], r["source_file"]))
            continue
        chunks = measure_chunks(fills.get((r["project"], r["source_file"]), []), width)
        for i, chunk in enumerate(chunks, start=1):
            specs.append(TableSpec(r["project"], r["source_file"], r["table_suffix"], r["sumlev"], i, len(chunks), chunk))
    return specs, sorted(unlisted)


def load_table_inventory(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every table the whole load writes, as one DataFrame job.

    One row per listed, delivered file, level of its project that its
    dataset covers, and column chunk of its measures (``width`` measures per
    chunk): ``(project, source_file, sumlev, table_suffix, chunk_no,
    table_name)``. Unlisted files write no table and give no row.
    """
    t = Tables(spark, data_dir)
    facts = t["area_facts"]
    lv = clean_levels(t["geo_levels"])
    files = load.delivered_files(facts)
    numbered = load.number_tables(t["file_manifest"]).select(
        "project", F.col("filename").alias("source_file"), "table_suffix"
    )
    labels = load.file_labels(files, t["geo_coverage"])
    pairs = labels.join(lv.select("project", "sumlev", "label"), ["project", "label"]).select(
        "project", "source_file", "sumlev"
    ).join(numbered, ["project", "source_file"])
    chunks = split_wide(filled_measures(facts), width).groupBy("project", "source_file").agg(
        F.max("chunk_no").alias("_n")
    )
    rows = pairs.join(chunks, ["project", "source_file"], "left").withColumn("_n", F.coalesce("_n", F.lit(1)))
    rows = rows.withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    base = F.concat_ws("_", "project", "sumlev", "table_suffix")
    name = F.when(F.col("_n") > 1, F.concat_ws("_", base, F.lpad(F.col("chunk_no").cast("string"), 3, "0"))).otherwise(base)
    return rows.select("project", "source_file", "sumlev", "table_suffix", F.col("chunk_no").cast("int"), name.alias("table_name"))


def logical_tables(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One catalog table per project and table suffix, over the level tables the load writes.

    A file's tables at every level (and every chunk) are one table for the
    catalog: ``{project}_{suffix}``, anchored on the first of its level
    tables by name, titled by the manifest. Suffixes without a title are left
    out. Returns ``(project, table_suffix, name, anchor_table, title,
    n_level_tables)``.
    """
    t = Tables(spark, data_dir)
    inventory = load_table_inventory(spark, data_dir, width)
    titles = load.number_tables(t["file_manifest"]).select("project", "table_suffix", "title")
    grouped = inventory.groupBy("project", "table_suffix").agg(
        F.min("table_name").alias("anchor_table"), F.count("*").alias("n_level_tables")
    )
    return grouped.join(titles, ["project", "table_suffix"]).filter(F.col("title").isNotNull()).select(
        "project", "table_suffix", F.concat_ws("_", "project", "table_suffix").alias("name"), "anchor_table", "title",
        "n_level_tables",
    )


def level_table(rows: DataFrame, spec: TableSpec, levels: list[Level], aliases: list[tuple[str, str]]) -> DataFrame:
    """The columns of one level table, selected from conformed rows of its partition."""
    part = rows.filter(
        (F.col("project") == spec.project) & (F.col("source_file") == spec.source_file) & (F.col("sumlev") == spec.sumlev)
    )
    renamed = [F.col(m).alias(f"{spec.project}_{spec.table_suffix}_{m}") for m in spec.measures]
    return part.select(
        *GEOGRAPHY_COLUMNS,
        *ancestor_columns(levels),
        *[F.col(src).alias(alias) for alias, src in aliases],
        *renamed,
    ).sortWithinPartitions("fips")


def write_level_tables(
    spark: SparkSession,
    data_dir: str,
    target: str,
    *,
    registry: str | None = None,
    width: int = DEFAULT_WIDTH,
    threads: int = 8,
) -> dict[str, DataFrame]:
    """Run the whole load of ``data_dir`` into ``target``; return the written tables and reports.

    Tables go to ``{target}/{name}``, the audit to ``{target}/_load_audit``
    and the registry (partitioned by year) to ``registry`` or
    ``{target}/_table_registry``. Returns ``tables`` (what was written),
    ``audit``, ``registry`` and ``unlisted_files`` (delivered files without a
    manifest entry, which cannot be named and are not written).
    """
    t = Tables(spark, data_dir)
    facts, gazetteer, coverage, manifest = t["area_facts"], t["gazetteer"], t["geo_coverage"], t["file_manifest"]
    lv_df = clean_levels(t["geo_levels"])
    levels = collect_levels(lv_df)
    specs, unlisted = table_specs(facts, manifest, coverage, lv_df, width)
    conformed = load.conform(facts, gazetteer, coverage, lv_df, levels, manifest)
    staged_path, staged = stage_at(conformed.drop("table_suffix"), "load-level-rows", ["project", "source_file", "sumlev"])
    aliases = aliases_by_project(lv_df)
    run_writes(
        ((level_table(staged, s, levels, aliases.get(s.project, [])), f"{target}/{s.name}") for s in specs),
        threads=threads,
    )
    # The staged rows are as large as the load itself; they are not kept.
    remove_folder(spark, staged_path)
    audit_path = f"{target}/_load_audit"
    write_table(load.load_audit(facts, gazetteer, coverage, lv_df), audit_path)
    registry_path = registry or f"{target}/_table_registry"
    replace_partitions(registry_rows(facts, manifest), registry_path, ["project_year"])
    written = spark.createDataFrame(
        [(s.project, s.source_file, s.sumlev, s.table_suffix, s.chunk_no, s.name, f"{target}/{s.name}") for s in specs],
        "project string, source_file string, sumlev string, table_suffix string, chunk_no int, table_name string, path string",
    )
    return {
        "tables": written,
        "audit": spark.read.parquet(audit_path),
        "registry": spark.read.parquet(registry_path),
        "unlisted_files": spark.createDataFrame(unlisted, "project string, source_file string"),
    }


def write_placeholder_tables(
    spark: SparkSession, data_dir: str, target: str, *, width: int = DEFAULT_WIDTH, threads: int = 8
) -> DataFrame:
    """Write a table for every level and file pair without data; return the pairs written.

    Each holds the level's covered areas with their ancestors and the file's
    measures as typed NULL columns, so readers find every table of the load,
    with the types the file's other tables have.
    """
    t = Tables(spark, data_dir)
    facts, gazetteer, coverage, manifest = t["area_facts"], t["gazetteer"], t["geo_coverage"], t["file_manifest"]
    lv_df = clean_levels(t["geo_levels"])
    levels = collect_levels(lv_df)
    missing = {
        (r["project"], r["source_file"], r["sumlev"])
        for r in load.missing_level_tables(facts, gazetteer, coverage, lv_df, manifest).collect()
    }
    specs, _ = table_specs(facts, manifest, coverage, lv_df, width)
    specs = [s for s in specs if (s.project, s.source_file, s.sumlev) in missing]
    types = dict((f.name, f.dataType) for f in facts.schema.fields)
    labels = load.file_labels(load.delivered_files(facts), coverage)
    areas = attach_ancestors(load.project_areas(gazetteer, lv_df), gazetteer, lv_df, levels)
    covered = load.covered_by_file(areas, labels).withColumns(
        {m: F.lit(None).cast(types[m]) for m in measure_columns(facts)}
    )
    aliases = aliases_by_project(lv_df)
    run_writes(
        ((level_table(covered, s, levels, aliases.get(s.project, [])), f"{target}/{s.name}") for s in specs),
        threads=threads,
    )
    return spark.createDataFrame(
        [(s.project, s.sumlev, s.source_file, s.table_suffix, s.name) for s in specs] or [],
        "project string, sumlev string, source_file string, table_suffix string, table_name string",
    )


__all__ = [
    "TableSpec",
    "load_table_inventory",
    "logical_tables",
    "measure_chunks",
    "table_specs",
    "write_level_tables",
    "write_placeholder_tables",
]


# ---------------------------------------------------------------------------
# DuckDB statement of the table inventory, over views named like the tables.

LOAD_TABLE_INVENTORY_SQL = f"""
WITH lv AS (SELECT DISTINCT project, sumlev, label FROM geo_levels),
cov AS (SELECT DISTINCT dataset, label FROM geo_coverage),
man AS ({MANIFEST_NUMBERS_SQL}),
files AS (SELECT DISTINCT f.project, f.source_file, split_part(f.source_file, '_', 1) AS dataset, m.table_suffix
          FROM area_facts f JOIN man m ON m.project = f.project AND m.filename = f.source_file),
pairs AS (SELECT files.project, files.source_file, lv.sumlev, files.table_suffix
          FROM files JOIN cov ON cov.dataset = files.dataset JOIN lv ON lv.project = files.project AND lv.label = cov.label),
chunks AS (SELECT project, source_file, max(chunk_no) AS n FROM ({SPLIT_WIDE_TABLES_SQL}) GROUP BY ALL),
r AS (SELECT p.*, coalesce(c.n, 1) AS n FROM pairs p
      LEFT JOIN chunks c ON c.project = p.project AND c.source_file = p.source_file),
x AS (SELECT r.*, CAST(unnest(range(1, n + 1)) AS INTEGER) AS chunk_no FROM r)
SELECT project, source_file, sumlev, table_suffix, chunk_no,
       CASE WHEN n > 1 THEN project || '_' || sumlev || '_' || table_suffix || '_' || lpad(CAST(chunk_no AS VARCHAR), 3, '0')
            ELSE project || '_' || sumlev || '_' || table_suffix END AS table_name
FROM x
"""

LOGICAL_TABLES_SQL = f"""
WITH inv AS ({LOAD_TABLE_INVENTORY_SQL}),
man AS ({MANIFEST_NUMBERS_SQL}),
g AS (SELECT project, table_suffix, min(table_name) AS anchor_table, count(*) AS n_level_tables FROM inv GROUP BY ALL)
SELECT g.project, g.table_suffix, g.project || '_' || g.table_suffix AS name, g.anchor_table, m.title, g.n_level_tables
FROM g JOIN man m ON m.project = g.project AND m.table_suffix = g.table_suffix
WHERE m.title IS NOT NULL
"""
