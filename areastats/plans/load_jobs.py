"""Jobs of the load path: gazetteer checks, conforming facts, audits, registry.

Each job takes a SparkSession and the folder that holds the input tables
(``gazetteer``, ``area_facts``, ``geo_levels``, ``geo_coverage``,
``file_manifest``) and returns a DataFrame; nothing is collected except the
level configuration and the list of fact files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import facts as facts_ops
from areastats.operators import hierarchy, load
from areastats.operators.levels import clean_levels, collect_levels, level_acronyms as _acronyms
from areastats.operators.levels import level_key_columns
from areastats.sources import Tables, replace_partitions, write_table

# The project whose level configuration serves jobs that read the gazetteer alone.
DEFAULT_PROJECT = "PAD2018"


def covered_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the gazetteer areas at the levels the dataset covers."""
    t = Tables(spark, data_dir)
    return hierarchy.covered_areas(t["gazetteer"], t["geo_coverage"])


def attach_area_ancestors(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every gazetteer area with its ancestors' segments and names, and its qualified name."""
    t = Tables(spark, data_dir)
    lv_df = clean_levels(t["geo_levels"]).filter(F.col("project") == project)
    levels = collect_levels(lv_df)
    areas = hierarchy.gazetteer_at_levels(t["gazetteer"], lv_df, project).select("project", "sumlev", "fips", "name")
    out = hierarchy.attach_ancestors(areas, t["gazetteer"], lv_df, levels)
    return out.select("sumlev", "fips", "name", "qname", *hierarchy.ancestor_columns(levels))


def fill_down_ancestors(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every gazetteer area's ancestors found by code order instead of code prefixes."""
    t = Tables(spark, data_dir)
    return hierarchy.fill_down_ancestors(t["gazetteer"], clean_levels(t["geo_levels"]), project)


def level_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias column name of every configured level."""
    return _acronyms(Tables(spark, data_dir)["geo_levels"])


def orphan_areas(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Areas whose parent code is missing from the gazetteer."""
    t = Tables(spark, data_dir)
    return hierarchy.orphan_areas(t["gazetteer"], t["geo_levels"], project)


def duplicate_gazetteer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes listed in more than one gazetteer row."""
    return hierarchy.duplicate_codes(Tables(spark, data_dir)["gazetteer"])


def number_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table suffix and title of each listed, delivered fact file."""
    t = Tables(spark, data_dir)
    delivered = t["area_facts"].select("project", F.col("source_file").alias("filename")).distinct()
    return (
        load.number_tables(t["file_manifest"])
        .join(delivered, ["project", "filename"], "left_semi")
        .select("project", "filename", "dataset", "table_suffix", "title")
    )


def level_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor table, table prefix and composite key columns of every project level."""
    t = Tables(spark, data_dir)
    lv = clean_levels(t["geo_levels"]).select("project", "sumlev")
    delivered = t["area_facts"].select("project", F.col("source_file").alias("filename")).distinct()
    first_suffix = (
        load.number_tables(t["file_manifest"])
        .join(delivered, ["project", "filename"], "left_semi")
        .groupBy("project")
        .agg(F.min(F.struct("table_no", "table_suffix"))["table_suffix"].alias("_first"))
    )
    keys = level_key_columns(t["geo_levels"])
    prefix = F.concat_ws("_", "project", "sumlev")
    return (
        lv.join(first_suffix, "project", "left")
        .join(keys, ["project", "sumlev"], "left")
        .select(
            "project",
            "sumlev",
            prefix.alias("table_prefix"),
            F.concat_ws("_", prefix, F.coalesce(F.col("_first"), F.lit("001"))).alias("anchor_table"),
            "key_columns",
        )
    )


def _load_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    lv_df = clean_levels(t["geo_levels"])
    return t, lv_df


def load_level_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed rows of every project's fact files, ready to write per level and file."""
    t, lv_df = _load_inputs(spark, data_dir)
    levels = collect_levels(lv_df)
    return load.conform(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df, levels, t["file_manifest"])


def fact_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, matched, rejected, fanned out and padded by the load, per file."""
    t, lv_df = _load_inputs(spark, data_dir)
    return load.load_audit(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df)


def quarantine_unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows the load cannot place, with the reason."""
    t, lv_df = _load_inputs(spark, data_dir)
    q = load.quarantine(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df)
    return q.select("project", "source_file", "delivered_at", "geo", "sumlev", "reason")


def areas_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered areas a fact file has no row for."""
    t, lv_df = _load_inputs(spark, data_dir)
    return load.areas_without_data(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df)


def missing_level_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and file pairs without data, which need placeholder tables."""
    t, lv_df = _load_inputs(spark, data_dir)
    return load.missing_level_tables(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df, t["file_manifest"])


def check_level_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-table keys that are duplicated or incomplete after the load."""
    t, lv_df = _load_inputs(spark, data_dir)
    levels = collect_levels(lv_df)
    conformed = load.conform(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df, levels, t["file_manifest"])
    return load.check_level_keys(conformed, lv_df, levels)


def repair_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose codes can be recovered by padding them to their level's length."""
    t, lv_df = _load_inputs(spark, data_dir)
    return load.repair_codes(t["area_facts"], t["gazetteer"], lv_df)


def registry_rows(facts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Registry entries ``(desc_name, code_name, project_year)`` of the written tables."""
    delivered = facts.select("project", F.col("source_file").alias("filename")).distinct()
    return (
        load.number_tables(manifest)
        .join(delivered, ["project", "filename"], "left_semi")
        .select(
            F.col("filename").alias("desc_name"),
            F.col("table_suffix").alias("code_name"),
            F.right("project", F.lit(4)).cast("int").alias("project_year"),
        )
        .distinct()
    )


def refresh_table_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry rows of every project year, as written by the load."""
    t = Tables(spark, data_dir)
    return registry_rows(t["area_facts"], t["file_manifest"])


def merge_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with the latest delivery per project, file, level and code."""
    return facts_ops.merge_latest(Tables(spark, data_dir)["area_facts"])


def write_merged_facts(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Upsert the folder's fact rows into the merged fact table at ``target``.

    The table is partitioned by project and file; only partitions with a
    changed key are rewritten. Returns the rows that changed.
    """
    return facts_ops.upsert_latest(Tables(spark, data_dir)["area_facts"], target)


def write_quarantine(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the fact rows the load cannot place, with all their columns and the reason, to ``target``."""
    t, lv_df = _load_inputs(spark, data_dir)
    write_table(load.quarantine(t["area_facts"], t["gazetteer"], t["geo_coverage"], lv_df), target)
    return spark.read.parquet(target)


def write_table_registry(spark: SparkSession, data_dir: str, registry: str) -> DataFrame:
    """Replace the registry rows of every project year loaded from ``data_dir``.

    The registry is partitioned by ``project_year``; the years present in the
    new rows are replaced whole and the other years are kept, so a rerun
    leaves the registry unchanged.
    """
    t = Tables(spark, data_dir)
    replace_partitions(registry_rows(t["area_facts"], t["file_manifest"]), registry, ["project_year"])
    return spark.read.parquet(registry)


def facts_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact row and non-null numeric measure."""
    return facts_ops.long_form(Tables(spark, data_dir)["area_facts"])


def split_wide_tables(spark: SparkSession, data_dir: str, width: int = 200) -> DataFrame:
    """Column chunk of every measure a file fills, for width-limited targets."""
    filled = facts_ops.filled_measures(Tables(spark, data_dir)["area_facts"])
    return facts_ops.split_wide(filled, width)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

LEVEL_IDS = ("SL010", "SL030", "SL040", "SL050", "SL140")
MEASURES = tuple(f"pad_v{n}" for n in range(1, 24))

COVERED_AREAS_SQL = """
SELECT DISTINCT c.dataset, g.sumlev, g.fips, g.name
FROM gazetteer g JOIN (SELECT DISTINCT dataset, label FROM geo_coverage) c ON g.type = c.label
"""

DUPLICATE_GAZETTEER_CODES_SQL = """
SELECT fips, count(*) AS n_rows, list_sort(list_distinct(list(name))) AS names
FROM gazetteer GROUP BY fips HAVING count(*) > 1
"""

ORPHAN_AREAS_SQL = f"""
WITH lv AS (SELECT DISTINCT sumlev, ord, code_len FROM geo_levels WHERE project = '{DEFAULT_PROJECT}'),
pl AS (SELECT c.sumlev, p.sumlev AS parent_sumlev, p.code_len AS parent_len
       FROM lv c JOIN lv p ON p.ord = c.ord - 1)
SELECT DISTINCT g.sumlev, g.fips, left(g.fips, pl.parent_len) AS parent_code
FROM gazetteer g JOIN pl ON g.sumlev = pl.sumlev
WHERE NOT EXISTS (SELECT 1 FROM gazetteer q WHERE q.sumlev = pl.parent_sumlev AND q.fips = left(g.fips, pl.parent_len))
"""

MANIFEST_NUMBERS_SQL = """
SELECT project, filename, split_part(filename, '_', 1) AS dataset, name AS title,
       printf('%03d', CAST(row_number() OVER (PARTITION BY project ORDER BY line) + 4 AS INTEGER)) AS table_suffix
FROM (SELECT DISTINCT * FROM file_manifest)
"""

NUMBER_TABLES_SQL = f"""
SELECT m.project, m.filename, m.dataset, m.table_suffix, m.title
FROM ({MANIFEST_NUMBERS_SQL}) m
WHERE EXISTS (SELECT 1 FROM area_facts f WHERE f.project = m.project AND f.source_file = m.filename)
"""

REFRESH_TABLE_REGISTRY_SQL = f"""
SELECT DISTINCT m.filename AS desc_name, m.table_suffix AS code_name, CAST(right(m.project, 4) AS INTEGER) AS project_year
FROM ({MANIFEST_NUMBERS_SQL}) m
WHERE EXISTS (SELECT 1 FROM area_facts f WHERE f.project = m.project AND f.source_file = m.filename)
"""

FACTS_LONG_FORM_SQL = (
    "SELECT project, source_file, delivered_at, geo, sumlev, measure, value FROM (UNPIVOT (SELECT project, source_file, "
    "delivered_at, geo, sumlev, "
    + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES[:22])
    + " FROM area_facts) ON "
    + ", ".join(MEASURES[:22])
    + " INTO NAME measure VALUE value)"
)


def _ancestor_sql(row: str, levels_alias: str = "lv") -> tuple[str, str, str]:
    """Select list, joins and qname for ancestors of ``row`` (alias with project, fips, row_ord)."""
    cols, joins = [], []
    for lid in LEVEL_IDS:
        p = lid.lower()
        joins.append(
            f"LEFT JOIN {levels_alias} l{p} ON l{p}.project = {row}.project AND l{p}.sumlev = '{lid}' "
            f"LEFT JOIN gazetteer n{p} ON n{p}.sumlev = '{lid}' AND l{p}.ord <= {row}.row_ord "
            f"AND n{p}.fips = left({row}.fips, l{p}.code_len)"
        )
        cols.append(
            f"CASE WHEN l{p}.ord <= {row}.row_ord THEN CASE WHEN l{p}.part_len = 0 THEN left({row}.fips, l{p}.code_len) "
            f"ELSE right(left({row}.fips, l{p}.code_len), l{p}.part_len) END END AS {p}_fips, n{p}.name AS {p}_name"
        )
    qname = "concat_ws(', ', " + ", ".join(f"n{lid.lower()}.name" for lid in reversed(LEVEL_IDS)) + ") AS qname"
    return ", ".join(cols), " ".join(joins), qname


_ANC_COLS, _ANC_JOINS, _ANC_QNAME = _ancestor_sql("g")

ATTACH_AREA_ANCESTORS_SQL = f"""
WITH lv AS (SELECT DISTINCT project, ord, sumlev, code_len, part_len FROM geo_levels WHERE project = '{DEFAULT_PROJECT}'),
g AS (SELECT l.project, g.sumlev, g.fips, g.name, l.ord AS row_ord FROM gazetteer g JOIN lv l ON g.sumlev = l.sumlev)
SELECT g.sumlev, g.fips, g.name, {_ANC_QNAME}, {_ANC_COLS}
FROM g {_ANC_JOINS}
"""

COVERED_BY_FILE_SQL = """
WITH lv AS (SELECT DISTINCT project, ord, sumlev, code_len, part_len FROM geo_levels),
cov AS (SELECT DISTINCT dataset, label FROM geo_coverage),
files AS (SELECT DISTINCT project, source_file, split_part(source_file, '_', 1) AS dataset FROM area_facts)
SELECT f.project, f.source_file, g.sumlev, g.fips, g.name, l.ord AS row_ord
FROM files f JOIN cov c ON c.dataset = f.dataset
JOIN gazetteer g ON g.type = c.label
JOIN lv l ON l.project = f.project AND l.sumlev = g.sumlev
"""

_FACT_MATCH = "f.project = g.project AND f.source_file = g.source_file AND f.geo = g.fips AND (f.sumlev IS NULL OR f.sumlev = g.sumlev)"

LOAD_LEVEL_TABLES_SQL = f"""
WITH lv AS (SELECT DISTINCT project, ord, sumlev, code_len, part_len FROM geo_levels),
g AS ({COVERED_BY_FILE_SQL}),
man AS ({MANIFEST_NUMBERS_SQL})
SELECT g.project, g.source_file, man.table_suffix, g.sumlev, g.fips, g.name, {_ANC_QNAME}, {_ANC_COLS},
       {", ".join(f"f.{m}" for m in MEASURES)}
FROM g LEFT JOIN area_facts f ON {_FACT_MATCH}
LEFT JOIN man ON man.project = g.project AND man.filename = g.source_file
{_ANC_JOINS}
"""

FACT_LOAD_AUDIT_SQL = f"""
WITH g AS ({COVERED_BY_FILE_SQL}),
fk AS (SELECT project, source_file, sumlev, geo, count(*) AS n_rows FROM area_facts GROUP BY ALL),
m AS (SELECT fk.project, fk.source_file, fk.sumlev, fk.geo, any_value(fk.n_rows) AS n_rows, count(g.fips) AS n_match
      FROM fk LEFT JOIN g ON g.project = fk.project AND g.source_file = fk.source_file AND g.fips = fk.geo
                        AND (fk.sumlev IS NULL OR fk.sumlev = g.sumlev)
      GROUP BY fk.project, fk.source_file, fk.sumlev, fk.geo),
per AS (SELECT project, source_file, sum(n_rows) AS input_rows,
               coalesce(sum(n_rows) FILTER (WHERE n_match > 0), 0) AS matched,
               coalesce(sum(n_rows * (n_match - 1)) FILTER (WHERE n_match > 0), 0) AS fanout
        FROM m GROUP BY ALL),
pad AS (SELECT g.project, g.source_file, count(*) AS padded FROM g
        WHERE NOT EXISTS (SELECT 1 FROM area_facts f WHERE {_FACT_MATCH}) GROUP BY ALL)
SELECT per.project, per.source_file, CAST(input_rows AS BIGINT) AS input_rows, CAST(matched AS BIGINT) AS matched_rows,
       CAST(input_rows - matched AS BIGINT) AS rejected_rows, CAST(fanout AS BIGINT) AS fanout_rows,
       CAST(coalesce(padded, 0) AS BIGINT) AS padded_rows
FROM per LEFT JOIN pad USING (project, source_file)
"""

AREAS_WITHOUT_DATA_SQL = f"""
WITH g AS ({COVERED_BY_FILE_SQL})
SELECT DISTINCT g.project, g.source_file, g.sumlev, g.fips FROM g
WHERE NOT EXISTS (SELECT 1 FROM area_facts f WHERE {_FACT_MATCH})
"""

QUARANTINE_UNMATCHED_FACTS_SQL = f"""
WITH g AS ({COVERED_BY_FILE_SQL}),
lens AS (SELECT DISTINCT project, code_len FROM geo_levels)
SELECT f.project, f.source_file, f.delivered_at, f.geo, f.sumlev,
       CASE WHEN NOT regexp_full_match(f.geo, '[0-9]+')
                 OR NOT EXISTS (SELECT 1 FROM lens WHERE lens.project = f.project AND lens.code_len = length(f.geo))
            THEN 'malformed'
            WHEN NOT EXISTS (SELECT 1 FROM gazetteer q WHERE q.fips = f.geo) THEN 'unknown_code'
            ELSE 'not_covered' END AS reason
FROM area_facts f
WHERE NOT EXISTS (SELECT 1 FROM g WHERE {_FACT_MATCH})
"""

MERGE_FACT_DELIVERIES_SQL = (
    "SELECT project, source_file, delivered_at, geo, sumlev, "
    + ", ".join(MEASURES)
    + " FROM (SELECT *, row_number() OVER (PARTITION BY project, source_file, sumlev, geo ORDER BY delivered_at DESC, "
    + ", ".join(f"{m} DESC NULLS LAST" for m in MEASURES)
    + ") AS rn FROM area_facts) WHERE rn = 1"
)

# The measures each file fills: (project, source_file, measure) with a non-null value somewhere.
FILLED_MEASURES_SQL = (
    "SELECT DISTINCT project, source_file, measure FROM (UNPIVOT (SELECT project, source_file, "
    + ", ".join(f"CAST({m} AS VARCHAR) AS {m}" for m in MEASURES)
    + " FROM area_facts) ON " + ", ".join(MEASURES) + " INTO NAME measure VALUE v)"
)

LEVEL_ACRONYMS_SQL = """
WITH l AS (SELECT DISTINCT project, sumlev, label FROM geo_levels),
w AS (SELECT project, sumlev, label,
             string_split_regex(trim(translate(label, '()&/,.\\''%#', '          ')), '\\s+') AS words FROM l)
SELECT project, sumlev, label,
       CASE WHEN len(words) = 1 THEN upper(words[1])
            ELSE upper(array_to_string(list_transform(words, lambda x: left(x, 1)), '')) END AS alias
FROM w
"""

LEVEL_BINDINGS_SQL = f"""
WITH lv AS (SELECT DISTINCT project, ord, sumlev, indent FROM geo_levels),
man AS ({MANIFEST_NUMBERS_SQL}),
firsts AS (SELECT m.project, min(m.table_suffix) AS s FROM man m
           WHERE EXISTS (SELECT 1 FROM area_facts f WHERE f.project = m.project AND f.source_file = m.filename)
           GROUP BY m.project),
keys AS (SELECT a.project, a.sumlev, list(lower(b.sumlev) || '_fips' ORDER BY b.ord) AS key_columns
         FROM lv a JOIN lv b ON a.project = b.project AND b.ord <= a.ord
         WHERE NOT EXISTS (SELECT 1 FROM lv c WHERE c.project = a.project AND c.ord > b.ord AND c.ord <= a.ord
                           AND c.indent <= b.indent)
         GROUP BY a.project, a.sumlev)
SELECT l.project, l.sumlev, l.project || '_' || l.sumlev AS table_prefix,
       l.project || '_' || l.sumlev || '_' || coalesce(f.s, '001') AS anchor_table, k.key_columns
FROM (SELECT DISTINCT project, sumlev FROM geo_levels) l
LEFT JOIN firsts f ON f.project = l.project
LEFT JOIN keys k ON k.project = l.project AND k.sumlev = l.sumlev
"""

MISSING_LEVEL_TABLES_SQL = f"""
WITH lv AS (SELECT DISTINCT project, sumlev, label FROM geo_levels),
cov AS (SELECT DISTINCT dataset, label FROM geo_coverage),
man AS ({MANIFEST_NUMBERS_SQL}),
files AS (SELECT DISTINCT f.project, f.source_file, split_part(f.source_file, '_', 1) AS dataset, m.table_suffix
          FROM area_facts f JOIN man m ON m.project = f.project AND m.filename = f.source_file),
pairs AS (SELECT files.project, lv.sumlev, files.source_file, files.table_suffix
          FROM files JOIN cov ON cov.dataset = files.dataset JOIN lv ON lv.project = files.project AND lv.label = cov.label),
g AS ({COVERED_BY_FILE_SQL})
SELECT p.project, p.sumlev, p.source_file, p.table_suffix,
       CAST((SELECT count(*) FROM g WHERE g.project = p.project AND g.source_file = p.source_file AND g.sumlev = p.sumlev) AS BIGINT) AS n_areas
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM area_facts f JOIN g ON {_FACT_MATCH}
                  WHERE g.project = p.project AND g.source_file = p.source_file AND g.sumlev = p.sumlev)
"""

_SEGMENTS = [f"{lid.lower()}_fips" for lid in LEVEL_IDS]
CHECK_LEVEL_KEYS_SQL = f"""
WITH r AS ({LOAD_LEVEL_TABLES_SQL}),
lv AS (SELECT DISTINCT project, ord, sumlev FROM geo_levels),
k AS (SELECT project, source_file, sumlev, {", ".join(_SEGMENTS)}, count(*) AS n_rows FROM r GROUP BY ALL)
SELECT k.project, k.source_file, k.sumlev, {", ".join("k." + s for s in _SEGMENTS)}, CAST(k.n_rows AS BIGINT) AS n_rows
FROM k JOIN lv own ON own.project = k.project AND own.sumlev = k.sumlev
WHERE k.n_rows > 1 OR EXISTS (
  SELECT 1 FROM lv a WHERE a.project = k.project AND a.ord <= own.ord AND
  (CASE a.sumlev {" ".join(f"WHEN '{s[:5].upper()}' THEN k.{s}" for s in _SEGMENTS)} END) IS NULL)
"""

REPAIR_AREA_CODES_SQL = """
WITH c AS (SELECT row_number() OVER () AS rid, project, source_file, geo, sumlev,
                  regexp_replace(geo, '^\\s+|\\s+$', '', 'g') AS t
           FROM area_facts f WHERE NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.fips = f.geo)),
d AS (SELECT * FROM c WHERE regexp_full_match(t, '[0-9]+')),
lv AS (SELECT DISTINCT project, sumlev, code_len FROM geo_levels),
tries AS (SELECT d.*, lv.sumlev AS lvl,
                 CASE WHEN length(d.t) >= lv.code_len THEN d.t ELSE lpad(d.t, lv.code_len, '0') END AS padded
          FROM d JOIN lv ON lv.project = d.project
          AND (CASE WHEN d.sumlev IS NOT NULL THEN lv.sumlev = d.sumlev ELSE lv.code_len >= length(d.t) END)),
hits AS (SELECT * FROM tries WHERE EXISTS (SELECT 1 FROM gazetteer g WHERE g.fips = tries.padded AND g.sumlev = tries.lvl))
SELECT project, source_file, geo, any_value(padded) AS repaired_geo, any_value(lvl) AS sumlev
FROM hits GROUP BY rid, project, source_file, geo HAVING count(*) = 1
"""

SPLIT_WIDE_TABLES_SQL = f"""
SELECT project, source_file, measure,
       CAST(floor((row_number() OVER (PARTITION BY project, source_file ORDER BY CAST(substr(measure, 6) AS INTEGER)) - 1) / 200) + 1 AS INTEGER) AS chunk_no
FROM ({FILLED_MEASURES_SQL})
"""


def _fill_down_sql() -> str:
    """Ancestors by code order in SQL: running maxima of positions over the whole sorted gazetteer."""
    marks, fills, picks, joins = [], [], [], []
    for lid in LEVEL_IDS:
        p = lid.lower()
        marks.append(f"CASE WHEN r.ord = l{p}.ord THEN r.pos END AS at_{p}, CASE WHEN r.ord < l{p}.ord THEN r.pos END AS up_{p}")
        fills.append(
            f"max(at_{p}) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS at_{p}, "
            f"max(up_{p}) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS up_{p}, ord_{p}, part_{p}"
        )
        picks.append(
            f"CASE WHEN f.ord >= f.ord_{p} AND f.at_{p} IS NOT NULL AND (f.up_{p} IS NULL OR f.at_{p} > f.up_{p}) "
            f"THEN f.at_{p} END AS anc_{p}"
        )
        joins.append(
            f"LEFT JOIN r a{p} ON a{p}.pos = x.anc_{p}"
        )
    lv_join = " ".join(
        f"LEFT JOIN lv l{lid.lower()} ON l{lid.lower()}.sumlev = '{lid}'" for lid in LEVEL_IDS
    )
    seg_cols = ", ".join(
        f"CASE WHEN a{lid.lower()}.pos IS NULL THEN NULL WHEN l{lid.lower()}.part_len = 0 THEN a{lid.lower()}.fips "
        f"ELSE right(a{lid.lower()}.fips, l{lid.lower()}.part_len) END AS {lid.lower()}_fips, "
        f"a{lid.lower()}.name AS {lid.lower()}_name"
        for lid in LEVEL_IDS
    )
    return f"""
WITH lv AS (SELECT DISTINCT sumlev, ord, part_len FROM geo_levels WHERE project = '{DEFAULT_PROJECT}'),
r AS (SELECT g.sumlev, g.fips, g.name, l.ord, row_number() OVER (ORDER BY g.fips, l.ord, g.name) AS pos
      FROM gazetteer g JOIN lv l ON l.sumlev = g.sumlev),
m AS (SELECT r.*, {", ".join(marks)}, {", ".join(f"l{lid.lower()}.ord AS ord_{lid.lower()}, l{lid.lower()}.part_len AS part_{lid.lower()}" for lid in LEVEL_IDS)}
      FROM r {lv_join}),
f AS (SELECT sumlev, fips, name, ord, pos, {", ".join(fills)} FROM m),
x AS (SELECT f.sumlev, f.fips, f.name, {", ".join(picks)} FROM f)
SELECT x.sumlev, x.fips, x.name, {seg_cols}
FROM x {" ".join(joins)} {lv_join}
"""


FILL_DOWN_ANCESTORS_SQL = _fill_down_sql()
