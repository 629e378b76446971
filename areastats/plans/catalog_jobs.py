"""Catalog jobs: describe loaded data, roll catalogs forward, publish documents.

Each takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions import type_codes
from areastats.operators import catalog
from areastats.operators.facts import filled_measures, measure_columns, used_measures
from areastats.operators.levels import clean_levels
from areastats.operators.load import number_tables
from areastats.functions import MOJIBAKE_PAIRS
from areastats.plans.load_jobs import FILLED_MEASURES_SQL, MANIFEST_NUMBERS_SQL, level_bindings
from areastats.sources import Tables, work_dir, write_documents, write_table

TEMPLATE_SURVEY = "PAD2018"

VARIABLE_COLUMNS = [
    "survey", "dataset", "table_name", "name", "guid", "label", "q_label", "indent", "data_type",
    "formatting", "agg_method", "aggregation_str", "fr", "pn",
]


def variable_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean dictionary entry per variable id."""
    return catalog.clean_dictionary(Tables(spark, data_dir)["var_dictionary"])


def undescribed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures with data but no description, and descriptions without data."""
    t = Tables(spark, data_dir)
    return catalog.undescribed_measures(used_measures(t["area_facts"]), t["var_dictionary"])


def _delivered_tables(t: Tables) -> DataFrame:
    delivered = t["area_facts"].select("project", F.col("source_file").alias("filename")).distinct()
    return number_tables(t["file_manifest"]).join(delivered, ["project", "filename"], "left_semi")


def catalog_variables_from_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Catalog variables of every loaded measure, and measures lacking a description."""
    t = Tables(spark, data_dir)
    facts = t["area_facts"]
    types = dict((f.name, f.dataType) for f in facts.schema.fields)
    codes = {m: type_codes(types[m]) for m in measure_columns(facts)}
    return catalog.describe_variables(filled_measures(facts), _delivered_tables(t), t["var_dictionary"], codes)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded measures described as catalog variables with label, indent, types and rule."""
    variables, _ = catalog_variables_from_data(spark, data_dir)
    return variables.select(
        "project", "table_suffix", "table_title", "name", "label", "indent", "data_type", "formatting",
        "agg_method", "aggregation_str",
    )


def catalog_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog variables without data, and loaded measures missing from the catalog."""
    t = Tables(spark, data_dir)
    return catalog.coverage_gaps(t["catalog_variables"], used_measures(t["area_facts"]))


def parse_aggregation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog variable's roll-up rule split into its parts."""
    return catalog.parse_rules(Tables(spark, data_dir)["catalog_variables"])


def unbound_formula_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule operands pointing into another survey or to no variable."""
    return catalog.unbound_operands(Tables(spark, data_dir)["catalog_variables"])


def inherit_from_template(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """Other years' original variables with the template year's attributes."""
    v = Tables(spark, data_dir)["catalog_variables"]
    out = catalog.inherit_variables(v, template)
    return out.filter((F.col("survey") != template) & (F.col("dataset") == "ORG")).select(
        "survey", "table_name", "ord", "guid", "name", "label", "q_label", "indent", "data_type", "formatting",
        "agg_method", "aggregation_str", "fr", "pn",
    )


def apply_map_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog variables with the settings sheet's labels, map types, palettes and cutpoints."""
    t = Tables(spark, data_dir)
    out, _ = catalog.apply_settings(t["catalog_variables"], t["map_settings"], t["palettes"])
    return out.select("survey", "guid", "name", "label", "q_label", "pn", "fr", "aggregation_str")


def ordered_relabels(relabels: DataFrame) -> DataFrame:
    """The relabelling sheet with an explicit ``ord`` in file order, taken at the scan."""
    return relabels.withColumn("ord", F.monotonically_increasing_id())


def relabel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables with titles, categories and display names from the relabelling sheet."""
    t = Tables(spark, data_dir)
    out = catalog.relabel_tables(t["catalog_tables"], ordered_relabels(t["relabels"]))
    return out.select("survey", "guid", "title", "title_wrapped", "data_categories", "display_name")


def unmatched_relabel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabelling sheet rows whose old title matches no table title of their survey."""
    t = Tables(spark, data_dir)
    return catalog.unmatched_relabels(t["catalog_tables"], t["relabels"])


def survey_display_names(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """Each survey's display name after a roll-forward: its sheet name, else the template's with its year."""
    t = Tables(spark, data_dir)
    names = catalog.display_names(t["catalog_tables"], t["catalog_variables"], ordered_relabels(t["relabels"]), template)
    return names.select("survey", "display_name")


def ambiguous_map_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog variables that several settings sheet rows match, which the sheet leaves unchanged."""
    t = Tables(spark, data_dir)
    _, report = catalog.apply_settings(t["catalog_variables"], t["map_settings"], t["palettes"])
    return report.select("survey", "guid", "matches", "sheet_variables")


def unbound_copied_operands(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """Rule operands of the template's derived variables that have no counterpart in a target survey."""
    t = Tables(spark, data_dir)
    targets = [s for s in _surveys(t) if s != template]
    _, report = catalog.copy_derived(t["catalog_variables"], template, targets)
    return report


def _surveys(t: Tables) -> list[str]:
    rows = t["catalog_tables"].select("survey").union(t["catalog_variables"].select("survey")).distinct().collect()
    return sorted(r["survey"] for r in rows)


def copy_derived_tables(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """The template year's derived variables copied to every other year with rebound operands."""
    t = Tables(spark, data_dir)
    targets = [s for s in _surveys(t) if s != template]
    copies, _ = catalog.copy_derived(t["catalog_variables"], template, targets)
    return copies.select("survey", "table_name", "name", "guid", "label", "aggregation_str")


def repair_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog labels and titles with broken encoding repaired."""
    t = Tables(spark, data_dir)
    return catalog.repair_text(t["catalog_variables"], t["catalog_tables"])


def roll_forward(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> dict[str, DataFrame]:
    """The whole roll-forward of every year's catalog from the template year.

    Variables: inherit the template's attributes, receive copies of the
    template's derived tables (replacing the targets' own), take the settings
    sheet and have their text repaired. Tables inherit, receive the copies,
    have their text repaired and are relabelled. Returns the tables and
    variables plus the reports.
    """
    t = Tables(spark, data_dir)
    targets = [s for s in _surveys(t) if s != template]
    variables = catalog.inherit_variables(t["catalog_variables"], template)
    copies, unbound = catalog.copy_derived(variables, template, targets)
    variables = catalog.replace_derived(variables, copies, targets)
    variables, ambiguous = catalog.apply_settings(variables, t["map_settings"], t["palettes"])
    variables = catalog.repair_variable_text(variables)

    tables = catalog.inherit_tables(t["catalog_tables"], template)
    tables = catalog.replace_derived(tables, catalog.copy_derived_tables_rows(tables, template, targets), targets)
    # Titles are repaired before the sheet is applied, so the sheet's old
    # titles, written correctly, find them.
    tables = catalog.relabel_tables(catalog.repair_table_text(tables), ordered_relabels(t["relabels"]))
    tables = catalog.repair_table_text(tables)
    return {"variables": variables, "tables": tables, "unbound_operands": unbound, "ambiguous_settings": ambiguous}


def roll_forward_catalog(spark: SparkSession, data_dir: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """Every catalog variable after the whole roll-forward."""
    return roll_forward(spark, data_dir, template)["variables"].select(*VARIABLE_COLUMNS)


def catalog_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog variables as read back from the catalog documents written for them.

    Writes every survey's document under the checkpoint folder and shreds
    the documents again; the rows must equal the catalog's variable rows,
    which checks that nothing is lost or changed on the way to the documents.
    """
    from areastats.operators.documents import read_documents

    t = Tables(spark, data_dir)
    variables = t["catalog_variables"]
    docs = catalog.catalog_documents(t["catalog_tables"], variables, clean_levels(t["geo_levels"]))
    folder = work_dir(spark, "catalog-documents")
    write_documents(docs, folder, "survey", "document")
    return read_documents(spark, folder)["variables"].select(*variables.columns)


def export_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog document per survey with levels, bindings, datasets, tables and variables."""
    t = Tables(spark, data_dir)
    levels = clean_levels(t["geo_levels"])
    return catalog.catalog_documents(t["catalog_tables"], t["catalog_variables"], levels, level_bindings(spark, data_dir))


# ---------------------------------------------------------------------------
# Writing catalogs


def write_catalog(
    target: str,
    tables: DataFrame,
    variables: DataFrame,
    surveys: DataFrame,
    levels: DataFrame,
    reports: dict[str, DataFrame] | None = None,
    bindings: DataFrame | None = None,
) -> None:
    """Write a whole catalog to ``target``, a location other than its input.

    ``tables``, ``variables`` and ``surveys`` become Parquet tables (the
    first two partitioned by survey), every report ``_reports/{name}``, and
    ``documents`` holds one catalog document per survey (with the level
    bindings when given).
    """
    write_table(tables, f"{target}/tables", ["survey"])
    write_table(variables, f"{target}/variables", ["survey"])
    write_table(surveys, f"{target}/surveys")
    for name, report in (reports or {}).items():
        write_table(report, f"{target}/_reports/{name}")
    docs = catalog.catalog_documents(tables, variables, levels, bindings, surveys)
    write_documents(docs, f"{target}/documents", "survey", "document")


def _new_location(data_dir: str, target: str) -> None:
    if target.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError("catalogs are written to a new location, not over their input")


def write_inherited_catalog(spark: SparkSession, data_dir: str, target: str, template: str = TEMPLATE_SURVEY) -> None:
    """Inherit the template's table and variable attributes and display name; write the catalogs."""
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    tables = catalog.inherit_tables(t["catalog_tables"], template)
    variables = catalog.inherit_variables(t["catalog_variables"], template)
    named = catalog.survey_names(tables, variables, ordered_relabels(t["relabels"]))
    surveys = named.drop("display_name").join(catalog.inherit_display_names(named, template), "survey")
    write_catalog(target, tables, variables, surveys, clean_levels(t["geo_levels"]))


def write_settings_catalog(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Apply the settings sheet and write the catalogs; return the variables matched more than once."""
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    variables, ambiguous = catalog.apply_settings(t["catalog_variables"], t["map_settings"], t["palettes"])
    surveys = catalog.survey_names(t["catalog_tables"], variables)
    write_catalog(target, t["catalog_tables"], variables, surveys, clean_levels(t["geo_levels"]),
                  {"ambiguous_settings": ambiguous})
    return spark.read.parquet(f"{target}/_reports/ambiguous_settings")


def write_relabelled_catalog(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Relabel titles, categories and display names and write the catalogs; return unmatched sheet rows."""
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    sheet = ordered_relabels(t["relabels"])
    tables = catalog.relabel_tables(t["catalog_tables"], sheet).drop("display_name")
    surveys = catalog.survey_names(tables, t["catalog_variables"], sheet)
    write_catalog(target, tables, t["catalog_variables"], surveys, clean_levels(t["geo_levels"]),
                  {"unmatched_relabels": catalog.unmatched_relabels(t["catalog_tables"], sheet)})
    return spark.read.parquet(f"{target}/_reports/unmatched_relabels")


def write_copied_catalog(spark: SparkSession, data_dir: str, target: str, template: str = TEMPLATE_SURVEY) -> DataFrame:
    """Append the template's derived tables to every other survey and write the catalogs.

    Each target's earlier derived tables are replaced by the copies, so a
    rerun does not duplicate them. Returns the operands that could not be rebound.
    """
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    targets = [s for s in _surveys(t) if s != template]
    copies, unbound = catalog.copy_derived(t["catalog_variables"], template, targets)
    variables = catalog.replace_derived(t["catalog_variables"], copies, targets)
    tables = catalog.replace_derived(
        t["catalog_tables"], catalog.copy_derived_tables_rows(t["catalog_tables"], template, targets), targets
    )
    surveys = catalog.survey_names(tables, variables)
    write_catalog(target, tables, variables, surveys, clean_levels(t["geo_levels"]), {"unbound_operands": unbound})
    return spark.read.parquet(f"{target}/_reports/unbound_operands")


def write_repaired_catalog(spark: SparkSession, data_dir: str, target: str) -> None:
    """Repair broken encoding in labels and titles and write the catalogs."""
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    tables = catalog.repair_table_text(t["catalog_tables"])
    variables = catalog.repair_variable_text(t["catalog_variables"])
    write_catalog(target, tables, variables, catalog.survey_names(tables, variables), clean_levels(t["geo_levels"]))


def write_rolled_forward_catalog(spark: SparkSession, data_dir: str, target: str, template: str = TEMPLATE_SURVEY) -> dict[str, DataFrame]:
    """Run the whole roll-forward and write every catalog; return the reports.

    Display names come from the relabelling sheet, else from the template's
    name with the survey's year. Reports: operands that could not be rebound,
    variables matched by several settings rows and relabelling rows that
    match no table.
    """
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    out = roll_forward(spark, data_dir, template)
    sheet = ordered_relabels(t["relabels"])
    tables = out["tables"].drop("display_name")
    surveys = catalog.display_names(tables, out["variables"], sheet, template)
    targets = [s for s in _surveys(t) if s != template]
    inherited = catalog.inherit_tables(t["catalog_tables"], template)
    before_relabel = catalog.repair_table_text(
        catalog.replace_derived(inherited, catalog.copy_derived_tables_rows(inherited, template, targets), targets)
    )
    reports = {
        "unbound_operands": out["unbound_operands"],
        "ambiguous_settings": out["ambiguous_settings"],
        "unmatched_relabels": catalog.unmatched_relabels(before_relabel, sheet),
    }
    write_catalog(target, tables, out["variables"], surveys, clean_levels(t["geo_levels"]), reports)
    return {name: spark.read.parquet(f"{target}/_reports/{name}") for name in reports}


def write_built_catalog(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Describe the loaded measures and write one catalog document per project.

    Surveys, tables and variables get ids hashed from their natural keys, so
    a rerun gives the same ids. Returns the measures without a dictionary
    entry, which get no variable.
    """
    _new_location(data_dir, target)
    t = Tables(spark, data_dir)
    variables, undescribed = catalog_variables_from_data(spark, data_dir)
    categories = _delivered_tables(t).select(
        "project", "table_suffix", F.concat(F.col("datacategories"), F.lit(";")).alias("data_categories")
    )
    table_rows = variables.groupBy("project", "table_suffix").agg(
        F.first("table_title").alias("title"), F.first("table_guid").alias("guid")
    ).join(categories, ["project", "table_suffix"], "left").select(
        F.col("project").alias("survey"), F.lit("ORG").alias("dataset"), F.col("table_suffix").cast("int").alias("ord"),
        "guid", F.concat_ws("_", "project", "table_suffix").alias("name"), "title",
        F.col("title").alias("title_wrapped"), F.col("table_suffix").alias("db_table_suffix"),
        "data_categories",
    )
    var_rows = variables.select(
        F.col("project").alias("survey"), F.lit("ORG").alias("dataset"),
        F.concat_ws("_", "project", "table_suffix").alias("table_name"), "ord", "guid", "name", "label",
        F.col("indent").cast("string").alias("indent"), F.col("data_type").cast("string").alias("data_type"),
        F.col("formatting").cast("string").alias("formatting"), F.col("agg_method").cast("string").alias("agg_method"),
        "aggregation_str",
    )
    surveys = catalog.survey_names(table_rows, var_rows)
    write_catalog(target, table_rows, var_rows, surveys, clean_levels(t["geo_levels"]),
                  {"undescribed_measures": undescribed}, level_bindings(spark, data_dir))
    return spark.read.parquet(f"{target}/_reports/undescribed_measures")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

BOM_SQL = "chr(65279)"
NUMBER_MEASURES = [f"pad_v{n}" for n in range(1, 24)]
DOUBLE_MEASURES = {"pad_v4", "pad_v5", "pad_v21", "pad_v22"}
TEXT_MEASURES = {"pad_v23"}

VARIABLE_DICTIONARY_SQL = f"""
WITH d AS (SELECT CASE WHEN starts_with(id, {BOM_SQL}) THEN substr(id, 2) ELSE id END AS id, label, indent, file_name, line
           FROM var_dictionary WHERE id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line DESC) AS rn FROM d)
SELECT id, label, CAST(coalesce(indent, 0) AS INTEGER) AS indent, file_name, CAST(line AS INTEGER) AS line FROM r WHERE rn = 1
"""

UNDESCRIBED_MEASURES_SQL = f"""
WITH dict AS ({VARIABLE_DICTIONARY_SQL}),
used AS (SELECT DISTINCT project, upper(measure) AS id FROM ({FILLED_MEASURES_SQL}))
SELECT project, id, 'no_description' AS problem FROM used WHERE id NOT IN (SELECT id FROM dict)
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS project, id, 'unused' AS problem FROM dict WHERE id NOT IN (SELECT id FROM used)
"""

_TYPE = "CASE " + " ".join(
    f"WHEN f.measure = '{m}' THEN {4 if m not in DOUBLE_MEASURES | TEXT_MEASURES else (7 if m in DOUBLE_MEASURES else 2)}" for m in NUMBER_MEASURES
) + " END"
_FMT = "CASE " + " ".join(f"WHEN f.measure = '{m}' THEN {0 if m in TEXT_MEASURES else 9}" for m in NUMBER_MEASURES) + " END"
BUILD_CATALOG_SQL = f"""
WITH man AS ({MANIFEST_NUMBERS_SQL}), dict AS ({VARIABLE_DICTIONARY_SQL}), f AS ({FILLED_MEASURES_SQL})
SELECT f.project, m.table_suffix, m.title AS table_title, f.project || '_' || m.table_suffix || '_' || upper(f.measure) AS name,
       d.label, d.indent, CAST({_TYPE} AS INTEGER) AS data_type, CAST({_FMT} AS INTEGER) AS formatting,
       1 AS agg_method, 'Add' AS aggregation_str
FROM f JOIN man m ON m.project = f.project AND m.filename = f.source_file JOIN dict d ON d.id = upper(f.measure)
"""

CATALOG_COVERAGE_GAPS_SQL = f"""
WITH loaded AS (SELECT DISTINCT project AS survey, CAST(substr(measure, 6) AS INTEGER) AS n FROM ({FILLED_MEASURES_SQL})),
org AS (SELECT survey, name, CAST(regexp_extract(name, '_PAD_V(\\d+)$', 1) AS INTEGER) AS n FROM catalog_variables
        WHERE dataset = 'ORG' AND regexp_matches(name, '_PAD_V\\d+$'))
SELECT survey, name, 'no_data' AS problem FROM org
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.survey = org.survey AND l.n = org.n)
UNION ALL
SELECT survey, 'pad_v' || n AS name, 'not_in_catalog' AS problem FROM loaded l
WHERE NOT EXISTS (SELECT 1 FROM org WHERE org.survey = l.survey AND org.n = l.n)
"""

_NONEMPTY = "lambda x: x IS NOT NULL AND x <> ''"
PARSE_AGGREGATION_RULES_SQL = f"""
WITH p AS (SELECT survey, guid, aggregation_str AS a, string_split(aggregation_str, '|') AS f FROM catalog_variables)
SELECT survey, guid, CASE WHEN a IS NULL THEN NULL ELSE f[1] END AS kind,
       CASE WHEN a IS NULL THEN []::VARCHAR[]
            WHEN f[1] IN ('DivisionOfSums', 'Rate') THEN list_filter([f[2], f[3]], {_NONEMPTY})
            WHEN f[1] = 'WeightedAvg' THEN list_filter([f[2]], {_NONEMPTY})
            WHEN f[1] = 'Median' THEN list_filter([f[3]], {_NONEMPTY})
            ELSE []::VARCHAR[] END AS operands,
       CASE WHEN f[1] = 'Rate' THEN TRY_CAST(f[4] AS DOUBLE) END AS multiplier,
       CASE WHEN f[1] = 'Median' THEN list_filter([f[2], f[4], f[5], f[6]], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS extra
FROM p
"""

UNBOUND_FORMULA_OPERANDS_SQL = f"""
WITH r AS (SELECT p.survey, p.guid, v.name, p.operands FROM ({PARSE_AGGREGATION_RULES_SQL}) p
           JOIN (SELECT DISTINCT guid, name FROM catalog_variables) v ON v.guid = p.guid),
o AS (SELECT survey, guid, name, unnest(operands) AS operand, generate_subscripts(operands, 1) AS position FROM r)
SELECT o.survey, o.guid, o.name, CAST(o.position AS INTEGER) AS position, o.operand,
       CASE WHEN EXISTS (SELECT 1 FROM catalog_variables v WHERE v.guid = o.operand) THEN 'other_survey' ELSE 'unknown' END AS status,
       (SELECT min(v.survey) FROM catalog_variables v WHERE v.guid = o.operand) AS target_survey
FROM o WHERE NOT EXISTS (SELECT 1 FROM catalog_variables v WHERE v.guid = o.operand AND v.survey = o.survey)
"""

_VATTRS = list(catalog.INHERITED_VARIABLE_ATTRS)
INHERIT_FROM_TEMPLATE_SQL = f"""
WITH tpl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ord DESC) AS rn
                            FROM catalog_variables WHERE survey = 'PAD2018') WHERE rn = 1),
tgt AS (SELECT *, CASE WHEN starts_with(name, survey) THEN 'PAD2018' || substr(name, length(survey) + 1) ELSE name END AS k
        FROM catalog_variables WHERE survey <> 'PAD2018' AND dataset = 'ORG')
SELECT t.survey, t.table_name, t.ord, t.guid, t.name,
       {", ".join(f"CASE WHEN p.name IS NOT NULL THEN p.{a} ELSE t.{a} END AS {a}" for a in _VATTRS)}
FROM tgt t LEFT JOIN tpl p ON p.name = t.k
"""

_TITLE = "array_to_string(list_transform(string_split(lower(color_palette), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
APPLY_MAP_SETTINGS_SQL = f"""
WITH s AS (SELECT m.project, m.variable, m.name_variable, m.short_name, m.cutpoints,
                  CASE WHEN m.type_of_map IN ('Bubbles', 'bubbles') THEN 'Add'
                       WHEN m.type_of_map IN ('Shaded', 'shaded') THEN 'Rate|||100000' ELSE m.type_of_map END AS agg,
                  coalesce(p.id, m.color_palette) AS pn
           FROM map_settings m LEFT JOIN palettes p ON p.title = {_TITLE.replace('color_palette', 'm.color_palette')}),
v AS (SELECT *, lower(array_to_string(string_split(name, '_')[-2:], '_')) AS short, lower(name) AS full FROM catalog_variables),
m AS (SELECT v.guid, s.*, CASE WHEN lower(s.variable) = v.short THEN 1 ELSE 2 END AS tier
      FROM v JOIN s ON s.project = v.survey AND (lower(s.variable) = v.short OR lower(s.variable) = v.full)),
best AS (SELECT * FROM m WHERE tier = (SELECT min(tier) FROM m m2 WHERE m2.guid = m.guid)),
one AS (SELECT guid FROM best GROUP BY guid HAVING count(*) = 1),
b AS (SELECT best.* FROM best JOIN one USING (guid))
SELECT v.survey, v.guid, v.name, coalesce(b.name_variable, v.label) AS label, coalesce(b.short_name, v.q_label) AS q_label,
       coalesce(b.pn, v.pn) AS pn, coalesce(b.cutpoints, v.fr) AS fr, coalesce(b.agg, v.aggregation_str) AS aggregation_str
FROM v LEFT JOIN b ON b.guid = v.guid
"""

RELABEL_CATALOG_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS ord FROM relabels),
t1 AS (SELECT survey_id, table_old_name, table_new_name FROM
       (SELECT *, row_number() OVER (PARTITION BY survey_id, table_old_name ORDER BY ord) AS rn FROM s WHERE table_old_name IS NOT NULL)
       WHERE rn = 1),
c1 AS (SELECT survey_id, old_category_name, new_category_name FROM
       (SELECT *, row_number() OVER (PARTITION BY survey_id, old_category_name ORDER BY ord) AS rn FROM s WHERE old_category_name IS NOT NULL)
       WHERE rn = 1),
n1 AS (SELECT survey_id, project_name AS display_name FROM
       (SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY ord) AS rn FROM s) WHERE rn = 1),
items AS (SELECT guid, survey, unnest(string_split(data_categories, ';')) AS x,
                 generate_subscripts(string_split(data_categories, ';'), 1) AS i
          FROM catalog_tables WHERE data_categories IS NOT NULL),
cats AS (SELECT items.guid, string_agg(coalesce(c1.new_category_name, items.x), ';' ORDER BY items.i) AS cats
         FROM items LEFT JOIN c1 ON c1.survey_id = items.survey AND c1.old_category_name = items.x GROUP BY items.guid)
SELECT t.survey, t.guid, coalesce(t1.table_new_name, t.title) AS title,
       CASE WHEN t1.table_new_name IS NOT NULL THEN t1.table_new_name ELSE t.title_wrapped END AS title_wrapped,
       CASE WHEN t.data_categories IS NULL THEN NULL ELSE cats.cats END AS data_categories, n1.display_name
FROM catalog_tables t
LEFT JOIN t1 ON t1.survey_id = t.survey AND t1.table_old_name = t.title
LEFT JOIN n1 ON n1.survey_id = t.survey
LEFT JOIN cats ON cats.guid = t.guid
"""


def _repair_sql(column: str) -> str:
    out = column
    for bad, good in MOJIBAKE_PAIRS:
        out = f"replace({out}, '{bad}', '{good}')"
    return out


REPAIR_CATALOG_TEXT_SQL = f"""
SELECT 'variable' AS kind, guid, {_repair_sql('label')} AS text_a, {_repair_sql('q_label')} AS text_b FROM catalog_variables
UNION ALL
SELECT 'table' AS kind, guid, {_repair_sql('title')} AS text_a, {_repair_sql('title_wrapped')} AS text_b FROM catalog_tables
"""

UNMATCHED_RELABEL_ROWS_SQL = """
SELECT survey_id, table_old_name, table_new_name FROM relabels r
WHERE table_old_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_tables t WHERE t.survey = r.survey_id AND t.title = r.table_old_name)
"""

SURVEY_DISPLAY_NAMES_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS ord FROM relabels),
firsts AS (SELECT survey_id AS survey, project_name FROM
           (SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY ord) AS rn FROM s) WHERE rn = 1),
ids AS (SELECT survey FROM catalog_tables UNION SELECT survey FROM catalog_variables),
named AS (SELECT ids.survey, f.survey IS NOT NULL AS has_row, coalesce(f.project_name, ids.survey) AS name
          FROM ids LEFT JOIN firsts f ON f.survey = ids.survey),
tpl AS (SELECT max(name) AS name FROM named WHERE survey = '{TEMPLATE_SURVEY}')
SELECT n.survey,
       CASE WHEN n.has_row OR n.survey = '{TEMPLATE_SURVEY}' THEN n.name
            WHEN contains(tpl.name, '{TEMPLATE_SURVEY[-4:]}') THEN replace(tpl.name, '{TEMPLATE_SURVEY[-4:]}', right(n.survey, 4))
            ELSE concat_ws(' ', tpl.name, right(n.survey, 4)) END AS display_name
FROM named n, tpl
"""

AMBIGUOUS_MAP_SETTINGS_SQL = f"""
WITH s AS (SELECT project, variable FROM map_settings),
v AS (SELECT *, lower(array_to_string(string_split(name, '_')[-2:], '_')) AS short, lower(name) AS full FROM catalog_variables),
m AS (SELECT v.guid, v.survey, s.variable, CASE WHEN lower(s.variable) = v.short THEN 1 ELSE 2 END AS tier
      FROM v JOIN s ON s.project = v.survey AND (lower(s.variable) = v.short OR lower(s.variable) = v.full)),
best AS (SELECT * FROM m WHERE tier = (SELECT min(tier) FROM m m2 WHERE m2.guid = m.guid))
SELECT survey, guid, CAST(count(*) AS BIGINT) AS matches, list_sort(list(variable)) AS sheet_variables FROM best
GROUP BY guid, survey HAVING count(*) > 1
"""

UNBOUND_COPIED_OPERANDS_SQL = f"""
WITH src AS (SELECT * FROM catalog_variables WHERE survey = '{TEMPLATE_SURVEY}' AND dataset = 'SE'),
targets AS (SELECT DISTINCT survey FROM (SELECT survey FROM catalog_tables UNION SELECT survey FROM catalog_variables)
            WHERE survey <> '{TEMPLATE_SURVEY}'),
fields AS (SELECT s.guid AS source_guid, unnest(string_split(s.aggregation_str, '|')) AS operand,
                  generate_subscripts(string_split(s.aggregation_str, '|'), 1) AS field
           FROM src s WHERE s.aggregation_str IS NOT NULL),
owned AS (SELECT f.*, o.survey AS owner, o.name AS owner_name FROM fields f
          JOIN catalog_variables o ON o.guid = f.operand WHERE f.field > 1),
wanted AS (SELECT t.survey, w.source_guid, w.field, w.operand,
                  CASE WHEN starts_with(w.owner_name, w.owner) THEN t.survey || substr(w.owner_name, length(w.owner) + 1)
                       ELSE w.owner_name END AS wanted_name
           FROM owned w, targets t)
SELECT survey, source_guid, CAST(field AS INTEGER) AS field, operand, wanted_name FROM wanted
WHERE NOT EXISTS (SELECT 1 FROM catalog_variables v WHERE v.survey = wanted.survey AND v.name = wanted.wanted_name)
"""

CATALOG_ROUND_TRIP_SQL = "SELECT * FROM catalog_variables"
