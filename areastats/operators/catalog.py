"""The catalog of surveys, tables and variables, as flat DataFrames.

Every operation works on all surveys at once, keyed by ``survey``. Catalog
text attributes are strings; an absent attribute (NULL) differs from an empty
one. Catalogs are small next to the facts, but nothing here collects them:
each step is a join or a grouping keyed by survey, so many years of many
projects roll forward in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions import parse_rule, repair_mojibake, stable_guid, title_case

BOM = "﻿"

# Attributes one year's original variables take from the template year.
INHERITED_VARIABLE_ATTRS = (
    "label", "q_label", "indent", "data_type", "formatting", "agg_method", "aggregation_str", "fr", "pn",
)
# Attributes one year's original tables take from the template year.
INHERITED_TABLE_ATTRS = (
    "title", "title_wrapped", "data_categories", "percent_base_min", "universe", "visible", "notes",
)
# Map types of the settings sheet and the roll-up rule each stands for.
MAP_TYPE_RULES = (
    ("Bubbles", "Add"),
    ("bubbles", "Add"),
    ("Shaded", "Rate|||100000"),
    ("shaded", "Rate|||100000"),
)


class DictionaryWidthError(ValueError):
    """Dictionary rows mix two- and three-field widths."""


# ---------------------------------------------------------------------------
# Variable dictionary


def clean_dictionary(dictionary: DataFrame) -> DataFrame:
    """One entry per id: BOM stripped, blank lines skipped, the greatest (file, line) wins.

    Returns ``(id, label, indent, file_name, line)`` with a NULL indent read as 0.
    """
    rows = dictionary.filter(F.col("id").isNotNull()).withColumn("id", F.regexp_replace("id", f"^{BOM}", ""))
    best = F.max(F.struct("file_name", "line", "label", "indent")).alias("_w")
    return rows.groupBy("id").agg(best).select(
        "id",
        F.col("_w.label").alias("label"),
        F.coalesce(F.col("_w.indent"), F.lit(0)).cast("int").alias("indent"),
        F.col("_w.file_name").alias("file_name"),
        F.col("_w.line").cast("int").alias("line"),
    )


def read_dictionary_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read variable description text files into ``(file_name, line, id, label, indent)``.

    Each file holds ``id,label`` or ``id,label,indent`` lines (UTF-8, maybe
    with a byte-order mark). Blank lines give NULL id and label. Files are
    read whole, one per task, to number their lines exactly; description
    files are a few kilobytes. Mixing two- and three-field rows is an error.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value")
    )
    lines = raw.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("_pos", "text")).select(
        "file_name", (F.col("_pos") + 1).alias("line"), "text"
    )
    # Split on commas outside double quotes.
    fields = F.split("text", r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    blank = F.trim(F.regexp_replace("text", f"^{BOM}", "")) == ""
    parsed = lines.select(
        "file_name",
        "line",
        F.when(blank, F.lit(None)).otherwise(F.size(fields)).alias("_width"),
        F.when(~blank, F.get(fields, 0)).alias("id"),
        F.when(~blank, F.regexp_replace(F.get(fields, 1), r'^"|"$', "")).alias("label"),
        F.when(~blank, F.trim(F.get(fields, 2)).try_cast("int")).alias("indent"),
    )
    widths = [r["_width"] for r in parsed.filter(F.col("_width").isNotNull()).select("_width").distinct().collect()]
    if len(widths) > 1:
        raise DictionaryWidthError(f"dictionary rows have mixed field counts: {sorted(widths)}")
    # The newline that ends a file's last line leaves an empty piece after it.
    last = parsed.withColumn("_last", F.max("line").over(Window.partitionBy("file_name")))
    trailing_blank = F.col("id").isNull() & (F.col("line") == F.col("_last"))
    return last.filter(~trailing_blank).drop("_width", "_last")


# ---------------------------------------------------------------------------
# Catalog from loaded data


def measure_id(measure: Column | str) -> Column:
    """Dictionary id of a measure column: ``pad_v12`` gives ``PAD_V12``."""
    return F.upper(F.col(measure) if isinstance(measure, str) else measure)


def describe_variables(
    filled: DataFrame, tables: DataFrame, dictionary: DataFrame, type_codes: dict[str, tuple[int, int]]
) -> tuple[DataFrame, DataFrame]:
    """Catalog variables for every filled measure of every listed, delivered file.

    ``filled``: ``(project, source_file, measures)``; ``tables``: the numbered
    manifest; ``type_codes``: measure to (dataType, formatting). Returns the
    variables and the report of measures without a dictionary entry.
    """
    codes = F.create_map(*[x for m, (dt, fm) in type_codes.items() for x in (F.lit(m), F.array(F.lit(dt), F.lit(fm)))])
    listed = tables.select(
        "project", F.col("filename").alias("source_file"), "table_suffix", "table_no", F.col("title").alias("table_title")
    )
    per_measure = (
        filled.join(F.broadcast(listed), ["project", "source_file"])
        .select("project", "source_file", "table_suffix", "table_no", "table_title", F.posexplode("measures").alias("ord", "measure"))
        .withColumn("id", measure_id("measure"))
    )
    dic = clean_dictionary(dictionary).select("id", "label", "indent")
    variables = per_measure.join(dic, "id").select(
        "project",
        "table_suffix",
        "table_title",
        F.concat_ws("_", "project", "table_suffix", "id").alias("name"),
        "label",
        F.col("indent").cast("int").alias("indent"),
        F.element_at(codes, F.col("measure"))[0].cast("int").alias("data_type"),
        F.element_at(codes, F.col("measure"))[1].cast("int").alias("formatting"),
        F.lit(1).alias("agg_method"),
        F.lit("Add").alias("aggregation_str"),
        (F.col("ord") + 1).alias("ord"),
        "source_file",
    )
    variables = variables.withColumns(
        {
            "guid": stable_guid(F.lit("variable"), F.col("name")),
            "table_guid": stable_guid(F.lit("table"), F.col("project"), F.col("table_suffix")),
            "survey_guid": stable_guid(F.lit("survey"), F.col("project")),
        }
    )
    undescribed = per_measure.join(dic, "id", "left_anti").select("project", "source_file", "measure", "id")
    return variables, undescribed


def undescribed_measures(used: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Used measures without a description, and descriptions no project uses.

    ``used``: ``(project, measure)``. Returns ``(project, id, problem)``.
    """
    dic = clean_dictionary(dictionary).select("id")
    u = used.select("project", measure_id("measure").alias("id")).distinct()
    no_desc = u.join(dic, "id", "left_anti").select("project", "id", F.lit("no_description").alias("problem"))
    unused = dic.join(u.select("id"), "id", "left_anti").select(
        F.lit(None).cast("string").alias("project"), "id", F.lit("unused").alias("problem")
    )
    return no_desc.unionByName(unused)


def variable_measure_number(name: Column | str) -> Column:
    """Measure number carried by a variable name ending ``_PAD_V{N}`` (NULL otherwise)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.rlike(r"_PAD_V\d+$"), F.regexp_extract(c, r"_PAD_V(\d+)$", 1).cast("int"))


def coverage_gaps(variables: DataFrame, used: DataFrame) -> DataFrame:
    """Catalog variables without data and loaded measures without a catalog variable."""
    org = variables.filter(F.col("dataset") == "ORG").select(
        "survey", "name", variable_measure_number("name").alias("n")
    ).filter(F.col("n").isNotNull())
    loaded = used.select(
        F.col("project").alias("survey"), F.regexp_extract("measure", r"(\d+)$", 1).cast("int").alias("n")
    ).distinct()
    no_data = org.join(loaded, ["survey", "n"], "left_anti").select("survey", "name", F.lit("no_data").alias("problem"))
    not_in_catalog = loaded.join(org.select("survey", "n"), ["survey", "n"], "left_anti").select(
        "survey", F.concat(F.lit("pad_v"), F.col("n").cast("string")).alias("name"), F.lit("not_in_catalog").alias("problem")
    )
    return no_data.unionByName(not_in_catalog)


# ---------------------------------------------------------------------------
# Rules and operands


def parse_rules(variables: DataFrame) -> DataFrame:
    """Each variable's rule split into kind, operands, multiplier and extra slots."""
    return variables.select("survey", "guid", parse_rule("aggregation_str").alias("_r")).select(
        "survey", "guid", "_r.kind", "_r.operands", "_r.multiplier", "_r.extra"
    )


def unbound_operands(variables: DataFrame) -> DataFrame:
    """Rule operands that are no variable of the same survey.

    ``status`` is ``other_survey`` (with ``target_survey``) or ``unknown``.
    """
    ops = variables.select("survey", "guid", "name", parse_rule("aggregation_str")["operands"].alias("_ops")).select(
        "survey", "guid", "name", F.posexplode("_ops").alias("_pos", "operand")
    )
    owners = variables.select(F.col("guid").alias("operand"), F.col("survey").alias("_owner")).distinct()
    j = ops.join(owners, "operand", "left")
    # An operand owned by several surveys is bound when one of them is its own.
    per = j.groupBy("survey", "guid", "name", "_pos", "operand").agg(
        F.max((F.col("_owner") == F.col("survey")).cast("int")).alias("_same"),
        F.min("_owner").alias("_other"),
    )
    unbound = per.filter(F.coalesce(F.col("_same"), F.lit(0)) == 0)
    return unbound.select(
        "survey",
        "guid",
        "name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "operand",
        F.when(F.col("_other").isNotNull(), "other_survey").otherwise("unknown").alias("status"),
        F.col("_other").alias("target_survey"),
    )


# ---------------------------------------------------------------------------
# Roll forward from a template year


def swap_survey(name: Column | str, survey: Column | str, new_survey: Column | str) -> Column:
    """Replace a leading survey id in a name with another (a literal id or a column)."""
    n = F.col(name) if isinstance(name, str) else name
    s = F.col(survey) if isinstance(survey, str) else survey
    ns = F.lit(new_survey) if isinstance(new_survey, str) else new_survey
    return F.when(n.startswith(s), F.concat(ns, F.substring(n, F.length(s) + 1, 1 << 20))).otherwise(n)


def inherit_variables(variables: DataFrame, template: str) -> DataFrame:
    """Original variables of other surveys take the template's attributes, matched by name.

    The match swaps the leading survey id for the template's; among several
    template rows the greatest ord wins. Unmatched rows keep their values.
    Template rows and derived datasets pass through unchanged.
    """
    tpl = variables.filter(F.col("survey") == template)
    best = tpl.groupBy(F.col("name").alias("_key")).agg(
        F.max(F.struct(F.col("ord"), *[F.col(a) for a in INHERITED_VARIABLE_ATTRS])).alias("_t")
    ).withColumn("_hit", F.lit(True))
    is_target = (F.col("survey") != template) & (F.col("dataset") == "ORG")
    keyed = variables.withColumn("_key", F.when(is_target, swap_survey("name", "survey", template)))
    j = keyed.join(best, "_key", "left")
    hit = is_target & F.col("_hit").isNotNull()
    return j.select(
        *[F.when(hit, F.col(f"_t.{c}")).otherwise(F.col(c)).alias(c) if c in INHERITED_VARIABLE_ATTRS else F.col(c)
          for c in variables.columns]
    )


def inherit_tables(tables: DataFrame, template: str) -> DataFrame:
    """Original tables of other surveys take the template table's attributes by table suffix."""
    tpl = tables.filter(F.col("survey") == template)
    best = tpl.groupBy(F.col("db_table_suffix").alias("_key")).agg(
        F.max(F.struct(F.col("ord"), *[F.col(a) for a in INHERITED_TABLE_ATTRS])).alias("_t")
    ).withColumn("_hit", F.lit(True))
    is_target = (F.col("survey") != template) & (F.col("dataset") == "ORG")
    j = tables.withColumn("_key", F.when(is_target, F.col("db_table_suffix"))).join(best, "_key", "left")
    hit = is_target & F.col("_hit").isNotNull()
    return j.select(
        *[F.when(hit, F.col(f"_t.{c}")).otherwise(F.col(c)).alias(c) if c in INHERITED_TABLE_ATTRS else F.col(c)
          for c in tables.columns]
    )


def year_display_name(template_name: Column, year: Column, template_year: Column) -> Column:
    """The template's display name with ``year`` for the template's own year, or appended if that does not occur.

    Other years in the name, such as a base year, stay.
    """
    return F.when(F.contains(template_name, template_year), F.replace(template_name, template_year, year)).otherwise(
        F.concat_ws(" ", template_name, year)
    )


def inherit_display_names(surveys: DataFrame, template: str) -> DataFrame:
    """``(survey, display_name)`` of every survey derived from the template's name.

    A survey's year is the last four characters of its id.
    """
    tpl = (
        surveys.filter(F.col("survey") == template)
        .agg(F.max("display_name").alias("_tpl"))
        .withColumn("_k", F.lit(1))
    )
    # One row: the template's name, joined to every survey.
    return surveys.withColumn("_k", F.lit(1)).join(F.broadcast(tpl), "_k", "left").select(
        "survey",
        F.when(F.col("survey") == template, F.col("display_name"))
        .otherwise(year_display_name(F.col("_tpl"), F.right("survey", F.lit(4)), F.lit(template[-4:])))
        .alias("display_name"),
    )


def short_name(name: Column | str) -> Column:
    """Last two ``_`` tokens of a variable name: ``PAD2015_005_PAD_V3`` gives ``PAD_V3``."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, "_", -2)


def recode_settings(settings: DataFrame, palettes: DataFrame) -> DataFrame:
    """Settings sheet values as catalog values: map type to rule, palette title to id."""
    rule = F.lit(None).cast("string")
    expr = None
    for written, r in MAP_TYPE_RULES:
        expr = F.when(F.col("type_of_map") == written, r) if expr is None else expr.when(F.col("type_of_map") == written, r)
    rule = expr.otherwise(F.col("type_of_map"))
    pal = palettes.select(F.col("title").alias("_ptitle"), F.col("id").alias("_pid"))
    # Palettes are a short list of named colour ramps.
    s = settings.join(F.broadcast(pal), title_case("color_palette") == F.col("_ptitle"), "left")
    return s.select(
        "project",
        "variable",
        F.col("name_variable").alias("_label"),
        F.col("short_name").alias("_q_label"),
        F.coalesce(F.col("_pid"), F.col("color_palette")).alias("_pn"),
        F.col("cutpoints").alias("_fr"),
        rule.alias("_agg"),
    )


def apply_settings(variables: DataFrame, settings: DataFrame, palettes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a settings sheet to catalog variables; return them and the ambiguity report.

    A sheet row of the variable's survey matches on the short name (preferred)
    or the full name, ignoring case. A variable matched by several rows of its
    best tier is left unchanged and reported. Non-null cells replace label,
    q_label, pn, fr and aggregation_str.
    """
    s = recode_settings(settings, palettes).withColumn("_var", F.lower("variable"))
    v = variables.withColumn("_short", F.lower(short_name("name"))).withColumn("_full", F.lower("name"))
    # Two joins on equal names: one join on either name would pair all rows of a survey.
    tiers = [
        v.join(s, (v["survey"] == s["project"]) & (v[name] == s["_var"])).select(v["guid"], v["survey"], *s.columns, F.lit(tier).alias("_tier"))
        for tier, name in ((1, "_short"), (2, "_full"))
    ]
    cand = tiers[0].union(tiers[1])
    w = Window.partitionBy("guid")
    best = cand.withColumn("_min", F.min("_tier").over(w)).filter(F.col("_tier") == F.col("_min"))
    best = best.withColumn("_n", F.count("*").over(w))
    report = best.filter(F.col("_n") > 1).groupBy("guid", "survey").agg(
        F.count("*").alias("matches"), F.sort_array(F.collect_list("variable")).alias("sheet_variables")
    )
    chosen = best.filter(F.col("_n") == 1).select("guid", "_label", "_q_label", "_pn", "_fr", "_agg")
    j = v.join(chosen, "guid", "left")
    repl = {"label": "_label", "q_label": "_q_label", "pn": "_pn", "fr": "_fr", "aggregation_str": "_agg"}
    out = j.select(
        *[F.coalesce(F.col(repl[c]), F.col(c)).alias(c) if c in repl else F.col(c) for c in variables.columns]
    )
    return out, report


def relabel_tables(tables: DataFrame, sheet: DataFrame) -> DataFrame:
    """Rename titles and categories and set display names from a relabelling sheet.

    ``sheet`` needs an ``ord`` column giving its row order; the first row wins
    among rows sharing an old name, and the survey's first row gives its
    display name.
    """
    first_title = sheet.filter(F.col("table_old_name").isNotNull()).groupBy(
        F.col("survey_id").alias("survey"), F.col("table_old_name").alias("title")
    ).agg(F.min(F.struct("ord", "table_new_name"))["table_new_name"].alias("_new_title"))
    cats = sheet.filter(F.col("old_category_name").isNotNull()).groupBy(
        F.col("survey_id").alias("survey"), F.col("old_category_name").alias("_old")
    ).agg(F.min(F.struct("ord", "new_category_name"))["new_category_name"].alias("_new"))
    cat_maps = cats.groupBy("survey").agg(F.map_from_entries(F.collect_list(F.struct("_old", "_new"))).alias("_cmap"))
    names = sheet.groupBy(F.col("survey_id").alias("survey")).agg(
        F.min(F.struct("ord", "project_name"))["project_name"].alias("display_name")
    )
    j = tables.join(first_title, ["survey", "title"], "left").join(cat_maps, "survey", "left").join(names, "survey", "left")
    items = F.split("data_categories", ";", -1)
    mapped = F.transform(items, lambda x: F.coalesce(F.element_at(F.col("_cmap"), x), x))
    new_cats = F.when(F.col("_cmap").isNull() | F.col("data_categories").isNull(), F.col("data_categories")).otherwise(
        F.array_join(mapped, ";")
    )
    return j.withColumns(
        {
            "title_wrapped": F.when(F.col("_new_title").isNotNull(), F.col("_new_title")).otherwise(F.col("title_wrapped")),
            "title": F.coalesce(F.col("_new_title"), F.col("title")),
            "data_categories": new_cats,
        }
    ).drop("_new_title", "_cmap")


def _copy_guid(target: Column, name: Column) -> Column:
    return stable_guid(F.lit("variable"), target, name)


def copy_derived(
    variables: DataFrame, source_survey: str, targets: list[str], dataset: str = "SE"
) -> tuple[DataFrame, DataFrame]:
    """Copy one survey's derived variables to other surveys and rebind their operands.

    Each rule field that is the guid of a variable of any survey is replaced by
    the guid of the target survey's variable of the same name (survey id
    swapped), or emptied and reported when there is none. New guids hash the
    target survey and name, so a rerun gives the same ids. Returns the copies
    and the report of unbound operands. The target list is the set of survey
    ids, a few per project.
    """
    src = variables.filter((F.col("survey") == source_survey) & (F.col("dataset") == dataset))
    copies = src.withColumn("_target", F.explode(F.array(*[F.lit(t) for t in targets]))).filter(
        F.col("_target") != F.col("survey")
    )
    copies = copies.withColumn("_src_guid", F.col("guid"))
    fields = copies.select(
        "_target", "_src_guid", F.posexplode(F.split("aggregation_str", r"\|", -1)).alias("_pos", "_field")
    )
    owners = variables.select(F.col("guid").alias("_field"), F.col("survey").alias("_osurvey"), F.col("name").alias("_oname"))
    fj = fields.join(owners, "_field", "left").withColumn(
        "_want", F.when(F.col("_pos") > 0, swap_survey("_oname", "_osurvey", F.col("_target")))
    )
    # The copies replace the targets' derived variables, so operands among them bind to the copies.
    copy_name = swap_survey("name", "survey", F.col("_target"))
    new_vars = copies.select("_target", copy_name.alias("_want"), _copy_guid(F.col("_target"), copy_name).alias("_new_guid"))
    kept_vars = variables.filter((F.col("dataset") != dataset) | ~F.col("survey").isin(targets))
    tgt_vars = kept_vars.select(
        F.col("survey").alias("_target"), F.col("name").alias("_want"), F.col("guid").alias("_new_guid")
    ).union(new_vars)
    resolved = fj.join(tgt_vars, ["_target", "_want"], "left")
    is_operand = (F.col("_pos") > 0) & F.col("_osurvey").isNotNull()
    resolved = resolved.withColumn(
        "_out", F.when(is_operand, F.coalesce(F.col("_new_guid"), F.lit(""))).otherwise(F.col("_field"))
    )
    report = resolved.filter(is_operand & F.col("_new_guid").isNull()).select(
        F.col("_target").alias("survey"), F.col("_src_guid").alias("source_guid"), (F.col("_pos") + 1).alias("field"),
        F.col("_field").alias("operand"), F.col("_want").alias("wanted_name"),
    )
    rebuilt = resolved.groupBy("_target", "_src_guid").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_out"))), lambda x: x["_out"]), "|").alias("_rule")
    )
    out = copies.join(rebuilt, ["_target", "_src_guid"], "left")
    new_name = swap_survey("name", "survey", F.col("_target"))
    new_table = swap_survey("table_name", "survey", F.col("_target"))
    cols = []
    for c in variables.columns:
        if c == "survey":
            cols.append(F.col("_target").alias("survey"))
        elif c == "name":
            cols.append(new_name.alias("name"))
        elif c == "table_name":
            cols.append(new_table.alias("table_name"))
        elif c == "guid":
            cols.append(_copy_guid(F.col("_target"), new_name).alias("guid"))
        elif c == "formula":
            cols.append(F.replace("formula", F.col("survey"), F.col("_target")).alias(c))
        elif c == "aggregation_str":
            cols.append(F.when(F.col("aggregation_str").isNull(), F.lit(None)).otherwise(F.col("_rule")).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols), report


def copy_derived_tables_rows(tables: DataFrame, source_survey: str, targets: list[str], dataset: str = "SE") -> DataFrame:
    """The derived tables themselves, copied to each target survey with new ids."""
    src = tables.filter((F.col("survey") == source_survey) & (F.col("dataset") == dataset))
    c = src.withColumn("_target", F.explode(F.array(*[F.lit(t) for t in targets]))).filter(F.col("_target") != F.col("survey"))
    new_name = swap_survey("name", "survey", F.col("_target"))
    cols = []
    for col in tables.columns:
        if col == "survey":
            cols.append(F.col("_target").alias("survey"))
        elif col == "name":
            cols.append(new_name.alias("name"))
        elif col == "guid":
            cols.append(stable_guid(F.lit("table"), F.col("_target"), new_name).alias("guid"))
        else:
            cols.append(F.col(col))
    return c.select(*cols)


def replace_derived(current: DataFrame, copies: DataFrame, targets: list[str], dataset: str = "SE") -> DataFrame:
    """Targets' derived rows replaced by the copies, so reruns do not duplicate them."""
    keep = current.filter(~((F.col("dataset") == dataset) & F.col("survey").isin(targets)))
    return keep.unionByName(copies.select(*current.columns))


def repair_text(variables: DataFrame, tables: DataFrame) -> DataFrame:
    """Repaired labels and titles: ``(kind, guid, text_a, text_b)``."""
    v = variables.select(
        F.lit("variable").alias("kind"), "guid", repair_mojibake("label").alias("text_a"), repair_mojibake("q_label").alias("text_b")
    )
    t = tables.select(
        F.lit("table").alias("kind"), "guid", repair_mojibake("title").alias("text_a"), repair_mojibake("title_wrapped").alias("text_b")
    )
    return v.unionByName(t)


def repair_variable_text(variables: DataFrame) -> DataFrame:
    return variables.withColumns({"label": repair_mojibake("label"), "q_label": repair_mojibake("q_label")})


def repair_table_text(tables: DataFrame) -> DataFrame:
    return tables.withColumns({"title": repair_mojibake("title"), "title_wrapped": repair_mojibake("title_wrapped")})


# ---------------------------------------------------------------------------
# Documents


def catalog_documents(
    tables: DataFrame, variables: DataFrame, levels: DataFrame, bindings: DataFrame | None = None,
    surveys: DataFrame | None = None,
) -> DataFrame:
    """One catalog document per survey, ``(survey, document)``; see ``areastats.operators.documents``."""
    from areastats.operators.documents import catalog_documents as documents

    return documents(tables, variables, levels, bindings, surveys)


def unmatched_relabels(tables: DataFrame, sheet: DataFrame) -> DataFrame:
    """Relabelling sheet rows whose old title is no table title of their survey."""
    titles = tables.select(F.col("survey").alias("survey_id"), F.col("title").alias("table_old_name")).distinct()
    named = sheet.filter(F.col("table_old_name").isNotNull())
    return named.join(titles, ["survey_id", "table_old_name"], "left_anti").select(
        "survey_id", "table_old_name", "table_new_name"
    )


def survey_names(tables: DataFrame, variables: DataFrame, sheet: DataFrame | None = None) -> DataFrame:
    """``(survey, guid, display_name)`` of every survey of a catalog.

    The display name is the project name of the survey's first relabelling
    sheet row when a sheet is given and has one, else the survey id.
    """
    ids = tables.select("survey").union(variables.select("survey")).distinct()
    if sheet is not None:
        names = sheet.groupBy(F.col("survey_id").alias("survey")).agg(
            F.min(F.struct("ord", "project_name"))["project_name"].alias("_sheet_name")
        )
        ids = ids.join(names, "survey", "left")
    else:
        ids = ids.withColumn("_sheet_name", F.lit(None).cast("string"))
    return ids.select(
        "survey",
        stable_guid(F.lit("survey"), F.col("survey")).alias("guid"),
        F.coalesce(F.col("_sheet_name"), F.col("survey")).alias("display_name"),
    )


def display_names(tables: DataFrame, variables: DataFrame, sheet: DataFrame, template: str) -> DataFrame:
    """``(survey, guid, display_name)`` after a roll-forward.

    A survey with relabelling sheet rows takes the project name of its first
    row; any other survey takes the template's name (its sheet name, else its
    id) with the survey's year swapped in, or appended when that name has no
    year.
    """
    named = survey_names(tables, variables, sheet)
    inherited = inherit_display_names(named, template).withColumnRenamed("display_name", "_inherited")
    has_row = sheet.select(F.col("survey_id").alias("survey")).distinct().withColumn("_has_row", F.lit(True))
    return named.join(inherited, "survey").join(has_row, "survey", "left").select(
        "survey",
        "guid",
        F.when(F.col("_has_row").isNotNull(), F.col("display_name")).otherwise(F.col("_inherited")).alias("display_name"),
    )
