"""Conforming fact files to the gazetteer: the load.

For each project and fact file the load

1. finds the covered areas: gazetteer rows whose type is a label the file's
   dataset covers and whose level is one of the project's levels;
2. matches fact rows to covered areas on (level, code), or on the code alone
   when the file has no level column;
3. pads every covered area without data with a row of NULL measures;
4. attaches ancestor segments, names and the qualified name.

Step 2 is an inner join keyed on (project, file, code), which Spark can split
where one code has very many facts; step 3 is an anti-join with the distinct keys
of the facts. Ancestors are computed on the gazetteer (once per project), not on
the much larger fact rows.
The audits below are joins of pre-aggregated keys: no per-row ids are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions import is_all_digits, pad_code, table_suffix
from areastats.operators.facts import FACT_ID_COLUMNS, latest_values, measure_columns
from areastats.operators.hierarchy import (
    CoverageError,
    ancestor_columns,
    attach_ancestors,
    clean_coverage,
    level_sizes,
    require_coverage,
)
from areastats.operators.levels import Level, clean_levels, col_prefix, level_ids, row_ord, with_levels
from areastats.sources import fits_broadcast

# Table numbers start after the reserved numbers 1 to 4.
FIRST_TABLE_NUMBER = 5
# Code lists up to this many rows are broadcast to the fact rows.
BROADCAST_CODES = 2_000_000


def file_dataset(source_file: Column | str) -> Column:
    """Dataset id of a fact file: the text before its first ``_``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "_", 1)


def number_tables(manifest: DataFrame, first: int = FIRST_TABLE_NUMBER) -> DataFrame:
    """Number each project's listed files in list order.

    Returns ``(project, filename, dataset, table_no, table_suffix, title,
    datacategories)``. A listed file that was never delivered still uses up
    its number. The manifest is configuration (a few rows per project).
    """
    m = manifest.dropDuplicates(["project", "line"])
    w = Window.partitionBy("project").orderBy("line")
    numbered = m.withColumn("table_no", F.row_number().over(w) + (first - 1))
    return numbered.select(
        "project",
        "filename",
        file_dataset("filename").alias("dataset"),
        "table_no",
        table_suffix("table_no").alias("table_suffix"),
        F.col("name").alias("title"),
        "datacategories",
    )


def delivered_files(facts: DataFrame) -> DataFrame:
    """Distinct ``(project, source_file, dataset)`` of the facts."""
    return facts.select("project", "source_file").distinct().withColumn("dataset", file_dataset("source_file"))


def file_labels(files: DataFrame, coverage: DataFrame, check: bool = True) -> DataFrame:
    """``(project, source_file, dataset, label)``: the level labels each file covers.

    With ``check``, a dataset without coverage rows raises ``CoverageError``.
    """
    cov = clean_coverage(coverage)
    if check:
        # One small job: the datasets of the files that have no coverage row.
        known = cov.select("dataset").distinct()
        missing = files.select("dataset").distinct().join(F.broadcast(known), "dataset", "left_anti")
        require_coverage([r["dataset"] for r in missing.limit(100).collect()], [])
    # Coverage is configuration: a few rows per dataset.
    return files.join(F.broadcast(cov), "dataset")


def project_areas(gazetteer: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Gazetteer rows at each project's levels: ``(project, sumlev, fips, name, type)``."""
    lv = clean_levels(levels_df).select("project", "sumlev")
    return gazetteer.select("sumlev", "fips", "name", "type").join(F.broadcast(lv), "sumlev")


def covered_by_file(areas: DataFrame, labels: DataFrame) -> DataFrame:
    """Covered areas per fact file; ``areas`` may carry extra columns (ancestors)."""
    lab = labels.select("project", "source_file", F.col("label").alias("type"))
    return areas.join(F.broadcast(lab), ["project", "type"])


def _match(cov: DataFrame, fct: DataFrame) -> Column:
    """Fact rows match covered areas on (level, code), or code alone without a level."""
    return (
        (cov["project"] == fct["_f_project"])
        & (cov["source_file"] == fct["_f_source_file"])
        & (cov["fips"] == fct["_f_geo"])
        & (fct["_f_sumlev"].isNull() | (fct["_f_sumlev"] == cov["sumlev"]))
    )


def _fact_side(facts: DataFrame, extra: list[str]) -> DataFrame:
    return facts.select(
        F.col("project").alias("_f_project"),
        F.col("source_file").alias("_f_source_file"),
        F.col("geo").alias("_f_geo"),
        F.col("sumlev").alias("_f_sumlev"),
        *extra,
    )


def conform(
    facts: DataFrame,
    gazetteer: DataFrame,
    coverage: DataFrame,
    levels_df: DataFrame,
    levels: list[Level],
    manifest: DataFrame,
) -> DataFrame:
    """The conformed level rows of every project and fact file.

    One row per (covered area, matching fact row), plus one row with NULL
    measures per covered area that no fact row of the file matches; unmatched
    fact rows are dropped. Adds ``table_suffix`` (NULL for unlisted files),
    ancestor segments and names, and ``qname``.
    """
    measures = measure_columns(facts)
    labels = file_labels(delivered_files(facts), coverage)
    sizes = level_sizes(gazetteer)
    areas = attach_ancestors(project_areas(gazetteer, levels_df), gazetteer, levels_df, levels, sizes=sizes)
    covered = covered_by_file(areas, labels)
    fct = placeable_facts(_fact_side(facts, measures), gazetteer, gazetteer_rows=sum(sizes.values()))
    # An outer join could not split the facts of one code over tasks; an inner one can. The
    # areas without facts are found apart, from each code's distinct keys.
    keys = fct.select("_f_project", "_f_source_file", "_f_geo", "_f_sumlev").distinct()
    missing = covered.join(keys, _match(covered, keys), "left_anti")
    types = {f.name: f.dataType for f in facts.schema.fields}
    padded = missing.withColumns({m: F.lit(None).cast(types[m]) for m in measures})
    joined = covered.join(fct, _match(covered, fct)).select(*padded.columns).union(padded)
    suffixes = number_tables(manifest).select(
        "project", F.col("filename").alias("source_file"), "table_suffix"
    )
    out = joined.join(F.broadcast(suffixes), ["project", "source_file"], "left")
    return out.select(
        "project", "source_file", "table_suffix", "sumlev", "fips", "name", "qname",
        *ancestor_columns(levels), *measures,
    )


def published_values(
    facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame, levels: list[Level], measures: list[str]
) -> DataFrame:
    """``project, source_file, sumlev, fips, qname, measure, value``: each covered area's latest non-null values.

    Facts match areas as in ``conform``; areas without data are not padded. Each
    code's latest delivery is chosen before the join, so repeated deliveries are
    combined on each partition. An area listed several times counts once, under one of its names.
    """
    labels = file_labels(delivered_files(facts), coverage)
    areas = project_areas(gazetteer, levels_df)
    covered = covered_by_file(areas, labels).select("project", "source_file", "sumlev", "fips").distinct()
    fct = _fact_side(latest_values(facts, measures), ["delivered_at", *measures])
    values = covered.join(fct, _match(covered, fct)).groupBy("project", "source_file", "sumlev", "fips").agg(
        F.max(F.struct("delivered_at", *measures)).alias("latest")
    )
    names = attach_ancestors(areas, gazetteer, levels_df, levels, sizes=level_sizes(gazetteer)).groupBy("project", "sumlev", "fips").agg(F.min("qname").alias("qname"))
    cells = [F.when(F.col(f"latest.{m}").isNotNull(), F.struct(F.lit(m).alias("measure"), F.col(f"latest.{m}").cast("double").alias("value"))) for m in measures]
    return values.join(names, ["project", "sumlev", "fips"]).select(
        "project", "source_file", "sumlev", "fips", "qname", F.inline(F.array_compact(F.array(*cells)))
    )


def placeable_facts(
    fct: DataFrame, gazetteer: DataFrame, max_codes: int = BROADCAST_CODES, gazetteer_rows: int | None = None
) -> DataFrame:
    """Fact rows whose code is some gazetteer code, filtered without shuffling the facts.

    Rows with any other code can match no area, and dirty data may hold
    very many rows under one such code; dropping them first by a broadcast
    semi-join keeps them out of the join's shuffle, where they would all
    land in one task. Skipped (the join drops them anyway) when the code
    list is too large to broadcast.
    """
    codes = gazetteer.select(F.col("fips").alias("_code")).distinct()
    # The gazetteer's row count bounds its distinct codes; without it, count them.
    fits = gazetteer_rows <= max_codes if gazetteer_rows is not None else fits_broadcast(codes, max_codes)
    if not fits:
        return fct
    return fct.join(F.broadcast(codes), fct["_f_geo"] == codes["_code"], "left_semi")


def _fact_keys(facts: DataFrame) -> DataFrame:
    return facts.groupBy("project", "source_file", "sumlev", "geo").agg(F.count("*").alias("n_rows"))


def _covered_keys(facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame) -> DataFrame:
    labels = file_labels(delivered_files(facts), coverage, check=False)
    cov = covered_by_file(project_areas(gazetteer, levels_df), labels)
    return cov.groupBy("project", "source_file", "sumlev", "fips").agg(F.count("*").alias("n_cov"))


def match_counts(facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Per distinct fact key: its repeat count and the number of covered rows it matches."""
    fk = _fact_keys(facts)
    ck = _covered_keys(facts, gazetteer, coverage, levels_df)
    fct = fk.select(
        F.col("project").alias("_f_project"),
        F.col("source_file").alias("_f_source_file"),
        F.col("geo").alias("_f_geo"),
        F.col("sumlev").alias("_f_sumlev"),
        "n_rows",
    )
    j = fct.join(ck, _match(ck, fct), "left")
    return j.groupBy("_f_project", "_f_source_file", "_f_sumlev", "_f_geo").agg(
        F.first("n_rows").alias("n_rows"), F.coalesce(F.sum("n_cov"), F.lit(0)).alias("n_match")
    )


def unmatched_covered(facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Covered keys ``(project, source_file, sumlev, fips, n_cov)`` that no fact row matches."""
    ck = _covered_keys(facts, gazetteer, coverage, levels_df)
    fk = _fact_keys(facts)
    fct = fk.select(
        F.col("project").alias("_f_project"),
        F.col("source_file").alias("_f_source_file"),
        F.col("geo").alias("_f_geo"),
        F.col("sumlev").alias("_f_sumlev"),
    )
    return ck.join(fct, _match(ck, fct), "left_anti")


def load_audit(facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Rows read, matched, rejected, fanned out and padded, per project and file."""
    mc = match_counts(facts, gazetteer, coverage, levels_df)
    per_file = mc.groupBy(F.col("_f_project").alias("project"), F.col("_f_source_file").alias("source_file")).agg(
        F.sum("n_rows").alias("input_rows"),
        F.sum(F.when(F.col("n_match") > 0, F.col("n_rows")).otherwise(0)).alias("matched_rows"),
        F.sum(F.when(F.col("n_match") > 0, F.col("n_rows") * (F.col("n_match") - 1)).otherwise(0)).alias(
            "fanout_rows"
        ),
    )
    padded = (
        unmatched_covered(facts, gazetteer, coverage, levels_df)
        .groupBy("project", "source_file")
        .agg(F.sum("n_cov").alias("padded_rows"))
    )
    return per_file.join(padded, ["project", "source_file"], "left").select(
        "project",
        "source_file",
        F.col("input_rows").cast("long").alias("input_rows"),
        F.col("matched_rows").cast("long").alias("matched_rows"),
        (F.col("input_rows") - F.col("matched_rows")).cast("long").alias("rejected_rows"),
        F.col("fanout_rows").cast("long").alias("fanout_rows"),
        F.coalesce(F.col("padded_rows"), F.lit(0)).cast("long").alias("padded_rows"),
    )


def areas_without_data(facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Covered areas for which a fact file has no row, per project and file."""
    return unmatched_covered(facts, gazetteer, coverage, levels_df).select("project", "source_file", "sumlev", "fips")


def quarantine(facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Fact rows the load cannot place, with all their columns and a ``reason``.

    ``malformed``: the code is not all ASCII digits or its length is no code
    length of the project's levels; ``unknown_code``: no gazetteer row has the
    code; ``not_covered``: the code exists, but not at a covered level matching
    the row.
    """
    labels = file_labels(delivered_files(facts), coverage, check=False)
    cov = covered_by_file(project_areas(gazetteer, levels_df), labels).select("project", "source_file", "sumlev", "fips")
    cov = cov.distinct().select(
        F.col("project").alias("_c_project"),
        F.col("source_file").alias("_c_source_file"),
        F.col("sumlev").alias("_c_sumlev"),
        F.col("fips").alias("_c_fips"),
    )
    match = (
        (F.col("project") == F.col("_c_project"))
        & (F.col("source_file") == F.col("_c_source_file"))
        & (F.col("geo") == F.col("_c_fips"))
        & (F.col("sumlev").isNull() | (F.col("sumlev") == F.col("_c_sumlev")))
    )
    # Bounded by the gazetteer times the files of a dataset; broadcast when it
    # fits, so a code repeated in very many fact rows is not shuffled to one task.
    if fits_broadcast(cov, BROADCAST_CODES):
        cov = F.broadcast(cov)
    unmatched = facts.join(cov, match, "left_anti").withColumn("_f_geo", F.col("geo"))
    lens = clean_levels(levels_df).groupBy("project").agg(F.collect_set("code_len").alias("_lens"))
    codes = gazetteer.select(F.col("fips").alias("_g_fips")).distinct().withColumn("_known", F.lit(True))
    if fits_broadcast(codes, BROADCAST_CODES):
        codes = F.broadcast(codes)
    flagged = unmatched.join(F.broadcast(lens), "project", "left").join(
        codes, F.col("_f_geo") == F.col("_g_fips"), "left"
    )
    well_formed = is_all_digits("geo") & F.coalesce(F.array_contains("_lens", F.length("geo")), F.lit(False))
    reason = (
        F.when(~well_formed, "malformed").when(F.col("_known").isNull(), "unknown_code").otherwise("not_covered")
    )
    return flagged.select(*facts.columns, reason.alias("reason"))


def missing_level_tables(
    facts: DataFrame, gazetteer: DataFrame, coverage: DataFrame, levels_df: DataFrame, manifest: DataFrame
) -> DataFrame:
    """(project, level, file) pairs with no loaded data, and the level's covered areas.

    Pairs are the project's levels that the file's dataset covers, crossed with
    the listed files that were delivered.
    """
    files = delivered_files(facts)
    listed = number_tables(manifest).select("project", F.col("filename").alias("source_file"), "table_suffix")
    files = files.join(F.broadcast(listed), ["project", "source_file"])
    labels = file_labels(files, coverage)
    lv = clean_levels(levels_df).select("project", "sumlev", "label")
    pairs = labels.join(F.broadcast(lv), ["project", "label"]).select("project", "sumlev", "source_file", "table_suffix")
    mc = match_counts(facts, gazetteer, coverage, levels_df)
    ck = _covered_keys(facts, gazetteer, coverage, levels_df)
    matched_levels = (
        mc.filter(F.col("n_match") > 0)
        .select(F.col("_f_project").alias("project"), F.col("_f_source_file").alias("source_file"), F.col("_f_geo").alias("fips"), F.col("_f_sumlev").alias("_fs"))
        .join(ck.select("project", "source_file", "sumlev", "fips"), ["project", "source_file", "fips"])
        .filter(F.col("_fs").isNull() | (F.col("_fs") == F.col("sumlev")))
        .select("project", "source_file", "sumlev")
        .distinct()
    )
    n_areas = ck.groupBy("project", "source_file", "sumlev").agg(F.sum("n_cov").alias("n_areas"))
    missing = pairs.join(matched_levels, ["project", "source_file", "sumlev"], "left_anti")
    return missing.join(n_areas, ["project", "source_file", "sumlev"], "left").select(
        "project",
        "sumlev",
        "source_file",
        "table_suffix",
        F.coalesce(F.col("n_areas"), F.lit(0)).cast("long").alias("n_areas"),
    )


def repair_codes(facts: DataFrame, gazetteer: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Recover fact rows whose codes lost leading zeros or gained spaces.

    Candidates are rows whose code is no gazetteer code. The trimmed code, if
    all digits, is left-padded to its level's code length (or, without a
    level, to each of the project's code lengths not shorter than it, kept only
    when exactly one result is a code at that level). Repeated candidates
    repeat. Only distinct candidates are probed; the repairs then join the facts,
    where a code written in very many rows can be split over tasks.
    """
    codes = gazetteer.select(F.col("fips").alias("geo")).distinct()
    # Distinct keys first: that collapses repeats of a code on each partition before any
    # shuffle, so one code written in very many rows is one row from here on.
    cand = (
        facts.select("project", "source_file", "geo", "sumlev").distinct()
        .join(codes, "geo", "left_anti")
        .withColumn("_trim", F.regexp_replace("geo", r"^\s+|\s+$", ""))
        .filter(is_all_digits("_trim"))
    )
    lv = clean_levels(levels_df).select(
        "project", F.col("sumlev").alias("_lv"), F.col("code_len").alias("_len")
    )
    tries = cand.join(F.broadcast(lv), "project").filter(
        F.when(F.col("sumlev").isNotNull(), F.col("_lv") == F.col("sumlev")).otherwise(
            F.col("_len") >= F.length("_trim")
        )
    )
    tries = tries.withColumn("_padded", pad_code("_trim", F.col("_len")))
    known = gazetteer.select(F.col("sumlev").alias("_lv"), F.col("fips").alias("_padded")).distinct()
    hits = tries.join(known, ["_lv", "_padded"])
    per_cand = hits.groupBy("project", "source_file", "geo", "sumlev").agg(
        F.count("*").alias("_hits"),
        F.min("_padded").alias("repaired_geo"),
        F.min("_lv").alias("_level"),
    )
    ok = per_cand.filter(F.col("_hits") == 1)
    rows = facts.select("project", "source_file", "geo", F.col("sumlev").alias("_own"))
    on = [rows[c] == ok[c] for c in ("project", "source_file", "geo")] + [rows["_own"].eqNullSafe(ok["sumlev"])]
    return rows.join(ok, on).select(
        rows["project"], rows["source_file"], rows["geo"], "repaired_geo", F.col("_level").alias("sumlev")
    )


def check_level_keys(conformed: DataFrame, levels_df: DataFrame, levels: list[Level]) -> DataFrame:
    """Level-table keys that occur more than once or have a NULL segment.

    The key is (project, source_file, sumlev) with the ancestor segments down to
    the row's own level.
    """
    ids = level_ids(levels)
    seg = [f"{col_prefix(s)}_fips" for s in ids]
    counts = conformed.groupBy("project", "source_file", "sumlev", *seg).agg(F.count("*").alias("n_rows"))
    withl = with_levels(counts, levels_df, ids).withColumn("_row_ord", row_ord(ids))
    incomplete = F.lit(False)
    for s in ids:
        p = col_prefix(s)
        at_or_above = F.col(f"_ord_{p}").isNotNull() & (F.col(f"_ord_{p}") <= F.col("_row_ord"))
        incomplete = incomplete | (at_or_above & F.col(f"{p}_fips").isNull())
    return withl.filter((F.col("n_rows") > 1) | incomplete).select(
        "project", "source_file", "sumlev", *seg, "n_rows"
    )


__all__ = [
    "CoverageError",
    "FACT_ID_COLUMNS",
    "check_level_keys",
    "conform",
    "load_audit",
    "missing_level_tables",
    "number_tables",
    "quarantine",
    "repair_codes",
    "areas_without_data",
]
