"""DuckDB statements of job results, by job name.

Each statement runs over views named like the input tables and states what
the job returns, as an independent check of the Spark plan.
"""

from __future__ import annotations

from areastats.plans import (
    breaks_jobs,
    catalog_jobs,
    level_tables,
    load_jobs,
    register_jobs,
    rollup_jobs,
    stream_jobs,
)

ORACLE_SQL: dict[str, str] = {
    "covered_areas": load_jobs.COVERED_AREAS_SQL,
    "duplicate_gazetteer_codes": load_jobs.DUPLICATE_GAZETTEER_CODES_SQL,
    "orphan_areas": load_jobs.ORPHAN_AREAS_SQL,
    "number_tables": load_jobs.NUMBER_TABLES_SQL,
    "refresh_table_registry": load_jobs.REFRESH_TABLE_REGISTRY_SQL,
    "facts_long_form": load_jobs.FACTS_LONG_FORM_SQL,
    "attach_area_ancestors": load_jobs.ATTACH_AREA_ANCESTORS_SQL,
    "load_level_tables": load_jobs.LOAD_LEVEL_TABLES_SQL,
    "fact_load_audit": load_jobs.FACT_LOAD_AUDIT_SQL,
    "areas_without_data": load_jobs.AREAS_WITHOUT_DATA_SQL,
    "quarantine_unmatched_facts": load_jobs.QUARANTINE_UNMATCHED_FACTS_SQL,
    "merge_fact_deliveries": load_jobs.MERGE_FACT_DELIVERIES_SQL,
    "age_structure": register_jobs.AGE_STRUCTURE_SQL,
    "sex_ratio": register_jobs.SEX_RATIO_SQL,
    "population_pyramid": register_jobs.POPULATION_PYRAMID_SQL,
    "top_birth_place": register_jobs.TOP_BIRTH_PLACE_SQL,
    "foreign_born_share": register_jobs.FOREIGN_BORN_SHARE_SQL,
    "late_registrations": register_jobs.LATE_REGISTRATIONS_SQL,
    "household_size_distribution": register_jobs.HOUSEHOLD_SIZE_DISTRIBUTION_SQL,
    "migration_flows": register_jobs.MIGRATION_FLOWS_SQL,
    "tabulate_residents_by_area": register_jobs.TABULATE_RESIDENTS_BY_AREA_SQL,
    "register_cube": register_jobs.REGISTER_CUBE_SQL,
    "population_balance": register_jobs.POPULATION_BALANCE_SQL,
    "reconcile_register_with_facts": register_jobs.RECONCILE_REGISTER_WITH_FACTS_SQL,
    "rollup_add": rollup_jobs.ROLLUP_ADD_SQL,
    "rollup_density": rollup_jobs.ROLLUP_DENSITY_SQL,
    "rollup_sex_ratio": rollup_jobs.ROLLUP_SEX_RATIO_SQL,
    "rollup_household_size": rollup_jobs.ROLLUP_HOUSEHOLD_SIZE_SQL,
    "rollup_median_income": rollup_jobs.ROLLUP_MEDIAN_INCOME_SQL,
    "level_acronyms": load_jobs.LEVEL_ACRONYMS_SQL,
    "level_bindings": load_jobs.LEVEL_BINDINGS_SQL,
    "missing_level_tables": load_jobs.MISSING_LEVEL_TABLES_SQL,
    "check_level_keys": load_jobs.CHECK_LEVEL_KEYS_SQL,
    "repair_area_codes": load_jobs.REPAIR_AREA_CODES_SQL,
    "split_wide_tables": load_jobs.SPLIT_WIDE_TABLES_SQL,
    "variable_dictionary": catalog_jobs.VARIABLE_DICTIONARY_SQL,
    "undescribed_measures": catalog_jobs.UNDESCRIBED_MEASURES_SQL,
    "build_catalog": catalog_jobs.BUILD_CATALOG_SQL,
    "catalog_coverage_gaps": catalog_jobs.CATALOG_COVERAGE_GAPS_SQL,
    "parse_aggregation_rules": catalog_jobs.PARSE_AGGREGATION_RULES_SQL,
    "unbound_formula_operands": catalog_jobs.UNBOUND_FORMULA_OPERANDS_SQL,
    "inherit_from_template": catalog_jobs.INHERIT_FROM_TEMPLATE_SQL,
    "apply_map_settings": catalog_jobs.APPLY_MAP_SETTINGS_SQL,
    "relabel_catalog": catalog_jobs.RELABEL_CATALOG_SQL,
    "repair_catalog_text": catalog_jobs.REPAIR_CATALOG_TEXT_SQL,
    "percent_of_parent": rollup_jobs.PERCENT_OF_PARENT_SQL,
    "check_additivity": rollup_jobs.CHECK_ADDITIVITY_SQL,
    "rollup_by_catalog": rollup_jobs.ROLLUP_BY_CATALOG_SQL,
    "dedupe_register_records": register_jobs.DEDUPE_REGISTER_RECORDS_SQL,
    "stream_fact_deliveries": stream_jobs.STREAM_FACT_DELIVERIES_SQL,
    "unmatched_relabel_rows": catalog_jobs.UNMATCHED_RELABEL_ROWS_SQL,
    "survey_display_names": catalog_jobs.SURVEY_DISPLAY_NAMES_SQL,
    "ambiguous_map_settings": catalog_jobs.AMBIGUOUS_MAP_SETTINGS_SQL,
    "skipped_cutpoint_measures": breaks_jobs.SKIPPED_CUTPOINT_MEASURES_SQL,
    "load_table_inventory": level_tables.LOAD_TABLE_INVENTORY_SQL,
    "fill_down_ancestors": load_jobs.FILL_DOWN_ANCESTORS_SQL,
    "unbound_copied_operands": catalog_jobs.UNBOUND_COPIED_OPERANDS_SQL,
    "catalog_round_trip": catalog_jobs.CATALOG_ROUND_TRIP_SQL,
    "logical_tables": level_tables.LOGICAL_TABLES_SQL,
}
