"""Column expressions used across the library.

Every helper here returns a native Spark ``Column``: they run inside whole-stage
code generation and never call back into Python.
"""

from areastats.functions.codes import (
    acronym,
    code_prefix,
    code_segment,
    is_all_digits,
    pad_code,
    repair_mojibake,
    stable_guid,
    table_suffix,
    title_case,
    type_codes,
    MOJIBAKE_PAIRS,
)
from areastats.functions.rules import parse_rule, RULE_FIELDS

__all__ = [
    "acronym",
    "code_prefix",
    "code_segment",
    "is_all_digits",
    "pad_code",
    "repair_mojibake",
    "stable_guid",
    "table_suffix",
    "title_case",
    "type_codes",
    "MOJIBAKE_PAIRS",
    "parse_rule",
    "RULE_FIELDS",
]
