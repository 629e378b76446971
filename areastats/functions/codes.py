"""Area codes, names and identifiers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

# Broken-encoding repairs for Spanish text, applied in this order: UTF-8 bytes
# of ó, á, ñ, ú, é that were decoded as Latin-1.
MOJIBAKE_PAIRS: tuple[tuple[str, str], ...] = (
    ("Ã³", "ó"),
    ("Ã¡", "á"),
    ("Ã±", "ñ"),
    ("Ãº", "ú"),
    ("Ã©", "é"),
)

# Characters that separate words when a level label is turned into an alias.
_ACRONYM_SEPARATORS = "()&/,.\\'%#"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: Column | str | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def pad_code(code: Column | str, length: Column | int) -> Column:
    """Left-pad a code with zeros to ``length``; never shortens it."""
    c = _col(code)
    n = _lit(length)
    return F.lpad(c, F.greatest(F.length(c), n), "0")


def code_prefix(code: Column | str, length: Column | int) -> Column:
    """The first ``length`` characters of a code: the ancestor's full code."""
    return _col(code).substr(F.lit(1), _lit(length))


def code_segment(prefix: Column | str, part_len: Column | int) -> Column:
    """The level's own segment: the last ``part_len`` characters, or all of it when 0."""
    p = _col(prefix)
    n = _lit(part_len)
    return F.when(n == 0, p).otherwise(F.right(p, n))


def is_all_digits(code: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(code).rlike("^[0-9]+$")


def table_suffix(number: Column | str | int) -> Column:
    """Table suffix: three digits, four from 1000 on."""
    return F.format_string("%03d", _lit(number) if isinstance(number, int) else _col(number))


def acronym(label: Column | str) -> Column:
    """Alias of a level label.

    Separators become spaces, the text is trimmed and split at runs of white
    space; one word is upper-cased, several give their upper-cased initials.
    """
    cleaned = F.translate(_col(label), _ACRONYM_SEPARATORS, " " * len(_ACRONYM_SEPARATORS))
    trimmed = F.regexp_replace(cleaned, r"^\s+|\s+$", "")
    words = F.split(trimmed, r"\s+")
    initials = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")
    return F.when(F.size(words) == 1, F.upper(F.element_at(words, 1))).otherwise(F.upper(initials))


def title_case(text: Column | str) -> Column:
    """Title case as Python's ``str.title``: a capital after every non-letter."""
    chars = F.split(_col(text), "")

    def fix(ch: Column, i: Column) -> Column:
        prev = F.element_at(chars, i)  # 1-based, so this is the previous character
        starts_word = (i == 0) | ~prev.rlike(r"^\p{L}$")
        return F.when(starts_word, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(_col(text).isNull(), F.lit(None)).otherwise(F.array_join(F.transform(chars, fix), ""))


def repair_mojibake(text: Column | str, pairs: tuple[tuple[str, str], ...] = MOJIBAKE_PAIRS) -> Column:
    """Replace each broken sequence with its character, in the given order."""
    out = _col(text)
    for bad, good in pairs:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def stable_guid(*parts: Column | str) -> Column:
    """A GUID-shaped id hashed from a natural key, identical on every run."""
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(_col(p).cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def type_codes(dtype: DataType) -> tuple[int, int]:
    """Catalog ``(dataType, formatting)`` codes for a Spark column type.

    Integers are 4 with thousands formatting 9, floating point 7 and 9, text 2
    and 0, anything else 0 and 0.
    """
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return 4, 9
    if isinstance(dtype, (DoubleType, FloatType)):
        return 7, 9
    if isinstance(dtype, StringType):
        return 2, 0
    return 0, 0
