"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a bottom-k sketch. The sketch of several texts together is the
sketch of their sketches, so parts can be sketched apart and merged. Two
sketches estimate how much their texts resemble each other, how much of one is
contained in the other, and one gives the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 256  # standard error of a resemblance: 0.03 at most
BITS = 48


def sketch(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Sorted array of the ``size`` smallest distinct 48-bit shingle hashes.

    Words are runs of anything but white space, in lower case. A text with fewer
    than ``words`` words is one shingle; a null, empty or blank text has none.
    """
    tokens = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def smallest(hashes: Column) -> Column:
        first = F.slice(hashes, 1, F.greatest(F.size(hashes) - words + 1, F.lit(1)))
        shingles = F.transform(first, lambda h, i: F.shiftrightunsigned(F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, words)]), 64 - BITS))
        return F.when(F.size(hashes) > 0, F.slice(F.sort_array(F.array_distinct(shingles)), 1, size))

    # A lambda over one value gives the word hashes a name, so they are computed once.
    sketched = F.transform(F.array(F.transform(tokens, lambda w: F.xxhash64(w))), smallest)[0]
    return F.coalesce(sketched, F.array().cast("array<bigint>"))


def merge(sketches: Column, size: int = SIZE) -> Column:
    """The sketch of all texts together, from an array of their sketches (as ``collect_list`` gives it)."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(sketches))), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two texts without any."""
    together = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(together, F.array_intersect(a, b)))
    return F.when(F.size(together) == 0, F.lit(1.0)).otherwise(both / F.size(together))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * float(1 << BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 if the first has none."""
    likeness = resemblance(a, b, size)
    common = likeness / (1 + likeness) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string: Base64 of its hashes, six bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")))
