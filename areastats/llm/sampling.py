"""Drawing training rows from tables of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(key: str, wanted: int, count: int) -> Column:
    """True for about ``wanted`` of ``count`` rows, chosen by a hash of ``key``; also if that is one in many billions."""
    place = F.xxhash64(key).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    return place < wanted / max(count, wanted, 1)
