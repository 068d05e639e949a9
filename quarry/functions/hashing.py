"""Seeded, partition-independent random numbers.

A row's random draw is the first 8 hex digits of MD5('seed:id') read as an
unsigned 32-bit integer. It depends only on the seed and the row's id, never on
partitioning or task order, and any SQL engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def seeded_hash(seed, *parts) -> Column:
    """Integer in [0, 2^32) from MD5 of ``seed:part1:part2...``."""
    pieces = [_text(seed)]
    for p in parts:
        pieces += [F.lit(":"), _text(p)]
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed, *parts) -> Column:
    """Uniform double in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, *parts) / F.lit(4294967296.0)
