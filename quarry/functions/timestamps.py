"""Date and time parsing columns.

Every parser returns NULL on failure instead of raising, so ANSI mode can
stay on while dirty raw text flows through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats seen in the raw feeds, tried in this order.
FEED_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "MM/dd/yyyy hh:mm a")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_timestamp(c: Column | str) -> Column:
    """The standard string-to-timestamp cast, NULL where it fails."""
    return _col(c).try_cast("timestamp")


def parse_timestamp(c: Column | str, formats: Sequence[str] = FEED_FORMATS[:1]) -> Column:
    """First format that parses wins; NULL when none does."""
    col = _col(c)
    parsed = [F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def reformat_ctime(c: Column | str) -> Column:
    """Parse a ctime stamp such as ``Mon Jan  1 00:11:43 2024``.

    The weekday is dropped (Spark cannot parse weekday names) and the padded
    day is squeezed, then ``MMM d HH:mm:ss yyyy`` is applied.
    """
    squeezed = F.regexp_replace(F.trim(_col(c)), r"\s+", " ")
    body = F.regexp_extract(squeezed, r"^[A-Za-z]{3} ([A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} \d{4})$", 1)
    return F.try_to_timestamp(F.nullif(body, F.lit("")), F.lit("MMM d HH:mm:ss yyyy"))


def from_epoch(c: Column | str, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds (number or numeric text) to a timestamp."""
    value = _col(c).try_cast("bigint")
    if unit == "ms":
        return F.timestamp_millis(value)
    return F.timestamp_seconds(value)


def shift_time(c: Column | str, unit: str, n: int) -> Column:
    """Add ``n`` units (HOUR, DAY, ...) to a timestamp; negative goes back."""
    return F.timestamp_add(unit.upper(), F.lit(n), _col(c))
