"""Reading and writing UTC date-times.

Time strings are read only in the ISO forms the logs use; anything else is
null, never an error.  The parsed value is an instant: a missing zone is read
as UTC whatever the session time zone.  Formatting follows the session time
zone, which the jobs pin to UTC (see :func:`streamscore.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'T' or space between date and time, optional fraction, optional 'Z'.
PROCESSED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
# As above, and the zone may also be written '+00:00'.
POST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(c: Column, pattern: str) -> Column:
    zoned = F.concat(F.regexp_replace(c, r"(Z|\+00:00)$", ""), F.lit("Z"))
    return F.when(c.rlike(pattern), zoned.try_cast("timestamp"))


def parse_time_sql(expr: str, pattern: str = PROCESSED_TIME_PATTERN) -> str:
    """The same reading as :func:`parse_processed_time`, as SQL text (for views)."""
    return (
        f"CASE WHEN {expr} RLIKE r'{pattern}' THEN try_cast(concat("
        f"regexp_replace({expr}, '(Z|[+]00:00)$', ''), 'Z') AS TIMESTAMP) END"
    )


def parse_processed_time(c: str | Column) -> Column:
    """Scoring time, e.g. ``2026-11-02T06:39:59Z`` or ``2026-11-02 06:39:59``."""
    return _parse(_col(c), PROCESSED_TIME_PATTERN)


def parse_post_time(c: str | Column) -> Column:
    """Post creation time, e.g. ``2026-11-02T03:08:29.982191`` or with ``+00:00``."""
    return _parse(_col(c), POST_TIME_PATTERN)


def format_second(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, as window bounds are written."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def format_day(ts: str | Column) -> Column:
    """``YYYY-MM-DD``."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def format_iso_seconds_z(ts: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ``, as scoring times are written."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def format_iso_micros(ts: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff``, as post times are written."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
