"""Column expressions used by the operators; all run inside the JVM."""

from streamscore.functions.json import is_json_object, json_fields, json_fields_sql, json_keys
from streamscore.functions.scores import SCORE_PATTERN, parse_score
from streamscore.functions.text import WHITESPACE, strip_ws
from streamscore.functions.time import (
    format_day,
    format_iso_micros,
    format_iso_seconds_z,
    format_second,
    parse_post_time,
    parse_processed_time,
)

__all__ = [
    "SCORE_PATTERN",
    "WHITESPACE",
    "format_day",
    "format_iso_micros",
    "format_iso_seconds_z",
    "format_second",
    "is_json_object",
    "json_keys",
    "json_fields",
    "json_fields_sql",
    "parse_post_time",
    "parse_processed_time",
    "parse_score",
    "strip_ws",
]
