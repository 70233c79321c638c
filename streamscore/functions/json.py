"""Typed decoding of JSON payloads.

Payloads are UTF-8 JSON objects.  The decoding rules are:

* a payload that is not a JSON object decodes to all nulls;
* when several objects are concatenated, only the first counts;
* a field whose JSON value has another type than the declared one is null
  (an integer ``id`` is null, a quoted ``"7.5"`` score is null);
* numbers keep ``NaN`` and infinities, which JSON proper lacks; other
  departures from JSON, such as single quotes, make a payload unreadable.

``from_json`` alone would turn a number into its text for a string field, so
each field is first read as a ``VARIANT`` and its JSON type is checked before
the value is taken.  Everything stays inside one JVM expression per field.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
_DECODES = itertools.count(1)
_OPTIONS = {"allowSingleQuotes": "false"}
_OPTIONS_SQL = "map('allowSingleQuotes', 'false')"


def _variant_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` VARIANT" for name in fields)


def _field_sql(parsed: str, name: str, kind: str) -> str:
    ref = f"{parsed}.`{name}`"
    if kind == "string":
        return (
            f"CASE WHEN schema_of_variant({ref}) = 'STRING' "
            f"THEN try_variant_get({ref}, '$', 'string') END"
        )
    if kind == "number":
        return (
            f"CASE WHEN schema_of_variant({ref}) RLIKE r'{_NUMERIC_TYPES}' "
            f"THEN try_variant_get({ref}, '$', 'double') END"
        )
    raise ValueError(f"unknown JSON kind {kind!r} for field {name!r}")


def json_fields_sql(payload_sql: str, fields: Mapping[str, str], source_sql: str) -> str:
    """A SQL query decoding ``fields`` from a string payload of ``source_sql``.

    Used where the decoding has to live in SQL text, such as a view over
    archived files.  The payload is parsed once, in an inner query.
    """
    parsed = f"SELECT from_json({payload_sql}, '{_variant_schema(fields)}', {_OPTIONS_SQL}) AS _parsed FROM {source_sql}"
    select = ", ".join(f"{_field_sql('_parsed', name, kind)} AS `{name}`" for name, kind in fields.items())
    return f"SELECT {select} FROM ({parsed})"


def json_fields(df, payload: str | Column, fields: Mapping[str, str], keep=None):
    """Add the decoded ``fields`` of ``payload`` to ``df``.

    ``fields`` maps a field name to ``"string"`` or ``"number"`` (read as
    double).  ``keep`` lists the input columns to carry along (all when None).
    The payload may be binary or string.
    """
    payload_col = F.col(payload) if isinstance(payload, str) else payload
    keep_cols = df.columns if keep is None else list(keep)
    parsed = df.select(
        *keep_cols,
        F.from_json(payload_col.cast("string"), _variant_schema(fields), _OPTIONS).alias("_parsed"),
    )
    decoded = parsed.select(
        *keep_cols,
        *[F.expr(_field_sql("_parsed", name, kind)).alias(name) for name, kind in fields.items()],
    )
    # The named row count is also a barrier: Catalyst does not push later
    # filters on decoded fields below it, which would parse each payload twice.
    return decoded.observe(f"decoded_payloads_{next(_DECODES)}", F.count(F.lit(1)).alias("rows"))


def json_keys(payload: str | Column) -> Column:
    """The top-level keys of the payload's first JSON object, read as the fields are; null without one."""
    payload_col = F.col(payload) if isinstance(payload, str) else payload
    return F.map_keys(F.from_json(payload_col.cast("string"), "map<string, variant>", _OPTIONS))


def is_json_object(payload: str | Column) -> Column:
    """True when the payload starts with a complete JSON object."""
    return json_keys(payload).isNotNull()
