"""Building blocks for the DuckDB statements that state what the jobs return.

Each job that can be stated in plain SQL has a statement of the same result,
written for DuckDB over the log tables (registered as views under their own
names).  The statements use the same decoding rules as the jobs: the first
JSON object of a payload counts, a field of another JSON type is null, and
times are read in the ISO forms the logs use, as UTC.  They are slow
row-by-row definitions, meant for checking results on small tables.
"""

from __future__ import annotations

# ISO date-time with 'T' or space, optional fraction, optional 'Z'.
PROCESSED_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
# As above, also with a '+00:00' zone.
POST_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$"
# One plain decimal number.
SCORE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The Unicode White_Space characters, as code points.
WHITESPACE_CODES = [
    9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODES) + ")"

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')"


def parse_time(expr: str, pattern: str = PROCESSED_RE) -> str:
    """A UTC TIMESTAMP from ISO text, or NULL."""
    return (
        f"CASE WHEN regexp_matches({expr}, '{pattern}') THEN try_strptime("
        f"regexp_replace(replace({expr}, 'T', ' '), '(Z|[+]00:00)$', ''), "
        "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END"
    )


def utc(expr: str) -> str:
    """A TIMESTAMP WITH TIME ZONE column as a plain UTC TIMESTAMP."""
    return f"({expr} AT TIME ZONE 'UTC')"


def strip_ws(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE})"


def score_of(expr: str, fallback: str = "0.0") -> str:
    """The score of a completion: first line, stripped, one plain finite number; else the fallback."""
    head = strip_ws(f"split_part({expr}, chr(10), 1)")
    value = f"TRY_CAST({head} AS DOUBLE)"
    return (
        f"CASE WHEN {expr} IS NOT NULL AND regexp_matches({head}, '{SCORE_RE}') "
        f"AND isfinite({value}) THEN {value} ELSE {fallback} END"
    )


def decoded(name: str, source: str, payload: str, fields: dict[str, str]) -> str:
    """CTEs ending in ``name``: every row of ``source`` plus its decoded ``fields``.

    ``payload`` is a VARCHAR expression over ``source``'s columns.  Fields are
    ``string`` or ``number``.
    """
    exprs = []
    for field, kind in fields.items():
        path = f"'$.\"{field}\"'"
        if kind == "string":
            exprs.append(f"CASE WHEN json_type(_j, {path}) = 'VARCHAR' THEN _j->>{path} END AS \"{field}\"")
        else:
            exprs.append(
                f"CASE WHEN json_type(_j, {path}) IN {_NUMBER_TYPES} "
                f"THEN CAST(json_extract(_j, {path}) AS DOUBLE) END AS \"{field}\""
            )
    return f"""
{name}_raw AS (
  SELECT *, {payload} AS _s, row_number() OVER () AS _rid FROM {source}),
{name}_cut AS (
  SELECT _rid, min(i) AS _cut FROM (
    SELECT _rid, _s, unnest(range(1, length(_s) + 1)) AS i FROM {name}_raw
    WHERE _s IS NOT NULL AND NOT json_valid(_s))
  WHERE substr(_s, i, 1) = '}}' AND json_valid(left(_s, i)) GROUP BY _rid),
{name}_obj AS (
  SELECT r.*, CASE WHEN json_valid(r._s) THEN r._s ELSE left(r._s, c._cut) END AS _first
  FROM {name}_raw r LEFT JOIN {name}_cut c USING (_rid)),
{name} AS (
  SELECT * EXCLUDE (_s, _rid, _first, _j), _j IS NOT NULL AS is_object, {", ".join(exprs)}
  FROM (SELECT *, CASE WHEN json_type(CAST(_first AS JSON)) = 'OBJECT'
                       THEN CAST(_first AS JSON) END AS _j
        FROM {name}_obj))"""


POST = {"id": "string", "timestamp": "string", "text": "string"}
SCORED = {**POST, "sentiment": "number", "processed_timestamp": "string"}


def distinct_records(name: str, source: str) -> str:
    """CTE ``name``: one row per (shard, seq)."""
    return f"""
{name} AS (
  SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY shard, seq ORDER BY arrival_ts) = 1)"""


def scored_events(name: str = "ev") -> str:
    """CTEs ending in ``name``: distinct scored records with a readable scoring time ``t``."""
    return (
        "WITH"
        + distinct_records("sl", "scored_log")
        + ","
        + decoded("sd", "sl", "decode(data)", SCORED)
        + f""",
{name} AS (
  SELECT *, {parse_time('processed_timestamp')} AS t FROM sd)"""
        + f""",
{name}_kept AS (SELECT * FROM {name} WHERE t IS NOT NULL)"""
    )


def window_rows(events: str, seconds: int, time_col: str = "t") -> str:
    """Written window rows (avg_sentiment, date, window_start, window_end) of ``events``."""
    return f"""
SELECT avg(sentiment) AS avg_sentiment,
       strftime(make_timestamp(CAST(lo AS BIGINT) * 1000000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(CAST(lo AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(CAST(lo + {seconds} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT *, floor(epoch({time_col}) / {seconds}) * {seconds} AS lo FROM {events})
GROUP BY lo"""


PROMPT = "('Rate from -10 to 10.' || chr(10) || 'Post: ' || text || chr(10) || 'Score:')"


def stand_in_n(prompt: str = PROMPT) -> str:
    """The stand-in model's number: the first eight hex digits of the prompt's MD5."""
    return f"CAST(('0x' || md5({prompt})[1:8]) AS BIGINT)"


def stand_in_score(prompt: str = PROMPT) -> str:
    n = stand_in_n(prompt)
    return (
        f"CASE WHEN {n} % 20 < 2 THEN 0.0 WHEN {n} % 20 = 2 THEN 42.0 "
        f"ELSE CAST({n} // 20 % 81 - 40 AS DOUBLE) / 4 END"
    )


def post_records(name: str = "pr", distinct: bool = True) -> str:
    """CTEs ending in ``name``: post records (copies removed unless ``distinct`` is
    false), decoded, with ``valid``, ``reason`` and the UTC ``arrival`` time."""
    source = distinct_records("pl", "post_log") if distinct else "\npl AS (SELECT * FROM post_log)"
    return (
        "WITH"
        + source
        + ","
        + decoded("pd", "pl", "decode(data)", POST)
        + f""",
{name} AS (SELECT *, id IS NOT NULL AND text IS NOT NULL AS valid,
                 CASE WHEN NOT is_object THEN 'not_json' WHEN id IS NULL THEN 'no_id'
                      WHEN text IS NULL THEN 'no_text' END AS reason,
                 {utc('arrival_ts')} AS arrival FROM pd)"""
    )
