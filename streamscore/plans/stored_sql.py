"""DuckDB statements of the stored-data jobs (see :mod:`streamscore.plans.stored`)."""

from __future__ import annotations

from streamscore.plans.duckdb_sql import POST, SCORED, decoded, parse_time, scored_events, window_rows

_LENGTH = f"CAST(epoch({parse_time('window_end')}) - epoch({parse_time('window_start')}) AS BIGINT)"

COMPACT_WINDOW_LOG_SQL = """
SELECT DISTINCT avg_sentiment, date, window_start, window_end FROM window_log"""

WINDOW_LENGTH_AUDIT_SQL = f"""
SELECT avg_sentiment, date, window_start, window_end, {_LENGTH} AS length_s FROM window_log
WHERE {_LENGTH} IS DISTINCT FROM 60"""

WINDOW_GAPS_SQL = f"""
WITH starts AS (
  SELECT DISTINCT {parse_time('window_start')} AS s FROM window_log WHERE {_LENGTH} = 60),
nexts AS (SELECT s, lead(s) OVER (ORDER BY s) AS n FROM starts)
SELECT s + INTERVAL 60 SECOND AS gap_start, n AS gap_end,
       CAST((epoch(n) - epoch(s)) / 60 - 1 AS BIGINT) AS missing_minutes
FROM nexts WHERE epoch(n) - epoch(s) > 60"""

WINDOWS_TABLE_SQL = f"""
SELECT {parse_time('window_start')} AS window_start, {parse_time('window_end')} AS window_end,
       avg_sentiment, CAST(date AS DATE) AS date
FROM window_log"""

SENTIMENT_SERIES_SQL = f"""
SELECT {parse_time('window_start')} AS window_start, {parse_time('window_end')} AS window_end,
       avg_sentiment
FROM window_log WHERE CAST(date AS DATE) BETWEEN DATE '2026-10-20' AND DATE '2026-10-24'
ORDER BY 1, 2"""

MERGE_WINDOWS_INTO_HISTORY_SQL = (
    scored_events()
    + f""",
fresh AS ({window_rows('ev_kept', 60)})
SELECT * FROM fresh
UNION
SELECT DISTINCT avg_sentiment, date, window_start, window_end FROM window_log w
WHERE NOT EXISTS (SELECT 1 FROM fresh f
                  WHERE f.window_start = w.window_start AND f.window_end = w.window_end)"""
)

ARCHIVE_DUPLICATE_OBJECTS_SQL = """
WITH files AS (
  SELECT object_key, list(line ORDER BY line_no) AS body_lines, count(*) AS lines
  FROM archive_lines GROUP BY object_key),
grouped AS (
  SELECT object_key, lines, min(object_key) OVER (PARTITION BY body_lines) AS same_as FROM files)
SELECT object_key, same_as, lines FROM grouped WHERE object_key <> same_as"""

_POSTS_LINES = "(SELECT line FROM archive_lines WHERE starts_with(object_key, 'posts/') AND line <> '')"
_SCORED_LINES = "(SELECT line FROM archive_lines WHERE starts_with(object_key, 'scored/') AND line <> '')"

RAW_POSTS_TABLE_SQL = "WITH" + decoded("rp", _POSTS_LINES, "line", POST) + """
SELECT id, "timestamp", text FROM rp"""

SCORED_POSTS_TABLE_SQL = "WITH" + decoded("sp", _SCORED_LINES, "line", SCORED) + """
SELECT id, "timestamp", text, sentiment, processed_timestamp FROM sp"""

BACKFILL_WINDOWS_FROM_ARCHIVE_SQL = (
    "WITH"
    + decoded("sp", _SCORED_LINES, "line", {"sentiment": "number", "processed_timestamp": "string"})
    + f""",
ev AS (SELECT *, {parse_time('processed_timestamp')} AS t FROM sp)
"""
    + window_rows("(SELECT * FROM ev WHERE t IS NOT NULL)", 60)
)

ARCHIVE_UNREADABLE_LINES_SQL = """
WITH checked AS (
  SELECT object_key, line_no,
         CASE WHEN line = '' THEN 'empty'
              WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT' THEN NULL
              WHEN json_valid(line) THEN 'not_json'
              WHEN EXISTS (SELECT 1 FROM (SELECT unnest(range(1, length(line) + 1)) AS i)
                           WHERE substr(line, i, 1) = '}' AND json_valid(left(line, i))
                             AND json_type(CAST(left(line, i) AS JSON)) = 'OBJECT') THEN 'trailing_text'
              ELSE 'not_json' END AS problem
  FROM archive_lines)
SELECT object_key, line_no, problem FROM checked WHERE problem IS NOT NULL"""

CATALOG_TABLES_SQL = """
SELECT * FROM (VALUES
  ('raw_posts', 'id', 1, 'STRING'), ('raw_posts', 'timestamp', 2, 'STRING'),
  ('raw_posts', 'text', 3, 'STRING'),
  ('scored_posts', 'id', 1, 'STRING'), ('scored_posts', 'timestamp', 2, 'STRING'),
  ('scored_posts', 'text', 3, 'STRING'), ('scored_posts', 'sentiment', 4, 'DOUBLE'),
  ('scored_posts', 'processed_timestamp', 5, 'STRING'),
  ('windows', 'window_start', 1, 'TIMESTAMP'), ('windows', 'window_end', 2, 'TIMESTAMP'),
  ('windows', 'avg_sentiment', 3, 'DOUBLE'), ('windows', 'date', 4, 'DATE'))
  AS t(table_name, column_name, position, data_type)"""
