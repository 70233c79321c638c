"""DuckDB statements of the post-stream jobs (see :mod:`streamscore.plans.posts`)."""

from __future__ import annotations

from streamscore.plans.duckdb_sql import (
    POST,
    POST_RE,
    PROMPT,
    decoded,
    distinct_records,
    parse_time,
    post_records,
    stand_in_n,
    stand_in_score,
    strip_ws,
    utc,
)

DECODE_POST_PAYLOADS_SQL = (
    "WITH" + decoded("pd", "post_log", "decode(data)", POST) + """
SELECT seq, id, "timestamp", text FROM pd"""
)

VALID_POSTS_SQL = post_records() + """
SELECT seq, id, "timestamp", text FROM pr WHERE valid"""

QUARANTINE_BAD_POSTS_SQL = post_records() + """
SELECT seq, shard, arrival_ts, reason, data FROM pr WHERE reason IS NOT NULL"""

BAD_PAYLOAD_REPORT_SQL = post_records() + """
SELECT date_trunc('hour', arrival) AS hour, reason, count(*) AS records
FROM pr WHERE reason IS NOT NULL GROUP BY 1, 2"""

SCHEMA_DRIFT_FIELDS_SQL = (
    "WITH"
    + distinct_records("pl", "post_log")
    + """,
objs AS (
  SELECT CASE WHEN json_valid(s) THEN s ELSE (
           SELECT left(s, min(i)) FROM (SELECT unnest(range(1, length(s) + 1)) AS i)
           WHERE substr(s, i, 1) = '}' AND json_valid(left(s, i))) END AS first
  FROM (SELECT decode(data) AS s FROM pl)),
keys AS (
  SELECT DISTINCT r, unnest(json_keys(CAST(first AS JSON))) AS field
  FROM (SELECT row_number() OVER () AS r, first FROM objs
        WHERE first IS NOT NULL AND json_type(CAST(first AS JSON)) = 'OBJECT'))
SELECT field, count(*) AS records FROM keys
WHERE field NOT IN ('id', 'timestamp', 'text') GROUP BY field"""
)

DUPLICATE_DELIVERIES_SQL = (
    "WITH" + decoded("pd", "post_log", "decode(data)", {"id": "string"}) + """
SELECT id, count(*) AS rows, count(DISTINCT (shard, seq)) AS records,
       count(*) - count(DISTINCT (shard, seq)) AS rereads
FROM pd WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
)

HOT_PARTITION_KEYS_SQL = (
    "WITH" + distinct_records("pl", "post_log") + """
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INTEGER) AS rank,
       partition_key, records, records / (SELECT count(*) FROM pl) AS share
FROM (SELECT partition_key, count(*) AS records FROM pl GROUP BY 1)
ORDER BY records DESC, partition_key LIMIT 10"""
)

SHARD_LOAD_HOURLY_SQL = (
    "WITH" + distinct_records("pl", "post_log") + f"""
SELECT shard, date_trunc('hour', {utc('arrival_ts')}) AS hour, count(*) AS records,
       sum(octet_length(data)) AS bytes
FROM pl GROUP BY 1, 2"""
)

INGEST_LAG_BY_HOUR_SQL = post_records() + f""",
lagged AS (
  SELECT arrival, (epoch_us(arrival) - epoch_us({parse_time('"timestamp"', POST_RE)})) / 1e6 AS lag FROM pr)
SELECT date_trunc('hour', arrival) AS hour, count(*) AS n, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 300) AS n_late_5min
FROM lagged WHERE lag IS NOT NULL GROUP BY 1"""

SCORING_COVERAGE_SQL = post_records() + ",\n" + decoded(
    "sd", "scored_log", "decode(data)", {"id": "string"}
) + """
SELECT id, min(arrival_ts) AS first_arrival, count(*) AS deliveries FROM pr
WHERE valid AND id NOT IN (SELECT id FROM sd WHERE id IS NOT NULL) GROUP BY id"""

ORPHAN_SCORES_SQL = (
    "WITH"
    + decoded("pd", "post_log", "decode(data)", {"id": "string"})
    + ","
    + distinct_records("sl", "scored_log")
    + ","
    + decoded("sd", "sl", "decode(data)", {"id": "string", "processed_timestamp": "string"})
    + """
SELECT seq, id, processed_timestamp FROM sd
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM pd WHERE id IS NOT NULL)"""
)

BUILD_PROMPT_SQL = post_records() + f"""
SELECT seq, id, {PROMPT} AS prompt FROM pr WHERE valid"""

MODEL_COMPLETE_SQL = post_records() + f""",
numbered AS (SELECT seq, {stand_in_n()} AS n FROM pr WHERE valid)
SELECT seq, CASE WHEN n % 20 = 0 THEN NULL WHEN n % 20 = 1 THEN 'positive' WHEN n % 20 = 2 THEN '42'
            ELSE ' ' || CAST(CAST(n // 20 % 81 - 40 AS DOUBLE) / 4 AS VARCHAR) || chr(10) || 'more' END
       AS completion
FROM numbered"""

SCORE_POSTS_SQL = post_records() + f"""
SELECT seq, id, "timestamp", text, {stand_in_score()} AS sentiment,
       strftime(date_trunc('second', arrival), '%Y-%m-%dT%H:%M:%SZ') AS processed_timestamp
FROM pr WHERE valid"""

MAKE_POSTS_SQL = f"""
SELECT CAST(doc_id AS VARCHAR) AS id, '2026-11-02T00:00:00.000000' AS "timestamp",
       CASE WHEN text IS NULL THEN 'No text.' ELSE {strip_ws('text')} END AS text
FROM documents"""

PUBLISH_POSTS_SQL = f"""
SELECT CAST(doc_id AS VARCHAR) AS key, CAST(doc_id AS VARCHAR) AS id,
       '2026-11-02T00:00:00.000000' AS "timestamp",
       CASE WHEN text IS NULL THEN 'No text.' ELSE {strip_ws('text')} END AS text
FROM documents"""

RESENT_PAYLOADS_SQL = "WITH" + distinct_records("pl", "post_log") + """
SELECT partition_key, sha256(data) AS payload_sha256, count(*) AS records,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 3600e6 AS span_hours
FROM pl GROUP BY partition_key, data HAVING count(*) >= 2"""
