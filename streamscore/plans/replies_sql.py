"""DuckDB statements of the model-reply jobs (see :mod:`streamscore.plans.replies`)."""

from __future__ import annotations

from streamscore.plans.duckdb_sql import post_records, score_of, utc

MODEL_REPLY_HEALTH_SQL = f"""
SELECT model, date_trunc('hour', {utc('requested_at')}) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM model_replies GROUP BY 1, 2"""

PARSE_SCORE_SQL = f"""
SELECT request_id, {score_of('reply')} AS score FROM model_replies"""

REPLY_PARSE_FAILURES_SQL = f"""
SELECT reply, count(*) AS n FROM model_replies
WHERE status = 'ok' AND {score_of('reply', 'NULL')} IS NULL GROUP BY reply"""

SCORE_FROM_RECORDED_REPLIES_SQL = post_records() + f""",
posts AS (SELECT id, any_value("timestamp") AS "timestamp", any_value(text) AS text
          FROM pr WHERE valid GROUP BY id),
chosen AS (
  SELECT post_id AS id, reply, {utc('requested_at')} AS requested, latency_ms FROM model_replies
  QUALIFY row_number() OVER (PARTITION BY post_id
                             ORDER BY (status = 'ok') DESC, attempt DESC, request_id DESC) = 1)
SELECT p.id, p."timestamp", p.text, {score_of('c.reply')} AS sentiment,
       strftime(date_trunc('second', c.requested + to_milliseconds(coalesce(c.latency_ms, 0))),
                '%Y-%m-%dT%H:%M:%SZ') AS processed_timestamp
FROM posts p JOIN chosen c USING (id)"""

SCORE_BY_MODEL_HOURLY_SQL = f"""
SELECT model, hour, count(*) AS replies, count(score) AS parsed, avg(score) AS avg_score,
       1 - count(score) / count(*) AS fallback_share
FROM (SELECT model, date_trunc('hour', {utc('requested_at')}) AS hour, {score_of('reply', 'NULL')} AS score
      FROM model_replies WHERE status = 'ok')
GROUP BY 1, 2"""
