"""DuckDB statements of the scored-log reports (see :mod:`streamscore.plans.scored`)."""

from __future__ import annotations

from streamscore.plans.duckdb_sql import POST_RE, decoded, distinct_records, parse_time, scored_events, window_rows

_BUCKET = """CASE WHEN sentiment IS NULL THEN 'null'
            WHEN isnan(sentiment) THEN 'nan'
            WHEN sentiment >= -10 AND sentiment < 10 THEN CAST(CAST(floor(sentiment) AS BIGINT) AS VARCHAR)
            WHEN sentiment = 10 THEN '10'
            ELSE 'out_of_range' END"""

WINDOW_AVG_MINUTE_SQL = scored_events() + window_rows("ev_kept", 60)

WINDOW_AVG_HOUR_SQL = scored_events() + window_rows("ev_kept", 3600)

# Records whose scoring time is unreadable still count by post time.
WINDOW_AVG_BY_POST_TIME_SQL = (
    "WITH"
    + distinct_records("sl", "scored_log")
    + ","
    + decoded("sd", "sl", "decode(data)", {"sentiment": "number", "timestamp": "string"})
    + f""",
by_post AS (SELECT *, {parse_time('"timestamp"', POST_RE)} AS pt FROM sd)
"""
    + window_rows("(SELECT * FROM by_post WHERE pt IS NOT NULL)", 60, "pt")
)

WINDOW_COUNT_AND_AVG_SQL = (
    scored_events()
    + """
SELECT make_timestamp(CAST(lo AS BIGINT) * 1000000) AS window_start, count(*) AS n_records,
       count(sentiment) AS n_scored, avg(sentiment) AS avg_sentiment,
       min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment
FROM (SELECT *, floor(epoch(t) / 60) * 60 AS lo FROM ev_kept) GROUP BY lo"""
)

DAILY_SENTIMENT_SQL = (
    scored_events()
    + """
SELECT CAST(t AS DATE) AS day, count(*) AS n_records, avg(sentiment) AS avg_sentiment
FROM ev_kept GROUP BY 1"""
)

SENTIMENT_HISTOGRAM_DAILY_SQL = (
    scored_events()
    + f"""
SELECT CAST(t AS DATE) AS day, {_BUCKET} AS bucket, count(*) AS n FROM ev_kept GROUP BY 1, 2"""
)

TOP_NEGATIVE_POSTS_HOURLY_SQL = (
    scored_events()
    + """
SELECT hour, CAST(rank AS INTEGER) AS rank, seq, id, sentiment, text FROM (
  SELECT date_trunc('hour', t) AS hour, seq, id, sentiment, text,
         row_number() OVER (PARTITION BY date_trunc('hour', t)
                            ORDER BY sentiment, id ASC NULLS LAST, seq, shard) AS rank
  FROM ev_kept WHERE sentiment IS NOT NULL AND NOT isnan(sentiment))
WHERE rank <= 3"""
)

FALLBACK_SHARE_BY_WINDOW_SQL = (
    scored_events()
    + """
SELECT make_timestamp(CAST(lo AS BIGINT) * 1000000) AS window_start, count(*) AS n_scored,
       count(*) FILTER (WHERE sentiment = 0.0) AS n_zero,
       count(*) FILTER (WHERE sentiment = 0.0) / count(*) AS zero_share
FROM (SELECT *, floor(epoch(t) / 60) * 60 AS lo FROM ev_kept WHERE sentiment IS NOT NULL)
GROUP BY lo"""
)

OUT_OF_RANGE_SCORES_SQL = (
    scored_events()
    + """
SELECT seq, id, sentiment, processed_timestamp FROM ev
WHERE sentiment IS NOT NULL AND (isnan(sentiment) OR isinf(sentiment) OR sentiment < -10 OR sentiment > 10)"""
)

SCORING_LAG_BY_HOUR_SQL = (
    scored_events()
    + f"""
SELECT date_trunc('hour', t) AS hour, count(*) AS n,
       avg((epoch_us(t) - epoch_us(pt)) / 1e6) AS avg_lag_s,
       max((epoch_us(t) - epoch_us(pt)) / 1e6) AS max_lag_s
FROM (SELECT *, {parse_time('"timestamp"', POST_RE)} AS pt FROM ev_kept) WHERE pt IS NOT NULL
GROUP BY 1"""
)

SLIDING_WINDOW_AVG_SQL = (
    scored_events()
    + """
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(s + 300 AS BIGINT) * 1000000) AS window_end,
       count(*) AS n_records, avg(sentiment) AS avg_sentiment
FROM (SELECT sentiment, floor(epoch(t) / 60) * 60 - k * 60 AS s
      FROM ev_kept, range(0, 5) r(k))
GROUP BY s"""
)

EVENT_TIME_SQL = (
    scored_events()
    + """
SELECT seq, processed_timestamp, t AS proc_time FROM ev"""
)

DECODE_SCORED_PAYLOADS_SQL = (
    "WITH"
    + decoded("sd", "scored_log", "decode(data)", {
        "id": "string", "timestamp": "string", "text": "string",
        "sentiment": "number", "processed_timestamp": "string"})
    + """
SELECT seq, id, "timestamp", text, sentiment, processed_timestamp FROM sd"""
)

WINDOW_AVG_BY_SOURCE_SQL = (
    "WITH"
    + distinct_records("sl", "scored_log")
    + ","
    + decoded("sd", "sl", "decode(data)", {"source": "string", "sentiment": "number", "processed_timestamp": "string"})
    + f""",
ev AS (SELECT *, {parse_time('processed_timestamp')} AS t FROM sd)
SELECT make_timestamp(CAST(lo AS BIGINT) * 1000000) AS window_start, source, count(*) AS n_records,
       avg(sentiment) AS avg_sentiment
FROM (SELECT *, floor(epoch(t) / 60) * 60 AS lo FROM ev WHERE t IS NOT NULL)
GROUP BY lo, source"""
)
