"""DuckDB statements of the streaming jobs (see :mod:`streamscore.plans.streams`).

A bounded run emits only closed windows: those ending at or before the
greatest event time minus the 30 s delay.
"""

from __future__ import annotations

from streamscore.plans.duckdb_sql import distinct_records, post_records, scored_events, stand_in_score, utc, window_rows


def _closed(rows_sql: str, events: str, seconds: int, time_col: str = "t") -> str:
    return f"""
SELECT * FROM ({rows_sql}) w
WHERE epoch(strptime(w.window_end, '%Y-%m-%d %H:%M:%S'))
      <= (SELECT max(epoch({time_col})) FROM {events}) - 30"""


STREAM_READ_EARLIEST_SQL = "WITH" + distinct_records("pl", "post_log") + """
SELECT seq, shard, arrival_ts, data FROM pl"""

STREAM_READ_LATEST_SQL = "WITH" + distinct_records("pl", "post_log") + f"""
SELECT seq, shard, arrival_ts, data FROM pl
WHERE {utc('arrival_ts')} > TIMESTAMP '2026-11-05 00:00:00'"""

WINDOW_SENTIMENT_STREAM_SQL = scored_events() + _closed(window_rows("ev_kept", 60), "ev_kept", 60)

WINDOW_SENTIMENT_STREAM_HOURLY_SQL = scored_events() + _closed(window_rows("ev_kept", 3600), "ev_kept", 3600)

STREAM_DEDUP_POSTS_SQL = post_records(distinct=False) + """
SELECT seq, id, "timestamp", text, arrival_ts FROM pr WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival, seq) = 1"""

STREAM_WINDOW_AVG_DEDUP_SQL = scored_events() + """,
firsts AS (SELECT * FROM ev_kept WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY t, seq) = 1)""" + _closed(
    window_rows("firsts", 60), "firsts", 60
)

STREAM_POST_VOLUME_SQL = post_records() + """
SELECT make_timestamp(CAST(lo AS BIGINT) * 1000000) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE valid) AS valid
FROM (SELECT *, floor(epoch(arrival) / 60) * 60 AS lo FROM pr)
WHERE lo + 60 <= (SELECT max(epoch(arrival)) FROM pr) - 30
GROUP BY lo"""

ARCHIVE_POST_STREAM_SQL = "WITH" + distinct_records("pl", "post_log") + """
SELECT decode(data) AS line FROM pl"""

ARCHIVE_SCORED_STREAM_SQL = "WITH" + distinct_records("sl", "scored_log") + """
SELECT decode(data) AS line FROM sl"""

SENTIMENT_END_TO_END_SQL = post_records() + f""",
scored AS (SELECT date_trunc('second', arrival) AS t, {stand_in_score()} AS sentiment FROM pr WHERE valid)
""" + _closed(window_rows("scored", 60), "scored", 60)

LATE_SCORED_RECORDS_SQL = scored_events() + f""",
ordered AS (
  SELECT seq, id, t, arrival_ts,
         max(t) OVER (ORDER BY {utc('arrival_ts')}, seq, shard
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS w
  FROM ev_kept)
SELECT seq, id, t AS event_time, arrival_ts, w AS watermark FROM ordered
WHERE w IS NOT NULL AND (floor(epoch(t) / 60) + 1) * 60 <= epoch(w)"""
