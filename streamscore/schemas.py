"""Record layouts shared by the jobs.

A *log* is an append-only stream of records, laid out like a broker topic:
``seq`` (position given by the stream), ``shard`` (stream partition),
``partition_key`` (routing key), ``arrival_ts`` (when the stream accepted the
record) and ``data`` (the payload bytes, one UTF-8 JSON object).  Two rows with
the same ``(shard, seq)`` are copies of one record, as a consumer that re-reads
part of a stream delivers them.
"""

from __future__ import annotations

LOG_COLUMNS = ["seq", "shard", "partition_key", "arrival_ts", "data"]
LOG_DDL = "seq BIGINT, shard STRING, partition_key STRING, arrival_ts TIMESTAMP, data BINARY"

# Payload fields of a post and of a scored post, with their JSON kinds.
POST_FIELDS = {"id": "string", "timestamp": "string", "text": "string"}
SCORED_FIELDS = {
    "id": "string",
    "timestamp": "string",
    "text": "string",
    "sentiment": "number",
    "processed_timestamp": "string",
}

POST_DDL = "id STRING, timestamp STRING, text STRING"
SCORED_DDL = POST_DDL + ", sentiment DOUBLE, processed_timestamp STRING"

# Window rows as the aggregation writes them (``date`` is the folder name) and
# as the windows table reads them back.
WINDOWS_WRITTEN_DDL = "avg_sentiment DOUBLE, date STRING, window_start STRING, window_end STRING"
WINDOWS_TABLE_DDL = (
    "window_start TIMESTAMP, window_end TIMESTAMP, avg_sentiment DOUBLE, date DATE"
)
WINDOW_COLUMNS = ["avg_sentiment", "date", "window_start", "window_end"]
