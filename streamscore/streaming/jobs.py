"""The streaming jobs.

* :func:`start_scoring` scores every valid post of a post stream and
  publishes each scored record keyed by id.
* :func:`start_window_average` turns a scored stream into windowed averages,
  written once per window after it closes, as JSON partitioned by date.
* :func:`start_window_table` adds the windows to a table that other jobs may
  compact and correct while the stream runs.
* :func:`start_archive` copies a log's payloads unchanged, one per line.
* :func:`start_distinct_log` writes a log without its copies.
* :func:`start_volume` counts arriving records per minute.

Each job owns its checkpoint; a restart on the same checkpoint resumes after
the last committed batch, and the file sinks' commit logs make a replayed
batch invisible to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamscore.operators.records import decode_posts, decode_scored, is_valid_post, rejection_reason
from streamscore.operators.scoring import score_posts
from streamscore.operators.windows import flatten_window, window_bounds, window_of, with_event_time, with_lateness
from streamscore.sources import window_table
from streamscore.sources.storage import DEFAULT_SHARDS, encode_records

SCORED_OUTPUT = ["id", "timestamp", "text", "sentiment", "processed_timestamp"]


def _start(writer, checkpoint: str, path: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def distinct_log_records(log: DataFrame) -> DataFrame:
    """Drop copies of a record (same ``shard, seq``) in a stream.

    Shards may be read far apart in time, so no record is too old: the state
    keeps the key of every record seen.
    """
    return log.dropDuplicates(["shard", "seq"])


def start_distinct_log(log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a log without its copies, for several jobs to read, so that only one keeps the state this takes."""
    return _start(distinct_log_records(log).writeStream.format("parquet"), checkpoint, root, trigger)


def start_scoring(
    posts: DataFrame,
    scored_root: str,
    checkpoint: str,
    backend_factory,
    clock=None,
    trigger: dict | None = None,
    shards: int = DEFAULT_SHARDS,
    concurrency: int = 1,
    copies_possible: bool = True,
    spread: int | None = None,
) -> StreamingQuery:
    """Score a post stream and publish the scored records keyed by id.

    Posts that cannot be scored are skipped before the model is called.  A
    failed model call scores the fallback and affects no other row.  Only the
    post fields and the two added fields are published.  ``spread`` deals
    each micro-batch over that many tasks before the model calls.
    """
    records = distinct_log_records(posts) if copies_possible else posts
    valid = decode_posts(records, keep=["arrival_ts"]).where(is_valid_post())
    scored = score_posts(valid, backend_factory, clock=clock, concurrency=concurrency, spread=spread)
    encoded = encode_records(scored.select(*SCORED_OUTPUT), key="id", shards=shards)
    writer = encoded.writeStream.format("text").partitionBy("shard").option("lineSep", "\n")
    return _start(writer, checkpoint, scored_root, trigger)


def window_average_stream(
    scored: DataFrame,
    seconds: int = 60,
    delay: str = "30 seconds",
    copies_possible: bool = True,
) -> DataFrame:
    """Windowed averages of a scored log stream (payloads in ``data``), in the written form.

    When the log can hold copies of a record (``shard, seq``), copies are
    dropped per window, so the de-duplication state closes with the window.
    """
    keep = ["shard", "seq"] if copies_possible else []
    decoded = decode_scored(scored, keep=keep, fields=["sentiment", "processed_timestamp"])
    return window_average_events(with_event_time(decoded), seconds, delay, keep or None)


def window_average_events(
    events: DataFrame,
    seconds: int = 60,
    delay: str = "30 seconds",
    copy_keys: list[str] | None = None,
) -> DataFrame:
    """Windowed averages of decoded events with ``proc_time`` and ``sentiment``.

    Event time is the scoring time; a window is emitted once its end is at or
    below the watermark (greatest event time seen minus ``delay``).  Rows of a
    window that has already closed are dropped as late.  ``copy_keys`` names
    the columns that identify copies of one record, if any.
    """
    averaged = _closing_windows(events, seconds, delay, copy_keys).agg(F.avg("sentiment").alias("avg_sentiment"))
    return flatten_window(averaged)


def _closing_windows(events: DataFrame, seconds: int, delay: str, copy_keys: list[str] | None) -> GroupedData:
    watermarked = with_lateness(events, delay).withColumn(
        "window", window_of("proc_time", seconds)
    )
    if copy_keys:
        watermarked = watermarked.dropDuplicates(["window", *copy_keys])
    return watermarked.groupBy("window")


def start_window_average(
    scored: DataFrame,
    root: str,
    checkpoint: str,
    seconds: int = 60,
    delay: str = "30 seconds",
    trigger: dict | None = None,
    copies_possible: bool = True,
) -> StreamingQuery:
    """Append each closed window once, as JSON under ``root/date=…``.

    A batch that closes no window writes no data file.
    """
    windows = window_average_stream(scored, seconds, delay, copies_possible)
    return write_windows_stream(windows, root, checkpoint, trigger)


def start_window_table(
    scored: DataFrame,
    root: str,
    checkpoint: str,
    seconds: int = 60,
    delay: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add each closed window to a table that other jobs may maintain meanwhile.

    See :mod:`streamscore.sources.window_table`.  A micro-batch that is replayed
    after a failure repeats its rows, which readers merge.
    """
    keep = ["shard", "seq"]
    decoded = decode_scored(scored, keep=keep, fields=["sentiment", "processed_timestamp"])
    closing = _closing_windows(with_event_time(decoded), seconds, delay, keep).agg(*window_table.sum_columns())

    def add(windows: DataFrame, number: int) -> None:
        rows = window_bounds(windows).persist()
        window_table.add_windows(rows, root)
        day = rows.agg(F.max("date")).first()[0]
        if day is not None:
            window_table.note_closed(rows.sparkSession, root, day)
        rows.unpersist()

    writer = closing.writeStream.foreachBatch(add).outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def write_windows_stream(windows: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the window sink: JSON partitioned by date, append mode, exactly once."""
    writer = windows.writeStream.format("json").outputMode("append").partitionBy("date")
    return _start(writer, checkpoint, root, trigger)


def start_quarantine(
    posts: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    copies_possible: bool = True,
) -> StreamingQuery:
    """Set aside the posts that cannot be scored, with their reason, in a Parquet table.

    Runs beside the scoring query on the same stream, so a rejected record is
    kept (payload unchanged) instead of silently skipped.
    """
    records = distinct_log_records(posts) if copies_possible else posts
    decoded = decode_posts(records, keep=["seq", "shard", "arrival_ts", "data"])
    rejected = decoded.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    out = rejected.select("seq", "shard", "arrival_ts", "reason", "data")
    return _start(out.writeStream.format("parquet"), checkpoint, root, trigger)


def start_archive(log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                  copies_possible: bool = True) -> StreamingQuery:
    """Copy each record's payload unchanged into text files, one record per line."""
    records = distinct_log_records(log) if copies_possible else log
    lines = records.select(F.col("data").cast("string").alias("value"))
    writer = lines.writeStream.format("text").option("lineSep", "\n")
    return _start(writer, checkpoint, root, trigger)


def start_volume(
    log: DataFrame,
    root: str,
    checkpoint: str,
    delay: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Records and valid posts arriving per minute, written when each minute closes."""
    decoded = decode_posts(log, keep=["shard", "seq", "arrival_ts"])
    flagged = decoded.withWatermark("arrival_ts", delay).withColumn(
        "window", window_of("arrival_ts", 60)
    ).dropDuplicates(["window", "shard", "seq"])
    counts = flagged.groupBy("window").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(is_valid_post(), True)).alias("valid")
    )
    out = counts.select(F.col("window.start").alias("window_start"), "records", "valid")
    writer = out.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, root, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_topic_sink(
    records: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    key: str = "id",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish records to a broker topic: the key routes, the value is one JSON object.

    Needs the Kafka connector on the classpath.  The broker assigns the
    partition from the key, so all records of one key stay in order.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"})
    out = records.select(F.col(key).cast("string").alias("key"), value.alias("value"))
    writer = (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
