"""The main entry points in one place.

Sources and sinks:
    read_log, publish, archive, write_windows, raw_table, scored_table, windows_table
Row operators:
    make_posts, decode_json, valid_posts, with_event_time, flatten_window
Scoring:
    build_prompt, complete, parse_score, score_posts
Windows and streams:
    windowed_average, with_lateness, start
Serving:
    preview, sentiment_series
Jobs:
    run_scoring, run_aggregation, run_pipeline
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamscore.functions import parse_score
from streamscore.functions.json import json_fields
from streamscore.operators.records import make_posts, valid_posts
from streamscore.operators.scoring import build_prompt, complete_prompts, score_posts
from streamscore.operators.windows import flatten_window, windowed_average, with_event_time, with_lateness
from streamscore.plans.streams import run_pipeline
from streamscore.session import use_utc
from streamscore.sources import storage
from streamscore.streaming import jobs
from streamscore.streaming.sources import after_start, start_time, stream_log

__all__ = [
    "archive",
    "build_prompt",
    "complete",
    "decode_json",
    "flatten_window",
    "make_posts",
    "parse_score",
    "preview",
    "publish",
    "raw_table",
    "read_log",
    "run_aggregation",
    "run_pipeline",
    "run_scoring",
    "score_posts",
    "scored_table",
    "sentiment_series",
    "start",
    "valid_posts",
    "windowed_average",
    "windows_table",
    "with_event_time",
    "with_lateness",
    "write_windows",
]


def read_log(
    spark: SparkSession,
    path: str,
    start: str = "earliest",
    checkpoint: str | None = None,
    start_at: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored log as a stream, from its oldest record or from its tip.

    ``start="latest"`` keeps only records that arrive after the start time,
    which is fixed at the first start and saved with ``checkpoint`` (required
    then); ``start_at`` sets it explicitly on that first start.
    """
    log = stream_log(spark, path, max_files_per_trigger)
    if start == "earliest":
        return log
    if start != "latest":
        raise ValueError("start is 'earliest' or 'latest'")
    if checkpoint is None:
        raise ValueError("a stream read from its tip needs the query's checkpoint folder")
    return after_start(log, start_time(spark, checkpoint, start_at))


def publish(df: DataFrame, path: str, key: str = "id", checkpoint: str | None = None,
            trigger: dict | None = None):
    """Write each row as one JSON object per line, routed by ``key``.

    A batch DataFrame is appended at once; a streaming one starts a query
    (``checkpoint`` required) and returns it.
    """
    if not df.isStreaming:
        storage.publish(df, path, key)
        return None
    if checkpoint is None:
        raise ValueError("a streaming publish needs a checkpoint folder")
    encoded = storage.encode_records(df, key)
    writer = encoded.writeStream.format("text").partitionBy("shard").option("lineSep", "\n")
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def archive(log: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy a log stream's payloads, unchanged, one record per line."""
    return jobs.start_archive(log, path, checkpoint, trigger=trigger)


def write_windows(windows: DataFrame, root: str, checkpoint: str | None = None,
                  trigger: dict | None = None):
    """Append window rows as JSON partitioned by date (a query for a stream)."""
    if not windows.isStreaming:
        storage.write_windows(windows, root)
        return None
    if checkpoint is None:
        raise ValueError("a streaming window sink needs a checkpoint folder")
    return jobs.write_windows_stream(windows, root, checkpoint, trigger)


def raw_table(spark: SparkSession, path: str, database: str = storage.DEFAULT_DATABASE,
              fmt: str = "text") -> DataFrame:
    """The raw posts table over an archive (``posts/`` folder, or a line listing)."""
    storage.register_posts_tables(spark, path, fmt, database)
    return spark.table(f"`{database}`.`raw_posts`")


def scored_table(spark: SparkSession, path: str, database: str = storage.DEFAULT_DATABASE,
                 fmt: str = "text") -> DataFrame:
    """The scored posts table over an archive."""
    storage.register_posts_tables(spark, path, fmt, database)
    return spark.table(f"`{database}`.`scored_posts`")


def windows_table(spark: SparkSession, root: str, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """The windows table over the date-partitioned window files."""
    storage.register_windows_table(spark, root, database)
    return spark.table(f"`{database}`.`windows`")


def decode_json(log: DataFrame, fields: dict[str, str], payload: str = "data") -> DataFrame:
    """The log's columns plus the typed ``fields`` decoded from each payload."""
    return json_fields(log, payload, fields)


def complete(df: DataFrame, prompt: str, backend_factory, concurrency: int = 1) -> DataFrame:
    """One completion per prompt (null when the call fails), with the time it finished."""
    return complete_prompts(df, prompt, backend_factory, concurrency)


def start(df: DataFrame, path: str, checkpoint: str, fmt: str = "json", partition_by: list[str] | None = None,
          trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start a streaming query into a file sink; ``trigger={"availableNow": True}`` for a bounded run."""
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def preview(table: DataFrame, n: int = 10, repeatable: bool = False) -> DataFrame:
    """Any ``n`` rows; ``repeatable`` takes the first ``n`` in column order so reruns agree."""
    if repeatable:
        return table.orderBy(*table.columns).limit(n)
    return table.limit(n)


def sentiment_series(windows: DataFrame, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Windows with ``date`` in ``[since, until]`` in time order, for a chart."""
    picked = windows
    if since is not None:
        picked = picked.where(F.col("date") >= F.lit(since))
    if until is not None:
        picked = picked.where(F.col("date") <= F.lit(until))
    return picked.select("window_start", "window_end", "avg_sentiment").orderBy("window_start", "window_end")


def run_scoring(spark: SparkSession, posts_log: str, scored_log: str, checkpoint: str, backend_factory,
                start: str = "earliest", trigger: dict | None = None, concurrency: int = 1,
                clock: Column | None = None) -> StreamingQuery:
    """Score a post log continuously and publish each scored record keyed by id."""
    use_utc(spark)
    posts = read_log(spark, posts_log, start=start, checkpoint=checkpoint)
    return jobs.start_scoring(posts, scored_log, checkpoint, backend_factory, clock=clock,
                              trigger=trigger, concurrency=concurrency)


def run_aggregation(spark: SparkSession, scored_log: str, root: str, checkpoint: str, window_seconds: int = 60,
                    delay: str = "30 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Turn a scored log into windowed averages written by date."""
    use_utc(spark)
    return jobs.start_window_average(stream_log(spark, scored_log), root, checkpoint, seconds=window_seconds,
                                     delay=delay, trigger=trigger)

