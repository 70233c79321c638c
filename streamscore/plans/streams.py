"""Streaming jobs over the stored logs, run as bounded (available-now) streams.

Each function starts the job with a fresh checkpoint and sink under the
shared folder, lets it process everything available, and returns what the
sink holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, DoubleType

from streamscore.functions.json import json_fields
from streamscore.operators.windows import with_event_time
from streamscore.operators.backends import backend_from_conf, stand_in_factory
from streamscore.operators.lateness import delays_for_loss, late_records
from streamscore.operators.records import decode_posts, decode_scored, is_valid_post, post_records, scored_events
from streamscore.operators.scoring import score_posts
from streamscore.session import run_dir, use_utc, written_once
from streamscore.sources import storage
from streamscore.sources.logs import table_path
from streamscore.streaming import jobs
from streamscore.streaming.dedup import first_per_key
from streamscore.streaming.overdue import overdue_posts, start_overdue_scoring
from streamscore.streaming.sources import after_start, start_time, stream_log, stream_published

BOUNDED = {"availableNow": True}
DEFAULT_START = dt.datetime(2026, 11, 5, 0, 0, 0)


def _log_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return stream_log(spark, table_path(root, name))


def _read_log_sink(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select("seq", "shard", "arrival_ts", "data")


def _copy_log(log: DataFrame, folder: str, checkpoint: str) -> None:
    records = jobs.distinct_log_records(log)
    query = (
        records.select("seq", "shard", "arrival_ts", "data")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**BOUNDED)
        .start(folder)
    )
    jobs.run_to_end(query)


def stream_read_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the post log, read as a stream from its oldest record."""
    base = run_dir(spark, "read-earliest")
    _copy_log(_log_stream(spark, root, "post_log"), f"{base}/out", f"{base}/checkpoint")
    return _read_log_sink(spark, f"{base}/out")


def stream_read_latest(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Records that arrived after the start time saved with the checkpoint."""
    base = run_dir(spark, "read-latest")
    checkpoint = f"{base}/checkpoint"
    since = start_time(spark, checkpoint, start)
    _copy_log(after_start(_log_stream(spark, root, "post_log"), since), f"{base}/out", checkpoint)
    return _read_log_sink(spark, f"{base}/out")


def _scored_back(spark: SparkSession, folder: str) -> DataFrame:
    return decode_scored(storage.read_published(spark, folder), keep=[])


def score_post_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the post stream with the stand-in model and publish to a scored log."""
    base = run_dir(spark, "score-stream")
    posts = _log_stream(spark, root, "post_log")
    query = jobs.start_scoring(posts, f"{base}/scored", f"{base}/checkpoint", stand_in_factory, trigger=BOUNDED)
    jobs.run_to_end(query)
    return _scored_back(spark, f"{base}/scored")


def score_post_stream_from_latest(
    spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START
) -> DataFrame:
    """Score only posts that arrive after the scorer's saved start time."""
    base = run_dir(spark, "score-latest")
    checkpoint = f"{base}/checkpoint"
    since = start_time(spark, checkpoint, start)
    posts = after_start(_log_stream(spark, root, "post_log"), since)
    query = jobs.start_scoring(posts, f"{base}/scored", checkpoint, stand_in_factory, trigger=BOUNDED)
    jobs.run_to_end(query)
    return _scored_back(spark, f"{base}/scored")


def score_missed_posts_live(spark: SparkSession, root: str) -> DataFrame:
    """Find every post still without a score ten minutes after it arrived, while both streams run, and score it then."""
    base = run_dir(spark, "missed-posts")
    posts, scored = _log_stream(spark, root, "post_log"), _log_stream(spark, root, "scored_log")
    missed = overdue_posts(posts, scored, f"{base}/firsts", BOUNDED)
    jobs.run_to_end(start_overdue_scoring(missed, f"{base}/scored", f"{base}/checkpoint", stand_in_factory, BOUNDED))
    fields = {"id": "string", "timestamp": "string", "text": "string", "sentiment": "number", "due_at": "string"}
    back = json_fields(storage.read_published(spark, f"{base}/scored"), "data", fields, keep=[])
    return back.withColumn("due_at", F.concat("due_at", F.lit("Z")).try_cast("timestamp"))


def _window_stream(spark: SparkSession, root: str, seconds: int, name: str) -> DataFrame:
    base = run_dir(spark, name)
    scored = _log_stream(spark, root, "scored_log")
    query = jobs.start_window_average(
        scored, f"{base}/windows", f"{base}/checkpoint", seconds=seconds, trigger=BOUNDED
    )
    jobs.run_to_end(query)
    return storage.read_windows(spark, f"{base}/windows")


def window_sentiment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Closed one-minute windows of the scored stream, written by date."""
    return _window_stream(spark, root, 60, "windows-minute")


def window_sentiment_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Closed one-hour windows, with a checkpoint of their own."""
    return _window_stream(spark, root, 3600, "windows-hour")


def late_scored_records(spark: SparkSession, root: str) -> DataFrame:
    """Scored records a one-minute aggregation with a 30 s delay drops as late.

    They are written to a side table, so they can be counted or re-aggregated
    instead of vanishing.
    """
    use_utc(spark)
    log = spark.read.parquet(table_path(root, "scored_log"))
    events = scored_events(log, fields=("id",), keep=("seq", "arrival_ts"))
    side = f"{run_dir(spark, 'late-records')}/late"
    late_records(events, 60, 30).write.parquet(side)
    return spark.read.parquet(side)


def delay_for_accepted_loss(spark: SparkSession, root: str) -> DataFrame:
    """How long the minute windows must wait for late records, for no loss and for losses of 0.1, 1 and 5 per cent."""
    use_utc(spark)
    events = scored_events(spark.read.parquet(table_path(root, "scored_log")), fields=(), keep=("seq", "arrival_ts"))
    return delays_for_loss(events, [0.0, 0.001, 0.01, 0.05])


POSTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("seq", LongType()),
        StructField("timestamp", StringType()),
        StructField("text", StringType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

EVENTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("seq", LongType()),
        StructField("proc_time", TimestampType()),
        StructField("sentiment", DoubleType()),
    ]
)


def stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """Pass on only the first delivery (by arrival, then seq) of each valid post."""
    base = run_dir(spark, "dedup-posts")
    log = _log_stream(spark, root, "post_log")
    posts = decode_posts(log, keep=["seq", "arrival_ts"]).where(is_valid_post())
    firsts = first_per_key(posts, "id", ["arrival_ts", "seq"], POSTS_SCHEMA, f"{base}/least", BOUNDED)
    query = (
        firsts.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**BOUNDED)
        .start(f"{base}/out")
    )
    jobs.run_to_end(query)
    return spark.read.parquet(f"{base}/out").select("seq", "id", "timestamp", "text", "arrival_ts")


def stream_window_avg_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Minute averages in which each post counts once: its earliest scored record.

    One query keeps the first record per post id (by scoring time, then seq)
    and writes it to a de-duplicated log; a second query aggregates that log.
    """
    base = run_dir(spark, "dedup-windows")
    log = _log_stream(spark, root, "scored_log")
    decoded = decode_scored(log, keep=["seq"], fields=["id", "sentiment", "processed_timestamp"])
    timed = with_event_time(decoded)
    firsts = first_per_key(timed, "id", ["proc_time", "seq"], EVENTS_SCHEMA, f"{base}/least", BOUNDED)
    first_query = (
        firsts.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/dedup-checkpoint")
        .trigger(**BOUNDED)
        .start(f"{base}/firsts")
    )
    jobs.run_to_end(first_query)
    kept = spark.readStream.schema(EVENTS_SCHEMA).parquet(f"{base}/firsts")
    windows = jobs.window_average_events(kept, 60, "30 seconds")
    second = jobs.write_windows_stream(windows, f"{base}/windows", f"{base}/window-checkpoint", BOUNDED)
    jobs.run_to_end(second)
    return storage.read_windows(spark, f"{base}/windows")


def stream_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Records and valid posts arriving per closed minute of the post stream."""
    base = run_dir(spark, "volume")
    query = jobs.start_volume(
        _log_stream(spark, root, "post_log"), f"{base}/out", f"{base}/checkpoint", trigger=BOUNDED
    )
    jobs.run_to_end(query)
    return spark.read.parquet(f"{base}/out")


def _archive(spark: SparkSession, root: str, name: str) -> DataFrame:
    base = run_dir(spark, f"archive-{name}")
    query = jobs.start_archive(
        _log_stream(spark, root, name), f"{base}/out", f"{base}/checkpoint", trigger=BOUNDED
    )
    jobs.run_to_end(query)
    return spark.read.option("lineSep", "\n").text(f"{base}/out").select(F.col("value").alias("line"))


def archive_post_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every post-stream payload, unchanged, one per line of text files."""
    return _archive(spark, root, "post_log")


def archive_scored_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every scored-stream payload, unchanged, one per line of text files."""
    return _archive(spark, root, "scored_log")


def run_pipeline(
    spark: SparkSession,
    posts: DataFrame,
    base: str,
    backend_factory,
    clock=None,
    trigger: dict | None = None,
    seconds: int = 60,
    database: str = storage.DEFAULT_DATABASE,
    concurrency: int = 1,
    bounded: bool = True,
    spread: int | None = None,
) -> dict:
    """Score, archive both streams, aggregate, and expose the three tables.

    Posts that cannot be scored go to a quarantine table beside the scoring.
    The scored stream is written once, by the scoring query; the archive and
    the aggregation read it back, so the model is never called twice for a
    record.  Copies of posts are removed once, before the jobs that read them.
    Every query has its own checkpoint under ``base``.  With ``bounded`` the
    queries run to the end of their input in three phases (removing copies;
    scoring, the post archive and the quarantine; the scored archive and the
    aggregation); otherwise they are all started and returned running, and the
    tables show what they have written so far.  Window times are UTC in any
    session.
    """
    use_utc(spark)
    folders = {
        "posts": f"{base}/streams/posts",
        "scored": f"{base}/streams/scored",
        "archive_posts": f"{base}/archive/posts",
        "archive_scored": f"{base}/archive/scored",
        "windows": f"{base}/aggregated/data",
        "quarantine": f"{base}/quarantine",
    }
    started = []

    def launch(*queries):
        # Queries that do not feed each other run side by side.
        if bounded:
            for query in queries:
                jobs.run_to_end(query)
        else:
            started.extend(queries)

    launch(jobs.start_distinct_log(posts, folders["posts"], f"{base}/checkpoints/posts", trigger=trigger))
    posts = spark.readStream.schema(posts.schema).parquet(folders["posts"])
    launch(
        jobs.start_scoring(posts, folders["scored"], f"{base}/checkpoints/scoring", backend_factory,
                           clock=clock, trigger=trigger, concurrency=concurrency, spread=spread, copies_possible=False),
        jobs.start_archive(posts, folders["archive_posts"], f"{base}/checkpoints/archive-posts",
                           trigger=trigger, copies_possible=False),
        jobs.start_quarantine(posts, folders["quarantine"], f"{base}/checkpoints/quarantine",
                              trigger=trigger, copies_possible=False),
    )
    launch(
        jobs.start_archive(stream_published(spark, folders["scored"]), folders["archive_scored"],
                           f"{base}/checkpoints/archive-scored", trigger=trigger, copies_possible=False),
        jobs.start_window_average(stream_published(spark, folders["scored"]), folders["windows"],
                                  f"{base}/checkpoints/aggregation", seconds=seconds, trigger=trigger,
                                  copies_possible=False),
    )
    storage.register_posts_tables(spark, f"{base}/archive", "text", database)
    register = storage.register_windows_table if bounded else storage.register_live_windows
    register(spark, folders["windows"], database)
    return {"folders": folders, "queries": started}


def catch_up(queries: list) -> None:
    """Wait until a running pipeline has dealt with all the input there is.

    The queries come in the order in which they feed each other.
    """
    for query in queries:
        query.processAllAvailable()


def table_sizes(spark: SparkSession, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """Rows and average score of the raw, scored and window tables at this moment, as ``table_name, row_count, avg_score``."""
    averages = {"raw_posts": "CAST(NULL AS DOUBLE)", "scored_posts": "avg(sentiment)", "windows": "avg(avg_sentiment)"}
    counts = [
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {average} AS avg_score FROM `{database}`.`{name}`"
        for name, average in averages.items()
    ]
    return written_once(spark.sql(" UNION ALL ".join(counts)))


def sentiment_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The whole pipeline on the post log, scoring time = arrival to the second."""
    base = run_dir(spark, "pipeline")
    posts = _log_stream(spark, root, "post_log")
    clock = F.date_trunc("second", F.col("arrival_ts"))
    out = run_pipeline(spark, posts, base, stand_in_factory, clock=clock, trigger=BOUNDED)
    return storage.read_windows(spark, out["folders"]["windows"])


def live_end_to_end_stream(spark: SparkSession, root: str, interval: str = "1 second") -> DataFrame:
    """Scoring and aggregation as concurrent long-running streams on the wall clock.

    The model is the one configured in the session (see
    :func:`streamscore.operators.backends.backend_from_conf`).  The queries
    run until they have processed all the input there is, then stop.  The
    result is the scored stream as published; with the wall clock a backlog
    is scored within the current minutes, whose windows close only when later
    posts move the watermark past them.
    """
    base = run_dir(spark, "live")
    posts = _log_stream(spark, root, "post_log")
    backend, concurrency = backend_from_conf(spark)
    out = run_pipeline(spark, posts, base, backend, trigger={"processingTime": interval},
                       concurrency=concurrency, bounded=False, spread=spark.sparkContext.defaultParallelism)
    try:
        catch_up(out["queries"])
    finally:
        for query in out["queries"]:
            query.stop()
    return _scored_back(spark, out["folders"]["scored"])


def score_posts_live_model(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts scored by the configured model, calls bounded per task."""
    use_utc(spark)
    backend, concurrency = backend_from_conf(spark)
    posts = post_records(spark.read.parquet(table_path(root, "post_log"))).where(is_valid_post())
    scored = score_posts(posts, backend, concurrency=concurrency, spread=spark.sparkContext.defaultParallelism)
    return written_once(scored.select("seq", "id", "timestamp", "text", "sentiment", "processed_timestamp"))
