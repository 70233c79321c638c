"""Batch reports over the scored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions import json_fields, parse_processed_time
from streamscore.operators import reports
from streamscore.operators.records import decode_scored, scored_events
from streamscore.operators.windows import sliding_average, window_of, window_stats, window_table, with_event_time
from streamscore.session import use_utc
from streamscore.sources.logs import distinct_records, read_table


def _scored_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "scored_log")


def window_avg_minute(spark: SparkSession, root: str) -> DataFrame:
    """Average score per one-minute window of scoring time, over the whole log."""
    return window_table(scored_events(_scored_log(spark, root)), 60)


def window_avg_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average score per one-hour window of scoring time."""
    return window_table(scored_events(_scored_log(spark, root)), 3600)


def window_avg_by_post_time(spark: SparkSession, root: str) -> DataFrame:
    """One-minute windows keyed on when posts were written (a backfill view)."""
    log = _scored_log(spark, root)
    decoded = decode_scored(log, keep=["shard", "seq"], fields=["sentiment", "timestamp"])
    timed = with_event_time(decoded, source="timestamp", name="post_time")
    return window_table(distinct_records(timed), 60, time_col="post_time")


def window_count_and_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: records, scored records, average, minimum and maximum score."""
    return window_stats(scored_events(_scored_log(spark, root)), 60)


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Record count and average score per UTC day of scoring, from records."""
    return reports.daily_average(scored_events(_scored_log(spark, root)))


def sentiment_histogram_daily(spark: SparkSession, root: str) -> DataFrame:
    """Scores per day in one-point buckets, out-of-range, NaN and missing scores apart."""
    return reports.daily_histogram(scored_events(_scored_log(spark, root)))


def top_negative_posts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The three lowest-scored records of each hour of scoring."""
    events = scored_events(
        _scored_log(spark, root), fields=("id", "text", "sentiment"), keep=("seq",)
    )
    return reports.most_negative_per_hour(events, 3)


def hashtag_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Posts and average score per hashtag and day, to see which topics move the mood."""
    return reports.hashtag_average(scored_events(_scored_log(spark, root), ("id", "text", "sentiment"), keep=("seq", "shard")))


def sentiment_swing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose average score departs sharply from that of the day before them."""
    return reports.swings(scored_events(_scored_log(spark, root)))


def fallback_share_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, the share of scores equal to the 0.0 failure fallback."""
    return reports.fallback_share(scored_events(_scored_log(spark, root)), 60)


def out_of_range_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored records whose score is NaN, infinite or outside [-10, 10]."""
    log = _scored_log(spark, root)
    decoded = decode_scored(
        log, keep=["shard", "seq"], fields=["id", "sentiment", "processed_timestamp"]
    )
    found = reports.out_of_range(decoded)
    return distinct_records(found).select("seq", "id", "sentiment", "processed_timestamp")


def scoring_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of scoring, seconds between writing and scoring a post."""
    events = scored_events(_scored_log(spark, root), fields=("timestamp",))
    return reports.scoring_lag(events)


def sliding_window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute averages that advance every minute."""
    return sliding_average(scored_events(_scored_log(spark, root)), 300, 60)


def approx_distinct_posts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Records per hour of scoring and the estimated number of distinct post ids among them."""
    events = scored_events(_scored_log(spark, root), fields=("id",))
    return reports.distinct_ids_per_hour(events)


def approx_sentiment_quantiles_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile score per hour of scoring."""
    return reports.score_quantiles_per_hour(scored_events(_scored_log(spark, root)))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each record's scoring time, read as a UTC timestamp (null when unreadable)."""
    log = _scored_log(spark, root)
    decoded = decode_scored(log, keep=["shard", "seq"], fields=["processed_timestamp"])
    return distinct_records(decoded).select(
        "seq", "processed_timestamp", parse_processed_time("processed_timestamp").alias("proc_time")
    )


def decode_scored_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every scored-log row, decoded into the five scored fields."""
    return decode_scored(_scored_log(spark, root), keep=["seq"])



def window_avg_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Records and average score per minute and producer ``source`` field.

    ``source`` is null for posts that name none.  Shows whether one client
    skews the series.
    """
    log = _scored_log(spark, root)
    decoded = json_fields(
        log, "data", {"source": "string", "sentiment": "number", "processed_timestamp": "string"},
        keep=["shard", "seq"],
    )
    events = distinct_records(with_event_time(decoded))
    averaged = events.groupBy(window_of("proc_time", 60).alias("window"), "source").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("sentiment").alias("avg_sentiment")
    )
    return averaged.select(F.col("window.start").alias("window_start"), "source", "n_records", "avg_sentiment")
