"""The log of scoring requests to the model: health, parse failures, re-scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.functions import SCORE_PATTERN, format_iso_seconds_z, parse_score, strip_ws


def reply_health(replies: DataFrame) -> DataFrame:
    """Per model and hour of request: outcomes and latency."""
    status = F.col("status")
    return replies.groupBy("model", F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status == "ok", True)).alias("ok"),
        F.count(F.when(status == "error", True)).alias("errors"),
        F.count(F.when(status == "timeout", True)).alias("timeouts"),
        F.count(F.when(status == "rate_limited", True)).alias("rate_limited"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def parse_failures(replies: DataFrame) -> DataFrame:
    """Successful replies that are not one plain number, with how often each occurs."""
    head = strip_ws(F.substring_index(F.col("reply"), "\n", 1))
    readable = parse_score("reply", fallback=None).isNotNull() & head.rlike(SCORE_PATTERN)
    failed = replies.where((F.col("status") == "ok") & ~F.coalesce(readable, F.lit(False)))
    return failed.groupBy("reply").agg(F.count(F.lit(1)).alias("n"))


def chosen_replies(replies: DataFrame) -> DataFrame:
    """One reply per post: its latest successful attempt, else its latest attempt."""
    rank = F.struct(
        (F.col("status") == "ok").cast("int").alias("ok"),
        F.col("attempt").alias("attempt"),
        F.col("request_id").alias("request_id"),
    )
    picked = F.max_by(F.struct("reply", "requested_at", "latency_ms"), rank)
    return replies.groupBy(F.col("post_id").alias("id")).agg(picked.alias("r")).select(
        "id", "r.reply", "r.requested_at", "r.latency_ms"
    )


def score_from_replies(chosen: DataFrame, fallback: float = 0.0) -> DataFrame:
    """Score and scoring time from a chosen reply.

    The scoring time is the request time plus the latency (none when
    unknown), to the second.
    """
    done = F.timestamp_micros(
        F.unix_micros("requested_at") + F.coalesce(F.col("latency_ms").cast("bigint"), F.lit(0)) * 1000
    )
    return chosen.withColumns(
        {
            "sentiment": parse_score("reply", fallback),
            "processed_timestamp": format_iso_seconds_z(F.date_trunc("second", done)),
        }
    )


def scores_by_model(replies: DataFrame) -> DataFrame:
    """Per model and hour: successful replies, how many read as a number, their mean score.

    A model change that shifts scores, or starts answering in words, shows
    up here before it moves the sentiment series.
    """
    ok = replies.where(F.col("status") == "ok").withColumn("score", parse_score("reply", fallback=None))
    agg = ok.groupBy("model", F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count("score").alias("parsed"),
        F.avg("score").alias("avg_score"),
    )
    return agg.withColumn("fallback_share", 1 - F.col("parsed") / F.col("replies"))
