"""Jobs over the log of model requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions import parse_score as score_of
from streamscore.operators import replies as ops
from streamscore.operators import trials
from streamscore.operators.records import decode_scored, is_valid_post, post_records
from streamscore.session import run_dir, use_utc
from streamscore.sources import storage
from streamscore.sources.logs import read_table


def _replies(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "model_replies")


def model_reply_health(spark: SparkSession, root: str) -> DataFrame:
    """Requests, outcomes and latency of the scoring model per model and hour."""
    return ops.reply_health(_replies(spark, root))


def reply_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Successful model replies that are not one plain number, with how often each occurs."""
    return ops.parse_failures(_replies(spark, root))


def parse_score(spark: SparkSession, root: str) -> DataFrame:
    """The score of every logged reply (0.0 when it is not one plain number)."""
    return _replies(spark, root).select("request_id", score_of("reply", 0.0).alias("score"))


def score_from_recorded_replies(spark: SparkSession, root: str) -> DataFrame:
    """Score the posts the live scorer missed from logged replies, and publish them.

    Posts come from the post log (valid records only); each post is joined
    once, so a post delivered thousands of times costs one row in the join.
    The scored records are published keyed by id and read back.
    """
    chosen = ops.score_from_replies(ops.chosen_replies(_replies(spark, root)))
    posts = (
        post_records(read_table(spark, root, "post_log"))
        .where(is_valid_post())
        .groupBy("id")
        .agg(F.any_value(F.struct("timestamp", "text")).alias("p"))
        .select("id", "p.timestamp", "p.text")
    )
    scored = posts.join(chosen, "id").select(
        "id", "timestamp", "text", "sentiment", "processed_timestamp"
    )
    folder = run_dir(spark, "rescored")
    storage.publish(scored, folder, key="id")
    return decode_scored(storage.read_published(spark, folder), keep=[])


def score_drift_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, how the scores that two models gave to the same posts differ."""
    use_utc(spark)
    return trials.score_drift(trials.latest_scores(read_table(spark, root, "trial_replies")))


def calibrate_replies(spark: SparkSession, root: str, target: str = "scorer-large-1") -> DataFrame:
    """Logged scores on the scale of the model ``target``, so that a change of model doesn't shift the series."""
    fits = trials.fit_to_model(trials.latest_scores(read_table(spark, root, "trial_replies")), target)
    return trials.calibrate(_replies(spark, root), fits, target)


def score_by_model_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per model and hour of request: replies, readable replies, mean score, fallback share."""
    return ops.scores_by_model(_replies(spark, root))
