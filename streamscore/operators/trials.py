"""Comparing models that scored the same posts, and bringing them onto one scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.functions import parse_score


def readable_scores(replies: DataFrame) -> DataFrame:
    """The successful replies that are one plain number, with it as ``score``."""
    scored = replies.where(F.col("status") == "ok").withColumn("score", parse_score("reply", fallback=None))
    return scored.where(F.col("score").isNotNull())


def latest_scores(replies: DataFrame) -> DataFrame:
    """The last readable score of each post and model, as ``post_id, model, score, requested_at``.

    A post that was sent over and over costs one row per task and model.
    """
    last = F.max_by(F.struct("score", "requested_at"), F.struct("requested_at", "request_id"))
    latest = readable_scores(replies).groupBy("post_id", "model").agg(last.alias("last"))
    return latest.select("post_id", "model", "last.score", "last.requested_at")


def score_drift(latest: DataFrame) -> DataFrame:
    """Per hour and pair of models: their mean scores of the same posts, and how far apart they are.

    A pair belongs to the hour of its earlier request.
    """
    a, b = (
        latest.select("post_id", *[F.col(c).alias(f"{c}_{side}") for c in ("model", "score", "requested_at")])
        for side in "ab"
    )
    pairs = a.join(b, "post_id").where("model_a < model_b")
    hour = F.date_trunc("hour", F.least("requested_at_a", "requested_at_b"))
    return pairs.groupBy(hour.alias("hour"), "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score_a").alias("avg_a"),
        F.avg("score_b").alias("avg_b"),
        F.avg(F.abs(F.col("score_a") - F.col("score_b"))).alias("avg_abs_diff"),
    )


def fit_to_model(latest: DataFrame, target: str) -> DataFrame:
    """For each other model, the line from its scores to the target's, as ``model, slope, intercept``.

    Fitted by least squares over the posts that both scored.  A model with
    fewer than two distinct scores among them has no row.
    """
    theirs = latest.where(F.col("model") == target).select("post_id", F.col("score").alias("wanted"))
    both = latest.where(F.col("model") != target).join(theirs, "post_id")
    fits = both.groupBy("model").agg(
        F.regr_slope("wanted", "score").alias("slope"),
        F.regr_intercept("wanted", "score").alias("intercept"),
        (F.min("score") < F.max("score")).alias("varies"),
    )
    return fits.where("varies").drop("varies")


def calibrate(replies: DataFrame, fits: DataFrame, target: str) -> DataFrame:
    """Readable scores moved onto the target model's scale; null for a model without a fit."""
    moved = F.when(F.col("model") == target, F.col("score")).otherwise(F.col("intercept") + F.col("slope") * F.col("score"))
    return readable_scores(replies).join(fits, "model", "left").select("request_id", "model", "score", moved.alias("calibrated"))
