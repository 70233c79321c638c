"""The producers' own log of sends: failing and stuck producers, lost posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.operators.records import is_valid_post
from streamscore.sources import publishing


def delivery_per_day(sends: DataFrame) -> DataFrame:
    """Per producer and UTC day: sends, unconfirmed ones, posts, and the post sent most.

    Counting per post first keeps a producer that is stuck on one post to one
    row per task.  Equal counts go to the smaller post id.
    """
    per_post = sends.groupBy("producer", F.to_date("sent_at").alias("day"), "post_id").agg(
        F.count(F.lit(1)).alias("sends"), F.count_if(F.col("status") != "accepted").alias("unconfirmed")
    )
    return (
        per_post.groupBy("producer", "day")
        .agg(
            F.sum("sends").alias("sends"),
            F.sum("unconfirmed").alias("unconfirmed"),
            F.count(F.lit(1)).alias("posts"),
            F.min(F.struct((-F.col("sends")).alias("order"), "post_id", "sends")).alias("top"),
        )
        .select(
            "producer", "day", "sends", "unconfirmed", "posts",
            F.col("top.post_id").alias("top_post_id"), F.col("top.sends").alias("top_post_sends"),
        )
    )


def lost_posts(sends: DataFrame, log: DataFrame) -> DataFrame:
    """Posts that no send brought onto the stream ``log``, with their latest payload.

    A send without an answer may have arrived all the same, so the stream
    itself decides.  ``data`` is null if no send kept the payload.
    """
    latest = F.struct(F.col("data").isNotNull(), "sent_at", "send_id")
    per_post = sends.groupBy("post_id").agg(
        F.max_by(F.struct("producer", "data"), latest).alias("last"),
        F.min("sent_at").alias("first_sent_at"),
        F.count(F.lit(1)).alias("sends"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
    )
    arrived = log.select(F.col("partition_key").alias("post_id")).distinct()
    return (
        per_post.where(F.col("accepted") == 0)
        .join(arrived, "post_id", "left_anti")
        .select("post_id", "last.producer", "first_sent_at", "sends", "last.data")
    )


STATES = ["lost", "unusable", "scored", "answered", "unscored"]


def losses_per_day(sends: DataFrame, posts: DataFrame, scored: DataFrame, replies: DataFrame) -> DataFrame:
    """Per UTC day of the first send: how many posts there were, and how far each came.

    A post is ``lost`` if it never reached the stream, ``unusable`` if no record
    of it can be scored, ``scored``, ``answered`` if the model did reply but no
    score arrived, or else ``unscored``.  ``posts`` is the decoded post log with
    its ``partition_key``.  Each input is reduced to a row per post before it is
    joined, so a post that was sent over and over costs no more than others.
    """
    first = sends.groupBy("post_id").agg(F.to_date(F.min("sent_at")).alias("day"))
    arrived = posts.groupBy(F.col("partition_key").alias("post_id")).agg(F.max(is_valid_post()).alias("usable"))
    has_score = scored.select(F.col("partition_key").alias("post_id"), F.lit(True).alias("has_score")).distinct()
    has_reply = replies.where(F.col("status") == "ok").select("post_id", F.lit(True).alias("has_reply")).distinct()
    state = (
        F.when(F.col("usable").isNull(), "lost")
        .when(~F.col("usable"), "unusable")
        .when(F.col("has_score"), "scored")
        .when(F.col("has_reply"), "answered")
        .otherwise("unscored")
    )
    joined = first.join(arrived, "post_id", "left").join(has_score, "post_id", "left").join(has_reply, "post_id", "left")
    counts = [F.count_if(F.col("state") == name).alias(name) for name in STATES]
    return joined.withColumn("state", state).groupBy("day").agg(F.count(F.lit(1)).alias("posts"), *counts)


def republish(lost: DataFrame, log: DataFrame, folder: str) -> None:
    """Publish the payloads of ``lost`` posts to the log in ``folder``, each post once, however often this runs.

    Numbers go on from those of ``log``, so that both can be read as one stream.
    """
    published = publishing.published_log(lost.sparkSession, folder).select("shard", "seq", "partition_key")
    due = lost.where(F.col("data").isNotNull()).select(F.col("post_id").alias("partition_key"), "data")
    due = due.join(published, "partition_key", "left_anti")
    publishing.append_log(
        publishing.numbered(due, ["partition_key"], after=log.select("shard", "seq").union(published.select("shard", "seq"))), folder
    )
