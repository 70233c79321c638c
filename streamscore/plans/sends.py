"""Jobs over the producers' log of sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamscore.operators import sends as ops
from streamscore.operators.records import decode_posts
from streamscore.session import lasting_dir, use_utc, written_once
from streamscore.sources.logs import read_table


def producer_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sends, unconfirmed sends and the most-sent post per producer and day, to name failing and stuck producers."""
    use_utc(spark)
    return ops.delivery_per_day(read_table(spark, root, "send_log"))


def post_losses_daily(spark: SparkSession, root: str) -> DataFrame:
    """Follow each day's posts from the producer to their score, and show where the others were lost."""
    use_utc(spark)
    tables = {name: read_table(spark, root, name) for name in ("send_log", "post_log", "scored_log", "model_replies")}
    posts = decode_posts(tables["post_log"], keep=["partition_key"])
    return ops.losses_per_day(tables["send_log"], posts, tables["scored_log"], tables["model_replies"])


def republish_lost_posts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Find the posts that no send brought onto the post stream, and publish them now.

    They go to a log in ``folder``, by default one in the shared folder that
    all runs on ``root`` use, so running again publishes no post twice.
    """
    use_utc(spark)
    log = read_table(spark, root, "post_log")
    lost = written_once(ops.lost_posts(read_table(spark, root, "send_log"), log))
    ops.republish(lost, log, folder or lasting_dir(spark, "republished", root))
    return lost
