"""Scoring posts with a scorer learned from a model trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.operators import learned
from streamscore.operators.records import decode_posts, is_valid_post
from streamscore.session import run_dir, use_utc, written_once
from streamscore.sources.logs import read_table
from streamscore.streaming.dedup import least_per_key


def score_posts_learned(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Score every post with a small scorer learned from the model trial's replies, which spares paid calls.

    Posts whose id ends in 0 to 3 teach nothing; the error on them goes to the
    JSON table ``report``, by default a new one in the shared folder.  Without
    replies to learn from, every post scores 0.  Returns ``id, score``.
    """
    use_utc(spark)
    order = ["arrival_ts", "seq", "shard"]
    decoded = decode_posts(read_table(spark, root, "post_log"), keep=order).where(is_valid_post())
    posts = written_once(least_per_key(decoded, "id", order).select("id", "text"))
    labels = written_once(learned.mean_scores(read_table(spark, root, "trial_replies")))
    held_out = F.right("id", F.lit(1)).isin("0", "1", "2", "3")
    lessons = posts.where(~held_out).join(labels, "id")
    if lessons.isEmpty():
        return posts.select("id", F.lit(0.0).alias("score"))
    scored = learned.with_learned_scores(posts, learned.learn_scorer(lessons))
    learned.scoring_error(scored.where(held_out), labels).write.json(report or f"{run_dir(spark, 'learned')}/error")
    return scored.select("id", "score")
