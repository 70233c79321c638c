"""Scoring with a model that is paid by the request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.operators.answers import answer_texts, requests_per_text, saved_scores
from streamscore.operators.backends import backend_from_conf
from streamscore.operators.records import is_valid_post, post_records
from streamscore.session import exists, lasting_dir, use_utc
from streamscore.sources import storage
from streamscore.sources.logs import read_table
from streamscore.streaming.jobs import SCORED_OUTPUT


def score_each_text_once(
    spark: SparkSession, root: str, folder: str | None = None, backend_factory=None, at_once: int = 64, spread: int | None = None
) -> DataFrame:
    """Score all posts with a paid model, paying once for each text; returns ``text, records, sentiment, calls``.

    Replies are kept in ``folder`` (see :mod:`streamscore.operators.answers`), by
    default one in the shared folder that all runs on ``root`` use, so a job that
    broke off goes on where it was when it is called again.  When every text has
    its score, one scored record per post record is published to ``folder/scored``,
    keyed by id.  A published log that is complete stays as it is.  The model is by
    default the one that the session names.
    """
    use_utc(spark)
    folder = folder or lasting_dir(spark, "paid", root)
    backend_factory = backend_factory or backend_from_conf(spark)[0]
    posts = post_records(read_table(spark, root, "post_log"), keep=()).where(is_valid_post())
    answer_texts(posts, folder, backend_factory, at_once, spread)
    scores = saved_scores(spark, folder)
    if not exists(spark, f"{folder}/scored/_SUCCESS"):
        storage.publish(posts.join(scores, "text").select(*SCORED_OUTPUT), f"{folder}/scored")
    counts = posts.groupBy("text").agg(F.count(F.lit(1)).alias("records"))
    told = counts.join(scores, "text").join(requests_per_text(spark, folder), "text")
    return told.select("text", "records", "sentiment", "calls")
