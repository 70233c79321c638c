"""Batch jobs over the post stream: decoding, checks, traffic and scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.operators import traffic
from streamscore.operators.backends import stand_in_factory
from streamscore.operators.records import (
    decode_payloads,
    decode_posts,
    decode_scored,
    is_valid_post,
    make_posts as make_post_rows,
    post_records,
    rejection_reason,
)
from streamscore.operators.scoring import build_prompt as prompt_of
from streamscore.operators.scoring import complete_prompts, score_posts as score
from streamscore.operators.sketches import heavy_hitters
from streamscore.session import run_dir, use_utc, written_once
from streamscore.sources import storage
from streamscore.sources.logs import distinct_records, read_table

DEFAULT_POST_TIME = dt.datetime(2026, 11, 2, 0, 0, 0)


def _post_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "post_log")


def decode_post_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every post-log row with its decoded ``id, timestamp, text``."""
    return decode_posts(_post_log(spark, root), keep=["seq"])


def valid_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records whose id and text are JSON strings."""
    return post_records(_post_log(spark, root)).where(is_valid_post())


def _rejected(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Records that cannot be scored, with their reason and the log's ``columns``.

    Copies are removed last, so that only rejected rows are shuffled.
    """
    decoded = decode_posts(_post_log(spark, root), keep=["seq", "shard", "arrival_ts", "data"])
    rejected = decoded.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return distinct_records(rejected.select("seq", "shard", "arrival_ts", "reason", *columns))


def quarantine_bad_posts(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be scored, with the first reason, payload unchanged.

    They are written to a quarantine table (the streaming pipeline keeps one
    beside its scoring query) and read back from it.
    """
    return written_once(_rejected(spark, root, "data"))


def bad_payload_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected post records per hour of arrival and reason."""
    return traffic.rejects_per_hour(_rejected(spark, root))


def schema_drift_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload fields on the post stream beyond id, timestamp and text, with their record counts."""
    named = _post_log(spark, root).select("shard", "seq", traffic.unknown_keys().alias("fields"))
    return traffic.count_fields(distinct_records(named.where(F.size("fields") > 0)))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Post ids delivered more than once, split into consumer re-reads and producer re-sends."""
    decoded = decode_posts(_post_log(spark, root), keep=["shard", "seq"])
    return traffic.delivery_counts(decoded)


def hot_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten partition keys with the most post records, with their share of traffic."""
    records = distinct_records(_post_log(spark, root).select("shard", "seq", "partition_key"))
    return traffic.top_keys(records, 10)


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Partition keys above 1 % of the post-stream records, from one bounded-memory pass."""
    records = distinct_records(_post_log(spark, root).select("shard", "seq", "partition_key"))
    return heavy_hitters(records, "partition_key", share=0.01, capacity=1000)


def shard_load_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Records and payload bytes per shard and hour of arrival."""
    sized = _post_log(spark, root).select("shard", "seq", "arrival_ts", F.octet_length("data").alias("bytes"))
    return traffic.shard_load(distinct_records(sized))


def ingest_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival, how long posts took to reach the stream after being written."""
    timed = decode_payloads(_post_log(spark, root), {"timestamp": "string"}, keep=("shard", "seq", "arrival_ts"))
    return traffic.ingest_lag(distinct_records(timed))


def scoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts that never received a score: what the live scorer lost."""
    valid = decode_posts(_post_log(spark, root), keep=("seq", "shard", "arrival_ts")).where(is_valid_post())
    per_id = distinct_records(valid.select("seq", "shard", "arrival_ts", "id")).groupBy("id").agg(
        F.min("arrival_ts").alias("first_arrival"), F.count(F.lit(1)).alias("deliveries")
    )
    scored_ids = (
        decode_scored(read_table(spark, root, "scored_log"), keep=[], fields=["id"])
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return per_id.join(scored_ids, "id", "left_anti")


def orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored records whose post id never appeared on the post stream."""
    post_ids = decode_payloads(_post_log(spark, root), {"id": "string"}, keep=[]).dropna().distinct()
    scored = decode_scored(
        read_table(spark, root, "scored_log"), keep=["shard", "seq"], fields=["id", "processed_timestamp"]
    ).where(F.col("id").isNotNull())
    orphans = distinct_records(scored.join(post_ids, "id", "left_anti"))
    return orphans.select("seq", "id", "processed_timestamp")


def build_prompt(spark: SparkSession, root: str) -> DataFrame:
    """The scoring prompt of each valid post."""
    posts = post_records(_post_log(spark, root)).where(is_valid_post())
    return posts.select("seq", "id", prompt_of("text").alias("prompt"))


def model_complete(spark: SparkSession, root: str) -> DataFrame:
    """One completion per valid post from the stand-in model (null on failure)."""
    posts = post_records(_post_log(spark, root)).where(is_valid_post())
    prompts = posts.select("seq", prompt_of("text").alias("prompt"))
    return complete_prompts(prompts, "prompt", stand_in_factory).select("seq", "completion")


def score_posts(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts scored by the stand-in model; scoring time = arrival, to the second."""
    posts = post_records(_post_log(spark, root), keep=("seq", "arrival_ts")).where(is_valid_post())
    clock = F.date_trunc("second", F.col("arrival_ts"))
    scored = score(posts, stand_in_factory, clock=clock)
    return written_once(scored.select("seq", "id", "timestamp", "text", "sentiment", "processed_timestamp"))


def make_posts(
    spark: SparkSession,
    root: str,
    created_at: dt.datetime = DEFAULT_POST_TIME,
    fallback_text: str = "No text.",
) -> DataFrame:
    """Posts from the documents table: id from doc_id, one creation time for all."""
    use_utc(spark)
    docs = read_table(spark, root, "documents")
    stamp = F.lit(created_at.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z").try_cast("timestamp")
    return make_post_rows(docs, "text", F.col("doc_id"), stamp, fallback_text)


def publish_posts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the posts built from documents, keyed by id, and read the stream back.

    Each record is one JSON object per line in the folder of its key's shard;
    the key of a published post is its id.
    """
    folder = run_dir(spark, "published-posts")
    storage.publish(make_posts(spark, root), folder, key="id")
    back = decode_posts(storage.read_published(spark, folder), keep=["shard"])
    return back.select(F.col("id").alias("key"), "id", "timestamp", "text")


def resent_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that producers sent more than once as separate records (stuck or retrying producers)."""
    records = distinct_records(
        _post_log(spark, root).select("shard", "seq", "partition_key", "arrival_ts", "data")
    )
    return traffic.resent_payloads(records)
