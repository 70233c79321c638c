"""Health of the post stream: duplicates, hot keys, shard load, lag, rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamscore.functions import json_keys, parse_post_time


def _hour(col: str):
    return F.date_trunc("hour", F.col(col))


def delivery_counts(decoded_rows: DataFrame) -> DataFrame:
    """Per post id: log rows, distinct records, and re-reads (rows - records).

    Only ids delivered more than once are kept.  Counting per ``(id, shard,
    seq)`` first keeps a post that was re-sent all week spread over many tasks.
    """
    per_record = decoded_rows.where(F.col("id").isNotNull()).groupBy("id", "shard", "seq").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = per_record.groupBy("id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records")
    )
    return per_id.where(F.col("rows") > 1).select(
        "id", "rows", "records", (F.col("rows") - F.col("records")).alias("rereads")
    )


def top_keys(records: DataFrame, n: int = 10, key: str = "partition_key") -> DataFrame:
    """The ``n`` keys with the most records (ties by key), with their share.

    Counting is a partial aggregate, so a hot key costs one row per task; the
    top ``n`` are taken per task before the final merge.  The total is summed
    from the same counts, so Spark reuses their shuffle instead of reading
    the log twice.
    """
    counts = records.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    total = counts.select(F.sum("records")).scalar()
    top = counts.orderBy(F.col("records").desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col("records").desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        key,
        "records",
        (F.col("records") / total).alias("share"),
    )


def shard_load(records: DataFrame) -> DataFrame:
    """Records and payload bytes (the column ``bytes``) per shard and hour of arrival."""
    return records.groupBy("shard", _hour("arrival_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes")
    )


def ingest_lag(decoded: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    """Per hour of arrival: seconds between a post's own time and its arrival."""
    timed = decoded.withColumn("post_time", parse_post_time("timestamp")).where(
        F.col("post_time").isNotNull()
    )
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("post_time")) / F.lit(1_000_000.0)
    return timed.groupBy(_hour("arrival_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.count(F.when(lag > late_after_s, True)).alias("n_late_5min"),
    )


def unknown_keys(payload: str = "data", known=("id", "timestamp", "text")) -> Column:
    """The payload's distinct top-level fields outside ``known``."""
    return F.array_except(json_keys(payload), F.array(*map(F.lit, known)))


def count_fields(records: DataFrame) -> DataFrame:
    """For each field in the arrays ``fields``, the records having it."""
    return records.select(F.explode("fields").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("records"))


def rejects_per_hour(rejected: DataFrame) -> DataFrame:
    """Rejected records per hour of arrival and reason."""
    return rejected.groupBy(_hour("arrival_ts").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def resent_payloads(records: DataFrame, min_copies: int = 2) -> DataFrame:
    """Payloads sent as separate records ``min_copies`` times or more.

    A producer that retries, or is stuck, sends the same bytes again under a
    new sequence number.  Grouping is on the payload bytes themselves, with a
    partial aggregate before the shuffle, so one payload re-sent all week
    costs one row per task.
    """
    per_payload = records.groupBy("partition_key", "data").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    span = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / F.lit(3_600_000_000.0)
    return per_payload.where(F.col("records") >= min_copies).select(
        "partition_key",
        F.sha2(F.col("data"), 256).alias("payload_sha256"),
        "records",
        "first_arrival",
        "last_arrival",
        span.alias("span_hours"),
    )
