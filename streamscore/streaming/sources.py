"""Logs as streams.

A stored log is a folder of Parquet files with the log columns; new files are
new records.  A broker topic gives the same columns (``offset`` is ``seq``,
``partition`` is ``shard``, ``key`` is ``partition_key``, ``timestamp`` is
``arrival_ts``, ``value`` is ``data``).  A published log (see
:func:`streamscore.sources.storage.publish`) is read with
:func:`stream_published`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.schemas import LOG_COLUMNS, LOG_DDL


def _stream_path(path: str) -> str:
    """File sources watch folders; a log kept as one local file is matched by a glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def stream_log(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored log as a stream, from its oldest record."""
    reader = spark.readStream.schema(LOG_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path)).select(*LOG_COLUMNS)


def stream_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest") -> DataFrame:
    """A broker topic as a log stream (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
    )
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("partition").cast("string").alias("shard"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").alias("data"),
    )


def _utc_text(moment: dt.datetime) -> str:
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"


def start_time(spark: SparkSession, checkpoint: str, default: dt.datetime | None = None) -> str:
    """The start time saved with a checkpoint, as UTC text; saved on first use.

    On the first start the time is ``default`` (naive means UTC; now when
    omitted) and is written next to the query's checkpoint, so a restart keeps
    the original start position.
    """
    location = f"{checkpoint.rstrip('/')}/start_time"
    try:
        row = spark.read.schema("start_time STRING").json(location).first()
    except AnalysisException:
        row = None
    if row is not None and row["start_time"] is not None:
        return row["start_time"]
    chosen = _utc_text(default or dt.datetime.now(dt.timezone.utc))
    spark.range(1).select(F.lit(chosen).alias("start_time")).coalesce(1).write.mode("overwrite").json(location)
    return spark.read.schema("start_time STRING").json(location).first()["start_time"]


def after_start(log: DataFrame, start: str) -> DataFrame:
    """Only records that arrived after ``start`` (UTC text): a stream positioned at its tip."""
    return log.where(F.col("arrival_ts") > F.lit(start).try_cast("timestamp"))


def stream_published(spark: SparkSession, root: str) -> DataFrame:
    """A published log as a stream of ``shard, data``; only committed files are read."""
    raw = spark.readStream.schema("value STRING, shard INT").option("lineSep", "\n").text(root)
    return raw.select(F.col("shard").cast("string").alias("shard"), F.col("value").cast("binary").alias("data"))
