"""Writing logs that are read like those of a broker.

Each record gets the next number of its shard, without gaps.  The numbers are
given out in parallel: records are dealt to partitions by their order, each
partition counts its records of each shard, and the counts say where the next
partition starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.schemas import LOG_COLUMNS, LOG_DDL
from streamscore.session import exists, written_once


def shard_name(key: str | Column) -> Column:
    """One of four shards, chosen by the first hex digit of the key's MD5."""
    col = F.col(key) if isinstance(key, str) else key
    digit = F.conv(F.substring(F.md5(col), 1, 1), 16, 10).cast("int")
    return F.format_string("shardId-%012d", F.floor(digit / 4))


def numbered(records: DataFrame, order: Sequence[str], after: DataFrame | None = None) -> DataFrame:
    """``records`` with ``shard``, chosen by ``partition_key``, and ``seq`` in ``order`` within the shard.

    Numbers start at 1, or after the greatest of each shard in the log ``after``.
    ``order`` must leave no ties, so that a rerun gives the same numbers.
    """
    dealt = records.withColumn("shard", shard_name("partition_key")).repartitionByRange(*order)
    dealt = written_once(dealt.withColumn("_part", F.spark_partition_id()))
    counts = dealt.groupBy("_part", "shard").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    if after is not None:
        last = after.groupBy("shard").agg(F.max("seq").alias("_last"))
        starts = starts.join(last, "shard", "left").withColumn("_start", F.col("_start") + F.coalesce("_last", F.lit(0)))
    place = F.row_number().over(Window.partitionBy("_part", "shard").orderBy(*order))
    placed = dealt.withColumn("_place", place).join(starts, ["_part", "shard"])
    return placed.withColumn("seq", F.col("_start") + F.col("_place")).select("seq", "shard", *records.columns)


def append_log(records: DataFrame, folder: str) -> None:
    """Append numbered records, with ``partition_key`` and ``data``, to the log in ``folder``; they arrive now."""
    arriving = records.withColumn("arrival_ts", F.current_timestamp())
    arriving.select(LOG_COLUMNS).write.mode("append").parquet(folder)


def published_log(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a published log, which has none before its first."""
    if not exists(spark, folder):
        return spark.createDataFrame([], LOG_DDL)
    return spark.read.schema(LOG_DDL).parquet(folder)
