"""Reading logs in batch.

A log table has the columns of :data:`streamscore.schemas.LOG_COLUMNS`.  Logs
are stored as Parquet (one folder or file per log); a broker topic maps onto
the same columns (see :mod:`streamscore.streaming.sources`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamscore.schemas import LOG_COLUMNS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored log, all its rows (copies included)."""
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: rows with the same ``(shard, seq)`` are copies.

    Project to the columns you need first, so that the shuffle this costs
    carries narrow rows.  The key is spread evenly over the stream, so no task
    gets more than its share.
    """
    return log.dropDuplicates(["shard", "seq"])
