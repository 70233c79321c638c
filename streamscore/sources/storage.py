"""File layouts the jobs write and read back, and the shared SQL database.

* **Window table**: JSON files under ``<root>/date=YYYY-MM-DD/``, rows
  ``avg_sentiment, window_start, window_end`` (bounds as text).  Appends come
  from the streaming sink or from batch backfills; rewrites replace whole date
  folders only after the new files are complete.
* **Published log**: JSON text, one record per line, under
  ``<root>/shard=N/`` where ``N`` is a hash of the record's key, so all
  records of one key land in the same stream partition.
* **Database**: ``raw_posts``, ``scored_posts`` and ``windows`` in one
  database, typed as declared, for ad hoc SQL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions import json_fields_sql
from streamscore.functions.time import parse_time_sql
from streamscore.schemas import POST_FIELDS, SCORED_FIELDS, WINDOW_COLUMNS, WINDOWS_WRITTEN_DDL
from streamscore.session import exists, shared_dir

DEFAULT_DATABASE = "sentiment"
DEFAULT_SHARDS = 4


# ---------------------------------------------------------------- windows
def write_windows(windows: DataFrame, root: str, mode: str = "append") -> None:
    """Write window rows as JSON partitioned by ``date``."""
    windows.select(*WINDOW_COLUMNS).write.mode(mode).partitionBy("date").json(root)


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window rows as written: ``avg_sentiment, date, window_start, window_end`` (all text but the score)."""
    return spark.read.schema(WINDOWS_WRITTEN_DDL).json(root).select(*WINDOW_COLUMNS)


def rewrite_windows(windows: DataFrame, root: str) -> None:
    """Replace the date folders of ``root`` that ``windows`` covers.

    ``windows`` may be computed from ``root`` itself: it is checkpointed to
    the shared checkpoint folder first, and Spark stages the new files and
    swaps each date folder only when the write has completed.  A folder that
    Spark's file sink writes to can't be rewritten, as the sink's own list of
    files would go on naming the old ones; see
    :mod:`streamscore.sources.window_table` for a table that streams and jobs share.
    """
    if exists(windows.sparkSession, f"{root}/_spark_metadata"):
        raise ValueError(f"{root} belongs to a stream's file sink and can't be rewritten")
    stable = windows.select(*WINDOW_COLUMNS).checkpoint(eager=True)
    (
        stable.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .json(root)
    )


# ---------------------------------------------------------------- published logs
def shard_of(key: str, shards: int = DEFAULT_SHARDS):
    """Stream partition of a key: a stable hash, so one key always lands in one shard."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(shards)).cast("int")


def encode_records(records: DataFrame, key: str = "id", shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``shard`` and ``value``: each row as one JSON object, nulls written as null."""
    value = F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"})
    return records.select(shard_of(key, shards).alias("shard"), value.alias("value"))


def publish(records: DataFrame, root: str, key: str = "id", shards: int = DEFAULT_SHARDS) -> None:
    """Append records to a published log in one batch; a failed write fails the job."""
    encode_records(records, key, shards).write.mode("append").partitionBy("shard").option(
        "lineSep", "\n"
    ).text(root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """A published log as ``shard, data`` (payload bytes), one row per record."""
    raw = spark.read.option("lineSep", "\n").text(root)
    return raw.select(F.col("shard").cast("string").alias("shard"), F.col("value").cast("binary").alias("data"))


# ---------------------------------------------------------------- archive table
ARCHIVE_DDL = "object_key STRING, line_no INT, line STRING, folder STRING"


def write_archive(lines: DataFrame, root: str) -> None:
    """Write archive lines by the folder their file was delivered to; folders that the table has already are replaced.

    Spark swaps them only when all new ones are complete.
    """
    placed = lines.select("object_key", "line_no", "line", archive_folder().alias("folder")).hint("rebalance", "folder")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(root)


def archive_folder(key: str = "object_key") -> Column:
    """The folder of an archive file, such as ``posts/2026/11/02/00``: its key up to the last slash."""
    return F.regexp_replace(key, "/[^/]*$", "")


def read_archive_table(spark: SparkSession, root: str) -> DataFrame:
    """The table's lines as ``object_key, line_no, line, folder``; a filter on ``folder`` skips the others."""
    return spark.read.schema(ARCHIVE_DDL).parquet(root)


# ---------------------------------------------------------------- database
def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, by default in the shared folder."""
    where = location or f"{shared_dir(spark)}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def archive_lines_sql(path: str, fmt: str, prefix: str) -> str:
    """FROM clause of one stream's archived lines, blank lines left out.

    ``fmt`` is ``text`` for a folder of archive files, or ``parquet`` for a
    listing of archive lines with ``object_key`` and ``line`` columns.
    """
    if fmt == "text":
        return f"(SELECT value AS line FROM text.`{path}/{prefix}` WHERE value <> '')"
    if fmt == "parquet":
        return (
            f"(SELECT line FROM parquet.`{path}` "
            f"WHERE startswith(object_key, '{prefix}/') AND line <> '')"
        )
    raise ValueError(f"unknown archive format {fmt!r}")


def register_posts_tables(
    spark: SparkSession,
    archive: str,
    fmt: str = "text",
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> None:
    """Views ``raw_posts`` and ``scored_posts`` over the archive of both streams.

    Each non-blank archive line is one payload, decoded with the same typed
    rules as the streams: three string columns for posts, plus a double score
    and the scoring time for scored posts.
    """
    create_database(spark, database, location)
    for name, prefix, fields in (
        ("raw_posts", "posts", POST_FIELDS),
        ("scored_posts", "scored", SCORED_FIELDS),
    ):
        query = json_fields_sql("line", fields, archive_lines_sql(archive, fmt, prefix))
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")


def register_windows_table(
    spark: SparkSession,
    root: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> None:
    """Table ``windows`` over the date-partitioned window files.

    ``windows_files`` is the JSON table over the folder, partitioned by
    ``date``; ``windows`` is the view analysts use, with the bounds read back
    as UTC timestamps and the folder name as a DATE.  A filter on ``date``
    skips whole folders.  Partitions are recovered here; call
    :func:`refresh_windows_table` after later batch writes.
    """
    create_database(spark, database, location)
    spark.sql(f"DROP VIEW IF EXISTS `{database}`.`windows`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`windows_files`")
    spark.sql(
        f"CREATE TABLE `{database}`.`windows_files` "
        "(avg_sentiment DOUBLE, window_start STRING, window_end STRING, date DATE) "
        f"USING json PARTITIONED BY (date) LOCATION '{root}'"
    )
    refresh_windows_table(spark, database)
    spark.sql(
        f"CREATE VIEW `{database}`.`windows` AS SELECT "
        f"{parse_time_sql('window_start')} AS window_start, "
        f"{parse_time_sql('window_end')} AS window_end, "
        f"avg_sentiment, CAST(date AS DATE) AS date FROM `{database}`.`windows_files`"
    )


def register_live_windows(
    spark: SparkSession,
    root: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
) -> None:
    """View ``windows`` over a folder that a running stream writes to, also while it is still empty.

    Each query lists the folder anew and so sees the windows written last.
    The price is that a filter on ``date`` reads all of them;
    :func:`register_windows_table` skips folders, once the stream has ended.
    """
    create_database(spark, database, location)
    parsed = f"SELECT from_json(value, 'avg_sentiment DOUBLE, window_start STRING, window_end STRING') AS w FROM text.`{root}`"
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`windows` AS SELECT "
        f"{parse_time_sql('w.window_start')} AS window_start, {parse_time_sql('w.window_end')} AS window_end, "
        f"w.avg_sentiment, CAST(left(w.window_start, 10) AS DATE) AS date FROM ({parsed})"
    )


def refresh_windows_table(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Pick up date folders written since the table was registered.

    A folder written by the streaming sink lists its files (and so its date
    folders) in the sink's commit log, which Spark reads directly; the
    catalog then holds no partitions to recover.
    """
    name = f"`{database}`.`windows_files`"
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException as error:
        if "NOT_A_PARTITIONED_TABLE" not in str(error):
            raise
    spark.catalog.refreshTable(name)


def table_columns(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The registered schema of the three tables: name, column, position, type."""
    rows = []
    for name in ("raw_posts", "scored_posts", "windows"):
        schema = spark.table(f"`{database}`.`{name}`").schema
        for position, field in enumerate(schema.fields, 1):
            rows.append((name, field.name, position, field.dataType.simpleString().upper()))
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, position INT, data_type STRING"
    )
