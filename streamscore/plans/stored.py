"""Jobs over stored data: the window table, the archive and the database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.operators import maintenance
from streamscore.operators.records import decode_scored, scored_events
from streamscore.operators.windows import window_table, with_event_time
from streamscore.session import run_dir, use_utc
from streamscore.sources import storage
from streamscore.sources.logs import read_table, table_path

DEFAULT_SINCE = dt.date(2026, 10, 20)
DEFAULT_UNTIL = dt.date(2026, 10, 24)


def _window_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "window_log")


def _stored_window_table(spark: SparkSession, root: str, name: str) -> str:
    """Write the window log into a fresh date-partitioned window table; return its folder."""
    folder = run_dir(spark, name)
    storage.write_windows(_window_log(spark, root), folder)
    return folder


def compact_window_log(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the window table without exact repeats, one date folder at a time."""
    folder = _stored_window_table(spark, root, "compact")
    storage.rewrite_windows(maintenance.compact(storage.read_windows(spark, folder)), folder)
    return storage.read_windows(spark, folder)


def merge_windows_into_history(spark: SparkSession, root: str) -> DataFrame:
    """Upsert minute windows from the scored log into the stored window table."""
    folder = _stored_window_table(spark, root, "merge")
    fresh = window_table(scored_events(read_table(spark, root, "scored_log")), 60)
    merged = maintenance.merge_windows(storage.read_windows(spark, folder), fresh)
    storage.rewrite_windows(merged, folder)
    return storage.read_windows(spark, folder)


def window_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of minutes missing from the stored one-minute window series."""
    return maintenance.gaps(_window_log(spark, root), 60)


def window_length_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored window rows whose length is not one minute."""
    return maintenance.off_length(_window_log(spark, root), 60)


def windows_table(spark: SparkSession, root: str, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """The window table as SQL sees it: bounds as timestamps, date folder as DATE."""
    folder = _stored_window_table(spark, root, "windows")
    storage.register_windows_table(spark, folder, database)
    return spark.table(f"`{database}`.`windows`")


def sentiment_series(
    spark: SparkSession,
    root: str,
    since: dt.date = DEFAULT_SINCE,
    until: dt.date = DEFAULT_UNTIL,
    database: str = storage.DEFAULT_DATABASE,
) -> DataFrame:
    """Stored windows from ``since`` to ``until`` (inclusive dates) in time order.

    The date filter prunes whole date folders.
    """
    table = windows_table(spark, root, database)
    picked = table.where(F.col("date").between(F.lit(since), F.lit(until)))
    return picked.select("window_start", "window_end", "avg_sentiment").orderBy(
        "window_start", "window_end"
    )


def _archive(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "archive_lines")


def archive_duplicate_objects(spark: SparkSession, root: str) -> DataFrame:
    """Archive files delivered twice under different names, each with the first name of its group."""
    return maintenance.duplicate_objects(_archive(spark, root))


def archive_unreadable_lines(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines that are empty, not JSON, or a JSON object followed by more text."""
    return maintenance.unreadable_lines(_archive(spark, root))


def backfill_windows_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Minute windows rebuilt from archived scored lines, appended to a window table."""
    lines = _archive(spark, root).where(
        F.col("object_key").startswith("scored/") & (F.col("line") != "")
    )
    decoded = decode_scored(lines, keep=[], fields=["sentiment", "processed_timestamp"], payload="line")
    timed = with_event_time(decoded)
    folder = run_dir(spark, "backfill")
    storage.write_windows(window_table(timed, 60), folder)
    return storage.read_windows(spark, folder)


def _register_all(spark: SparkSession, root: str, database: str) -> None:
    storage.register_posts_tables(spark, table_path(root, "archive_lines"), "parquet", database)
    folder = _stored_window_table(spark, root, "catalog")
    storage.register_windows_table(spark, folder, database)


def raw_posts_table(spark: SparkSession, root: str, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """The raw posts table over the archived post lines: three decoded string columns."""
    use_utc(spark)
    storage.register_posts_tables(spark, table_path(root, "archive_lines"), "parquet", database)
    return spark.table(f"`{database}`.`raw_posts`")


def scored_posts_table(spark: SparkSession, root: str, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """The scored posts table over the archived scored lines: five typed columns."""
    use_utc(spark)
    storage.register_posts_tables(spark, table_path(root, "archive_lines"), "parquet", database)
    return spark.table(f"`{database}`.`scored_posts`")


def preview_raw_posts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw posts table."""
    return raw_posts_table(spark, root).limit(n)


def preview_scored_posts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the scored posts table."""
    return scored_posts_table(spark, root).limit(n)


def catalog_tables(spark: SparkSession, root: str, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """Register the three tables in one database and list their declared columns."""
    use_utc(spark)
    _register_all(spark, root, database)
    return storage.table_columns(spark, database)


# An analyst's question over all three tables: per day, how many posts were
# archived and scored, the mean score of the scored posts, and how many
# minute windows were stored with their mean.
DAILY_OVERVIEW_SQL = """
WITH raw AS (
  SELECT to_date(try_cast(regexp_replace(timestamp, '(Z|[+]00:00)$', '') AS TIMESTAMP)) AS day,
         count(*) AS raw_posts
  FROM `{db}`.raw_posts GROUP BY 1),
scored AS (
  SELECT to_date(try_cast(regexp_replace(processed_timestamp, 'Z$', '') AS TIMESTAMP)) AS day,
         count(*) AS scored_posts, avg(sentiment) AS mean_score
  FROM `{db}`.scored_posts GROUP BY 1),
win AS (
  SELECT date AS day, count(*) AS windows, avg(avg_sentiment) AS mean_window_score
  FROM `{db}`.windows GROUP BY 1)
SELECT coalesce(raw.day, scored.day, win.day) AS day, raw_posts, scored_posts, mean_score,
       windows, mean_window_score
FROM raw FULL OUTER JOIN scored ON raw.day = scored.day
         FULL OUTER JOIN win ON coalesce(raw.day, scored.day) = win.day
"""


def ad_hoc_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run an analyst's SQL over the registered tables."""
    return spark.sql(sql)


def ad_hoc_sql_over_tables(spark: SparkSession, root: str, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """A daily overview across the raw, scored and window tables, in plain SQL."""
    use_utc(spark)
    _register_all(spark, root, database)
    return ad_hoc_sql(spark, DAILY_OVERVIEW_SQL.format(db=database))
