"""Jobs that keep a shared window table right (see :mod:`streamscore.sources.window_table`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.operators.backends import stand_in_factory
from streamscore.operators.records import scored_events
from streamscore.operators.scoring import score_posts
from streamscore.operators.windows import window_bounds, window_of
from streamscore.session import run_dir, use_utc, written_once
from streamscore.sources import window_table
from streamscore.sources.logs import read_table


def count_windows(log: DataFrame, seconds: int = 60, delay_s: int | None = None) -> DataFrame:
    """Records and sums of each window of a scored log; with ``delay_s`` only of the windows that a stream has closed."""
    events = scored_events(log)
    windows = events.groupBy(window_of("proc_time", seconds).alias("window")).agg(*window_table.sum_columns())
    if delay_s is not None:
        last = events.agg(F.max("proc_time")).select(F.unix_micros("max(proc_time)") - delay_s * 1_000_000)
        windows = windows.where(F.unix_micros("window.end") <= last.scalar())
    return window_bounds(windows)


def maintain_window_table(
    spark: SparkSession, table: str, log: DataFrame, seconds: int = 60, delay_s: int = 30, before: str | None = None
) -> None:
    """Add the records that the stream dropped as late, then merge the files of past days.

    ``log`` is the scored log as far as the stream has read it.  It may start at
    a later day than the table, if it holds all records scored from then on.
    Running again changes nothing.
    """
    use_utc(spark)
    window_table.add_late_windows(spark, table, count_windows(log, seconds, delay_s))
    window_table.compact_windows(spark, table, before)


def rescored_fallbacks(events: DataFrame, backend_factory, concurrency: int = 1, spread: int | None = None) -> DataFrame:
    """The scored records with a text and the score 0.0, which also stands for a failed call, scored again.

    They keep their scoring time, and so their window.  Computed once and stored.
    """
    due = events.where((F.col("sentiment") == 0) & F.col("text").isNotNull())
    due = due.withColumn("_stamp", F.col("processed_timestamp"))
    scored = score_posts(due, backend_factory, concurrency=concurrency, spread=spread)
    return written_once(scored.withColumn("processed_timestamp", F.col("_stamp")).drop("_stamp"))


def correct_windows(rescored: DataFrame, table: str, seconds: int = 60) -> DataFrame:
    """Correct the windows of ``table`` that hold ``rescored`` records; return those windows' rows.

    Only the sums of the new scores are needed, as the old ones were 0.0.  The
    greatest number of rescored records in a window counts, so pass all that
    have been scored again so far.
    """
    changes = rescored.groupBy(window_of("proc_time", seconds).alias("window")).agg(
        F.sum("sentiment").alias("change"), F.count(F.lit(1)).alias("rescored")
    )
    changes = written_once(window_bounds(changes))
    window_table.add_windows(changes, table)
    corrected = window_table.window_rows(rescored.sparkSession, table)
    return corrected.join(changes.select(*window_table.KEYS), window_table.KEYS, "left_semi")


def correct_fallback_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the records again that hold the failure fallback, and correct the minute windows they pulled towards neutral.

    Returns ``window_start, rescored, old_avg, new_avg``.
    """
    use_utc(spark)
    log, table = read_table(spark, root, "scored_log"), f"{run_dir(spark, 'corrected')}/windows"
    window_table.add_windows(count_windows(log), table)
    events = scored_events(log, fields=("id", "timestamp", "text", "sentiment"))
    corrected = correct_windows(rescored_fallbacks(events, stand_in_factory), table)
    return corrected.select(
        F.concat("window_start", F.lit("Z")).try_cast("timestamp").alias("window_start"),
        "rescored",
        F.col("first_avg").alias("old_avg"),
        F.col("avg_sentiment").alias("new_avg"),
    )
