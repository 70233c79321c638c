"""Jobs that turn delivered archive files into clean records, put them back on a stream, and chart their history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions import parse_processed_time
from streamscore.functions.json import json_fields
from streamscore.operators.erasure import erased_lines
from streamscore.operators.maintenance import archived_objects, read_archive, rejected_text
from streamscore.operators.records import scored_events
from streamscore.operators.reports import thinned
from streamscore.operators.windows import window_table, windowed_average, with_event_time
from streamscore.schemas import SCORED_FIELDS
from streamscore.session import exists, lasting_dir, run_dir, use_utc, written_once
from streamscore.sources import storage
from streamscore.sources.logs import read_table
from streamscore.sources.publishing import append_log, numbered, published_log

PLACE = ["object_key", "line_no", "position"]


def repair_archive(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Clean records from the archive: lines with several are split, files delivered twice count once.

    Text that can't be read goes to the Parquet table ``quarantine``, by default
    a new one in the shared folder, with its file and line.
    """
    use_utc(spark)
    read = read_archive(read_table(spark, root, "archive_lines"))
    rejected_text(read).write.mode("append").parquet(quarantine or f"{run_dir(spark, 'repaired')}/rejected")
    return json_fields(archived_objects(read), "record", SCORED_FIELDS, keep=["stream", *PLACE])


def replay_archived_posts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Put the archived posts back on a stream, so that they can be scored again; returns the log.

    The log is in ``folder``, by default one in the shared folder that all runs
    on ``root`` use.  A log that is complete stays as it is, so running again
    publishes nothing twice.
    """
    use_utc(spark)
    folder = folder or lasting_dir(spark, "replayed", root)
    if not exists(spark, f"{folder}/_SUCCESS"):
        objects = archived_objects(read_archive(read_table(spark, root, "archive_lines"), ["posts"]))
        posts = json_fields(objects, "record", {"id": "string"}, keep=[*PLACE, "record"]).where(F.col("id").isNotNull())
        records = posts.select(*PLACE, F.col("id").alias("partition_key"), F.col("record").cast("binary").alias("data"))
        append_log(numbered(records, PLACE), folder)
    return published_log(spark, folder).select("shard", "seq", "partition_key", "data").distinct()


def erase_posts(spark: SparkSession, archive: str, ids: DataFrame, windows: str) -> DataFrame:
    """Remove posts that were taken down from every archived file, and from the averages they went into.

    ``archive`` is a table written by :func:`streamscore.sources.storage.write_archive`,
    ``ids`` holds the posts to remove.  Folders without such a post are left alone;
    the others are replaced once all new ones are complete.  The minute windows of
    the scored files are written again, without the removed records, to the new
    folder ``windows``.  Returns the archive's lines.
    """
    use_utc(spark)
    lines = storage.read_archive_table(spark, archive)
    erased = written_once(erased_lines(lines, ids)).select("object_key", "line_no", F.struct("line").alias("_new"))
    folders = erased.select(storage.archive_folder().alias("folder")).distinct()
    cleaned = lines.join(folders, "folder", "left_semi").join(erased, ["object_key", "line_no"], "left")
    line = F.when(F.col("_new").isNotNull(), F.col("_new.line")).otherwise(F.col("line"))
    storage.write_archive(cleaned.select("object_key", "line_no", line.alias("line")).checkpoint(), archive)
    lines = storage.read_archive_table(spark, archive).drop("folder")
    storage.write_windows(window_table(with_event_time(_archived_scores(lines)), 60), windows)
    return lines


def _archived_scores(lines: DataFrame) -> DataFrame:
    fields = {f: SCORED_FIELDS[f] for f in ("sentiment", "processed_timestamp")}
    return json_fields(archived_objects(read_archive(lines, ["scored"])), "record", fields, keep=[])


def _history(spark: SparkSession, root: str) -> DataFrame:
    """The value of each minute from the first source that has it: the live log, the archive, the stored windows."""
    archived = _archived_scores(read_table(spark, root, "archive_lines"))
    live = scored_events(read_table(spark, root, "scored_log"))
    stored = read_table(spark, root, "window_log").select(
        parse_processed_time("window_start").alias("window_start"), parse_processed_time("window_end").alias("end"),
        F.nanvl("avg_sentiment", F.lit(None)).alias("avg_sentiment"),
    )
    start = F.unix_seconds("window_start")
    stored = stored.where((start % 60 == 0) & (F.unix_seconds("end") - start == 60)).distinct()
    sources = [windowed_average(x).select("window.start", "avg_sentiment") for x in (live, with_event_time(archived))]
    sources.append(stored.groupBy("window_start").agg(F.avg("avg_sentiment")))
    ranked = [x.toDF("window_start", "avg_sentiment").withColumn("source", F.lit(n)) for n, x in enumerate(sources)]
    return reduce(DataFrame.unionByName, ranked).groupBy("window_start").agg(F.min_by("avg_sentiment", "source").alias("avg_sentiment"))


def sentiment_history_chart(spark: SparkSession, root: str, width: int = 600) -> DataFrame:
    """One sentiment history from stored windows, archive and live log, thinned to a chart's width without losing a peak."""
    use_utc(spark)
    points = written_once(_history(spark, root)).where(F.col("avg_sentiment").isNotNull() & ~F.isnan("avg_sentiment"))
    return thinned(points, width)
