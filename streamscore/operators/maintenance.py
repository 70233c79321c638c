"""Keeping the stored window table and the archive in order."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamscore.functions import parse_processed_time, strip_ws
from streamscore.schemas import WINDOW_COLUMNS
from streamscore.session import written_once


def window_length_s(start: str = "window_start", end: str = "window_end"):
    """Seconds between the two written bounds, read as UTC."""
    return (
        F.unix_seconds(parse_processed_time(end)) - F.unix_seconds(parse_processed_time(start))
    ).cast("bigint")


def compact(windows: DataFrame) -> DataFrame:
    """Drop exact repeats (null equals null, NaN equals NaN); keep everything else."""
    return windows.select(*WINDOW_COLUMNS).distinct()


def merge_windows(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` windows into ``history``: fresh rows replace rows with the same bounds.

    Exact repeats collapse, so merging the result with the same ``fresh``
    windows again changes nothing.
    """
    fresh = fresh.select(*WINDOW_COLUMNS)
    kept = compact(history).join(
        fresh.select("window_start", "window_end"), ["window_start", "window_end"], "left_anti"
    )
    return fresh.unionByName(kept).distinct()


def off_length(windows: DataFrame, seconds: int = 60) -> DataFrame:
    """Rows whose length is not ``seconds`` (unreadable bounds included)."""
    with_len = windows.select(*WINDOW_COLUMNS, window_length_s().alias("length_s"))
    return with_len.where(~F.col("length_s").eqNullSafe(F.lit(seconds)))


def gaps(windows: DataFrame, seconds: int = 60) -> DataFrame:
    """Runs of missing windows between the first and last stored one.

    Consecutive starts are paired within each day, so the work spreads over
    days and no task holds more than one day (at most 1,440 distinct minute
    starts); each day's last start is paired with the first start of the next
    day that has one, from a table of one row per day.
    """
    starts = (
        windows.where(window_length_s() == seconds)
        .select(parse_processed_time("window_start").alias("start"))
        .distinct()
        .withColumn("day", F.to_date("start"))
    )
    within_day = starts.withColumn(
        "next", F.lead("start").over(Window.partitionBy("day").orderBy("start"))
    )
    days = starts.groupBy("day").agg(F.min("start").alias("first_start"))
    next_day = days.select(
        "day", F.lead("first_start").over(Window.orderBy("day")).alias("next_day_start")
    )
    paired = within_day.join(next_day, "day").select(
        "start", F.coalesce("next", "next_day_start").alias("next")
    )
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    span = F.unix_seconds("next") - F.unix_seconds("start")
    return paired.where(span > seconds).select(
        (F.col("start") + step).alias("gap_start"),
        F.col("next").alias("gap_end"),
        (span / seconds - 1).cast("bigint").alias("missing_minutes"),
    )


def duplicate_objects(lines: DataFrame) -> DataFrame:
    """Archive files whose line lists are equal, each named with its group's least key.

    A file is fingerprinted by two independent sums of hashes of
    ``(line_no, line)``; line numbers are unique within a file, so equal line
    lists give equal fingerprints.  Every candidate is then checked line by
    line against its group's least key, so a hash collision can never report
    two different files as copies.  No pairs are formed beyond one per file.
    """
    pair_hash = F.xxhash64("line_no", "line")
    second_hash = F.hash("line", "line_no").cast("bigint")
    prints = lines.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(pair_hash.cast("decimal(38,0)")).alias("h1"),
        F.sum(second_hash).alias("h2"),
    )
    groups = prints.groupBy("lines", "h1", "h2").agg(
        F.min("object_key").alias("same_as"), F.count(F.lit(1)).alias("members")
    ).where(F.col("members") > 1)
    candidates = prints.join(groups, ["lines", "h1", "h2"]).where(F.col("object_key") != F.col("same_as"))
    leaders = groups.select(F.col("same_as").alias("object_key"))
    base = lines.join(leaders, "object_key", "left_semi").select(
        F.col("object_key").alias("same_as"), "line_no", F.col("line").alias("base_line")
    )
    checked = (
        lines.join(candidates.select("object_key", "same_as"), "object_key")
        .join(base, ["same_as", "line_no"], "left")
        .groupBy("object_key", "same_as")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("line") == F.col("base_line"), True)).alias("equal"),
        )
    )
    return checked.where(F.col("lines") == F.col("equal")).select("object_key", "same_as", "lines")


# A line that is one object of plain values and nothing else.  Long lines are left to the reader
# below, as the JVM's regular expressions run out of stack on long strings.
_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_VALUE = rf"(?:{_TEXT}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null|NaN)"
PLAIN_OBJECT = rf"^\{{ ?{_TEXT}: ?{_VALUE}(?:, ?{_TEXT}: ?{_VALUE})*+\}}\z"
_LONG_LINE = 2000


def _read_objects(lines: pd.Series) -> pd.DataFrame:
    decoder = json.JSONDecoder()

    def read(line: str | None) -> tuple[list[str], list[str], str | None]:
        found, gaps, at = [], [], 0
        while line is not None:
            start = at + len(line[at:]) - len(line[at:].lstrip(" \t\r\n"))
            try:
                value, end = decoder.raw_decode(line, start)
            except (ValueError, RecursionError):
                break
            if not isinstance(value, dict):
                break
            found.append(line[start:end])
            gaps.append(line[at:start])
            at = end
        return found, gaps, line and line[at:]

    return pd.DataFrame([read(line) for line in lines], columns=["objects", "gaps", "rest"])


def json_objects(line: str = "line") -> Column:
    """The JSON objects a line starts with, as ``struct<objects array<string>, gaps array<string>, rest string>``.

    ``gaps`` holds the white space before each object, ``rest`` what follows the last one.
    JSON has no regular-expression form, but most lines are one plain object,
    which an expression recognises.  Only the others go to Python.
    """
    plain = (F.length(line) < _LONG_LINE) & F.col(line).rlike(PLAIN_OBJECT)
    read = F.pandas_udf(_read_objects, "objects array<string>, gaps array<string>, rest string")(F.when(~plain, F.col(line)))
    whole = F.struct(F.array(line).alias("objects"), F.array(F.lit("")).alias("gaps"), F.lit("").alias("rest"))
    return F.when(plain, whole).otherwise(read)


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Archive lines that aren't exactly one JSON object: ``empty``, ``not_json``, or one with ``trailing_text``."""
    found = lines.select("object_key", "line_no", "line", json_objects().alias("read"))
    problem = (
        F.when(F.col("line") == "", "empty")
        .when(F.size("read.objects") == 0, "not_json")
        .when((F.size("read.objects") > 1) | (F.btrim("read.rest", F.lit(" \t\r\n")) != ""), "trailing_text")
    )
    checked = found.where(F.col("line").isNotNull()).select("object_key", "line_no", problem.alias("problem"))
    return checked.where(F.col("problem").isNotNull())


def read_archive(lines: DataFrame, streams: Sequence[str] = ("posts", "scored")) -> DataFrame:
    """Every line of the archive files of ``streams``, as ``stream, object_key, line_no, objects, rest``.

    Files of one stream with equal lines count once, under the least name.
    Computed once and stored.
    """
    kept = None
    for stream in streams:
        own = lines.where(F.startswith("object_key", F.lit(f"{stream}/")))
        own = own.join(duplicate_objects(own), "object_key", "left_anti").withColumn("stream", F.lit(stream))
        kept = own if kept is None else kept.unionByName(own)
    return written_once(kept.withColumn("read", json_objects()).select("stream", "object_key", "line_no", "read.objects", "read.rest"))


def archived_objects(read: DataFrame) -> DataFrame:
    """One row per JSON object: ``stream, object_key, line_no, position, record``, positions from 1."""
    placed = read.select("stream", "object_key", "line_no", F.posexplode("objects").alias("position", "record"))
    return placed.withColumn("position", F.col("position") + 1)


def rejected_text(read: DataFrame) -> DataFrame:
    """What no object could be read from, unless it is only white space."""
    return read.where(strip_ws("rest") != "").select("stream", "object_key", "line_no", "rest")
