"""Event-time windows over scored records.

Windows are ``[start, start + length)`` and aligned to the Unix epoch.  Records
without an event time fall in no window; a window without records has no row.
The average ignores null scores (null when all are null) and is NaN as soon as
one score is NaN.  Each aggregate is a partial aggregate before the shuffle and
a final one after it, so a window that holds most of the data costs one row
per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.functions import format_day, format_second, parse_post_time, parse_processed_time


def with_event_time(df: DataFrame, source: str = "processed_timestamp", name: str = "proc_time") -> DataFrame:
    """Add the event time read from ``source``; rows whose time is unreadable are dropped.

    The scoring time is the default; backfills keyed on when posts were
    written pass ``source="timestamp"``.
    """
    parse = parse_post_time if source == "timestamp" else parse_processed_time
    return df.withColumn(name, parse(source)).where(F.col(name).isNotNull())


def with_lateness(df: DataFrame, delay: str = "30 seconds", time_col: str = "proc_time") -> DataFrame:
    """Bound a stream's state: windows close, and later rows for them are dropped, ``delay`` after the greatest event time."""
    return df.withWatermark(time_col, delay)


def window_of(time_col: str, seconds: int, slide_seconds: int | None = None):
    if slide_seconds is None:
        return F.window(time_col, f"{seconds} seconds")
    return F.window(time_col, f"{seconds} seconds", f"{slide_seconds} seconds")


def windowed_average(
    df: DataFrame, seconds: int = 60, time_col: str = "proc_time", value: str = "sentiment"
) -> DataFrame:
    """``window`` and ``avg_sentiment`` per tumbling window of ``seconds``."""
    return df.groupBy(window_of(time_col, seconds).alias("window")).agg(
        F.avg(value).alias("avg_sentiment")
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the window struct by the written form: date and bound strings."""
    return df.select(
        "avg_sentiment",
        format_day("window.start").alias("date"),
        format_second("window.start").alias("window_start"),
        format_second("window.end").alias("window_end"),
    )


def window_bounds(df: DataFrame) -> DataFrame:
    """Replace the window struct by the written date and bounds; keep the other columns."""
    return df.withColumns(
        {
            "date": format_day("window.start"),
            "window_start": format_second("window.start"),
            "window_end": format_second("window.end"),
        }
    ).drop("window")


def window_table(df: DataFrame, seconds: int = 60, time_col: str = "proc_time") -> DataFrame:
    """Windowed average in the written form ``avg_sentiment, date, window_start, window_end``."""
    return flatten_window(windowed_average(df, seconds, time_col))


def window_stats(df: DataFrame, seconds: int = 60, time_col: str = "proc_time") -> DataFrame:
    """Per window: records, scored records, average, minimum and maximum score.

    NaN counts as greater than every number for the minimum and maximum.
    """
    return df.groupBy(window_of(time_col, seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("sentiment").alias("n_scored"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
    ).select(
        F.col("window.start").alias("window_start"),
        "n_records",
        "n_scored",
        "avg_sentiment",
        "min_sentiment",
        "max_sentiment",
    )


def sliding_average(
    df: DataFrame, length: int = 300, slide: int = 60, time_col: str = "proc_time"
) -> DataFrame:
    """Average over windows of ``length`` seconds starting every ``slide`` seconds.

    ``length`` is a multiple of ``slide``.  Records are summed per slide first,
    and only those sums are copied into the windows that cover them.
    """
    steps = df.groupBy(window_of(time_col, slide).start.alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.count("sentiment").alias("scored"), F.sum("sentiment").alias("total")
    )
    return steps.groupBy(window_of("step", length, slide).alias("window")).agg(
        F.sum("n").alias("n_records"), F.try_divide(F.sum("total"), F.sum("scored")).alias("avg_sentiment")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_records",
        "avg_sentiment",
    )
