"""A window table that a stream, late records and corrections write to at the same time.

The table is a folder of Parquet files under ``date=YYYY-MM-DD/``.  A row says
what one writer knows of a window: how many records it has seen there and the
sum of their scores, or how much later scoring changed that sum.  Reading merges
the rows of each window: the sum over the most records counts, and so does the
change that covers the most records.  So a repeated row changes nothing, a
replayed micro-batch does no harm, and a window is corrected by adding a row,
without reading its records again.

Rows that older jobs wrote hold an average only.  They stay as they are, repeats
aside, until there is a sum for a window with the same bounds.

:func:`compact_windows` replaces the files of a day by one merged set once the
stream is done with that day, which the stream notes in ``_closed``.  It may run
beside the stream, but not beside other jobs that add to past days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions.time import parse_time_sql
from streamscore.schemas import WINDOW_COLUMNS
from streamscore.sources.storage import DEFAULT_DATABASE, create_database

KEYS = ["date", "window_start", "window_end"]
SUMS = {"total": "DOUBLE", "unreal": "DOUBLE", "scored": "BIGINT", "records": "BIGINT"}
CHANGES = {"change": "DOUBLE", "rescored": "BIGINT"}
ROWS = {"avg_sentiment": "DOUBLE", "window_start": "STRING", "window_end": "STRING", **SUMS, **CHANGES, "date": "STRING"}
ROWS_DDL = ", ".join(f"{name} {kind}" for name, kind in ROWS.items())


def sum_columns(score: str = "sentiment") -> list[Column]:
    """Aggregates that make a window's row: NaN and infinite scores are summed apart (``unreal``), as no sum gets rid of them."""
    finite = F.abs(score) < float("inf")  # NaN is greater than every number
    return [
        F.sum(F.when(finite, F.col(score))).alias("total"),
        F.sum(F.when(~finite, F.col(score))).alias("unreal"),
        F.count(score).alias("scored"),
        F.count(F.lit(1)).alias("records"),
    ]


def add_windows(windows: DataFrame, root: str) -> None:
    """Add rows to the table; columns of :data:`ROWS` that ``windows`` lacks are null."""
    have = set(windows.columns)
    columns = [(F.col(n) if n in have else F.lit(None)).cast(kind).alias(n) for n, kind in ROWS.items()]
    windows.select(columns).write.mode("append").partitionBy("date").parquet(root)


def merged_sql(rows: str) -> str:
    """A statement that merges ``rows``: one row per window with a sum, and the other rows without repeats.

    ``first_avg`` is the average before any change.  Merging twice changes nothing.
    """
    known = "coalesce(s.total, 0D) + coalesce(s.unreal, 0D)"
    return f"""
        SELECT coalesce(alone, try_divide({known} + coalesce(c.change, 0D), s.scored)) AS avg_sentiment,
               coalesce(alone, try_divide({known}, s.scored)) AS first_avg,
               window_start, window_end, s.*, c.*, date
        FROM (SELECT date, window_start, window_end, CASE WHEN most IS NULL THEN avg_sentiment END AS alone,
                     max_by(struct({", ".join(SUMS)}), records) AS s, max_by(struct({", ".join(CHANGES)}), rescored) AS c
              FROM (SELECT *, max(coalesce(records, rescored)) OVER (PARTITION BY {", ".join(KEYS)}) AS most FROM {rows})
              WHERE most IS NULL OR coalesce(records, rescored) IS NOT NULL
              GROUP BY 1, 2, 3, 4)"""


def window_rows(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """The merged rows with their sums and changes, of all days or of those before ``before``."""
    rows = spark.read.schema(ROWS_DDL).parquet(root)
    if before is not None:
        rows = rows.where(F.col("date") < before)
    return spark.sql(merged_sql("{rows}"), rows=rows)


def read_window_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as ``avg_sentiment, date, window_start, window_end``; a filter on ``date`` skips the other days' files."""
    return window_rows(spark, root).select(*WINDOW_COLUMNS)


def note_closed(spark: SparkSession, root: str, day: str) -> None:
    """Note that the stream has written all windows of the days before ``day``."""
    spark.range(1).select(F.lit(day).alias("value")).coalesce(1).write.mode("overwrite").text(f"{root}/_closed")


def closed_before(spark: SparkSession, root: str) -> str | None:
    """The day up to which the stream is done, if it has noted one."""
    try:
        noted = spark.read.text(f"{root}/_closed").first()
    except AnalysisException:
        return None
    return noted["value"] if noted else None


def compact_windows(spark: SparkSession, root: str, before: str | None = None) -> None:
    """Merge the files of each past day into one set; what readers see stays the same.

    Takes the days before ``before``, by default those that the stream is done
    with; a table that no stream writes to needs ``before``.  The rows are
    saved in the checkpoint folder first, and Spark swaps a day's files only
    when the new ones are complete.
    """
    before = before or closed_before(spark, root)
    if before is None:
        return
    rows = window_rows(spark, root, before).select(*ROWS).repartition("date").checkpoint()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(root)


def add_late_windows(spark: SparkSession, root: str, counted: DataFrame) -> None:
    """Add the windows of ``counted`` that have more records there than in the table.

    ``counted`` has :data:`KEYS` and the columns of :func:`sum_columns`, taken
    from a log.  It need not cover the whole log, only whole windows.
    """
    known = window_rows(spark, root).where("records IS NOT NULL").select(*KEYS, F.col("records").alias("_known"))
    more = counted.join(known, KEYS, "left").where(F.col("_known").isNull() | (F.col("records") > F.col("_known")))
    add_windows(more.drop("_known").checkpoint(), root)


def register_window_table(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> None:
    """Keep the table open to SQL as ``<database>.windows``, typed like the other window tables.

    Call it once there are windows; every query then sees what was written last.
    """
    create_database(spark, database)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`windows` AS SELECT {parse_time_sql('window_start')} AS window_start, "
        f"{parse_time_sql('window_end')} AS window_end, avg_sentiment, CAST(date AS DATE) AS date "
        f"FROM ({merged_sql(f'parquet.`{root}`')})"
    )
