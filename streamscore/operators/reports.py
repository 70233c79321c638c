"""Reports over scored records for the dashboard and for data quality.

Each function takes distinct scored records with an event time ``proc_time``
(see :func:`streamscore.operators.records.scored_events`) and returns one row
per hour, day or window.  All of them aggregate with a partial aggregate
before the shuffle, so an hour that holds a third of the data still moves one
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamscore.functions import parse_post_time
from streamscore.operators.windows import window_of

INF = float("inf")


def _hour(col: str = "proc_time"):
    return F.date_trunc("hour", F.col(col))


def _lag_seconds(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def daily_average(events: DataFrame) -> DataFrame:
    """Record count and average score per UTC day, from records."""
    return events.groupBy(F.to_date("proc_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("sentiment").alias("avg_sentiment")
    )


def score_bucket(score: str = "sentiment"):
    """One-point bucket of a score: '-10' .. '9', '10', 'out_of_range', 'nan' or 'null'."""
    s = F.col(score)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(F.isnan(s), F.lit("nan"))
        .when((s >= -10) & (s < 10), F.floor(s).cast("string"))
        .when(s == 10, F.lit("10"))
        .otherwise(F.lit("out_of_range"))
    )


def daily_histogram(events: DataFrame) -> DataFrame:
    return events.groupBy(
        F.to_date("proc_time").alias("day"), score_bucket().alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"))


def most_negative_per_hour(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lowest-scored records of each hour (NaN and null left out).

    Ties go to the smaller id (null ids last), then the smaller seq.  The rank
    filter lets Spark keep only ``k`` rows per hour and task before the
    shuffle, so a busy hour sends ``k`` rows per task, not all of its records.
    """
    scored = events.where(F.col("sentiment").isNotNull() & ~F.isnan("sentiment"))
    order = Window.partitionBy("hour").orderBy(
        F.col("sentiment").asc(), F.col("id").asc_nulls_last(), F.col("seq").asc(), F.col("shard").asc()
    )
    ranked = scored.withColumn("hour", _hour()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "hour", F.col("rank").cast("int").alias("rank"), "seq", "id", "sentiment", "text"
    )


# '#' and letters, digits or underscores, with none of these just before it.
HASHTAG_PATTERN = r"(?<![\p{L}\p{Nd}_])#[\p{L}\p{Nd}_]+"


def hashtag_average(events: DataFrame) -> DataFrame:
    """Posts and average score per UTC day and hashtag, in lower case.

    Each post counts once, with its latest score.  Its hashtags are taken out
    of the text before the shuffle.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG_PATTERN), F.lit(0)), F.lower))
    tagged = events.where(F.col("id").isNotNull()).withColumn("tags", tags)
    latest = F.max_by(F.struct("proc_time", "sentiment", "tags"), F.struct("proc_time", "seq", "shard"))
    posts = tagged.groupBy("id").agg(latest.alias("last")).select("last.*")
    return (
        posts.select(F.to_date("proc_time").alias("day"), F.explode("tags").alias("hashtag"), "sentiment")
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("avg_sentiment"))
    )


def swings(events: DataFrame, hours: int = 24, least: int = 12, deviations: float = 3.0) -> DataFrame:
    """Each hour's average score beside that of the ``hours`` before it, and whether it departs sharply.

    Hours with fewer than ``least`` hourly averages before them are left out,
    and so are scores outside [-10, 10].  Each hourly average is handed to the
    hours that follow, so no task needs the whole series.
    """
    hourly = (
        events.where(F.col("sentiment").between(-10, 10))
        .groupBy(_hour().alias("own"))
        .agg(F.avg("sentiment").alias("mean"))
    )
    handed = hourly.select("own", "mean", F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("after"))
    hour = F.timestamp_seconds(F.unix_seconds("own") + F.col("after") * 3600)
    earlier = F.when(F.col("after") > 0, F.col("mean"))
    compared = handed.groupBy(hour.alias("hour")).agg(
        F.max(F.when(F.col("after") == 0, F.col("mean"))).alias("avg_sentiment"),
        F.avg(earlier).alias("baseline_avg"),
        F.stddev_samp(earlier).alias("baseline_sd"),
        F.count(earlier).alias("n"),
    )
    far = F.abs(F.col("avg_sentiment") - F.col("baseline_avg")) > deviations * F.col("baseline_sd")
    return compared.where(F.col("avg_sentiment").isNotNull() & (F.col("n") >= least)).drop("n").withColumn("alert", far)


def fallback_share(events: DataFrame, seconds: int = 60, fallback: float = 0.0) -> DataFrame:
    """Per window, how many scores equal the failure fallback, and their share."""
    scored = events.where(F.col("sentiment").isNotNull())
    agg = scored.groupBy(window_of("proc_time", seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("sentiment") == F.lit(fallback), True)).alias("n_zero"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        "n_scored",
        "n_zero",
        (F.col("n_zero") / F.col("n_scored")).alias("zero_share"),
    )


def out_of_range(records: DataFrame, low: float = -10.0, high: float = 10.0) -> DataFrame:
    """Records whose score is NaN, infinite or outside ``[low, high]`` (null is fine)."""
    s = F.col("sentiment")
    bad = F.isnan(s) | (F.abs(s) == F.lit(INF)) | (s < low) | (s > high)
    return records.where(s.isNotNull() & bad)


def scoring_lag(events: DataFrame) -> DataFrame:
    """Per hour of scoring, seconds between writing and scoring a post."""
    timed = events.withColumn("post_time", parse_post_time("timestamp")).where(
        F.col("post_time").isNotNull()
    )
    lag = _lag_seconds("proc_time", "post_time")
    return timed.groupBy(_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(lag).alias("avg_lag_s"), F.max(lag).alias("max_lag_s")
    )


def distinct_ids_per_hour(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact record count and estimated distinct ids per hour.

    Uses a HyperLogLog sketch with ``2 ** lg_k`` buckets (relative error about
    ``1.04 / sqrt(2 ** lg_k)``, 0.8 % for 14).  Sketches start sparse, so an
    hour with few ids costs little, and they merge across tasks.
    """
    return events.groupBy(_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("distinct_ids"),
    )


def score_quantiles_per_hour(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile score per hour.

    The rank error is at most ``n / accuracy`` per hour, with memory bounded
    by ``accuracy`` whatever the hour's size.
    """
    scored = events.where(F.col("sentiment").isNotNull() & ~F.isnan("sentiment"))
    q = F.percentile_approx("sentiment", [0.1, 0.5, 0.9], accuracy)
    agg = scored.groupBy(_hour().alias("hour")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "hour", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def thinned(points: DataFrame, width: int) -> DataFrame:
    """A series of ``window_start, avg_sentiment`` for a chart ``width`` columns wide, with every peak kept.

    Each ``chart_column`` keeps its first and last point and those with the
    least and the greatest value, the earliest of equals.
    """
    start = F.unix_seconds("window_start")
    ends = points.agg(F.min(start).alias("first"), F.max(start).alias("last")).first()
    if ends["first"] is None:
        return points.select(F.lit(0).alias("chart_column"), "window_start", "avg_sentiment")
    column = F.floor(width * (start - ends["first"]) / (ends["last"] - ends["first"] + 60)).cast("int")
    point, value = F.struct("window_start", "avg_sentiment"), F.col("avg_sentiment")
    kept = points.groupBy(column.alias("chart_column")).agg(
        F.array(
            F.min(point),
            F.max(point),
            F.min_by(point, F.struct(value, "window_start")),
            F.min_by(point, F.struct(-value, "window_start")),
        ).alias("kept")
    )
    return kept.select("chart_column", F.explode(F.array_distinct("kept")).alias("p")).select("chart_column", "p.*").orderBy("window_start")
