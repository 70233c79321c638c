"""Which scored records a watermarked window aggregation drops as late.

Records are taken in arrival order, one per micro-batch.  A record's
watermark is the greatest event time among the records before it, minus the
delay; it is late when its window has already ended at that watermark.  This
is the strictest batching, so the list covers every record that any batching
of the same stream could drop.

The running maximum over the arrival order is a distributed prefix scan: each
second of arrival keeps its own running maximum, and the maximum before it
comes from the earlier seconds of its hour and the earlier hours.  Seconds and
hours depend on the record alone, so every use of the data agrees on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["arrival_ts", "seq", "shard"]


def with_greatest_before(events: DataFrame) -> DataFrame:
    """Add ``greatest_before``, the greatest event time among the records that arrived earlier.

    ``events`` holds distinct records with ``proc_time`` (not null),
    ``arrival_ts``, ``seq`` and ``shard``.
    """
    before = (Window.unboundedPreceding, -1)
    second = F.unix_seconds("arrival_ts")
    timed = events.withColumn("second", second)
    in_second = Window.partitionBy("second").orderBy(*ORDER).rowsBetween(*before)
    with_running = timed.withColumn("before_in_second", F.max("proc_time").over(in_second))
    seconds_seen = timed.groupBy(F.floor(F.col("second") / 3600).alias("hour"), "second").agg(F.max("proc_time").alias("most"))
    in_hour = Window.partitionBy("hour").orderBy("second").rowsBetween(*before)
    hours = seconds_seen.groupBy("hour").agg(F.max("most").alias("most"))
    earlier_hours = F.max("most").over(Window.orderBy("hour").rowsBetween(*before))  # one row per hour
    starts = seconds_seen.withColumn("before_in_hour", F.max("most").over(in_hour)).join(
        hours.select("hour", earlier_hours.alias("before_hour")), "hour"
    )
    joined = with_running.join(starts.select("second", "before_in_hour", "before_hour"), "second")
    greatest_before = F.greatest("before_in_second", "before_in_hour", "before_hour")
    return joined.select(*events.columns, greatest_before.alias("greatest_before"))


def _window_end(seconds: int) -> Column:
    return (F.floor(F.unix_seconds("proc_time") / seconds) + 1) * seconds


def late_records(events: DataFrame, seconds: int = 60, delay_s: int = 30) -> DataFrame:
    """``seq, id, event_time, arrival_ts, watermark`` of each late record; ``events`` as above, with ``id``."""
    watermark = F.timestamp_micros(F.unix_micros("greatest_before") - F.lit(delay_s * 1_000_000))
    flagged = with_greatest_before(events).withColumn("watermark", watermark)
    late = flagged.where(
        F.col("watermark").isNotNull() & (_window_end(seconds) <= F.unix_seconds("watermark"))
    )
    return late.select("seq", "id", F.col("proc_time").alias("event_time"), "arrival_ts", "watermark")


def delays_for_loss(events: DataFrame, shares: Sequence[float], seconds: int = 60) -> DataFrame:
    """The least delay in whole seconds that loses no more than each accepted share of all records.

    Returns ``accepted_share, delay_s, lost_records``, no rows without records.
    Records are counted by the longest delay that still loses them (-1 for none)
    before they are ordered, so the order is over seconds of lateness.
    """
    longest = F.unix_seconds("greatest_before") - _window_end(seconds)
    counts = (
        with_greatest_before(events)
        .groupBy(F.greatest(longest, F.lit(-1)).alias("longest"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    above = F.sum("n").over(Window.orderBy(F.desc("longest")).rowsBetween(Window.unboundedPreceding, -1))
    steps = counts.select((F.col("longest") + 1).alias("delay_s"), "n", F.coalesce(above, F.lit(0)).alias("lost"))
    steps = steps.withColumn("total", F.sum("n").over(Window.partitionBy()))
    chosen = [
        F.struct(F.lit(share).alias("accepted_share"),
                 F.min(F.when(F.col("lost") <= share * F.col("total"), F.struct("delay_s", "lost"))).alias("least"))
        for share in shares
    ]
    found = steps.agg(F.array(*chosen).alias("found")).select(F.explode("found").alias("f")).where("f.least IS NOT NULL")
    return found.select("f.accepted_share", "f.least.delay_s", F.col("f.least.lost").alias("lost_records"))
