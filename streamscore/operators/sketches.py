"""Frequent keys in one pass with bounded memory.

Each task keeps a Misra-Gries summary of at most ``capacity`` counters over
its share of the stream.  Summaries add up: summing a key's counters over all
tasks under-counts it by at most ``N / (capacity + 1)`` in total, where ``N``
is the number of records.  With ``capacity = 1000`` every key above 1 % of the
records is found and its estimate is within 0.1 % of ``N``.  Memory per task
is bounded by ``capacity`` plus one Arrow batch, whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "key STRING, est BIGINT, is_total BOOLEAN"


def _summaries(key: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            keys = batch[key]
            seen += len(keys)
            counters = counters.add(keys.value_counts(dropna=True), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame(
            {"key": counters.index.astype(object), "est": counters.values.astype("int64"), "is_total": False}
        )
        total = pd.DataFrame({"key": [None], "est": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(
    records: DataFrame, key: str = "partition_key", share: float = 0.01, capacity: int = 1000
) -> DataFrame:
    """Keys holding more than ``share`` of the records, with estimated counts.

    Runs the pass when called.  Reports a key when its estimate exceeds
    ``0.75 * share * N``: every key
    above ``share`` is reported and no key below ``share / 2`` is, as long as
    ``N / (capacity + 1)`` stays below ``share / 4 * N``.
    """
    if capacity + 1 < 4 / share:
        raise ValueError("capacity too small for the requested share")
    parts = records.select(key).mapInPandas(_summaries(key, capacity), _SUMMARY_SCHEMA)
    # The merged summaries (at most capacity rows per task) are written to the
    # checkpoint folder once, so the record count and the keys come from one pass.
    merged = parts.groupBy("key", "is_total").agg(F.sum("est").alias("est")).checkpoint(eager=True)
    total = merged.where("is_total").agg(F.sum("est")).first()[0] or 0
    found = merged.where(~F.col("is_total") & (F.col("est") > F.lit(0.75 * share * total)))
    return found.select(F.col("key").alias(key), F.col("est").cast("bigint").alias("est_records"))
