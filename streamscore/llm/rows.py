"""Telling the rows of a corpus apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id: str, text: str) -> Column:
    """The id and a hash of the text, as ``struct<id, text>``; never null, and equal for equal rows."""
    return F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text"))


def without_rows(docs: DataFrame, keys: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` without the rows whose key is in the column ``row`` of ``keys``."""
    keyed = docs.withColumn("_row", row_key(id, text))
    return keyed.join(keys.select(F.col("row").alias("_row")), "_row", "left_anti").select(*docs.columns)
