"""Removing repeated blocks of lines.

A block is repeated if it has two or more lines with text and stands in the
corpus before.  Every line with text forms a chunk with the next such line and
the blank lines between them.  Chunks overlap, so each repeated block, wherever
it starts and whatever surrounds it, is the union of repeated chunks.  Chunks
are kept where they first occur and removed elsewhere.

Everything is built from Spark's own functions.  Chunks are compared by half of
their SHA-256, so no text is shuffled for it.  First occurrences are found
before the shuffle as far as possible and joins can be split, so a chunk that a
third of all documents share doesn't hold up one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.rows import row_key
from streamscore.sources.logs import read_table


def _chunks(lines: Column) -> Column:
    """Neighbouring lines with text, as ``array<struct<first, end, hash>>`` with line numbers."""
    full = F.filter(F.transform(lines, lambda line, i: F.when(F.trim(line) != "", i)), lambda i: i.isNotNull())
    return F.zip_with(
        F.slice(full, 1, F.greatest(F.size(full) - 1, F.lit(0))),
        F.slice(full, 2, F.size(full)),
        lambda first, last: F.struct(first.alias("first"), (last + 1).alias("end"), _digest(lines, first, last).alias("hash")),
    )


def _digest(lines: Column, first: Column, last: Column) -> Column:
    content = F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the blocks of lines that occur earlier in the corpus.

    Returns ``id, n_lines, n_removed`` and ``text``, the remaining lines.
    Blocks have two lines with text at least; the first occurrence in the order
    of ids and lines stays.  A null text is an empty one.  Equal rows lose the
    same lines; rows without an id lose none.
    """
    named = docs.select(
        F.col(id).alias("id"), row_key(id, text).alias("row"), F.split(F.coalesce(F.col(text), F.lit("")), "\n").alias("lines")
    )
    chunks = (
        named.where(F.col("id").isNotNull() & (F.size("lines") > 1))
        .select("row", F.explode(_chunks(F.col("lines"))).alias("chunk"))
        .select("chunk.hash", F.struct("row", "chunk.first").alias("place"), "chunk.end")
    )
    repeated = (
        chunks.groupBy("hash")
        .agg(F.min("place").alias("original"), F.max("place").alias("last"))
        .where(F.col("original") < F.col("last"))
        .select("hash", "original")
    )
    removed = (
        chunks.join(repeated, "hash")
        .where(F.col("place") > F.col("original"))
        .groupBy("place.row")
        .agg(F.flatten(F.collect_set(F.sequence("place.first", F.col("end") - 1))).alias("removed"))
    )
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.when(F.col("removed").isNull(), numbers).otherwise(F.array_except(numbers, "removed"))
    return (
        named.join(removed, "row", "left")
        .withColumn("left", left)
        .select(
            F.col("id").alias(id),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("left")).alias("n_removed"),
            F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n").alias("text"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that earlier ones have.

    Returns ``doc_id, n_lines, n_removed, text``.
    """
    return remove_repeated_lines(read_table(spark, folder, "documents"))
