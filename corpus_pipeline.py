"""From raw documents to shards ready for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns documents with the same
columns; the last adds each document's shard.  :func:`run` writes what a stage
returns to the folder in ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamscore.llm import decontamination, language, mixing, sharding, simhash
from streamscore.session import run_dir
from streamscore.sources.logs import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label documents that lack a language, and drop those whose language can't be told."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones don't drown them."""
    return mixing.balanced(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into shards of equal size."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near copies", remove_near_copies),
    ("benchmark", remove_benchmark),
    ("mixing", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` in ``folder``; returns the documents with their ``shard``."""
    docs = read_table(spark, folder, "documents")
    kept = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs
