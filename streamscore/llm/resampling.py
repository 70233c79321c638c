"""Drawing the documents that look most like a target corpus.

Each document gets the log ratio of how likely the target and the corpus are to
hold its word n-grams, both estimated from hashed n-gram counts.  Adding a
random number from a Gumbel distribution and taking the highest sums is a draw
without replacement by these weights.

Texts are read in batches.  A batch is joined to one text, with a byte between
documents that no UTF-8 text has, and one regular expression finds all words.
The places of the separators tell which document each word belongs to, so
n-grams that reach into the next document are left out before the rest are
counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.session import written_once
from streamscore.sources.logs import read_table

BUCKETS = 10_000
LONGEST = 3  # words of an n-gram
MIN_WORDS = 20
PERCENT = 5
SEED = 42
_BATCH_BYTES = 2 << 20
_SEPARATOR = b"\xff"
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")  # in lower case; every character beyond ASCII is part of a word
_BLOCK = 1 << 12  # scores that are ranked together


def _batches(texts: pd.Series) -> Iterator[list[bytes]]:
    """Whole texts, about two megabytes at a time."""
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode())
        size += len(batch[-1])
        if size > _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def hashed_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram, its text's number, and how many words each text has."""
    words = _WORDS.findall(_SEPARATOR.join(texts).lower())
    ends = np.array([i for i, word in enumerate(words) if word == _SEPARATOR], np.int64)
    text_of = np.searchsorted(ends, np.arange(len(words)), side="left")
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    hashes = list(map(crc32, words))
    following = [b" " + word for word in words]
    buckets, owners = [], []
    for n in range(1, LONGEST + 1):
        if n > 1:  # the checksum of a longer n-gram goes on from that of the shorter one
            hashes = list(map(crc32, islice(following, n - 1, None), hashes))
        inside = text_of[: len(hashes)] == text_of[n - 1 :]
        inside &= is_word[: len(hashes)] & is_word[n - 1 :]
        buckets.append(np.array(hashes, np.int64)[inside] % BUCKETS)
        owners.append(text_of[: len(hashes)][inside])
    n_words = np.bincount(text_of[is_word], minlength=len(texts))
    return np.concatenate(buckets), np.concatenate(owners), n_words


def ngram_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for batch in _batches(frame["text"]):
                total += np.bincount(hashed_ngrams(batch)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"]] = found["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the corpus, each count plus one."""
    shares = (target + 1.0) * (corpus.sum() + float(BUCKETS)), (corpus + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(shares[0] / shares[1])).astype(np.int64)


def _weights(text: str, gains: np.ndarray) -> Column:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for batch in _batches(texts):
                buckets, owners, n_words = hashed_ngrams(batch)
                features = np.bincount(owners, minlength=len(batch))
                # sums of whole numbers this small are exact in doubles
                weight = np.bincount(owners, gains[buckets], len(batch)).astype(np.int64)
                found.append(np.column_stack((n_words, features, weight)))
            yield pd.DataFrame(np.concatenate(found or [np.empty((0, 3), np.int64)]), columns=["n_words", "n_features", "weight"])

    return weigh.asNondeterministic()(F.col(text))  # so that it is planned once


def _gumbel(id: str, seed: int) -> Column:
    """A random number that depends on the id alone, in thousandths."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _with_rank(scored: DataFrame, id: str, percent: int, min_words: int) -> DataFrame:
    """Number the highest scores.

    The place of a score is the number of higher ones: those of its block of
    scores and those of the higher blocks.  So no task has to order more than
    the rows that share one score, the scores of one block, or the blocks.
    """
    long_enough = F.col("n_words") >= min_words
    per_score = scored.where(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    per_score = per_score.withColumn("block", F.floor(F.col("score") / _BLOCK))
    higher = (Window.unboundedPreceding, -1)
    blocks = per_score.groupBy("block").agg(F.sum("n").alias("n"))
    drawn = (blocks.agg(F.sum("n")).first()[0] or 0) * percent // 100
    before_block = F.sum("n").over(Window.orderBy(F.desc("block")).rowsBetween(*higher))
    before_score = F.sum("n").over(Window.partitionBy("block").orderBy(F.desc("score")).rowsBetween(*higher))
    places = (
        per_score.withColumn("in_block", before_score)
        .join(blocks.select("block", before_block.alias("before")), "block")
        .select("score", (F.coalesce("before", F.lit(0)) + F.coalesce("in_block", F.lit(0))).alias("_higher"))
        .where(F.col("_higher") < drawn)
        .select(F.col("score").alias("_score"), "_higher")
    )
    placed = scored.join(places, long_enough & (F.col("score") == F.col("_score")), "left")
    among_equal = F.row_number().over(Window.partitionBy("score").orderBy(F.col(id).asc_nulls_last()))
    place = F.col("_higher") + among_equal
    high = placed.where(F.col("_higher").isNotNull()).withColumn("rank", F.when(place <= drawn, place))
    return high.unionByName(placed.where(F.col("_higher").isNull()).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with its weight and, if it is drawn, its rank.

    Of the documents with at least ``min_words`` words, ``percent`` per cent are
    drawn.  Returns ``id, n_words, n_features, weight, score, rank``; equal
    scores go to the smaller id.  A null or empty text has no n-grams and
    weight 0.  Rows that share an id get the same random number but each a rank
    of its own; rows without an id come last among equals.  An empty target
    makes all n-grams of the corpus weigh by their rarity alone.
    """
    gains = bucket_gains(ngram_counts(docs, text), ngram_counts(target))
    weighed = docs.select(F.col(id).alias("id"), _weights(text, gains).alias("w")).select("id", "w.*")
    scored = written_once(weighed.withColumn("score", F.col("weight") + _gumbel("id", seed)))
    ranked = _with_rank(scored, "id", percent, min_words)
    return ranked.select(F.col("id").alias(id), "n_words", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, by how much their words resemble the benchmark's.

    Returns ``doc_id, n_features, weight, score, rank`` for every document;
    ``rank`` is null for those that aren't drawn.
    """
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
