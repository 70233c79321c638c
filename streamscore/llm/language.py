"""Language identification with rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams (one
to three letters, words padded with a blank).  A text is compared with each
profile by the out-of-place distance: for every one of the text's own most
frequent n-grams, how many ranks it lies from its place in the profile; an
n-gram missing from the profile counts as far as the profile is long.  The
nearest profile wins.

Profiles are learned from a bounded number of labelled documents per language;
predictions read every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.sources.logs import read_table

UNDETERMINED = "und"
PROFILE_LENGTH = 400
DOCUMENTS_PER_LANGUAGE = 1000
_BLANK = 32


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams and how often each occurs, in the order of their codes.

    A code packs up to three code points of 21 bits, so equal codes are equal n-grams.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[points]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]  # the first of several other characters stands for a blank
    words = np.where(is_letter, points, _BLANK)[kept].astype(np.int64)
    words = np.concatenate(([_BLANK], words, [_BLANK]))
    pairs = words[:-1] | words[1:] << 21
    triples = (pairs[:-1] | words[2:] << 42)[words[1:-1] != _BLANK]
    return np.unique(np.concatenate((words[words != _BLANK], pairs, triples)), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams first; equal counts in the order of their codes."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(
    labelled: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = DOCUMENTS_PER_LANGUAGE,
    length: int = PROFILE_LENGTH,
) -> dict[str, list[int]]:
    """Profiles by language, from at most ``per_language`` documents of each.

    The documents are chosen by a hash of their id: the least hashes of each
    language.  Its size says below which hash these lie, so only slightly more
    ids than needed meet in one task.  Rows without a text or a language teach
    nothing; no labelled rows at all give no profiles.  The result holds
    ``length`` numbers per language.
    """
    named = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sizes = named.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("size"))
    enough = per_language + 10 * per_language**0.5 + 50  # ten standard deviations above the mean
    chosen = (
        named.select(F.col(id).alias("id"), F.col(lang).alias("lang"))
        .join(F.broadcast(sizes), "lang")  # one row per language, like the profiles
        .where(F.xxhash64("id") / 2.0**64 + 0.5 <= enough / F.col("size"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("id")
        .distinct()
    )
    texts = named.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                found = [ngram_counts(t, letters) for t in rows["text"]]
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.zeros(len(grams), np.int64)
                np.add.at(counts, where, np.concatenate([c for _, c in found]))
                yield pd.DataFrame({"lang": name, "gram": grams, "n": counts})

    counted = (
        texts.join(chosen, "id", "left_semi")
        .select("lang", "text")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counted.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_of(text, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH) -> Column:
    """A column with the language of ``text`` and a score, as ``struct<lang, score>``.

    The score is 1 for a text whose n-grams rank exactly as in the profile and
    0 for one that shares none with it.  A null text, a text without letters,
    and any text when there are no profiles is ``und`` with score 0.  Equal
    distances go to the first language by name.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)  # the last column: n-grams in no profile
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()

        def one(value: str | None) -> tuple[str, float]:
            if value is None or not names:
                return UNDETERMINED, 0.0
            top = _ranked(*ngram_counts(value, letters), length)
            if not len(top):
                return UNDETERMINED, 0.0
            at = np.searchsorted(known, top)
            at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
            theirs = ranks[:, at]
            away = np.where(theirs < 0, length, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
            best = int(away.argmin())
            return names[best], 1.0 - float(away[best]) / (length * len(top))

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(F.col(text))  # so that it is planned once, however often it is used


def is_held_out(id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure accuracy: a quarter of them, by id."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~is_held_out()))
    return (
        docs.select("doc_id", is_held_out().alias("held_out"), language_of("text", profiles).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
    )


def keep_identified(
    docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The documents whose language could be told; those without a label get it as theirs.

    Without profiles no language can be told from another, so only documents
    without a letter are dropped.
    """
    if not profiles:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(text, profiles)["lang"]).where(F.col("_found") != UNDETERMINED)
    return found.withColumn(lang, F.coalesce(lang, "_found")).select(*docs.columns)
