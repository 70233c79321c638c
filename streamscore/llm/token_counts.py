"""Counting the tokens of whole texts without tokenising every word anew.

No tokenizer read here joins what stands before white space to what follows, so
a text is cut into pre-tokens, each a word with the white space before it, and
its length is the sum of theirs.  Two tables hold the lengths:

1. a table of frequent pre-tokens, sent to every executor.  They are the whole
   words of the vocabulary, which entered it for being frequent, so the table
   is no larger than the vocabulary, whatever the corpus;
2. a cache in each worker, of bounded size, for all others.  A word that neither
   table has is given to the tokenizer itself.

Nothing is shuffled, and each text is read once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions import WHITESPACE
from streamscore.llm.vocabularies import token_bytes, tokenizer, vocabulary_file
from streamscore.sources.logs import read_table

CONTEXT = 2048
CACHED = 500_000  # pre-tokens that a worker keeps besides the frequent ones
_PRE_TOKEN = re.compile(f"[{WHITESPACE}]*[^{WHITESPACE}]+|[{WHITESPACE}]+")


class _Lengths(dict):
    """Tokens of each pre-token, found when first asked for."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self._frequent, self._tokenizer = frequent, tokenizer(definition)

    def __missing__(self, pre_token: str) -> int:
        if len(self) > len(self._frequent) + CACHED:
            self.clear()
            self.update(self._frequent)
        self[pre_token] = length = len(self._tokenizer.encode(pre_token, add_special_tokens=False))
        return length

    def of(self, text: str | None) -> int:
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(text or "")))


def frequent_lengths(definition: str) -> dict[str, int]:
    """The whole words of a vocabulary, after a blank, with their number of tokens."""
    model = json.loads(definition)["model"]
    end = model.get("end_of_word_suffix") or ""
    words = (token_bytes(t.removesuffix(end)).decode(errors="replace") for t in model["vocab"] if t.endswith(end))
    lengths = _Lengths(definition, {})
    return {w: lengths[w] for w in (" " + word.strip() for word in words) if w != " " and "�" not in w}


def with_token_counts(docs: DataFrame, definition: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in the column ``name``, which is added or replaced.

    ``definition`` is the content of a tokenizer's JSON file, for byte-level
    BPE with or without word ends.  No begin, end or other special tokens are
    added; their strings inside a text count as the tokenizer treats them.  A
    null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _Lengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.of(t) for t in texts], dtype="int64")

    return docs.withColumn(name, count(text))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    ``vocabulary`` is a tokenizer's JSON file, by default the BPE with word
    ends in the tokenizer folder.  Returns ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    definition = Path(vocabulary or vocabulary_file("word_bpe_49k.json")).read_text()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, definition).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT).alias("over_limit"),
    )
