"""Removing repeated word sequences with suffix automata.

The passages that documents may share come in shards (see
:mod:`streamscore.llm.passages`).  Each shard is a set of reference passages,
of which a suffix automaton is built: it accepts every word sequence that
occurs in the shard and knows the earliest document that has it.  All passages
are then streamed through the automaton for their matching statistics, and
spans whose match reaches the length threshold in an earlier document go.

The corpus is its own reference and has no size bound, so the automata aren't
broadcast: each stays in one task, and the passages come to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.passages import remove_repeats, word_tokens
from streamscore.sources.logs import read_table

WINDOW = 13
_GROUP = 4


class SuffixAutomaton:
    """All word sequences of the added passages, each with the document that had it first.

    Passages are added in the order of their documents.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]

    def _state(self, moves: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word``, split off if it also stands for longer sequences."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.next[target].copy(), self.link[target], self.length[state] + 1, self.first[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def add(self, words: list[bytes], document: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1, document)
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word)
            last = new

    def first_documents(self, words: list[bytes], window: int) -> np.ndarray:
        """For each window of a passage, the first document that has it; -1 counts as none."""
        moves, link, length, first = self.next, self.link, self.length, self.first
        state, matched, found = 0, 0, []
        for word in words:
            while state and word not in moves[state]:
                state = link[state]
                matched = length[state]
            if word in moves[state]:
                state, matched = moves[state][word], min(matched + 1, window)
            while length[link[state]] >= matched > 0:
                state = link[state]
            found.append(first[state] if matched == window else np.iinfo(np.int64).max)
        return np.array(found[window - 1 :], np.int64)


def _index(passages: list[bytes], documents: list[int], window: int) -> Iterator[np.ndarray]:
    automaton = SuffixAutomaton()
    words = [p.split(b" ") for p in passages]
    for sequence, document in zip(words, documents):
        automaton.add(sequence, document)
    for sequence in words:
        yield automaton.first_documents(sequence, window)


def remove_repeated_words(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document without the words in sequences of ``window`` words that an earlier document has.

    Returns ``id, n_words, n_removed, n_spans, kept``; ``kept`` has one blank
    between words.  "Earlier" means a smaller id.  A null text has no words.
    """
    found = remove_repeats(docs, id, text, window, min(_GROUP, window), word_tokens, _index)
    return found.withColumnRenamed("n_tokens", "n_words").withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, 13 words or more at a time.

    Returns ``doc_id, n_words, n_removed, kept_sha256, n_spans``.
    """
    found = remove_repeated_words(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")
