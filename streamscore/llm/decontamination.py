"""Finding benchmark questions and answers inside a corpus.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern.  All patterns go into one Aho-Corasick
automaton, which scans each normalised text once.  Normalising keeps the length
of the text in bytes, so a match leads straight back to its place in the
original.

The automaton is sent to every executor.  Benchmarks are small, but their size
is checked: one that exceeds ``MAX_PATTERN_BYTES`` is split by item into
automata of that size, and the corpus is scanned once for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.rows import row_key, without_rows
from streamscore.sources.logs import read_table

WINDOW = 10
MAX_PATTERN_BYTES = 8 << 20

#: A-Z in lower case; every other ASCII character that is no letter or digit becomes a blank.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)

_SPANS = "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"


def patterns(item: str, window: int = WINDOW) -> list[str]:
    """The item's word windows, each between blanks so that it matches whole words only."""
    words = item.encode().translate(NORMAL).split()
    last = max(len(words) - window, 0)
    return [f" {b' '.join(words[i : i + window]).decode('latin-1')} " for i in range(last + 1) if words]


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """From each pattern to its number of words and the items that hold it."""
    holders: dict[str, set[str]] = {}
    for item_id, text in items:
        for pattern in patterns(text, window):
            holders.setdefault(pattern, set()).add(item_id)
    found = ahocorasick.Automaton()
    for pattern, ids in holders.items():
        found.add_word(pattern, (pattern.count(" ") - 1, sorted(ids)))
    found.make_automaton()
    return found


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
    """Number of words, items found, and the hit passages as ranges of words and bytes."""
    normal = (text or "").encode().translate(NORMAL)
    words = normal.split()
    if not words or not len(automaton):
        return len(words), [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line))
    if not matches:
        return len(words), [], []
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    change = np.zeros(len(words) + 1, np.int64)
    ends = np.searchsorted(blanks, [end for end, _ in matches])
    np.add.at(change, ends - [n for _, (n, _) in matches], 1)
    np.add.at(change, ends, -1)
    hit = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    first, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    letter = np.concatenate(([False], np.frombuffer(normal, np.uint8) != 32, [False]))
    starts, stops = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    spans = [(int(a), int(b), int(starts[a]), int(stops[b - 1])) for a, b in zip(first, end)]
    return len(words), sorted({i for _, (_, ids) in matches for i in ids}), spans


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Benchmark passages in each document: ``id``, ``n_words``, ``items`` and ``hits``.

    ``items`` are the ids of the items found, as sorted text; ``hits`` are the
    hit passages, which don't overlap, as ranges of words and of bytes of the
    original text.  A null text has no words.  Items without an id or without
    words match nothing.  Each row of ``docs`` gets its own result, also where
    ids are null or repeated.
    """
    named = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size * window / max_pattern_bytes))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    scanned = None
    for part in range(parts):
        items = [tuple(row) for row in named.where(part_of == part).collect()]
        key = F.col(id).alias("id") if parts == 1 else row_key(id, text).alias("row")
        found = docs.select(key, _found_in(text, items, window).alias("found"))
        scanned = found if scanned is None else scanned.union(found)
    if parts > 1:
        # equal rows have equal results, so they are merged as one and then repeated
        scanned = scanned.groupBy("row").agg(
            (F.count("*") / parts).cast("long").alias("copies"),
            F.struct(
                F.max("found.n_words").alias("n_words"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("found.items")))).alias("items"),
                _merged(F.flatten(F.collect_set("found.hits"))).alias("hits"),
            ).alias("found"),
        )
        scanned = scanned.select(F.col("row.id").alias("id"), "found", F.explode(F.sequence(F.lit(1), "copies")))
    return scanned.select(F.col("id").alias(id), "found.*")


def _merged(spans: Column) -> Column:
    """Passages that overlap or touch become one."""

    def one(found) -> list[tuple[int, int, int, int]]:
        merged: list[list[int]] = []
        for a, b, first, end in sorted(tuple(s.values()) for s in found):
            if merged and a <= merged[-1][1]:
                if b > merged[-1][1]:
                    merged[-1][1], merged[-1][3] = b, end
            else:
                merged.append([a, b, first, end])
        return [tuple(s) for s in merged]

    @F.pandas_udf(_SPANS)
    def merge(column: pd.Series) -> pd.Series:
        return column.map(one)

    return merge(spans)


def _found_in(text: str, items: list[tuple[str, str]], window: int) -> Column:
    @F.pandas_udf(f"n_words long, items array<string>, hits {_SPANS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items, window)
        for texts in batches:
            yield pd.DataFrame([_scan(t, automaton) for t in texts], columns=["n_words", "items", "hits"])

    return scan(F.col(text))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, hits``.
    """
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    found = find_benchmark(docs.select(row_key(id, text).alias("row"), F.col(text).alias("text")), benchmark, id="row")
    return without_rows(docs, found.where(F.size("hits") > 0), id, text)
