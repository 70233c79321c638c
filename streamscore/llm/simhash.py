"""Near copies by SimHash.

A document's fingerprint has 64 bits; a bit is set if it is set in the hashes
of more than half of the document's word shingles.  Near copies have
fingerprints that differ in few bits.

To find them without comparing all with all, fingerprints are cut into so few
segments that two near ones agree in some segment but for at most one bit.
Each fingerprint is indexed under every segment with every one of its bits
deleted; near ones then meet under an equal key, and their full distance is
checked.  Equal fingerprints are indexed once.

A key may be shared by many fingerprints, as in a large group of near copies.
Such a group is searched from one member to its neighbours, which yields one
link for each member instead of all pairs; above ``MAX_GROUP`` members it is
cut into parts, and each pair of parts is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.components import connected_components
from streamscore.llm.rows import row_key, without_rows
from streamscore.sources.logs import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_GROUP = 20_000
_SEED = 42
_PAIRWISE = 8  # groups up to this size are compared pair by pair


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned number; 0 for a text without words.

    Words are separated by ASCII white space and compared in lower case (A-Z
    only).  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
    size = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    shingles = (digest(line[a:b], _SEED) for a, b in zip(starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(shingles, np.uint64, len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # bytes add up fastest, and hold the sum of 255 rows
    counts = sum(np.add.reduce(bits[i : i + 255], axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    majority = counts * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A column with the fingerprints of ``text``, as signed longs."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(F.col(text))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and length of the fewest segments of which one differs in at most one bit."""
    n = max_distance // 2 + 1
    ends = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _segment(value: Column, first: int, length: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << length) - 1))


def _variants(value: Column, number: int, length: int) -> list[Column]:
    """Keys of a segment's value, one with each bit deleted."""
    return [
        F.xxhash64(F.lit(number * 64 + bit), value.bitwiseAND(F.lit(((1 << length) - 1) & ~(1 << bit))))
        for bit in range(length)
    ]


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_group: int = MAX_GROUP) -> DataFrame:
    """Links ``a, b`` between the distinct values of the column ``fingerprint``.

    Fingerprints at most ``max_distance`` bits apart are linked directly or
    through others that are.  Links may repeat.
    """
    segments = _segments(max_distance)
    fp = F.col("fingerprint")
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _segment(fp, *s).alias("v")) for i, s in enumerate(segments)]))
    common = (
        fingerprints.select(values.alias("s")).groupBy("s.i", "s.v").count().where(F.col("count") > max_group // 2)
    )  # a key joins two values of its segment
    crowded = None
    for i, (_, length) in enumerate(segments):
        keys = common.where(F.col("i") == i).select(F.explode(F.array(*_variants(F.col("v"), i, length))).alias("key"), "count")
        crowded = keys if crowded is None else crowded.union(keys)
    crowded = crowded.groupBy("key").agg(F.ceil(F.max("count") * 2 / max_group).cast("int").alias("parts")).checkpoint()

    keys = [k for i, s in enumerate(segments) for k in _variants(_segment(fp, *s), i, s[1])]
    indexed = fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        pair = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
        cut = indexed.join(crowded, "key").withColumn("part", part).withColumn("other", other)
        indexed = indexed.join(crowded, "key", "left_anti").union(cut.select(pair.alias("key"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b["key"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if not columns:
            return
        key, prints = map(np.concatenate, zip(*columns))
        order = np.argsort(key)
        links = _links_in_groups(key[order], prints[order].view(np.uint64), max_distance)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, i].view(np.int64)) for i in (0, 1)], ["a", "b"])

    return indexed.repartition("key").mapInArrow(compare, "a long, b long")


def _links_in_groups(key: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs that connect all near fingerprints within each run of equal keys."""
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    sizes = np.diff(np.append(first, len(key)))
    found = [np.empty((0, 2), np.uint64)]
    size_here = np.repeat(sizes, sizes)
    left = np.repeat(first + sizes, sizes) - np.arange(len(key))  # rows up to the end of the group
    small = size_here <= _PAIRWISE
    for away in range(1, _PAIRWISE):
        at = np.flatnonzero(small & (left > away))
        a, b = prints[at], prints[at + away]
        near = np.bitwise_count(a ^ b) <= max_distance
        found.append(np.stack((a[near], b[near]), axis=1))
    for start, size in zip(first[sizes > _PAIRWISE], sizes[sizes > _PAIRWISE]):
        rest = prints[start : start + size]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                near = np.bitwise_count(rest ^ reached[-1]) <= max_distance
                one, more = reached.pop(), rest[near]
                found.append(np.stack((np.full_like(more, one), more), axis=1))
                reached.extend(more)
                rest = rest[~near]
    return np.unique(np.concatenate(found), axis=0)


def near_copy_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Each document's ``fingerprint`` (signed) and ``component_id``, the smallest id it is linked to.

    Documents without words have fingerprint 0 and are linked like any other.
    Links chain.  Each row of ``docs`` gives a row, repeated rows too.
    """
    prints = docs.select(F.col(id).alias("id"), fingerprint(text, shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    groups = near_copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with its columns unchanged.

    Rows that share an id are told apart by their texts; of rows that share
    both, one stays.  A null id counts as the smallest.
    """
    groups = near_copy_groups(docs.select(row_key(id, text).alias("row"), F.col(text).alias("text")), id="row")
    stays = F.first(F.col("row") == F.col("component_id"))
    rows = groups.groupBy("row").agg(stays.alias("stays"), (F.count("*") > 1).alias("repeated"))
    marked = rows.where(~F.col("stays") | F.col("repeated")).checkpoint()
    repeated = marked.where("stays").select(F.col("row").alias("_row"))
    once = docs.withColumn("_row", row_key(id, text)).join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return without_rows(docs, marked, id, text).union(once.select(*docs.columns))
