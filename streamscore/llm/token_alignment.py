"""Aligning the tokens that two tokenizers make of the same texts.

Where a token of each tokenizer ends at the same byte, the text can be cut.  The
smallest stretches between such cuts are groups; the tokens of a group stand
for each other.  Groups are found by divide and conquer: bisecting both lists of
token ends finds a common end near the middle of a stretch, then both halves
are treated likewise, and a stretch without a common end is a group.  All
stretches of a batch of texts are halved at once.

A pair of tokens from one group is a link.  How many documents of the whole
corpus hold a pair linked tells the usual counterpart of a token from chance.
The table of these counts is as large as the vocabularies allow, so its size is
measured and it is sent to the executors in parts of ``MAX_PAIRS``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streamscore.llm.vocabularies import token_bytes, vocabulary_file
from streamscore.session import written_once
from streamscore.sources.logs import read_table

MAX_PAIRS = 4_000_000
_BATCH_BYTES = 1 << 20
#: How byte-level BPE cuts a text into words before merging bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        ranks = {token_bytes(token): number for token, number in vocabulary.items()}
        self._a = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.names = {end: np.array([n + end for n in names], object) for end in ",|;"}

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Tokens of a blank and the text; none if the pieces don't give back the same bytes."""
        if not text:
            return [], []
        b = self._b.encode(text)  # adds the blank itself
        if b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return [], []
        return self._a.encode_ordinary(" " + text), b  # byte-level BPE always gives back the same bytes


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> _Tokenizers:
    """Built once in each process."""
    return _Tokenizers(byte_level, pieces)


def _nearest_common(a: np.ndarray, b: np.ndarray, start: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``a``, where the next value from there on lies that ``b`` has too, in both.

    Each list is bisected for the other's latest candidate until they agree.
    """
    side, back = ("left", 0) if forward else ("right", 1)
    i = start.copy()
    j = np.searchsorted(b, a[i], side) - back
    apart = np.flatnonzero(a[i] != b[j])
    while len(apart):
        i[apart] = np.searchsorted(a, b[j[apart]], side) - back
        j[apart] = np.searchsorted(b, a[i[apart]], side) - back
        apart = apart[a[i[apart]] != b[j[apart]]]
    return i, j


def common_cuts(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The places of all common values of two rising lists, as columns of places in ``a`` and in ``b``.

    ``cuts`` are known ones, the first and the last values among them.
    """
    found = [cuts]
    stretches = np.concatenate((cuts[:-1], cuts[1:]), axis=1)  # start in a, start in b, end in a, end in b
    while True:
        stretches = stretches[((stretches[:, 2:] - stretches[:, :2]) > 1).all(axis=1)]
        if not len(stretches):
            cuts = np.concatenate(found)
            return cuts[np.argsort(cuts[:, 0])]
        middle = (stretches[:, 0] + stretches[:, 2]) // 2
        cut = np.column_stack(_nearest_common(a, b, middle, forward=True))
        none = np.flatnonzero(cut[:, 0] == stretches[:, 2])  # the other half may still have one
        cut[none] = np.column_stack(_nearest_common(a, b, middle[none], forward=False))
        inside = cut[:, 0] > stretches[:, 0]
        stretches, cut = stretches[inside], cut[inside]
        found.append(cut)
        stretches = np.hstack((stretches[:, :2], cut, cut, stretches[:, 2:])).reshape(-1, 4)


def _distinct(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different tokens of each group, and how often each occurs there."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _aligned(texts: list[str | None], tokenizers: _Tokenizers) -> list[pa.Array]:
    """The columns that :func:`align` adds, for one batch of texts."""
    encoded = [tokenizers.encode(t) for t in texts]
    a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*encoded))
    ends_a, ends_b = (np.concatenate(([0], np.cumsum(n[x]))) for n, x in ((tokenizers.lengths_a, a), (tokenizers.lengths_b, b)))
    bounds = np.concatenate(([[0, 0]], np.cumsum([[len(x), len(y)] for x, y in encoded], axis=0)))
    cuts = common_cuts(ends_a, ends_b, np.unique(bounds, axis=0))
    sizes = np.diff(cuts, axis=0)
    n_groups = len(sizes)
    group_bounds = np.searchsorted(cuts[:, 0], bounds[:, 0])  # each text's first group

    written = np.empty(len(a) + len(b), object)
    at_a = np.arange(len(a)) + np.repeat(cuts[:-1, 1], sizes[:, 0])  # a group's tokens of b follow those of a
    at_b = np.arange(len(b)) + np.repeat(cuts[1:, 0], sizes[:, 1])
    for at, ids, ends, end in ((at_a, a, cuts[1:, 0], "|"), (at_b, b, cuts[1:, 1], ";")):
        written[at] = tokenizers.names[","][ids]
        written[at[ends - 1]] = tokenizers.names[end][ids[ends - 1]]
    text_bounds = bounds.sum(axis=1).tolist()
    groups = ["".join(written[s:e])[:-1] for s, e in zip(text_bounds, text_bounds[1:])]

    size_a, size_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    group_a, token_a, times_a = _distinct(np.repeat(np.arange(n_groups), sizes[:, 0]), a, size_a)
    group_b, token_b, times_b = _distinct(np.repeat(np.arange(n_groups), sizes[:, 1]), b, size_b)
    partners = np.bincount(group_b, minlength=n_groups)
    first = np.cumsum(partners) - partners
    left = np.repeat(np.arange(len(group_a)), partners[group_a])
    run = np.cumsum(partners[group_a]) - partners[group_a]
    right = np.arange(len(left)) - run[left] + first[group_a[left]]
    text_of = np.repeat(np.arange(len(texts)), np.diff(group_bounds))[group_a[left]]
    keys = (text_of * size_a + token_a[left]) * size_b + token_b[right]
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    times = np.add.reduceat((times_a[left] * times_b[right])[order], new) if len(keys) else order
    pair_bounds = pa.array(np.searchsorted(keys[new], np.arange(len(texts) + 1) * size_a * size_b), pa.int32())
    return [
        *(pa.array(x) for x in (*np.diff(bounds, axis=0).T, np.diff(group_bounds), _sums(sizes.prod(axis=1), group_bounds))),
        pa.array(groups, pa.string()),
        pa.ListArray.from_arrays(pair_bounds, pa.array(keys[new] % (size_a * size_b))),
        pa.ListArray.from_arrays(pair_bounds, pa.array(times, pa.int64())),
    ]


_COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
            "pairs": "array<long>", "times": "array<long>"}


def align(docs: DataFrame, byte_level: str, pieces: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in each whole text.

    ``byte_level`` is the content of a byte-level BPE's JSON file (A),
    ``pieces`` that of a SentencePiece model (B).  Returns ``id`` and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups, and pairs of tokens that share a group;
    * ``groups``: the token ids, as ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``: the different linked pairs, each as its A id times the size of
      B's vocabulary plus its B id, and ``times``, how many links each has.

    A text that is null or empty, or that a tokenizer doesn't give back byte for
    byte, has no tokens.  Special tokens' strings in a text are plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        for frame in frames:
            texts, start, size = frame.column(1).to_pylist(), 0, 0
            for end, value in enumerate(texts, 1):
                size += len(value or "")
                if size > _BATCH_BYTES or end == len(texts):
                    columns = _aligned(texts[start:end], tokenizers)
                    yield pa.record_batch([frame.column(0)[start:end], *columns], names=["id", *_COLUMNS])
                    start, size = end, 0

    kind = docs.schema[id].dataType.simpleString()
    schema = ", ".join(f"{name} {type}" for name, type in {"id": kind, **_COLUMNS}.items())
    return docs.select(id, text).mapInArrow(batches, schema).withColumnRenamed("id", id)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many documents hold each pair linked, as ``pair, a, n``, and whether no pair with this A token has more (``best``)."""

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0
        for frame in frames:
            waiting.append(frame.column(0).flatten().to_numpy())
            size += len(waiting[-1])
            if size > max(len(pairs), MAX_PAIRS):
                pairs, total = _added(pairs, total, waiting)
                waiting, size = [], 0
        pairs, total = _added(pairs, total, waiting)
        yield pa.record_batch([pa.array(pairs), pa.array(total)], names=["pair", "n"])

    counted = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    with_a = counted.withColumn("a", F.floor(F.col("pair") / size_b))
    return with_a.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def _added(pairs: np.ndarray, total: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, n = np.unique(np.concatenate((np.empty(0, np.int64), *more)), return_counts=True)
    both, which = np.unique(np.concatenate((pairs, new)), return_inverse=True)
    added = np.zeros(len(both), np.int64)
    np.add.at(added, which, np.concatenate((total, n)))
    return both, added


def with_pair_counts(aligned: DataFrame, counts: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, its links to the usual counterpart, and ``count_sum``, the counts of all its links.

    Both inputs are read several times, so they should be stored.
    """
    parts = max(1, -(-counts.count() // max_pairs))
    found = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        if part:
            found = written_once(found)  # so that the executors hold one part at a time
        found = _add_part(found, counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part))
    return found


def _add_part(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.select("pair", "n", "best").toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])
    names = aligned.columns

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for frame in frames:
            pairs, times = (frame.column(names.index(c)) for c in ("pairs", "times"))
            bounds = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy())))
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            times = times * (known[at] == pairs) if len(known) else times[:0]
            columns = dict(zip(names, frame.columns))
            for name, values in (("n_best", best), ("count_sum", n)):
                if len(known):
                    columns[name] = pa.array(columns[name].to_numpy() + _sums(times * values[at], bounds))
            yield pa.record_batch(list(columns.values()), names=names)

    return aligned.mapInArrow(add, aligned.schema)


def aligned_documents(
    spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document.

    The vocabulary files are by default those in the tokenizer folder.  Returns
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    """
    definition = Path(byte_level or vocabulary_file("byte_bpe_50k.json")).read_text()
    model = Path(pieces or vocabulary_file("piece_bpe_32k.model")).read_bytes()
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align(read_table(spark, folder, "documents"), definition, model)
    aligned = written_once(aligned.withColumn("groups_sha256", groups).drop("groups"))
    size_b = SentencePieceProcessor(model_proto=model).get_piece_size()
    counts = written_once(pair_counts(aligned, size_b))
    return with_pair_counts(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
