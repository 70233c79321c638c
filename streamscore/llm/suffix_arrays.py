"""Removing repeated byte strings with suffix arrays.

The passages that documents may share come in shards (see
:mod:`streamscore.llm.passages`).  Each shard's passages are joined to one
text, whose suffixes are sorted by induced sorting:

1. Suffixes are classified as smaller or larger than their right neighbour.
2. The leftmost-smaller ones of each run are sorted: first the substrings
   between them, by inducing, then whole suffixes, by sorting pairs of the
   ranks found so far, then pairs of those pairs, and so on.
3. The order of all suffixes is induced from theirs in two passes.

The common prefix of each suffix with its neighbour in the order is then
computed in the order of the text.  Suffixes that share the length threshold lie
side by side, and the earliest document among them is known.

All steps work on whole buckets of suffixes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.passages import byte_tokens, remove_repeats
from streamscore.sources.logs import read_table

WINDOW = 50
_GROUP = 16


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one after it; the last one is."""
    differs = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.ones(len(text), bool)
    if len(differs):  # equal bytes go with the next pair that differs
        following = np.searchsorted(differs, np.arange(differs[-1] + 1))
        smaller[: differs[-1] + 1] = (text[differs] < text[differs + 1])[following]
    return smaller


def _places(symbols: np.ndarray, slots: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots for suffixes that start with ``symbols``, in turn; moves ``slots`` on. Also their order by symbol."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(slots))
    before = np.cumsum(counts) - counts
    by_symbol = symbols[order]
    places = slots[by_symbol] + step * (np.arange(len(order)) - before[by_symbol])
    slots += step * counts
    return places, order


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends - 1
    array = np.full(len(text), -1, np.int64)
    bottoms = tails.copy()
    places, order = _places(text[leftmost[::-1]], bottoms, -1)
    array[places] = leftmost[::-1][order]
    present = np.flatnonzero(counts)

    def spread(suffixes: np.ndarray, slots: np.ndarray, step: int, kind: bool) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            places, order = _places(text[before], slots, step)
            array[places] = before[order]

    for c in present:  # the larger suffixes, from the front
        done = ends[c] - counts[c]
        while done < heads[c]:
            upto = heads[c]
            spread(array[done:upto], heads, 1, False)
            done = upto
        spread(array[bottoms[c] + 1 : ends[c]], heads, 1, False)
    for c in present[::-1]:  # the smaller ones, from the back
        done = ends[c] - 1
        if c == text[-1]:
            tails[c] = bottoms[c]  # the end of the text is in its place already
        while done > tails[c]:
            upto = tails[c]
            spread(array[upto + 1 : done + 1][::-1], tails, -1, True)
            done = upto
        spread(array[ends[c] - counts[c] : heads[c]][::-1], tails, -1, True)
    return array


def _substring_ranks(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each leftmost-smaller suffix to the next; equal ones share a rank."""
    lengths = np.zeros(len(text), np.int64)
    lengths[leftmost] = np.append(np.diff(leftmost), 0) + 1
    a, b = ordered[:-1], ordered[1:]
    equal = lengths[a] == lengths[b]
    left = np.flatnonzero(equal)
    away = 0
    while len(left):
        same = text[a[left] + away] == text[b[left] + away]
        equal[left[~same]] = False
        away += 1
        left = left[same & (lengths[a[left]] > away)]
    ranks = np.empty(len(text), np.int64)
    ranks[ordered] = np.concatenate(([0], np.cumsum(~equal)))
    return ranks[leftmost]


def _order_by_pairs(ranks: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a sequence of ranks."""
    n, away = len(ranks), 1
    order = np.argsort(ranks)
    while ranks[order[-1]] < n - 1:
        following = np.zeros(n, np.int64)
        following[: max(n - away, 0)] = ranks[away:] + 1
        pairs = ranks * (n + 1) + following
        order = np.argsort(pairs)
        ranks[order] = np.concatenate(([0], np.cumsum(np.diff(pairs[order]) != 0)))
        away *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; its last symbol must be 0 and the only one."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    induced = _induce(text, smaller, leftmost)
    ranks = _substring_ranks(text, leftmost, induced[is_leftmost[induced]])
    return _induce(text, smaller, leftmost[_order_by_pairs(ranks)])


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix, in the order of the text, the symbols it shares with the one before it in ``array``.

    Counts no further than ``limit``.  In the order of the text the number
    falls by at most one from suffix to suffix, so every eighth is counted
    from its start and the others from what that one leaves them.
    """
    before = np.full(len(text), -1, np.int64)
    before[array[1:]] = array[:-1]
    padded = np.concatenate((text, np.zeros(limit + 16, text.dtype))).astype(np.uint64)
    fours = padded[:-3] | padded[1:-2] << 16 | padded[2:-1] << 32 | padded[3:] << 48
    shared = np.zeros(len(text), np.int64)

    def count(left: np.ndarray, most: int) -> None:
        left = left[(before[left] >= 0) & (shared[left] < most)]
        while len(left):
            known = shared[left]
            differ = fours[left + known] ^ fours[before[left] + known]
            for symbols in (1, 2, 3, 4):
                known += differ << (64 - 16 * symbols) == 0
            shared[left] = known
            left = left[(differ == 0) & (known < most)]

    places = np.arange(len(text))
    count(places[::8], limit + 8)
    shared = np.maximum(shared[places - places % 8] - places % 8, 0)
    count(places[places % 8 > 0], limit)
    return np.minimum(shared, limit)


def _index(passages: list[bytes], documents: list[int], window: int) -> Iterator[np.ndarray]:
    """See :data:`streamscore.llm.passages.Index`."""
    if not passages:
        return
    sizes = np.array([len(p) + 1 for p in passages])
    ends = np.cumsum(sizes) - 1  # a 1 ends each passage, bytes start at 2, and a 0 ends the text
    text = np.frombuffer(b"\0".join(passages) + b"\0\0", np.uint8).astype(np.int16) + 2
    text[ends], text[-1] = 1, 0
    array = suffix_array(text)
    shared = common_prefixes(text, array, window)[array]
    first = np.append(np.repeat(np.array(documents, np.int64), sizes), np.iinfo(np.int64).max)[array]
    groups = np.flatnonzero(shared < window)
    least = np.repeat(np.minimum.reduceat(first, groups), np.diff(np.append(groups, len(array))))
    found = np.empty(len(text), np.int64)
    found[array] = least
    for start, end in zip((ends - sizes + 1).tolist(), ends.tolist()):
        yield found[start : end - window + 1]


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document without the bytes in strings of ``window`` bytes that an earlier document has.

    Returns ``id, n_bytes, n_removed, n_spans, kept``; ``kept`` is binary, as a
    removed string may begin inside a character.  "Earlier" means a smaller
    id.  A null text is empty.
    """
    found = remove_repeats(docs, id, text, window, min(_GROUP, window), byte_tokens, _index)
    return found.withColumnRenamed("n_tokens", "n_bytes")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated from earlier ones, 50 bytes or more at a time.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    found = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
