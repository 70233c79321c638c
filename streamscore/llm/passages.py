"""Finding passages that an earlier document already has, over a whole corpus.

A window is a fixed number of consecutive tokens of one document.  The question
for each window is whether it also starts in a document with a smaller id.

Comparing all windows of all documents in one place is out of reach, so equal
windows are brought together in small shards:

1. Each window is filed under the least hash of the short token groups in it,
   its anchor.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so a document has few.
2. Each block of documents asks which of its anchors other documents have too.
   An anchor costs a few bytes for each block, however many documents hold it.
3. Only passages under shared anchors are sent to the anchor's shard, once for
   each block.  Those with a window whose hash occurs again there go into a
   full-text index, which finds equal windows token by token.  Each block is told
   what to remove.

A phrase just shorter than a window can stand in very many documents, each time
in other surroundings.  All these passages have one anchor and would fill one
shard.  Windows under such crowded anchors are dealt out one by one instead, by
a digest of all their tokens: equal windows still meet, and no shard grows.

Documents are dealt into blocks by a hash of their id.  Spark shuffles the
texts once for that and reuses the result in all three steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
CROWD = 10_000  # passages under one anchor that a full-text index may get
_DIGEST = 16  # bytes; so many that different windows don't share one
_NO_ID = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

#: From the passages of a shard and the smallest id that has each, with the window length: for each
#: passage, the smallest id that has each of its windows.
Index = Callable[[list[bytes], list[int], int], Iterable[np.ndarray]]


def mixed(x: np.ndarray) -> np.ndarray:
    """The hashes with all their bits depending on each other."""
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    more = width - size
    return np.minimum(values[:-more], values[more:]) if more else values


@dataclass
class Tokens:
    """The texts of a block, one after the other, and where their tokens lie."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray  # tokens of each text


def word_tokens(texts: list[bytes]) -> Tokens:
    """Words, separated by ASCII white space; the text keeps one blank between them."""
    words = [t.split() for t in texts]
    line = b" ".join(b" ".join(w) for w in words if w)
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    sizes = np.array([len(w) for w in words], np.int64)
    if not line:
        return Tokens(line, blanks, blanks, sizes)
    return Tokens(line, np.append(0, blanks + 1), np.append(blanks, len(line)), sizes)


def byte_tokens(texts: list[bytes]) -> Tokens:
    line = b"".join(texts)
    starts = np.arange(len(line))
    return Tokens(line, starts, starts + 1, np.array([len(t) for t in texts], np.int64))


def run_hashes(tokens: Tokens, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring tokens, also where these reach into the next text."""
    raw = np.frombuffer(tokens.text, np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(raw), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(raw) * powers, dtype=np.uint64)))
    back = np.full(len(raw), pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    a, b = tokens.starts[: len(tokens.starts) - length + 1], tokens.ends[length - 1 :]
    return mixed((sums[b] - sums[a]) * back[a])


def _with_shared_windows(tokens: Tokens, window: int) -> np.ndarray:
    """For each text, whether the hash of one of its windows occurs again; each text has a window or more."""
    if not len(tokens.sizes):
        return np.zeros(0, bool)
    hashes = run_hashes(tokens, window)
    text = np.repeat(np.arange(len(tokens.sizes)), tokens.sizes)
    inside = text[: len(hashes)] == text[window - 1 :]
    hashes, text = hashes[inside], text[: len(hashes)][inside]
    order = np.argsort(hashes)
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    shared = np.zeros(len(tokens.sizes), bool)
    shared[text[order[again]]] = shared[text[order[again + 1]]] = True
    return shared


@dataclass
class Passages:
    """Runs of neighbouring windows of one text under one anchor."""

    anchors: np.ndarray
    texts: np.ndarray  # number of the text in its block
    first: np.ndarray  # first token
    end: np.ndarray  # end of the last window

    @staticmethod
    def of(tokens: Tokens, window: int, group: int) -> Passages:
        """All passages of a block; an anchor is a hash of ``group`` tokens."""
        n = len(tokens.starts)
        if n < window:
            return Passages(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
        anchors = _least(run_hashes(tokens, group), window - group + 1)
        text = np.repeat(np.arange(len(tokens.sizes)), tokens.sizes)
        inside = text[: n - window + 1] == text[window - 1 :]
        new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1 : len(anchors)] != text[: len(anchors) - 1])))
        new[1:] |= inside[1:] != inside[:-1]
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(anchors)) + window - 1
        real = inside[first]
        first, end = first[real], end[real]
        return Passages(anchors[first], text[first], first, end)


class _Block:
    """The documents of a block in a fixed order, whatever order they arrive in."""

    def __init__(self, rows: pa.Table):
        pairs = zip(rows["id"].to_pylist(), rows["text"].to_pylist())
        named = sorted((_NO_ID if i is None else i, (t or "").encode()) for i, t in pairs)
        self.ids = np.array([i for i, _ in named], np.int64)
        self.texts = [t for _, t in named]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values start and end."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def remove_repeats(
    docs: DataFrame,
    id: str,
    text: str,
    window: int,
    group: int,
    tokenise: Callable[[list[bytes]], Tokens],
    index: Index,
) -> DataFrame:
    """Each document without the tokens that lie in a window of an earlier one.

    Returns ``id``, ``n_tokens``, ``n_removed``, ``n_spans`` (the removed runs)
    and ``kept``, the remaining tokens as bytes, with one blank between words.
    Rows that share an id don't count as earlier than each other.  A null text
    is an empty one; rows without an id come last.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    named = docs.select(
        F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.pmod(F.xxhash64(id), F.lit(blocks)).alias("block")
    )
    by_block = named.groupBy("block")
    crowd = CROWD

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        """The block's anchors by shard, with their passages and whether two of its own documents have them."""
        block = _Block(rows)
        found = Passages.of(tokenise(block.texts), window, group)
        order = np.lexsort((block.ids[found.texts], found.anchors))
        anchors, ids = found.anchors[order], block.ids[found.texts][order]
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))) if len(anchors) else order
        last = np.append(first[1:], len(anchors)) - 1 if len(anchors) else order
        several = ids[first] != ids[last]
        sizes = np.minimum(last - first + 1, (1 << 15) - 1) << 1 | several
        return _by_shard(key[0].as_py(), anchors[first], sizes.astype(np.uint16))

    def _by_shard(block: int, anchors: np.ndarray, sizes: np.ndarray) -> pa.Table:
        shards = (anchors % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        present, starts = np.unique(shards[order], return_index=True)
        parts, their_sizes = ([np.split(x[order], starts[1:]) for x in (anchors, sizes)]) if len(present) else ([], [])
        return pa.table(
            {"shard": pa.array(present, pa.int64()), "block": pa.array([block] * len(present), pa.int64()),
             "anchors": pa.array([_packed(p) for p in parts], pa.binary()),
             "sizes": pa.array([n.tobytes() for n in their_sizes], pa.binary())}
        )

    def _packed(anchors: np.ndarray) -> bytes:
        """Four bytes an anchor: enough within a shard, as a false match costs only a needless comparison."""
        return (anchors >> np.uint64(32)).astype(np.uint32).tobytes()

    def answer(rows: pa.Table) -> pa.Table:
        """For each block, those of its anchors that other documents have too, and the crowded ones among them."""
        asked = [np.frombuffer(x, np.uint32) for x in rows["anchors"].to_pylist()]
        sizes = np.concatenate([np.frombuffer(x, np.uint16) for x in rows["sizes"].to_pylist()]).astype(np.int64)
        anchors, which = np.unique(np.concatenate(asked), return_inverse=True)
        documents, passages = np.bincount(which, 1 + (sizes & 1)), np.bincount(which, sizes >> 1)
        ends = np.cumsum([len(x) for x in asked])[:-1]
        shared = np.split(documents[which] > 1, ends)
        crowded = np.split((documents[which] > 1) & (passages[which] > crowd), ends)
        packed = [pa.array([x[f].tobytes() for x, f in zip(asked, flags)], pa.binary()) for flags in (shared, crowded)]
        return pa.table({"shard": rows["shard"], "block": rows["block"], "anchors": packed[0], "crowded": packed[1]})

    def send(key: tuple, rows: pa.Table, shared: pa.Table) -> pa.Table:
        """Passages under shared anchors by shard; among equal ones of a block, those of the smallest id."""
        block = _Block(rows)
        tokens = tokenise(block.texts)
        found = Passages.of(tokens, window, group)
        shards = (found.anchors % np.uint64(blocks)).astype(np.uint64)
        wanted, many = (
            np.concatenate([np.empty(0, np.uint64)] + [
                np.frombuffer(a, np.uint32).astype(np.uint64) | np.uint64(s) << np.uint64(32)
                for s, a in zip(shared["shard"].to_pylist(), shared[column].to_pylist())
            ])
            for column in ("anchors", "crowded")
        )
        asked = found.anchors >> np.uint64(32) | shards << np.uint64(32)
        keep = np.flatnonzero(np.isin(asked, wanted))
        crowded = np.isin(asked[keep], many).tolist()
        owner: dict[bytes, int] = {}
        window_owner: dict[bytes, int] = {}
        sent: dict[int, tuple[list, ...]] = defaultdict(lambda: ([], [], [], [], [], []))
        settled: tuple[list, list] = ([], [])
        starts, ends = tokens.starts[found.first[keep]].tolist(), tokens.ends[found.end[keep] - 1].tolist()
        ids, first, end = block.ids[found.texts[keep]].tolist(), found.first[keep].tolist(), found.end[keep].tolist()
        for a, b, doc, from_, to, shard, alone in zip(starts, ends, ids, first, end, shards[keep].tolist(), crowded):
            passage = tokens.text[a:b]
            if owner.setdefault(passage, doc) < doc:  # documents come in the order of their ids
                settled[0].append(from_)
                settled[1].append(to)
            elif alone:
                known = np.zeros(to - from_ - window + 1, bool)
                bounds = zip(tokens.starts[from_ : to - window + 1].tolist(), tokens.ends[from_ + window - 1 : to].tolist())
                for i, (c, d) in enumerate(bounds):
                    digest = blake2b(tokens.text[c:d], digest_size=_DIGEST).digest()
                    known[i] = window_owner.setdefault(digest, doc) < doc
                    if not known[i]:
                        into = sent[int.from_bytes(digest[:8]) % blocks]
                        into[3].append(digest)
                        into[4].append(doc)
                        into[5].append(from_ + i)
                c, d = _runs(known)
                settled[0].extend((c + from_).tolist())
                settled[1].extend((d + (from_ + window - 1)).tolist())
            else:
                into = sent[shard]
                into[0].append(passage)
                into[1].append(doc)
                into[2].append(from_)
        number = key[0].as_py()
        rows_out = [(s, number, *x[:3], [], [], b"".join(x[3]), *x[4:]) for s, x in sent.items()]
        rows_out.append((number, number, [], [], [], *settled, b"", [], []))
        return pa.table(list(map(list, zip(*rows_out))), schema=_SENT)

    def compare(rows: pa.Table) -> pa.Table:
        """What each block is to remove, as ranges of its tokens."""
        columns = [rows[c].to_pylist() for c in ("passages", "ids", "places", "starts", "ends")]
        least: dict[bytes, int] = {}
        for passages, ids in zip(*columns[:2]):
            for passage, doc in zip(passages, ids):
                if least.get(passage, _NO_ID) >= doc:
                    least[passage] = doc
        ordered = sorted(least, key=lambda p: (least[p], p))
        tokens = tokenise(ordered)
        shared = _with_shared_windows(tokens, window)
        # the others share no window, so each of theirs belongs to the passage's own smallest id
        known = {p: (least[p], least[p], range(n - window + 1)) for p, n in zip(ordered, tokens.sizes.tolist())}
        ordered = [p for p, s in zip(ordered, shared.tolist()) if s]
        firsts = index(ordered, [least[p] for p in ordered], window)
        known |= {passage: (int(f.min()), int(f.max()), f) for passage, f in zip(ordered, firsts)}
        for passages, ids, places, starts, ends in zip(*columns):
            for passage, doc, place in zip(passages, ids, places):
                low, high, first = known[passage]
                if high < doc:
                    starts.append(place)
                    ends.append(place + len(first) + window - 1)
                elif low < doc:
                    a, b = _runs(first < doc)
                    starts.extend((a + place).tolist())
                    ends.extend((b + (place + window - 1)).tolist())
        digests = np.frombuffer(b"".join(rows["windows"].to_pylist()), f"S{_DIGEST}")
        owners, spots = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("owners", "spots"))
        found, which = np.unique(digests, return_inverse=True)
        smallest = np.full(len(found), _NO_ID)
        np.minimum.at(smallest, which, owners)
        sizes = np.cumsum([len(x) // _DIGEST for x in rows["windows"].to_pylist()])[:-1]
        for starts, ends, gone, at in zip(*columns[3:], np.split(smallest[which] < owners, sizes), np.split(spots, sizes)):
            starts.extend(at[gone].tolist())
            ends.extend((at[gone] + window).tolist())
        return pa.table([rows["block"].combine_chunks(), columns[3], columns[4]], schema=_REMOVED)

    def remove(rows: pa.Table, removed: pa.Table) -> pa.Table:
        block = _Block(rows)
        tokens = tokenise(block.texts)
        change = np.zeros(len(tokens.starts) + 1, np.int32)
        for column, step in (("starts", 1), ("ends", -1)):
            at = removed[column].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(removed) else []
            np.add.at(change, np.asarray(at, np.int64), step)
        gone = np.cumsum(change[:-1]) > 0
        out = []
        last = np.cumsum(tokens.sizes)
        for doc, start, end in zip(block.ids.tolist(), (last - tokens.sizes).tolist(), last.tolist()):
            here = gone[start:end]
            pieces = [
                tokens.text[tokens.starts[start + a] : tokens.ends[start + b - 1]] for a, b in zip(*_runs(~here))
            ]
            kept = (b" " if tokenise is word_tokens else b"").join(pieces)
            out.append((None if doc == _NO_ID else doc, end - start, int(here.sum()), len(_runs(here)[0]), kept))
        return pa.table(list(map(list, zip(*out))), schema=_KEPT)

    asked = by_block.applyInArrow(ask, "shard long, block long, anchors binary, sizes binary")
    shared = asked.groupBy("shard").applyInArrow(answer, "shard long, block long, anchors binary, crowded binary")
    passages = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        send,
        "shard long, block long, passages array<binary>, ids array<long>, places array<long>, "
        "starts array<long>, ends array<long>, windows binary, owners array<long>, spots array<long>",
    )
    removed = passages.groupBy("shard").applyInArrow(compare, "block long, starts array<long>, ends array<long>")
    kept = by_block.cogroup(removed.groupBy("block")).applyInArrow(
        remove, "id long, n_tokens long, n_removed long, n_spans long, kept binary"
    )
    return kept.withColumnRenamed("id", id)


_LONGS = pa.list_(pa.int64())
_SENT = pa.schema(
    [("shard", pa.int64()), ("block", pa.int64()), ("passages", pa.list_(pa.binary()))]
    + [(c, _LONGS) for c in ("ids", "places", "starts", "ends")]
    + [("windows", pa.binary()), ("owners", _LONGS), ("spots", _LONGS)]
)
_REMOVED = pa.schema([("block", pa.int64()), ("starts", _LONGS), ("ends", _LONGS)])
_KEPT = pa.schema([("id", pa.int64()), *[(c, pa.int64()) for c in ("n_tokens", "n_removed", "n_spans")], ("kept", pa.binary())])
