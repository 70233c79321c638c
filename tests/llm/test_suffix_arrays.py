import hashlib
import os
import random

import numpy as np
import pytest

from streamscore.llm import passages
from streamscore.llm.suffix_arrays import (
    common_prefixes,
    documents_without_repeated_bytes,
    remove_repeated_bytes,
    suffix_array,
)


def _brute(texts, window=50):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(raw):
        for j in range(len(raw[i]) - window + 1):
            first.setdefault(raw[i][j : j + window], i)
    out = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for j in range(len(b) - window + 1):
            if first[b[j : j + window]] < i:
                gone[j : j + window] = b"\1" * window
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_suffixes_are_sorted():
    rng = random.Random(4)
    for _ in range(300):
        n, letters = rng.randint(0, 40), rng.randint(1, 4)
        text = [rng.randint(1, letters) for _ in range(n)] + [0]
        array = suffix_array(np.array(text, np.int16))
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.array(text, np.int16), array, 5)
        for a, b in zip(array, array[1:]):
            same = next(k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y)
            assert shared[b] == min(same, 5)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents_against_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r[0]: tuple(r)[1:] for r in documents_without_repeated_bytes(spark, folder).collect()}
    assert got == _brute(texts)


@pytest.mark.parametrize("crowd", [20, 10_000])
def test_few_letters_make_many_near_misses(documents, monkeypatch, crowd):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(2)
    texts = {i: "".join(rng.choices("aé", weights=(5, 1), k=rng.randint(0, 90))) for i in range(120)}
    for window in (4, 20):
        got = remove_repeated_bytes(documents(list(texts.items())), window=window).collect()
        want = _brute(texts, window)
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in got} == {i: w[:3] for i, w in want.items()}


def test_odd_rows(documents):
    text = "".join(chr(97 + i % 26) for i in range(60))
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, f"<{text}>\0"), (5, text * 3_000), (None, text)]
    got = sorted((r.doc_id or 9, r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(documents(rows)).collect())
    assert [g[:2] for g in got[:5]] == [(1, 0), (2, 0), (3, 0), (3, 0), (4, 60)]
    assert got[4][2] == b"<>\0" and got[6][1:] == (60, b"")
    assert remove_repeated_bytes(documents([])).count() == 0
