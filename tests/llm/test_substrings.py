import hashlib
import os
import random

import pytest

from streamscore.llm import passages
from streamscore.llm.substrings import _index, documents_without_repeated_words, remove_repeated_words


def _brute(texts, window=13):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][j : j + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j : j + window])] < i:
                gone.update(range(j, j + window))
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_against_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r[0]: tuple(r)[1:4] for r in documents_without_repeated_words(spark, folder).collect()}
    assert got == _brute(texts)


@pytest.mark.parametrize("crowd", [0, 20, 10_000])
def test_few_words_make_many_near_misses(documents, monkeypatch, crowd):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices("ab", weights=(5, 1), k=rng.randint(0, 60))) for i in range(120)}
    for window in (3, 7):
        got = remove_repeated_words(documents(list(texts.items())), window=window).collect()
        want = _brute(texts, window)
        assert {r.doc_id: (r.n_words, r.n_removed) for r in got} == {i: w[:2] for i, w in want.items()}


def test_a_common_phrase_in_other_surroundings_fills_no_shard(documents, monkeypatch):
    monkeypatch.setattr(passages, "CROWD", 50, raising=False)
    phrase = " ".join(f"w{i}" for i in range(12))
    texts = {i: f"a{i} b{i} {phrase} c{i % 200} d{i}" for i in range(300)}

    def small(found, ids, window):
        assert len(found) <= 50
        return _index(found, ids, window)

    rows = passages.remove_repeats(documents(list(texts.items())), "doc_id", "text", 13, 4, passages.word_tokens, small)
    assert {r.doc_id: r.n_removed for r in rows.collect()} == {i: 13 * (i >= 200) for i in texts}


def test_odd_rows(documents):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, f"x  {text}\n y"), (5, text * 3_000), (None, text)]
    got = sorted((r.doc_id or 9, r.n_removed, r.kept) for r in remove_repeated_words(documents(rows)).collect())
    assert [g[:2] for g in got[:5]] == [(1, 0), (2, 0), (3, 0), (3, 0), (4, 20)]
    assert got[4][2] == "x y" and got[6][1:] == (20, "")
    assert remove_repeated_words(documents([])).count() == 0
