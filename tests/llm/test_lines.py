import os
import random

import pytest

from streamscore.llm.lines import documents_without_repeated_lines, remove_repeated_lines


def _check(texts, rows):
    """Removed lines are exact copies of earlier ones, and every line's first occurrence stays."""
    seen = set()
    for doc_id in sorted(texts):
        before, row = (texts[doc_id] or "").split("\n"), rows[doc_id]
        assert row.n_lines == len(before)
        after = row.text.split("\n") if row.n_removed < len(before) else []
        assert len(after) == len(before) - row.n_removed
        rest = iter(before)
        assert all(line in rest for line in after)  # in order
        assert set(before) - set(after) <= seen | set(after)
        seen |= set(before)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in documents_without_repeated_lines(spark, folder).collect()}
    assert set(rows) == set(texts)
    _check(texts, rows)
    first = {}
    for doc_id in sorted(texts):  # of whole copies nothing but single lines may stay
        text = texts[doc_id] or ""
        if first.setdefault(text, doc_id) != doc_id:
            assert rows[doc_id].n_removed >= rows[doc_id].n_lines // 2 - 1


def test_a_passage_is_found_wherever_it_stands(documents):
    rng = random.Random(6)
    passage = [f"shared line {i}" for i in range(40)]
    texts = {}
    for doc_id in range(30):
        own = [f"{doc_id}-{i}-{rng.random()}" for i in range(rng.randint(0, 9))]
        at = rng.randint(0, len(own))
        texts[doc_id] = "\n".join(own[:at] + passage + own[at:])
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(list(texts.items()))).collect()}
    _check(texts, rows)
    assert rows[0].n_removed == 0
    assert all(rows[i].n_removed >= 25 for i in range(1, 30))


def test_short_passages_are_removed_whole(documents):
    rng = random.Random(7)
    for n in (2, 3, 5, 8):
        passage = [f"shared line {i}" for i in range(n)]
        passage.insert(1, "")  # a blank line belongs to the passage around it
        texts = {}
        for doc_id in range(12):
            own = [f"{doc_id}-{i}-{rng.random()}" for i in range(6)]
            at = rng.randint(0, len(own))
            texts[doc_id] = "\n".join(own[:at] + passage + own[at:])
        rows = {r.doc_id: r for r in remove_repeated_lines(documents(list(texts.items()))).collect()}
        _check(texts, rows)
        assert [rows[i].n_removed for i in range(12)] == [0] + [n + 1] * 11


def test_texts_with_one_id_keep_their_own_lines(documents):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nx"), (2, "own\nlines\na\nb")]
    assert {r.text for r in remove_repeated_lines(documents(rows)).collect()} == {"a\nb\nc", "x", "own\nlines"}


def test_odd_rows(documents):
    text = "\n".join(f"line {i}" for i in range(50))
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, text), (5, f"{text}\n" * 300), (None, text), (6, "one line"), (7, "one line")]
    got = {(r.doc_id, r.n_lines): r for r in remove_repeated_lines(documents(rows)).collect()}
    assert [got[k].n_removed for k in ((1, 1), (2, 1), (3, 50), (None, 50), (6, 1), (7, 1))] == [0] * 6
    assert got[4, 50].n_removed > 40 and got[5, 15_001].n_removed > 12_000
    assert remove_repeated_lines(documents(rows)).count() == len(rows)
    assert remove_repeated_lines(documents([])).count() == 0
