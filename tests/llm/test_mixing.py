import math
from collections import Counter

import pytest

from streamscore.llm.mixing import balanced, find_exponent, mix_sources


def _rows():
    sizes = {"big": 600, "middle": 200, "small": 100, None: 50}
    return [(i, "w " * (1 + i % 7), "en", s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]


def _tokens(rows):
    found = Counter()
    for r in rows:
        found[r.source] += len(r.text.split())
    return found


def test_every_document_is_used_and_small_sources_repeat(documents):
    docs = documents(_rows())
    mix = mix_sources(docs, max_repeats=3.0).collect()
    uses = Counter(r.doc_id for r in mix)
    assert set(uses) == set(range(950)) and all(uses[r.doc_id] == r.repeats for r in mix)
    before, after = _tokens(docs.collect()), _tokens(mix)
    ratio = {s: after[s] / before[s] for s in before}
    assert ratio["big"] == 1.0 and ratio[None] == pytest.approx(3.0, abs=0.05)
    power = 1 - math.log(3) / math.log(before["big"] / before[None])
    for s in ("middle", "small"):
        assert ratio[s] == pytest.approx((before["big"] / before[s]) ** (1 - power), abs=0.05)


def test_a_budget_is_met(documents):
    mix = mix_sources(documents(_rows()), max_repeats=4.0, budget=1500).collect()
    assert sum(_tokens(mix).values()) == pytest.approx(1500, abs=7 * 4)
    assert _tokens(mix)["big"] < 1500 * 600 / 950


def test_exponent_for_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    power = find_exponent(shares, None, 1.0)
    raised = [p**power for p in (0.7, 0.2, 0.1)]
    assert -sum(w / sum(raised) * math.log(w / sum(raised)) for w in raised) == pytest.approx(1.0, abs=1e-4)
    assert find_exponent(shares, None, 9.0) == 0.0
    assert find_exponent(shares, None, 0.1) == 1.0


def test_odd_rows(documents):
    assert mix_sources(documents([])).count() == 0
    docs = documents([(1, None, None, None, None), (2, "", None, "a", 1), (3, "w " * 90_000, None, "b", 1), (3, "x", None, "b", 1)])
    mix = balanced(docs.withColumnRenamed("n_chars", "repeats").withColumnRenamed("repeats", "n_chars"))
    assert mix.columns == docs.columns
    assert {r.doc_id for r in mix.collect()} == {1, 2, 3}
    one = mix_sources(documents([(i, "a b") for i in range(5)]))
    assert one.count() == 5


def test_rows_with_one_id_are_taken_together_by_a_small_budget(documents):
    rows = documents([(1, "one two three four five six seven eight")] * 3)
    assert mix_sources(rows, budget=5).count() == 3
