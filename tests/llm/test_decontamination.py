import hashlib
import os
import re

import pytest

from streamscore.llm.decontamination import contaminated_documents, find_benchmark, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _brute(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words = WORD.findall(_lower(text))
        hit, found = set(), set()
        for item_id, item in items:
            w = WORD.findall(_lower(item))
            for i in range(max(len(w) - window, 0) + 1 if w else 0):
                part = w[i : i + window]
                for j in range(len(words) - len(part) + 1):
                    if words[j : j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_against_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    docs = docs[::7]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = _brute(docs, [i for i in items if None not in i])
    got = {r[0]: tuple(r[1:6]) for r in contaminated_documents(spark, folder).drop("hits").collect()}
    wrong = {k: (got[k], w) for k, w in want.items() if got[k] != (w[0], w[1], w[2], w[3], w[4])}
    assert not wrong


ITEMS = [(7, "What is the Capital of France, and why?"), (12, "Paris"), (3, "…"), (None, "lost"), (4, None)]


def test_offsets_lead_to_the_original(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    text = "Été! what IS the\n capital-of france; AND WHY not PARIS?"
    docs = documents([(1, text), (2, None), (3, ""), (4, "parisian comparison"), (5, "is the capital of france")])
    rows = {r.doc_id: r for r in find_benchmark(docs, items).collect()}
    spans = [text.encode()[s.first_byte : s.end_byte].decode() for s in rows[1].hits]
    assert spans == ["what IS the\n capital-of france; AND WHY", "PARIS"]
    assert rows[1].items == ["12", "7"]
    assert [rows[i].hits for i in (2, 3, 4, 5)] == [[]] * 4
    assert [r.doc_id for r in without_benchmark(docs, items).orderBy("doc_id").collect()] == [2, 3, 4, 5]


def test_several_automata_find_the_same(spark, documents):
    items = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 14))) for i in range(40)], "item_id long, text string")
    docs = documents([(i, " ".join(f"W{j}" for j in range(i, i + 30))) for i in range(0, 60, 9)])
    whole, split = find_benchmark(docs, items), find_benchmark(docs, items, max_pattern_bytes=5000)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_rows_are_judged_by_their_own_text(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents([(1, "in Paris"), (1, "in Rome"), (None, "Paris"), (None, "Rome"), (2, None), (2, None)])
    kept = sorted((r.doc_id or 0, r.text or "") for r in without_benchmark(docs, items).collect())
    assert kept == [(0, "Rome"), (1, "in Rome"), (2, ""), (2, "")]


def test_several_automata_keep_rows_apart(spark, documents):
    items = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 14))) for i in range(40)], "item_id long, text string")
    texts = [" ".join(f"w{j}" for j in range(i, i + 12)) for i in (0, 20)]
    docs = documents([(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[0]), (None, "other"), (None, None), (None, None)])
    whole, split = find_benchmark(docs, items), find_benchmark(docs, items, max_pattern_bytes=5000)
    assert split.count() == 7
    assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(documents([]), none).count() == 0
    assert find_benchmark(documents([(1, "a b")]), none).first().n_words == 2
