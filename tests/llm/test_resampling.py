import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from streamscore.llm import resampling

#: Made up for these tests.
TEXTS = [
    None, "", " .,! ", "One", "one TWO", "a b c a b c", "É é\x00x ß9", "line\nline\r\nline", "日本 語", "a-b_c'd",
    *(" ".join(f"w{(i * j) % 7}" for j in range(15 + i)) for i in range(60)), "the cat sat " * 3000,
]
TARGET = ["the cat sat on w3", "w1 w2 w3", None, ""]


def _features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % 10000 for g in grams]


def _plain(rows, target, percent):
    """The same draw, one document after the other."""
    s = Counter(b for _, t in rows for b in _features(t)[1])
    t = Counter(b for x in target for b in _features(x)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    found, eligible = {}, []
    for doc, text in rows:
        n_words, buckets = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in buckets)
        h = int(sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc] = [len(buckets), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        found[doc][3] = rank
    return {(doc, *row) for doc, row in found.items()}


@pytest.mark.parametrize("percent", [0, 5, 50, 100])
def test_draw_equals_the_plain_one(spark, documents, percent):
    rows = list(enumerate(TEXTS))
    docs = documents(rows).withColumn("score", F.lit("clash"))
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, percent=percent).drop("n_words").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _plain(rows, TARGET, percent)


def test_query_equals_the_plain_draw(spark, tiny):
    docs, target = (spark.read.parquet(f"{tiny}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    got = resampling.documents_like_benchmark(spark, tiny).collect()
    assert {tuple(r) for r in got} == _plain([(r.doc_id, r.text) for r in docs], [r.text for r in target], 5)


def test_no_ngram_reaches_into_the_next_text():
    texts = [(t or "").encode() for t in TEXTS]
    buckets, owners, n_words = resampling.hashed_ngrams(texts)
    assert [(n, sorted(buckets[owners == i])) for i, n in enumerate(n_words)] == [
        (n, sorted(found)) for n, found in map(_features, TEXTS)
    ]


def test_equal_scores_missing_ids_and_empty_tables(spark, documents):
    target = spark.createDataFrame([], "text string")
    text = "same words again " * 10
    rows = resampling.resample(documents([(1, text), (1, text), (None, text), (2, "short")]), target, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3] and len({r.weight for r in rows if r["rank"]}) == 1
    assert resampling.resample(documents([]), target).collect() == []
