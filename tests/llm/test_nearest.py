import math
import os
import random

import pytest
from pyspark.sql import functions as F

from streamscore.llm import nearest


def _brute(vectors, k=20):
    out = set()
    for q, a in vectors.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q and len(a) == len(b))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_embeddings_against_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    vectors = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors[r.vec_id] = [math.floor(64 * x) for x in r.embedding]
    assert set(map(tuple, nearest.nearest_embeddings(spark, folder).collect())) == _brute(vectors)


def test_many_blocks_ties_and_mixed_lengths(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 50)
    rng = random.Random(1)
    vectors = {i: [rng.randint(-3, 3) for _ in range(rng.choice([9, 9, 9, 2, 0]))] for i in range(300)}
    vectors |= {i: [1] * 9 for i in range(300, 500)}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = nearest.search(table, F.col("id") % 20 == 0, k=20).collect()
    assert {(r.query_id, r.rank, r.id, r.score) for r in got} == _brute(vectors)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(20, [1]), (1, [2])], "id long, vector array<long>")
    got = nearest.search(table, F.col("id") % 20 == 0)
    assert [tuple(r) for r in got.collect()] == [(20, 1, 1, 2)]
    assert nearest.search(table.limit(0), F.col("id") % 20 == 0).count() == 0
