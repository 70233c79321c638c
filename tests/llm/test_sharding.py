import os
import random
import zlib
from collections import defaultdict

import pytest

from streamscore.llm.sharding import document_shards, shard_documents


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shards_are_even_and_keep_equal_texts_together(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[raw].add(r.shard)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_text_larger_than_a_shard_is_spread(documents):
    rng = random.Random(3)
    rows = [(i, "same text " * 20) for i in range(600)] + [(600 + i, f"{rng.random()} " * 9) for i in range(600)]
    got = shard_documents(documents(rows), shards=5).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += len(r.text) + 1
    assert len(got) == 1200 and len(sizes) == 5
    assert max(sizes.values()) < 1.3 * min(sizes.values())


def test_target_size_and_odd_rows(documents):
    rows = [(i, f"text {i}", None, None, None) for i in range(100)] + [(7, "text 7"), (8, None), (9, ""), (9, None)]
    docs = documents(rows).withColumnRenamed("n_chars", "shard")
    got = shard_documents(docs, target_bytes=250).collect()
    assert len(got) == 104 and {r.shard for r in got} == {0, 1, 2, 3}
    assert shard_documents(documents([])).count() == 0
    assert shard_documents(documents([(1, None)])).count() == 1
