import json
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamscore.llm import token_alignment as alignment
from streamscore.llm.vocabularies import token_bytes, vocabulary_file

#: Made up for these tests.
ODD = [
    None, "", " ", "\n", "The cat sat.", "The cat sat on  the mat.\r\n\tx", "<|endoftext|> <s>x</s><unk> <0x0A>",
    "a ▁ lower block", "▁", "é é ﬁ", "日本語 тест", "\U0001f600\U0001f468‍\U0001f469 ok", "a\x00b\x1c\x85",
    "%" * 4001, "ab" * 3000, "The cat sat on the mat. " * 400, " " * 333,
]


@pytest.fixture(scope="module")
def files():
    return Path(vocabulary_file("byte_bpe_50k.json")).read_text(), Path(vocabulary_file("piece_bpe_32k.model")).read_bytes()


class Plain:
    """The same alignment token by token, with the tokenizers' own libraries."""

    def __init__(self, definition, model):
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True

    def groups(self, text):
        if not text:
            return []
        encoded = self.a.encode(" " + text, add_special_tokens=False)
        sides = [[(i, token_bytes(t)) for i, t in zip(encoded.ids, encoded.tokens)], []]
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            sides[1].append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            return []
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        found = [([], []) for _ in cuts]
        for k, side in enumerate(sides):
            for (i, _), end in zip(side, ends[k]):
                found[np.searchsorted(cuts, end)][k].append(i)
        return found

    def rows(self, docs):
        aligned = {doc: self.groups(text) for doc, text in docs}
        links = {doc: [(x, y) for a, b in groups for x in a for y in b] for doc, groups in aligned.items()}
        n = Counter(pair for found in links.values() for pair in set(found))
        most = Counter()
        for (x, _), k in n.items():
            most[x] = max(most[x], k)
        for doc, groups in aligned.items():
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            yield (
                doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links[doc]),
                sum(n[p] == most[p[0]] for p in links[doc]), sum(n[p] for p in links[doc]),
                text and sha256(text.encode()).hexdigest(),
            )


def _result(aligned, files, **options):
    aligned = aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).persist()
    counts = alignment.pair_counts(aligned, 32000).persist()
    found = alignment.with_pair_counts(aligned, counts, **options)
    return {tuple(r) for r in found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()}


@pytest.mark.parametrize("max_pairs", [alignment.MAX_PAIRS, 50])
def test_alignment_equals_the_plain_one(spark, documents, files, max_pairs):
    rows = list(enumerate(ODD))
    docs = documents(rows).withColumn("pairs", F.lit("clash"))
    assert _result(alignment.align(docs, *files), files, max_pairs=max_pairs) == set(Plain(*files).rows(rows))


def test_query_equals_the_plain_alignment(spark, tiny, files):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    assert {tuple(r) for r in alignment.aligned_documents(spark, tiny).collect()} == set(Plain(*files).rows(docs))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_all_common_values_are_found(a, b, both):
    a, b = (np.array(sorted({0, 61} | x | both)) for x in (a, b))
    cuts = alignment.common_cuts(a, b, np.array([[0, 0], [len(a) - 1, len(b) - 1]]))
    assert a[cuts[:, 0]].tolist() == b[cuts[:, 1]].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_copies_missing_ids_and_no_documents(spark, documents, files):
    rows = alignment.align(documents([(1, "one two"), (1, "one two"), (None, "one two"), (None, None)]), *files)
    counts = alignment.pair_counts(rows, 32000)
    assert {r.n for r in counts.collect()} == {3}
    assert sorted((r.doc_id or 0, r.n_groups, r.count_sum) for r in alignment.with_pair_counts(rows, counts).collect()) == [
        (0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)
    ]
    none = alignment.align(documents([]), *files)
    assert alignment.with_pair_counts(none, alignment.pair_counts(none, 32000)).collect() == []


def test_ids_of_byte_level_tokens_follow_their_merges(files):
    model = json.loads(files[0])["model"]
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    assert merged == sorted(merged)  # so ids can serve as ranks
