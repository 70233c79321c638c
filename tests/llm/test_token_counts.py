import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamscore.llm import token_counts, vocabularies

#: Made up for these tests.
ODD = [
    None, "", " ", "\n\n\t ", "The cat sat on the mat.", "THE  CAT  \n sat", "it's we'll 'tis x's",
    "a<|endoftext|>b <|startoftext|>", "<|endoftext|><|endoftext|>", "é ́ ΣΣ İ", "\x1c\x1d\x85  x　y",
    "日本語 тест 12345 !!??", "\U0001f600" * 9, "՘࢏%% ՘", "%" * 5000, "word " * 30000, "x" * 100000,
]


def _definition(name):
    with open(vocabularies.vocabulary_file(name)) as file:
        return file.read()


def _plain(definition, text):
    return len(vocabularies.tokenizer(definition).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_those_of_the_tokenizer(spark, documents, name):
    definition = _definition(name)
    docs = documents(list(enumerate(ODD)) + [(None, "no id"), (1, ""), (4, ODD[4])]).withColumn("n_tokens", F.lit("clash"))
    rows = token_counts.with_token_counts(docs, definition).collect()
    assert len(rows) == len(ODD) + 3 and rows[0].asDict().keys() == set(docs.columns)
    assert {r.text: r.n_tokens for r in rows} == {t: _plain(definition, t) for t in [*ODD, "no id"]}


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" \n\r\t aAbt'slLé́%1<|>_ß日"), max_size=30))
@example("a \n  b\n ")
def test_cutting_at_white_space_changes_nothing(text):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = _definition(name)
        assert token_counts._Lengths(definition, {}).of(text) == _plain(definition, text)


def test_a_full_cache_is_emptied(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED", 3)
    definition = _definition("word_bpe_49k.json")
    lengths = token_counts._Lengths(definition, {" the": 1})
    text = " ".join(f"the word{i}" for i in range(20))
    assert lengths.of(text) == _plain(definition, text) and len(lengths) <= 5 and lengths[" the"] == 1


def test_query(spark, tiny):
    rows = token_counts.document_token_counts(spark, tiny).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    definition = _definition("word_bpe_49k.json")
    assert {tuple(r) for r in rows} == {
        (i, len((t or "").encode()), _plain(definition, t), _plain(definition, t) > 2048) for i, t in texts.items()
    }


def test_no_documents(spark, documents):
    assert token_counts.with_token_counts(documents([]), _definition("word_bpe_49k.json")).collect() == []
