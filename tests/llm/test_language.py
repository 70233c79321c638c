import random

from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from streamscore.llm.language import document_languages, keep_identified, language_of, learn_profiles

WORDS = {
    "en": "the and of that with this from have which their there would about people water".split(),
    "de": "der und die das nicht mit auch eine werden wird haben durch zwischen schon wasser".split(),
}


def _texts(seed, n):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(WORDS[lang], k=30))) for lang in WORDS for _ in range(n)]


def test_tells_languages_of_new_texts_apart(documents):
    known = documents([(i, t, lang, "web", 1) for i, (lang, t) in enumerate(_texts(1, 20))])
    profiles = learn_profiles(known)
    new = documents([(i, t, lang, "web", 1) for i, (lang, t) in enumerate(_texts(2, 10))])
    rows = new.select("lang", language_of("text", profiles).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in rows)


def test_odd_texts(documents):
    profiles = learn_profiles(documents([(i, t, lang, None, 1) for i, (lang, t) in enumerate(_texts(1, 5))]))
    odd = documents([(1, None), (2, ""), (3, "12 + ½ = ?"), (4, "x"), (5, "the water " * 50_000), (5, "ДА")])
    got = {(r.doc_id, r.text and r.text[:2]): r.found for r in odd.withColumn("found", language_of("text", profiles)).collect()}
    assert [got[k].lang for k in ((1, None), (2, ""), (3, "12"))] == ["und"] * 3
    assert got[(5, "th")].lang == "en"
    assert all(0 <= f.score <= 1 for f in got.values())
    kept = keep_identified(odd, profiles)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]


def test_nothing_to_learn_from(documents):
    assert learn_profiles(documents([])) == {}
    assert learn_profiles(documents([(1, "text", None, None, None)])) == {}
    row = documents([(1, "text")]).select(language_of("text", {}).alias("f")).first()
    assert row.f.lang == "und"


def test_a_corpus_without_labels_keeps_its_documents(spark, documents):
    rows = [(1, "the water"), (2, "ДА"), (None, "x"), (3, None), (4, ""), (5, "12 + ½ = ?")]
    docs = documents([(i, t, None, "web", 1) for i, t in rows])
    kept = identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"the water", "ДА", "x"}


def test_documents_without_a_label_get_their_language(spark, documents):
    known = [(i, t, lang, "web", 1) for i, (lang, t) in enumerate(_texts(1, 20))]
    new = [(100 + i, t, None, "web", 1) for i, (_, t) in enumerate(_texts(2, 5))]
    kept = {r.doc_id: r.lang for r in identify_language(spark, documents(known + new), "").collect()}
    assert kept == {r[0]: r[2] for r in known} | {100 + i: lang for i, (lang, _) in enumerate(_texts(2, 5))}


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.97


def test_profiles_come_from_the_documents_with_the_least_hashes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    ids = sorted(docs.selectExpr("lang", "xxhash64(doc_id)", "doc_id").collect())
    chosen = [r.doc_id for name in {r.lang for r in ids} for r in [r for r in ids if r.lang == name][:7]]
    assert learn_profiles(docs, per_language=7) == learn_profiles(docs.where(docs.doc_id.isin(chosen)))
