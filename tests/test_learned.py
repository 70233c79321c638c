"""Scoring with what a model trial taught."""

import os

import pytest

from streamscore.operators import learned
from streamscore.plans.learned import score_posts_learned
from streamscore.session import run_dir
from tests import oracle


def test_error_on_held_out_posts_is_small_and_reported(spark, sf001):
    report = run_dir(spark, "learned-test")
    scores = {r.id: r.score for r in score_posts_learned(spark, sf001, report).collect()}
    records = [r for r in oracle.post_records(sf001) if oracle.is_valid(r)]
    assert scores.keys() == {r["id"] for r in records}
    assert all(-10 <= s <= 10 for s in scores.values())
    found = spark.read.json(report).first()
    assert found.posts >= 100 and found.error <= 0.7 * found.spread


def test_odd_posts_get_a_score_and_equal_texts_the_same(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert all(-10 <= r.score <= 10 for r in score_posts_learned(spark, folder).collect())
    lessons = spark.createDataFrame([("good good", 9.0), ("bad", -9.0), ("", 0.0)], "text string, label double")
    texts = spark.createDataFrame([(t,) for t in ("good", "Good!", "bad", "", "…", "new")], "text string")
    got = {r.text: r.score for r in learned.with_learned_scores(texts, learned.learn_scorer(lessons, 0.01)).collect()}
    assert got["good"] == got["Good!"] == pytest.approx(9, abs=0.5) and got[""] == got["…"] == got["new"]


def test_labels_are_means_of_scores_on_the_scale(spark):
    rows = [("a", "ok", " 4\nx"), ("a", "ok", "7"), ("a", "ok", "42"), ("a", "error", None), ("b", "ok", "good"), ("c", "ok", "-10")]
    labels = learned.mean_scores(spark.createDataFrame(rows, "post_id string, status string, reply string"))
    assert {tuple(r) for r in labels.collect()} == {("a", 5.5), ("c", -10.0)}
