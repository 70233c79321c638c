"""Reports on sends, model trials, hashtags and swings, on small rows with known results.

All posts, replies and payloads here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from streamscore.operators import reports, sends, trials
from streamscore.plans.sends import post_losses_daily
from streamscore.session import run_dir
from streamscore.sources import publishing
from tests import oracle
from tests.compare import assert_same_rows, rows_of

DAY = dt.datetime(2026, 11, 2)
SHARDS = [f"shardId-{k:012}" for k in range(4)]
SENDS = "send_id BIGINT, producer STRING, post_id STRING, sent_at TIMESTAMP, status STRING, data BINARY"
REPLIES = "request_id BIGINT, post_id STRING, model STRING, requested_at TIMESTAMP, status STRING, reply STRING"


def _at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_delivery_per_day(spark):
    rows = [
        (1, "p", "b", _at(0), "accepted", None),
        (2, "p", "b", _at(1), "failed", None),
        (3, "p", "a", _at(2), "no_answer", None),
        (4, "p", "a", _at(3), "accepted", None),
        (5, "p", "c", _at(4), "accepted", None),
        (6, "p", "c", _at(1440), "accepted", None),
        (7, "q", "c", _at(0), "failed", None),
    ]
    got = sends.delivery_per_day(spark.createDataFrame(rows, SENDS))
    assert sorted(rows_of(got)) == [
        ("p", dt.date(2026, 11, 2), 5, 2, 3, "a", 2),
        ("p", dt.date(2026, 11, 3), 1, 0, 1, "c", 1),
        ("q", dt.date(2026, 11, 2), 1, 1, 1, "c", 1),
    ]


def test_lost_posts_are_published_once(spark):
    rows = [
        (1, "p", "lost", _at(0), "failed", b"\xff\n1"),
        (2, "q", "lost", _at(1), "failed", None),
        (3, "p", "no payload", _at(0), "failed", None),
        (4, "q", "no payload", _at(1), "no_answer", None),
        (5, "p", "arrived", _at(0), "no_answer", b"x"),
        (6, "p", "retried", _at(0), "failed", b"x"),
        (7, "p", "retried", _at(1), "accepted", None),
    ]
    log = spark.createDataFrame([("arrived", 7, shard) for shard in SHARDS], "partition_key STRING, seq BIGINT, shard STRING")
    lost = sends.lost_posts(spark.createDataFrame(rows, SENDS), log)
    assert sorted(rows_of(lost)) == [
        ("lost", "p", _at(0), 2, b"\xff\n1"),
        ("no payload", "q", _at(0), 2, None),
    ]
    folder = run_dir(spark, "republish-test")
    for _ in range(2):
        sends.republish(lost, log, folder)
    published = publishing.published_log(spark, folder)
    assert rows_of(published, ["partition_key", "data", "seq"]) == [("lost", b"\xff\n1", 8)]
    assert rows_of(sends.lost_posts(spark.createDataFrame(rows, SENDS), log.unionByName(published, allowMissingColumns=True))) == [
        ("no payload", "q", _at(0), 2, None)
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_post_counts_once_in_the_first_state_that_applies(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    days, usable = {}, {}
    for r in oracle.table(root, "send_log"):
        days[r["post_id"]] = min(days.get(r["post_id"], r["sent_at"]), r["sent_at"])
    for r in oracle.table(root, "post_log"):
        obj = oracle.first_object(r["data"])
        valid = None not in (oracle.as_string(obj, "id"), oracle.as_string(obj, "text"))
        usable[r["partition_key"]] = usable.get(r["partition_key"], False) or valid
    scored = {r["partition_key"] for r in oracle.table(root, "scored_log")}
    answered = {r["post_id"] for r in oracle.table(root, "model_replies") if r["status"] == "ok"}
    expected = {}
    for post, first in days.items():
        row = expected.setdefault(first.date(), dict.fromkeys(["posts", *sends.STATES], 0))
        row["posts"] += 1
        state = ("lost" if post not in usable else "unusable" if not usable[post] else
                 "scored" if post in scored else "answered" if post in answered else "unscored")
        row[state] += 1
    assert_same_rows(post_losses_daily(spark, root), [{"day": day, **row} for day, row in expected.items()])


def _trial(spark):
    rows = [
        (1, "x", "a", _at(59), "ok", " 1\nand so on"),
        (2, "x", "b", _at(60), "ok", "3"),
        (3, "x", "c", _at(61), "ok", "positive"),
        (4, "y", "a", _at(10), "ok", "9"),
        (5, "y", "a", _at(11), "ok", "2"),
        (6, "y", "a", _at(12), "error", None),
        (7, "y", "b", _at(10), "ok", "5"),
        (8, "y", "c", _at(10), "ok", "4"),
        (9, "z", "b", _at(10), "ok", "4"),
    ]
    return trials.latest_scores(spark.createDataFrame(rows, REPLIES))


def test_score_drift(spark):
    assert sorted(rows_of(trials.score_drift(_trial(spark)))) == [
        (DAY, "a", "b", 2, 1.5, 4.0, 2.5),
        (DAY, "a", "c", 1, 2.0, 4.0, 2.0),
        (DAY, "b", "c", 1, 5.0, 4.0, 1.0),
    ]


def test_calibration(spark):
    fits = trials.fit_to_model(_trial(spark), "b")  # b = 2a + 1; c has one score only
    rows = [(i, "x", m, DAY, "ok", r) for i, (m, r) in enumerate([("a", "4"), ("b", "4"), ("c", "4"), ("a", "junk"), ("new", "0")])]
    got = trials.calibrate(spark.createDataFrame(rows, REPLIES), fits, "b").orderBy("request_id").collect()
    assert [(r.request_id, r.score) for r in got] == [(0, 4.0), (1, 4.0), (2, 4.0), (4, 0.0)]
    assert [r.calibrated for r in got] == [pytest.approx(9.0), 4.0, None, None]


def test_hashtags(spark):
    rows = [
        ("1", 1, "s", _at(0), "#old", 9.0),
        ("1", 2, "s", _at(1), "#Up ##up a#no #", 1.0),
        ("2", 3, "s", _at(1), "(#ÜBER_1), #up!", None),
        ("3", 4, "s", _at(1), "#über_1", float("nan")),
        ("4", 5, "s", _at(1), None, 5.0),
        (None, 6, "s", _at(1), "#up", 5.0),
    ]
    events = spark.createDataFrame(rows, "id STRING, seq BIGINT, shard STRING, proc_time TIMESTAMP, text STRING, sentiment DOUBLE")
    got = {r.hashtag: (r.day, r.posts, str(r.avg_sentiment)) for r in reports.hashtag_average(events).collect()}
    assert got == {"#up": (DAY.date(), 2, "1.0"), "#über_1": (DAY.date(), 2, "nan")}


def test_swings(spark):
    rows = [(_at(60 * h), float(h % 2)) for h in range(12)] + [(_at(60 * 13), 9.0), (_at(60 * 13), 42.0), (_at(60 * 60), 1.0)]
    got = reports.swings(spark.createDataFrame(rows, "proc_time TIMESTAMP, sentiment DOUBLE")).collect()
    assert [(r.hour, r.avg_sentiment, r.baseline_avg, r.alert) for r in got] == [(_at(60 * 13), 9.0, 0.5, True)]
    assert got[0].baseline_sd == pytest.approx((12 * 0.25 / 11) ** 0.5)
