import datetime as dt
from collections import defaultdict

import pytest

from streamscore.plans import streams as plans
from tests import oracle
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _closed(rows, events, seconds, time_key="proc_time"):
    top = max(e[time_key] for e in events) - dt.timedelta(seconds=30)
    limit = top.astimezone(UTC).replace(tzinfo=None)
    return [r for r in rows if dt.datetime.strptime(r["window_end"], "%Y-%m-%d %H:%M:%S") <= limit]


def test_stream_read_earliest(spark, root):
    expected = oracle.distinct_records(oracle.table(root, "post_log"))
    assert_same_rows(plans.stream_read_earliest(spark, root), expected, ["seq", "shard", "arrival_ts", "data"])


def test_stream_read_latest(spark, root):
    start = dt.datetime(2026, 11, 5, tzinfo=UTC)
    expected = [r for r in oracle.distinct_records(oracle.table(root, "post_log")) if r["arrival_ts"] > start]
    assert_same_rows(plans.stream_read_latest(spark, root), expected, ["seq", "shard", "arrival_ts", "data"])


def test_score_post_stream(spark, root):
    expected = []
    for r in oracle.post_records(root):
        if oracle.is_valid(r):
            expected.append({"id": r["id"], "timestamp": r["timestamp"], "text": r["text"],
                             "sentiment": oracle.stand_in_score(r["text"])})
    got = plans.score_post_stream(spark, root)
    assert_same_rows(got, expected, ["id", "timestamp", "text", "sentiment"])
    stamps = [r[0] for r in got.select("processed_timestamp").collect()]
    assert all(oracle.parse_processed(s) is not None and s.endswith("Z") for s in stamps)


def test_score_post_stream_from_latest(spark, root):
    start = dt.datetime(2026, 11, 5, tzinfo=UTC)
    expected = []
    for r in oracle.post_records(root):
        if oracle.is_valid(r) and r["arrival_ts"] > start:
            expected.append({"id": r["id"], "timestamp": r["timestamp"], "text": r["text"],
                             "sentiment": oracle.stand_in_score(r["text"])})
    assert_same_rows(plans.score_post_stream_from_latest(spark, root), expected, ["id", "timestamp", "text", "sentiment"])


@pytest.mark.parametrize("seconds", [60, 3600])
def test_window_sentiment_stream(spark, root, seconds):
    events = oracle.scored_events(root)
    expected = _closed(oracle.window_rows(events, seconds), events, seconds)
    fn = plans.window_sentiment_stream if seconds == 60 else plans.window_sentiment_stream_hourly
    assert_same_rows(fn(spark, root), expected, ["avg_sentiment", "date", "window_start", "window_end"])


def test_late_scored_records(spark, root):
    rows = []
    for r in oracle.distinct_records(oracle.table(root, "scored_log")):
        obj = oracle.first_object(r["data"])
        t = oracle.parse_processed(oracle.as_string(obj, "processed_timestamp"))
        if t is not None:
            rows.append({**r, "id": oracle.as_string(obj, "id"), "t": t})
    rows.sort(key=lambda r: (r["arrival_ts"], r["seq"], r["shard"]))
    expected = []
    top = None
    for r in rows:
        if top is not None:
            w = top - dt.timedelta(seconds=30)
            end = oracle.epoch_window(r["t"], 60)[1]
            if end <= w:
                expected.append({"seq": r["seq"], "id": r["id"], "event_time": r["t"],
                                 "arrival_ts": r["arrival_ts"], "watermark": w})
        top = r["t"] if top is None else max(top, r["t"])
    assert expected
    assert_same_rows(plans.late_scored_records(spark, root), expected)


def test_stream_dedup_posts(spark, root):
    best = {}
    for r in oracle.post_rows(root):
        if oracle.is_valid(r):
            k = (r["arrival_ts"], r["seq"])
            if r["id"] not in best or k < (best[r["id"]]["arrival_ts"], best[r["id"]]["seq"]):
                best[r["id"]] = r
    assert_same_rows(plans.stream_dedup_posts(spark, root), list(best.values()),
                     ["seq", "id", "timestamp", "text", "arrival_ts"])


def test_stream_window_avg_dedup(spark, root):
    best = {}
    for e in oracle.scored_events(root):
        if e["id"] is None:
            continue
        k = (e["proc_time"], e["seq"])
        if e["id"] not in best or k < (best[e["id"]]["proc_time"], best[e["id"]]["seq"]):
            best[e["id"]] = e
    kept = list(best.values())
    expected = _closed(oracle.window_rows(kept, 60), kept, 60)
    assert_same_rows(plans.stream_window_avg_dedup(spark, root), expected,
                     ["avg_sentiment", "date", "window_start", "window_end"])


def test_stream_post_volume(spark, root):
    recs = oracle.post_records(root)
    top = max(r["arrival_ts"] for r in recs) - dt.timedelta(seconds=30)
    counts = defaultdict(lambda: [0, 0])
    for r in recs:
        lo, hi = oracle.epoch_window(r["arrival_ts"], 60)
        if hi <= top:
            counts[lo][0] += 1
            counts[lo][1] += oracle.is_valid(r)
    expected = [{"window_start": k, "records": a, "valid": b} for k, (a, b) in counts.items()]
    assert_same_rows(plans.stream_post_volume(spark, root), expected)


@pytest.mark.parametrize("name", ["post_log", "scored_log"])
def test_archive_streams(spark, root, name):
    expected = [{"line": r["data"].decode("utf-8", "replace")} for r in oracle.distinct_records(oracle.table(root, name))]
    fn = plans.archive_post_stream if name == "post_log" else plans.archive_scored_stream
    assert_same_rows(fn(spark, root), expected)


def test_sentiment_end_to_end(spark, root):
    events = []
    for r in oracle.post_records(root):
        if oracle.is_valid(r):
            t = r["arrival_ts"].replace(microsecond=0)
            events.append({"proc_time": t, "sentiment": oracle.stand_in_score(r["text"])})
    expected = _closed(oracle.window_rows(events, 60), events, 60)
    assert_same_rows(plans.sentiment_end_to_end(spark, root), expected,
                     ["avg_sentiment", "date", "window_start", "window_end"])


def test_live_pipeline_scores_every_valid_post(spark, sf001):
    got = plans.live_end_to_end_stream(spark, sf001, interval="1 second")
    want = sorted(oracle.stand_in_score(r["text"]) for r in oracle.post_records(sf001) if oracle.is_valid(r))
    assert sorted(r["sentiment"] for r in got.collect()) == want


def test_window_sink_layout(spark, tiny):
    files = plans.window_sentiment_stream(spark, tiny).inputFiles()
    assert files
    assert all("/date=" in f and f.endswith(".json") for f in files)
    root = files[0].split("/date=")[0].removeprefix("file:")
    import os

    assert os.path.isdir(os.path.join(root, "_spark_metadata"))
