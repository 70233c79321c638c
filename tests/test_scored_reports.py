import datetime as dt
import math
from collections import defaultdict

import pytest

from streamscore.plans import scored as plans
from tests import oracle
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def events(root):
    return oracle.scored_events(root)


def test_window_avg_minute(spark, root, events):
    assert_same_rows(plans.window_avg_minute(spark, root), oracle.window_rows(events, 60))


def test_window_avg_hour(spark, root, events):
    assert_same_rows(plans.window_avg_hour(spark, root), oracle.window_rows(events, 3600))


def test_window_avg_by_post_time(spark, root):
    rows = []
    for r in oracle.distinct_records(oracle.table(root, "scored_log")):
        obj = oracle.first_object(r["data"])
        t = oracle.parse_post(oracle.as_string(obj, "timestamp"))
        if t is not None:
            rows.append({"post_time": t, "sentiment": oracle.as_number(obj, "sentiment")})
    expected = oracle.window_rows(rows, 60, "post_time")
    assert_same_rows(plans.window_avg_by_post_time(spark, root), expected)


def _nan_max(vals):
    return math.nan if any(math.isnan(v) for v in vals) else max(vals)


def _nan_min(vals):
    nums = [v for v in vals if not math.isnan(v)]
    return min(nums) if nums else math.nan


def test_window_count_and_avg(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        groups[oracle.epoch_window(e["proc_time"], 60)[0]].append(e["sentiment"])
    expected = []
    for lo, vals in groups.items():
        scored = [v for v in vals if v is not None]
        expected.append(
            {
                "window_start": lo,
                "n_records": len(vals),
                "n_scored": len(scored),
                "avg_sentiment": oracle.mean(vals),
                "min_sentiment": _nan_min(scored) if scored else None,
                "max_sentiment": _nan_max(scored) if scored else None,
            }
        )
    assert_same_rows(plans.window_count_and_avg(spark, root), expected)


def test_daily_sentiment(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        groups[e["proc_time"].date()].append(e["sentiment"])
    expected = [
        {"day": d, "n_records": len(v), "avg_sentiment": oracle.mean(v)} for d, v in groups.items()
    ]
    assert_same_rows(plans.daily_sentiment(spark, root), expected)


def _bucket(s):
    if s is None:
        return "null"
    if math.isnan(s):
        return "nan"
    if -10 <= s < 10:
        return str(math.floor(s))
    if s == 10:
        return "10"
    return "out_of_range"


def test_sentiment_histogram_daily(spark, root, events):
    counts = defaultdict(int)
    for e in events:
        counts[(e["proc_time"].date(), _bucket(e["sentiment"]))] += 1
    expected = [{"day": d, "bucket": b, "n": n} for (d, b), n in counts.items()]
    assert_same_rows(plans.sentiment_histogram_daily(spark, root), expected)


def test_top_negative_posts_hourly(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        s = e["sentiment"]
        if s is None or math.isnan(s):
            continue
        hour = e["proc_time"].replace(minute=0, second=0, microsecond=0)
        groups[hour].append(e)
    expected = []
    for hour, recs in groups.items():
        recs.sort(key=lambda e: (e["sentiment"], e["id"] is None, e["id"] or "", e["seq"], e["shard"]))
        for rank, e in enumerate(recs[:3], 1):
            expected.append(
                {"hour": hour, "rank": rank, "seq": e["seq"], "id": e["id"],
                 "sentiment": e["sentiment"], "text": e["text"]}
            )
    assert_same_rows(plans.top_negative_posts_hourly(spark, root), expected)


def test_fallback_share_by_window(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        if e["sentiment"] is not None:
            groups[oracle.epoch_window(e["proc_time"], 60)[0]].append(e["sentiment"])
    expected = []
    for lo, vals in groups.items():
        zeros = sum(1 for v in vals if v == 0.0)
        expected.append(
            {"window_start": lo, "n_scored": len(vals), "n_zero": zeros, "zero_share": zeros / len(vals)}
        )
    assert_same_rows(plans.fallback_share_by_window(spark, root), expected)


def test_out_of_range_scores(spark, root):
    expected = []
    for r in oracle.distinct_records(oracle.table(root, "scored_log")):
        obj = oracle.first_object(r["data"])
        s = oracle.as_number(obj, "sentiment")
        if s is not None and (math.isnan(s) or math.isinf(s) or s < -10 or s > 10):
            expected.append(
                {"seq": r["seq"], "id": oracle.as_string(obj, "id"), "sentiment": s,
                 "processed_timestamp": oracle.as_string(obj, "processed_timestamp")}
            )
    assert expected
    assert_same_rows(plans.out_of_range_scores(spark, root), expected)


def test_scoring_lag_by_hour(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        post = oracle.parse_post(e["timestamp"])
        if post is None:
            continue
        hour = e["proc_time"].replace(minute=0, second=0, microsecond=0)
        groups[hour].append((e["proc_time"] - post).total_seconds())
    expected = [
        {"hour": h, "n": len(v), "avg_lag_s": sum(v) / len(v), "max_lag_s": max(v)}
        for h, v in groups.items()
    ]
    assert_same_rows(plans.scoring_lag_by_hour(spark, root), expected)


def test_sliding_window_avg(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        lo = oracle.epoch_window(e["proc_time"], 60)[0]
        for k in range(5):
            start = lo - dt.timedelta(seconds=60 * k)
            groups[start].append(e["sentiment"])
    expected = [
        {"window_start": s, "window_end": s + dt.timedelta(seconds=300), "n_records": len(v),
         "avg_sentiment": oracle.mean(v)}
        for s, v in groups.items()
    ]
    assert_same_rows(plans.sliding_window_avg(spark, root), expected)


def test_approx_distinct_posts_hourly(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        groups[e["proc_time"].replace(minute=0, second=0, microsecond=0)].append(e["id"])
    got = {r["hour"].replace(tzinfo=None): r for r in plans.approx_distinct_posts_hourly(spark, root).collect()}
    assert len(got) == len(groups)
    good = 0
    for hour, ids in groups.items():
        row = got[hour.replace(tzinfo=None)]
        assert row["records"] == len(ids)
        exact = len({i for i in ids if i is not None})
        good += abs(row["distinct_ids"] - exact) <= 0.05 * exact
    assert good >= 0.95 * len(groups)


def test_approx_sentiment_quantiles_hourly(spark, root, events):
    groups = defaultdict(list)
    for e in events:
        s = e["sentiment"]
        if s is not None and not math.isnan(s):
            groups[e["proc_time"].replace(minute=0, second=0, microsecond=0)].append(s)
    got = {r["hour"].replace(tzinfo=None): r for r in plans.approx_sentiment_quantiles_hourly(spark, root).collect()}
    assert len(got) == len(groups)
    for hour, vals in groups.items():
        row = got[hour.replace(tzinfo=None)]
        vals.sort()
        n = len(vals)
        assert row["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_event_time(spark, root):
    expected = []
    for r in oracle.distinct_records(oracle.table(root, "scored_log")):
        obj = oracle.first_object(r["data"])
        p = oracle.as_string(obj, "processed_timestamp")
        expected.append({"seq": r["seq"], "processed_timestamp": p, "proc_time": oracle.parse_processed(p)})
    assert_same_rows(plans.event_time(spark, root), expected)


def test_decode_scored_payloads(spark, root):
    expected = []
    for r in oracle.table(root, "scored_log"):
        obj = oracle.first_object(r["data"])
        row = {"seq": r["seq"], "sentiment": oracle.as_number(obj, "sentiment")}
        for f in ("id", "timestamp", "text", "processed_timestamp"):
            row[f] = oracle.as_string(obj, f)
        expected.append(row)
    assert_same_rows(plans.decode_scored_payloads(spark, root), expected)
