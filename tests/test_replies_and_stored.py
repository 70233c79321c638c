import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from streamscore.plans import replies as rplans
from streamscore.plans import stored as splans
from tests import oracle
from tests.compare import assert_same_rows, rows_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _hour(t):
    return t.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def test_model_reply_health(spark, root):
    groups = defaultdict(list)
    for r in oracle.table(root, "model_replies"):
        groups[(r["model"], _hour(r["requested_at"]))].append(r)
    expected = []
    for (m, h), rs in groups.items():
        lat = [r["latency_ms"] for r in rs if r["latency_ms"] is not None]
        st = Counter(r["status"] for r in rs)
        expected.append({
            "model": m, "hour": h, "requests": len(rs), "ok": st["ok"], "errors": st["error"],
            "timeouts": st["timeout"], "rate_limited": st["rate_limited"],
            "avg_latency_ms": sum(lat) / len(lat) if lat else None, "max_latency_ms": max(lat) if lat else None,
        })
    assert_same_rows(rplans.model_reply_health(spark, root), expected)


def test_parse_score(spark, root):
    expected = [{"request_id": r["request_id"], "score": oracle.parse_score(r["reply"])}
                for r in oracle.table(root, "model_replies")]
    assert_same_rows(rplans.parse_score(spark, root), expected)


def test_parse_score_edge_cases():
    # Made-up model replies, most of them malformed on purpose.
    cases = {"7.5": 7.5, "+3": 3.0, ".5": 0.5, "5.": 5.0, "1e1": 10.0, "42": 42.0, " 7.5\nmore": 7.5,
             "7/10": 0.0, "8.5.": 0.0, "": 0.0, "−3": 0.0, "1d": 0.0, "0x1p3": 0.0, "1_0": 0.0,
             "٣": 0.0, "nan": 0.0, "inf": 0.0, "1e999": 0.0, "　-2\t": -2.0, None: 0.0}
    for reply, want in cases.items():
        assert oracle.parse_score(reply) == want, reply


def test_parse_score_in_spark(spark):
    from streamscore.functions import parse_score

    # Made-up model replies, most of them malformed on purpose.
    replies = [" 7.5\nmore", "8.5.", "1d", "0x1p3", "1_0", "٣", "nan", "inf", "1e999", "−3",
               "4,5", "Score: 6", "　-2\t", ".5", "5.", "+3", None, ""]
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    got = [r[0] for r in df.select(parse_score("reply")).collect()]
    assert got == [oracle.parse_score(r) for r in replies]


def test_reply_parse_failures(spark, root):
    counts = Counter()
    for r in oracle.table(root, "model_replies"):
        if r["status"] == "ok":
            reply = r["reply"]
            if reply is None or oracle.parse_score(reply, None) is None:
                counts[reply] += 1
    expected = [{"reply": k, "n": n} for k, n in counts.items()]
    assert_same_rows(rplans.reply_parse_failures(spark, root), expected)


def test_score_from_recorded_replies(spark, root):
    posts = {}
    for r in oracle.post_records(root):
        if oracle.is_valid(r):
            posts[r["id"]] = r
    by_post = defaultdict(list)
    for r in oracle.table(root, "model_replies"):
        by_post[r["post_id"]].append(r)
    expected = []
    for pid, rs in by_post.items():
        if pid not in posts:
            continue
        best = max(rs, key=lambda r: (r["status"] == "ok", r["attempt"], r["request_id"]))
        done = best["requested_at"] + dt.timedelta(milliseconds=best["latency_ms"] or 0)
        expected.append({
            "id": pid, "timestamp": posts[pid]["timestamp"], "text": posts[pid]["text"],
            "sentiment": oracle.parse_score(best["reply"]),
            "processed_timestamp": done.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        })
    assert expected
    assert_same_rows(rplans.score_from_recorded_replies(spark, root), expected)


def _windows(root):
    return oracle.table(root, "window_log")


def _key(r):
    a = r["avg_sentiment"]
    return (None if a is None else ("NaN" if math.isnan(a) else a), r["date"], r["window_start"], r["window_end"])


def test_compact_window_log(spark, root):
    seen = {}
    for r in _windows(root):
        seen.setdefault(_key(r), r)
    assert_same_rows(splans.compact_window_log(spark, root), list(seen.values()),
                     ["avg_sentiment", "date", "window_start", "window_end"])


def test_window_length_audit(spark, root):
    expected = []
    for r in _windows(root):
        s = oracle.parse_processed(r["window_start"])
        e = oracle.parse_processed(r["window_end"])
        length = None if s is None or e is None else int((e - s).total_seconds())
        if length != 60:
            expected.append({**r, "length_s": length})
    assert expected
    assert_same_rows(splans.window_length_audit(spark, root), expected)


def test_window_gaps(spark, root):
    starts = set()
    for r in _windows(root):
        s = oracle.parse_processed(r["window_start"])
        e = oracle.parse_processed(r["window_end"])
        if s and e and (e - s).total_seconds() == 60:
            starts.add(s)
    ordered = sorted(starts)
    expected = []
    for a, b in zip(ordered, ordered[1:]):
        if (b - a).total_seconds() > 60:
            expected.append({"gap_start": a + dt.timedelta(seconds=60), "gap_end": b,
                             "missing_minutes": int((b - a).total_seconds() // 60 - 1)})
    assert expected
    assert_same_rows(splans.window_gaps(spark, root), expected)


def test_merge_windows_into_history(spark, root):
    fresh = oracle.window_rows(oracle.scored_events(root), 60)
    bounds = {(w["window_start"], w["window_end"]) for w in fresh}
    kept = {}
    for r in _windows(root):
        if (r["window_start"], r["window_end"]) not in bounds:
            kept.setdefault(_key(r), r)
    expected = fresh + list(kept.values())
    assert_same_rows(splans.merge_windows_into_history(spark, root), expected,
                     ["avg_sentiment", "date", "window_start", "window_end"])


def test_windows_table_and_series(spark, root):
    expected = [{
        "window_start": oracle.parse_processed(r["window_start"]),
        "window_end": oracle.parse_processed(r["window_end"]),
        "avg_sentiment": r["avg_sentiment"],
        "date": dt.date.fromisoformat(r["date"]),
    } for r in _windows(root)]
    assert_same_rows(splans.windows_table(spark, root), expected)
    series = splans.sentiment_series(spark, root)
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    got = rows_of(series)
    want = sorted(
        ((e["window_start"], e["window_end"]) for e in expected
         if dt.date(2026, 10, 20) <= e["date"] <= dt.date(2026, 10, 24)),
    )
    assert [(g[0], g[1]) for g in got] == [(w[0].replace(tzinfo=None), w[1].replace(tzinfo=None)) for w in want]


def _archive_rows(root, prefix):
    return [r for r in oracle.table(root, "archive_lines")
            if r["object_key"].startswith(prefix) and r["line"] != ""]


def test_raw_and_scored_posts_tables(spark, root):
    raw = []
    for r in _archive_rows(root, "posts/"):
        obj = oracle.first_object(r["line"])
        raw.append({f: oracle.as_string(obj, f) for f in ("id", "timestamp", "text")})
    assert_same_rows(splans.raw_posts_table(spark, root), raw)
    scored = []
    for r in _archive_rows(root, "scored/"):
        obj = oracle.first_object(r["line"])
        row = {f: oracle.as_string(obj, f) for f in ("id", "timestamp", "text", "processed_timestamp")}
        row["sentiment"] = oracle.as_number(obj, "sentiment")
        scored.append(row)
    assert_same_rows(splans.scored_posts_table(spark, root), scored)
    preview = rows_of(splans.preview_raw_posts(spark, root))
    assert len(preview) == 10
    pool = Counter(tuple(r[f] for f in ("id", "timestamp", "text")) for r in raw)
    assert not Counter(preview) - pool


def test_backfill_windows_from_archive(spark, root):
    events = []
    for r in _archive_rows(root, "scored/"):
        obj = oracle.first_object(r["line"])
        t = oracle.parse_processed(oracle.as_string(obj, "processed_timestamp"))
        if t is not None:
            events.append({"proc_time": t, "sentiment": oracle.as_number(obj, "sentiment")})
    assert_same_rows(splans.backfill_windows_from_archive(spark, root), oracle.window_rows(events, 60),
                     ["avg_sentiment", "date", "window_start", "window_end"])


def test_archive_unreadable_lines(spark, root):
    decoder = json.JSONDecoder()
    expected = []
    for r in oracle.table(root, "archive_lines"):
        line = r["line"]
        if line == "":
            p = "empty"
        else:
            try:
                v, end = decoder.raw_decode(line)
                p = "not_json" if not isinstance(v, dict) else ("trailing_text" if line[end:].strip() else None)
            except ValueError:
                p = "not_json"
        if p:
            expected.append({"object_key": r["object_key"], "line_no": r["line_no"], "problem": p})
    assert {e["problem"] for e in expected} == {"empty", "not_json", "trailing_text"}
    assert_same_rows(splans.archive_unreadable_lines(spark, root), expected)


def test_archive_duplicate_objects(spark, root):
    files = defaultdict(list)
    for r in oracle.table(root, "archive_lines"):
        files[r["object_key"]].append((r["line_no"], r["line"]))
    groups = defaultdict(list)
    for k, lines in files.items():
        groups[tuple(l for _, l in sorted(lines))].append(k)
    expected = []
    for content, keys in groups.items():
        if len(keys) > 1:
            least = min(keys)
            expected += [{"object_key": k, "same_as": least, "lines": len(content)} for k in keys if k != least]
    assert expected
    assert_same_rows(splans.archive_duplicate_objects(spark, root), expected)


def test_catalog_tables(spark, root):
    got = {(r.table_name, r.column_name): (r.position, r.data_type) for r in splans.catalog_tables(spark, root).collect()}
    assert got[("windows", "date")] == (4, "DATE")
    assert got[("windows", "window_start")] == (1, "TIMESTAMP")
    assert got[("scored_posts", "sentiment")] == (4, "DOUBLE")
    assert got[("raw_posts", "text")] == (3, "STRING")
    assert len(got) == 3 + 5 + 4
    assert splans.ad_hoc_sql_over_tables(spark, root).count() > 0
