"""Operators on small hand-built rows, including malformed ones.

All payloads and texts here are made up for the tests; the broken ones are
broken on purpose.
"""

import datetime as dt
import json
import math
import os
import time

import pytest

from streamscore.functions import json_fields, parse_post_time, parse_processed_time
from streamscore.operators import maintenance
from streamscore.operators.sketches import heavy_hitters
from streamscore.operators.windows import window_table
from streamscore.schemas import SCORED_FIELDS
from streamscore.session import run_dir
from streamscore.streaming.jobs import run_to_end, start_window_average
from streamscore.streaming.sources import stream_log
from tests import oracle

PAYLOADS = [
    '{"id": "a", "text": "hello", "sentiment": 7.5, "processed_timestamp": "2024-01-01T00:00:00Z"}',
    '{"id": 5, "text": "int id", "sentiment": 7}',
    '{"id": "b", "text": "quoted", "sentiment": "7.5"}',
    '{"id": "c", "text": "quoted nan", "sentiment": "NaN"}',
    '{"id": "d", "text": "bare nan", "sentiment": NaN}',
    '{"id": "e", "sentiment": 1e999, "text": null}',
    '{"id": "f", "text": {"nested": 1}, "sentiment": true}',
    '{"id": "g", "text": "first"}{"id": "h", "text": "second"}',
    '  {"id": "i", "text": "leading space"}',
    '{"id": "j", "text": "trunc',
    '[{"id": "k"}]',
    '"just a string"',
    "",
    "not json at all",
    '{"id": "l\\ud83d\\ude2c", "text": "esc\\u00e9 \\n new line", "sentiment": -0.0}',
    '{"id": "m", "id": "m2", "text": "dup key"}',
    '{"sentiment": 12345678901234567890123, "id": "n", "text": "big"}',
]


def test_json_fields_follow_the_decoding_rules(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "n INT, data STRING")
    got = {r["n"]: r for r in json_fields(df, "data", SCORED_FIELDS, keep=["n"]).collect()}
    for i, payload in enumerate(PAYLOADS):
        obj = oracle.first_object(payload)
        for field, kind in SCORED_FIELDS.items():
            want = oracle.as_string(obj, field) if kind == "string" else oracle.as_number(obj, field)
            value = got[i][field]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(value), (payload, field)
            else:
                assert value == want, (payload, field, value, want)


def test_times_are_read_in_iso_forms_only(spark):
    cases = {
        "2024-01-01T00:00:59Z": dt.datetime(2024, 1, 1, 0, 0, 59),
        "2024-01-01 00:00:59": dt.datetime(2024, 1, 1, 0, 0, 59),
        "2024-01-01T00:00:59.5": dt.datetime(2024, 1, 1, 0, 0, 59, 500000),
        "2024-01-01T00:00:59+00:00": None,
        "01/01/2024 00:00:59": None,
        "2024-13-01 00:00:00": None,
        "2024-01-01": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    rows = df.select("s", parse_processed_time("s").alias("p"), parse_post_time("s").alias("q")).collect()
    for r in rows:
        want = cases[r["s"]]
        got = r["p"].replace(tzinfo=None) if r["p"] else None
        assert got == want, r
    post = {r["s"]: r["q"] for r in rows}
    assert post["2024-01-01T00:00:59+00:00"] is not None


def test_window_bounds_nulls_and_nan(spark):
    rows = [
        ("2024-01-01 00:00:59", 1.0),
        ("2024-01-01 00:01:00", 2.0),
        (None, 9.0),
        ("2024-01-01 00:02:00", None),
        ("2024-01-01 00:03:00", float("nan")),
        ("2024-01-01 00:03:01", 1.0),
    ]
    df = spark.createDataFrame(rows, "t STRING, sentiment DOUBLE").select(
        parse_processed_time("t").alias("proc_time"), "sentiment"
    )
    got = {r["window_start"]: r["avg_sentiment"] for r in window_table(df, 60).collect()}
    assert got["2024-01-01 00:00:00"] == 1.0
    assert got["2024-01-01 00:01:00"] == 2.0
    assert got["2024-01-01 00:02:00"] is None
    assert math.isnan(got["2024-01-01 00:03:00"])
    assert len(got) == 4
    # A 7 s window is aligned to the epoch, not to midnight.
    seven = window_table(df.limit(1), 7).collect()[0]
    assert seven["window_start"] == "2024-01-01 00:00:53"


def test_line_problems(spark):
    lines = ["", '{"a": 1}', '{"a": 1} x', '{"a": 1}{"b": 2}', "[1]", '{"a":', "   ", '  {"a": 1}  ',
             '{"s": NaN}', "plain text"]
    df = spark.createDataFrame([("k", i, line) for i, line in enumerate(lines, 1)], "object_key STRING, line_no INT, line STRING")
    got = {r["line_no"]: r["problem"] for r in maintenance.unreadable_lines(df).collect()}
    assert got == {1: "empty", 3: "trailing_text", 4: "trailing_text", 5: "not_json", 6: "not_json",
                   7: "not_json", 10: "not_json"}


def test_duplicate_objects_need_equal_lists(spark):
    files = {
        "a/1": ["x", "y", "z"],
        "a/2": ["x", "y", "z"],
        "a/3": ["x", "y", "z"],
        "b/1": ["y", "x", "z"],
        "b/2": ["x", "y"],
        "c/1": ["", "q"],
        "c/0": ["", "q"],
    }
    rows = [(k, i, line) for k, lines in files.items() for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "object_key STRING, line_no INT, line STRING")
    got = {(r["object_key"], r["same_as"], r["lines"]) for r in maintenance.duplicate_objects(df).collect()}
    assert got == {("a/2", "a/1", 3), ("a/3", "a/1", 3), ("c/1", "c/0", 2)}


def test_gaps_cross_midnight(spark):
    starts = ["2024-01-01 23:57:00", "2024-01-01 23:58:00", "2024-01-02 00:01:00", "2024-01-02 00:02:00",
              "2024-01-02 00:05:00"]
    rows = [(0.0, s[:10], s, (dt.datetime.fromisoformat(s) + dt.timedelta(seconds=60)).isoformat(sep=" "))
            for s in starts]
    rows.append((1.0, "2024-01-01", "2024-01-01 22:00:00", "2024-01-01 23:00:00"))
    df = spark.createDataFrame(rows, "avg_sentiment DOUBLE, date STRING, window_start STRING, window_end STRING")
    got = sorted((r["gap_start"].replace(tzinfo=None), r["missing_minutes"]) for r in maintenance.gaps(df).collect())
    assert got == [(dt.datetime(2024, 1, 1, 23, 59), 2), (dt.datetime(2024, 1, 2, 0, 3), 2)]


def test_heavy_hitters_with_one_dominant_key(spark):
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(3) for _ in range(120)]
    keys += [f"mild{i}" for i in range(5) for _ in range(40)] + [f"cold{i}" for i in range(5600)]
    df = spark.createDataFrame([(k,) for k in keys], "partition_key STRING").repartition(7)
    n = len(keys)
    got = {r["partition_key"]: r["est_records"] for r in heavy_hitters(df, capacity=400).collect()}
    counts = {"hot": 3000, **{f"warm{i}": 120 for i in range(3)}}
    for k, c in counts.items():
        assert k in got and abs(got[k] - c) <= 0.005 * n
    assert all(not k.startswith(("mild", "cold")) for k in got)


# The late-data trace: rows are (time, score) on 2024-01-01, one file per
# micro-batch, files in this order.
TRACE = [
    [("00:00:10", 2), ("00:00:50", 4)],
    [("00:01:20", -6)],
    [("00:00:20", 9), ("00:01:30", 0)],
    [("00:00:30", 3)],
    [("00:00:40", -10), ("00:01:05", 3), ("00:02:40", 5)],
]


def _land_trace_file(spark, folder, index, rows):
    data = [
        (index * 10 + j, "s0", "k", dt.datetime(2024, 1, 1),
         json.dumps({"processed_timestamp": f"2024-01-01T{t}Z", "sentiment": v}).encode())
        for j, (t, v) in enumerate(rows)
    ]
    path = f"{folder}/file-{index}"
    spark.createDataFrame(data, "seq BIGINT, shard STRING, partition_key STRING, arrival_ts TIMESTAMP, data BINARY") \
        .coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + index * 10
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))
    return path


def _trace_windows(spark, out):
    from streamscore.sources.storage import read_windows

    return {r["window_start"][11:]: r["avg_sentiment"] for r in read_windows(spark, out).collect()}


def test_late_rows_in_one_run_with_one_file_per_batch(spark):
    base = run_dir(spark, "trace-one-run").removeprefix("file:")
    for i, rows in enumerate(TRACE):
        _land_trace_file(spark, f"{base}/landing", i, rows)
    log = stream_log(spark, f"{base}/landing/*", max_files_per_trigger=1)
    run_to_end(start_window_average(log, f"{base}/out", f"{base}/cp", trigger={"availableNow": True}))
    assert _trace_windows(spark, f"{base}/out") == {"00:00:00": 4.5, "00:01:00": -1.0}


def _data_files(folder):
    found = []
    for parent, _, names in os.walk(folder):
        if "_spark_metadata" not in parent:
            found += [n for n in names if n.startswith("part-")]
    return found


def test_late_rows_with_a_restart_per_file(spark):
    base = run_dir(spark, "trace-restarts").removeprefix("file:")
    for i, rows in enumerate(TRACE):
        _land_trace_file(spark, f"{base}/landing", i, rows)
        log = stream_log(spark, f"{base}/landing/*", max_files_per_trigger=1)
        run_to_end(start_window_average(log, f"{base}/out", f"{base}/cp", trigger={"availableNow": True}))
        if i == 0:
            # The first file closes no window, so its batches write no data file.
            assert _data_files(f"{base}/out") == []
    assert _trace_windows(spark, f"{base}/out") == {"00:00:00": 5.0, "00:01:00": -1.0}
    # Restarting with nothing new adds nothing; new rows close the next window.
    _land_trace_file(spark, f"{base}/landing", 5, [("00:02:50", 1), ("00:10:00", 0)])
    log = stream_log(spark, f"{base}/landing/*", max_files_per_trigger=1)
    run_to_end(start_window_average(log, f"{base}/out", f"{base}/cp", trigger={"availableNow": True}))
    assert _trace_windows(spark, f"{base}/out")["00:02:00"] == 3.0


@pytest.mark.parametrize("fallback", [0.0, None])
def test_fallback_can_leave_failures_out(spark, fallback):
    from streamscore.functions import parse_score

    df = spark.createDataFrame([("oops",), (" 4",)], "reply STRING")
    got = [r[0] for r in df.select(parse_score("reply", fallback)).collect()]
    assert got == [fallback, 4.0]


def test_merging_twice_changes_nothing(spark):
    from streamscore.operators.maintenance import merge_windows

    cols = "avg_sentiment DOUBLE, date STRING, window_start STRING, window_end STRING"
    history = spark.createDataFrame(
        [(1.0, "2024-01-01", "2024-01-01 00:00:00", "2024-01-01 00:01:00"),
         (1.0, "2024-01-01", "2024-01-01 00:00:00", "2024-01-01 00:01:00"),
         (2.0, "2024-01-01", "2024-01-01 00:01:00", "2024-01-01 00:02:00"),
         (float("nan"), "2024-01-01", "2024-01-01 00:02:00", "2024-01-01 00:03:00")], cols)
    fresh = spark.createDataFrame([(5.0, "2024-01-01", "2024-01-01 00:01:00", "2024-01-01 00:02:00")], cols)
    once = merge_windows(history, fresh)
    twice = merge_windows(once, fresh)
    key = lambda rows: sorted(repr(tuple(r)) for r in rows)
    assert key(once.collect()) == key(twice.collect())
    assert {r["window_start"][11:16]: r["avg_sentiment"] for r in once.collect()}["00:01"] == 5.0
    assert once.count() == 3


def test_late_records_with_a_burst_minute(spark):
    import random

    from streamscore.operators.lateness import late_records

    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        # A third of the records arrive within one minute; event times wander.
        arrival = start + dt.timedelta(seconds=30 + i * 0.05) if i % 3 == 0 else start + dt.timedelta(minutes=i)
        event = arrival - dt.timedelta(seconds=rng.randint(0, 400))
        rows.append((i, "s", f"id{i}", event, arrival))
    df = spark.createDataFrame(rows, "seq BIGINT, shard STRING, id STRING, proc_time TIMESTAMP, arrival_ts TIMESTAMP")
    got = {r["seq"]: r["watermark"] for r in late_records(df).collect()}
    expected = {}
    top = None
    for seq, _, _, event, arrival in sorted(rows, key=lambda r: (r[4], r[0])):
        if top is not None:
            mark = top - dt.timedelta(seconds=30)
            end = start + dt.timedelta(seconds=(int((event - start).total_seconds()) // 60 + 1) * 60)
            if end <= mark:
                expected[seq] = mark
        top = event if top is None else max(top, event)
    assert expected
    assert {k: v.replace(tzinfo=None) for k, v in got.items()} == expected
