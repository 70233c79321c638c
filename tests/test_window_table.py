"""The window table that streams and maintenance jobs share."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from streamscore.plans import windows
from streamscore.session import run_dir
from streamscore.sources import storage
from streamscore.sources import window_table as tables
from streamscore.streaming import jobs
from tests import oracle
from tests.compare import assert_same_rows, rows_of

MINUTE = ("2026-11-03", "2026-11-03 08:00:00", "2026-11-03 08:01:00")


def _add(spark, folder, *rows):
    tables.add_windows(spark.createDataFrame(rows, tables.ROWS_DDL), folder)


def _sum(total, unreal, scored, records, key=MINUTE):
    return (None, key[1], key[2], total, unreal, scored, records, None, None, key[0])


def _old(average, key=MINUTE):
    return (average, key[1], key[2], None, None, None, None, None, None, key[0])


def test_rows_of_a_window_merge(spark):
    folder = run_dir(spark, "merge-rows")
    change = (None, MINUTE[1], MINUTE[2], None, None, None, None, 9.0, 2, MINUTE[0])
    hour = ("2026-11-03", "2026-11-03 08:00:00", "2026-11-03 09:00:00")
    later = ("2026-11-04", "2026-11-04 08:00:00", "2026-11-04 08:01:00")
    _add(spark, folder, _old(5.0), _old(math.nan, hour), _old(math.nan, hour), _old(None, hour), _old(None, hour))
    _add(spark, folder, _sum(6.0, None, 3, 4), _sum(6.0, None, 3, 4), _sum(1.0, math.nan, 2, 2, later), change)
    _add(spark, folder, _sum(7.0, None, 4, 5), _sum(None, None, 0, 9, ("2026-11-05", "x", "y")))
    expected = [(4.0, 1.75, MINUTE[1]), ("nan", "nan", hour[1]), ("None", "None", hour[1]), ("nan", "nan", later[1]), ("None", "None", "x")]

    def seen():
        return sorted(tuple(map(str, r)) for r in rows_of(tables.window_rows(spark, folder), ["avg_sentiment", "first_avg", "window_start"]))

    assert seen() == sorted(tuple(map(str, r)) for r in expected)
    tables.compact_windows(spark, folder)  # no stream has closed a day
    assert len(spark.read.parquet(folder).collect()) == 11
    tables.compact_windows(spark, folder, "2026-11-05")
    assert seen() == sorted(tuple(map(str, r)) for r in expected)
    assert len(spark.read.parquet(folder).collect()) == 5


def test_a_date_filter_skips_days_in_sql_too(spark):
    folder = run_dir(spark, "merge-sql")
    _add(spark, folder, _sum(6.0, None, 3, 4), _old(1.0, ("2026-11-04", "2026-11-04 08:00:00", "2026-11-04 08:01:00")))
    tables.register_window_table(spark, folder, "shared_windows")
    found = spark.sql("SELECT * FROM shared_windows.windows WHERE date = DATE '2026-11-03'")
    assert rows_of(found) == [(dt.datetime(2026, 11, 3, 8), dt.datetime(2026, 11, 3, 8, 1), 2.0, dt.date(2026, 11, 3))]
    assert "PartitionFilters: [isnotnull(date" in found._jdf.queryExecution().toString()
    _add(spark, folder, _sum(8.0, None, 4, 5))
    assert [r.avg_sentiment for r in spark.sql("SELECT * FROM shared_windows.windows ORDER BY date").collect()] == [2.0, 1.0]


def test_a_stream_sink_folder_is_not_rewritten(spark):
    folder = run_dir(spark, "sink")
    spark.createDataFrame([(1.0, *MINUTE)], "avg_sentiment double, date string, window_start string, window_end string").write.parquet(f"{folder}-in")
    rows = spark.readStream.schema(spark.read.parquet(f"{folder}-in").schema).parquet(f"{folder}-in")
    jobs.run_to_end(jobs.write_windows_stream(rows, folder, f"{folder}-c", {"availableNow": True}))
    with pytest.raises(ValueError):
        storage.rewrite_windows(storage.read_windows(spark, folder), folder)


def _events(root):
    for r in oracle.distinct_records(oracle.table(root, "scored_log")):
        obj = oracle.first_object(r["data"])
        time = oracle.parse_processed(oracle.as_string(obj, "processed_timestamp"))
        if time is not None:
            yield oracle.epoch_window(time, 60)[0], oracle.as_number(obj, "sentiment"), oracle.as_string(obj, "text")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fallback_scores_are_corrected(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    found = {}
    for start, score, text in _events(root):
        again = score == 0 and text is not None
        window = found.setdefault(start, [0, [], []])
        window[0] += again
        window[1].append(score)
        window[2].append(oracle.stand_in_score(text) if again else score)
    expected = [
        {"window_start": start, "rescored": n, "old_avg": oracle.mean(old), "new_avg": oracle.mean(new)}
        for start, (n, old, new) in found.items() if n
    ]
    assert_same_rows(windows.correct_fallback_scores(spark, root), expected)
