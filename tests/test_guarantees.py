"""What the jobs promise under unfavourable conditions: uneven shards, reused results, other time zones."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from streamscore import api
from streamscore.operators.records import decode_posts, rejection_reason
from streamscore.plans import posts, streams
from streamscore.session import run_dir
from streamscore.streaming import jobs

BOUNDED = {"availableNow": True}


@pytest.fixture(scope="module")
def one_shard_after_the_other(spark, sf001):
    """The post log as one file per shard, read one file per micro-batch."""
    log = spark.read.parquet(f"{sf001}/post_log.parquet")
    folder = run_dir(spark, "uneven")
    for shard in sorted(r.shard for r in log.select("shard").distinct().collect()):
        log.where(F.col("shard") == shard).coalesce(1).write.mode("append").parquet(folder)
    return lambda: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_nan_and_null_scores_survive_first_per_key(spark):
    schema = streams.EVENTS_SCHEMA
    time = dt.datetime(2026, 11, 3, 8, 0, 5)
    rows = [("a", 2, time, 1.0), ("a", 1, time, math.nan), ("b", 3, time, None), ("b", 4, time, 2.0), (None, 5, time, 3.0)]
    folder = run_dir(spark, "first")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in")
    stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
    firsts = streams.first_per_key(stream, "id", ["proc_time", "seq"], schema, f"{folder}/least", BOUNDED)
    query = firsts.writeStream.format("parquet").option("checkpointLocation", f"{folder}/c").trigger(**BOUNDED).start(f"{folder}/out")
    jobs.run_to_end(query)
    got = {r.id: (r.seq, str(r.sentiment)) for r in spark.read.parquet(f"{folder}/out").collect()}
    assert got == {"a": (1, "nan"), "b": (3, "None")}


def test_late_records_do_not_depend_on_partitions(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("8", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, streams.late_scored_records(spark, folder).select("seq", "watermark").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 279


def test_windows_are_in_utc_in_any_session(spark, sf001):
    base = run_dir(spark, "zone")
    log = f"{sf001}/scored_log.parquet"
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            jobs.run_to_end(api.run_aggregation(spark, log, f"{base}/{zone}", f"{base}/{zone}-c", trigger=BOUNDED))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    one, other = (spark.read.json(f"{base}/{z}") for z in ("UTC", "America/Los_Angeles"))
    assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_a_post_is_valid_or_has_a_reason(spark):
    payloads = {  # made up for this test
        b"{'id':'a','text':'b'}": "not_json",
        b'{"id":"a","text":"b","x":NaN}': None,
        b'{"id":"a","text":"b"}{"id":"c"}': None,
        b'{"id":"a","te': "not_json",
        b"[1]": "not_json",
        b"": "not_json",
        b'{"id":1,"text":"b"}': "no_id",
        b'{"id":"a","text":null}': "no_text",
    }
    log = spark.createDataFrame([(bytearray(p),) for p in payloads], "data binary")
    rows = decode_posts(log, keep=["data"]).withColumn("reason", rejection_reason()).collect()
    assert {bytes(r.data): r.reason for r in rows} == payloads
    assert all((r.id is not None and r.text is not None) == (r.reason is None) for r in rows)
