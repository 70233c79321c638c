"""Reading archive files back, and putting their records on a stream again.

All lines here are made up for the tests.
"""

import hashlib
import json
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamscore.operators import maintenance
from streamscore.plans import archive, posts, sends
from streamscore.session import lasting_dir, run_dir
from streamscore.sources import publishing
from streamscore.streaming.jobs import run_to_end, start_scoring
from tests import oracle
from tests.compare import assert_same_rows

LINES = {
    '{"id": "a", "text": "b"}': (['{"id": "a", "text": "b"}'], ""),
    '{"id":"a","x":-1.5e3,"y":NaN,"z":null}': (['{"id":"a","x":-1.5e3,"y":NaN,"z":null}'], ""),
    ' {"a":{"b":[1]}}\t{"c":"}{"}  ': (['{"a":{"b":[1]}}', '{"c":"}{"}'], "  "),
    '{"a":1}}': (['{"a":1}'], "}"),
    '{"a":1}{"b":': (['{"a":1}'], '{"b":'),
    '{"a":01}': ([], '{"a":01}'),
    '{"a":"\t"}': ([], '{"a":"\t"}'),
    '{"a":"\\x"}': ([], '{"a":"\\x"}'),
    '{}[1]': (["{}"], "[1]"),
    "[1]": ([], "[1]"),
    "": ([], ""),
    "  ": ([], "  "),
    '{"a":' * 3000: ([], '{"a":' * 3000),
    '{"a":"%s"}' % ("\\u0416" * 9000): (['{"a":"%s"}' % ("\\u0416" * 9000)], ""),
    None: ([], None),
}


def test_objects_of_a_line(spark):
    rows = spark.createDataFrame([(line,) for line in LINES], "line string").select("line", maintenance.json_objects().alias("read"))
    assert {r.line: (r["read"]["objects"], r["read"]["rest"]) for r in rows.collect()} == LINES


def test_an_expression_reads_plain_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    assert lines.where(~F.col("line").rlike(maintenance.PLAIN_OBJECT)).count() < 0.2 * lines.count()


def _objects(root):
    """The archive's objects, read line by line."""
    files = defaultdict(list)
    for r in sorted(oracle.table(root, "archive_lines"), key=lambda r: (r["object_key"] or "", r["line_no"] or 0)):
        files[r["object_key"]].append((r["line_no"], r["line"]))
    seen = set()
    for key in sorted(k for k in files if k):
        content = (key.split("/")[0], tuple(line for _, line in files[key]))
        if content[0] not in ("posts", "scored") or content in seen:
            continue
        seen.add(content)
        for number, line in files[key]:
            at, position = 0, 0
            while start := re.compile(r"[ \t\r\n]*(?=\{)").match(line or "", at):
                try:
                    value, end = json.JSONDecoder().raw_decode(line, start.end())
                except ValueError:
                    break
                position += 1
                yield (content[0], key, number, position), value, line[start.end() : end]
                at = end


def test_archive_is_repaired(spark, sf001):
    quarantine = run_dir(spark, "quarantine-test")
    expected = [
        dict(zip(["stream", "object_key", "line_no", "position"], place))
        | {f: oracle.as_string(value, f) for f in ("id", "timestamp", "text", "processed_timestamp")}
        | {"sentiment": oracle.as_number(value, "sentiment")}
        for place, value, _ in _objects(sf001)
    ]
    assert_same_rows(archive.repair_archive(spark, sf001, quarantine), expected)
    assert {"object_key", "line_no", "rest"} < set(spark.read.parquet(quarantine).columns)


def test_lost_posts_are_published_once_by_default(spark, tiny):
    lost = [sends.republish_lost_posts(spark, tiny).where("data IS NOT NULL").count() for _ in range(2)]
    log = publishing.published_log(spark, lasting_dir(spark, "republished", tiny))
    assert lost[0] > 0 and lost == [log.count()] * 2 == [log.select("shard", "seq").distinct().count()] * 2
    assert log.join(spark.read.parquet(os.path.join(tiny, "post_log.parquet")), ["shard", "seq"]).isEmpty()
