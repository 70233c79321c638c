"""Properties over generated inputs (each example set runs as one Spark job)."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamscore.operators.records import decode_posts
from streamscore.operators.windows import window_table
from streamscore.sources.storage import encode_records
from tests.compare import rows_of

chars = st.characters(blacklist_categories=("Cs",))
texts = st.one_of(st.none(), st.text(alphabet=chars, max_size=40))
ids = st.one_of(st.none(), st.text(alphabet=chars, min_size=1, max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(ids, texts, texts), min_size=1, max_size=40))
def test_encode_then_decode_is_the_identity(spark, posts):
    df = spark.createDataFrame(posts, "id STRING, timestamp STRING, text STRING")
    encoded = encode_records(df, key="id").select(F.col("value").cast("binary").alias("data"), "shard")
    back = decode_posts(encoded, keep=[])
    assert sorted(rows_of(back, ["id", "timestamp", "text"]), key=repr) == sorted(posts, key=repr)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3 * 3600), st.one_of(st.none(), st.integers(-40, 40))),
                min_size=1, max_size=60))
def test_window_averages_ignore_partitioning(spark, points):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=s), None if v is None else v / 4) for s, v in points]
    df = spark.createDataFrame(rows, "proc_time TIMESTAMP, sentiment DOUBLE")
    one = sorted(rows_of(window_table(df.coalesce(1), 60)), key=repr)
    many = sorted(rows_of(window_table(df.repartition(7), 60)), key=repr)
    assert one == many


def test_json_text_matches_python(spark):
    # Made-up strings with escapes, emoji and control characters.
    samples = ['plain', 'quote " and backslash \\', 'tab\tnew\nline', 'emoji 😬 and é', '  sep', '']
    df = spark.createDataFrame([(s, s, s) for s in samples], "id STRING, timestamp STRING, text STRING")
    lines = [r[0] for r in encode_records(df).select("value").collect()]
    assert sorted(json.loads(line)["text"] for line in lines) == sorted(samples)
