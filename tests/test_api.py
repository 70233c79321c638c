import datetime as dt

from streamscore import api
from streamscore.session import run_dir
from streamscore.sources import storage
from streamscore.streaming.jobs import run_to_end
from tests import oracle

UTC = dt.timezone.utc
BOUNDED = {"availableNow": True}


def test_tip_start_is_saved_with_the_checkpoint(spark, sf001):
    base = run_dir(spark, "api-tip")
    first = api.read_log(spark, f"{sf001}/post_log.parquet", start="latest", checkpoint=f"{base}/cp",
                         start_at=dt.datetime(2026, 11, 7))
    later = api.read_log(spark, f"{sf001}/post_log.parquet", start="latest", checkpoint=f"{base}/cp",
                         start_at=dt.datetime(2026, 11, 3))
    assert "2026-11-07" in first._jdf.queryExecution().logical().toString()
    assert "2026-11-07" in later._jdf.queryExecution().logical().toString()


def test_repeatable_preview(spark, sf001):
    table = api.scored_table(spark, f"{sf001}/archive_lines.parquet", fmt="parquet")
    a = [repr(tuple(r)) for r in api.preview(table, 10, repeatable=True).collect()]
    b = [repr(tuple(r)) for r in api.preview(table.repartition(3), 10, repeatable=True).collect()]
    assert a == b and len(a) == 10


def test_publish_a_stream(spark, sf001):
    base = run_dir(spark, "api-publish")
    posts = api.valid_posts(api.decode_json(api.read_log(spark, f"{sf001}/post_log.parquet"),
                                            {"id": "string", "timestamp": "string", "text": "string"}))
    query = api.publish(posts.select("id", "timestamp", "text"), f"{base}/out", checkpoint=f"{base}/cp",
                        trigger=BOUNDED)
    run_to_end(query)
    rows = storage.read_published(spark, f"{base}/out").count()
    assert rows == sum(1 for r in oracle.post_rows(sf001) if oracle.is_valid(r))
