"""The jobs against their DuckDB statements, on the test tables."""

import os

import duckdb
import pytest

from streamscore.plans import posts_sql, replies_sql, scored_sql, stored_sql, streams_sql
from streamscore.plans import posts, replies, scored, stored, streams
from tests.compare import assert_same_rows

TABLES = ["post_log", "scored_log", "model_replies", "archive_lines", "window_log", "documents"]

CASES = {}
for module, sql_module in (
    (scored, scored_sql), (posts, posts_sql), (replies, replies_sql), (stored, stored_sql), (streams, streams_sql)
):
    for const in dir(sql_module):
        if const.endswith("_SQL"):
            name = const[: -len("_SQL")].lower()
            CASES[name] = (getattr(module, name), getattr(sql_module, const))


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    from tests.conftest import data_root

    root = os.path.join(data_root(), request.param)
    return root, _duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, name):
    root, con = duck
    job, sql = CASES[name]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, row)) for row in cur.fetchall()]
    got = job(spark, root)
    assert got.columns == cols
    assert_same_rows(got, expected)
