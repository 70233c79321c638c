"""Posts without a score ten minutes after they arrived."""

import datetime as dt

import pytest
from streamscore.plans.streams import score_missed_posts_live
from streamscore.streaming.jobs import run_to_end
from tests import oracle
from tests.compare import assert_same_rows

BOUNDED = {"availableNow": True}


def _missed(root):
    posts, scored = oracle.table(root, "post_log"), oracle.table(root, "scored_log")
    first, answered = {}, {}
    for r in sorted(posts, key=lambda r: (r["arrival_ts"], r["seq"], r["shard"])):
        post = {f: oracle.as_string(oracle.first_object(r["data"]), f) for f in ("id", "timestamp", "text")}
        if post["id"] is not None and post["text"] is not None:
            first.setdefault(post["id"], post | {"due_at": r["arrival_ts"] + dt.timedelta(minutes=10)})
    for r in sorted(scored, key=lambda r: r["arrival_ts"]):
        answered.setdefault(oracle.as_string(oracle.first_object(r["data"]), "id"), r["arrival_ts"])
    end = min(max(r["arrival_ts"] for r in rows) for rows in (posts, scored))
    return [p for i, p in first.items() if p["due_at"] < end and (i not in answered or answered[i] > p["due_at"])]


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_missed_posts_are_scored(spark, request, name):
    root = request.getfixturevalue(name)
    missed = score_missed_posts_live(spark, root)
    assert_same_rows(missed, _missed(root), ["id", "timestamp", "text", "due_at"])
    assert missed.where("sentiment IS NULL").isEmpty() and missed.select("sentiment").distinct().count() > 20
