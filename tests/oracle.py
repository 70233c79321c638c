"""Plain-Python versions of the decoding and report rules, for comparison.

They read the Parquet tables with pyarrow and compute each answer row by row;
they are slow and only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
_DECODER = json.JSONDecoder()
_WS = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def first_object(data):
    """The first JSON object of a payload, or None."""
    if data is None:
        return None
    try:
        text = data.decode("utf-8") if isinstance(data, (bytes, bytearray)) else data
        start = len(text) - len(text.lstrip(" \t\r\n"))
        obj, _ = _DECODER.raw_decode(text, start)
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_string(obj, name):
    if obj is None:
        return None
    v = obj.get(name)
    return v if isinstance(v, str) else None


def as_number(obj, name):
    if obj is None:
        return None
    v = obj.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["shard"], r["seq"]), r)
    return list(seen.values())


_PROC = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")
_POST = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$")


def _parse(s, pattern):
    if s is None or not pattern.match(s):
        return None
    core = re.sub(r"(Z|\+00:00)$", "", s).replace("T", " ")
    if "." in core:
        head, frac = core.split(".")
        core = head + "." + (frac + "000000")[:6]
        fmt = "%Y-%m-%d %H:%M:%S.%f"
    else:
        fmt = "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(core, fmt).replace(tzinfo=UTC)
    except ValueError:
        return None


def parse_processed(s):
    return _parse(s, _PROC)


def parse_post(s):
    return _parse(s, _POST)


def scored_events(root):
    out = []
    for r in distinct_records(table(root, "scored_log")):
        obj = first_object(r["data"])
        t = parse_processed(as_string(obj, "processed_timestamp"))
        if t is None:
            continue
        out.append(
            {
                "seq": r["seq"],
                "shard": r["shard"],
                "id": as_string(obj, "id"),
                "text": as_string(obj, "text"),
                "timestamp": as_string(obj, "timestamp"),
                "sentiment": as_number(obj, "sentiment"),
                "processed_timestamp": as_string(obj, "processed_timestamp"),
                "proc_time": t,
            }
        )
    return out


def epoch_window(t, seconds):
    sec = int(t.timestamp())
    lo = sec - sec % seconds
    return dt.datetime.fromtimestamp(lo, UTC), dt.datetime.fromtimestamp(lo + seconds, UTC)


def mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return math.nan
    return sum(vals) / len(vals)


def window_rows(events, seconds, time_key="proc_time"):
    groups = defaultdict(list)
    for e in events:
        groups[epoch_window(e[time_key], seconds)].append(e["sentiment"])
    rows = []
    for (lo, hi), vals in groups.items():
        rows.append(
            {
                "avg_sentiment": mean(vals),
                "date": lo.strftime("%Y-%m-%d"),
                "window_start": lo.strftime("%Y-%m-%d %H:%M:%S"),
                "window_end": hi.strftime("%Y-%m-%d %H:%M:%S"),
            }
        )
    return rows


def strip_ws(s):
    return s.strip(_WS)


SCORE_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_score(reply, fallback=0.0):
    if reply is None:
        return fallback
    head = strip_ws(reply.split("\n", 1)[0])
    if not SCORE_RE.match(head):
        return fallback
    v = float(head)
    return v if math.isfinite(v) else fallback


PROMPT = "Rate from -10 to 10.\nPost: {}\nScore:"


def stand_in_score(text):
    n = int(hashlib.md5(PROMPT.format(text).encode("utf-8")).hexdigest()[:8], 16)
    if n % 20 < 2:
        return 0.0
    if n % 20 == 2:
        return 42.0
    return (n // 20 % 81 - 40) / 4


def post_rows(root):
    """Every post-log row with its decoded fields (copies included)."""
    out = []
    for r in table(root, "post_log"):
        obj = first_object(r["data"])
        out.append(
            {
                **r,
                "obj": obj,
                "id": as_string(obj, "id"),
                "timestamp": as_string(obj, "timestamp"),
                "text": as_string(obj, "text"),
            }
        )
    return out


def post_records(root):
    return distinct_records(post_rows(root))


def reason(r):
    if r["obj"] is None:
        return "not_json"
    if r["id"] is None:
        return "no_id"
    if r["text"] is None:
        return "no_text"
    return None


def is_valid(r):
    return r["id"] is not None and r["text"] is not None
