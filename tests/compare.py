"""Comparing DataFrame results with expected rows, order-insensitive.

Floats compare with a relative tolerance of 1e-9 and NaN equals NaN.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _split(row):
    key = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(floats):
    return tuple((math.isnan(f), 0.0 if math.isnan(f) else f) for f in floats)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def as_tuples(dicts, columns):
    out = []
    for d in dicts:
        row = []
        for c in columns:
            v = _norm(d[c])
            row.append(v)
        out.append(tuple(row))
    return out


def _grouped(rows):
    groups = defaultdict(list)
    for r in rows:
        key, floats = _split(r)
        groups[key].append(floats)
    return groups


def assert_same_rows(df, expected_dicts, columns=None):
    cols = columns or df.columns
    got = _grouped(rows_of(df, cols))
    want = _grouped(as_tuples(expected_dicts, cols))
    missing = [k for k in want if k not in got]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {missing[:3]}; extra {len(extra)} e.g. {extra[:3]}"
    )
    for key in want:
        a = sorted(want[key], key=_sort_key)
        b = sorted(got[key], key=_sort_key)
        assert len(a) == len(b), f"count differs for {key}: want {len(a)}, got {len(b)}"
        for x, y in zip(a, b):
            assert all(_close(p, q) for p, q in zip(x, y)), f"values differ for {key}: want {x}, got {y}"
