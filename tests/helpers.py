"""Comparison of query results as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, other_rows, what: str = "") -> None:
    a, b = bag(spark_rows), bag(other_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{what}: {sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark {only_a}; only in SQL {only_b}")
