"""Plain-Python reference implementations that apply loads one at a time.

They follow the written rules literally (dicts and loops), so the Spark folds
can be checked against them on small tables.
"""

from __future__ import annotations

import math


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def fold_snapshots(loads: dict) -> list[tuple]:
    """``loads``: {load_ts: {key: value}} applied in ascending order as full snapshots.

    Returns versions as (key, value, ts_entry, ts_arch).
    """
    current: dict = {}
    closed: list[tuple] = []
    for ts in sorted(loads):
        snap = loads[ts]
        for key in list(current):
            if key not in snap:
                value, entry = current.pop(key)
                closed.append((key, value, entry, ts))
        for key, value in snap.items():
            if key in current and _same(current[key][0], value):
                continue
            if key in current:
                old, entry = current[key]
                closed.append((key, old, entry, ts))
            current[key] = (value, ts)
    return closed + [(k, v, e, None) for k, (v, e) in current.items()]


def fold_partial(loads: dict) -> list[tuple]:
    """Like fold_snapshots, but keys absent from a load keep their version."""
    current: dict = {}
    closed: list[tuple] = []
    for ts in sorted(loads):
        for key, value in loads[ts].items():
            if key in current and _same(current[key][0], value):
                continue
            if key in current:
                old, entry = current[key]
                closed.append((key, old, entry, ts))
            current[key] = (value, ts)
    return closed + [(k, v, e, None) for k, (v, e) in current.items()]


def fold_members(loads: dict) -> list[tuple]:
    """``loads``: {load_ts: {parent: set(members)}}; absent parents keep members.

    Returns (parent, member, ts_entry, ts_arch).
    """
    current: dict = {}
    closed: list[tuple] = []
    for ts in sorted(loads):
        for parent, members in loads[ts].items():
            cur = current.setdefault(parent, {})
            for m in list(cur):
                if m not in members:
                    closed.append((parent, m, cur.pop(m), ts))
            for m in members:
                if m not in cur:
                    cur[m] = ts
    opened = [(p, m, e, None) for p, cur in current.items() for m, e in cur.items()]
    return closed + opened
