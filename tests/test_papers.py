import datetime as dt
import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quire.operators.history import member_history
from quire.operators.paper_rows import explode_members
from quire.plans import articles as A
from quire.plans import papers as P
from tests.brute import fold_members, fold_partial

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
PLACEHOLDER = "No abstract is available for this item."
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _int(v):
    if v is None or v == "":
        return True, None
    if not INT_RE.match(v):
        return False, None
    n = int(v)
    return (-(2**31) <= n < 2**31), n


def _date(v):
    if v is None or v == "":
        return True, None
    if not DATE_RE.match(v):
        return False, None
    try:
        return True, dt.date.fromisoformat(v)
    except ValueError:
        return False, None


def brute_core(feed_rows, registry_rows):
    """Literal reading of the paper core rules over plain rows."""
    parts = {(r.pub, r.jour, r.art): r.aid for r in registry_rows}
    rows = {tuple(r) for r in feed_rows}
    cols = feed_rows[0].__fields__ if feed_rows else []
    per_load = defaultdict(lambda: defaultdict(list))
    for t in rows:
        r = dict(zip(cols, t))
        ok_d, d = _date(r["date"])
        ok_y, y = _int(r["year"])
        ok_f, f = _int(r["firstpage"])
        ok_l, last = _int(r["lastpage"])
        if not (ok_d and ok_y and ok_f and ok_l):
            continue
        aref = r["aref"]
        aid = parts.get((aref[3:6], aref[7:13], aref[14:]))
        if aid is None:
            continue
        value = (d, r["handle"], r["title"], r["abstract"], y, r["volume"], r["issue"], f, last)
        per_load[r["load_ts"]][aid].append(value)
    loads = {}
    for ts, papers in per_load.items():
        loads[ts] = {aid: vals[0] for aid, vals in papers.items() if len(vals) == 1}
    return fold_partial(loads)


def test_core_history_matches_brute_force(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/paper_feed.parquet")
    registry = A.article_registry(spark, sf01)
    expected = set()
    for aid, v, entry, arch in brute_core(feed.collect(), registry.collect()):
        d, handle, title, abstract, y, vol, iss, f, last = v
        stored = None if abstract is None else abstract.strip(" ")
        if stored == PLACEHOLDER:
            stored = None
        text = "".join("" if x is None else str(x) for x in (d, handle, title, abstract, y, vol, iss, f, last))
        h = hashlib.md5(text.encode()).hexdigest()
        hv = f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
        expected.add((aid, hv, d, handle, title, stored, y, vol, iss, f, last, entry, arch))
    got = {tuple(r) for r in P.paper_core_history(spark, sf01).collect()}
    assert got == expected


def _brute_members(feed_rows, registry_rows, list_col):
    arefs = {r.aref: r.aid for r in registry_rows}
    loads = defaultdict(lambda: defaultdict(set))
    for r in {tuple(x) for x in feed_rows}:
        r = dict(zip(feed_rows[0].__fields__, r))
        if not all(ok for ok, _ in (_date(r["date"]), _int(r["year"]), _int(r["firstpage"]), _int(r["lastpage"]))):
            continue
        aid = arefs.get(r["aref"])
        lst = r[list_col]
        if aid is None or lst is None or lst == "":
            continue
        loads[r["load_ts"]][aid] |= {tok.strip(" ") for tok in lst.split(";")}
    return set(fold_members(loads))


@pytest.mark.parametrize("kind", ["authors", "subject_codes"])
def test_member_sync_matches_brute_force(spark, sf01, kind):
    feed = spark.read.parquet(f"{sf01}/paper_feed.parquet")
    registry = A.article_registry(spark, sf01)
    list_col = P.MEMBER_LISTS[kind][0]
    expected = _brute_members(feed.collect(), registry.collect(), list_col)
    got = {tuple(r) for r in P.member_versions(feed, registry, kind).collect()}
    assert got == expected


def test_member_lists_hand_worked(spark):
    # Made-up member lists: the current members are A and B at t1.
    cases = {
        "B; C": ({("C", T2, None), ("B", T1, None), ("A", T1, T2)}),
        " B ;A;A": ({("A", T1, None), ("B", T1, None)}),
        "": ({("A", T1, None), ("B", T1, None)}),
        "A;": ({("A", T1, None), ("", T2, None), ("B", T1, T2)}),
        " ": ({("", T2, None), ("A", T1, T2), ("B", T1, T2)}),
        "a;B": ({("a", T2, None), ("B", T1, None), ("A", T1, T2)}),
    }
    for incoming, expected in cases.items():
        rows = spark.createDataFrame(
            [("p1", "A;B", T1), ("p1", incoming, T2)], "aid string, authors string, load_ts timestamp_ntz"
        )
        members = explode_members(rows, "authors", "author")
        got = {(r.author, r.ts_entry, r.ts_arch) for r in member_history(members, "aid", "author").collect()}
        assert got == expected, incoming
        # The same through the incremental path, with stored current rows.
        first = member_history(members.where(F.col("load_ts") == T1), "aid", "author")
        current = first.select("aid", "author", "ts_entry")
        step = member_history(members.where(F.col("load_ts") == T2), "aid", "author", current=current)
        got2 = {(r.author, r.ts_entry, r.ts_arch) for r in step.collect()}
        assert got2 == expected, incoming


def test_change_key_separates_null_from_empty(spark):
    from quire.operators.paper_rows import change_key

    df = spark.createDataFrame(
        [(None, "", "x", None, None, None, None, None, None), (None, None, "x", None, None, None, None, None, None)],
        "date_v date, handle string, title string, abstract string, year_v int, volume string, issue string, "
        "firstpage_v int, lastpage_v int",
    )
    keys = [r[0] for r in df.select(change_key()).collect()]
    assert keys[0] != keys[1]
