import datetime as dt
import re

from quire.plans import papers as P
from quire.plans.exchange import exchange_feed, feed_file_exchange
from quire.session import new_run_folder
from quire.sources.delimited import PAPER_COLUMNS
from quire.sources.feed_files import read_loads

AWKWARD = ["", " x ", "a\tb", "a|b", "a\nb", "a\r\nb", "\\N", "\\", "\\n", "\\\\s", '"q"', "'", ",", "é \u0085 中", "\\b\\s"]


def paper(**values):
    return tuple(values.get(c) for c in PAPER_COLUMNS)


def typed(row):
    """The record as it should come back, or None if a value does not convert."""
    out = row.asDict()
    for c in ("date", "year", "firstpage", "lastpage"):
        text = out[c]
        if text in (None, ""):
            out[c] = None
        elif c == "date":
            try:
                out[c] = dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else 0
            except ValueError:
                out[c] = 0
            if out[c] == 0:
                return None
        elif not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**31) <= int(text) < 2**31:
            return None
        else:
            out[c] = int(text)
    return out


def test_any_text_comes_back_and_only_the_latest_load_lands(spark):
    early, late = dt.datetime(2024, 1, 1, 2, 3, 4, 5), dt.datetime(2024, 2, 1)
    rows = [(*paper(aref=f"{i}", title=t, keywords=u), early) for i, (t, u) in enumerate(zip(AWKWARD, [*AWKWARD[1:], None], strict=True))]
    rows += [(*paper(aref="ok", year="+12", date="2024-02-29"), late), (*paper(aref="bad", year="12\n"), late), (*paper(aref="bad", date="2023-02-29"), late)]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PAPER_COLUMNS) + ", load_ts timestamp_ntz")
    got = exchange_feed(spark, feed, "paper_feed", new_run_folder(spark, "exchange-test")).collect()
    assert {(r.aref, r.title, r.keywords) for r in got if r.load_ts == early} == {(r[0], r[5], r[8]) for r in rows[: len(AWKWARD)]}
    assert [(r.aref, r.year, r.date) for r in got if r.in_landing] == [("ok", 12, dt.date(2024, 2, 29))]


def test_lines_are_split_once(spark):
    # Values are checked on stored records: the result does not go back to the lines.
    feed = spark.createDataFrame([(*paper(aref="a", year="12"), dt.datetime(2024, 1, 1))], ", ".join(f"{c} string" for c in PAPER_COLUMNS) + ", load_ts timestamp_ntz")
    got = exchange_feed(spark, feed, "paper_feed", new_run_folder(spark, "exchange-test"))
    assert got.inputFiles() and not [f for f in got.inputFiles() if "/files/" in f]


def test_lines_with_a_wrong_number_of_values_are_rejected(spark):
    path = new_run_folder(spark, "exchange-test")
    spark.createDataFrame([("a\tb",), ("a",), ("a\tb\tc",)], "value string").write.text(f"{path}/load=2024-01-01 00%3A00%3A00")
    good, bad = read_loads(spark, path, ["x", "y"], "\t", "load_ts")
    assert [tuple(r) for r in good.collect()] == [("a", "b", dt.datetime(2024, 1, 1))]
    assert sorted(r["value"] for r in bad.collect()) == ["a", "a\tb\tc"]


def test_all_feeds(spark, odd):
    root = new_run_folder(spark, "exchange-test")
    got = feed_file_exchange(spark, odd, root).collect()
    feed = spark.read.parquet(f"{odd}/paper_feed.parquet").collect()
    latest = max(r.load_ts for r in feed)
    want = [t | {"in_landing": t["load_ts"] == latest} for t in map(typed, feed) if t]
    key = lambda r: str(sorted(r.items()))
    assert sorted(map(key, (r.asDict() for r in got))) == sorted(map(key, want))
    inbox = spark.read.parquet(f"{odd}/article_inbox.parquet").collect()
    landed = spark.read.parquet(f"{root}/landing/article_inbox").count()
    assert landed == sum(r.ts_entry == max(x.ts_entry for x in inbox) for r in inbox)


def test_version_gaps(spark, sf01):
    current = {r.aid: r.ts_entry for r in P.paper_core_history(spark, sf01).collect() if r.ts_arch is None}
    registry = P.A.article_registry(spark, sf01).collect()
    by_parts = {(r.pub, r.jour, r.art): r.aid for r in registry}
    loads = {}
    for r in spark.read.parquet(f"{sf01}/paper_feed.parquet").collect():
        aid = by_parts.get((r.aref[3:6], r.aref[7:13], r.aref[14:]))
        if aid in current and r.load_ts > current[aid]:
            loads.setdefault(aid, set()).add(r.load_ts)
    got = {r.aid: (r.version_ts, r.n_loads, r.last_listed) for r in P.paper_version_gaps(spark, sf01).collect()}
    assert got == {a: (current[a], len(t), max(t)) for a, t in loads.items()}
