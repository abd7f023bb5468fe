import datetime as dt
import random
import re
import unicodedata
from collections import defaultdict

from quire.operators.history import current_rows
from quire.plans import articles as A
from quire.plans import citations as C
from quire.plans import journals as J
from quire.plans import papers as P
from quire.plans.repairs import judge_loads, merged_works, ranking_load_repair, same_works
from quire.sources.feeds import SCHEMAS

from tests.brute import fold_snapshots


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def ranking_feed(spark, sizes):
    """One load a day; in each, the first ``size`` journals, ranked anew every third day."""
    rows = [
        (f"abc/jour{j:02d}", j + d // 3, "Journal", "Press", 1.0, 1, 1, 1, day(d)) for d, size in enumerate(sizes) for j in range(size)
    ]
    # A load of which no row is valid.
    rows += [("no code", 1, "Journal", "Press", 1.0, 1, 1, 1, day(len(sizes)))] * 2
    return spark.createDataFrame(rows, SCHEMAS["journal_feed"])


def test_loads_are_compared_with_the_latest_whole_one(spark):
    sizes = [20, 9, 10, 5, 4, 12, 6]
    got = {r.load_ts: (r.n_journals, r.compared_with, r.broken) for r in judge_loads(ranking_feed(spark, sizes)).collect()}
    assert got == {
        day(0): (20, None, False), day(1): (9, 20, True), day(2): (10, 20, False), day(3): (5, 10, False), day(4): (4, 5, False),
        day(5): (12, 4, False), day(6): (6, 12, False), day(7): (0, 6, True),
    }


def test_histories_without_broken_loads(spark, tmp_path):
    feed = ranking_feed(spark, [12, 12, 3, 12, 11, 2, 1, 12])
    feed.write.parquet(f"{tmp_path}/in/journal_feed.parquet")
    got = {tuple(r) for r in ranking_load_repair(spark, f"{tmp_path}/in", root=f"{tmp_path}/out").collect()}
    broken = {day(2), day(5), day(6), day(8)}
    loads = defaultdict(dict)
    for r in feed.collect():
        if r.load_ts not in broken:
            for metric in ("rank", "factor", "n_articles"):
                loads[r.load_ts][(r.kuerzel[:3], r.kuerzel[4:], metric)] = float(r[metric])
    assert got == {(*key, value, entry, end) for key, value, entry, end in fold_snapshots(loads)}
    noted = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/broken_loads").collect()}
    assert noted == {(day(2), 3, 12), (day(5), 2, 11), (day(6), 1, 11), (day(8), 0, 12)}


def test_whole_loads_give_the_plain_history(spark, sf001):
    got = {tuple(r) for r in ranking_load_repair(spark, sf001, min_share=0.0).collect()}
    assert got == {tuple(r) for r in J.journal_history_backfill(spark, sf001).collect()}


def brute_works(papers):
    """Works by comparing every pair of papers."""
    keyed = {}
    for p in papers:
        words = set(re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", p["abstract"] or "").lower()))
        if p["title"] is not None and words:
            keyed[p["aid"]] = (" ".join(unicodedata.normalize("NFC", p["title"]).lower().split()), p["year"], words)
    work = {p["aid"]: p["aid"] for p in papers}

    def root(aid):
        while work[aid] != aid:
            aid = work[aid]
        return aid

    by_title = defaultdict(list)
    for aid, (title, year, words) in keyed.items():
        by_title[title, year].append((aid, words))
    for group in by_title.values():
        for i, (a, words) in enumerate(group):
            for b, others in group[:i]:
                if len(words & others) >= 0.5 * len(words | others):
                    low, high = sorted((root(a), root(b)))
                    work[high] = low
    return {aid: root(aid) for aid in work}


def test_works_of_one_common_title_equal_brute_force(spark):
    rng = random.Random(5)
    papers = []
    for i in range(400):
        # Most papers bear one title; their abstracts are near one of 60 made-up texts.
        text = random.Random(i % 60).sample(range(300), 24)
        text = [w if rng.random() < 0.85 else rng.randrange(300) for w in text]
        papers.append({
            "aid": f"{rng.getrandbits(64):016x}", "title": rng.choice(["Editorial", " EDITORIAL ", "editorial", f"Title {i % 40}", None]),
            "year": rng.choice([None, 2001]), "abstract": rng.choice([" ".join(f"w{w}" for w in text)] * 9 + [None, " ... "]),
        })
    frame = spark.createDataFrame(papers, "aid string, title string, year int, abstract string")
    got = {r.aid: r.work_id for r in same_works(frame).collect()}
    assert got == brute_works(papers)
    assert len(set(got.values())) < 350


def test_citations_are_counted_per_work(spark, sf01):
    core = [r.asDict() for r in current_rows(P._core(spark, sf01)).collect()]
    work = brute_works(core)
    of_path = {r.aref: work[r.aid] for r in A.article_registry(spark, sf01).collect() if r.aid in work}
    citing = defaultdict(set)
    for r in C.graph(spark, sf01).collect():
        if r.referent in of_path:
            citing[of_path[r.referent]].add(of_path.get(r.referrer, r.referrer))
    papers = defaultdict(int)
    for w in work.values():
        papers[w] += 1
    expected = {(aid, w, papers[w], len(citing[w] - {w})) for aid, w in work.items()}
    assert {tuple(r) for r in merged_works(spark, sf01).collect()} == expected


def test_same_works_takes_few_texts_at_a_time(spark):
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(rows, "10000")
    papers = spark.createDataFrame([("a", "T", 2000, "one two"), ("b", "t", 2000, "two one")], "aid string, title string, year int, abstract string")
    assert {tuple(r) for r in same_works(papers).collect()} == {("a", "a"), ("b", "a")}
    assert int(spark.conf.get(rows)) <= 256
