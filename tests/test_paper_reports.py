"""Reports over current papers, compared with plain counting over the stored versions."""

import itertools
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from quire.plans import articles as A
from quire.plans import journals as J
from quire.plans import papers as P


def current(rows):
    return [r for r in rows.collect() if r.ts_arch is None]


@pytest.fixture(scope="module")
def authors(spark, odd):
    return [r for r in current(P.paper_author_sync(spark, odd)) if r.author != ""]


@pytest.fixture(scope="module")
def core(spark, odd):
    return current(P.paper_core_history(spark, odd))


def pair_counts(members):
    papers = defaultdict(set)
    for aid, member in members:
        papers[aid].add(member)
    return Counter(pair for group in papers.values() for pair in itertools.combinations(sorted(group), 2))


def test_author_counts_and_pairs(spark, odd, authors):
    counts = Counter(r.author for r in authors)
    first = {a: min(r.ts_entry for r in authors if r.author == a) for a in counts}
    got = {r.author: (r.n_papers, r.first_seen) for r in P.author_paper_counts(spark, odd).collect()}
    assert got == {a: (n, first[a]) for a, n in counts.items()}
    pairs = {(r.author_a, r.author_b): r.n_papers for r in P.coauthor_pairs(spark, odd).collect()}
    assert pairs == pair_counts((r.aid, r.author) for r in authors)


def test_author_ids_and_subject_codes(spark, odd):
    ids = Counter(r.aut_sid for r in current(P.paper_author_id_sync(spark, odd)) if r.aut_sid != "")
    assert {r.aut_sid: r.n_papers for r in P.author_id_paper_counts(spark, odd).collect()} == ids
    codes = [(r.aid, r.jel_code) for r in current(P.paper_subject_code_sync(spark, odd)) if r.jel_code != ""]
    pairs = {(r.code_a, r.code_b): r.n_papers for r in P.subject_code_pairs(spark, odd).collect()}
    assert pairs == pair_counts(codes)


def test_titles(spark, odd, core):
    same, words = defaultdict(set), defaultdict(set)
    for r in core:
        if r.title is not None:
            same[" ".join(unicodedata.normalize("NFC", r.title).lower().split()), r.year].add(r.aid)
            for word in re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", r.title).lower()):
                words[word].add(r.aid)
    got = {(r.norm_title, r.year): (r.n_papers, r.aids) for r in P.title_duplicates(spark, odd).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in same.items() if len(v) > 1}
    index = {r.token: (r.n_papers, r.aids) for r in P.title_token_index(spark, odd).collect()}
    assert index == {k: (len(v), sorted(v)) for k, v in words.items()}


def test_abstract_coverage(spark, odd, core):
    journal = {r.aid: (r.pub, r.jour) for r in A.article_registry(spark, odd).collect()}
    papers = Counter(journal[r.aid] for r in core)
    missing = Counter(journal[r.aid] for r in core if r.abstract is None)
    got = {(r.pub, r.jour): (r.n_papers, r.n_missing, r.share) for r in P.abstract_coverage(spark, odd).collect()}
    assert got == {k: (n, missing[k], missing[k] / n) for k, n in papers.items()}


def test_publisher_summary(spark, odd):
    now = defaultdict(dict)
    for r in current(J.journal_history_backfill(spark, odd)):
        now[r.pub, r.jour][r.metric] = r.value
    publishers = defaultdict(list)
    for (pub, _), metrics in now.items():
        if metrics.get("rank") is not None:
            publishers[pub].append(metrics)
    got = {r.pub: r for r in J.publisher_summary(spark, odd).collect()}
    assert got.keys() == publishers.keys()
    for pub, journals in publishers.items():
        articles = [m["n_articles"] for m in journals if m.get("n_articles") is not None]
        factors = [m["factor"] for m in journals if m.get("factor") is not None]
        r = got[pub]
        assert (r.n_journals, r.best_rank) == (len(journals), min(m["rank"] for m in journals))
        assert r.total_articles == (sum(articles) if articles else None)
        assert r.mean_factor == (pytest.approx(sum(factors) / len(factors)) if factors else None)
