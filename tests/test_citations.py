import itertools
from collections import defaultdict, deque

import numpy as np
import pytest

from quire.operators import pairs
from quire.operators.pairs import shared_group_pairs
from quire.plans import citations as C


@pytest.fixture(scope="module")
def edges(spark, sf01):
    return [(r.referrer, r.referent) for r in C.graph(spark, sf01).select("referrer", "referent").collect()]


def brute_pairs(memberships, min_shared):
    groups = defaultdict(set)
    for g, i in memberships:
        groups[g].add(i)
    counts = defaultdict(int)
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {(a, b, n) for (a, b), n in counts.items() if n >= min_shared}


def test_graph_drops_bad_pairs_and_merges_feeds(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    refs = spark.createDataFrame(
        [("/a/x", "/a/y", t2), ("/a/x", "/a/x", t1), ("/a/x", "", t1), ("/a/z", "/a/y", t1)],
        "referrer string, referent string, load_ts timestamp_ntz",
    )
    cits = spark.createDataFrame(
        [("/a/y", "/a/x.html", t1), ("/a/y", "/a/w.html", t2)], "referent string, referrer string, load_ts timestamp_ntz"
    )
    got = {tuple(r) for r in C.build_graph(refs, cits).collect()}
    assert got == {
        ("/a/x", "/a/y", True, True, t1),
        ("/a/z", "/a/y", True, False, t1),
        ("/a/w", "/a/y", False, True, t2),
    }


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4, 5])
def test_shared_pairs_exact_with_hot_groups(spark, min_shared):
    # A made-up membership table with one very large group and overlapping small ones.
    rows = [("hot", f"i{k:02d}") for k in range(12)]
    rows += [("g1", "i01"), ("g1", "i02"), ("g1", "i03"), ("g2", "i01"), ("g2", "i02"), ("g3", "i02"), ("g3", "i05")]
    rows += [("hot2", f"i{k:02d}") for k in range(0, 12, 2)] + [("hot3", f"i{k:02d}") for k in range(0, 12, 3)]
    df = spark.createDataFrame(rows, "g string, i string")
    got = {tuple(r) for r in shared_group_pairs(df, "g", "i", min_shared).collect()}
    assert got == brute_pairs(rows, min_shared)


def test_shared_pairs_do_not_depend_on_what_counts_as_large(spark):
    # Made-up memberships: pairs are found whichever groups count as large.
    rows = [(f"g{g}", f"i{i:02d}") for g in range(9) for i in range(14) if (i * 7 + g * g) % (g + 2) < 2]
    df = spark.createDataFrame(rows, "g string, i string")
    for large_group in (1, 4, 1000):
        got = [tuple(r) for r in shared_group_pairs(df, "g", "i", 3, large_group).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_pairs(rows, 3)


def test_texts_with_the_same_short_name_stay_apart(spark, monkeypatch):
    # Made-up memberships; the first names given are so short that many texts share one.
    rows = [(f"g{g}", f"i{i}") for g in range(6) for i in range(8) if (i + g) % 3] * 2
    name = pairs.short_name
    monkeypatch.setattr(pairs, "short_name", lambda text, salt: name(text, salt) if salt else name(text, 0) % 4)
    got = shared_group_pairs(spark.createDataFrame(rows, "g string, i string"), "g", "i", 3, with_sizes=True).collect()
    groups = {i: len({g for g, x in rows if x == i}) for _, i in rows}
    assert {tuple(r) for r in got} == {(a, b, n, groups[a], groups[b]) for a, b, n in brute_pairs(set(rows), 3)}


@pytest.mark.parametrize("query", [C.cocitation_pairs, C.bibliographic_coupling])
def test_pairs_are_searched_without_the_texts_of_the_feeds(spark, sf01, query):
    # The feeds are read before the search, which moves short names only.
    assert not [f for f in query(spark, sf01).inputFiles() if "_edges" in f]


def test_cocitation_matches_brute_force(spark, sf01, edges):
    got = {tuple(r) for r in C.cocitation_pairs(spark, sf01).collect()}
    assert got == brute_pairs(edges, 3)


def test_coupling_matches_brute_force(spark, sf01, edges):
    deg = defaultdict(int)
    for a, _ in edges:
        deg[a] += 1
    expected = {
        (a, b, n, n / (deg[a] + deg[b] - n)) for a, b, n in brute_pairs([(t, s) for s, t in edges], 3)
    }
    got = {tuple(r) for r in C.bibliographic_coupling(spark, sf01).collect()}
    assert {g[:3] for g in got} == {e[:3] for e in expected}
    exp = {e[:2]: e[3] for e in expected}
    assert all(abs(g[3] - exp[g[:2]]) < 1e-12 for g in got)


def test_components_match_union_find(spark, sf01, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {(n, min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {tuple(r) for r in C.citation_components(spark, sf01).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf01, edges):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: k for k, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[idx[a]].append(idx[b])
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.0)
        dangling = sum(pr[k] for k in range(n) if not out[k])
        for k, targets in out.items():
            for t in targets:
                new[t] += pr[k] / len(targets)
        new = 0.15 / n + 0.85 * (new + dangling / n)
        if np.abs(new - pr).sum() < 1e-15:
            pr = new
            break
        pr = new
    got = {r.item: r.score for r in C.citation_pagerank(spark, sf01).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - pr[idx[k]]) for k in nodes) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-8


def test_distance_matches_bfs(spark, sf01, edges):
    cited = defaultdict(set)
    for a, b in edges:
        cited[b].add(a)
    source = sorted(cited, key=lambda x: (-len(cited[x]), x))[0]
    hops = {source: 0}
    queue = deque([source])
    while queue:
        x = queue.popleft()
        for y in cited.get(x, ()):
            if y not in hops:
                hops[y] = hops[x] + 1
                queue.append(y)
    got = {r.item: r.hops for r in C.citation_distance(spark, sf01).collect()}
    assert got == hops


def test_quantiles_within_rank_error(spark, sf01, edges):
    cited = defaultdict(set)
    for a, b in edges:
        cited[b].add(a)
    values = np.array(sorted(len(v) for v in cited.values()))
    m = len(values)
    for r in C.approx_citation_quantiles(spark, sf01).collect():
        v = r.value
        assert (values <= v).sum() >= (r.q - 0.005) * m
        assert (values < v).sum() <= (r.q + 0.005) * m


def test_distinct_estimates_within_five_percent(spark, sf01):
    refs = spark.read.parquet(f"{sf01}/reference_edges.parquet").collect()
    exact = defaultdict(set)
    for r in refs:
        a = r.referrer
        group = f"{a[3:6]}/{a[7:13]}" if a and a.startswith("/a/") else "other"
        exact[group].add(r.referent)
    got = {r.citing_journal: r.est_referents for r in C.approx_distinct_referents(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - len(s)) <= 0.05 * len(s) for g, s in exact.items())


def test_self_citation_share_and_half_life(spark, sf01, edges):
    import re
    import statistics

    def journal(p):
        return f"{p[3:6]}/{p[7:13]}"

    def year(p):
        m = re.match(r"^v[0-9]+y([0-9]{4})", p[14:])
        return int(m.group(1)) if p.startswith("/a/") and m else None

    pairs = [(a, b) for a, b in edges if a.startswith("/a/") and b.startswith("/a/")]
    share = defaultdict(lambda: [0, 0])
    ages = defaultdict(list)
    for a, b in pairs:
        share[journal(a)][0] += 1
        share[journal(a)][1] += journal(a) == journal(b)
        if year(a) is not None and year(b) is not None:
            ages[journal(b)].append(year(a) - year(b))
    got = {r.citing_journal: (r.n_pairs, r.n_self) for r in C.journal_self_citation_share(spark, sf01).collect()}
    assert got == {k: tuple(v) for k, v in share.items()}
    for r in C.citation_half_life(spark, sf01).collect():
        values = sorted(ages[r.cited_journal])
        assert r.n_citations == len(values)
        assert abs(r.mean_age - statistics.mean(values)) < 1e-9
        below = sum(1 for v in values if v <= r.half_life)
        assert below >= 0.5 * len(values) - 1
