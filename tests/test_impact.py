import random
from collections import defaultdict

from quire.operators.ranking import competition_rank, h_indices
from quire.plans import articles as A
from quire.plans import citations as C
from quire.plans import impact as I
from quire.plans import papers as P


def brute_h(counts):
    return max((h for h in range(1, len(counts) + 1) if sum(c >= h for c in counts) >= h), default=0)


def test_h_index_with_one_large_group(spark):
    rng = random.Random(1)
    groups = {"large": [rng.choice([0, 0, 1, 7, rng.randrange(400)]) for _ in range(5000)], "none": [0, 0, 0], "one": [9],
              "square": [5, 4, 4, 4], "ties": [3, 3, 3, 3]}
    groups |= {f"g{i}": [rng.randrange(12) for _ in range(rng.randrange(1, 15))] for i in range(60)}
    rows = [(g, c) for g, counts in groups.items() for c in counts]
    got = {tuple(r) for r in h_indices(spark.createDataFrame(rows, "g string, n long"), ["g"], "n").collect()}
    assert got == {(g, len(c), sum(c), brute_h(c)) for g, c in groups.items()}


def test_rank_of_ties_and_nulls_over_many_ranges(spark):
    rng = random.Random(2)
    values = [None, None, *[0.0] * 700, *(rng.randrange(300) / 7 for _ in range(900))]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(7)
    known = [v for v in values if v is not None]
    got = {r.id: r.place for r in competition_rank(frame, "v", "place").collect()}
    assert got == {i: None if v is None else 1 + sum(k > v for k in known) for i, v in enumerate(values)}


def test_citation_indices_match_brute_force(spark, sf01):
    paths = defaultdict(set)
    journals = defaultdict(set)
    for r in A.article_registry(spark, sf01).collect():
        paths[r.aref].add(r.aid)
        journals[f"{r.pub}/{r.jour}"].add(r.aid)
    citing = defaultdict(set)
    for r in C.graph(spark, sf01).collect():
        for aid in paths.get(r.referent, ()):
            citing[aid].add(r.referrer)
    authors = defaultdict(set)
    for r in P.paper_author_sync(spark, sf01).where("ts_arch is null").collect():
        if r.author:
            authors[r.author].add(r.aid)
    expected = set()
    for kind, holders in (("journal", journals), ("author", authors)):
        for holder, aids in holders.items():
            counts = [len(citing[a]) for a in aids]
            expected.add((kind, holder, len(counts), sum(counts), brute_h(counts)))
    assert {tuple(r) for r in I.citation_indices(spark, sf01).collect()} == expected


def test_a_lone_cited_paper_scores_one(spark):
    papers = [("lone", 2001, 7), ("a", 2000, 4), ("b", 2000, 0), ("none", 2002, 0), ("undated", None, 3), ("unplaced", 2000, 50)]
    fields = [("lone", "A"), ("lone", "B"), ("a", "A"), ("a", "C"), ("b", "A"), ("none", "A"), ("undated", "A")]
    rows = I.normalised_citations(
        spark.createDataFrame(papers, "aid string, year int, n_citations long"), spark.createDataFrame(fields, "aid string, field string")
    ).collect()
    assert {r.aid: (r.expected, r.score) for r in rows} == {"lone": (7.0, 1.0), "a": (3.0, 4 / 3), "b": (2.0, 0.0), "none": (0.0, None)}


def test_normalised_citations_match_brute_force(spark, sf01):
    letters = defaultdict(set)
    for r in P.paper_subject_code_sync(spark, sf01).where("ts_arch is null").collect():
        code = r.jel_code
        if len(code) == 3 and code.isascii() and code[0].isalpha() and code[1:].isdigit():
            letters[r.aid].add(code[0].upper())
    paths = {r.aref: r.aid for r in A.article_registry(spark, sf01).collect()}
    citing = defaultdict(set)
    for r in C.graph(spark, sf01).collect():
        if r.referent in paths:
            citing[paths[r.referent]].add(r.referrer)
    years = {r.aid: r.year for r in P.paper_core_history(spark, sf01).where("ts_arch is null").collect() if r.year and letters[r.aid]}
    groups = defaultdict(list)
    for aid, year in years.items():
        for letter in letters[aid]:
            groups[year, letter].append(len(citing[aid]))
    got = I.field_normalised_citations(spark, sf01).collect()
    assert {r.aid for r in got} == set(years)
    for r in got:
        means = [sum(g) / len(g) for g in (groups[r.year, letter] for letter in letters[r.aid])]
        expected = sum(means) / len(means)
        assert (r.year, r.n_citations) == (years[r.aid], len(citing[r.aid])) and abs(r.expected - expected) < 1e-9
        assert r.score is None if expected == 0 else abs(r.score - r.n_citations / expected) < 1e-9
