import itertools
import random

import numpy as np

from quire.llm.mixing import document_mix, knapsack, mix_sources


def shares(sizes, most=3.0):
    """Targets by capping and resharing until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return capped | target
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]


def check(rows, slack):
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 3 * r["size"]
    want = shares(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
    assert all(abs(taken[s] - want[s]) <= slack for s in sizes), (taken, want)


def test_targets_are_met_to_the_word_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "a", "b", "é", "Z", None, ""]), "x") for i in range(600)]
    rows += [(1000, None, "a", "x"), (1001, "", "only", "x"), (1002, " \n\x0b\x85", "b", "x"), (1003, "w", "one", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, weight string")
    got = mix_sources(frame).collect()
    assert len(got) == len(rows)
    check(got, 0.5)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(frame.repartition(5)).collect()))


def test_repeated_rows_lone_documents_and_empty_table(spark):
    schema = "doc_id long, text string, source string"
    check(mix_sources(spark.createDataFrame([(1, "a b", "s")] * 4 + [(None, "a b c", "t")] * 2, schema)).collect(), 3)
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0


def test_given_weights(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 4.0)], "source string, weight double")
    assert dict(mix_sources(docs, weights).groupBy("source").sum("taken").collect()) == {"a": 400, "b": 1600}


def test_knapsack_against_all_subsets():
    rng = np.random.default_rng(4)
    for _ in range(60):
        sizes, counts = np.unique(rng.integers(0, 12, 4)), rng.integers(0, 4, 4)
        counts = counts[: len(sizes)]
        budget = int(rng.integers(0, 60))
        sums = {sum(n * s for n, s in zip(x, sizes, strict=True)) for x in itertools.product(*(range(c + 1) for c in counts))}
        taken = knapsack(sizes, counts, budget)
        assert (taken <= counts).all() and (taken * sizes).sum() == max(s for s in sums if s <= budget)


def test_all_documents(spark, sf01, odd):
    for tables in (sf01, odd):
        check(document_mix(spark, tables).collect(), 10)  # words, of targets of thousands
