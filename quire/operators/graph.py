"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregation; state between rounds is written to
the shared checkpoint folder (``cut_lineage``) so plans stay small and a lost
executor recomputes one round, not all of them. Only scalars (a convergence
measure, a count) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quire.session import cut_lineage


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tol: float = 1e-9,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly.

    Solves PR(v) = (1-d)/N + d * (sum_{u->v} PR(u)/outdeg(u) + D/N), where D
    is the score of nodes without out-edges; scores sum to 1. Iterates until
    the L1 change between rounds is below ``tol`` (the distance to the fixed
    point is then below tol * d / (1 - d)).

    Returns ``node, score``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    ends = e.select(F.col("src").alias("node"), F.lit(1).alias("out")).unionAll(e.select(F.col("dst").alias("node"), F.lit(0).alias("out")))
    nodes = cut_lineage(
        ends.groupBy("node").agg(F.sum("out").alias("n_out")).select(F.monotonically_increasing_id().alias("id"), "node", "n_out")
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # Links are kept as numbers, listed by the node that they leave. Both sides of every
    # join grow with the graph, so none is broadcast.
    numbered = e.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from"), "n_out").hint("merge"), "src").join(
        nodes.select(F.col("node").alias("dst"), F.col("id").alias("to"), (F.col("n_out") > 0).alias("passes_on")).hint("merge"), "dst"
    )
    lists = cut_lineage(numbered.groupBy(F.col("from").alias("id"), "n_out", "passes_on").agg(F.collect_list("to").alias("to")))
    base = (1.0 - damping) / n

    def received(links: DataFrame, ranks: DataFrame) -> DataFrame:
        shares = links.join(ranks.select("id", "rank").hint("merge"), "id").select(F.explode("to").alias("id"), (F.col("rank") / F.col("n_out")).alias("share"))
        return shares.groupBy("id").agg(F.sum("share").alias("received"))

    def scored(dangling_mass: float) -> Column:
        return F.lit(base + damping * dangling_mass / n) + damping * F.coalesce(F.col("received"), F.lit(0.0))

    # Only nodes with out-links pass scores on, so the rounds need no others. All scores
    # sum to 1, which gives the mass of the rest.
    inner = lists.where("passes_on")
    ranks = cut_lineage(nodes.where("n_out > 0").select("id", F.lit(1.0 / n).alias("rank")))
    mass = ranks.count() / n
    while True:
        new = ranks.join(received(inner, ranks).hint("merge"), "id", "left").select(
            "id", scored(1.0 - mass).alias("rank"), F.col("rank").alias("_prev")
        )
        # Each round reads the previous ranks twice, so an uncut plan would
        # double per round: every round is written to the checkpoint folder.
        # The convergence measure and the mass are observed while that write
        # runs, so a round costs one job.
        stats_of_round = Observation()
        new = cut_lineage(new.observe(
            stats_of_round, F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"), F.sum("rank").alias("mass")
        ))
        stats = stats_of_round.get
        ranks, mass = new.drop("_prev"), stats["mass"] or 0.0
        # The others change by no more than these do, all together.
        if stats["delta"] is None or 2 * stats["delta"] < tol:
            break
    return nodes.join(received(lists, ranks).hint("merge"), "id", "left").select("node", scored(1.0 - mass).alias("score"))


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    lower = both.where(F.col("v") < F.col("u"))
    low = lower.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = lower.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = low.select("u", F.col("m").alias("v"))
    return linked.union(selves).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Weakly connected components by alternating large-star and small-star rounds.

    The method of Kiveris et al. (2014) needs O(log^2 n) rounds whatever the
    diameter; each round is a group-by and a join. At the fixed point every
    node links to the smallest node of its component.

    Returns ``node, component`` where component is the smallest node (by
    code point) of the node's component. Isolated nodes are not in ``edges``
    and so not in the result.
    """
    edges = cut_lineage(
        edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(
            F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
        ).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    )
    nodes = edges.select(F.col("u").alias("node")).union(edges.select(F.col("v").alias("node"))).distinct()
    fingerprint = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")]
    before = edges.agg(*fingerprint).first()
    while True:
        small = cut_lineage(_small_star(_large_star(edges)))
        after = small.agg(*fingerprint).first()
        # A different size or hash fingerprint proves a change; equal ones are
        # confirmed with an exact set comparison before stopping.
        same = tuple(after) == tuple(before) and (
            small.exceptAll(edges).limit(1).count() == 0 and edges.exceptAll(small).limit(1).count() == 0
        )
        edges, before = small, after
        if same:
            break
    # At the fixed point each edge is (node, smallest node of its component).
    links = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).where(
        F.col("component") < F.col("node")
    )
    return nodes.join(links, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def distances_to(edges: DataFrame, source, src: str = "src", dst: str = "dst") -> DataFrame:
    """Least number of edges on a directed path from each node to ``source``.

    Breadth-first search backwards from ``source`` along ``src -> dst`` edges,
    one join per level, until no new node is reached. ``source`` is a
    one-row DataFrame with column ``node``. Returns ``node, hops``.
    """
    e = cut_lineage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    visited = cut_lineage(source.select("node", F.lit(0).alias("hops")))
    frontier = visited
    hops = 0
    while True:
        hops += 1
        reached = (
            e.join(frontier.select(F.col("node").alias("dst")), "dst")
            .select(F.col("src").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
        )
        frontier = cut_lineage(reached.select("node", F.lit(hops).alias("hops")))
        if frontier.limit(1).count() == 0:
            break
        # Each level is written once; what is visited is the union of the written levels.
        visited = visited.unionByName(frontier)
    return visited
