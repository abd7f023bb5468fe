"""Citation jobs: one distinct directed graph from both link feeds, and what is
computed on it (counts, rankings, journal matrix, pairs, PageRank, components,
distances, sketches).

Edges point from the citing item (referrer) to the cited one (referent).
Reference lists are read from the citing paper's page, cited-by lists from
the cited paper's page; the latter's referrers still carry '.html', which is
removed when the graph is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.keys import is_article_path, path_journal, strip_html_suffix
from quire.operators.graph import connected_components, distances_to, pagerank
from quire.operators.pairs import shared_group_pairs
from quire.plans import articles as A
from quire.sources.feeds import CITATION_EDGES, REFERENCE_EDGES, read_feed

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def links(references: DataFrame, citations: DataFrame) -> DataFrame:
    """The links of both feeds, one row per sighting.

    Those with a NULL or empty side, or from an item to itself, are dropped.
    """
    refs = references.select(
        "referrer", "referent", "load_ts", F.lit(True).alias("_r"), F.lit(False).alias("_c")
    )
    cits = citations.select(
        strip_html_suffix("referrer").alias("referrer"), "referent", "load_ts",
        F.lit(False).alias("_r"), F.lit(True).alias("_c"),
    )
    return refs.unionByName(cits).where(
        F.col("referrer").isNotNull() & F.col("referent").isNotNull()
        & (F.col("referrer") != "") & (F.col("referent") != "")
        & (F.col("referrer") != F.col("referent"))
    )


def build_graph(references: DataFrame, citations: DataFrame) -> DataFrame:
    """Distinct (referrer, referent) pairs with provenance and first sighting.

    One partially aggregated group-by on the pair, so a heavily cited item is
    spread over tasks by its citing side.
    """
    return links(references, citations).groupBy("referrer", "referent").agg(
        F.max("_r").alias("in_references"), F.max("_c").alias("in_citations"), F.min("load_ts").alias("first_seen")
    )


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, tables_dir, REFERENCE_EDGES), read_feed(spark, tables_dir, CITATION_EDGES)


def graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_graph(*_feeds(spark, tables_dir))


def counts(g: DataFrame) -> DataFrame:
    return g.groupBy("referent").agg(
        F.count("*").alias("n_citing"),
        F.sum(is_article_path("referrer").cast("long")).alias("n_citing_articles"),
    )


# ---------------------------------------------------------------- queries


def citation_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged, distinct citation graph with provenance."""
    return graph(spark, tables_dir)


def citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cited item: distinct citing items and how many of them are articles."""
    return counts(graph(spark, tables_dir))


def top_cited_papers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most cited items, ties by path; planned as a top-k."""
    top = counts(graph(spark, tables_dir)).orderBy(F.desc("n_citing"), "referent").limit(k)
    # The window sees only the k rows left after the top-k.
    place = F.row_number().over(Window.orderBy(F.desc("n_citing"), "referent"))
    return top.select(place.alias("place"), "referent", "n_citing")


def journal_citation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct article-to-article citation pairs counted per journal pair."""
    g = graph(spark, tables_dir).where(is_article_path("referrer") & is_article_path("referent"))
    return (
        g.groupBy(path_journal("referrer").alias("citing_journal"), path_journal("referent").alias("cited_journal"))
        .agg(F.count("*").alias("n_pairs"))
        .withColumn("self", F.col("citing_journal") == F.col("cited_journal"))
    )


def mutual_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that cite each other."""
    g = graph(spark, tables_dir).select("referrer", "referent")
    back = g.select(F.col("referent").alias("referrer"), F.col("referrer").alias("referent"))
    return (
        g.join(back, ["referrer", "referent"], "left_semi")
        .where(F.col("referrer") < F.col("referent"))
        .select(F.col("referrer").alias("item_a"), F.col("referent").alias("item_b"))
    )


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited article paths that are not registered articles, with citing counts."""
    g = graph(spark, tables_dir).where(is_article_path("referent"))
    registry = A.article_registry(spark, tables_dir).select(F.col("aref").alias("referent"))
    # Counted first: a paper with a tenth of all links is one row in the join.
    return g.groupBy("referent").agg(F.count("*").alias("n_citing")).join(registry, "referent", "left_anti")


def cocitation_pairs(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    """Pairs of items cited together by at least ``min_shared`` citing items."""
    return shared_group_pairs(links(*_feeds(spark, tables_dir)), "referrer", "referent", min_shared)


def bibliographic_coupling(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    """Pairs of citing items sharing at least ``min_shared`` references, with Jaccard."""
    pairs = shared_group_pairs(links(*_feeds(spark, tables_dir)), "referent", "referrer", min_shared, with_sizes=True)
    either = F.col("groups_a") + F.col("groups_b") - F.col("n_shared")
    return pairs.select("item_a", "item_b", "n_shared", (F.col("n_shared") / either).alias("jaccard"))


def citation_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of every item in the citation graph."""
    ranks = pagerank(graph(spark, tables_dir), "referrer", "referent", damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("item"), "score")


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components: smallest path of the component and its size."""
    comp = connected_components(graph(spark, tables_dir), "referrer", "referent")
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("item"), "component", "size")


def citation_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that reach the most cited item, with the shortest chain length."""
    g = graph(spark, tables_dir)
    source = counts(g).orderBy(F.desc("n_citing"), "referent").limit(1).select(F.col("referent").alias("node"))
    hops = distances_to(g, source, "referrer", "referent")
    return hops.select(F.col("node").alias("item"), F.col("hops").cast("int").alias("hops"))


def approx_distinct_referents(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct referents per citing journal, estimated with HyperLogLog++.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps
    estimates well inside a 5% error while each group's state stays a few KB.
    """
    refs = read_feed(spark, tables_dir, REFERENCE_EDGES)
    group = F.when(is_article_path("referrer"), path_journal("referrer")).otherwise(F.lit("other"))
    return refs.groupBy(group.alias("citing_journal")).agg(
        F.approx_count_distinct("referent", rsd).cast("double").alias("est_referents")
    )


def approx_citation_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of citing counts from a mergeable quantile sketch (rank error 1/accuracy)."""
    c = counts(graph(spark, tables_dir))
    est = c.agg(F.percentile_approx("n_citing", list(QUANTILES), accuracy).alias("_v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("v"))).alias("_p")
    ).select(F.col("_p.q").alias("q"), F.col("_p.v").cast("long").alias("value"))


# Reference SQL (DuckDB dialect): the merged distinct citation graph.
CITATION_GRAPH_SQL = r"""
WITH edges AS (
    SELECT referrer, referent, load_ts, true AS r, false AS c FROM reference_edges
    UNION ALL
    SELECT CASE WHEN ends_with(referrer, '.html') THEN left(referrer, length(referrer) - 5) ELSE referrer END,
           referent, load_ts, false, true
    FROM citation_edges
)
SELECT referrer, referent, bool_or(r) AS in_references, bool_or(c) AS in_citations, min(load_ts) AS first_seen
FROM edges
WHERE referrer IS NOT NULL AND referent IS NOT NULL AND referrer <> '' AND referent <> '' AND referrer <> referent
GROUP BY referrer, referent
"""

# Reference SQL: distinct citing items per cited item, and how many are articles.
CITATION_COUNTS_SQL = r"""
WITH graph AS ({graph})
SELECT referent, count(*) AS n_citing, sum(CASE WHEN starts_with(referrer, '/a/') THEN 1 ELSE 0 END) AS n_citing_articles
FROM graph GROUP BY referent
""".format(graph=CITATION_GRAPH_SQL)

# Reference SQL: the hundred most cited items.
TOP_CITED_SQL = r"""
WITH counts AS ({counts})
SELECT CAST(row_number() OVER (ORDER BY n_citing DESC, referent) AS INTEGER) AS place, referent, n_citing
FROM counts
ORDER BY n_citing DESC, referent
LIMIT 100
""".format(counts=CITATION_COUNTS_SQL)

# Reference SQL: distinct article-to-article pairs per journal pair.
JOURNAL_CITATION_MATRIX_SQL = r"""
WITH graph AS ({graph})
SELECT substr(referrer, 4, 3) || '/' || substr(referrer, 8, 6) AS citing_journal,
       substr(referent, 4, 3) || '/' || substr(referent, 8, 6) AS cited_journal,
       count(*) AS n_pairs,
       substr(referrer, 4, 3) || '/' || substr(referrer, 8, 6) = substr(referent, 4, 3) || '/' || substr(referent, 8, 6) AS self
FROM graph
WHERE starts_with(referrer, '/a/') AND starts_with(referent, '/a/')
GROUP BY ALL
""".format(graph=CITATION_GRAPH_SQL)

# Reference SQL: pairs of items citing each other.
MUTUAL_CITATIONS_SQL = r"""
WITH graph AS ({graph})
SELECT g.referrer AS item_a, g.referent AS item_b
FROM graph g JOIN graph h ON h.referrer = g.referent AND h.referent = g.referrer
WHERE g.referrer < g.referent
""".format(graph=CITATION_GRAPH_SQL)

# Reference SQL: cited article paths that are not registered articles.
DANGLING_REFERENCES_SQL = r"""
WITH graph AS ({graph}), registry AS ({registry})
SELECT referent, count(*) AS n_citing
FROM graph
WHERE starts_with(referent, '/a/') AND referent NOT IN (SELECT aref FROM registry)
GROUP BY referent
""".format(graph=CITATION_GRAPH_SQL, registry=A.ARTICLE_REGISTRY_SQL)


def article_year(path) -> F.Column:
    """Publication year written in an article path ('v<volume>y<year>...'), NULL when absent."""
    year = F.regexp_extract(F.substr(path, F.lit(15)), r"^v[0-9]+y([0-9]{4})", 1)
    return F.when(is_article_path(path) & (year != ""), year.cast("int"))


def journal_self_citation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per citing journal: distinct article-to-article citations and the share staying in the journal."""
    matrix = journal_citation_matrix(spark, tables_dir)
    return matrix.groupBy("citing_journal").agg(
        F.sum("n_pairs").cast("long").alias("n_pairs"),
        F.sum(F.when(F.col("self"), F.col("n_pairs")).otherwise(0)).cast("long").alias("n_self"),
    ).withColumn("share", F.col("n_self") / F.col("n_pairs"))


def citation_half_life(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per cited journal: how old its articles are when cited.

    Age is the citing article's year minus the cited article's year, both read
    from the paths; pairs without both years are left out. The median age
    (the citation half-life) comes from a mergeable quantile sketch, so a
    journal cited by a third of all papers is still summarised in parallel.
    """
    g = graph(spark, tables_dir).where(is_article_path("referrer") & is_article_path("referent"))
    aged = g.select(
        path_journal("referent").alias("cited_journal"),
        (article_year(F.col("referrer")) - article_year(F.col("referent"))).alias("age"),
    ).where(F.col("age").isNotNull())
    return aged.groupBy("cited_journal").agg(
        F.count("*").alias("n_citations"),
        F.percentile_approx("age", 0.5, accuracy).cast("double").alias("half_life"),
        F.avg("age").alias("mean_age"),
    )
