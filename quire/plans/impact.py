"""What the collected citations say about authors and journals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.history import current_rows
from quire.operators.ranking import competition_rank, h_indices
from quire.plans import articles as A
from quire.plans import citations as C
from quire.plans import journals as J
from quire.plans import papers as P
from quire.session import cut_lineage
from quire.sources.feeds import PAPER_FEED, read_feed


def cited_papers(registry: DataFrame, graph: DataFrame) -> DataFrame:
    """``aid, n``: the different items that cite any path registered for a paper, where there are any."""
    # Each pair is one row, so a paper with a tenth of all links is counted by many tasks.
    citing = graph.join(registry.select("aid", F.col("aref").alias("referent")), "referent")
    return citing.select("aid", "referrer").distinct().groupBy("aid").agg(F.count("*").alias("n"))


def citation_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """h-index, papers and citations of every author and journal.

    A paper's citations are the different items that cite any path registered for it.
    """
    registry = A.article_registry(spark, tables_dir)
    cited = cited_papers(registry, C.graph(spark, tables_dir))
    papers = registry.select("aid", F.concat("pub", F.lit("/"), "jour").alias("journal")).distinct()
    papers = papers.join(cited, "aid", "left").select("aid", "journal", F.coalesce("n", F.lit(0)).alias("n"))
    authors = current_rows(P.paper_author_sync(spark, tables_dir)).where("author <> ''").select("aid", "author").distinct()
    held = papers.select(F.lit("journal").alias("kind"), F.col("journal").alias("holder"), "n").unionByName(
        authors.join(papers, "aid").select(F.lit("author").alias("kind"), F.col("author").alias("holder"), "n")
    )
    return h_indices(held, ["kind", "holder"], "n")


def own_journal_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals ranked by collected citations per registered article, beside their published rank and factor."""
    cited = C.counts(C.graph(spark, tables_dir)).select(F.col("referent").alias("aref"), "n_citing")
    output = A.article_registry(spark, tables_dir).join(cited, "aref", "left").groupBy("pub", "jour").agg(
        F.count("*").alias("n_articles"), F.coalesce(F.sum("n_citing"), F.lit(0)).alias("n_citations")
    )
    published = J.ranking_report(spark, tables_dir).select("pub", "jour", "rank", "factor")
    none = F.lit(0).cast("bigint")
    rated = published.join(output, ["pub", "jour"], "left").select(
        "pub", "jour", F.coalesce("n_articles", none).alias("n_articles"), F.coalesce("n_citations", none).alias("n_citations"),
        (F.col("n_citations") / F.col("n_articles")).alias("own_factor"), "rank", "factor",
    )
    return competition_rank(rated, "own_factor", "own_rank").select(
        "pub", "jour", "n_articles", "n_citations", "own_factor", "own_rank", "rank", "factor"
    )


def normalised_citations(papers: DataFrame, fields: DataFrame) -> DataFrame:
    """Citations of ``papers`` (``aid, year, n_citations``) against the average of their fields and year.

    ``fields`` has the distinct ``aid, field``. ``expected`` is the average, over the paper's
    fields, of the mean citations of all papers of that field and year. Papers without a
    year or a field are left out; ``score`` is NULL where nothing was expected.
    """
    placed = papers.where("year is not null").join(fields, "aid")
    means = placed.groupBy("year", "field").agg(F.avg("n_citations").alias("mean"))
    # A field and year is one row of few here, so the largest field is no hot key of the join.
    return placed.join(means, ["year", "field"]).groupBy("aid", "year", "n_citations").agg(F.avg("mean").alias("expected")).select(
        "aid", "year", "n_citations", "expected",
        F.when(F.col("expected") > 0, F.col("n_citations") / F.col("expected")).alias("score"),
    )


def field_normalised_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations of every current paper against those of papers of the same subject letters and year."""
    registry = cut_lineage(A.article_registry(spark, tables_dir))
    feed = read_feed(spark, tables_dir, PAPER_FEED)
    cited = cited_papers(registry, C.graph(spark, tables_dir))
    papers = current_rows(P.core_versions(feed, registry)).join(cited, "aid", "left").select(
        "aid", "year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_citations")
    )
    codes = current_rows(P.member_versions(feed, registry, "subject_codes")).where(F.col("jel_code").rlike(r"\A[A-Za-z][0-9]{2}\z"))
    fields = codes.select("aid", F.upper(F.substring("jel_code", 1, 1)).alias("field")).distinct()
    return normalised_citations(papers, fields)


# Reference SQL (DuckDB dialect): citations per article of every registered journal, ranked.
# The published rank and factor are those of the journal's row in the last valid load.
OWN_JOURNAL_RANKING_SQL = r"""
WITH journals AS ({journals}), articles AS ({articles}), graph AS ({graph}),
cited AS (SELECT referent, count(*) AS n FROM graph GROUP BY referent),
output AS (
    SELECT pub, jour, count(*) AS n_articles, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_citations
    FROM articles LEFT JOIN cited ON aref = referent GROUP BY pub, jour
),
last_load AS (
    SELECT substr(kuerzel, 1, 3) AS pub, substr(kuerzel, 5, 6) AS jour, max(rank) AS rank, max(factor) AS factor
    FROM (SELECT DISTINCT * REPLACE (rtrim(kuerzel) AS kuerzel) FROM journal_feed WHERE length(rtrim(kuerzel)) = 10
          AND substr(kuerzel, 4, 1) = '/' AND load_ts = (SELECT max(load_ts) FROM journal_feed))
    GROUP BY pub, jour HAVING count(*) = 1
),
rated AS (
    SELECT pub, jour, coalesce(n_articles, 0) AS n_articles, coalesce(n_citations, 0) AS n_citations,
           n_citations / n_articles AS own_factor, rank, factor
    FROM journals LEFT JOIN output USING (pub, jour) LEFT JOIN last_load USING (pub, jour)
)
SELECT pub, jour, n_articles, n_citations, own_factor,
       CASE WHEN own_factor IS NOT NULL THEN CAST(rank() OVER (ORDER BY own_factor DESC NULLS LAST) AS INTEGER) END AS own_rank,
       rank, factor
FROM rated
""".format(journals=J.JOURNAL_REGISTRY_SQL, articles=A.ARTICLE_REGISTRY_SQL, graph=C.CITATION_GRAPH_SQL)
