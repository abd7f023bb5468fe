"""Scrape jobs: extract from stored pages and land the results as feed loads.

Each job parses its pages once, writes what it extracted below a new folder, and
derives everything else from what it wrote. Loads are landed under the names and in
the shape of the feeds, so the folder serves every loader as a folder of feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import journals as J
from quire.plans import pages as G
from quire.session import new_run_folder
from quire.sources.feeds import (
    ARTICLE_INBOX,
    CITATION_EDGES,
    CRAWL_PAGES,
    JOURNAL_FEED,
    PAPER_FEED,
    REFERENCE_EDGES,
    feed_path,
    read_feed,
)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_rankings(pages: DataFrame, root: str) -> DataFrame:
    """Scrape all ranking pages; land a journal feed load per fetch and the rejects; the rows."""
    candidates = _written(G.ranking_candidates(pages), f"{root}/ranking_candidates")
    rows, rejected = G.extract_ranking(candidates)
    rejected.write.mode("errorifexists").parquet(f"{root}/ranking_rejects")
    rows = _written(rows, f"{root}/ranking_rows")
    G.as_journal_load(rows).write.mode("errorifexists").parquet(feed_path(root, JOURNAL_FEED))
    return rows


def land_listings(queue: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Walk the listing pages of queued journals; land the links as one inbox load; the links.

    The load is stamped with the crawl time: the newest fetch of a listing page.
    """
    links = _written(G.listing_walk(queue, pages)[0], f"{root}/listing_links")
    crawl_ts = pages.where(G.url_path().startswith("/s/")).agg(F.max("fetched_ts")).first()[0]
    G.as_inbox_load(links, crawl_ts).write.mode("errorifexists").parquet(feed_path(root, ARTICLE_INBOX))
    return links


def land_papers(pages: DataFrame, root: str) -> DataFrame:
    """Scrape all paper pages; land one paper load and its two edge loads; the paper rows."""
    fields = _written(G.paper_page_fields(pages), f"{root}/parsed_papers")
    for name, load in zip((PAPER_FEED, REFERENCE_EDGES, CITATION_EDGES), G.paper_page_loads(fields), strict=True):
        load.write.mode("errorifexists").parquet(feed_path(root, name))
    return G.paper_rows(fields)


def ranking_page_scrape(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Journal feed rows from every stored ranking page, landed as loads."""
    return land_rankings(read_feed(spark, tables_dir, CRAWL_PAGES), root or new_run_folder(spark, "ranking_page_scrape"))


def paper_page_scrape(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Paper feed rows from every stored paper page, landed with their links."""
    return land_papers(read_feed(spark, tables_dir, CRAWL_PAGES), root or new_run_folder(spark, "paper_page_scrape"))


def listing_crawl(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Article links from the listing pages of every queued journal, landed as an inbox load."""
    pages = read_feed(spark, tables_dir, CRAWL_PAGES)
    return land_listings(J.journal_queue(spark, tables_dir), pages, root or new_run_folder(spark, "listing_crawl"))
