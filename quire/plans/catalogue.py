"""From stored web pages to a catalogue of articles, with nothing else to start from.

Three flows follow each other, and what one stores decides what the next reads: the
ranking pages give the journals and their ranks, the ranks decide whose listing pages
are walked, and the paths found there decide which paper pages count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import journals as J
from quire.plans import loads, scrape_jobs
from quire.plans.papers import MEMBER_LISTS
from quire.session import new_run_folder
from quire.sources.feeds import CRAWL_PAGES, read_feed
from quire.streaming import pipelines as PL


def _members(warehouse, kind: str, name: str) -> DataFrame:
    """The current members of each paper in one sorted array."""
    column = MEMBER_LISTS[kind][1]
    rows = warehouse.current(f"ct_{PL.MEMBER_TABLES[kind]}", PL.member_schema(column))
    return rows.groupBy("aid").agg(F.array_sort(F.collect_set(column)).alias(name))


def crawl_to_catalogue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every article that the stored pages lead to, with its journal, rank, metadata and members.

    Reads ``crawl_pages`` alone. Below ``root`` stay the scraped loads (``feeds``) and the
    warehouse: journal and article registries, current and archive tables, link tables,
    rejected rows with their reasons and the audit log.
    """
    root = root or new_run_folder(spark, "crawl_to_catalogue")
    feeds = f"{root}/feeds"
    pages = read_feed(spark, tables_dir, CRAWL_PAGES)

    scrape_jobs.land_rankings(pages, feeds)
    ranking = loads.load_journals(spark, feeds, root, ("rank",))
    journals = ranking.current("idx_jid", PL.REGISTRY_SCHEMA)
    ranks = ranking.current("ct_journal_rank", PL.METRIC_SCHEMA).select("pub", "jour", F.col("value").cast("int").alias("rank"))

    scrape_jobs.land_listings(J.queue_of(ranks), pages, feeds)
    registry = loads.load_articles(spark, feeds, root, journals).current("idx_aid", PL.ARTICLE_SCHEMA)

    scrape_jobs.land_papers(pages, feeds)
    papers = loads.load_papers(spark, feeds, root, registry, parts=("core", "authors", "subject_codes", "edges"))
    core = papers.current("ct_pap_info_core", PL.CORE_SCHEMA).select("aid", "title", "year", "abstract")

    described = (
        registry.join(journals.select("pub", "jour", "journal"), ["pub", "jour"]).join(ranks, ["pub", "jour"], "left")
        .join(core, "aid", "left")
        .join(_members(papers, "authors", "authors"), "aid", "left")
        .join(_members(papers, "subject_codes", "jel_codes"), "aid", "left")
    )
    none = F.array().cast("array<string>")
    return described.select(
        "aid", "aref", "journal", "rank", "title", "year", "abstract",
        F.coalesce("authors", none).alias("authors"), F.coalesce("jel_codes", none).alias("jel_codes"),
    )
