"""Batch load jobs: apply whole feeds to a warehouse in one go.

The streaming pipelines' micro-batch handlers are plain callables of
``(DataFrame, batch_id)``, so a batch job hands them the whole feed as a
single batch: registries, current and archive tables, rejects and the audit
log are written exactly as a stream would write them, and the results are
read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import articles as A
from quire.plans import journals as J
from quire.session import new_run_folder
from quire.sources.feeds import ARTICLE_INBOX, JOURNAL_FEED, PAPER_FEED, read_feed
from quire.streaming import jobs as S
from quire.streaming import pipelines as PL
from quire.streaming.warehouse import Warehouse


def load_journals(
    spark: SparkSession, tables_dir: str, root: str, metrics: tuple[str, ...] = tuple(PL.METRIC_TABLES)
) -> Warehouse:
    """Apply every ranking load: registry, the histories of ``metrics``, rejects, audit."""
    handler = PL.JournalPipeline(spark, root, metrics)
    handler(read_feed(spark, tables_dir, JOURNAL_FEED), handler.wh.next_batch_id())
    return handler.wh


def load_articles(spark: SparkSession, tables_dir: str, root: str, journals: DataFrame | None = None) -> Warehouse:
    """Apply every discovery run: article registry, rejects, drained inbox, audit."""
    if journals is None:
        journals = J.journal_registry_load(spark, tables_dir)
    handler = PL.ArticlePipeline(spark, root, journals=journals)
    handler(read_feed(spark, tables_dir, ARTICLE_INBOX), handler.wh.next_batch_id())
    return handler.wh


def load_papers(
    spark: SparkSession, tables_dir: str, root: str, registry: DataFrame | None = None,
    parts: tuple[str, ...] = PL.PAPER_PARTS,
) -> Warehouse:
    """Apply every paper load: ``parts`` of core history, member sets and edge tables; rejects, audit."""
    if registry is None:
        registry = A.article_registry(spark, tables_dir)
    handler = PL.PaperPipeline(spark, root, tables_dir, registry=registry, parts=parts)
    handler(read_feed(spark, tables_dir, PAPER_FEED), handler.wh.next_batch_id())
    return handler.wh


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or new_run_folder(spark, name)


def _metric(wh: Warehouse, metric: str) -> DataFrame:
    name = PL.METRIC_TABLES[metric]
    versions = wh.current(f"ct_{name}", PL.METRIC_SCHEMA).unionByName(wh.appended(f"arch_{name}", PL.METRIC_SCHEMA))
    return versions.select(
        "pub", "jour", F.col("value").cast(J.METRIC_TYPES[metric]).alias(metric), "ts_entry", "ts_arch"
    )


# ---------------------------------------------------------------- load-job queries


def journal_registry_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register journals from all ranking loads; the registry as written."""
    wh = load_journals(spark, tables_dir, _root(spark, root, "journal_registry_load"), ())
    return wh.current("idx_jid", PL.REGISTRY_SCHEMA)


def journal_rank_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all ranking loads; current and archived rank versions as written."""
    return _metric(load_journals(spark, tables_dir, _root(spark, root, "journal_rank_history"), ("rank",)), "rank")


def journal_factor_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all ranking loads; current and archived impact-factor versions as written."""
    return _metric(load_journals(spark, tables_dir, _root(spark, root, "journal_factor_history"), ("factor",)), "factor")


def journal_article_count_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all ranking loads; current and archived article-count versions as written."""
    root = _root(spark, root, "journal_article_count_history")
    return _metric(load_journals(spark, tables_dir, root, ("n_articles",)), "n_articles")


def article_registry_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register article paths from all discovery runs; the registry as written."""
    wh = load_articles(spark, tables_dir, _root(spark, root, "article_registry_load"))
    return wh.current("idx_aid", PL.ARTICLE_SCHEMA)


def paper_core_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all paper loads; current and archived core versions as written."""
    return S.core_versions_of(load_papers(spark, tables_dir, _root(spark, root, "paper_core_history"), parts=("core",)))


def _members(spark: SparkSession, tables_dir: str, kind: str, root: str | None) -> DataFrame:
    wh = load_papers(spark, tables_dir, _root(spark, root, f"paper_{kind}_sync"), parts=(kind,))
    name = PL.MEMBER_TABLES[kind]
    col = {"authors": "author", "author_ids": "aut_sid", "subject_codes": "jel_code"}[kind]
    schema = PL.member_schema(col)
    return wh.current(f"ct_{name}", schema).unionByName(wh.appended(f"arch_{name}", schema))


def paper_author_sync(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all paper loads; author-name membership versions as written."""
    return _members(spark, tables_dir, "authors", root)


def paper_author_id_sync(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all paper loads; author-ID membership versions as written."""
    return _members(spark, tables_dir, "author_ids", root)


def paper_subject_code_sync(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply all paper loads; subject-code membership versions as written."""
    return _members(spark, tables_dir, "subject_codes", root)


def row_count_audit(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply every feed's loads in batch and return the audit table they appended."""
    root = _root(spark, root, "row_count_audit")
    journals = load_journals(spark, tables_dir, root).current("idx_jid", PL.REGISTRY_SCHEMA)
    registry = load_articles(spark, tables_dir, root, journals).current("idx_aid", PL.ARTICLE_SCHEMA)
    load_papers(spark, tables_dir, root, registry, parts=tuple(p for p in PL.PAPER_PARTS if p != "edges"))
    return S.audit_log(spark, root)

