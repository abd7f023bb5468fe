import tempfile

import pytest

from quire.plans import articles as A
from quire.plans import journals as J
from quire.plans import loads as L
from quire.plans import papers as P
from quire.plans import scrape_jobs as SJ


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def root(spark):
    return tempfile.mkdtemp(prefix="quire-load-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_journal_load_job_writes_what_the_fold_computes(spark, sf01, root):
    assert _rows(L.journal_rank_history(spark, sf01, root)) == _rows(J.journal_rank_history(spark, sf01))
    # Applying the same feed again to the same warehouse is refused as stale and changes nothing.
    assert _rows(L.journal_rank_history(spark, sf01, root)) == _rows(J.journal_rank_history(spark, sf01))
    rejects = spark.read.parquet(f"{root}/journal_rejects")
    assert rejects.where("reason = 'stale_load'").count() > 0


def test_article_and_paper_load_jobs(spark, sf01, root):
    assert _rows(L.article_registry_load(spark, sf01, root)) == _rows(A.article_registry_load(spark, sf01))
    assert _rows(L.paper_core_history(spark, sf01)) == _rows(P.paper_core_history(spark, sf01))
    assert _rows(L.paper_subject_code_sync(spark, sf01)) == _rows(P.paper_subject_code_sync(spark, sf01))


def test_scrape_jobs_land_feed_loads(spark, sf01, root):
    rows = SJ.ranking_page_scrape(spark, sf01, root)
    landed = spark.read.parquet(f"{root}/journal_feed.parquet")
    assert landed.count() == rows.count() > 0
    assert set(landed.columns) == {"kuerzel", "rank", "journal", "publisher", "factor", "adj_citations",
                                   "n_articles", "n_citations", "load_ts"}
    links = SJ.listing_crawl(spark, sf01, root)
    inbox = spark.read.parquet(f"{root}/article_inbox.parquet")
    assert inbox.count() == links.count() and inbox.select("ts_entry").distinct().count() == 1
    papers = SJ.paper_page_scrape(spark, sf01, root)
    assert spark.read.parquet(f"{root}/paper_feed.parquet").count() == papers.count()
