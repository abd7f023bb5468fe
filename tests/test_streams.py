import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F
from quire.operators.paper_rows import FEED_COLUMNS as PAPER_COLUMNS
from quire.operators.paper_rows import classify_papers
from quire.plans import articles as A
from quire.plans import journals as J
from quire.plans import papers as P
from quire.sources.feeds import SCHEMAS
from quire.streaming import pipelines as PL


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def root(spark):
    return tempfile.mkdtemp(prefix="quire-wh-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_size_labels(spark):
    from quire.plans import operations as O

    df = spark.createDataFrame([(10239,), (10240,), (10 * 1024 * 1024,), (5 * 1024**4,)], "n long")
    got = [r[0] for r in df.select(O.size_label(df.n)).collect()]
    assert got == ["10239 bytes", "10 kB", "10 MB", "5120 GB"]


def test_small_tables_are_written_as_single_files(spark, root):
    """Made-up ranking loads of 60 journals: far fewer rows than a file should hold."""
    rows = [(f"abc/jour{i:02d}", i + load, f"J{i}", "P", 1.0, 1, 5, 1, dt.datetime(2024, 1, load))
            for i in range(60) for load in (1, 2)]
    feed = spark.createDataFrame(rows, SCHEMAS["journal_feed"])
    setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(setting)
    handler = PL.JournalPipeline(spark, root)
    handler(feed, 0)
    ranks = handler.wh.current("ct_journal_rank", PL.METRIC_SCHEMA)
    assert ranks.count() == 60 and len(ranks.inputFiles()) == 1
    assert spark.conf.get(setting) == before


def test_member_lists_folded_together_equal_those_folded_alone(spark):
    """Made-up papers: repeated, changed, with a bad date, conflicting in one load, unregistered."""
    a, b, c = (f"/a/abc/defghi/v1y2000i1p{i}" for i in range(3))
    base = dict.fromkeys(PAPER_COLUMNS)
    papers = [
        dict(base, aref=a, authors="A; B", author_shortids="x", jel_codes="C10", load_ts=dt.datetime(2024, 1, 1)),
        dict(base, aref=a, authors="A; B", author_shortids="x", jel_codes="C10", load_ts=dt.datetime(2024, 1, 1)),
        dict(base, aref=a, authors="B;;B", author_shortids="", jel_codes="C10;D2", load_ts=dt.datetime(2024, 1, 2)),
        dict(base, aref=b, authors="D", date="2024-13-01", load_ts=dt.datetime(2024, 1, 1)),
        dict(base, aref=b, authors="E", title="one", load_ts=dt.datetime(2024, 1, 2)),
        dict(base, aref=b, authors="F", title="two", load_ts=dt.datetime(2024, 1, 2)),
        dict(base, aref=b.replace("/a/", "/p/"), authors="G", load_ts=dt.datetime(2024, 1, 3)),
        dict(base, aref=c, authors="H", load_ts=dt.datetime(2024, 1, 1)),
    ]
    feed = spark.createDataFrame([tuple(r[n] for n in PAPER_COLUMNS) for r in papers], SCHEMAS["paper_feed"])
    registry = spark.createDataFrame(
        [(f"id{i}", p, "abc", "defghi", p[14:]) for i, p in enumerate((a, b))], "aid string, aref string, pub string, jour string, art string"
    )
    classified = classify_papers(feed, registry)
    reasons = {(r.authors, r.reason) for r in classified.collect()}
    assert reasons == {("A; B", None), ("B;;B", None), ("D", "bad_date"), ("E", "duplicate_aid"), ("F", "duplicate_aid"),
                       ("G", None), ("H", "unresolved")}
    stacked = P.stacked_member_versions(classified, registry, list(P.MEMBER_LISTS)).collect()
    for kind in P.MEMBER_LISTS:
        got = sorted((tuple(r[n] for n in ("aid", "member", "ts_entry", "ts_arch")) for r in stacked if r.kind == kind), key=repr)
        assert got == _rows(P.member_versions(feed, registry, kind)) != []
