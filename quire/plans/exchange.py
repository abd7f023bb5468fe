"""Passing feeds between scrapers and loaders as delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import new_run_folder
from quire.sources.delimited import JOURNAL_COLUMNS, JOURNAL_TYPES, PAPER_COLUMNS, PAPER_TYPES, coerce
from quire.sources.feed_files import read_loads, write_loads
from quire.sources.feeds import ARTICLE_INBOX, CITATION_EDGES, JOURNAL_FEED, PAPER_FEED, REFERENCE_EDGES, read_feed

#: Columns in file order, their types, separator and load time of each feed.
FILES = {
    JOURNAL_FEED: (JOURNAL_COLUMNS, JOURNAL_TYPES, "|", "load_ts"),
    ARTICLE_INBOX: (["aref"], {}, "\t", "ts_entry"),
    PAPER_FEED: (PAPER_COLUMNS, PAPER_TYPES, "\t", "load_ts"),
    REFERENCE_EDGES: (["referrer", "referent"], {}, "\t", "load_ts"),
    CITATION_EDGES: (["referent", "referrer"], {}, "\t", "load_ts"),
}


def exchange_feed(spark: SparkSession, feed: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``feed`` as files below ``root``, load them back and land the latest load.

    Rejected records go to ``rejects/<name>`` with a reason, the accepted rows of
    the feed's latest load to ``landing/<name>``. Records whose values have types are
    kept as text in ``records/<name>``. Returns all accepted rows with
    ``in_landing``.
    """
    columns, types, sep, load = FILES[name]
    write_loads(feed.select(*columns, load), f"{root}/files/{name}", sep, load)
    records, misfits = read_loads(spark, f"{root}/files/{name}", columns, sep, load)
    if types:
        # Stored first: every check of a value would otherwise split its whole line again.
        records.write.parquet(f"{root}/records/{name}")
        records = spark.read.schema(records.schema).parquet(f"{root}/records/{name}")
    accepted, rejected = coerce(records, types) if types else (records, None)
    misfits.write.parquet(f"{root}/rejects/{name}/kind=lines")
    if rejected is not None:
        rejected.write.parquet(f"{root}/rejects/{name}/kind=values")
    # One row: the time of the latest load, accepted or not.
    latest = feed.agg(F.max(load).alias(load)).withColumn("in_landing", F.lit(True))
    marked = accepted.join(F.broadcast(latest), load, "left").select(
        *columns, load, F.coalesce("in_landing", F.lit(False)).alias("in_landing")
    )
    marked.where("in_landing").drop("in_landing").write.parquet(f"{root}/landing/{name}")
    return marked


def feed_file_exchange(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Pass every feed through text files; the paper records that came back, typed."""
    root = root or new_run_folder(spark, "feed_file_exchange")
    exchanged = {name: exchange_feed(spark, read_feed(spark, tables_dir, name), name, root) for name in FILES}
    return exchanged[PAPER_FEED]
