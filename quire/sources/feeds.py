"""The six raw feeds of the warehouse and how to read them.

Each feed is a Parquet table named after the feed inside one folder (local,
HDFS or an object store). Reads are lazy, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JOURNAL_FEED = "journal_feed"
ARTICLE_INBOX = "article_inbox"
PAPER_FEED = "paper_feed"
REFERENCE_EDGES = "reference_edges"
CITATION_EDGES = "citation_edges"
CRAWL_PAGES = "crawl_pages"

FEEDS = (JOURNAL_FEED, ARTICLE_INBOX, PAPER_FEED, REFERENCE_EDGES, CITATION_EDGES, CRAWL_PAGES)

SCHEMAS = {
    JOURNAL_FEED: (
        "kuerzel string, rank int, journal string, publisher string, factor double, "
        "adj_citations int, n_articles int, n_citations int, load_ts timestamp_ntz"
    ),
    ARTICLE_INBOX: "aref string, ts_entry timestamp_ntz",
    PAPER_FEED: (
        "aref string, handle string, jel_codes string, author_shortids string, date string, "
        "title string, authors string, abstract string, keywords string, year string, "
        "volume string, issue string, firstpage string, lastpage string, load_ts timestamp_ntz"
    ),
    REFERENCE_EDGES: "referrer string, referent string, load_ts timestamp_ntz",
    CITATION_EDGES: "referent string, referrer string, load_ts timestamp_ntz",
    CRAWL_PAGES: "url string, fetched_ts timestamp_ntz, status int, html string",
}


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table."""
    return spark.read.parquet(feed_path(tables_dir, name))


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts.

    The file source lists a directory or a glob. A feed stored as a single file
    is turned into a one-file glob by bracketing its last character, so the
    same code reads a folder of landed files or one consolidated file.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_feed(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming read of one feed with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(feed_path(tables_dir, name)))
