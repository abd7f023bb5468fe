"""Delimited feed files: how scrapers hand batches to the loaders, and back.

Journal feeds are pipe-separated with eight positional columns, article
inboxes one path per line, paper feeds tab-separated with fourteen positional
columns, edge feeds two columns. All are written without header or index,
with one CSV dialect both ways (double-quote quoting and escaping, NULL
written as ``\\N``), so quotes, separators and line breaks inside values
survive a round trip, and NULL and '' stay apart.

Typing happens after the read (``coerce``): values that do not convert are
not silently dropped; the row goes to a rejects frame with its reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.times import ntz

JOURNAL_COLUMNS = ["kuerzel", "rank", "journal", "publisher", "factor", "adj_citations", "n_articles", "n_citations"]
JOURNAL_TYPES = {"rank": "int", "factor": "double", "adj_citations": "int", "n_articles": "int", "n_citations": "int"}
PAPER_COLUMNS = [
    "aref", "handle", "jel_codes", "author_shortids", "date", "title", "authors", "abstract", "keywords",
    "year", "volume", "issue", "firstpage", "lastpage",
]
PAPER_TYPES = {"date": "date", "year": "int", "firstpage": "int", "lastpage": "int"}
EDGE_COLUMNS = {"references": ["referrer", "referent"], "citations": ["referent", "referrer"]}
SEPARATORS = {"journal": "|", "paper": "\t", "edges": ","}
NULL_TOKEN = "\\N"


def _string_schema(columns: list[str]) -> str:
    return ", ".join(f"{c} string" for c in columns)


def _reader(spark: SparkSession, sep: str):
    return (
        spark.read.option("sep", sep).option("header", "false").option("quote", '"').option("escape", '"')
        .option("multiLine", "true").option("mode", "PERMISSIVE").option("nullValue", NULL_TOKEN)
    )


def read_journal_feed(spark: SparkSession, path: str) -> DataFrame:
    """Eight positional pipe-separated columns, all as text."""
    return _reader(spark, SEPARATORS["journal"]).schema(_string_schema(JOURNAL_COLUMNS)).csv(path)


def read_article_feed(spark: SparkSession, path: str, ts: dt.datetime) -> DataFrame:
    """One path per line; every row gets the same discovery time."""
    lines = spark.read.text(path).select(F.col("value").alias("aref"))
    return lines.select(F.nullif("aref", F.lit("")).alias("aref"), ntz(ts).alias("ts_entry"))


def read_paper_feed(spark: SparkSession, path: str) -> DataFrame:
    """Fourteen positional tab-separated columns, all as text."""
    return _reader(spark, SEPARATORS["paper"]).schema(_string_schema(PAPER_COLUMNS)).csv(path)


def read_edge_feed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Edge pairs; the visited paper comes first (referrer of references, referent of citations).

    Returns (referrer, referent) whatever the file's column order.
    """
    cols = EDGE_COLUMNS[kind]
    return _reader(spark, SEPARATORS["edges"]).schema(_string_schema(cols)).csv(path).select("referrer", "referent")


def write_feed(df: DataFrame, path: str, sep: str) -> None:
    """Delimited text without header, quoting as needed; values are not trimmed.

    ``path`` must not exist yet: a feed file is written once, never replaced.
    """
    (
        df.write.mode("errorifexists").option("sep", sep).option("header", "false").option("quote", '"')
        .option("escape", '"').option("nullValue", NULL_TOKEN).option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def replace_landing(df: DataFrame, path: str, batch: str) -> None:
    """Land a new batch; readers of the landing table see only the newest batch.

    Batches are written side by side as ``<path>/batch=<label>`` (labels must
    sort in load order, e.g. a zero-padded time) and never removed, so a
    failed load leaves the previous batch readable.
    """
    df.write.mode("errorifexists").parquet(f"{path}/batch={batch}")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch of a landing table."""
    batches = spark.read.option("basePath", path).parquet(path)
    newest = batches.agg(F.max("batch").alias("batch"))
    return batches.join(F.broadcast(newest), "batch", "left_semi").drop("batch")


def _typed(col: str, type_name: str) -> Column:
    text = F.nullif(F.col(col), F.lit(""))
    if type_name == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    if type_name == "int":
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
    return text.try_cast(type_name)


def coerce(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Convert text columns to their declared types.

    Missing values (NULL or '') become NULL. A row with any other value that
    does not convert is rejected with the first failing column as reason.
    Returns ``(valid, rejected)``.
    """
    reason = None
    for col, type_name in types.items():
        bad = F.col(col).isNotNull() & (F.col(col) != "") & _typed(col, type_name).isNull()
        reason = F.when(bad, F.lit(f"bad_{col}")) if reason is None else reason.when(bad, F.lit(f"bad_{col}"))
    checked = df.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select(
        *[(_typed(c, types[c]).alias(c) if c in types else F.col(c)) for c in df.columns]
    )
    return valid, checked.where(F.col("reason").isNotNull())


def lookup_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Give each requested URL its latest stored page (NULL html when missing).

    ``requests`` has ``url``; ``pages`` is a crawl table (url, fetched_ts,
    status, html). Stored fetches stand in for live HTTP requests.
    """
    latest = pages.groupBy("url").agg(F.max_by(F.struct("fetched_ts", "status", "html"), "fetched_ts").alias("_p"))
    return requests.join(latest, "url", "left").select(
        requests["*"], F.col("_p.fetched_ts").alias("fetched_ts"), F.col("_p.status").alias("status"),
        F.col("_p.html").alias("html"),
    )
