"""Validation and keying of journal ranking loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.keys import code_jour, code_pub, is_valid_journal_code, journal_code, journal_id

FEED_COLUMNS = [
    "kuerzel", "rank", "journal", "publisher", "factor",
    "adj_citations", "n_articles", "n_citations", "load_ts",
]
METRICS = ("rank", "factor", "n_articles")


def group_journal_rows(feed: DataFrame) -> DataFrame:
    """The distinct rows of every load and well-formed code, marked where they conflict."""
    rows = feed.select(*FEED_COLUMNS).withColumn("code", journal_code("kuerzel"))
    grouped = (
        rows.where(is_valid_journal_code("code"))
        .groupBy("load_ts", "code")
        .agg(F.collect_set(F.struct(*[c for c in FEED_COLUMNS if c != "load_ts"])).alias("_variants"))
    )
    return grouped.select(
        "load_ts", "code", (F.size("_variants") > 1).alias("_conflict"), F.explode("_variants").alias("_r")
    ).select("load_ts", "code", "_conflict", "_r.*")


def validate_journal_feed(feed: DataFrame, grouped: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a journal feed into valid keyed rows and rejected rows.

    A load is all rows sharing ``load_ts``. The code is ``kuerzel`` without
    trailing blanks and must be ten characters with '/' fourth. Exact repeats
    count once; a code with two different rows in one load has all of them
    rejected. One shuffle: rows are grouped per (load, code) with their
    distinct variants, which is bounded by how often a code repeats in a load.
    Who uses both results can pass ``group_journal_rows(feed)``, persisted, as ``grouped``.

    Returns ``(valid, rejected)``. ``valid`` has pub, jour, code and the feed
    columns; ``rejected`` has the feed columns and ``reason``.
    """
    rows = feed.select(*FEED_COLUMNS).withColumn("code", journal_code("kuerzel"))
    well_formed = is_valid_journal_code("code")
    bad = rows.where(~well_formed | F.col("code").isNull()).select(
        *FEED_COLUMNS, F.lit("bad_code").alias("reason")
    ).distinct()
    if grouped is None:
        grouped = group_journal_rows(feed)
    valid = grouped.where(~F.col("_conflict")).select(
        code_pub("code").alias("pub"), code_jour("code").alias("jour"), "code", *FEED_COLUMNS
    )
    conflicts = grouped.where("_conflict").select(*FEED_COLUMNS, F.lit("duplicate_code").alias("reason"))
    return valid, bad.unionByName(conflicts)


def journal_registry(valid: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per journal: names and time of its earliest valid load.

    Names are frozen at registration; later renames never change a row. With
    ``current`` (the stored registry) only unseen journals are added.
    """
    first = valid.groupBy("pub", "jour").agg(
        F.min_by(F.struct("journal", "publisher"), "load_ts").alias("_names"),
        F.min("load_ts").alias("ts_entry"),
    )
    new = first.select(
        "pub", "jour", "_names.journal", "_names.publisher",
        journal_id("pub", "jour").alias("jid"), "ts_entry",
    )
    if current is None:
        return new
    added = new.join(current.select("pub", "jour"), ["pub", "jour"], "left_anti")
    return current.select(*new.columns).unionByName(added)
