"""Operational reports: row-count audit per load and storage per warehouse table."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import audit as AU
from quire.plans import articles as A
from quire.plans import journals as J
from quire.plans import papers as P
from quire.session import new_run_folder
from quire.sources.feeds import ARTICLE_INBOX, JOURNAL_FEED, PAPER_FEED, read_feed
from quire.streaming import jobs as S

METRIC_TABLES = {"rank": "journal_rank", "factor": "journal_factor", "n_articles": "journal_articles"}
MEMBER_TABLES = {"authors": "pap_info_authors", "author_ids": "pap_info_author_shortids",
                 "subject_codes": "pap_info_jel_codes"}


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every table each load job writes, after each of its loads.

    Derived from the one-pass histories without writing any table: a table's
    size after a load is the number of rows that entered minus those that
    left up to that load, so the whole log costs a few aggregations instead of
    one job per load.
    """
    # Journal loads (loads without a valid row are refused and not logged).
    feed = read_feed(spark, tables_dir, JOURNAL_FEED)
    valid = J.valid_journal_rows(spark, tables_dir)
    loads = valid.select("load_ts").distinct()
    versions = J.metric_versions(valid)
    events = [AU.registry_events(J.journal_registry(valid), "idx_jid")]
    ops = {"idx_jid": "insert"}
    for metric, name in METRIC_TABLES.items():
        events.append(AU.history_events(versions.where(F.col("metric") == metric), name))
        ops.update({f"ct_{name}": "merge", f"arch_{name}": "insert"})
    parts = [
        AU.sizes_after_loads(AU.union_all(events), loads, ops),
        AU.per_load_counts(feed.join(loads, "load_ts", "left_semi"), loads, "lz_journal_info", "overwrite"),
    ]

    # Discovery runs.
    inbox = read_feed(spark, tables_dir, ARTICLE_INBOX)
    _, registry, _ = A.build_registries(spark, tables_dir)
    runs = inbox.select(F.col("ts_entry").alias("load_ts")).distinct()
    left = inbox.join(registry.select("aref"), "aref", "left_anti")
    parts += [
        AU.sizes_after_loads(AU.registry_events(registry, "idx_aid"), runs, {"idx_aid": "insert"}),
        AU.per_load_counts(left, runs, "lz_aref_inbox", "overwrite", load_col="ts_entry"),
    ]

    # Paper loads.
    papers = read_feed(spark, tables_dir, PAPER_FEED)
    paper_loads = papers.select("load_ts").distinct()
    events = [AU.history_events(P.core_versions(papers, registry), "pap_info_core")]
    ops = {"ct_pap_info_core": "merge", "arch_pap_info_core": "insert"}
    for kind, name in MEMBER_TABLES.items():
        events.append(AU.history_events(P.member_versions(papers, registry, kind), name))
        ops.update({f"ct_{name}": "merge", f"arch_{name}": "insert"})
    parts += [
        AU.sizes_after_loads(AU.union_all(events), paper_loads, ops),
        AU.per_load_counts(papers, paper_loads, "lz_pap_info", "overwrite"),
    ]
    return AU.union_all(parts)


def size_label(n: Column) -> Column:
    """Readable size: bytes, kB, MB, GB or TB (base 1,024), next unit from 10,240 of the current one."""
    label = F.concat(F.round(n / F.lit(1024.0 ** 4)).cast("long").cast("string"), F.lit(" TB"))
    for unit, power in (("GB", 3), ("MB", 2), ("kB", 1)):
        scaled = n / F.lit(1024.0 ** power)
        label = F.when(F.round(scaled) < 10240, F.concat(F.round(scaled).cast("long").cast("string"), F.lit(" " + unit))).otherwise(label)
    return F.when(n < 10240, F.concat(n.cast("string"), F.lit(" bytes"))).otherwise(label)


def table_storage(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per table folder below ``root``, largest first.

    Lists files with the ``binaryFile`` source selecting only path and length,
    so file contents are never read. Folders starting with '_' (checkpoints,
    commit logs) are hidden from the listing.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
    )
    base = root.rstrip("/").split("/")[-1]
    table = F.regexp_extract("path", re.escape(base) + r"/([^/]+)/", 1)
    return (
        files.groupBy(table.alias("table_name"))
        .agg(F.sum("length").alias("bytes"), F.count("*").alias("n_files"))
        .withColumn("size", size_label(F.col("bytes")))
        .orderBy(F.desc("bytes"), "table_name")
    )


def storage_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse from the feeds, then report bytes stored per table."""
    root = root or new_run_folder(spark, "storage_report")
    S.refresh_all(spark, tables_dir, root)
    return table_storage(spark, root)

