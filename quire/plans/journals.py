"""Journal jobs: registry, metric histories and ranking reports.

Every ranking load is a full snapshot of the ranked journals. The registry
freezes each journal's names at its first valid load; rank, impact factor and
article count each keep a history with the full-snapshot rule. The three
metrics are folded together as one stacked table keyed by (pub, jour, metric),
so building all histories costs one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.times import ntz
from quire.operators.history import current_rows, number_loads, snapshot_history, valid_at
from quire.operators.journal_rows import METRICS, journal_registry, validate_journal_feed
from quire.sources.feeds import JOURNAL_FEED, read_feed

METRIC_TYPES = {"rank": "int", "factor": "double", "n_articles": "int"}
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def valid_journal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = validate_journal_feed(read_feed(spark, tables_dir, JOURNAL_FEED))
    return valid


def stack_metrics(valid: DataFrame) -> DataFrame:
    """One row per journal, load and metric with the value as double."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
    ])
    return valid.select("pub", "jour", "load_ts", F.explode(pairs).alias("_m")).select(
        "pub", "jour", "_m.metric", "_m.value", "load_ts"
    )


def metric_versions(valid: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Versions of all three metrics: pub, jour, metric, value, ts_entry, ts_arch."""
    return snapshot_history(
        stack_metrics(valid), ["pub", "jour", "metric"], ["value"], "load_ts", current=current
    )


def _one_metric(versions: DataFrame, metric: str) -> DataFrame:
    return versions.where(F.col("metric") == metric).select(
        "pub", "jour", F.col("value").cast(METRIC_TYPES[metric]).alias(metric), "ts_entry", "ts_arch"
    )


def _wide(versions: DataFrame) -> DataFrame:
    """One row per journal with rank, n_articles and factor side by side."""
    return versions.groupBy("pub", "jour").agg(
        F.max(F.when(F.col("metric") == "rank", F.col("value"))).cast("int").alias("rank"),
        F.max(F.when(F.col("metric") == "n_articles", F.col("value"))).cast("int").alias("n_articles"),
        F.max(F.when(F.col("metric") == "factor", F.col("value"))).alias("factor"),
    )


# ---------------------------------------------------------------- queries


def journal_registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every journal code seen in a valid load once, names frozen."""
    return journal_registry(valid_journal_rows(spark, tables_dir))


def journal_metric_history(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return _one_metric(metric_versions(valid_journal_rows(spark, tables_dir)), metric)


def journal_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rank per listed journal plus every replaced or delisted rank."""
    return journal_metric_history(spark, tables_dir, "rank")


def journal_factor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current impact factor per listed journal plus every closed version."""
    return journal_metric_history(spark, tables_dir, "factor")


def journal_article_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current article count per listed journal plus every closed version."""
    return journal_metric_history(spark, tables_dir, "n_articles")


def journal_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three metric histories rebuilt from the whole feed in one pass."""
    return metric_versions(valid_journal_rows(spark, tables_dir))


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered journal with its current metrics; delisted ones last."""
    valid = valid_journal_rows(spark, tables_dir)
    registry = journal_registry(valid)
    current = _wide(current_rows(metric_versions(valid)))
    return _report(registry, current)


def _report(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    return (
        registry.join(metrics, ["pub", "jour"], "left")
        .select("pub", "jour", "journal", "publisher", "rank", "n_articles", "factor")
        .orderBy(F.asc_nulls_last("rank"), "pub", "jour")
    )


def ranking_report_as_of(spark: SparkSession, tables_dir: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ranking as it stood at time ``t``, from the three histories."""
    valid = valid_journal_rows(spark, tables_dir)
    ts = ntz(t)
    registry = journal_registry(valid).where(F.col("ts_entry") <= ts)
    metrics = _wide(valid_at(metric_versions(valid), ts))
    return _report(registry, metrics)


def queue_of(ranks: DataFrame, below: int = 71) -> DataFrame:
    """Codes of the journals in ``ranks`` (pub, jour, rank) ranked below ``below``, in rank order."""
    return (
        ranks.where(F.col("rank").isNotNull() & (F.col("rank") < below))
        .select(F.concat("pub", F.lit("/"), "jour").alias("kuerzel"), "rank")
        .orderBy("rank", "kuerzel")
    )


def journal_queue(spark: SparkSession, tables_dir: str, below: int = 71) -> DataFrame:
    """Codes of journals whose current rank is below ``below``, in rank order."""
    return queue_of(current_rows(journal_rank_history(spark, tables_dir)), below)


def journal_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rank version beside the rank it replaced."""
    ranks = journal_rank_history(spark, tables_dir)
    w = Window.partitionBy("pub", "jour").orderBy("ts_entry")
    prev_rank = F.when(F.lag("ts_arch").over(w) == F.col("ts_entry"), F.lag("rank").over(w))
    return ranks.select("pub", "jour", "ts_entry", "rank", prev_rank.alias("prev_rank")).withColumn(
        "rank_delta", F.col("rank") - F.col("prev_rank")
    )


def journal_delisting_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When journals drop out of the ranking ('delisted') and come back ('returned')."""
    valid = valid_journal_rows(spark, tables_dir)
    loads = number_loads(valid)
    present = valid.select("pub", "jour", "load_ts").join(F.broadcast(loads), "load_ts")
    w = Window.partitionBy("pub", "jour").orderBy("_seq")
    marked = present.select(
        "pub", "jour", "load_ts", "_seq",
        F.lag("_seq").over(w).alias("_prev"), F.lead("_seq").over(w).alias("_next"),
    )
    returned = marked.where(F.col("_prev").isNotNull() & (F.col("_prev") < F.col("_seq") - 1)).select(
        "pub", "jour", "load_ts", F.lit("returned").alias("event")
    )
    gone = marked.where(F.col("_next").isNull() | (F.col("_next") > F.col("_seq") + 1)).select(
        "pub", "jour", (F.col("_seq") + 1).alias("_seq")
    )
    delisted = gone.join(F.broadcast(loads), "_seq").select(
        "pub", "jour", "load_ts", F.lit("delisted").alias("event")
    )
    return returned.unionByName(delisted)


def journal_snapshot_diff(
    spark: SparkSession, tables_dir: str, a: dt.datetime | None = None, b: dt.datetime | None = None
) -> DataFrame:
    """Compare two loads journal by journal (default: the two latest loads)."""
    valid = valid_journal_rows(spark, tables_dir)
    # One row per load; what is not given is the latest load for b and the one before for a.
    loads = valid.select("load_ts").distinct().withColumn("_rd", F.row_number().over(Window.orderBy(F.desc("load_ts"))))
    is_a = F.col("_rd") == 2 if a is None else F.col("load_ts") == ntz(a)
    is_b = F.col("_rd") == 1 if b is None else F.col("load_ts") == ntz(b)
    pick = loads.where(is_a | is_b).select("load_ts", F.when(is_b, "b").otherwise("a").alias("_side"))
    rows = valid.join(F.broadcast(pick), "load_ts")

    def side(s: str, c: str):
        return F.max(F.when(F.col("_side") == s, F.col(c)))

    per = rows.groupBy("pub", "jour").agg(
        F.max(F.col("_side") == "a").alias("_in_a"),
        F.max(F.col("_side") == "b").alias("_in_b"),
        *[side(s, m).alias(f"{m}_{s}") for m in METRICS for s in ("a", "b")],
    )
    both = F.col("_in_a") & F.col("_in_b")
    status = F.when(both, "both").when(F.col("_in_b"), "new").otherwise("vanished")

    def changed(m: str):
        return F.when(both, ~F.col(f"{m}_a").eqNullSafe(F.col(f"{m}_b")))

    return per.select(
        "pub", "jour", status.alias("status"),
        changed("rank").alias("rank_changed"),
        changed("factor").alias("factor_changed"),
        changed("n_articles").alias("articles_changed"),
    )


def publisher_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher: listed journals, their articles, mean factor and best rank."""
    current = _wide(current_rows(metric_versions(valid_journal_rows(spark, tables_dir))))
    return current.where(F.col("rank").isNotNull()).groupBy("pub").agg(
        F.count("*").alias("n_journals"),
        F.sum("n_articles").cast("bigint").alias("total_articles"),
        F.avg("factor").alias("mean_factor"),
        F.min("rank").alias("best_rank"),
    )


def journal_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and publishers in loads that differ from the registry's frozen ones."""
    valid = valid_journal_rows(spark, tables_dir)
    registry = journal_registry(valid).select(
        "pub", "jour", F.col("journal").alias("_rj"), F.col("publisher").alias("_rp")
    )
    differs = ~F.col("journal").eqNullSafe(F.col("_rj")) | ~F.col("publisher").eqNullSafe(F.col("_rp"))
    return (
        valid.join(registry, ["pub", "jour"])
        .where(differs)
        .groupBy("pub", "jour", "journal", "publisher")
        .agg(
            F.min("load_ts").alias("first_seen"),
            F.max("load_ts").alias("last_seen"),
            F.count_distinct("load_ts").alias("n_loads"),
        )
    )


# Reference SQL (DuckDB dialect, feeds registered as views by table name):
# journals registered from valid ranking rows, names from the earliest load.
JOURNAL_REGISTRY_SQL = r"""
WITH rows AS (
    SELECT DISTINCT kuerzel, rank, journal, publisher, factor, adj_citations, n_articles, n_citations,
           load_ts, rtrim(kuerzel) AS code
    FROM journal_feed
),
well_formed AS (
    SELECT * FROM rows WHERE length(code) = 10 AND substr(code, 4, 1) = '/'
),
valid AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY load_ts, code) AS n_variants FROM well_formed
    ) WHERE n_variants = 1
),
firsts AS (
    SELECT substr(code, 1, 3) AS pub, substr(code, 5, 6) AS jour, journal, publisher, load_ts,
           row_number() OVER (PARTITION BY code ORDER BY load_ts) AS rn
    FROM valid
)
SELECT pub, jour, journal, publisher,
       regexp_replace(md5(pub || '/' || jour), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS jid,
       load_ts AS ts_entry
FROM firsts
WHERE rn = 1
"""
