"""Article jobs: registry of discovered paths, inbox draining, work queues and checks.

Discovery runs land article paths in an inbox. A path starting '/a/' whose
journal is registered gets one registry row with a deterministic ID at the
first run that found it; later rediscovery changes nothing. Paths of unknown
journals are rejected; everything unregistered stays in the inbox until the
next run replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.keys import article_id, is_article_path, path_art, path_jour, path_pub
from quire.operators.history import current_rows
from quire.operators.quality import find_orphans
from quire.plans import journals as J
from quire.sources.feeds import ARTICLE_INBOX, JOURNAL_FEED, PAPER_FEED, REFERENCE_EDGES, read_feed

REGISTRY_COLUMNS = ["aid", "aref", "pub", "jour", "art", "ts_entry"]


def parse_article_paths(inbox: DataFrame) -> DataFrame:
    """Article paths of an inbox with their parts cut by position."""
    return inbox.where(is_article_path("aref")).select(
        "aref", "ts_entry",
        path_pub("aref").alias("pub"), path_jour("aref").alias("jour"), path_art("aref").alias("art"),
    )


def register_articles(
    inbox: DataFrame, journals: DataFrame, current: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Register unseen article paths of known journals.

    ``inbox`` holds (aref, ts_entry) rows of any number of runs; ``journals``
    the journal registry (pub, jour); ``current`` the stored article registry.
    Paths are first reduced to their earliest discovery (map-side partial
    aggregation, so a path found in many runs costs one row per task), then
    checked against the journal registry.

    Returns ``(registry, rejected)``: the full registry after these runs and
    the rejected paths with a reason.
    """
    first = parse_article_paths(inbox).groupBy("aref", "pub", "jour", "art").agg(
        F.min("ts_entry").alias("ts_entry")
    )
    keys = journals.select("pub", "jour")
    known = first.join(keys, ["pub", "jour"], "left_semi")
    rejected = first.join(keys, ["pub", "jour"], "left_anti").select(
        "aref", "ts_entry", F.lit("unknown_journal").alias("reason")
    )
    new = known.select(article_id("pub", "jour", "art").alias("aid"), "aref", "pub", "jour", "art", "ts_entry")
    if current is None:
        return new, rejected
    # A run that arrives late may have found a registered path earlier.
    both = current.select(*REGISTRY_COLUMNS).unionByName(new)
    return both.groupBy(*REGISTRY_COLUMNS[:-1]).agg(F.min("ts_entry").alias("ts_entry")), rejected


def drain_inbox(inbox: DataFrame, registry: DataFrame) -> DataFrame:
    """The latest run's rows whose path is not registered.

    The newest rows per path survive with all ties; NULL paths are kept.
    """
    # The newest run time is a one-row aggregate, so broadcasting it is safe.
    newest = inbox.agg(F.max("ts_entry").alias("ts_entry"))
    left = inbox.join(F.broadcast(newest), "ts_entry", "left_semi")
    return left.join(registry.select("aref"), "aref", "left_anti")


def build_registries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(journal registry, article registry, rejected paths) from all feeds."""
    journals = J.journal_registry_load(spark, tables_dir)
    registry, rejected = register_articles(read_feed(spark, tables_dir, ARTICLE_INBOX), journals)
    return journals, registry, rejected


def article_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_registries(spark, tables_dir)[1]


# ---------------------------------------------------------------- queries


def article_registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered article path with its ID and first discovery."""
    return article_registry(spark, tables_dir)


def leftover_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays in the inbox after the latest discovery run."""
    inbox = read_feed(spark, tables_dir, ARTICLE_INBOX)
    return drain_inbox(inbox, article_registry(spark, tables_dir))


def article_queue(spark: SparkSession, tables_dir: str, n: int = 10, seed: str | None = "0") -> DataFrame:
    """Up to ``n`` registered paths drawn without replacement.

    With a seed the draw orders paths by the MD5 of seed || aref (ties by
    aref), so it is repeatable; without one it orders by ``rand()``. Both
    plan as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``n`` and only those reach the final merge.
    """
    registry = article_registry(spark, tables_dir).select("aref")
    if seed is None:
        return registry.orderBy(F.rand()).limit(n)
    return registry.orderBy(F.md5(F.concat(F.lit(seed), F.col("aref"))), "aref").limit(n)


def journal_year_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered articles per journal and publication year read from the path."""
    registry = article_registry(spark, tables_dir)
    year = F.regexp_extract("art", r"^v[0-9]+y([0-9]{4})", 1)
    return (
        registry.select("pub", "jour", year.alias("_y"))
        .where(F.col("_y") != "")
        .groupBy("pub", "jour", F.col("_y").cast("int").alias("year"))
        .agg(F.count("*").alias("n_articles"))
    )


def journal_article_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered articles per journal against the article count the ranking reports."""
    journals, registry, _ = build_registries(spark, tables_dir)
    registered = registry.groupBy("pub", "jour").agg(F.count("*").alias("registered"))
    reported = current_rows(J.journal_article_count_history(spark, tables_dir)).select(
        "pub", "jour", F.col("n_articles").alias("reported")
    )
    out = journals.select("pub", "jour").join(registered, ["pub", "jour"], "left").join(
        reported, ["pub", "jour"], "left"
    )
    coverage = F.when(F.col("reported").isNull() | (F.col("reported") == 0), F.lit(None)).otherwise(
        F.col("registered").cast("double") / F.col("reported")
    )
    return out.select(
        "pub", "jour", F.coalesce("registered", F.lit(0)).alias("registered"), "reported",
        coverage.cast("double").alias("coverage"),
    )


def orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point at nothing, by relation.

    inbox_journal: inbox article paths of unregistered journals;
    paper_article: fetched papers that are not registered articles;
    reference_article: reference sources that are not registered articles.
    NULL keys are exempt.
    """
    journals, registry, _ = build_registries(spark, tables_dir)
    inbox = parse_article_paths(read_feed(spark, tables_dir, ARTICLE_INBOX))
    papers = read_feed(spark, tables_dir, PAPER_FEED).select("aref")
    refs = read_feed(spark, tables_dir, REFERENCE_EDGES).select(F.col("referrer").alias("aref"))
    checks = [
        ("inbox_journal", find_orphans(inbox, journals, ["pub", "jour"])),
        ("paper_article", find_orphans(papers, registry, ["aref"])),
        ("reference_article", find_orphans(refs, registry, ["aref"])),
    ]
    parts = [df.select(F.lit(name).alias("relation"), F.col("aref").alias("orphan_key")).distinct() for name, df in checks]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def key_violation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held more than once per load, and NULL keys, in the landing feeds."""
    feeds = [
        (JOURNAL_FEED, F.rtrim("kuerzel"), "load_ts"),
        (PAPER_FEED, F.col("aref"), "load_ts"),
        (ARTICLE_INBOX, F.col("aref"), "ts_entry"),
    ]
    parts = []
    for name, key, load in feeds:
        counted = read_feed(spark, tables_dir, name).groupBy(
            F.col(load).alias("load_time"), key.alias("key_value")
        ).agg(F.count("*").alias("n_rows"))
        problem = F.when(F.col("key_value").isNull(), "null").otherwise("duplicate")
        parts.append(
            counted.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
                F.lit(name).alias("table_name"), "load_time", "key_value", problem.alias("problem"), "n_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def paper_enrichment_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered article: how often and when its paper page was last loaded."""
    registry = article_registry(spark, tables_dir)
    loads = read_feed(spark, tables_dir, PAPER_FEED).groupBy("aref").agg(
        F.count_distinct("load_ts").alias("n_loads"), F.max("load_ts").alias("last_loaded")
    )
    return registry.join(loads, "aref", "left").select(
        "aid", "aref", F.coalesce("n_loads", F.lit(0)).alias("n_loads"), "last_loaded"
    )


# Reference SQL (DuckDB dialect): article paths of registered journals, each
# with its ID and first discovery.
ARTICLE_REGISTRY_SQL = r"""
WITH journals AS ({journals}),
paths AS (
    SELECT aref, min(ts_entry) AS ts_entry
    FROM article_inbox
    WHERE starts_with(aref, '/a/')
    GROUP BY aref
)
SELECT regexp_replace(md5(substr(aref, 4, 3) || substr(aref, 8, 6) || substr(aref, 15)),
                      '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\1-\2-\3-\4-\5') AS aid,
       aref, substr(aref, 4, 3) AS pub, substr(aref, 8, 6) AS jour, substr(aref, 15) AS art, ts_entry
FROM paths p
WHERE EXISTS (SELECT 1 FROM journals j WHERE j.pub = substr(p.aref, 4, 3) AND j.jour = substr(p.aref, 8, 6))
""".format(journals=J.JOURNAL_REGISTRY_SQL)

# Reference SQL: keys held more than once per load, and NULL keys, per feed.
KEY_VIOLATIONS_SQL = r"""
WITH keyed AS (
    SELECT 'journal_feed' AS table_name, load_ts AS load_time, rtrim(kuerzel) AS key_value FROM journal_feed
    UNION ALL
    SELECT 'paper_feed', load_ts, aref FROM paper_feed
    UNION ALL
    SELECT 'article_inbox', ts_entry, aref FROM article_inbox
),
counted AS (
    SELECT table_name, load_time, key_value, count(*) AS n_rows FROM keyed GROUP BY ALL
)
SELECT table_name, load_time, key_value,
       CASE WHEN key_value IS NULL THEN 'null' ELSE 'duplicate' END AS problem, n_rows
FROM counted
WHERE key_value IS NULL OR n_rows > 1
"""

# Reference SQL: registered articles per journal and year read from the path.
JOURNAL_YEAR_OUTPUT_SQL = r"""
WITH registry AS ({registry})
SELECT pub, jour, CAST(regexp_extract(art, '^v[0-9]+y([0-9]{{4}})', 1) AS INTEGER) AS year, count(*) AS n_articles
FROM registry
WHERE regexp_extract(art, '^v[0-9]+y([0-9]{{4}})', 1) <> ''
GROUP BY ALL
""".format(registry=ARTICLE_REGISTRY_SQL)

# Reference SQL: per registered article, how often and when its page was loaded.
ENRICHMENT_BACKLOG_SQL = r"""
WITH registry AS ({registry}),
loads AS (SELECT aref, count(DISTINCT load_ts) AS n_loads, max(load_ts) AS last_loaded FROM paper_feed GROUP BY aref)
SELECT r.aid, r.aref, coalesce(l.n_loads, 0) AS n_loads, l.last_loaded
FROM registry r LEFT JOIN loads l ON l.aref = r.aref
""".format(registry=ARTICLE_REGISTRY_SQL)
