"""Repairs of what the feeds got wrong: incomplete ranking loads, articles registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import normalize_title, word_tokens
from quire.operators.graph import connected_components
from quire.operators.history import current_rows
from quire.operators.journal_rows import validate_journal_feed
from quire.operators.set_similarity import similar_sets
from quire.plans import articles as A
from quire.plans import citations as C
from quire.plans import papers as P
from quire.session import cap_arrow_batch, cut_lineage, new_run_folder
from quire.sources.feeds import JOURNAL_FEED, PAPER_FEED, read_feed
from quire.streaming.jobs import metric_versions_of
from quire.streaming.pipelines import JournalPipeline

# ---------------------------------------------------------------- incomplete loads


def judge_loads(feed: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Every ranking load of ``feed``: ``load_ts, n_journals, compared_with, broken``.

    A load is broken if it has no valid row, or fewer than ``min_share`` times the
    journals of the latest load before it that is not broken (``compared_with``, NULL
    if there is none). Each verdict depends on the ones before, so the sizes, one
    number per load, are folded in order of time.
    """
    valid, _ = validate_journal_feed(feed)
    sizes = valid.groupBy("load_ts").agg(F.count("*").alias("n_journals"))
    loads = feed.where("load_ts is not null").select("load_ts").distinct().join(sizes, "load_ts", "left")
    in_order = F.array_sort(F.collect_list(F.struct("load_ts", F.coalesce("n_journals", F.lit(0)).alias("n_journals"))))

    def judged(so_far, load):
        broken = (load["n_journals"] == 0) | F.coalesce(load["n_journals"] < so_far["whole"] * min_share, F.lit(False))
        verdict = F.struct(load["load_ts"], load["n_journals"], so_far["whole"].alias("compared_with"), broken.alias("broken"))
        return F.struct(
            F.when(broken, so_far["whole"]).otherwise(load["n_journals"]).alias("whole"),
            F.concat(so_far["verdicts"], F.array(verdict)).alias("verdicts"),
        )

    start = F.struct(F.lit(None).alias("whole"), F.array().alias("verdicts")).cast(
        "struct<whole:bigint,verdicts:array<struct<load_ts:timestamp_ntz,n_journals:bigint,compared_with:bigint,broken:boolean>>>"
    )
    return loads.agg(F.aggregate(in_order, start, judged)["verdicts"].alias("verdicts")).select(F.inline("verdicts"))


def ranking_load_repair(spark: SparkSession, tables_dir: str, min_share: float = 0.5, root: str | None = None) -> DataFrame:
    """Journal histories without the ranking loads that arrived incomplete; every version.

    Writes the repaired current and archive tables to a warehouse below ``root``, and the
    loads that were set aside, with their sizes, to ``broken_loads`` there.
    """
    root = root or new_run_folder(spark, "ranking_load_repair")
    feed = read_feed(spark, tables_dir, JOURNAL_FEED)
    judge_loads(feed, min_share).where("broken").drop("broken").write.parquet(f"{root}/broken_loads")
    broken = spark.read.parquet(f"{root}/broken_loads").select("load_ts")
    pipeline = JournalPipeline(spark, root)
    pipeline(feed.join(broken, "load_ts", "left_anti"), pipeline.wh.next_batch_id())
    return metric_versions_of(pipeline.wh)


# ---------------------------------------------------------------- double registrations


def same_works(papers: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """``aid, work_id`` of ``papers`` (``aid, title, year, abstract``): articles registered twice share a work.

    Two papers match if title (but for case and spacing) and year are the same and the
    word sets of their abstracts have a Jaccard similarity of at least ``min_similarity``.
    Chains of matches are one work, named by its smallest ``aid``.

    Words are hashed together with title and year, so sets of different titles share
    nothing, and a title that thousands of papers bear is searched by its rare words.
    """
    cap_arrow_batch(papers.sparkSession)
    titled = papers.where("title is not null").select(
        "aid", "year", normalize_title("title").alias("title"), F.array_distinct(word_tokens("abstract")).alias("words")
    ).where(F.size("words") > 0)
    members = F.array_sort(F.transform("words", lambda word: F.xxhash64("title", F.coalesce("year", F.lit(-1)), word)))
    signed = cut_lineage(titled.select("aid", members.alias("members")).withColumn("digest", F.sha2(F.array_join("members", " "), 256)))
    # Equal sets are one node, tied to each of its papers.
    sets = signed.groupBy("digest").agg(F.min("aid").alias("first"), F.any_value("members").alias("members"))
    copies = signed.join(sets.select("digest", "first"), "digest").select(F.col("first").alias("a"), F.col("aid").alias("b"))
    alike = similar_sets(sets, min_similarity)
    for side in "ab":
        alike = alike.join(sets.select(F.col("digest").alias(f"digest_{side}"), F.col("first").alias(side)), f"digest_{side}")
    works = connected_components(copies.unionByName(alike.select("a", "b")))
    return papers.select("aid").join(works.withColumnRenamed("node", "aid"), "aid", "left").select(
        "aid", F.coalesce("component", "aid").alias("work_id")
    )


def merged_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work of every current paper, with its papers and the distinct works and items that cite it."""
    registry = cut_lineage(A.article_registry(spark, tables_dir))
    works = cut_lineage(same_works(current_rows(P.core_versions(read_feed(spark, tables_dir, PAPER_FEED), registry))))
    paths = registry.select("aref", "aid").join(works, "aid").select("aref", "work_id")
    links = C.graph(spark, tables_dir).select("referrer", "referent")
    cited = links.join(paths.withColumnsRenamed({"aref": "referent"}), "referent")
    citing = cited.join(paths.withColumnsRenamed({"aref": "referrer", "work_id": "citing_work"}), "referrer", "left").select(
        "work_id", F.coalesce("citing_work", "referrer").alias("citing")
    )
    counts = citing.where("citing <> work_id").distinct().groupBy("work_id").agg(F.count("*").alias("n_citing"))
    sizes = works.groupBy("work_id").agg(F.count("*").alias("n_papers"))
    return works.join(sizes, "work_id").join(counts, "work_id", "left").select(
        "aid", "work_id", "n_papers", F.coalesce("n_citing", F.lit(0)).cast("bigint").alias("n_citing")
    )
