"""Paper jobs: core metadata history, member-set syncs and paper reports.

A paper load is all scraped rows sharing ``load_ts``. Rows are typed and
validated; valid rows resolve to registered articles. Core metadata keeps a
partial-batch history (papers missing from a load keep their version);
authors, author short IDs and subject codes each keep a per-paper member set.
All four histories are single-pass folds over every load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import normalize_title, word_tokens
from quire.functions.times import ntz
from quire.operators.history import current_rows, member_history, partial_history, valid_at
from quire.operators.pairs import shared_group_pairs
from quire.operators.paper_rows import (
    COERCION_REASONS,
    CORE_COLUMNS,
    CORE_FIELDS,
    accepted_core_rows,
    classify_papers,
    coerce_papers,
    explode_members,
    resolve_by_parts,
    stored_abstract,
)
from quire.plans import articles as A
from quire.sources.feeds import PAPER_FEED, read_feed

# List column of the feed -> member column of each member table.
MEMBER_LISTS = {
    "authors": ("authors", "author"),
    "author_ids": ("author_shortids", "aut_sid"),
    "subject_codes": ("jel_codes", "jel_code"),
}
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
_PAYLOAD = [c for c in CORE_COLUMNS if c not in ("aid", "ts_entry", "ts_arch")] + ["abstract_raw"]


def core_versions(
    feed: DataFrame, registry: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Core versions (with the internal ``change_key`` and ``abstract_raw``)."""
    return partial_core_versions(classify_papers(feed, registry), current=current)


def partial_core_versions(classified: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Core versions from already classified rows (see ``classify_papers``)."""
    # The stored abstract follows from the raw one, so only that one is shuffled and sorted.
    carried = [c for c in _PAYLOAD if c != "abstract"]
    versions = partial_history(accepted_core_rows(classified), ["aid"], ["change_key"], carried, current=current)
    return versions.withColumn("abstract", stored_abstract(F.col("abstract_raw"))).select(
        "aid", "change_key", *_PAYLOAD, "ts_entry", "ts_arch"
    )


def member_rows(feed: DataFrame, registry: DataFrame, kind: str) -> DataFrame:
    """Distinct (aid, member, load_ts) for one member list of coercion-valid rows.

    A row gets an aid only when its path equals a registered path exactly.
    """
    list_col, member_col = MEMBER_LISTS[kind]
    # Members are deduplicated per (aid, member, load), so exact repeats need no separate pass.
    valid = coerce_papers(feed, collapse_repeats=False).where(F.col("reason").isNull())
    keyed = valid.select("aref", "load_ts", list_col).join(registry.select("aref", "aid"), "aref")
    # Shuffling by paper once, before exploding, serves the de-duplication and
    # both windows of the fold: the lists travel unexploded and only once.
    return explode_members(keyed.repartition("aid"), list_col, member_col)


def member_versions(
    feed: DataFrame, registry: DataFrame, kind: str, current: DataFrame | None = None
) -> DataFrame:
    member_col = MEMBER_LISTS[kind][1]
    return member_history(member_rows(feed, registry, kind), "aid", member_col, current=current)


def stacked_member_versions(
    classified: DataFrame, registry: DataFrame, kinds: Sequence[str], current: DataFrame | None = None
) -> DataFrame:
    """Versions of several member lists in one fold: aid, kind, member, ts_entry, ts_arch.

    Takes rows of ``classify_papers``, of which those that pass coercion count, as in
    ``member_rows``; ``current`` holds open memberships (aid, kind, member, ts_entry).
    """
    valid = classified.where(F.col("reason").isNull() | ~F.col("reason").isin(*COERCION_REASONS))
    lists = F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(MEMBER_LISTS[k][0]).alias("_list")) for k in kinds
    ])
    keyed = valid.select("aref", "load_ts", lists.alias("_lists")).join(registry.select("aref", "aid"), "aref")
    stacked = keyed.repartition("aid").select("aid", "load_ts", F.explode("_lists").alias("_l"))
    keys = ["aid", "kind"]
    members = explode_members(stacked.select("aid", "load_ts", "_l.*"), "_list", "member", keys)
    return member_history(members, keys, "member", current=current)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, tables_dir, PAPER_FEED), A.article_registry(spark, tables_dir)


def _core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_versions(*_inputs(spark, tables_dir))


def _members(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    feed, registry = _inputs(spark, tables_dir)
    return member_versions(feed, registry, kind)


# ---------------------------------------------------------------- queries


def paper_core_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each paper's nine core fields; absent papers keep theirs."""
    return _core(spark, tables_dir).select(*CORE_COLUMNS)


def paper_author_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership versions of author names per paper."""
    return _members(spark, tables_dir, "authors")


def paper_author_id_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership versions of author short IDs per paper."""
    return _members(spark, tables_dir, "author_ids")


def paper_subject_code_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership versions of subject classification codes per paper."""
    return _members(spark, tables_dir, "subject_codes")


def paper_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows turned away per load, by first failing reason."""
    classified = classify_papers(*_inputs(spark, tables_dir))
    return classified.where(F.col("reason").isNotNull()).groupBy("load_ts", "reason").agg(
        F.count("*").alias("n_rows")
    )


def paper_version_gaps(spark: SparkSession, tables_dir: str, min_loads: int = 1) -> DataFrame:
    """Papers that later loads listed without changing their current version, to steer re-fetching.

    A load lists a paper if any of its rows stands for it by position, even one
    that was rejected.
    """
    feed, registry = _inputs(spark, tables_dir)
    current = current_rows(core_versions(feed, registry)).select("aid", F.col("ts_entry").alias("version_ts"))
    listed = resolve_by_parts(feed.select("aref", "load_ts").distinct(), registry).where("aid is not null")
    later = current.join(listed.select("aid", "load_ts").distinct(), "aid").where(F.col("load_ts") > F.col("version_ts"))
    gaps = later.groupBy("aid", "version_ts").agg(F.count("*").alias("n_loads"), F.max("load_ts").alias("last_listed"))
    paths = registry.groupBy("aid").agg(F.min("aref").alias("aref"))
    return gaps.where(F.col("n_loads") >= min_loads).join(paths, "aid").select(
        "aid", "aref", "version_ts", "n_loads", "last_listed"
    )


def paper_as_of(spark: SparkSession, tables_dir: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each paper's core fields and member lists as they stood at ``t``."""
    feed, registry = _inputs(spark, tables_dir)
    ts = ntz(t)
    core = valid_at(core_versions(feed, registry), ts).select("aid", "title", "year", "abstract")

    def members_at(kind: str, name: str) -> DataFrame:
        col = MEMBER_LISTS[kind][1]
        return valid_at(member_versions(feed, registry, kind), ts).groupBy("aid").agg(
            F.array_sort(F.collect_list(col)).alias(name)
        )

    out = core.join(members_at("authors", "authors"), "aid", "left").join(
        members_at("subject_codes", "jel_codes"), "aid", "left"
    )
    empty = F.array().cast("array<string>")
    return out.select(
        "aid", "title", "year", "abstract",
        F.coalesce("authors", empty).alias("authors"), F.coalesce("jel_codes", empty).alias("jel_codes"),
    )


def paper_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each core field changes between consecutive versions of a paper."""
    versions = _core(spark, tables_dir)
    fields = {f: ("abstract_raw" if f == "abstract" else f) for f in CORE_FIELDS}
    w = Window.partitionBy("aid").orderBy("ts_entry")
    pairs = versions.select(
        F.lag("ts_entry").over(w).isNotNull().alias("_has_prev"),
        *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(f) for f, c in fields.items()],
    ).where("_has_prev")
    totals = pairs.agg(
        F.count("*").alias("n_pairs"),
        *[F.sum(F.col(f).cast("long")).alias(f) for f in CORE_FIELDS],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit(0)).alias("n_changes")) for f in CORE_FIELDS
    ]))
    return totals.select(stacked.alias("_f"), "n_pairs").select("_f.field", "_f.n_changes", "n_pairs")


def member_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member kind and load: memberships added and removed."""
    feed, registry = _inputs(spark, tables_dir)
    parts = []
    for kind in MEMBER_LISTS:
        v = member_versions(feed, registry, kind)
        parts.append(v.select(F.lit(kind).alias("kind"), F.col("ts_entry").alias("load_ts"),
                              F.lit(1).alias("_a"), F.lit(0).alias("_r")))
        parts.append(v.where(F.col("ts_arch").isNotNull()).select(
            F.lit(kind).alias("kind"), F.col("ts_arch").alias("load_ts"), F.lit(0).alias("_a"), F.lit(1).alias("_r")
        ))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return events.groupBy("kind", "load_ts").agg(
        F.sum("_a").cast("long").alias("added"), F.sum("_r").cast("long").alias("removed")
    )


def _current_members(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    col = MEMBER_LISTS[kind][1]
    return current_rows(_members(spark, tables_dir, kind)).where(F.col(col) != "")


def subject_code_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current papers per subject code and publication year."""
    feed, registry = _inputs(spark, tables_dir)
    core = current_rows(core_versions(feed, registry)).where(F.col("year").isNotNull()).select("aid", "year")
    codes = current_rows(member_versions(feed, registry, "subject_codes")).where(F.col("jel_code") != "")
    return core.join(codes, "aid").groupBy("year", "jel_code").agg(F.count_distinct("aid").alias("n_papers"))


def author_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per author name over current author lists, with first appearance."""
    return _current_members(spark, tables_dir, "authors").groupBy("author").agg(
        F.count_distinct("aid").alias("n_papers"), F.min("ts_entry").alias("first_seen")
    )


def author_id_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per author short ID over current lists."""
    return _current_members(spark, tables_dir, "author_ids").groupBy("aut_sid").agg(
        F.count_distinct("aid").alias("n_papers")
    )


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current papers shared by each pair of author names."""
    pairs = shared_group_pairs(_current_members(spark, tables_dir, "authors"), "aid", "author", 1)
    return pairs.select(
        F.col("item_a").alias("author_a"), F.col("item_b").alias("author_b"), F.col("n_shared").alias("n_papers")
    )


def subject_code_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current papers listing each pair of subject codes together."""
    pairs = shared_group_pairs(_current_members(spark, tables_dir, "subject_codes"), "aid", "jel_code", 1)
    return pairs.select(
        F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"), F.col("n_shared").alias("n_papers")
    )


def title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles sharing a normalised title and year."""
    core = current_rows(_core(spark, tables_dir)).where(F.col("title").isNotNull())
    normed = core.select("aid", "year", normalize_title("title").alias("norm_title"))
    return (
        normed.groupBy("norm_title", "year")
        .agg(F.count_distinct("aid").alias("n_papers"), F.array_sort(F.collect_set("aid")).alias("aids"))
        .where(F.col("n_papers") >= 2)
    )


def title_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index from title words to the papers whose current title holds them."""
    core = current_rows(_core(spark, tables_dir)).where(F.col("title").isNotNull())
    tokens = core.select("aid", F.explode(word_tokens("title")).alias("token")).distinct()
    return tokens.groupBy("token").agg(
        F.count("*").alias("n_papers"), F.array_sort(F.collect_list("aid")).alias("aids")
    )


def abstract_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journal: current papers and how many lack a real abstract."""
    feed, registry = _inputs(spark, tables_dir)
    core = current_rows(core_versions(feed, registry)).select("aid", "abstract")
    journals = registry.select("aid", "pub", "jour").dropDuplicates(["aid"])
    return (
        core.join(journals, "aid")
        .groupBy("pub", "jour")
        .agg(F.count("*").alias("n_papers"), F.sum(F.col("abstract").isNull().cast("long")).alias("n_missing"))
        .withColumn("share", F.col("n_missing") / F.col("n_papers"))
    )
