"""Validation, typing and keying of scraped paper rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.keys import ABSTRACT_PLACEHOLDER, path_art, path_jour, path_pub, uuid_md5

FEED_COLUMNS = [
    "aref", "handle", "jel_codes", "author_shortids", "date", "title", "authors", "abstract",
    "keywords", "year", "volume", "issue", "firstpage", "lastpage", "load_ts",
]
# The nine fields whose change opens a new core version, in hash order.
CORE_FIELDS = ["date", "handle", "title", "abstract", "year", "volume", "issue", "firstpage", "lastpage"]
CORE_COLUMNS = [
    "aid", "hashval", "date", "handle", "title", "abstract", "year", "volume", "issue",
    "firstpage", "lastpage", "ts_entry", "ts_arch",
]
COERCION_REASONS = ["bad_date", "bad_year", "bad_firstpage", "bad_lastpage"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _int_ok(c: str) -> Column:
    """NULL or empty, or optionally signed ASCII digits that fit an int."""
    return _blank(c) | (F.col(c).rlike("^[+-]?[0-9]+$") & F.col(c).try_cast("int").isNotNull())


def _date_ok(c: str) -> Column:
    """NULL or empty, or a real calendar date written yyyy-MM-dd."""
    return _blank(c) | (
        F.col(c).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(F.col(c), "yyyy-MM-dd").isNotNull()
    )


def coerce_papers(feed: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    """Type the fields and attach the first failing reason.

    Adds typed columns ``date_v``, ``year_v``, ``firstpage_v``, ``lastpage_v``
    and ``reason`` (NULL when the row passes). Missing values become NULL.
    Exact repeats collapse to one row unless ``collapse_repeats`` is off (for
    consumers that deduplicate later anyway, saving a shuffle of the feed).
    """
    rows = feed.select(*FEED_COLUMNS)
    return _typed(rows.distinct() if collapse_repeats else rows)


def _typed(rows: DataFrame) -> DataFrame:
    reason = (
        F.when(~_date_ok("date"), "bad_date")
        .when(~_int_ok("year"), "bad_year")
        .when(~_int_ok("firstpage"), "bad_firstpage")
        .when(~_int_ok("lastpage"), "bad_lastpage")
    )
    typed = {
        "date_v": F.try_to_date(F.nullif(F.col("date"), F.lit("")), "yyyy-MM-dd"),
        "year_v": F.nullif(F.col("year"), F.lit("")).try_cast("int"),
        "firstpage_v": F.nullif(F.col("firstpage"), F.lit("")).try_cast("int"),
        "lastpage_v": F.nullif(F.col("lastpage"), F.lit("")).try_cast("int"),
    }
    return rows.select("*", *[v.alias(k) for k, v in typed.items()], reason.alias("reason"))


def stored_abstract(raw) -> Column:
    """Abstract as stored: spaces trimmed, the placeholder sentence as NULL."""
    return F.nullif(F.trim(raw), F.lit(ABSTRACT_PLACEHOLDER))


def content_hash(date_v="date_v", year_v="year_v", first="firstpage_v", last="lastpage_v") -> Column:
    """UUID-formatted MD5 of the nine raw fields as text, NULL as '', no separators."""
    parts = [
        F.date_format(date_v, "yyyy-MM-dd"), F.col("handle"), F.col("title"), F.col("abstract"),
        F.col(year_v).cast("string"), F.col("volume"), F.col("issue"),
        F.col(first).cast("string"), F.col(last).cast("string"),
    ]
    return uuid_md5(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]))


def change_key() -> Column:
    """Fingerprint of the nine raw fields that keeps NULL apart from ''.

    ``hashval`` has no separators and maps NULL to '', so different contents
    can share it; this key is what version changes are detected on.
    """
    return F.md5(F.to_json(F.struct(
        F.col("date_v").alias("date"), "handle", "title", "abstract", F.col("year_v").alias("year"),
        "volume", "issue", F.col("firstpage_v").alias("firstpage"), F.col("lastpage_v").alias("lastpage"),
    )))


def resolve_by_parts(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach ``aid`` by the path's position parts, whatever its prefix.

    Left join: unmatched rows keep a NULL ``aid``.
    """
    parts = registry.select("pub", "jour", "art", "aid").dropDuplicates(["pub", "jour", "art"])
    keyed = rows.select(
        "*", path_pub("aref").alias("pub"), path_jour("aref").alias("jour"), path_art("aref").alias("art")
    )
    return keyed.join(parts, ["pub", "jour", "art"], "left").drop("pub", "jour", "art")


def classify_papers(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Every collapsed row with ``aid`` (by parts) and its first failing reason.

    Reasons in order: bad_date, bad_year, bad_firstpage, bad_lastpage,
    unresolved (no registered article by position) and duplicate_aid (another
    different row of the same load passes coercion and resolves to the same aid).
    """
    # Whole rows, abstracts included, travel once: dealt by the parts of their path, repeats
    # meet, and so do the rows of one paper and the paper's entry in the registry.
    keys = ["pub", "jour", "art"]
    located = feed.select(
        *FEED_COLUMNS, path_pub("aref").alias("pub"), path_jour("aref").alias("jour"), path_art("aref").alias("art")
    ).repartition(*keys).distinct()
    parts = registry.select(*keys, "aid").dropDuplicates(keys)
    coerced = _typed(located).join(parts, keys, "left")
    candidate = F.col("reason").isNull() & F.col("aid").isNotNull()
    # Unresolved rows are spread by their own path, so they never pile up in
    # one window group; resolved rows of one paper and load meet in one group.
    # An ID is made from the parts, so naming these too changes no group.
    group = Window.partitionBy(*keys, F.coalesce(F.col("aid"), F.concat(F.lit("?"), F.col("aref"))), "load_ts")
    flagged = coerced.withColumn("_n", F.sum(candidate.cast("int")).over(group))
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("aid").isNull(), "unresolved")
        .when(F.col("_n") > 1, "duplicate_aid")
    )
    return flagged.withColumn("reason", reason).drop("_n", *keys)


def accepted_core_rows(classified: DataFrame) -> DataFrame:
    """One row per paper and load, ready for the core history fold."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        "aid", "load_ts",
        change_key().alias("change_key"),
        content_hash().alias("hashval"),
        F.col("date_v").alias("date"), "handle", "title",
        stored_abstract(F.col("abstract")).alias("abstract"),
        F.col("abstract").alias("abstract_raw"),
        F.col("year_v").alias("year"), "volume", "issue",
        F.col("firstpage_v").alias("firstpage"), F.col("lastpage_v").alias("lastpage"),
    )


def explode_members(rows: DataFrame, list_col: str, member_col: str, keys: Sequence[str] = ("aid",)) -> DataFrame:
    """Distinct (keys, member, load_ts) from a ';'-separated list.

    NULL or '' gives no rows (the paper counts as absent); tokens are trimmed
    of spaces at both ends and empty tokens are kept.
    """
    items = F.split(F.nullif(F.col(list_col), F.lit("")), ";", -1)
    return rows.select(*keys, "load_ts", F.explode(items).alias("_m")).select(
        *keys, F.trim("_m").alias(member_col), "load_ts"
    ).distinct()
