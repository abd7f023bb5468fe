"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size and every distinct block gets an integer
name. Neighbouring names are then paired, distinct pairs get new names, and so on
until each text has one name. Names stand for whole contents, never for hashes:
two texts end with the same name exactly when they are equal, byte for byte.

A text of b blocks needs log2(b) rounds, and each round halves what is left, so
almost all work is the first one: the text is shuffled once to name its distinct
blocks (combined before the shuffle) and once to look the names up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, stored


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``parts`` with an integer ``name`` for each distinct value of ``keys``.

    Values of several rows are named first, by an even number, and stored: the join that
    looks them up can then split a value that a third of all rows share. A value of one
    row needs no entry there; its row number makes an odd name.
    """
    numbered = parts.withColumn("number", F.monotonically_increasing_id())
    repeated = stored(
        numbered.groupBy(*keys).agg(F.min("number").alias("first"), F.count("*").alias("rows")).where("rows > 1")
        .select(*keys, (F.col("first") * 2).alias("shared_name")),
        "repeated-names",
    )
    name = F.coalesce("shared_name", F.col("number") * 2 + 1).alias("name")
    return numbered.join(repeated, keys, "left").select(*parts.columns, name)


def text_identities(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``row, doc_id, text_sha256, level, name``.

    Rows have equal ``level`` and ``name`` exactly when their texts are equal;
    a null text equals the empty one. ``row`` numbers the rows, so repeated and
    null ``doc_id`` values are separate rows.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", content.alias("content"),
        F.sha2(content, 256).alias("text_sha256"),
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.octet_length("content") / block_bytes)).cast("int")
    level0 = rows.select("*", blocks.alias("blocks"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("place")).select(
        "row", "blocks", "place",
        F.when(F.col("place") == 0, F.col("doc_id")).alias("doc_id"),
        F.when(F.col("place") == 0, F.col("text_sha256")).alias("text_sha256"),
        F.substring(F.col("content"), F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block"),
    )
    named = stored(_named(level0, ["block"]).drop("block"), "block-names")
    firsts = named.where("place = 0").select("row", "doc_id", "text_sha256")

    finished = named.where("blocks = 1").select("row", F.lit(0).alias("level"), "name")
    left = named.where("blocks > 1").select("row", "blocks", "place", "name")
    most = named.agg(F.max("blocks")).first()[0] or 1
    for level in range(1, (most - 1).bit_length() + 1):
        even = F.col("place") % 2 == 0
        pairs = stored(
            left.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
                F.ceil(F.max("blocks") / 2).cast("int").alias("blocks"),
                F.max(F.when(even, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            ),
            "name-pairs",
        )
        named = _named(pairs, ["left", "right"])
        finished = finished.unionByName(named.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        left = named.where("blocks > 1").select("row", "blocks", "place", "name")
    return firsts.join(finished, "row")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts in ``docs`` (``doc_id, text``; other columns are ignored).

    One row per row of ``docs``: ``doc_id, keep_id`` (largest ``doc_id`` of the
    group), ``group_size`` (rows with this text), ``kept`` and ``text_sha256``.
    Exactly one row of each group is kept: of rows that share the largest
    ``doc_id``, any one. Null ids come last. An empty table gives no rows.
    """
    identities = stored(text_identities(docs), "identities")
    # Only groups of several rows are looked up, so that a group of a third of all rows can be split.
    groups = stored(
        identities.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "groups",
    )
    alone = F.col("keep").isNull()
    return identities.join(groups, ["level", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"), "text_sha256",
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
