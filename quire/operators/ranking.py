"""Ranks over whole tables, and h-indices over whole groups, without sorting either in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage


def competition_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: 1 + the number of rows with a higher ``value``; NULL for a NULL value.

    Distinct values are dealt to ranges in descending order, each range is summed up
    by itself, and the totals of the ranges before it are added. However many rows
    share a value, they are one row here.
    """
    tallies = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    # The cut keeps the ranges as they are, whatever reads them later.
    dealt = cut_lineage(tallies.repartitionByRange(F.desc("_value")).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = dealt.groupBy("_range").agg(F.sum("_n").alias("_total"))
    offsets = ranges.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    higher = Window.partitionBy("_range").orderBy(F.desc("_value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = dealt.withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0))).join(offsets, "_range").select(
        "_value", (F.col("_offset") + F.col("_above") + 1).cast("int").alias(name)
    )
    return df.join(ranks, F.col(value) == F.col("_value"), "left").drop("_value")


def h_indices(papers: DataFrame, keys: list[str], citations: str) -> DataFrame:
    """Papers, citations and h-index of each group of ``papers``: ``keys, n_papers, n_citations, h_index``.

    The largest h such that h papers have h or more citations each. Papers are first
    counted by their citations; a group has few different counts, even with a third of
    all papers, and at each of them h is at least the smaller of the count and of the
    number of papers that reach it.
    """
    histogram = papers.groupBy(*keys, F.col(citations).alias("_c")).agg(F.count("*").alias("_n"))
    reached = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.desc("_c")))
    return histogram.withColumn("_reached", reached).groupBy(*keys).agg(
        F.sum("_n").alias("n_papers"), F.sum(F.col("_n") * F.col("_c")).cast("bigint").alias("n_citations"),
        F.max(F.least("_c", "_reached")).cast("bigint").alias("h_index"),
    )
