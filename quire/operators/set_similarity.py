"""Finding all pairs of similar sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """All pairs of ``sets`` with Jaccard >= ``min_similarity``: ``digest_a, digest_b, similarity``.

    ``sets`` has one row per distinct set: ``digest``, its name, and ``members``, an
    array without repeats. Two sets of that similarity share at least that part of the
    larger one. So with members in one order, here from rare to common, they meet in
    the few first ones of each: those are joined, and no pair is lost. Similarities
    are then computed from the whole sets.

    Exploded members outgrow what Spark expects of them, so the joins are merge joins:
    broadcasting a side would gather it in the driver.
    """
    members = sets.select("digest", F.size("members").alias("n"), F.explode("members").alias("member"))
    holders = members.groupBy("member").agg(F.count("*").alias("holders"))
    rare_first = Window.partitionBy("digest").orderBy("holders", "member")
    needed = F.ceil(F.col("n") * min_similarity - 1e-9)
    first = cut_lineage(
        members.join(holders.hint("merge"), "member").withColumn("place", F.row_number().over(rare_first))
        .where((F.col("place") <= F.col("n") - needed + 1) & (F.col("holders") > 1)).select("digest", "n", "member")
    )
    a, b = (first.withColumnsRenamed({"digest": f"digest_{x}", "n": f"n_{x}"}) for x in "ab")
    fitting = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * min_similarity - 1e-9
    candidates = a.join(b.hint("merge"), "member").where((F.col("digest_a") < F.col("digest_b")) & fitting).select("digest_a", "digest_b").distinct()
    for x in "ab":
        whole = sets.select(F.col("digest").alias(f"digest_{x}"), F.col("members").alias(f"members_{x}"))
        candidates = candidates.join(whole.hint("merge"), f"digest_{x}")
    common = F.size(F.array_intersect("members_a", "members_b"))
    similarity = common / (F.size("members_a") + F.size("members_b") - common)
    return candidates.select("digest_a", "digest_b", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
