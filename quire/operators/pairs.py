"""Counting pairs of items that share groups.

Co-citation (referents sharing citing papers), bibliographic coupling
(referrers sharing referents), co-authorship and subject-code pairs all ask:
for items x < y, how many groups hold both?

Joining the membership table with itself on the group emits every pair of every
group, so a group with a tenth of all items would dominate. But a pair that
shares ``min_shared`` groups also shares one that is not among the
``min_shared - 1`` largest groups of either item. Leaving out those that are large,
and only in the search, loses no pair; what the found pairs share of the large
groups is then looked up. With ``min_shared`` 1 nothing is left out: every pair of
every group is part of the answer.

The search moves memberships several times. It uses 64-bit names in place of the texts,
which would take several times the space.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage, new_run_folder

#: Groups with more items count as large: their pairs are searched only where an item has several of them.
LARGE_GROUP = 1000

#: Pairs that one task counts, so that its counts fit in memory.
PAIRS_PER_TASK = 1_000_000


def short_name(text: Column, salt: int) -> Column:
    """A 64-bit name of ``text``; other salts give other names."""
    return F.xxhash64(F.lit(salt), text)


def _named(m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct memberships ``g, i`` with short names, ``name, text`` of every group and item).

    No two texts have the same name: should that happen, all get new ones.
    """
    spark, root = m.sparkSession, new_run_folder(m.sparkSession, "shared_groups")
    for salt in count():
        texts = m.select(F.col("g").alias("text")).unionByName(m.select(F.col("i").alias("text")))
        texts.select(short_name(F.col("text"), salt).alias("name"), "text").distinct().write.parquet(f"{root}/texts-{salt}")
        texts = spark.read.parquet(f"{root}/texts-{salt}")
        if not texts.groupBy("name").count().where("count > 1").head(1):
            break
    m.select(*[short_name(F.col(c), salt).alias(c) for c in "gi"]).distinct().write.parquet(f"{root}/memberships")
    return spark.read.parquet(f"{root}/memberships"), texts


def shared_group_pairs(
    memberships: DataFrame, group: str, item: str, min_shared: int = 1, large_group: int = LARGE_GROUP,
    with_sizes: bool = False,
) -> DataFrame:
    """Pairs (item_a < item_b) with the number of distinct groups holding both.

    ``memberships`` has columns ``group`` and ``item``; NULLs are ignored and rows may repeat.
    Returns item_a, item_b, n_shared for pairs with n_shared >= min_shared, and
    ``with_sizes`` also groups_a and groups_b, the number of distinct groups of each item.
    ``large_group`` changes the cost, not the result.
    """
    m = memberships.select(F.col(group).alias("g"), F.col(item).alias("i")).where(
        F.col("g").isNotNull() & F.col("i").isNotNull()
    )
    if min_shared == 1:
        m = m.distinct()
        sizes = m.groupBy("g").agg(F.count("*").alias("size")).where(F.col("size") >= 2)
        several = m.join(sizes, "g").select("g", "i")
        met = several.withColumnRenamed("i", "item_a").join(several.withColumnRenamed("i", "item_b"), "g")
        pairs = met.where(F.col("item_a") < F.col("item_b")).groupBy("item_a", "item_b").agg(F.count("*").alias("n_shared"))
        for x in "ab" if with_sizes else "":
            pairs = pairs.join(m.groupBy(F.col("i").alias(f"item_{x}")).agg(F.count("*").alias(f"groups_{x}")), f"item_{x}")
        return pairs.select("item_a", "item_b", "n_shared", *(["groups_a", "groups_b"] if with_sizes else []))

    m, texts = _named(m)
    sizes = cut_lineage(m.groupBy("g").agg(F.count("*").alias("size")))
    listed_pairs = sizes.where(F.col("size") <= large_group).agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    # At most one group per ``large_group`` memberships, so few enough for every task.
    large = F.broadcast(sizes.where(F.col("size") > large_group))
    marked = m.join(large, "g", "left")  # size is NULL for all other groups
    # Items are numbered from few groups to many. The remainder by ``base`` tells how many of them are large.
    base = min_shared + 1
    items = cut_lineage(
        marked.groupBy("i").agg(F.count("*").alias("n_groups"), F.count("size").alias("n_large"))
        .where(F.col("n_groups") >= min_shared).orderBy("n_groups", "i")
        .select("i", "n_groups", (F.monotonically_increasing_id() * base + F.least("n_large", F.lit(min_shared))).alias("id"))
    )
    numbered = marked.join(items.hint("merge"), "i").select("g", "id", "size")

    # Each item lists its companions with higher numbers, so one in very many groups has few to list.
    groups = numbered.where("size is null").groupBy("g").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    companions = groups.select("ids", F.posexplode("ids").alias("place", "a")).where(F.col("place") < F.size("ids") - 1).select(
        "a", F.slice("ids", F.col("place") + 2, F.size("ids")).alias("others"), F.lit(1).alias("n")
    )
    in_large = numbered.where("size is not null")
    largest = Window.partitionBy("id").orderBy(F.desc("size"), F.desc("g"))
    searched = in_large.withColumn("place", F.row_number().over(largest)).where(F.col("place") >= min_shared)
    met = searched.select("g", F.col("id").alias("a")).join(searched.select("g", F.col("id").alias("b")), "g").where("a < b")
    listed = companions.unionByName(met.select("a", F.array("b").alias("others"), F.lit(0).alias("n")))
    # Dealt out by item while still lists, which take a fraction of the space of pairs.
    dealt = listed.repartition(int(listed_pairs // PAIRS_PER_TASK) + 1, "a")
    counted = dealt.select("a", F.explode("others").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n"))
    possible = counted.where(F.col("n") + F.least(F.col("a") % base, F.col("b") % base) >= min_shared)

    of_a = in_large.select(F.col("id").alias("a"), "g")
    of_b = in_large.select(F.col("id").alias("b"), "g", F.lit(1).alias("both"))
    pairs = possible.join(of_a, "a", "left").join(of_b, ["b", "g"], "left").groupBy("a", "b").agg(
        (F.first("n") + F.count("both")).alias("n_shared")
    ).where(F.col("n_shared") >= min_shared)
    known = items.join(texts.hint("merge"), F.col("i") == F.col("name")).select("id", "text", "n_groups")
    for x in "ab":
        pairs = pairs.join(known.select(F.col("id").alias(x), F.struct("text", "n_groups").alias(f"of_{x}")).hint("merge"), x)
    ends = F.least("of_a", "of_b").alias("first"), F.greatest("of_a", "of_b").alias("last")
    return pairs.select(*ends, "n_shared").select(
        F.col("first.text").alias("item_a"), F.col("last.text").alias("item_b"), "n_shared",
        *([F.col("first.n_groups").alias("groups_a"), F.col("last.n_groups").alias("groups_b")] if with_sizes else []),
    )
