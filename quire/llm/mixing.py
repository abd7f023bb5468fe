"""Mixing sources to target weights by subset-sum budget fitting.

Every source has a budget of words. Whole copies of the source come first. Of the
rest, each text length gets its proportional number of documents, and a bounded
knapsack over the remaining documents fills what is still missing, to the word if
the lengths allow it. Which documents of a length are taken follows from a seeded
hash, so reruns agree.

Only counts by source and length meet in one task: their number is bounded by the
longest document, not by the corpus. Documents of one length are ranked in groups
of bounded size, however many there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import read_table, stored

#: Documents of one source and length that are ranked together, about.
RANKED_TOGETHER = 20_000
#: Short documents that are put up for choice again when the last words of a budget are filled.
SPARE = 24


def source_targets(sources: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """``sources`` (``source, weight, source_size``) with ``target``.

    The targets share the total size by weight, but none exceeds ``most_repeats``
    times its source; what that cuts off is shared by the others. Sources are
    capped in the order of ``cap / weight``, so one sorted pass over them is enough.
    """
    cap = F.col("source_size") * most_repeats
    order = Window.partitionBy("all").orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("all")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("all", F.lit(0)).withColumn("level", level)
        # The first source that its cap does not bind sets the level of all after it.
        .withColumn("free", F.first(F.when(cap > F.col("level") * F.col("weight"), F.col("level")), True).over(
            order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.coalesce(F.least(cap, F.col("free") * F.col("weight")), cap))
        .drop("all", "level", "free")
    )


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take, at most ``counts``, to come closest below or at ``budget``."""
    taken = np.zeros(len(sizes), dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    by = np.full(budget + 1, -1, dtype=np.int32)  # the item that reached a sum first
    items = []
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist(), strict=True)):
        count = min(count, budget // size) if size else 0
        part = 1
        while count > 0 and not reached[budget]:  # counts in binary parts: 1, 2, 4, ... and a rest
            part = min(part, count)
            step = part * size
            new = np.flatnonzero(reached[: budget + 1 - step] & ~reached[step:]) + step
            reached[new], by[new] = True, len(items)
            items.append((i, part))
            count -= part
            part *= 2
    left = int(np.flatnonzero(reached)[-1])
    while left:
        i, part = items[by[left]]
        taken[i] += part
        left -= part * int(sizes[i])
    return taken


def fit_counts(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source: how many documents of each size are taken once more than all others.

    ``lengths`` has ``source, size, documents, source_size, target``.
    """
    lengths = lengths.sort_values("size", ignore_index=True)
    size, documents = lengths["size"].to_numpy(), lengths["documents"].to_numpy()
    total, target = int(lengths["source_size"][0]), round(float(lengths["target"][0]))
    copies, budget = divmod(target, total) if total else (0, 0)
    # Rounding the running total keeps the words taken within one longest document of the budget.
    running = np.floor(np.cumsum(documents) * (budget / max(total, 1))).astype(np.int64)
    extra = np.diff(running, prepend=0)
    extra[size == 0] = 0
    missing = budget - int((extra * size).sum())
    for order, least in ((slice(None, None, -1), 0), (slice(None), SPARE)):
        # Give back long documents until nothing is overdrawn, then some short ones,
        # so that the knapsack has sizes to choose from.
        spare = 0
        for i in np.flatnonzero(extra)[order]:
            if missing >= 0 and spare >= least:
                break
            back = min(int(extra[i]), max(-(missing // int(size[i])), least - spare))
            extra[i] -= back
            spare += back
            missing += back * int(size[i])
    extra += knapsack(size, documents - extra, missing)
    return lengths[["source", "size"]].assign(copies=copies, extra=extra)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id, text, source``).

    ``weights`` has ``source, weight`` (positive); without it, sources in order of
    code points, null last, weigh 1, 2, 3, 1, 2, 3 and so on. The mix has as many
    words as ``docs``, none of which is taken more than ``most_repeats`` times.

    Returns per row ``doc_id, source, size`` (words; 0 for a null text),
    ``source_size, target, copies`` and ``taken`` (words taken, repeats counted).
    Texts without words are taken with the whole copies of their source. Rows that
    share source, size and ``doc_id`` are interchangeable: any of them may be taken.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
        weighted = sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
    else:
        other = weights.select(F.col("source").alias("name"), F.col("weight").cast("double"))
        weighted = sources.join(other, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    targets = stored(source_targets(weighted, most_repeats), "targets")

    def with_null(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(right.withColumnsRenamed({k: f"_{k}" for k in keys}), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*(f"_{k}" for k in keys))

    fitted = with_null(lengths, targets, "source").groupBy("source").applyInPandas(
        fit_counts, "source string, size long, copies long, extra long"
    )
    plan = stored(with_null(with_null(lengths, fitted, "source", "size"), targets, "source"), "plan")

    # Documents of one source and length are taken in the order of a seeded hash:
    # whole groups first, then by rank within the one group that is cut.
    order = F.xxhash64(F.lit(seed), "doc_id")
    groups = F.ceil(F.col("documents") / RANKED_TOGETHER)
    drawn = with_null(sized, plan, "source", "size").withColumn("order", order).withColumn("part", F.pmod("order", groups))
    keys = ["source", "size", "part"]
    parts = drawn.groupBy(*keys).agg(F.count("*").alias("n"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("order", "doc_id"))
    ranked = with_null(drawn.withColumn("rank", rank), parts, *keys)
    copies = F.col("copies") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return ranked.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
