"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``retained``
smallest ones. Linked sets (Jaccard at or above the threshold) share at least
``s`` retained values, where ``s`` is the binomial bound that fails once in ten
million borderline pairs. That bound is used three times:

* Inverted lists: a document is listed under its shared values from rare to
  common, leaving out the ``s - 1`` most common; linked sets still meet.
* Union sketch: a candidate pair needs ``s`` common values among the smallest of
  both sketches together.
* The rest is confirmed on the full shingle sets, so no reported link is a guess.

Only the connected groups are asked for, so lists are never expanded into all
pairs. Equal sets are merged first. Then every set is compared with the most
central member of a few of its lists, the one with the least shingles of its own;
that joins a family of near copies in linear work. What is left are sets that share
a list but not a group. Two of them can only be linked if they share a rare shingle,
one of at most ``RARE`` sets, or if the shingles that more sets have suffice for the
threshold; only such pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import read_table, small_batches, stored
from quire.llm.words import RangeHasher, scramble, split_words
from quire.operators.graph import connected_components


#: Sets that may hold a shingle for it to count as rare.
RARE = 8


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    hasher = RangeHasher(words.hashes())
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        size = min(shingle_words, last - first)
        start = np.arange(first, last - size + 1) if size else np.zeros(0, dtype=np.int64)
        found = np.sort(hasher(start, start + size).view(np.int64))
        yield found[np.diff(found, prepend=~found[:1]) != 0]


def _sketches(batches: Iterator[pa.RecordBatch], shingle_words: int, retained: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = list(_shingle_sets(batch.column("text"), shingle_words))
        with np.errstate(over="ignore"):
            low = [int(s.sum()) for s in sets]
            high = [int(scramble(s.view(np.uint64)).sum().view(np.int64)) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low, pa.int64()),
                pa.array(high, pa.int64()), pa.array([s[:retained] for s in sets], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "low", "high", "sketch"],
        )


def _shingles(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = list(_shingle_sets(batch.column("text"), shingle_words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["set_id", "shingles"]
        )


def _confirm(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            sets = zip(*(_shingle_sets(part.column(c), shingle_words) for c in ("text_a", "text_b")), strict=True)
            linked = []
            for a, b in sets:
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def shared_values_bound(retained: int, percent: int, risk: float = 1e-7) -> int:
    """Retained values that two sets at the threshold share, but for a chance of ``risk``."""
    p, total = percent / 100, 0.0
    for shared in range(retained + 1):
        total += math.comb(retained, shared) * p**shared * (1 - p) ** (retained - shared)
        if total > risk:
            return max(1, shared)
    return retained


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, retained: int = 64
) -> DataFrame:
    """Groups of documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are lower-cased (A-Z). A text of fewer than ``shingle_words`` words is
    one shingle; one without words, or null, is linked with nothing. One row per
    row of ``docs``: ``doc_id, n_shingles, component_id`` (smallest ``doc_id``
    reachable over links) and ``kept`` (``doc_id`` is that smallest one). Rows that
    share a ``doc_id`` should hold the same text. A row with a null ``doc_id`` is
    kept unless its set equals that of a row with an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _sketches(batches, shingle_words, retained),
            "doc_id long, n_shingles long, low long, high long, sketch array<long>",
        ),
        "sketches",
    )
    sets = sketches.where("n_shingles > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("set_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    bound = F.least(F.lit(shared_values_bound(retained, percent)), F.ceil(F.col("n") * percent / 100)).cast("int")

    values = sets.where("set_id is not null").select("set_id", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("set_id")
    lists = stored(
        values.join(common, "value")
        .withColumn("place", F.row_number().over(own.orderBy("sets", "value")))
        .withColumn("shared", F.count("*").over(own))
        .where(F.col("place") <= F.col("shared") - bound + 1)
        .select("set_id", "n", "value"),
        "inverted-lists",
    )
    listed = lists.select(F.col("set_id").alias("doc_id")).distinct()
    candidates = stored(texts.join(listed, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    shingles = candidates.mapInArrow(
        lambda batches: _shingles(batches, shingle_words), "set_id long, shingles array<long>"
    ).select("set_id", F.explode("shingles").alias("shingle"))
    # A shingle of one set has that set as its smallest; those of a few are looked up.
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
    lone = counts.where("sets = 1").groupBy("set_id").agg(F.count("*").alias("own"))
    few_sets = counts.where((F.col("sets") > 1) & (F.col("sets") <= RARE)).select("shingle")
    rare = stored(shingles.join(few_sets, "shingle"), "rare-shingles")
    shared = F.col("n") - F.coalesce("own", F.lit(0))
    lists = stored(
        lists.join(lone, "set_id", "left")
        .join(rare.groupBy("set_id").agg(F.count("*").alias("rare")), "set_id", "left")
        .where(shared * 100 >= F.col("n") * percent)
        .select("set_id", "n", "value", shared.alias("shared"), (shared - F.coalesce("rare", F.lit(0))).alias("common")),
        "central-lists",
    )
    known = sketches.join(listed, "doc_id").select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a, b`` that are links."""
        for side in "ab":
            pairs = pairs.join(known.toDF(side, f"n_{side}", f"sketch_{side}"), side)
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, retained)
        both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
        smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
        least = F.least(F.lit(shared_values_bound(retained, percent)), F.ceil(larger * percent / 100))
        pairs = pairs.where((smaller * 100 >= larger * percent) & (both >= least)).select("a", "b")
        for side in "ab":
            pairs = pairs.join(candidates.toDF(side, f"text_{side}"), side)
        return stored(pairs.mapInArrow(lambda x: _confirm(x, shingle_words, percent), "a long, b long"), name)

    def ordered(a: str, b: str):
        return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")

    centres = lists.groupBy("value").agg(F.max_by("set_id", F.col("shared") / F.col("n") - F.col("set_id") * 1e-18).alias("centre"))
    few = lists.withColumn("place", F.row_number().over(own.orderBy("value"))).where("place <= 3")
    near = few.join(centres, "value").where("set_id <> centre").select(*ordered("set_id", "centre")).distinct()
    links = confirmed(near, "links")
    groups = stored(connected_components(links), "groups")

    groups = groups.withColumnRenamed("node", "set_id")
    component = F.coalesce("component", "set_id").alias("component")
    grouped = lists.join(groups, "set_id", "left").select(
        "value", "set_id", "n", "common", component, F.collect_set("value").over(own).alias("values")
    )
    # A pair that shares several lists is taken from one of them.
    once = F.array_min(F.array_intersect("values", "other_values")) == F.col("value")

    def still_apart(members: DataFrame, key: str, taken: Column | bool = True) -> DataFrame:
        """Pairs of members that share ``key`` but no group yet, and have sizes that can be linked."""
        mixed = members.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
        rest = stored(members.join(mixed.where("low < high").select(key), key), "apart")
        other = rest.select(key, *(F.col(c).alias(f"other_{c}") for c in rest.columns if c != key))
        return rest.join(other, key).where(
            (F.col("component") < F.col("other_component"))
            & (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent)
            & (F.least("common", "other_common") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent)
            & taken
        ).select(*ordered("set_id", "other_set_id"))

    # Rare shingles are no bound on each other: their pairs are compared whatever else they share.
    sizes = lists.select("set_id", "n").distinct()
    sharing = rare.join(sizes, "set_id").join(groups, "set_id", "left").select(
        "shingle", "set_id", "n", F.col("n").alias("common"), component
    )
    pairs = still_apart(grouped, "value", once).unionByName(still_apart(sharing, "shingle")).distinct()
    more = confirmed(pairs, "more-links")
    ends = stored(connected_components(links.unionByName(more)), "final-groups")

    # Stored, so that the join can split a set that very many documents have.
    names = stored(sets.select("low", "high", "set_id"), "set-names")
    members = sketches.join(names, ["low", "high"], "left").join(
        ends.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "set_id"))
    return members.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
