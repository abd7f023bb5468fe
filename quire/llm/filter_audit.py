"""How the filters of a corpus interact: what each removes, in every order of use.

Whether a filter fails a document does not depend on the other filters, so the
documents fall into cells by the set of filters that they fail (the mask). Only
counts of cells leave the executors: 2**n of them for n filters and each part of
the corpus, however many documents there are.

A Gray code then walks through all subsets of filters, switching one filter on or
off at a time. Every cell keeps the number of active filters that it fails; the
survivors of a subset are the cells where that number is 0, so one switch only moves
the cells whose number leaves or reaches 0. The survivors of all subsets are kept,
and each step of any order of the filters is the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["documents", "good", "toxic"]


def subset_survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Totals of ``counts`` over the cells that survive each subset of filters.

    ``masks`` holds for every cell the filters that it fails, as bits; row ``i`` of
    ``counts`` belongs to cell ``i``. Row ``s`` of the result is for the subset with bits ``s``.
    """
    failures = np.zeros(len(masks), dtype=np.int64)
    survivors = counts.sum(axis=0)
    states = np.zeros((1 << n_filters, counts.shape[1]), dtype=np.int64)
    states[0] = survivors
    subset = 0
    for turn in range(1, 1 << n_filters):
        toggled = turn & -turn  # the bit in which neighbours of the Gray code differ
        subset ^= toggled
        failing = (masks & toggled) != 0
        if subset & toggled:
            survivors = survivors - counts[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            survivors = survivors + counts[failing & (failures == 0)].sum(axis=0)
        states[subset] = survivors
    return states


def order_steps(states: np.ndarray, names: list[str]) -> pd.DataFrame:
    """Every step of every order of the filters, from the survivors of all subsets."""
    n = len(names)
    everything = (1 << n) - 1
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, start=1):
            after = before | 1 << f
            removed, good, toxic = states[before] - states[after]
            failing = states[0, 0] - states[1 << f, 0]
            only = states[everything ^ 1 << f, 0] - states[everything, 0]
            rows.append(("".join(names[i] for i in order), step, names[f], states[after, 0], removed,
                         failing - removed, only, good, toxic))
            before = after
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant",
                                        "unique_fails", "good_lost", "toxic_lost"])
    steps["shapley"] = steps.groupby("filter")["removed"].transform("sum")
    return steps


def audit_filters(checked: DataFrame, filters: list[str]) -> DataFrame:
    """What each of ``filters`` removes at each step of every order, for each part of the corpus.

    ``checked`` has one row per document: ``part``, a boolean column for each filter
    (true: the document fails; null counts as false), and the booleans ``good`` and
    ``toxic``. Filter names are single characters. All orders are listed, so this is
    meant for up to about seven filters.

    Returns for each part, order and step: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fails this filter, removed earlier), ``unique_fails`` (fails no
    other filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``,
    what the filter removes summed over all orders. An empty table gives no rows.
    """
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    cells = checked.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        states = subset_survivors(part["mask"].to_numpy(), part[COUNTS].to_numpy(), len(filters))
        steps = order_steps(states, filters)
        steps.insert(0, "part", part["part"].iloc[0])
        return steps

    return cells.groupBy("part").applyInPandas(
        walk,
        "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that judge a text by itself, by letter: true where the text fails.

    A: fewer than 100 words; B: under 80 % of the words are distinct; C: over 10 % of
    the characters are capitals A-Z; D: it holds a character of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * F.lit(100) < F.size(words) * F.lit(80),
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }


def check_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text, lang``) judged by five filters, ready for ``audit_filters``.

    The first four are those of ``text_failures``; E fails a text that a row with a
    smaller ``doc_id`` has as well. A null text is empty; a null ``lang`` is the part
    ``''``. A null ``doc_id`` is neither smaller nor larger than another. ``labels``
    (``doc_id, quality, toxic``) marks good and toxic documents; of several labels of
    one document any 1 counts. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Digests stand for the texts from here on, so whole texts are never shuffled.
    judged = stored(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        *(failed.alias(name) for name, failed in text_failures(text).items()),
    ), "judged")
    # Stored, so that the join is a plain shuffle, whose hot texts Spark splits over tasks.
    repeated = stored(judged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    ).where("first_id < last_id").drop("last_id"), "repeated-texts")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return judged.join(repeated, "digest", "left").join(marks, F.col("doc_id") == F.col("labelled_id"), "left").select(
        "part", "A", "B", "C", "D", (F.col("doc_id") > F.col("first_id")).alias("E"), "good", "toxic"
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of use."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit_filters(check_documents(docs, labels), ["A", "B", "C", "D", "E"])
