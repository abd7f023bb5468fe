"""From raw documents to a training corpus, in five stages.

Each stage gets the documents that the one before kept, and is written as Parquet
before the next one starts, so a lost executor never costs more than one stage.
The last stage returns the mix: documents repeated or left out to fit the weights
of their sources. The documents may have any other columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.decontamination import find_leaks
from quire.llm.exact_dedup import exact_duplicates
from quire.llm.language import UNDETERMINED, identify_language, train_language_model
from quire.llm.mixing import mix_sources
from quire.llm.near_dedup import near_duplicates
from quire.llm.tables import read_table, stored


READ = ("doc_id", "text", "lang", "source")


def _sealed(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` with all columns that it does not read packed into one, so that their names clash with nothing."""

    @wraps(stage)
    def sealed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        # Fields are numbered, so that any name will do.
        packed = F.struct(F.lit(True).alias("any"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
        out = stage(spark, docs.select(*(c for c in docs.columns if c in READ), packed.alias("others")), tables_dir)
        added = [c for c in out.columns if c not in (*READ, "others")]
        taken = {c.lower() for c in docs.columns}
        names = {c: f"{c}_of_mix" if c in taken else c for c in added}
        return out.select(
            *(F.col("others").getField(f"c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns),
            *(F.col(c).alias(name) for c, name in names.items()),
        )

    return sealed


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in ``dropped``; documents with a null id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")


@_sealed
def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labels name: foreign texts and those without any letter go."""
    model = train_language_model(docs)
    found = identify_language(docs, model, keep_text=True)
    # Without any label no language is learned, and all texts are undetermined.
    in_language = (F.col("lang_pred") != UNDETERMINED) & ~F.col("foreign") if model.languages else F.col("text").rlike(r"\p{L}")
    return found.where(in_language).select(*docs.columns)


@_sealed
def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, that with the largest id."""
    def key(digest):
        return F.concat_ws(" ", "doc_id", digest).alias("key")

    kept = exact_duplicates(docs).where("kept").select(key("text_sha256"))
    keyed = docs.select("*", key(F.sha2(F.coalesce("text", F.lit("")), 256)))
    # Rows that repeat an id and its text have one key.
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*docs.columns)


@_sealed
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept")).select(*docs.columns)


@_sealed
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    return _without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark"))).select(*docs.columns)


@_sealed
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus: each document as often as the mix takes it, numbered by ``copy`` from 1.

    Where the documents have a column of that name, the number is in ``copy_of_mix``.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    taken = docs.join(copies.withColumnRenamed("doc_id", "taken_id"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("language", keep_identified_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
