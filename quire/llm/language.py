"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit of the code one binary classifier
over byte trigrams tells the languages with a 1 there from those with a 0. A text
is decoded to the codeword with the least logistic loss over all bits, so a few
wrong bits do no harm, and texts between two codewords are flagged as ambiguous.
Texts far from every codeword are flagged as foreign: none of the languages is theirs.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, small_batches
from quire.llm.words import summed, text_bytes

BUCKETS = 1 << 16
UNDETERMINED = "und"

#: A foreign text's trigrams are on average less than twice as likely with its best codeword
#: as against it. Texts with fewer trigrams than the second number are too short to tell.
FOREIGN_SUPPORT, FOREIGN_TRIGRAMS = np.log(2), 32


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # bits x BUCKETS


def codewords(languages: int) -> np.ndarray:
    """A matrix of -1 and 1 with one row per language.

    Up to six languages get all ways to split them in two; more get that many
    random splits as keep every pair of rows apart in about half of them.
    """
    if languages <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
    else:
        rng = random.Random(languages)
        splits = []
        for _ in range(15 * languages.bit_length()):
            split = [1 if i % 2 else -1 for i in range(languages)]
            rng.shuffle(split)
            splits.append(tuple(split))
    return np.array(splits, dtype=np.int8).reshape(len(splits), languages).T


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of the trigram at each byte, whether it holds a letter, offset of each text).

    Letters are lower-cased; everything else that is ASCII counts as a space.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts.fill_null("")))
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    code = np.where(letter, data, 32).astype(np.uint32)
    padded = np.concatenate([code, np.full(2, 32, dtype=np.uint32)])
    mixed = (padded[:-2] * 65599 + padded[1:-1]) * 65599 + padded[2:]
    inside = letter.copy()
    inside[:-1] |= letter[1:]
    inside[:-2] |= letter[2:]
    return ((mixed * np.uint32(2654435769)) >> np.uint32(16)).astype(np.int64), inside, offsets


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language of one partition."""
    total: dict[str, np.ndarray] = {}
    for batch in small_batches(batches, "text"):
        bucket, inside, offsets = _trigrams(batch.column("text"))
        for i, language in enumerate(batch.column("lang").to_pylist()):
            part = slice(offsets[i], offsets[i + 1])
            found = np.bincount(bucket[part][inside[part]], minlength=BUCKETS)
            total[language] = total[language] + found if language in total else found
    for language, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
            names=["lang", "bucket", "n"],
        )


def train_language_model(labelled: DataFrame, rows_per_language: int = 2000) -> LanguageModel:
    """Learn from ``labelled`` (``text, lang``), of which rows with a null are left out.

    ``rows_per_language`` bounds the sample that is read for each language; rows
    are chosen by a hash of their text. Languages count alike however many rows
    they have.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((0, BUCKETS), dtype=np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    chosen = (F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0) < share[F.col("lang")]
    counts = np.full((len(languages), BUCKETS), 0.5)
    sums = labelled.where(chosen).mapInArrow(_counts, "lang string, bucket long, n long")
    for r in sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[languages.index(r.lang), r.bucket] += r.n
    share_of = counts / counts.sum(axis=1, keepdims=True)
    weights = [np.log(share_of[code > 0].mean(axis=0) / share_of[code < 0].mean(axis=0)) for code in codes.T]
    return LanguageModel(languages, codes, np.array(weights, dtype=np.float32))


def _decode(batches: Iterator[pa.RecordBatch], model: LanguageModel, keep_text: bool) -> Iterator[pa.RecordBatch]:
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    for batch in small_batches(batches, "text"):
        bucket, inside, offsets = _trigrams(batch.column("text"))
        bits = np.zeros((batch.num_rows, len(model.weights)))
        seen = np.maximum(summed(inside, offsets), 1)
        for bit, weights in enumerate(model.weights):
            # Evidence adds up over a text's trigrams, but those are not independent:
            # beyond some dozens only their mean counts.
            bits[:, bit] = summed(weights[bucket] * inside, offsets) / (1 + seen / 32)
        loss = np.logaddexp(0, -bits[:, None, :] * model.codes[None]).mean(axis=2) if len(model.weights) else np.zeros(
            (batch.num_rows, len(model.languages)))
        lettered = pc.match_substring_regex(batch.column("text"), r"\p{L}").fill_null(False)
        known = lettered.to_numpy(zero_copy_only=False) & bool(model.languages)
        best = np.full(batch.num_rows, len(model.languages))
        score = np.zeros(batch.num_rows)
        foreign = np.zeros(batch.num_rows, dtype=bool)
        if len(model.weights):
            support = (bits * model.codes[loss.argmin(axis=1)]).mean(axis=1) * (1 / seen + 1 / 32)
            foreign = known & (seen >= FOREIGN_TRIGRAMS) & (support < FOREIGN_SUPPORT)
        if model.languages:
            weight = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
            best = np.where(known, loss.argmin(axis=1), best)
            score = np.where(known, 1 / weight.sum(axis=1), 0.0)
        returned = [name for name in batch.schema.names if keep_text or name != "text"]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in returned), names.take(pa.array(best)), pa.array(score),
                pa.array(known & (score < 0.6)), pa.array(foreign),
            ],
            names=[*returned, "lang_pred", "score", "ambiguous", "foreign"],
        )


def identify_language(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """Predict the language of every whole ``text`` of ``docs`` from the text alone.

    Returns the other columns of ``docs``, and the text too if ``keep_text`` (none may
    be named like the new ones), with ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` (two codewords
    are nearly as close) and ``foreign`` (no codeword is close; never with fewer than two
    languages to learn from). A null text, or one without a letter, is ``und`` with
    score 0, as is everything if nothing was learned.
    """
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if keep_text or f.name != "text"]
    schema = ", ".join([*others, "lang_pred string", "score double", "ambiguous boolean", "foreign boolean"])
    return docs.mapInArrow(lambda batches: _decode(batches, model, keep_text), schema)


def is_held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~is_held_out("doc_id", 3, 1)))
    return identify_language(docs.select("doc_id", is_held_out("doc_id", 3, 1).alias("held_out"), "text"), model)
