"""Toxicity by multiple-instance learning: sentence scores from document labels.

Labels say only that a document is toxic somewhere. Each sentence gets a
probability from its words; the document's probability is their noisy-or, one
minus the chance that no sentence is toxic. Training on document labels through
the noisy-or puts the blame on the sentences that explain them, so the same
model also locates the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.language import is_held_out
from quire.llm.tables import read_table, small_batches
from quire.llm.words import RangeHasher, ranges, summed, text_bytes

BUCKET_BITS = 19
#: Word beginnings of these many bytes are features beside whole words, so that inflected forms share a weight.
STEMS = (4, 5, 6, 7)


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Features of all sentences: ``bucket[first[i]:first[i + 1]]`` belong to sentence i, ``of_text`` cuts sentences by text."""

    bucket: np.ndarray
    first: np.ndarray
    of_text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _sentences(texts: pa.Array) -> Sentences:
    """Sentences end at . ! ? or a line break; those without a word are left out."""
    data, offsets = text_bytes(pc.utf8_lower(texts.fill_null("")))
    stop = (data == 46) | (data == 33) | (data == 63) | (data == 10)
    inside = ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))
    words = ranges(data, offsets, inside)
    hasher = RangeHasher(data.astype(np.uint64) + np.uint64(1))
    length = words.end - words.start
    features = [hasher(words.start, words.end)]
    for size in STEMS:
        # Of a shorter word this is the whole word again, under the same bucket.
        features.append(hasher(words.start, words.start + np.minimum(size, length)))
    bucket = (np.stack(features, axis=1).reshape(-1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    sentence = np.cumsum(stop)[words.start] if len(words.start) else words.start
    begins = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(sentence, prepend=-1))
    bounds = np.append(begins, len(text))
    start = words.start[begins]
    end = words.end[bounds[1:] - 1] if len(begins) else start
    return Sentences(bucket, bounds * (1 + len(STEMS)), np.searchsorted(begins, words.first), start - offsets[text[begins]], end - offsets[text[begins]])


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of one partition each feature occurs."""
    seen = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in small_batches(batches, "text"):
        found = _sentences(batch.column("text"))
        cuts = found.first[found.of_text].tolist()
        for toxic, start, end in zip(batch.column("toxic").to_pylist(), cuts[:-1], cuts[1:], strict=True):
            seen[toxic, np.unique(found.bucket[start:end])] += 1
    used = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], names=["bucket", "toxic", "other"])


def _features(batches: Iterator[pa.RecordBatch], used: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sentences of each text as the numbers of their features that are ``used``, in one list cut by ``sizes``."""
    for batch in small_batches(batches, "text"):
        found = _sentences(batch.column("text"))
        keep = used[found.bucket]
        first = np.concatenate([[0], np.cumsum(keep)])[found.first]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("toxic"),
                pa.ListArray.from_arrays(pa.array(first[found.of_text], pa.int32()), pa.array(found.bucket[keep])),
                pa.ListArray.from_arrays(pa.array(found.of_text, pa.int32()), pa.array(np.diff(first), pa.int32())),
            ],
            names=["toxic", "buckets", "sizes"],
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, rounds: int = 80
) -> ToxicityModel:
    """Fit sentence weights to the ``toxic`` labels (0 or 1) of ``labels`` for texts of ``docs``.

    Both tables have a ``doc_id``. At most ``rows_per_class`` labels of each class
    are used, chosen by a hash of the ``doc_id``; they are weighted so that both
    classes keep their share. Without labels of both classes every score is 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropDuplicates()
    sizes = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    nothing = ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), -30.0)
    if len(sizes) < 2:
        return nothing
    parts = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("toxic", "text")

    # Start from features that occur in clearly more toxic than other texts; the
    # rest stay at zero, and only the former leave the executors.
    seen = sample.mapInArrow(_seen, "bucket long, toxic long, other long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    ).toArrow()
    bucket, seen_toxic, seen_other = (seen.column(c).to_numpy() for c in ("bucket", "toxic", "other"))
    n_toxic, n_other = (min(sizes[c], rows_per_class) for c in (1, 0))
    lift = np.log((seen_toxic + 0.5) / (n_toxic + 1)) - np.log((seen_other + 0.5) / (n_other + 1))
    weights = np.zeros(1 << BUCKET_BITS)
    weights[bucket] = np.maximum(0.0, lift - 3 / np.sqrt(np.maximum(seen_toxic, 0.5) + 0.25))
    used = weights > 0

    rows = sample.mapInArrow(lambda batches: _features(batches, used), "toxic int, buckets array<int>, sizes array<int>").toArrow()
    toxic = rows.column("toxic").to_numpy()
    if len(set(toxic.tolist())) < 2:
        return nothing
    bucket = pc.list_flatten(rows.column("buckets")).to_numpy()
    size = pc.list_flatten(rows.column("sizes")).to_numpy()
    of_text = np.concatenate([[0], np.cumsum(pc.list_value_length(rows.column("sizes")).to_numpy())])
    sentence = np.repeat(np.arange(len(size)), size)
    owner = np.repeat(np.arange(len(toxic)), np.diff(of_text))

    # Descend the loss of the noisy-or, weighting each text by its class, with a
    # penalty that sets needless weights to zero.
    balance = np.array([sizes[c] / max(1, (toxic == c).sum()) for c in (0, 1)])[toxic]
    balance /= balance.sum()
    bias = float(np.log(sizes[1] / (sizes[0] + sizes[1]) / max(1.0, len(size) / len(toxic))))
    squares, bias_squares = np.full(len(weights), 1e-12), 1e-12
    for _ in range(rounds):
        z = bias + np.bincount(sentence, weights=weights[bucket], minlength=len(size))
        total = summed(np.logaddexp(0, z), of_text)
        blame = np.where(toxic == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) * balance
        slope = blame[owner] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.bincount(bucket, weights=slope[sentence], minlength=len(weights))
        squares += gradient**2
        step = 0.3 / np.sqrt(squares)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(0.0, np.abs(weights) - step * (0.3 / len(toxic)))
        bias_squares += slope.sum() ** 2
        bias -= 0.3 * slope.sum() / np.sqrt(bias_squares)
    return ToxicityModel(weights.astype(np.float32), bias)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        found = _sentences(batch.column("text"))
        z = model.bias + summed(model.weights[found.bucket], found.first)
        score = -np.expm1(-summed(np.logaddexp(0, z), found.of_text))
        offending, cuts = np.flatnonzero(z >= 0), found.of_text
        spans = pa.StructArray.from_arrays(
            [pa.array(found.start[offending], pa.int32()), pa.array(found.end[offending], pa.int32())], names=["start", "end"]
        )
        others = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in others), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(offending, cuts), pa.int32()), spans),
            ],
            names=[*others, "score", "predicted", "sentences"],
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole ``text`` of ``docs`` from the text alone.

    Returns the other columns of ``docs`` (not named like the new ones) with
    ``score`` (0 to 1), ``predicted`` (1 from 0.5) and ``sentences``, the byte
    ranges of offending sentences in the lower-cased UTF-8 text. A text without
    words, or null, has score 0.
    """
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    schema = ", ".join([*others, "score double, predicted int, sentences array<struct<start:int,end:int>>"])
    return docs.mapInArrow(lambda batches: _score(batches, model), schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id", 5, 0))
    model = train_toxicity_model(docs, labels)
    return score_toxicity(docs.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), "text"), model)
