"""Removal of passages that repeat across documents, by seed and extend.

Every window of ``min_words`` words holds one winnowed anchor: the half-length
word sequence with the smallest hash in it. Equal windows therefore hold equal
anchors at equal places, so joining documents on anchors (about one word in
thirteen) finds every repeated window. An anchor is extended both ways at once:
its region is all the windows that it is the anchor of.

* Equal regions settle a whole run of windows: all but the first document that
  has the region repeat it.
* Only where one anchor has several regions (the ends of repeated passages, and
  phrases shorter than a window) are single windows compared, and there only in
  the first document of each region.

Overlapping windows join into maximal repeats. Groups are reduced with partial
aggregates before they are shuffled, and no pair of documents is ever built, so
a passage in a third of all documents costs as much as any other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, small_batches, stored
from quire.llm.words import OTHER_BASE, RangeHasher, scramble, split_words


def _runs(hasher: RangeHasher, first: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, first window, number of windows, anchor hash)."""
    n = len(hasher.prefix) - 1
    seed = (min_words + 1) // 2
    width = min_words - seed + 1
    if n < min_words:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64)
    place = np.arange(n - seed + 1)
    least = hasher(place, place + seed)
    span = 1
    while span < width:  # the leftmost smallest hash among ``span`` neighbours, doubling
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(place)]
    window = np.flatnonzero(np.arange(len(place)) + min_words <= first[1:][text])
    if not len(window):
        return window, window, window, least[:0]
    changes = np.flatnonzero(np.diff(place[window], prepend=-1) | np.diff(text[window], prepend=-1))
    start = window[changes]
    return text[start], start, np.diff(np.append(changes, len(window))), least[start]


def _anchors(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        text, start, count, anchor = _runs(RangeHasher(hashes), words.first, min_words)
        region = RangeHasher(hashes, OTHER_BASE)(start, start + count + (min_words - 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(text)),
                pa.array((start - words.first[text]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
                pa.array(anchor.view(np.int64)),
                pa.array(region.view(np.int64)),
            ],
            names=["doc_id", "start", "windows", "anchor", "region"],
        )


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Every window whose anchor is listed in ``anchors``."""
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        text, start, count, anchor = _runs(RangeHasher(hashes), words.first, min_words)
        listed = batch.column("anchors")
        rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(listed).to_numpy())
        wanted = listed.flatten().to_numpy().view(np.uint64) ^ scramble(rows.astype(np.uint64))
        found = np.isin(anchor ^ scramble(text.astype(np.uint64)), wanted)
        text, start, count, anchor = text[found], start[found], count[found], anchor[found]
        window = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = np.repeat(text, count)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(text)),
                pa.array((window - words.first[text]).astype(np.int32)),
                pa.array(np.repeat(anchor, count).view(np.int64)),
                pa.array(RangeHasher(hashes, OTHER_BASE)(window, window + min_words).view(np.int64)),
            ],
            names=["doc_id", "start", "anchor", "window"],
        )


def repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Word ranges that repeat ``min_words`` or more words of a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns ``doc_id, start, end``
    (words, end exclusive); ranges of one document may overlap. Documents with a
    null text, fewer words or a null ``doc_id`` have none. A passage repeated
    only within one document, or in rows that share one ``doc_id``, is no repeat.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    anchors = stored(
        texts.mapInArrow(
            lambda batches: _anchors(batches, min_words),
            "doc_id long, start int, windows int, anchor long, region long",
        ),
        "anchors",
    )
    # Stored, like the other aggregates below, so that both sides of the join that
    # looks them up are plain shuffles, whose hot keys Spark splits over tasks.
    met = stored(anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        F.min("region").alias("low"), F.max("region").alias("high"),
    ).where("first_id < last_id").select("anchor", "first_id", (F.col("low") < F.col("high")).alias("mixed")), "met")
    shared = stored(anchors.join(met, "anchor"), "shared-anchors")
    end = F.col("start") + F.col("windows") + F.lit(min_words - 1)
    alike = shared.where("not mixed and doc_id > first_id").select("doc_id", "start", end.alias("end"))

    mixed = shared.where("mixed").drop("first_id")
    regions = stored(mixed.groupBy("anchor", "region").agg(F.min("doc_id").alias("first_id")), "regions")
    whole = mixed.join(regions, ["anchor", "region"]).where("doc_id > first_id").select(
        "doc_id", "start", end.alias("end")
    )
    listed = regions.groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set("anchor").alias("anchors"))
    windows = stored(
        texts.join(listed, "doc_id").mapInArrow(
            lambda batches: _windows(batches, min_words), "doc_id long, start int, anchor long, window long"
        ),
        "windows",
    )
    first = stored(windows.groupBy("anchor", "window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    ).where("first_id < last_id").drop("last_id"), "first-windows")
    single = windows.join(first, ["anchor", "window"]).where("doc_id > first_id").select(
        "doc_id", "start", (F.col("start") + F.lit(min_words)).alias("end")
    )
    return alike.unionByName(whole).unionByName(single)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text into maximal repeats and leave their words out."""
    for batch in small_batches(batches, "text"):
        columns = {"n_words": [], "n_removed": [], "kept_text": [], "repeats": []}
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            words = (text.cast(pa.binary()).as_py() or b"").split()
            kept, repeats, done = [], [], 0
            for start, end in sorted((s["start"], min(s["end"], len(words))) for s in spans or ()):
                if repeats and start <= repeats[-1]["end"]:
                    repeats[-1]["end"] = max(end, repeats[-1]["end"])
                elif start < end:
                    repeats.append({"start": start, "end": end})
            for r in repeats:
                kept += words[done : r["start"]]
                done = r["end"]
            kept = kept + words[done:] if done else words
            columns["n_words"].append(len(words))
            columns["n_removed"].append(len(words) - len(kept))
            columns["kept_text"].append(b" ".join(kept))
            columns["repeats"].append(repeats)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(columns["n_words"], pa.int64()),
                pa.array(columns["n_removed"], pa.int64()),
                pa.array(columns["kept_text"], pa.binary()).cast(pa.string()),
                pa.array(columns["repeats"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_text", "repeats"],
        )


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without passages that repeat ``min_words`` or more words of an earlier document.

    One row per row of ``docs``: ``doc_id, n_words, n_removed, kept_text`` (the
    remaining words joined by one space; empty for a null text) and ``repeats``
    (the maximal repeats as word ranges). Rows sharing a ``doc_id`` should hold
    the same text; they get the same result. Other columns are ignored.
    """
    spans = repeated_spans(docs, min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left").mapInArrow(
        _cut,
        "doc_id long, n_words long, n_removed long, kept_text string, repeats array<struct<start:int,end:int>>",
    )


def repeat_removal_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeat removal keeps of every document, as counts and a digest of the kept words."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats"
    )
