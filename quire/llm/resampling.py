"""Importance resampling: drawing the documents that look most like a target.

Word runs are hashed into buckets. How much more often a bucket occurs in the target
than in the corpus gives its gain, and a document's weight is the sum of the gains of
all its word runs: the log-likelihood ratio of two bags of hashed runs. Seeded Gumbel
noise added to the weights turns "the highest scores" into a draw without replacement,
in proportion to the likelihood ratios.

The gains are one array of fixed size that every task looks words up in. The scores
are then ranked by a distributed radix sort, least significant digit first: each pass
counts the digits in every block of rows, sums the counts up over digits and blocks,
and so knows the place of every row. No task ever holds more than one block, and ties
or a hot score cost nothing extra.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import read_table, small_batches, stored
from quire.llm.words import ranges, summed, text_bytes

DIGIT_BITS = 12
#: Rows that one task places in a pass of the sort, about.
BLOCK_ROWS = 1 << 18
LONG_WORD = 64


@cache
def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def crc32_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, crc: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of the byte ranges of ``data``, each continuing its value in ``crc``."""
    table = _crc_table()
    state = ~(np.zeros(len(start), dtype=np.uint32) if crc is None else crc)
    length = end - start
    open_ = np.flatnonzero(length <= LONG_WORD)
    at = 0
    while len(open_ := open_[length[open_] > at]):
        s = state[open_]
        state[open_] = table[(s ^ data[start[open_] + at]) & 255] ^ (s >> 8)
        at += 1
    state = ~state
    for i in np.flatnonzero(length > LONG_WORD):
        state[i] = zlib.crc32(data[start[i] : end[i]].tobytes(), int(state[i]))
    return state


def hashed_runs(texts: pa.Array, buckets: int, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of word runs: the bucket of every run, and where the runs of each text start.

    Words are runs of digits, letters a-z (A-Z are lowered) and characters beyond ASCII.
    """
    data, offsets = text_bytes(texts)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    words = ranges(data, offsets, inside)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    run = np.arange(len(text))  # first word of every run
    crc = None
    for length in range(1, max_words + 1):
        if length > 1:
            keep = run + length - 1 < words.first[1:][text[run]]
            run, crc = run[keep], crc[keep]
            space = np.zeros(len(run), dtype=np.int64)
            crc = crc32_ranges(np.array([32], dtype=np.uint8), space, space + 1, crc)
        last = run + length - 1
        crc = crc32_ranges(data, words.start[last], words.end[last], crc)
        yield (crc % np.uint32(buckets)).astype(np.int64), np.searchsorted(text[run], np.arange(len(texts) + 1))


def bucket_counts(texts: DataFrame, buckets: int, max_words: int) -> DataFrame:
    """How many word runs of all ``texts`` (``text``) fall into each bucket: ``bucket, runs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in small_batches(batches, "text"):
            for hashed, _ in hashed_runs(batch.column("text"), buckets, max_words):
                total += np.bincount(hashed, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "runs"])

    counted = texts.select("text").mapInArrow(count, "bucket long, runs long")
    return counted.groupBy("bucket").agg(F.sum("runs").alias("runs"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in ``target`` and in ``docs``."""
    both = bucket_counts(docs, buckets, max_words).select("bucket", "runs", F.lit(0).alias("aimed")).unionByName(
        bucket_counts(target, buckets, max_words).select("bucket", F.lit(0).alias("runs"), F.col("runs").alias("aimed"))
    )
    counts = np.zeros((buckets, 2))
    # At most one row for each bucket reaches the driver.
    for bucket, runs, aimed in both.groupBy("bucket").agg(F.sum("runs"), F.sum("aimed")).collect():
        counts[bucket] = runs, aimed
    runs, aimed = counts.T
    ratio = (aimed + 1) * (runs.sum() + buckets) / ((runs + 1) * (aimed.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _digits(key: Column, low: int, high: int) -> list[Column]:
    """Digits of a long column with values from ``low`` to ``high``, least significant first."""
    # All values share the bits above the highest one in which the bounds differ. With
    # the sign bit flipped, negative values come before the others.
    flipped = key.bitwiseXOR(F.lit(-(1 << 63)))
    used = (low ^ high).bit_length() if (low < 0) == (high < 0) else 64
    return [
        F.shiftrightunsigned(flipped, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
        for shift in range(0, used, DIGIT_BITS)
    ]


def radix_ranked(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``place``: its position, from 0, in the ascending order of the long columns ``keys``.

    The first key matters most. Keys must not be null. Rows with equal keys get
    different places, in any order.
    """
    bounds = rows.select(*(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    if bounds[0] is None:
        return rows.withColumn("place", F.lit(0).cast("long"))
    digits = [d for k in reversed(keys) for d in _digits(F.col(k), bounds[f"min_{k}"], bounds[f"max_{k}"])]
    # Any first order will do, as long as it is stored.
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix-pass")
    for digit in digits:
        read = placed.withColumn("digit", digit).withColumn("block", F.floor(F.col("place") / block_rows))
        cells = stored(read.groupBy("digit", "block").agg(F.count("*").alias("n")), "digit-counts")
        # Rows before a cell: all smaller digits, then this digit in earlier blocks.
        totals = cells.groupBy("digit").agg(F.sum("n").alias("n"))
        smaller = Window.partitionBy(F.lit(0)).orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(
            totals.select("digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("smaller")), "digit"
        )
        within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
        placed = stored(
            read.withColumn("within", within).join(starts, ["digit", "block"])
            .withColumn("place", F.col("smaller") + F.col("earlier") + F.col("within"))
            .select(*placed.columns),
            "radix-pass",
        )
    return placed


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
    max_words: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Draw the ``percent`` of ``docs`` (``doc_id, text``) that resemble ``target`` (``text``) most.

    Features are all runs of 1 to ``max_words`` words. Only documents with at least
    ``min_words`` words can be drawn, and the share is taken of those.

    Returns per row of ``docs``: ``doc_id, n_features, weight, score`` (both in
    thousandths) and ``rank``, from 1 for the highest score; null where not drawn.
    Ties go to the smaller ``doc_id``, null last. The noise depends on ``seed`` and
    ``doc_id`` alone, so reruns agree and rows that share an id share it. Texts that are
    null or have no words weigh 0. Empty tables are allowed; other columns are ignored.
    """
    gains = bucket_gains(docs, target, buckets, max_words)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts = np.zeros((3, batch.num_rows), dtype=np.int64)
            for length, (hashed, first) in enumerate(hashed_runs(batch.column("text"), buckets, max_words)):
                found = np.diff(first)
                counts[0] += found if length == 0 else 0
                counts[1] += found
                counts[2] += summed(gains[hashed], first).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )
    seeded = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(seeded, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(
        weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    able = scored.where(F.col("n_words") >= min_words).select(
        "row", (-F.col("score")).alias("descending"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("tie")
    )
    drawn = able.count() * percent // 100
    ranked = radix_ranked(able, ["descending", "tie"]).where(F.col("place") < drawn)
    return scored.join(ranked.select("row", (F.col("place") + 1).alias("rank")), "row", "left").select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents that is most like the benchmark texts."""
    return resample(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
