"""Benchmark texts inside training documents, found by spaced seeds.

A seed is a fixed mask over a run of words: the masked-out words are ignored, so
a seed still matches where they were replaced. Hashes of all seeds of the
benchmark are joined with those at every word of every document. Around each hit
document and benchmark text are laid side by side, and the pair counts if enough
words agree in the whole text or in one passage of it. Texts shorter than a mask
have one seed of all their words, and are found where they stand unchanged.

Documents are never shuffled: benchmarks are broadcast in blocks of bounded size,
each of which is compared with all documents. What is broadcast are the seeds and, once,
the words of each part of a benchmark text, so it grows with the length of the texts and
not with its square.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, stored

#: Words that count (1) and words that are ignored (0). Whichever three fifths of twelve or
#: more words agree, some mask fits them.
MASKS = (
    "101110000000", "110010100000", "110100001000", "111001000000", "100100010100",
    "100100000011", "101000110000", "110001000010", "111010000000",
)
#: Words of a passage.
PASSAGE = 20
#: How far from its place a word of a passage may stand, where others were put in or left out.
SLACK = 2
#: Longer benchmark texts are compared in parts.
PART_WORDS = 500
#: Longer documents are searched in pieces, so that memory does not grow with their length.
PIECE_WORDS = 1000


def _words(text: str) -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    runs = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(runs, lambda w: F.xxhash64(w))


def _seeds(frame: DataFrame, place: str, first: Column, last: Column, masks: Sequence[str]) -> DataFrame:
    """One row for each mask and each place from ``first`` to ``last`` in ``words``: the place and its ``seed``.

    The seed is null where the mask reaches beyond the words.
    """
    starts = frame.where(last >= first).withColumn(place, F.explode(F.sequence(first, last)))
    hashes = [
        F.when(
            F.col(place) + mask.rindex("1") < F.size("words"),
            F.xxhash64(F.lit(int(mask, 2)), *(F.get("words", F.col(place) + i) for i, used in enumerate(mask) if used == "1")),
        )
        for mask in masks
    ]
    return starts.withColumn("seed", F.explode(F.array(*hashes)))


def _pieces(documents: DataFrame, margin: int) -> DataFrame:
    """Documents cut into pieces of bounded length, each with ``margin`` words of its neighbours.

    ``begin`` is the piece's place in the document, ``own`` that of its own words in the piece.
    """
    def piece(number: Column) -> Column:
        begin = F.greatest(number * PIECE_WORDS - margin, F.lit(0))
        words = F.slice("words", begin + 1, F.lit(PIECE_WORDS + 2 * margin))
        return F.struct(begin.alias("begin"), (number * PIECE_WORDS - begin).alias("own"), words.alias("words"))

    last = F.floor(F.size("words") / PIECE_WORDS).cast("int")
    return documents.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), last), piece)).alias("piece")).select(
        "doc_id", "piece.*"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_overlap: float = 0.6, seeds_per_block: int = 250_000
) -> DataFrame:
    """Pairs of a document and a benchmark text that it holds, with some words replaced or cut off.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored. A pair is reported when at least ``least_overlap`` of the
    benchmark text's words stand at their place in the document, or as many of the
    words of one passage of it do, give or take ``SLACK`` words: so a part of a text
    is found, and a text with words put in. Benchmark texts of more than ``PART_WORDS``
    words are compared in parts, and parts without a seed in common add nothing to the
    overlap. Returns ``doc_id, item_id, start`` (word of
    the document where the benchmark text begins; negative if its beginning is cut
    off) and ``overlap`` (share of the whole text), both at the best alignment.
    Case and punctuation do not matter. Benchmark texts of fewer words than a mask,
    down to a single word, are reported where all their words stand in a row. Null
    texts and texts without a word match nothing. Rows that share a ``doc_id`` or ``item_id`` are reported together.
    ``seeds_per_block`` bounds what is broadcast at a time.
    """
    documents = docs.select("doc_id", _words("text").alias("words")).where("words is not null")
    items = benchmark.select("item_id", _words("text").alias("words")).where("words is not null").distinct()
    parts = _parts(items)
    short = F.when(F.col("length").between(1, len(MASKS[0]) - 1), F.col("length"))
    total, longest, lengths = parts.agg(
        F.coalesce(F.sum(F.size("item") * len(MASKS)), F.lit(0)), F.coalesce(F.max(F.size("item")), F.lit(0)), F.collect_set(short)
    ).first()
    blocks = max(1, -(-total // seeds_per_block))
    pieces = _pieces(documents, longest + SLACK)
    found = [_leaks_of_block(pieces, parts.where(F.pmod("part", F.lit(blocks)) == b), sorted(lengths)) for b in range(blocks)]
    if blocks > 1:  # one after the other, as all that one query broadcasts is in memory at once
        found = [stored(leaks, "benchmark-hits") for leaks in found]
    alignment = ["doc_id", "item_id", "whole", "length", "start"]
    return (
        reduce(DataFrame.unionByName, found)
        # Each part counts once for each way to lay the two texts side by side.
        .groupBy(*alignment, "part").agg(F.max("equal").alias("equal"), F.max("passage").alias("passage"))
        .groupBy(*alignment).agg((F.sum("equal") / F.col("length")).alias("overlap"), F.max("passage").alias("passage"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max_by("start", F.struct("overlap", -F.col("start"))).alias("start"), F.max("overlap").alias("overlap"),
            F.max("passage").alias("passage"),
        )
        # Asked of single hits, this would become a condition of the join, and every
        # seed would be handed over with all words of its piece.
        .where(F.greatest("overlap", "passage") >= least_overlap)
        .drop("passage")
    )


def _parts(items: DataFrame) -> DataFrame:
    """Benchmark texts cut into parts of bounded length, each after the last words of the one before.

    ``part`` identifies a part, ``whole`` its text and ``length`` the words of that.
    ``item`` are the part's words from the text's word ``begins`` on, of which the
    first ``lead`` belong to the part before.
    """
    def part(number: Column) -> Column:
        begins = F.greatest(number * PART_WORDS - PASSAGE + 1, F.lit(0))
        lead = number * PART_WORDS - begins
        return F.struct(begins.alias("begins"), lead.alias("lead"), F.slice("words", begins + 1, lead + PART_WORDS).alias("item"))

    last = F.greatest(F.ceil(F.size("words") / PART_WORDS).cast("int") - 1, F.lit(0))
    cut = items.select(
        "item_id", F.xxhash64("words").alias("whole"), F.size("words").alias("length"),
        F.explode(F.transform(F.sequence(F.lit(0), last), part)).alias("cut"),
    ).select("item_id", "whole", "length", "cut.*")
    return cut.withColumn("part", F.xxhash64("item_id", "whole", "begins"))


def _leaks_of_block(pieces: DataFrame, parts: DataFrame, short: list[int]) -> DataFrame:
    """Hits of the seeds of ``parts``; ``short`` has the lengths of texts that are shorter than a mask."""
    last = F.size("words") - 1
    own = parts.select("part", "length", F.col("item").alias("words"))
    seeds = reduce(DataFrame.unionByName, [
        _seeds(own.where(F.col("length") >= len(MASKS[0])), "item_place", F.lit(0), last, MASKS),
        *(_seeds(own.where(F.col("length") == n), "item_place", F.lit(0), F.lit(0), ["1" * n]) for n in short),
    ]).where("seed is not null").select("seed", "part", "item_place")
    masks = [*MASKS, *("1" * n for n in short)]
    hits = _seeds(pieces, "place", F.col("own"), F.least(last, F.col("own") + PIECE_WORDS - 1), masks)
    hits = hits.join(F.broadcast(seeds), "seed").join(F.broadcast(parts), "part")
    shift = F.col("place") - F.col("item_place")
    from_ = F.greatest(-shift, F.col("lead"))
    inside = F.slice("item", from_ + 1, F.size("item"))
    beside = F.slice("words", shift + from_ + 1, F.greatest(F.size("item") - from_, F.lit(0)))
    equal = F.size(F.filter(F.zip_with(inside, beside, lambda a, b: a.eqNullSafe(b)), lambda same: same))
    first = F.greatest(F.col("item_place") - PASSAGE + 1, F.lit(0))

    def stands(word: Column, number: Column) -> Column:
        place = shift + first + number
        begin = F.greatest(place - SLACK, F.lit(0))
        return F.array_contains(F.slice("words", begin + 1, F.greatest(place + SLACK + 1 - begin, F.lit(0))), word)

    key = ["doc_id", "item_id", "whole", "length", "part"]
    compared = hits.select(
        *key, (F.col("begin") + shift - F.col("begins")).alias("start"), equal.alias("equal"),
        F.transform(F.slice("item", first + 1, F.lit(2 * PASSAGE - 1)), stands).alias("near"),
        F.least(F.size("item"), F.lit(PASSAGE)).alias("words_of_passage"),
    )
    passages = F.transform(
        F.sequence(F.lit(0), F.size("near") - F.col("words_of_passage")),
        lambda i: F.size(F.filter(F.slice("near", i + 1, F.col("words_of_passage")), lambda same: same)),
    )
    return compared.select(*key, "start", "equal", (F.array_max(passages) / F.col("words_of_passage")).alias("passage"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold texts of the benchmark."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
