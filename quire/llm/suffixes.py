"""Removal of byte strings that occur more than once in a corpus, by suffix arrays.

A suffix array over a whole corpus fits no machine, and arrays over arbitrary parts
would have to be compared part by part. So text is first dealt to shards by content:

* Every string of ``min_bytes`` bytes has an anchor, the half-length string with the
  smallest hash in it. Equal strings have equal anchors, so only passages around an
  anchor that occurs again can hold a repeat, and those with one anchor share a shard.
* Equal passages are combined before they are sent; a shard gets two of them, since a
  third changes nothing.

Each shard sorts all suffixes of its passages by refinement of their ranks, computes the
common prefixes of neighbours, and so finds every string that occurs twice. The passages
of a very frequent anchor are spread over several shards. These then merge the sorted
strings that they have of it: each is searched for in the strings of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table, small_batches, stored
from quire.llm.words import BASE, OTHER_BASE, RangeHasher, scramble, text_bytes

#: Bytes that are searched for anchors at once, and passages that a shard sorts, about.
PIECE_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
#: Different passages of one anchor that share a shard, about.
ANCHOR_PASSAGES = 1000
#: Strings of one anchor that are merged at once, about.
MERGED_STRINGS = 1 << 20
#: Ends every passage in a shard. UTF-8 has no such byte.
END = 0xFF


def _packed(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each place on as one number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(width, dtype=np.uint8)])
    packed = np.zeros(len(data), dtype=np.uint64)
    for i in range(width):
        packed = packed << np.uint64(8) | padded[i : i + len(data)]
    return packed


def _sorted_by(key: np.ndarray, key_bits: int, place: np.ndarray, place_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``key`` and ``place`` in the order of ``key``."""
    if key_bits + place_bits <= 64:  # one number holds both, which sorts much faster
        both = np.sort(key << np.uint64(place_bits) | place.astype(np.uint64))
        return both >> np.uint64(place_bits), (both & np.uint64((1 << place_bits) - 1)).astype(np.int64)
    order = np.argsort(key)
    return key[order], place[order]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``data`` start, in their order; ``data`` must end with ``END``.

    Suffixes are sorted by their first bytes and then only within groups that are still
    tied, by the rank of what follows the part compared so far, which doubles each time.
    """
    n, bits = len(data), len(data).bit_length()
    compared = 5
    key, suffixes = _sorted_by(_packed(data, compared), 8 * compared, np.arange(n), bits)
    slots = np.arange(n)
    ranks = np.zeros(n, dtype=np.uint64)
    order = np.zeros(n, dtype=np.int64)
    while len(slots):
        order[slots] = suffixes
        new = np.ones(len(key) + 1, dtype=bool)
        new[1:-1] = key[1:] != key[:-1]
        # A group's rank is its first slot, so ranks of groups that stay whole do not change.
        ranks[suffixes] = slots[new[:-1]][np.cumsum(new[:-1]) - 1]
        tied = ~(new[:-1] & new[1:])
        slots, suffixes = slots[tied], suffixes[tied]
        after = suffixes + compared
        following = np.where(after < n, ranks[np.minimum(after, n - 1)] + np.uint64(1), np.uint64(0))
        key, suffixes = _sorted_by(ranks[suffixes] << np.uint64(bits) | following, 2 * bits, suffixes, bits)
        compared *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For the suffix at each place: the suffix sorted before it (-1: none), and how many bytes both share.

    Counts stop at ``most``. The next suffix of the text shares at most one byte less with
    its own neighbour, so a comparison starts where the last one ended. Many stretches of
    the text are worked through side by side.
    """
    n, stretch = len(data), 256
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    eight = _packed(np.concatenate([data, np.zeros(most + 8, dtype=np.uint8)]), 8)
    limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    shared = np.zeros(n, dtype=np.int64)
    known = np.zeros(-(-n // stretch), dtype=np.int64)
    for step in range(stretch):
        place = np.arange(step, n, stretch)
        known = np.maximum(known[: len(place)] - 1, 0)
        other = before[place]
        known[other < 0] = 0
        going = np.flatnonzero(other >= 0)
        while len(going):
            at = known[going]
            differ = eight[place[going] + at] ^ eight[other[going] + at]
            alike = 8 - np.searchsorted(limits, differ, side="right")
            known[going] = at + alike
            going = going[(alike == 8) & (at + alike < most)]
        shared[place] = known = np.minimum(known, most)
    return before, shared


def _anchored(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (text, first string, number of strings, anchor hash, passage hash)."""
    half = (min_bytes + 1) // 2
    width = min_bytes - half + 1
    n = len(data) - half + 1
    if len(data) < min_bytes:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    values = data.astype(np.uint64) + np.uint64(1)
    rolling = RangeHasher(values, BASE)
    hashes = scramble((rolling.prefix[half:] - rolling.prefix[:-half]) * rolling.inverse[:n])
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    bits = np.uint64(len(data).bit_length())
    least = hashes >> bits << bits | np.arange(n, dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[step:], least[:-step])
        span += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + min_bytes <= offsets[1:][text])
    changes = np.flatnonzero(np.diff(place[inside], prepend=-1) | np.diff(text[inside], prepend=-1))
    start, count = inside[changes], np.diff(np.append(changes, len(inside)))
    passage = RangeHasher(values, OTHER_BASE)(start, start + count + min_bytes - 1)
    return text[start], start, count, hashes[place[start]].view(np.int64), passage.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", PIECE_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        # Only a batch of one long text has several pieces.
        for done in range(0, len(data), PIECE_BYTES):
            piece = data[done : done + PIECE_BYTES + min_bytes - 1]
            text, start, count, anchor, passage = _anchored(piece, np.clip(offsets - done, 0, len(piece)), min_bytes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), batch.column("mark").take(pa.array(text)),
                 pa.array(start + done - offsets[text]), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(passage)],
                names=["id", "mark", "start", "strings", "anchor", "passage"],
            )


def _passages(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the passages listed for each text."""
    for batch in small_batches(batches, "text", PIECE_BYTES):
        listed = batch.column("listed")
        parts = listed.flatten()
        data, offsets = text_bytes(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
        start = parts.field("start").to_numpy() + offsets[text]
        end = start + parts.field("strings").to_numpy() + min_bytes - 1
        whole = data.tobytes()
        content = pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
        names = ["shard", "anchor", "passage", "again", "slices"]
        yield pa.RecordBatch.from_arrays([*(parts.field(name) for name in names), content], names=[*names, "content"])


REPEATED = "anchor long, passage long, start int, end int, string long, slice int"


def _runs_of(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _shard_repeats(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Strings that occur twice in one shard, as ranges of its passages.

    For anchors that other shards have as well, every string of the shard follows once,
    by its hash in ``string``.
    """
    twice = np.repeat(np.arange(shard.num_rows), 1 + shard["again"].to_numpy())
    content = shard["content"].combine_chunks().cast(pa.large_binary()).take(pa.array(twice))
    data, offsets = text_bytes(content)
    # Every passage is followed by one END.
    data = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    order = suffix_array(data)
    before, shared = common_prefixes(data, order, min_bytes)
    length = np.diff(offsets)  # with END
    source = np.repeat(np.arange(len(twice)), length)
    within = np.arange(len(data)) - offsets[source]
    string = within + min_bytes < length[source]  # not cut off by the end
    same = string & (shared >= min_bytes)
    found = same.copy()
    found[before[same]] = True
    start, end = _runs_of(found)  # END is never found, so no run leaves its passage

    slices = shard["slices"].to_numpy()[twice]
    sent = np.flatnonzero(string & ~same & (slices[source] > 0))
    hashes = RangeHasher(data.astype(np.uint64) + np.uint64(1), BASE)(sent, sent + min_bytes)
    sent_slice = (hashes >> np.uint64(33)).astype(np.int64) % np.maximum(slices[source[sent]], 1)

    rows = pa.array(np.concatenate([twice[source[start]], twice[source[sent]]]))
    return pa.Table.from_arrays(
        [
            shard["anchor"].take(rows), shard["passage"].take(rows),
            pa.array(np.concatenate([within[start], within[sent]]).astype(np.int32)),
            pa.array(np.concatenate([within[start] + end - start, within[sent] + 1]).astype(np.int32) + np.int32(min_bytes - 1)),
            pa.concat_arrays([pa.nulls(len(start), pa.int64()), pa.array(hashes.view(np.int64))]),
            pa.concat_arrays([pa.nulls(len(start), pa.int32()), pa.array(sent_slice.astype(np.int32))]),
        ],
        names=["anchor", "passage", "start", "end", "string", "slice"],
    )


def _merged(strings: pa.Table) -> pa.Table:
    """Strings of one anchor that more than one shard has; each shard sent each of its strings once."""
    sent = strings["string"].to_numpy()
    merged = np.sort(sent)
    found = np.searchsorted(merged, sent, side="right") - np.searchsorted(merged, sent) > 1
    return strings.select(["anchor", "passage", "start", "end"]).filter(pa.array(found))


def repeated_ranges(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Byte ranges of ``texts`` (``id, mark, text``) covered by strings that occur twice: ``id, mark, start, end``."""
    anchors = stored(texts.mapInArrow(
        lambda batches: _anchors(batches, min_bytes),
        "id long, mark long, start long, strings int, anchor long, passage long",
    ), "anchors")
    # Aggregates are stored, so that the joins that look them up are plain shuffles,
    # whose hot keys Spark splits over tasks.
    again = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "anchors-met-again")
    shared = stored(anchors.join(again, "anchor"), "shared-anchors")
    passages = stored(shared.groupBy("anchor", "passage").agg(
        F.min(F.struct("id", "mark", "start", "strings")).alias("first"), (F.count("*") > 1).alias("again")
    ), "passages")

    size = passages.agg(F.sum((F.col("first.strings") + min_bytes) * F.when(F.col("again"), 2).otherwise(1))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    spread = passages.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > ANCHOR_PASSAGES)
    part = F.pmod("passage", F.coalesce(F.ceil(F.col("n") / ANCHOR_PASSAGES), F.lit(1)))
    dealt = passages.join(stored(spread, "frequent-anchors"), "anchor", "left").select(
        "first.*", "anchor", "passage", F.col("again").cast("int").alias("again"),
        F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard"),
        # Into how many groups the strings of a frequent anchor are merged; 0 for others.
        F.coalesce(F.ceil(F.col("n") * min_bytes / MERGED_STRINGS), F.lit(0)).cast("int").alias("slices"),
    )
    listed = dealt.groupBy("id", "mark").agg(
        F.collect_list(F.struct("shard", "anchor", "passage", "again", "slices", "start", "strings")).alias("listed")
    )
    repeats = stored(
        texts.join(listed, ["id", "mark"]).select("text", "listed").mapInArrow(
            lambda batches: _passages(batches, min_bytes),
            "shard long, anchor long, passage long, again int, slices int, content binary",
        ).groupBy("shard").applyInArrow(lambda shard: _shard_repeats(shard, min_bytes), REPEATED),
        "repeats",
    )
    merged = repeats.where("string is not null").groupBy("anchor", "slice").applyInArrow(
        _merged, "anchor long, passage long, start int, end int"
    )
    ranges = stored(
        repeats.where("string is null").select("anchor", "passage", "start", "end").unionByName(merged)
        .withColumnsRenamed({"start": "from", "end": "to"}),
        "repeated-ranges",
    )
    return shared.join(ranges, ["anchor", "passage"]).select(
        "id", "mark", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each text into maximal ones and leave their bytes out."""
    for batch in small_batches(batches, "text", PIECE_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        kept, repeats, removed = [], [], []
        for i, ranges in enumerate(batch.column("ranges")):
            text = data[offsets[i] : offsets[i + 1]]
            steps = np.zeros(len(text) + 1, dtype=np.int32)
            if ranges.is_valid:
                np.add.at(steps, ranges.values.field("start").to_numpy(), 1)
                np.add.at(steps, ranges.values.field("end").to_numpy(), -1)
            covered = np.cumsum(steps[:-1]) > 0
            kept.append(text[~covered].tobytes())
            removed.append(int(covered.sum()))
            repeats.append([{"start": a, "end": b} for a, b in zip(*(e.tolist() for e in _runs_of(covered)), strict=True)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()),
                pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            names=["doc_id", "n_bytes", "n_removed", "kept", "repeats"],
        )


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """``docs`` (``doc_id, text``) without all strings of ``min_bytes`` bytes that occur more than once.

    Texts are taken as UTF-8, a null text as empty. A string counts as repeated if it also
    starts at any other place, in the same text or another one, even where the two overlap;
    every occurrence goes, the first one too. Matches never cross texts.

    One row per row of ``docs``: ``doc_id, n_bytes, n_removed, kept`` (the remaining bytes;
    a cut may split a character) and ``repeats`` (the maximal removed ranges). Repeated rows
    and repeated or null ids are separate texts. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        # Rows that agree in both hold the same text, and so get the same ranges.
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("mark"),
    )
    ranges = repeated_ranges(texts.select("id", "mark", "text"), min_bytes).groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    return texts.join(ranges, ["id", "mark"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, kept binary, repeats array<struct<start:long,end:long>>"
    )


def repeated_string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings, as counts and a digest."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
